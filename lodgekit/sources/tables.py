"""Read the operator's tables with declared column types.

Every reader returns a lazy DataFrame whose columns and types are exactly the
declared ones, so Catalyst can still prune columns and push filters into the
Parquet scan.  A stored column of another type is cast, and a value that the cast
would round, cut or shift fails the job instead of being silently changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType, TimestampNTZType, TimestampType

from lodgekit import schemas


#: Text that a time without zone can take over as it is.
PLAIN_TIME = r"^\s*\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?\s*$"


def _unchanged(column: Column, stored: DataType, declared: DataType) -> Column:
    """``column`` as the declared type; a value that would not stay the same raises an error."""
    value = column.cast(declared)
    if isinstance(stored, StringType) and isinstance(declared, NumericType):
        same = value.cast("decimal(38,18)") == column.cast("decimal(38,18)")
    elif isinstance(stored, StringType) and isinstance(declared, TimestampNTZType):
        same = column.rlike(PLAIN_TIME)
    elif isinstance(stored, TimestampType) and isinstance(declared, TimestampNTZType):
        # An instant has no time of its own; its time in UTC is what was stored.
        same = value == F.to_utc_timestamp(column, F.current_timezone()).cast(declared)
    else:
        same = value.cast(stored) == column
    problem = F.concat(F.lit(f"a value does not fit {declared.simpleString()}: "), column.cast("string"))
    return F.when(column.isNull() | same, value).otherwise(F.raise_error(problem).cast(declared))


def conform(df: DataFrame, schema: StructType, source: str = "input") -> DataFrame:
    """Project ``df`` onto ``schema``: same names, same order, declared types."""
    have = {f.name: f.dataType for f in df.schema}
    missing = [f.name for f in schema if f.name not in have]
    if missing:
        raise ValueError(f"{source} lacks declared columns {missing}")
    return df.select(
        *[
            (F.col(f.name) if have[f.name] == f.dataType else _unchanged(F.col(f.name), have[f.name], f.dataType)).alias(f.name)
            for f in schema
        ]
    )


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one of the known tables from ``source_dir`` with its declared schema."""
    schema = schemas.TABLES[table]
    return conform(spark.read.parquet(table_path(source_dir, table)), schema, table)


def read_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "allocation_rules")


def read_deny(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "deny_names")


def read_residences(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "residences")


def read_micromarkets(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "micromarkets")


def read_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "cities")


def hash_slices(column: str, slices: int, hash_of: str = "hashtext({})") -> list[str]:
    """Predicates that cover every row of a table or statement exactly once.

    ``hash_of`` is the warehouse's own expression for a whole number from a text; it
    may be negative, and rows whose ``column`` is null go to the first slice.
    """
    if slices < 1:
        raise ValueError("at least one slice is needed")
    rest = f"mod(mod({hash_of.format(column)}, {slices}) + {slices}, {slices})"
    others = [f"({rest} = {i} and {column} is not null)" for i in range(1, slices)]
    return [f"({rest} = 0 or {column} is null)", *others]


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, schema: StructType, predicates: list[str], properties: dict[str, str] | None = None
) -> DataFrame:
    """Read a warehouse table over JDBC, one task for each predicate (see :func:`hash_slices`), with declared types."""
    return conform(spark.read.jdbc(url, table, predicates=predicates, properties=properties or {}), schema, table)


def read_jdbc_query(
    spark: SparkSession, url: str, sql: str, predicates: list[str], properties: dict[str, str] | None = None
) -> DataFrame:
    """Load one SQL statement's result in slices; column names and types come from the result.

    The statement becomes a derived table, so that the warehouse runs it with each
    slice's predicate; it must give the same rows every time.
    """
    return spark.read.jdbc(url, as_derived_table(sql), predicates=predicates, properties=properties or {})


def as_derived_table(sql: str) -> str:
    """A statement in the form that a FROM clause takes."""
    return f"({sql.strip().rstrip(';').rstrip()}\n) statement"
