"""Full-refresh publishing that never exposes a half-written result.

A target folder holds immutable versions plus a small commit log::

    target/data/version=<v>/<attempt>/part-*   the rows of one run
    target/_log/version=<v>/part-*             one commit record per finished run

A run writes its rows to a folder of its own, and only after that write has
committed does it append the commit record that names the folder.  Rows and
records are never overwritten: a version published again, as by a replayed
batch, gets another folder and record, and the later record counts.  Readers take the newest committed
version, so the previous snapshot stays readable until the new one is
complete, and a failed run leaves no trace a reader would pick up.  An empty
result still publishes a version: the target then reads as empty.  The row
count is observed during the write itself (``DataFrame.observe``), not by a
second pass over the inputs.

Old versions are kept; ``publication`` also removes them.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Marker written for NULL in delimited text, so NULL and '' stay distinct.
NULL_MARKER = "\\N"


@dataclass(frozen=True)
class Published:
    target: str
    version: str
    path: str
    rows: int | None
    record: dict


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, target: str, record: dict) -> None:
    payload = json.dumps(record)
    (
        spark.createDataFrame([(payload,)], "value string")
        .coalesce(1)
        .write.mode("append")
        .text(f"{target}/_log/version={record['version']}")
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    except Exception:
        # Without a JVM gateway (e.g. Spark Connect) let the read below decide.
        return True


def commits(spark: SparkSession, target: str) -> DataFrame | None:
    """``(version, attempt, value)`` of every commit record, or None when nothing was published."""
    if not path_exists(spark, f"{target}/_log"):
        return None
    try:
        log = spark.read.text(f"{target}/_log")
    except AnalysisException as error:
        # Any other failure must not pass for an unpublished target.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.select(F.col("version").cast("string"), F.get_json_object("value", "$.attempt").alias("attempt"), "value")


def latest_commit(spark: SparkSession, target: str, before: str | None = None) -> dict | None:
    """The newest commit record of ``target`` (of the versions before ``before``), or None without one."""
    log = commits(spark, target)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("version") < before)
    newest = log.select(F.max_by("value", F.struct("version", "attempt")).alias("record")).first()["record"]
    return None if newest is None else json.loads(newest)


def version_paths(spark: SparkSession, target: str) -> list[str]:
    """The folder that counts for each published version, one for each run of the job."""
    log = commits(spark, target)
    if log is None:
        return []
    newest = log.groupBy("version").agg(F.max_by("value", "attempt").alias("record"))
    return [json.loads(row["record"])["path"] for row in newest.toLocalIterator()]


def _partition_folders(spark: SparkSession, path: str) -> list[str]:
    """Names such as ``load_date=2025-01-01`` of the folders that a partitioned write made in ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(f.getPath().getName() for f in files if f.isDirectory() and "=" in f.getPath().getName())


def write_rows(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    count_rows: bool = True,
    partition_by: str | None = None,
) -> dict:
    """Write ``df`` to the new folder ``path``; return what :func:`read_record` needs, with the row count."""
    schema, observation = df.schema.json(), Observation(f"published_rows_{uuid.uuid4().hex}")
    if count_rows:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    (writer.partitionBy(partition_by) if partition_by else writer).save(path)
    rows = int(observation.get.get("rows", 0)) if count_rows else None
    written = {"path": path, "rows": rows, "format": fmt, "schema": schema, "options": options or {}}
    if partition_by:
        written["partitions"] = dict.fromkeys(_partition_folders(df.sparkSession, path), path)
    return written


def publish_snapshot(
    df: DataFrame,
    target: str,
    *,
    fmt: str = "parquet",
    options: dict | None = None,
    count_rows: bool = True,
    version: str | None = None,
    meta: str | None = None,
    partition_by: str | None = None,
    carry: dict[str, str] | None = None,
) -> Published:
    """Replace the contents of ``target`` with ``df`` as a new committed version.

    ``version`` names the version explicitly (it must sort after earlier
    ones); publishing the same version again replaces it once the new rows are
    complete, which makes a replayed streaming batch idempotent.  By default every call gets a new,
    time-ordered version.  ``meta`` (JSON text) is stored in the commit record.

    With ``partition_by`` the record lists every partition and the folder that
    holds it.  Partitions listed in ``carry``, taken from an earlier record, stay as
    they are unless ``df`` has rows for them; all others vanish with the commit.
    """
    attempt = new_version()
    version = version or attempt
    written = write_rows(df, f"{target}/data/version={version}/{attempt}", fmt, options, count_rows, partition_by)
    if partition_by:
        written["partitions"] = {**(carry or {}), **written["partitions"]}
    record = {"version": version, "attempt": attempt, **written, "meta": meta or "{}"}
    commit(df.sparkSession, target, record)
    return Published(target, version, written["path"], written["rows"], record)


def read_snapshot(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """The newest committed version of ``target``, read with its recorded schema."""
    record = latest_commit(spark, target)
    if record is None:
        raise FileNotFoundError(f"nothing published at {target}")
    return read_record(spark, record, schema)


def read_published(spark: SparkSession, published: Published) -> DataFrame:
    """Exactly the version a ``publish_snapshot`` call wrote."""
    return read_record(spark, published.record)


def read_record(spark: SparkSession, record: dict, schema: StructType | None = None) -> DataFrame:
    schema = schema or StructType.fromJson(json.loads(record["schema"]))
    reader = spark.read.schema(schema).format(record.get("format", "parquet"))
    for k, v in record.get("options", {}).items():
        reader = reader.option(k, v)
    if "partitions" in record:
        return _read_partitions(spark, record, schema)
    rows = reader.load(record["path"])
    return _unmark(rows) if record.get("format") == "csv" else rows


def _read_partitions(spark: SparkSession, record: dict, schema: StructType) -> DataFrame:
    """The partitions that a record lists, each from the folder it lies in."""
    by_folder: dict[str, list[str]] = {}
    for partition, folder in record["partitions"].items():
        by_folder.setdefault(folder, []).append(f"{folder}/{partition}")
    rows = None
    for folder, partitions in by_folder.items():
        # Nothing in the record's own folder has been replaced, so it is listed as a whole.
        paths = [folder] if folder == record["path"] else partitions
        part = spark.read.schema(schema).format(record["format"]).options(**record["options"], basePath=folder).load(paths)
        part = part.select(schema.names)
        rows = part if rows is None else rows.unionAll(part)
    return spark.createDataFrame([], schema) if rows is None else rows


def published_rows(spark: SparkSession, target: str) -> int | None:
    record = latest_commit(spark, target)
    return None if record is None else record.get("rows")


# Options for delimited text that round-trip every value: spaces at either end
# are kept, quotes/commas/line breaks are quoted, NULL is marked, '' stays ''.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.select(
        *[change(df[f"`{f.name}`"]).alias(f.name) if isinstance(f.dataType, StringType) else df[f"`{f.name}`"] for f in df.schema]
    )


def _mark(df: DataFrame) -> DataFrame:
    """Put a backslash before text that reads like the marker, or like such text already marked."""
    return _text_columns(df, lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))


def _unmark(df: DataFrame) -> DataFrame:
    """The text that :func:`_mark` was given."""
    return _text_columns(df, lambda c: F.when(c.rlike(r"\A\\{2,}N\z"), F.substring(c, 2, F.length(c))).otherwise(c))


def export_delimited(df: DataFrame, target: str, headers: list[str] | None = None) -> Published:
    """Publish ``df`` as header-first comma-separated text under ``headers``.

    Each part file carries its own header row; an empty result still leaves a
    readable export with only the header.  Text that reads like the marker of
    NULL gets a backslash in front, which ``read_published`` takes off again.
    """
    if headers is not None:
        df = df.toDF(*headers)
    return publish_snapshot(_mark(df), target, fmt="csv", options=CSV_OPTIONS)
