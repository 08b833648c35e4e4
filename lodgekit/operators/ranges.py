"""Ranks and neighbours within a key, for keys too large for one task.

Rows are dealt to ranges of one global order: key first, then the order within the
key, then a number that tells equal rows apart.  A key of any size, even one whose
rows all share an instant, is thus cut into pieces of the size of any other range.
Work inside a range is an ordinary window; what a piece needs to know of the ranges
before or after it comes from a table with a row or two for each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.session import materialize, run_dir

RANGE = "__range"
_ROW = "__row"


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``df`` stored in ranges of (``keys``, ``order``), numbered in the column ``__range``.

    Spark sizes the ranges by the data unless their number is given.  The rows are
    written to the shared folder, so every later reading finds the same ranges.
    """
    numbered = df.withColumn(_ROW, F.monotonically_increasing_id())
    columns = [*[F.col(k).asc_nulls_first() for k in keys], *order, F.col(_ROW)]
    dealt = numbered.repartitionByRange(*([ranges] if ranges else []), *columns)
    return materialize(dealt.withColumn(RANGE, F.spark_partition_id()), f"{run_dir(df.sparkSession, 'ranges')}/rows")


def _key(keys: Sequence[str]) -> Column:
    return F.struct(*keys)


def number_in_ranges(stored: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Number the rows of each key 1, 2, 3 ... along ``order``, over rows that :func:`in_ranges` stored."""
    edges = stored.groupBy(RANGE).agg(F.min(_key(keys)).alias("first"), F.max(_key(keys)).alias("last"))
    # A key goes on in the next range where that one starts with it.
    goes_on = edges.withColumn("before", F.lag("last").over(Window.orderBy(RANGE))).where("first = before")
    split = F.broadcast(goes_on.select(F.col("first").alias("__key")).distinct())
    counts = stored.join(split, _key(keys) == F.col("__key")).groupBy(RANGE, "__key").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy("__key").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col(RANGE).alias("__of"), "__key", F.sum("__rows").over(before).alias("__offset"))

    here = F.row_number().over(Window.partitionBy(RANGE, *keys).orderBy(*order, _ROW))
    joined = stored.withColumn(out, here).join(
        F.broadcast(offsets), (F.col(RANGE) == F.col("__of")) & (_key(keys) == F.col("__key")), "left"
    )
    rank = F.col(out) + F.coalesce("__offset", F.lit(0))
    return joined.withColumn(out, rank).drop(RANGE, _ROW, "__of", "__key", "__offset")


def next_in_ranges(stored: DataFrame, keys: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Add the value that the first column of ``order`` has in the key's next row; null in its last.

    ``stored`` comes from :func:`in_ranges`, in rising order of the columns ``order``.
    """
    first = F.min(F.struct(_key(keys).alias("key"), F.col(order[0]).alias("value")))
    starts = stored.groupBy(RANGE).agg(first.alias("first"))
    after = starts.select(F.col(RANGE).alias("__of"), F.lead("first").over(Window.orderBy(RANGE)).alias("__after"))
    here = F.lead(order[0]).over(Window.partitionBy(RANGE, *keys).orderBy(*order, _ROW))
    is_last = F.lead(F.lit(1)).over(Window.partitionBy(RANGE, *keys).orderBy(*order, _ROW)).isNull()
    joined = stored.withColumns({out: here, "__last": is_last}).join(F.broadcast(after), F.col(RANGE) == F.col("__of"), "left")
    value = F.when(F.col("__last") & (F.col("__after.key") == _key(keys)), F.col("__after.value")).otherwise(F.col(out))
    return joined.withColumn(out, value).drop(RANGE, _ROW, "__of", "__last", "__after")
