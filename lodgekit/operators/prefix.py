"""Running maxima over a global order, computed in parallel.

A running aggregate over the whole table (``max(x) over (order by t)``) with no
partition key would move every row into one task.  Instead the order column is
cut into ranges at approximate quantiles, each range computes its own running
maximum in parallel, and a tiny table of per-range maxima supplies what came
before the range.  All rows sharing an order value fall into one range, so
"strictly earlier" stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.session import materialize, run_dir

_BUCKET = "__range_bucket"


def _range_bucket(order_col: str, bounds: list) -> Column:
    """Index of the range holding ``order_col``: the number of bounds at or below it."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= F.col(order_col)))


def exclusive_running_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out: str,
    ranges: int | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` over rows whose ``order_col`` is strictly smaller.

    Rows with equal ``order_col`` do not see each other.  NULL values are
    ignored; ``out`` is NULL when no earlier row has a value.  ``order_col``
    must not be NULL.

    There are as many ranges as the session has shuffle partitions, unless their number
    is given.  ``scratch`` is a new folder for the table written on the way; with one
    of their own, callers can remove it once they have used the result.

    Work: one pass to collapse rows per order value (partial aggregation, so a
    value shared by a large share of the rows costs one row per task), written
    once to the shared work folder; a quantile sketch over it for the range
    bounds (``ranges`` values reach the driver),
    one shuffle by range for the per-range running maximum, and a join of the
    per-value result back onto the rows.
    """
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialized once: both the sketch and the prefix read it.
    per_value = materialize(
        df.groupBy(order_col).agg(F.max(value_col).alias("__value_max")), scratch or f"{run_dir(spark, 'running-max')}/per-value"
    )
    fractions = [i / ranges for i in range(1, ranges)]
    sketch = per_value.select(F.percentile_approx(order_col, fractions, 20 * ranges).alias("b")).first()
    bounds = sorted(set(b for b in (sketch["b"] or []) if b is not None))
    bucketed = per_value.withColumn(_BUCKET, _range_bucket(order_col, bounds))

    within = Window.partitionBy(_BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("__local_prior", F.max("__value_max").over(within))

    # At most ``ranges`` rows: broadcast is bounded by construction.
    per_bucket = bucketed.groupBy(_BUCKET).agg(F.max("__value_max").alias("__bucket_max"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(_BUCKET, F.max("__bucket_max").over(earlier).alias("__carried"))

    prior = local.join(F.broadcast(carried), _BUCKET, "left").select(
        order_col, F.greatest("__local_prior", "__carried").alias(out)
    )
    return df.join(prior, order_col, "left")
