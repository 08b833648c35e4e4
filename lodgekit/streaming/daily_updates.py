"""Daily counts of rule edits over the rule stream, closing days two days behind the newest edit.

A row's watermark is the greatest ``updated_at`` among rows loaded strictly
earlier, minus 48 hours; a row whose day (up to the next midnight) ended at or
before its watermark is late.  Late rows are not silently dropped: they go to
their own table, and the counts cover the rest.

Spark's built-in watermark advances only between micro-batches, while here it
advances with every load, and loads are far more frequent than batches.  So each
micro-batch computes the exact per-load watermark itself: the maximum carried
from earlier batches, combined with a parallel running maximum over the
batch's loads (rows loaded at the same instant never see each other).  The
carried maximum, the day counts and the late rows are versioned by batch id
next to the stream's checkpoint, so a replayed batch rewrites the same
versions and a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgekit.operators.prefix import exclusive_running_max
from lodgekit.plans.allocation import LIVE_STATUS
from lodgekit.session import remove_own_folder, run_dir
from lodgekit.sinks.snapshot import latest_commit, publish_snapshot, read_record, version_paths
from lodgekit.streaming.rules import batch_version

LATE_AFTER = "INTERVAL 48 HOURS"
COUNTS = "daily_counts"
LATE = "late_rows"
COUNT_SCHEMA = "day date, row_count bigint, active_rows bigint"


def _previous(spark: SparkSession, state_dir: str, batch_id: int) -> tuple[DataFrame | None, datetime | None]:
    """Counts and carried maximum as committed by the newest batch before ``batch_id``."""
    record = latest_commit(spark, f"{state_dir}/{COUNTS}", before=batch_version(batch_id))
    if record is None:
        return None, None
    carried = json.loads(record.get("meta", "{}")).get("carried_max")
    return read_record(spark, record), (datetime.fromisoformat(carried) if carried else None)


def mark_late(rows: DataFrame, carried: datetime | None, scratch: str | None = None) -> DataFrame:
    """Add ``watermark`` and ``late`` to dated rule rows of one batch of whole loads."""
    prior = exclusive_running_max(rows, "loaded_at", "updated_at", "__prior", scratch=scratch)
    if carried is not None:
        carried_col = F.lit(carried.isoformat(sep=" ")).cast("timestamp_ntz")
        prior = prior.withColumn("__prior", F.greatest("__prior", carried_col))
    watermark = F.col("__prior") - F.expr(LATE_AFTER)
    day_end = F.date_add(F.to_date("updated_at"), 1).cast("timestamp_ntz")
    return prior.withColumn("watermark", watermark).withColumn("late", F.coalesce(day_end <= F.col("watermark"), F.lit(False)))


def fold_daily_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Count one micro-batch into the day table and divert its late rows."""
    previous, carried = _previous(spark, state_dir, batch_id)
    scratch = f"{run_dir(spark, 'daily-updates')}/per-load"
    rows = batch.where(F.col("updated_at").isNotNull()).persist()
    try:
        marked = mark_late(rows, carried, scratch).persist()
        version = batch_version(batch_id)
        publish_snapshot(
            marked.where("late").select("id", "name", "status", "updated_at", "loaded_at", "watermark"),
            f"{state_dir}/{LATE}",
            version=version,
            count_rows=False,
        )
        counts = marked.where(~F.col("late")).groupBy(F.to_date("updated_at").alias("day")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("status") == LIVE_STATUS).alias("active_rows"),
        )
        if previous is not None:
            counts = previous.unionByName(counts).groupBy("day").agg(
                F.sum("row_count").cast("bigint").alias("row_count"),
                F.sum("active_rows").cast("bigint").alias("active_rows"),
            )
        newest = rows.agg(F.max("updated_at").alias("m")).first()["m"]
        if carried is not None and (newest is None or carried > newest):
            newest = carried
        meta = json.dumps({"carried_max": newest.isoformat(sep=" ") if newest else None})
        publish_snapshot(counts, f"{state_dir}/{COUNTS}", version=version, count_rows=False, meta=meta)
        marked.unpersist()
    finally:
        rows.unpersist()
        remove_own_folder(spark, scratch)


def start_daily_updates(rules: DataFrame, state_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run the daily-count stream; counts and late rows are kept under ``state_dir``."""
    spark = rules.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_daily_batch(spark, batch, batch_id, state_dir)

    writer = rules.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    record = latest_commit(spark, f"{state_dir}/{COUNTS}")
    if record is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return read_record(spark, record).select("day", "row_count", "active_rows")


def late_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every late row diverted so far, across batches."""
    schema = "id string, name string, status string, updated_at timestamp_ntz, loaded_at timestamp_ntz, watermark timestamp_ntz"
    paths = version_paths(spark, f"{state_dir}/{LATE}")
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
