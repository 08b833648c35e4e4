"""Reports maintained over the rule table read as an append-only stream.

The location stage of the allocation report is a running maximum per location,
which Structured Streaming keeps in its checkpointed state store: one entry per
location text, however many versions arrive.  No watermark is set on it, so a
row loaded weeks after its update time still competes.  Each micro-batch hands
only the locations whose newest row changed to ``foreachBatch``, which merges them
into a bucketed table and rewrites the buckets they touch.  The report is rebuilt
from that table as ordinary batch work and published under the batch's number.
Replaying a batch after a restart merges the same rows again, which changes
nothing, so the checkpoint gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgekit.plans.allocation import LIVE_STATUS, newest_rule_key
from lodgekit.plans.incremental import merge_changes, report_from_state
from lodgekit.schemas import ALLOCATION_RULES, RULE_COLUMNS
from lodgekit.sinks.snapshot import latest_commit, publish_snapshot, read_published, read_record


def read_rule_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rule rows as a stream from Parquet files landing under ``path``, with declared types."""
    reader = spark.readStream.schema(ALLOCATION_RULES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def newest_per_location_stream(rules: DataFrame) -> DataFrame:
    """Streaming aggregation holding the newest active row per location (NULL locations share one)."""
    active = rules.where(F.col("status") == LIVE_STATUS)
    kept = active.groupBy("location").agg(F.max_by(F.struct(*RULE_COLUMNS), newest_rule_key()).alias("__row"))
    return kept.select("__row.*")


def batch_version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def start_latest_per_location(rules: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``target`` publishing the newest active row per location."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch.sparkSession, target, batch, batch_version(batch_id))

    writer = (
        newest_per_location_stream(rules)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_allocation_report(
    rules: DataFrame, deny: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``target`` publishing the allocation report over the rule stream."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        state = merge_changes(batch.sparkSession, f"{target}-state", batch, batch_version(batch_id))
        report = report_from_state(read_published(batch.sparkSession, state), deny)
        publish_snapshot(report, target, version=batch_version(batch_id), count_rows=False)

    writer = (
        newest_per_location_stream(rules)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    record = latest_commit(spark, target)
    return None if record is None else read_record(spark, record)
