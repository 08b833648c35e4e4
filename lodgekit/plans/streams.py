"""Streaming jobs over the rule table, run until the table is consumed.

Each job reads the rule table's Parquet files as a stream, keeps its progress
and state in a checkpoint under the shared work folder, runs with an
``availableNow`` trigger (process everything present, then stop) and returns
what its sink published.  On a cluster the same functions in ``streaming`` run
with a processing-time trigger against the folder where loads land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgekit.plans.allocation import allocation_report_rows
from lodgekit.schemas import ALLOCATION_RULES
from lodgekit.session import run_dir
from lodgekit.sources.tables import read_deny, table_path
from lodgekit.streaming.daily_updates import current_counts, start_daily_updates
from lodgekit.streaming.rules import (
    read_current,
    read_rule_stream,
    start_allocation_report,
    start_latest_per_location,
)


def _rules_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    # A file stream watches a folder or a glob; the one-character class turns
    # the table's path into a glob that matches the table (file or folder).
    path = table_path(source_dir, "allocation_rules")
    return read_rule_stream(spark, path[:-1] + f"[{path[-1]}]")


def streaming_latest_rule_per_location(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Newest active rule row per location, kept as streaming state over the rule table."""
    work = state_dir or run_dir(spark, "streaming_latest_rule_per_location")
    query = start_latest_per_location(_rules_stream(spark, source_dir), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    current = read_current(spark, f"{work}/table")
    if current is None:
        current = spark.createDataFrame([], ALLOCATION_RULES)
    return current.select("location", "id", "name", "updated_at", "loaded_at")


def streaming_allocation_report(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """The allocation report maintained over the rule table read as a stream."""
    work = state_dir or run_dir(spark, "streaming_allocation_report")
    deny = read_deny(spark, source_dir)
    query = start_allocation_report(_rules_stream(spark, source_dir), deny, f"{work}/report", f"{work}/checkpoint")
    query.awaitTermination()
    current = read_current(spark, f"{work}/report")
    if current is None:
        return allocation_report_rows(spark.createDataFrame([], ALLOCATION_RULES), deny)
    return current


def streaming_rule_updates_daily(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily rule-edit counts over the rule stream, late rows diverted to their own table."""
    work = state_dir or run_dir(spark, "streaming_rule_updates_daily")
    query = start_daily_updates(_rules_stream(spark, source_dir), f"{work}/state", f"{work}/checkpoint")
    query.awaitTermination()
    return current_counts(spark, f"{work}/state")
