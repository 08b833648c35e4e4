"""Copy the warehouse rule table into a lake table partitioned by load date.

The copy is exact: every row once per occurrence, nothing deduplicated,
trimmed, parsed or re-cased, NULLs kept, timestamps kept at microsecond
precision without a time-zone shift.  A stored value that its declared type
cannot hold unchanged fails the run.

Parallel slices: a Parquet or file source is split by Spark into input splits
that cover every row once; a warehouse is read with ``read_jdbc_table`` or
``read_jdbc_query`` in slices by hash.

Every run writes a whole new copy, and one commit record that lists its
partitions makes readers switch to it.  Load dates that vanished from the source
are gone at that moment too, and a run that fails leaves the copy before it as it
was.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.schemas import ALLOCATION_RULES, RULE_COLUMNS
from lodgekit.session import job_dir
from lodgekit.sinks.snapshot import Published, publish_snapshot, read_snapshot
from lodgekit.sources.tables import conform, table_path


def with_load_date(rules: DataFrame) -> DataFrame:
    """Declared columns plus ``load_date``, the calendar date of ``loaded_at``."""
    typed = conform(rules, ALLOCATION_RULES, "allocation_rules")
    return typed.select(*RULE_COLUMNS, F.to_date("loaded_at").alias("load_date"))


def write_by_load_date(rules: DataFrame, target: str, slices: int | None = None) -> Published:
    """Replace the copy at ``target`` by ``rules``, partitioned by ``load_date``.

    Rows are range-partitioned on (load_date, id) into ``slices`` write tasks
    (default: the session's shuffle partitions): each task writes a run of
    consecutive dates, so most dates get one file, and a date holding a large
    share of the rows is cut by id across several tasks instead of one.
    """
    slices = slices or int(rules.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = with_load_date(rules).repartitionByRange(slices, "load_date", "id")
    return publish_snapshot(dealt, target, partition_by="load_date")


def read_extract(spark: SparkSession, target: str) -> DataFrame:
    """The newest whole copy at ``target``."""
    return read_snapshot(spark, target)


def allocation_rules_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the rule table into a load-date partitioned lake table; return the table."""
    source = table_path(source_dir, "allocation_rules")
    # One lake table per source, so a rerun replaces the copy of the same source.
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    target = f"{job_dir(spark, 'allocation_rules_extract')}/{key}"
    write_by_load_date(spark.read.parquet(source), target)
    return read_extract(spark, target)
