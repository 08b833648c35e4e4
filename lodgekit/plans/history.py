"""The allocation report through time: as of a load instant, changes between instants, validity.

The rule table records when each row reached the warehouse (``loaded_at``), so
the report the warehouse would have produced at a past instant is the report
over the rows loaded by then.  The ``loaded_at`` predicate reaches the Parquet
scan, so row groups loaded later are skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators.ranges import in_ranges, next_in_ranges
from lodgekit.plans.allocation import active_rows, allocation_report_rows, report_rules, unpack_rules
from lodgekit.schemas import ALLOCATION_REPORT_COLUMNS
from lodgekit.sources.tables import read_deny, read_rules

DEFAULT_AS_OF = datetime(2025, 1, 1)
DIFF_FROM = datetime(2025, 1, 1)
DIFF_TO = datetime(2026, 1, 1)


def loaded_by(rules: DataFrame, as_of: datetime) -> DataFrame:
    """Rule rows that had reached the warehouse at ``as_of`` (inclusive)."""
    instant = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return rules.where(F.col("loaded_at") <= instant)


def report_as_of(rules: DataFrame, deny: DataFrame, as_of: datetime) -> DataFrame:
    """The allocation report over the rows loaded by ``as_of``, with the whole deny list."""
    return allocation_report_rows(loaded_by(rules, as_of), deny)


def allocation_report_as_of(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The allocation report as the warehouse would have produced it at ``as_of``."""
    return report_as_of(read_rules(spark, source_dir), read_deny(spark, source_dir), as_of)


def report_diff(rules: DataFrame, deny: DataFrame, before: datetime, after: datetime) -> DataFrame:
    """Report rows whose number of copies differs between two load instants.

    The rules of the earlier report count -1 and those of the later one +1.  Equal
    rules cancel before their documents are unpacked, so the work on documents
    follows the number of rules that changed.  What is left is unpacked once and
    added up over equal report rows; grouping treats NULLs as equal.
    """
    read = ["id", "name", "location", "location_type", "booking_type", "scholar_pct", "wp_pct", "hydra_pct", "coaching_pct"]
    signed = [
        report_rules(loaded_by(rules, instant), deny).select(*read, F.lit(sign).alias("sign"))
        for instant, sign in ((before, -1), (after, 1))
    ]
    changed = signed[0].unionAll(signed[1]).groupBy(*read).agg(F.sum("sign").alias("sign")).where("sign <> 0")
    net = unpack_rules(changed, keep=["sign"]).groupBy(*ALLOCATION_REPORT_COLUMNS).agg(F.sum("sign").alias("net"))
    return net.where("net <> 0").select(
        *ALLOCATION_REPORT_COLUMNS,
        F.when(F.col("net") > 0, "added").otherwise("removed").alias("change"),
        F.abs("net").alias("copies"),
    )


def allocation_snapshot_diff(
    spark: SparkSession, source_dir: str, before: datetime = DIFF_FROM, after: datetime = DIFF_TO
) -> DataFrame:
    """Rows added to or removed from the allocation report between two load instants."""
    return report_diff(read_rules(spark, source_dir), read_deny(spark, source_dir), before, after)


def location_rule_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which active rule held each location when, as validity intervals.

    Per location the distinct (id, updated_at) versions are ordered by time,
    then id; each is valid until the next one starts.
    """
    versions = (
        active_rows(read_rules(spark, source_dir))
        .where(F.col("updated_at").isNotNull())
        .groupBy("location", "id", "updated_at")
        # Rows of one version that differ elsewhere: keep the greatest name.
        .agg(F.max("name").alias("name"))
    )
    order = ["updated_at", "id"]
    stored = in_ranges(versions, ["location"], [F.col(c) for c in order])
    return next_in_ranges(stored, ["location"], order, "valid_to").select(
        "location",
        "id",
        "name",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
