"""Audits of the rule version log: how rows compete, repeat, arrive late or drift.

These explain the allocation report: which locations vanish in the name stage,
which winners are decided by the id tie-break or by a missing update time,
which names dodge the deny list by case or spaces, and how clean the log is.

Group-bys here use partial aggregation, so a location or id holding a large
share of the rows is collapsed on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions.labels import strip_space
from lodgekit.functions.text import normalise_name
from lodgekit.operators.prefix import exclusive_running_max
from lodgekit.plans.allocation import LIVE_STATUS, active_rows, newest_per_location, newest_rule_key, report_rules
from lodgekit.schemas import RULE_COLUMNS
from lodgekit.sources.tables import read_deny, read_rules

LATE_AFTER = "INTERVAL 48 HOURS"


def shadowed_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations whose newest active rule lost the name stage, with the row that beat it.

    The name winner is an aggregation (``max_by`` combines on the map side), so
    a name shared by many locations does not gather them into one sorted task.
    """
    winners = newest_per_location(read_rules(spark, source_dir))
    by_name = winners.groupBy(F.col("name").alias("__name")).agg(
        F.max_by(
            F.struct(F.col("id").alias("winner_id"), F.col("location").alias("winner_location")), newest_rule_key()
        ).alias("__w")
    )
    joined = winners.join(by_name, winners["name"].eqNullSafe(by_name["__name"]))
    lost = joined.where(~F.col("location").eqNullSafe(F.col("__w.winner_location")))
    return lost.select("location", "id", "name", "updated_at", "__w.winner_id", "__w.winner_location")


def tied_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations whose newest active rows share one update time, so the id decides."""
    active = active_rows(read_rules(spark, source_dir))
    per_time = active.groupBy("location", "updated_at").agg(
        F.count_distinct("id").alias("__ids"), F.max("id").alias("__top_id")
    )
    per_location = per_time.groupBy("location").agg(
        F.max(F.col("updated_at").isNull()).alias("__has_null"),
        F.max("updated_at").alias("top_updated_at"),
        F.max_by(F.struct("__ids", "__top_id"), "updated_at").alias("__top"),
    )
    tied = per_location.where(~F.col("__has_null") & (F.col("__top.__ids") > 1))
    return tied.select(
        "location", "top_updated_at", F.col("__top.__ids").alias("tied_ids"), F.col("__top.__top_id").alias("winner_id")
    )


def null_time_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations won by an active row without an update time (such rows count as newest)."""
    active = active_rows(read_rules(spark, source_dir))
    undated = F.col("updated_at").isNull()
    per_location = active.groupBy("location").agg(
        F.max(F.when(undated, F.col("id"))).alias("winner_id"),
        F.max("updated_at").alias("newest_dated_at"),
        F.count("updated_at").alias("dated_rows"),
        F.max(undated).alias("__has_null"),
    )
    return per_location.where("__has_null").select("location", "winner_id", "newest_dated_at", "dated_rows")


def deny_near_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rules whose name matches a deny entry only after trimming and case folding."""
    rules = report_rules(read_rules(spark, source_dir), read_deny(spark, source_dir)).where(F.col("name").isNotNull())
    deny = read_deny(spark, source_dir).select(F.col("name").alias("deny_name")).distinct()
    keyed_rules = rules.select("id", "name", "location", normalise_name("name").alias("__norm"))
    keyed_deny = deny.select("deny_name", normalise_name("deny_name").alias("__norm"))
    pairs = keyed_rules.join(keyed_deny, "__norm").where(F.col("name") != F.col("deny_name"))
    return pairs.select("id", "name", "location", "deny_name")


def name_variant_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report-input names that differ only in case or surrounding spaces."""
    rules = report_rules(read_rules(spark, source_dir), read_deny(spark, source_dir)).where(F.col("name").isNotNull())
    grouped = rules.groupBy(normalise_name("name").alias("normal_name")).agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.count(F.lit(1)).alias("rules"),
    )
    return grouped.where(F.size("names") >= 2)


def rule_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location text: rows, distinct ids, active rows, undated rows and the time span."""
    rules = read_rules(spark, source_dir)
    return rules.groupBy("location").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("status") == LIVE_STATUS).alias("active_rows"),
        F.count_if(F.col("updated_at").isNull()).alias("null_time_rows"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )


def rule_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule edits per calendar day of updated_at (as stored) and raw status."""
    rules = read_rules(spark, source_dir).where(F.col("updated_at").isNotNull())
    return rules.groupBy(F.to_date("updated_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids")
    )


def rule_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw status values with counts, and whether each is live or only looks live."""
    rules = read_rules(spark, source_dir)
    counted = rules.groupBy("status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids")
    )
    return counted.select(
        "status",
        "row_count",
        "distinct_ids",
        F.coalesce(F.col("status") == LIVE_STATUS, F.lit(False)).alias("is_live"),
        F.coalesce(F.upper(strip_space("status")) == LIVE_STATUS, F.lit(False)).alias("looks_live"),
    )


def duplicate_rule_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule rows occurring more than once with every column equal (double loads)."""
    rules = read_rules(spark, source_dir)
    counted = rules.groupBy(*RULE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def conflicting_rule_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule ids captured in several distinct states, and which columns changed."""
    rules = read_rules(spark, source_dir)
    # Exact repeats count once; grouping on every column also collapses a
    # heavily repeated row on the map side.
    states = rules.select(*RULE_COLUMNS).distinct()
    others = [c for c in RULE_COLUMNS if c != "id"]
    aggs = [F.count(F.lit(1)).alias("versions"), F.min("updated_at").alias("first_updated_at"), F.max("updated_at").alias("last_updated_at")]
    for c in others:
        # Not all equal: two different values, or a NULL beside a value.
        aggs.append(
            ((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))).alias(f"__changed_{c}")
        )
    per_id = states.groupBy("id").agg(*aggs).where(F.col("versions") >= 2)
    changed = F.array_compact(F.array(*[F.when(F.col(f"__changed_{c}"), F.lit(c)) for c in sorted(others)]))
    return per_id.select("id", "versions", "first_updated_at", "last_updated_at", changed.alias("changed_columns"))


def late_rule_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded after newer edits had arrived, by more than 48 hours.

    A row's watermark is the greatest ``updated_at`` among rows loaded strictly
    earlier, minus 48 hours; rows loaded at the same instant never make each
    other late.
    """
    rules = read_rules(spark, source_dir).where(F.col("updated_at").isNotNull())
    with_prior = exclusive_running_max(rules.select("id", "name", "updated_at", "loaded_at"), "loaded_at", "updated_at", "__prior")
    marked = with_prior.withColumn("watermark", F.col("__prior") - F.expr(LATE_AFTER))
    return marked.where(F.col("updated_at") < F.col("watermark")).select("id", "name", "updated_at", "loaded_at", "watermark")


def approx_heavy_locations(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Location texts carrying at least ``min_share`` of all rule rows, with their share.

    Counts are exact: one aggregation with map-side combining, the total taken
    as a scalar subquery over the same scan.
    """
    rules = read_rules(spark, source_dir).select("location")
    total = rules.select(F.count(F.lit(1))).scalar()
    counted = rules.groupBy("location").agg(F.count(F.lit(1)).alias("__rows"))
    shares = counted.select("location", (F.col("__rows") / total).cast("double").alias("est_share"))
    return shares.where(F.col("est_share") >= min_share)
