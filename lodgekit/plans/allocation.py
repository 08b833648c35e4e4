"""The allocation report and the rule-selection stages it is built from.

The report answers "which share of each booking type goes to which location".
Sales rules are kept as a version log, so the report first picks, among rows
whose status is exactly ``ACTIVE``, the newest row per exact location text and
then, among those, the newest row per exact name (NULL update time counts as
newest; the greater id breaks ties).  Names on the deny list are removed after
both stages, so a denied rule still shadows older rules.  The surviving rules'
JSON documents are unpacked into one row per location token, with the share of
each booking type shown only when that booking label is present.

Plan shape: one scan that reads only the columns the report needs, with the
status filter pushed into it; two window stages, each a single shuffle whose
map side already keeps just one row per key; an anti join against the deny
list; and one Python evaluation over the few surviving rules, after which
everything is built-in expressions and a generator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions import labels as L
from lodgekit.operators.dedup import cascade_latest, latest_per_key, newest_key, rank_by_recency_split
from lodgekit.operators.filters import exclude_values, keep_equal
from lodgekit.operators.reshape import fan_out
from lodgekit.schemas import ALLOCATION_REPORT_COLUMNS, ALLOCATION_REPORT_HEADERS, RULE_COLUMNS
from lodgekit.session import job_dir
from lodgekit.sinks.snapshot import export_delimited, publish_snapshot, read_published
from lodgekit.sources.tables import read_deny, read_rules

LIVE_STATUS = "ACTIVE"
LOCATION_THEN_NAME = [["location"], ["name"]]

# Between rows with the same update time: greater id, then the later load,
# then the remaining columns, so the choice is the same on every run.
RULE_TIEBREAK = [
    "id",
    "loaded_at",
    "name",
    "location",
    "location_type",
    "booking_type",
    "scholar_pct",
    "wp_pct",
    "hydra_pct",
    "coaching_pct",
    "status",
]


def newest_rule_key() -> Column:
    """Orderable struct whose maximum is the newest rule row."""
    return newest_key("updated_at", RULE_TIEBREAK)


# ---------------------------------------------------------------- stages


def active_rows(rules: DataFrame) -> DataFrame:
    """Rows whose status is exactly the live value (case-sensitive, untrimmed)."""
    return keep_equal(rules, "status", LIVE_STATUS)


def newest_per(rules: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key under the rule order (no status filter)."""
    return latest_per_key(rules, keys, "updated_at", RULE_TIEBREAK)


def newest_per_location(rules: DataFrame) -> DataFrame:
    return newest_per(active_rows(rules), ["location"])


def newest_per_name(rules: DataFrame) -> DataFrame:
    return newest_per(active_rows(rules), ["name"])


def cascade_survivors(rules: DataFrame) -> DataFrame:
    """Newest active row per location, then newest per name among those."""
    return cascade_latest(active_rows(rules), LOCATION_THEN_NAME, "updated_at", RULE_TIEBREAK)


def report_rules(rules: DataFrame, deny: DataFrame) -> DataFrame:
    """Cascade survivors whose name is not denied (NULL names stay): the report's input."""
    return exclude_values(cascade_survivors(rules), "name", deny)


def unpack_rules(rules: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Turn report rules into report rows: labels, gates, then one row per location token.

    The columns ``keep`` of the rules follow those of the report.
    """
    with_labels = rules.select(
        F.col("id").alias("uuid"),
        "name",
        "scholar_pct",
        "wp_pct",
        "hydra_pct",
        "coaching_pct",
        L.first_label("location_type").alias("location_type"),
        L.labels("location").alias("__location_labels"),
        L.labels("booking_type").alias("__booking_labels"),
        *keep,
    )
    gated = with_labels.select(
        "uuid",
        "name",
        "scholar_pct",
        "wp_pct",
        "hydra_pct",
        "coaching_pct",
        "location_type",
        L.tokens("__location_labels").alias("__tokens"),
        L.labels_text("__booking_labels").alias("booking_type"),
        *[c.alias(n) for n, c in L.gate_columns("__booking_labels").items()],
        *keep,
    )
    return fan_out(gated, "__tokens", "location_name").select(*ALLOCATION_REPORT_COLUMNS, *keep)


def allocation_report_rows(rules: DataFrame, deny: DataFrame) -> DataFrame:
    """The allocation report as a lazy DataFrame (unordered multiset of rows)."""
    return unpack_rules(report_rules(rules, deny))


# ---------------------------------------------------------------- jobs


def active_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule rows whose status is exactly ACTIVE, every column, repeats kept."""
    return active_rows(read_rules(spark, source_dir))


def rule_recency_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each active rule row numbered within its location, newest first."""
    rules = active_rows(read_rules(spark, source_dir)).select("id", "name", "location", "updated_at")
    return rank_by_recency_split(rules, ["location"], tiebreak=["id", "name"])


def latest_rule_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest active rule row for each exact location text."""
    return newest_per_location(read_rules(spark, source_dir)).select(RULE_COLUMNS)


def latest_rule_per_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest active rule row for each exact name, without the location stage."""
    return newest_per_name(read_rules(spark, source_dir)).select(RULE_COLUMNS)


def cascaded_latest_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active rows newest at their location, then newest for their name among those."""
    return cascade_survivors(read_rules(spark, source_dir)).select(RULE_COLUMNS)


def rules_not_denied(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cascade survivors not on the deny list, as they feed the allocation report."""
    return report_rules(read_rules(spark, source_dir), read_deny(spark, source_dir)).select(RULE_COLUMNS)


def merged_deny_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct exact deny names with the number of lists each one sits in."""
    deny = read_deny(spark, source_dir)
    return deny.groupBy("name").agg(F.count_distinct("list_kind").alias("list_count"))


def denied_rules_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cascade survivors removed by the deny list, with the lists that removed them."""
    survivors = cascade_survivors(read_rules(spark, source_dir))
    kinds = (
        read_deny(spark, source_dir)
        .groupBy(F.col("name").alias("__deny_name"))
        .agg(F.array_sort(F.collect_set("list_kind")).alias("list_kinds"))
    )
    hit = survivors.join(kinds, F.col("name") == F.col("__deny_name"), "inner")
    return hit.select("id", "name", "location", "updated_at", "list_kinds")


def allocation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the allocation report, publish it as a full-refresh snapshot, return what was published."""
    rows = allocation_report_rows(read_rules(spark, source_dir), read_deny(spark, source_dir))
    published = publish_snapshot(rows, job_dir(spark, "allocation_report"))
    return read_published(spark, published)


def allocation_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the allocation report as header-first CSV, replacing the previous export; return it read back."""
    rows = allocation_report_rows(read_rules(spark, source_dir), read_deny(spark, source_dir))
    published = export_delimited(rows, job_dir(spark, "allocation_report_export"), ALLOCATION_REPORT_HEADERS)
    return read_published(spark, published).toDF(*ALLOCATION_REPORT_COLUMNS)
