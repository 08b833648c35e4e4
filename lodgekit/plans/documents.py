"""Audits of the JSON label documents stored on rule rows.

Per-row views (labels, display text, tokens, fan-out, gates) apply the label
walk to each row; the walk decodes each distinct document once per Arrow batch.
Views over distinct documents (label paths, deep documents, spelling variants)
aggregate first, so the Python walk runs once per distinct text and a document
shared by a large share of the rows costs one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions import labels as L
from lodgekit.functions.text import normalise_name
from lodgekit.operators.reshape import fan_out
from lodgekit.plans.allocation import active_rows, report_rules
from lodgekit.session import job_dir
from lodgekit.sinks.snapshot import publish_snapshot, read_published
from lodgekit.sources.tables import read_deny, read_rules

JSON_COLUMNS = ["location", "location_type", "booking_type"]
DEEP_DOCUMENT_DEPTH = 4


def _unpivot(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, column) with ``column_name`` and ``value``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return df.select(*keep, F.inline(pairs))


# ---------------------------------------------------------------- per-row views


def location_label_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rule row's location labels as an array, in document order with repeats."""
    return read_rules(spark, source_dir).select("id", "location", L.labels("location").alias("labels"))


def booking_label_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rule row's booking-type labels as an array."""
    return read_rules(spark, source_dir).select("id", "booking_type", L.labels("booking_type").alias("labels"))


def location_label_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rule row's location labels joined by ', ' ('' when there are none)."""
    rules = read_rules(spark, source_dir).select("id", "location", L.labels("location").alias("__labels"))
    return rules.select("id", "location", L.labels_text("__labels").alias("label_text"))


def first_location_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location level: label of the first element of the location-type document."""
    return read_rules(spark, source_dir).select(
        "id", "location_type", L.first_label("location_type").alias("first_type")
    )


def location_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean location tokens per rule row: joined, split at commas, stripped, empties dropped."""
    rules = read_rules(spark, source_dir).select("id", "location", L.labels("location").alias("__labels"))
    return rules.select("id", "location", L.tokens("__labels").alias("tokens"))


def location_fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per location token of each rule row; '' when a row has none."""
    rules = read_rules(spark, source_dir).select("id", "name", "location", L.labels("location").alias("__labels"))
    staged = rules.select("id", "name", "location", L.tokens("__labels").alias("__tokens"))
    return fan_out(staged, "__tokens", "location_name")


def booking_gates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rule row, the share each booking column shows given the row's booking labels."""
    rules = read_rules(spark, source_dir).select(
        "id", "booking_type", "scholar_pct", "wp_pct", "hydra_pct", "coaching_pct",
        L.labels("booking_type").alias("__labels"),
    )
    gates = L.gate_columns("__labels")
    return rules.select("id", "booking_type", *[c.alias(n) for n, c in gates.items()])


# ---------------------------------------------------------------- document audits


def location_label_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every label of each distinct location document with its ordinal and nesting depth."""
    docs = read_rules(spark, source_dir).where(F.col("location").isNotNull()).select("location").distinct()
    paths = docs.select("location", F.inline(L.label_paths("location")))
    return paths.select("location", "ordinal", "depth", "label")


def malformed_rows(rules: DataFrame) -> DataFrame:
    """(id, column_name, value) for every JSON column holding text that is not one JSON value."""
    cells = _unpivot(rules, JSON_COLUMNS, ["id"]).where(F.col("value").isNotNull())
    shaped = cells.select("id", "column_name", "value", L.document_shape_of("value").alias("__shape"))
    return shaped.where(~F.col("__shape.well_formed")).select("id", "column_name", "value")


def malformed_label_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rule rows whose JSON columns are malformed; published as their own table."""
    published = publish_snapshot(malformed_rows(read_rules(spark, source_dir)), job_dir(spark, "malformed_label_documents"))
    return read_published(spark, published)


def deep_label_documents(spark: SparkSession, source_dir: str, depth: int = DEEP_DOCUMENT_DEPTH) -> DataFrame:
    """Distinct documents whose arrays nest deeper than ``depth`` levels, with their row counts."""
    cells = _unpivot(read_rules(spark, source_dir), ["location", "booking_type"], [])
    counted = (
        cells.where(F.col("value").isNotNull())
        .groupBy("column_name", F.col("value").alias("document"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    shaped = counted.select("column_name", "document", "row_count", L.document_shape_of("document").alias("__shape"))
    deep = shaped.where(F.col("__shape.well_formed") & (F.col("__shape.max_depth") > depth))
    return deep.select("column_name", "document", F.col("__shape.max_depth").alias("max_depth"), "row_count")


def _gate_array() -> Column:
    return F.array(*[F.lit(g) for g in L.GATE_LABELS])


def combined_booking_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking labels that look like a gate label but open none (case, spaces, comma-joined)."""
    rules = read_rules(spark, source_dir).select(F.array_distinct(L.labels("booking_type")).alias("__labels"))
    labels = rules.select(F.explode("__labels").alias("label"))
    norm = normalise_name("label")
    pieces = F.transform(F.split(F.col("label"), ","), normalise_name)
    forms = F.array_union(F.array(norm), pieces)
    looks_like_gate = F.exists(_gate_array(), lambda g: F.lower(g) == norm)
    candidates = labels.where(
        ~F.array_contains(_gate_array(), F.col("label")) & (looks_like_gate | F.col("label").contains(","))
    )
    counted = candidates.groupBy("label").agg(F.count(F.lit(1)).alias("row_count"))
    resembles = F.array_sort(F.filter(_gate_array(), lambda g: F.array_contains(forms, F.lower(g))))
    return counted.select("label", "row_count", resembles.alias("resembles"))


def booking_label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many report rules carry each booking label, and whether it opens a gate."""
    rules = report_rules(read_rules(spark, source_dir), read_deny(spark, source_dir))
    labels = rules.select(F.explode(F.array_distinct(L.labels("booking_type"))).alias("booking_label"))
    counted = labels.groupBy("booking_label").agg(F.count(F.lit(1)).alias("rules"))
    return counted.select(
        "booking_label", "rules", F.array_contains(_gate_array(), F.col("booking_label")).alias("opens_gate")
    )


def location_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location texts spelled differently but carrying the same labels, which dedup keeps apart."""
    texts = (
        active_rows(read_rules(spark, source_dir))
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    labelled = texts.select("location", "__rows", L.labels("location").alias("labels")).where(F.size("labels") > 0)
    grouped = labelled.groupBy("labels").agg(
        F.array_sort(F.collect_list("location")).alias("texts"),
        F.sum("__rows").alias("active_rows"),
    )
    return grouped.where(F.size("texts") >= 2).select("labels", "texts", "active_rows")
