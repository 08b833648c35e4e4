"""The property roster and the audits of the residence hierarchy.

The roster lists every live residence with its title-cased category, its
micromarket's name and its city's name.  A residence is decommissioned when its
name contains ``Dropped`` or its core residence name ends with ``Dropped``
(both case-sensitive, on the raw text; a NULL in either column also drops it).
Residences are left-joined to micromarkets and then to cities, so unmatched
rows stay and a key repeated in a master multiplies rows, as the warehouse
would.

The masters are small and fixed in size, so Spark broadcasts them by their
measured size and the roster runs as a single map-only stage over the
residences; the aggregates below add one shuffle each on their group keys, with
partial aggregation on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions.labels import strip_space
from lodgekit.functions.text import title_case
from lodgekit.operators.enrich import enrich_hierarchy, lookup
from lodgekit.operators.filters import exclude_like
from lodgekit.schemas import PROPERTY_ROSTER_COLUMNS
from lodgekit.session import job_dir
from lodgekit.sinks.snapshot import export_delimited, publish_snapshot, read_published
from lodgekit.sources.tables import read_cities, read_micromarkets, read_residences

# Decommission markers: substring of the name, suffix of the core name.
DROPPED_PATTERNS = {"residence_name": "%Dropped%", "core_residence_name": "%Dropped"}


# ---------------------------------------------------------------- stages


def live(residences: DataFrame) -> DataFrame:
    """Residences not marked as dropped; NULL in either tested column drops the row."""
    return exclude_like(residences, DROPPED_PATTERNS)


def with_hierarchy(residences: DataFrame, micromarkets: DataFrame, cities: DataFrame) -> DataFrame:
    """Residences left-joined to micromarket, then through its city id to city."""
    return enrich_hierarchy(
        residences,
        [
            (micromarkets, "micromarket_id", "uuid", {"micromarket_name": "micromarket_name", "city_id": "city_id"}),
            (cities, "city_id", "uuid", {"city_name": "city_name"}),
        ],
    )


def roster_rows(residences: DataFrame, micromarkets: DataFrame, cities: DataFrame) -> DataFrame:
    """The property roster as a lazy DataFrame, in published column order."""
    enriched = with_hierarchy(live(residences), micromarkets, cities)
    return enriched.select(
        "residence_name",
        "core_residence_name",
        title_case("residence_category").alias("residence_category"),
        F.col("estate_gender").alias("gender"),
        "room_count",
        "bed_count",
        "micromarket_name",
        "micromarket_id",
        "city_name",
    )


def roster_for(spark: SparkSession, source_dir: str) -> DataFrame:
    """The roster rows over the three masters in ``source_dir``, unpublished."""
    return roster_rows(
        read_residences(spark, source_dir),
        read_micromarkets(spark, source_dir),
        read_cities(spark, source_dir),
    )


def _sum_or_null(column: str) -> F.Column:
    # sum() ignores NULLs and is NULL when every value is NULL.
    return F.sum(column).cast("bigint")


# ---------------------------------------------------------------- published jobs


def publish_roster(spark: SparkSession, source_dir: str):
    """Publish the roster as a full-refresh snapshot; the row count is observed during the write."""
    return publish_snapshot(roster_for(spark, source_dir), job_dir(spark, "property_roster"))


def property_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the property roster and return the rows as published."""
    return read_published(spark, publish_roster(spark, source_dir))


def property_roster_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the roster and report the number of rows that run published."""
    published = publish_roster(spark, source_dir)
    return spark.createDataFrame([(published.rows,)], "published_rows bigint")


def property_roster_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the roster as header-first CSV, replacing the previous export; return it read back."""
    published = export_delimited(
        roster_for(spark, source_dir), job_dir(spark, "property_roster_export"), PROPERTY_ROSTER_COLUMNS
    )
    return read_published(spark, published)


# ---------------------------------------------------------------- residence audits


def live_residences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residence rows not marked as dropped, every column, repeats kept."""
    return live(read_residences(spark, source_dir))


def dropped_residences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residence rows the roster leaves out, with the marker (or NULL) that caused it."""
    res = read_residences(spark, source_dir)
    flagged = res.select(
        "uuid",
        "residence_name",
        "core_residence_name",
        F.col("residence_name").contains("Dropped").alias("name_dropped"),
        F.col("core_residence_name").endswith("Dropped").alias("core_dropped"),
    )
    both_false = (F.col("name_dropped") == F.lit(False)) & (F.col("core_dropped") == F.lit(False))
    return flagged.where(~F.coalesce(both_false, F.lit(False)))


def residence_micromarket_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every residence row with the micromarket rows its id points to, unmatched kept."""
    res = read_residences(spark, source_dir)
    joined = lookup(
        res,
        read_micromarkets(spark, source_dir),
        "micromarket_id",
        "uuid",
        {"micromarket_name": "micromarket_name", "city_id": "city_id"},
    )
    return joined.select("uuid", "residence_name", "micromarket_id", "micromarket_name", "city_id")


def residence_city_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every residence row enriched through micromarket to city, unmatched rows kept."""
    joined = with_hierarchy(
        read_residences(spark, source_dir),
        read_micromarkets(spark, source_dir),
        read_cities(spark, source_dir),
    )
    return joined.select("uuid", "residence_name", "micromarket_id", "micromarket_name", "city_id", "city_name")


def residence_category_title_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw category with its title-cased form and how many residence rows use it."""
    counts = read_residences(spark, source_dir).groupBy("residence_category").agg(F.count(F.lit(1)).alias("residence_rows"))
    return counts.select("residence_category", title_case("residence_category").alias("title_category"), "residence_rows")


def orphan_micromarket_residences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residences whose micromarket id matches no micromarket, flagging near matches."""
    res = read_residences(spark, source_dir).where(F.col("micromarket_id").isNotNull())
    mms = read_micromarkets(spark, source_dir)
    orphans = res.join(mms.select(F.col("uuid").alias("__mm")), F.col("micromarket_id") == F.col("__mm"), "left_anti")
    # Distinct folded ids, so the left join below cannot multiply rows.
    folded = mms.select(F.lower(strip_space("uuid")).alias("__folded")).distinct()
    flagged = orphans.join(folded, F.lower(strip_space("micromarket_id")) == F.col("__folded"), "left")
    one_per_uuid = flagged.select(
        "uuid", "residence_name", "micromarket_id", F.col("__folded").isNotNull().alias("near_match")
    )
    # Rows sharing a uuid are copies, so one row per uuid loses nothing.
    return one_per_uuid.dropDuplicates(["uuid"])


def duplicate_micromarket_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Micromarket ids found on two or more rows, which multiply roster rows."""
    mms = read_micromarkets(spark, source_dir)
    grouped = mms.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_set("micromarket_name")).alias("names"),
        F.array_sort(F.collect_set("city_id")).alias("city_ids"),
    )
    return grouped.where(F.col("row_count") >= 2)


def micromarkets_without_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Micromarket rows whose city id is NULL ('missing') or matches no city ('unknown')."""
    mms = read_micromarkets(spark, source_dir)
    cities = read_cities(spark, source_dir).select(F.col("uuid").alias("__city"))
    unmatched = mms.join(cities, F.col("city_id") == F.col("__city"), "left_anti")
    reason = F.when(F.col("city_id").isNull(), "missing").otherwise("unknown")
    return unmatched.select("uuid", "micromarket_name", "city_id", reason.alias("reason"))


def residence_capacity_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residences with missing, non-positive, or beds-below-rooms counts; first issue wins."""
    res = read_residences(spark, source_dir)
    rooms, beds = F.col("room_count"), F.col("bed_count")
    issue = (
        F.when(rooms.isNull() | beds.isNull(), "missing")
        .when((rooms <= 0) | (beds <= 0), "non_positive")
        .when(beds < rooms, "beds_below_rooms")
    )
    flagged = res.select("uuid", "room_count", "bed_count", issue.alias("issue")).where(F.col("issue").isNotNull())
    # Rows sharing a uuid are copies, so one row per uuid loses nothing.
    return flagged.dropDuplicates(["uuid"])


# ---------------------------------------------------------------- roster summaries


def roster_capacity_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows, distinct residences, rooms and beds per city."""
    return roster_for(spark, source_dir).groupBy("city_name").agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.count_distinct("residence_name").alias("residences"),
        _sum_or_null("room_count").alias("rooms"),
        _sum_or_null("bed_count").alias("beds"),
    )


def roster_capacity_by_micromarket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows, distinct residences, rooms and beds per (micromarket id, name, city)."""
    return roster_for(spark, source_dir).groupBy("micromarket_id", "micromarket_name", "city_name").agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.count_distinct("residence_name").alias("residences"),
        _sum_or_null("room_count").alias("rooms"),
        _sum_or_null("bed_count").alias("beds"),
    )


def roster_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows and beds per city and title-cased category."""
    return roster_for(spark, source_dir).groupBy("city_name", "residence_category").agg(
        F.count(F.lit(1)).alias("roster_rows"),
        _sum_or_null("bed_count").alias("beds"),
    )


def roster_gender_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows and beds per city and raw gender policy, with the share of the city's beds."""
    per = roster_for(spark, source_dir).groupBy("city_name", "gender").agg(
        F.count(F.lit(1)).alias("roster_rows"),
        _sum_or_null("bed_count").alias("beds"),
    )
    # The city total is a window over the already-aggregated rows, so the
    # roster is scanned and shuffled once.
    city_beds = F.sum("beds").over(Window.partitionBy("city_name"))
    share = F.when(city_beds != 0, F.col("beds") / city_beds)
    return per.select("city_name", "gender", "roster_rows", "beds", share.cast("double").alias("bed_share"))


def top_micromarkets_by_beds(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """The micromarkets with most beds in each city (rank by strictly-more beds, ties kept)."""
    roster = roster_for(spark, source_dir).where(F.col("city_name").isNotNull() & F.col("micromarket_id").isNotNull())
    per = roster.groupBy("city_name", "micromarket_id").agg(
        F.coalesce(F.sum("bed_count"), F.lit(0)).cast("bigint").alias("beds"),
        F.array_sort(F.collect_set("micromarket_name")).alias("micromarket_names"),
    )
    ranked = per.withColumn("bed_rank", F.rank().over(Window.partitionBy("city_name").orderBy(F.col("beds").desc())))
    return ranked.where(F.col("bed_rank") <= top).select(
        "city_name", "micromarket_id", "micromarket_names", "beds", F.col("bed_rank").cast("int")
    )


def approx_bed_quantiles_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of beds per roster row, per city.

    ``percentile_approx`` keeps a bounded sketch per group (partial aggregation
    on the map side), with rank error at most n / accuracy.
    """
    roster = roster_for(spark, source_dir).where(F.col("city_name").isNotNull() & F.col("bed_count").isNotNull())
    return roster.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("bed_count", 0.5, 10000).cast("int").alias("p50"),
        F.percentile_approx("bed_count", 0.9, 10000).cast("int").alias("p90"),
    )
