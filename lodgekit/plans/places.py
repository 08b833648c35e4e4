"""Which allocation rule holds at each residence, and rules that name places the masters no longer know.

A rule's location document names places by id: residences, micromarkets, cities,
or ``ALL``.  For every id only the newest rule that names it can ever apply, so
the rules are first reduced to one row for each id.  Residences then look up their
own id; micromarkets and cities are looked up once for each micromarket, not for
each of its residences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions import labels as L
from lodgekit.plans.allocation import report_rules
from lodgekit.plans.roster import live
from lodgekit.session import materialize, run_dir
from lodgekit.sources.tables import read_cities, read_deny, read_micromarkets, read_residences, read_rules

EVERYWHERE = "ALL"
LEVELS = ["residence", "micromarket", "city", "all"]
SHARES = [column for _, column in L.SHARE_GATES.values()]


def rules_by_place(rules: DataFrame) -> DataFrame:
    """``(place, rule)``: the newest of ``rules`` that names each id.

    ``rule`` starts with the columns that order rules: update time (null newest),
    id, location.
    """
    booking = L.labels("booking_type")
    known = rules.select("id", "name", "updated_at", "location", *SHARES, booking.alias("booking"), L.places("location").alias("places"))
    shares = [F.when(L.has_label("booking", label), F.col(column)).alias(column) for label, column in L.SHARE_GATES.values()]
    rule = F.struct(
        F.col("updated_at").isNull().alias("undated"), "updated_at", "id", "location", "name", L.has_label("booking", "S21").alias("s21"), *shares
    )
    ids = F.array_distinct(F.transform("places", lambda p: p["value"]))
    named = known.select(rule.alias("rule"), F.explode(ids).alias("place")).where("place is not null")
    return named.groupBy("place").agg(F.max("rule").alias("rule"))


def rules_in_force(by_place: DataFrame, residences: DataFrame, micromarkets: DataFrame) -> DataFrame:
    """Each residence with ``level`` and ``rule``: those of the first level at which a rule names it.

    ``by_place`` is read several times, so it should be a stored table.
    """
    areas = residences.select("micromarket_id").where("micromarket_id is not null").distinct()
    of_micromarket = by_place.select(F.col("place").alias("micromarket_id"), F.col("rule").alias("micromarket"))
    of_city = (
        micromarkets.select(F.col("uuid").alias("micromarket_id"), "city_id")
        .join(by_place, F.col("city_id") == F.col("place"))
        .groupBy("micromarket_id")
        .agg(F.max("rule").alias("city"))
    )
    by_area = areas.join(of_micromarket, "micromarket_id", "left").join(of_city, "micromarket_id", "left")
    own = by_place.select(F.col("place").alias("uuid"), F.col("rule").alias("residence"))
    anywhere = by_place.where(F.col("place") == EVERYWHERE).agg(F.max("rule")).scalar()
    found = residences.join(own, "uuid", "left").join(by_area, "micromarket_id", "left").withColumn("all", anywhere)
    level = F.coalesce(*[F.when(F.col(name).isNotNull(), name) for name in LEVELS], F.lit("none"))
    return found.withColumns({"level": level, "rule": F.coalesce(*LEVELS)}).drop(*LEVELS)


def _report_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_rules(read_rules(spark, source_dir), read_deny(spark, source_dir))


def _live_with_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each live residence: repeated rows are copies."""
    by_place = materialize(rules_by_place(_report_rules(spark, source_dir)), f"{run_dir(spark, 'rules-in-force')}/by-place")
    residences = live(read_residences(spark, source_dir)).select("uuid", "micromarket_id", "bed_count").dropDuplicates(["uuid"])
    return rules_in_force(by_place, residences, read_micromarkets(spark, source_dir))


def residence_rule_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each live residence, the rule that applies to it, how it was found, and its open shares."""
    rule = [F.col("rule.id").alias("rule_id"), F.col("rule.name").alias("rule_name")]
    return _live_with_rules(spark, source_dir).select("uuid", "level", *rule, "rule.s21", *[f"rule.{c}" for c in SHARES])


def city_beds_by_booking_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beds of each city by booking type, under the rules in force at its live residences.

    Residences are added up for each micromarket before its cities are looked up;
    one whose micromarket has several cities counts in each.
    """
    beds = F.coalesce("bed_count", F.lit(0)).cast("bigint")

    def where(condition: Column) -> Column:
        return F.sum(F.when(condition, beds).otherwise(0))

    def shared(column: str) -> Column:
        # Whole hundredths of a bed keep the sum exact.
        return F.sum(beds.cast("decimal(12,0)") * F.coalesce(F.col(f"rule.{column}"), F.lit(0).cast("decimal(5,2)")))

    sums = {
        "residences": F.count(F.lit(1)),
        "beds": F.sum(beds),
        "unruled_beds": where(F.col("level") == "none"),
        "s21_beds": where(F.col("rule.s21")),
        **{column.replace("_pct", "_beds"): shared(column) for column in SHARES},
    }
    by_area = _live_with_rules(spark, source_dir).groupBy("micromarket_id").agg(*[c.alias(n) for n, c in sums.items()])
    cities_of = (
        read_micromarkets(spark, source_dir).where("city_id is not null").select(F.col("uuid").alias("micromarket_id"), "city_id").distinct()
    )
    names = read_cities(spark, source_dir).groupBy(F.col("uuid").alias("city_id")).agg(F.array_sort(F.collect_set("city_name")).alias("city_names"))
    by_city = by_area.join(cities_of, "micromarket_id", "left").groupBy("city_id").agg(*[F.sum(n).alias(n) for n in sums])
    shares = [column.replace("_pct", "_beds") for column in SHARES]
    return by_city.join(names, "city_id", "left").select(
        "city_id",
        F.coalesce("city_names", F.array().cast("array<string>")).alias("city_names"),
        *[F.col(n).cast("bigint") for n in sums if n not in shares],
        *[(F.col(n) / 100).cast("decimal(20,4)").alias(n) for n in shares],
    )


def known_places(residences: DataFrame, micromarkets: DataFrame, cities: DataFrame) -> DataFrame:
    """``(value, in_use, names)`` of every id in the masters.

    An id is in use unless it belongs to residences alone and none of them is live.
    """
    masters = (
        residences.select("uuid", F.col("residence_name").alias("name"), F.lit(False).alias("in_use"))
        .unionAll(live(residences).select("uuid", "residence_name", F.lit(True)))
        .unionAll(micromarkets.select("uuid", "micromarket_name", F.lit(True)))
        .unionAll(cities.select("uuid", "city_name", F.lit(True)))
    )
    return masters.groupBy(F.col("uuid").alias("value")).agg(
        F.max("in_use").alias("in_use"), F.array_sort(F.collect_set("name")).alias("names")
    )


def stale_places(rules: DataFrame, known: DataFrame) -> DataFrame:
    """Places named in the rules' locations that are unknown, dropped or renamed in the masters."""
    named = (
        rules.select(F.col("id").alias("rule_id"), "location", F.explode(F.array_distinct(L.places("location"))).alias("place"))
        .select("rule_id", "location", "place.value", "place.label")
        .where((F.col("value") != EVERYWHERE) & F.col("label").isNotNull())
        .distinct()
    )
    current = F.exists("names", lambda name: L.strip_space(name) == L.strip_space("label"))
    problem = (
        F.when(F.col("in_use").isNull(), "unknown").when(~F.col("in_use"), "dropped").when(~current, "renamed")
    )
    names = F.coalesce("names", F.array().cast("array<string>")).alias("current_names")
    found = named.join(known, "value", "left").select("rule_id", "location", "value", "label", problem.alias("problem"), names)
    return found.where("problem is not null")


def stale_rule_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places that the report's rules still name although the masters dropped, renamed or lost them."""
    known = known_places(read_residences(spark, source_dir), read_micromarkets(spark, source_dir), read_cities(spark, source_dir))
    return stale_places(_report_rules(spark, source_dir), known)


def rule_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every report rule, the live residences it covers and those at which it is in force.

    Each residence lies in one micromarket, so a rule's covered micromarkets are
    counted as wholes; residences that it names by themselves are added where their
    micromarket is not covered.
    """
    work = run_dir(spark, "rule-reach")
    rules = materialize(
        _report_rules(spark, source_dir).select(
            "location", "id", "name", F.array_distinct(F.transform(L.places("location"), lambda p: p["value"])).alias("ids")
        ),
        f"{work}/rules",
    )
    found = materialize(_live_with_rules(spark, source_dir).select("uuid", "micromarket_id", "rule.location"), f"{work}/in-force")
    named = rules.select("location", F.explode("ids").alias("place")).where("place is not null")
    sizes = found.groupBy(F.col("micromarket_id").alias("area")).agg(F.count(F.lit(1)).alias("size"))
    in_cities = read_micromarkets(spark, source_dir).select(F.col("uuid").alias("area"), F.col("city_id").alias("place")).distinct()
    areas = (
        named.select("location", F.col("place").alias("area"))
        .unionAll(named.join(in_cities, "place").select("location", "area"))
        .distinct()
        .join(sizes, "area")
    )
    alone = (
        named.join(found.select(F.col("uuid").alias("place"), F.col("micromarket_id").alias("area")), "place")
        .join(areas.select("location", "area"), ["location", "area"], "left_anti")
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    covered = areas.select("location", "size").unionAll(alone).groupBy("location").agg(F.sum("size").alias("covered"))
    in_force = found.where("location is not null").groupBy("location").agg(F.count(F.lit(1)).alias("in_force"))
    everywhere = F.array_contains("ids", EVERYWHERE)
    total = found.agg(F.count(F.lit(1))).scalar()
    return (
        rules.join(covered, "location", "left")
        .join(in_force, "location", "left")
        .select(
            "location",
            F.col("id").alias("rule_id"),
            F.col("name").alias("rule_name"),
            F.when(everywhere, total).otherwise(F.coalesce("covered", F.lit(0))).alias("covered"),
            F.coalesce("in_force", F.lit(0)).alias("in_force"),
        )
    )
