"""Golden reports on small made-up tables, one row per trap, and plan shape checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from lodgekit.functions.labels import labels
from lodgekit.plans.allocation import allocation_report_rows
from lodgekit.plans.roster import roster_rows
from lodgekit.schemas import ALLOCATION_RULES, CITIES, DENY_NAMES, MICROMARKETS, RESIDENCES
from lodgekit.sources.tables import conform, read_deny, read_rules

from .helpers import as_counter, assert_same_rows, rows_of

# Made-up rule versions: id, name, status, updated_at, location, location_type, booking_type, shares.
RULES = [
    ("r01", "alpha", "ACTIVE", "2024-01-01", '["North"]', "[]", "[]", 10, 20, 30, 40),
    ("r02", "beta", "ACTIVE", "2024-01-02", '["North"]', "[]", "[]", 10, 20, 30, 40),
    ("r03", "beta", "ACTIVE", "2024-01-03", '[{"label":"East"},{"label":"West, South ,"}]',
     '[{"label":"City"},{"label":"Other"}]', '[{"label":"S21"},{"label":"Scholar"}]', 10, 20, 30, 40),
    ("r04", "beta", "INACTIVE", "2024-01-09", '["Hill"]', "[]", "[]", 10, 20, 30, 40),
    ("r05", "blocked", "ACTIVE", "2024-01-05", '["Lake"]', "[]", "[]", 10, 20, 30, 40),
    ("r06", "gamma", "ACTIVE", "2024-01-04", '["Lake"]', "[]", "[]", 10, 20, 30, 40),
    ("r07", "hidden ", "ACTIVE", "2024-01-01", "not json", "[]", '["Hydra","Coaching"]', 10, 20, None, 40),
    ("r08", None, "ACTIVE", None, '["East",["East"]]', None, '["S21, Scholar"]', 10, 20, 30, 40),
    ("r09", "delta", "ACTIVE", "2024-01-08", '["East",["East"]]', "[]", "[]", 10, 20, 30, 40),
    ("r10", "epsilon", "ACTIVE", "2024-01-02", None, "[]", "[]", 10, 20, 30, 40),
    ("r11", "zeta", "ACTIVE", "2024-01-02", None, '[{"label":"Residence"}]', '{"label":"Working Professional"}', 10, 20, 30, 40),
]

REPORT = [
    ("r03", "beta", 10, 20, 30, 40, "City", "East", "S21, Scholar", "100%", "10.00", "-", "-", "-"),
    ("r03", "beta", 10, 20, 30, 40, "City", "West", "S21, Scholar", "100%", "10.00", "-", "-", "-"),
    ("r03", "beta", 10, 20, 30, 40, "City", "South", "S21, Scholar", "100%", "10.00", "-", "-", "-"),
    ("r07", "hidden ", 10, 20, None, 40, None, "", "Hydra, Coaching", "-", "-", "-", None, "40.00"),
    ("r08", None, 10, 20, 30, 40, None, "East", "S21, Scholar", "-", "-", "-", "-", "-"),
    ("r08", None, 10, 20, 30, 40, None, "East", "S21, Scholar", "-", "-", "-", "-", "-"),
    ("r11", "zeta", 10, 20, 30, 40, "Residence", "", "Working Professional", "-", "-", "20.00", "-", "-"),
]

# Made-up residence master rows: name, core name, category, gender, rooms, beds, micromarket id.
RESIDENCE_ROWS = [
    ("Oak", "Oak", "co-LIVING", "F", 10, 20, "m1"),
    ("Elm", "Dropped Elm", "student pg", "M", 5, 9, "m2"),
    ("Ash dropped", "Ash", None, "M", 1, 2, "m9"),
    ("Fir", "Fir", "PG", "F", 3, 6, None),
    ("Yew", "Yew", "pg", "F", 4, 8, "m3"),
    ("Bay Dropped 2", "Bay", "pg", "F", 1, 1, "m1"),
    ("Box", "Box Dropped", "pg", "F", 1, 1, "m1"),
    (None, "Fig", "pg", "F", 1, 1, "m1"),
    ("Gum", None, "pg", "F", 1, 1, "m1"),
]
MICROMARKET_ROWS = [("m1", "Centre", "c1"), ("m2", "Docks", "c9"), ("m3", "Old Town", "c1"), ("m3", "New Town", "c1")]
CITY_ROWS = [("c1", "Riverton")]

ROSTER = [
    ("Oak", "Oak", "Co-Living", "F", 10, 20, "Centre", "m1", "Riverton"),
    ("Elm", "Dropped Elm", "Student Pg", "M", 5, 9, "Docks", "m2", None),
    ("Ash dropped", "Ash", None, "M", 1, 2, None, "m9", None),
    ("Fir", "Fir", "Pg", "F", 3, 6, None, None, None),
    ("Yew", "Yew", "Pg", "F", 4, 8, "Old Town", "m3", "Riverton"),
    ("Yew", "Yew", "Pg", "F", 4, 8, "New Town", "m3", "Riverton"),
]


def _rules(spark):
    raw = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[3], *r[4:]) for r in RULES],
        "id string, name string, status string, updated_at string, loaded_at string, location string, "
        "location_type string, booking_type string, scholar_pct int, wp_pct int, hydra_pct int, coaching_pct int",
    ).withColumn("loaded_at", F.coalesce("loaded_at", F.lit("2024-02-01")))
    return conform(raw, ALLOCATION_RULES)


def test_golden_allocation_report(spark):
    deny = conform(spark.createDataFrame([("blocked", "city"), ("hidden", "residence")], "name string, list_kind string"), DENY_NAMES)
    got = allocation_report_rows(_rules(spark), deny)
    expected = [row[:2] + tuple(Decimal(v) if v is not None else None for v in row[2:6]) + row[6:] for row in REPORT]
    assert_same_rows(rows_of(got), as_counter(expected))


def test_golden_property_roster(spark):
    res = conform(
        spark.createDataFrame([(f"u{i}", *r) for i, r in enumerate(RESIDENCE_ROWS)],
                              "uuid string, residence_name string, core_residence_name string, residence_category string, "
                              "estate_gender string, room_count int, bed_count int, micromarket_id string"),
        RESIDENCES,
    )
    mms = conform(spark.createDataFrame(MICROMARKET_ROWS, "uuid string, micromarket_name string, city_id string"), MICROMARKETS)
    cities = conform(spark.createDataFrame(CITY_ROWS, "uuid string, city_name string"), CITIES)
    assert_same_rows(rows_of(roster_rows(res, mms, cities)), as_counter(ROSTER))


def test_report_plan_is_pruned_limited_and_runs_python_once(spark, sf001):
    plan = allocation_report_rows(read_rules(spark, sf001), read_deny(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "EqualTo(status,ACTIVE)" in plan
    assert plan.count("ArrowEvalPython") == 1


def test_roster_plan_has_no_python_and_pushes_markers(spark, sf001):
    from lodgekit.sources.tables import read_cities, read_micromarkets, read_residences

    df = roster_rows(read_residences(spark, sf001), read_micromarkets(spark, sf001), read_cities(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "Contains(residence_name" in plan and "EndsWith(core_residence_name" in plan


def test_labels_over_rule_table_need_no_shuffle(spark, sf001):
    plan = read_rules(spark, sf001).select(labels("location"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
