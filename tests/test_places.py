"""Rules in force and stale places against plain Python over the same tables."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from lodgekit.functions.labels import extract_labels
from lodgekit.plans import places

from . import bruteforce
from .helpers import as_counter, assert_same_rows, rows_of

GATES = {"scholar_pct": "Scholar", "wp_pct": "Working Professional", "hydra_pct": "Hydra", "coaching_pct": "Coaching"}


def _objects(text):
    """Every object met in arrays of a JSON text, in any order."""
    try:
        waiting = [json.loads(text)] if text is not None else []
    except ValueError:
        return []
    found = []
    while waiting:
        item = waiting.pop()
        if isinstance(item, list):
            waiting += item
        elif isinstance(item, dict):
            found.append(item)
    return found


def _live(source):
    def is_live(r):
        name, core = r["residence_name"], r["core_residence_name"]
        return name is not None and core is not None and "Dropped" not in name and not core.endswith("Dropped")

    return [r for r in bruteforce.load(source, "residences") if is_live(r)]


def _rules(source):
    return bruteforce.not_denied(bruteforce.load(source, "allocation_rules"), bruteforce.load(source, "deny_names"))


def _in_force(source):
    """``uuid -> (level, rule or None, residence)``."""
    naming, cities = defaultdict(list), defaultdict(set)
    for rule in _rules(source):
        for value in {o["value"] for o in _objects(rule["location"]) if isinstance(o.get("value"), str)}:
            naming[value].append(rule)
    for m in bruteforce.load(source, "micromarkets"):
        cities[m["uuid"]].add(m["city_id"])
    found = {}
    for r in _live(source):
        levels = {
            "residence": [r["uuid"]],
            "micromarket": [r["micromarket_id"]],
            "city": cities[r["micromarket_id"]],
            "all": ["ALL"],
        }
        for level, ids in levels.items():
            rules = [rule for i in ids if i is not None for rule in naming[i]]
            if rules:
                best = max(rules, key=lambda x: (x["updated_at"] is None, x["updated_at"] or datetime.min, x["id"], x["location"] or ""))
                found[r["uuid"]] = level, best, r
                break
        else:
            found[r["uuid"]] = "none", None, r
    return found


def _shares(rule):
    booking = extract_labels(rule["booking_type"])
    return "S21" in booking, [rule[column] if label in booking else None for column, label in GATES.items()]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def test_rule_in_force(spark, source):
    expected = []
    for uuid, (level, rule, _) in _in_force(source).items():
        s21, shares = (None, [None] * 4) if rule is None else _shares(rule)
        expected.append((uuid, level, rule and rule["id"], rule and rule["name"], s21, *shares))
    assert_same_rows(rows_of(places.residence_rule_in_force(spark, source)), as_counter(expected))


def test_city_beds(spark, source):
    cities, names = defaultdict(set), defaultdict(set)
    for m in bruteforce.load(source, "micromarkets"):
        cities[m["uuid"]] |= {m["city_id"]} - {None}
    for c in bruteforce.load(source, "cities"):
        names[c["uuid"]] |= {c["city_name"]} - {None}
    sums = defaultdict(lambda: [0] * 4 + [Decimal(0)] * 4)
    for level, rule, residence in _in_force(source).values():
        beds = int(residence["bed_count"] or 0)
        s21, shares = (False, [None] * 4) if rule is None else _shares(rule)
        values = [1, beds, beds * (level == "none"), beds * s21, *[beds * Decimal(s or 0) / 100 for s in shares]]
        for city in cities[residence["micromarket_id"]] or {None}:
            sums[city] = [a + b for a, b in zip(sums[city], values, strict=True)]
    expected = [(city, tuple(sorted(names[city])), *v[:4], *[f"{x:.4f}" for x in v[4:]]) for city, v in sums.items()]
    got = [
        (r["city_id"], tuple(r["city_names"]), *list(r)[2:6], *[f"{x:.4f}" for x in list(r)[6:]])
        for r in places.city_beds_by_booking_type(spark, source).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_stale_places(spark, source):
    names, others = defaultdict(set), set()
    for table, name in (("residences", "residence_name"), ("micromarkets", "micromarket_name"), ("cities", "city_name")):
        for r in bruteforce.load(source, table):
            names[r["uuid"]].add(r[name])
            if table != "residences":
                others.add(r["uuid"])
    live = {r["uuid"] for r in _live(source)}
    expected = set()
    for rule in _rules(source):
        for o in _objects(rule["location"]):
            value, label = o.get("value"), o.get("label")
            if not isinstance(value, str) or not isinstance(label, str) or value == "ALL":
                continue
            known = names.get(value)
            if known is None:
                problem = "unknown"
            elif value not in others and value not in live:
                problem = "dropped"
            elif label.strip() not in {n.strip() for n in known if n is not None}:
                problem = "renamed"
            else:
                continue
            expected.add((rule["id"], rule["location"], value, label, problem, tuple(sorted((known or set()) - {None}))))
    assert_same_rows(rows_of(places.stale_rule_locations(spark, source)), as_counter(expected))


def test_levels_and_problems_on_made_up_rows(spark):
    """A rule at each level, a residence without one, and every kind of stale place."""
    def rule(name, *documents, updated="2025-01-01 00:00:00"):
        return (name, name, datetime.fromisoformat(updated) if updated else None, json.dumps(documents), '["S21", "Hydra"]', *[Decimal("10.00")] * 4)

    columns = "id string, name string, updated_at timestamp_ntz, location string, booking_type string," + ", ".join(
        f"{c} decimal(5,2)" for c in GATES
    )
    rules = [
        rule("home", {"label": "House", "value": "r1"}),
        rule("area", [{"label": " Old Name", "value": "m1"}], {"label": 5, "value": "c1"}),
        rule("area-2", {"label": "Area", "value": "m1"}, updated="2024-01-01 00:00:00"),
        rule("town", {"label": "Town", "value": "c1"}, updated=None),
        rule("lost", {"label": "?", "value": "r9"}, {"label": "Gone", "value": "r4"}, {"value": "r5"}),
    ]
    frame = spark.createDataFrame(rules, columns)
    residences = spark.createDataFrame(
        [("r1", "House", "House", "m1"), ("r2", "B", "B", "m1"), ("r3", "C", "C", "m2"), ("r4", "Gone Dropped", "x", "m1"), ("r5", "E", "E", None)],
        "uuid string, residence_name string, core_residence_name string, micromarket_id string",
    )
    micromarkets = spark.createDataFrame([("m1", "Area", "c2"), ("m2", "Other", "c1")], "uuid string, micromarket_name string, city_id string")
    cities = spark.createDataFrame([("c1", "Town ")], "uuid string, city_name string")
    found = places.rules_in_force(places.rules_by_place(frame), residences.where("uuid < 'r5'"), micromarkets).collect()
    assert {r["uuid"]: (r["level"], r["rule"] and r["rule"]["name"]) for r in found} == {
        "r1": ("residence", "home"), "r2": ("micromarket", "area"), "r3": ("city", "town"), "r4": ("residence", "lost"),
    }
    alone = places.rules_in_force(places.rules_by_place(frame.where("id = 'home'")), residences, micromarkets)
    assert {r["uuid"]: r["level"] for r in alone.collect()} == {"r1": "residence"} | {f"r{i}": "none" for i in range(2, 6)}
    everywhere = spark.createDataFrame([rule("any", {"value": "ALL"})], columns)
    assert {r["level"] for r in places.rules_in_force(places.rules_by_place(everywhere), residences, micromarkets).collect()} == {"all"}
    stale = places.stale_places(frame, places.known_places(residences, micromarkets, cities)).collect()
    assert {(r["rule_id"], r["value"], r["problem"]): r["current_names"] for r in stale} == {
        ("area", "m1", "renamed"): ["Area"], ("lost", "r9", "unknown"): [], ("lost", "r4", "dropped"): ["Gone Dropped"],
    }


def test_rule_reach(spark, source):
    in_force, cities = _in_force(source), defaultdict(set)
    for m in bruteforce.load(source, "micromarkets"):
        cities[m["uuid"]].add(m["city_id"])
    expected = []
    for rule in _rules(source):
        ids = {o["value"] for o in _objects(rule["location"]) if isinstance(o.get("value"), str)}
        covered = sum(
            "ALL" in ids or not ids.isdisjoint({uuid, r["micromarket_id"], *cities[r["micromarket_id"]]} - {None})
            for uuid, (_, _, r) in in_force.items()
        )
        holds = sum(best is not None and best["location"] == rule["location"] for _, best, _ in in_force.values())
        expected.append((rule["location"], rule["id"], rule["name"], covered, holds))
    assert_same_rows(rows_of(places.rule_reach(spark, source)), as_counter(expected))
