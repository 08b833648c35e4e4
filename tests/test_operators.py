"""Operators on small hand-made frames, against brute force."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lodgekit.operators.components import connected_components
from lodgekit.operators.dedup import cascade_latest, latest_per_key, rank_by_recency, rank_by_recency_split
from lodgekit.operators.enrich import enrich_hierarchy, lookup
from lodgekit.operators.filters import exclude_like, exclude_literals, exclude_values, merge_lists
from lodgekit.operators.prefix import exclusive_running_max
from lodgekit.operators.reshape import fan_out, with_columns
from lodgekit.sinks.snapshot import export_delimited, publish_snapshot, read_published, read_snapshot

from .helpers import as_counter, assert_same_rows, rows_of

SCHEMA = "id string, k string, name string, ts timestamp_ntz"


def _versions(seed: int, n: int = 400):
    rng = random.Random(seed)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        # One key holds about a third of the rows; NULL keys and NULL times appear.
        k = "hot" if rng.random() < 0.33 else rng.choice([None, "a", "b", "c", "d", "e"])
        ts = None if rng.random() < 0.05 else base + timedelta(hours=rng.randrange(0, 24 * 20))
        rows.append((f"id{rng.randrange(60):03d}", k, rng.choice([None, "x", "y", "z", "x "]), ts))
    return rows


def _newest(rows, key_index):
    best = {}
    for r in rows:
        k = r[key_index]
        order = (r[3] is None, r[3] or datetime.min, r[0])
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return [v[1] for v in best.values()]


def test_latest_per_key_matches_brute_force_and_partitioning(spark):
    rows = [r for r in _versions(1) if True]
    # Make (ts, id) unique per key so the newest row is unambiguous.
    rows = list({(r[1], r[3], r[0]): r for r in rows}.values())
    df = spark.createDataFrame(rows, SCHEMA)
    expected = as_counter(_newest(rows, 1))
    for parts in (1, 7):
        got = latest_per_key(df.repartition(parts), ["k"], "ts", "id")
        assert_same_rows(rows_of(got), expected)
    twice = latest_per_key(latest_per_key(df, ["k"], "ts", "id"), ["k"], "ts", "id")
    assert_same_rows(rows_of(twice), expected)


def test_cascade_is_unique_on_both_keys(spark):
    rows = list({(r[1], r[3], r[0]): r for r in _versions(2)}.values())
    out = cascade_latest(spark.createDataFrame(rows, SCHEMA), [["k"], ["name"]], "ts", "id").collect()
    assert len({r["k"] for r in out}) == len(out)
    assert len({r["name"] for r in out}) == len(out)


def test_split_rank_equals_plain_rank(spark):
    rows = _versions(3, 600)
    df = spark.createDataFrame(rows, SCHEMA)
    order = ["id", "name"]
    plain = rank_by_recency(df, ["k"], "ts", order)
    split = rank_by_recency_split(df, ["k"], "ts", order)
    assert split.columns == plain.columns
    assert_same_rows(rows_of(split), rows_of(plain))


def test_exclusive_running_max_matches_brute_force(spark):
    rng = random.Random(4)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(500):
        load = base + timedelta(minutes=rng.randrange(0, 300))
        rows.append((i, load, None if rng.random() < 0.1 else base + timedelta(minutes=rng.randrange(-500, 500))))
    df = spark.createDataFrame(rows, "i int, loaded timestamp_ntz, v timestamp_ntz")
    got = {r["i"]: r["prior"] for r in exclusive_running_max(df, "loaded", "v", "prior", ranges=8).collect()}
    for i, load, _ in rows:
        earlier = [v for _, l2, v in rows if l2 < load and v is not None]
        assert got[i] == (max(earlier) if earlier else None)


def test_components_match_union_find(spark):
    rng = random.Random(5)
    pairs = set()
    for node in range(300):
        for _ in range(rng.randrange(1, 3)):
            # One token is shared by many nodes; most tokens are rare.
            token = "hub" if rng.random() < 0.05 else f"t{rng.randrange(400)}"
            pairs.add((f"n{node:04d}", token))
    df = spark.createDataFrame([(n, t, f"id-{n}") for n, t in pairs], "node string, token string, label string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(df, "node", "token", "label").collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n, t in pairs:
        parent[find(("n", n))] = find(("t", t))
    groups = defaultdict(list)
    for n in {n for n, _ in pairs}:
        groups[find(("n", n))].append(n)
    for members in groups.values():
        least = min(f"id-{m}" for m in members)
        for m in members:
            assert got[m] == (least, len(members))


def test_filters_keep_null_names_and_drop_null_patterns(spark):
    df = spark.createDataFrame([("a",), ("b ",), (None,), ("c",)], "name string")
    deny = spark.createDataFrame([("a",), ("b",), ("a",)], "name string")
    kept = Counter({(None,): 1, ("b ",): 1, ("c",): 1})
    assert rows_of(exclude_values(df, "name", deny)) == kept
    assert rows_of(exclude_literals(df, "name", ["a", "b"])) == kept
    assert rows_of(exclude_like(df, {"name": "%b%"})) == Counter({("a",): 1, ("c",): 1})
    assert rows_of(merge_lists(deny, deny)) == Counter({("a",): 1, ("b",): 1})


def test_lookup_keeps_unmatched_and_multiplies_repeats(spark):
    facts = spark.createDataFrame([("r1", "m1"), ("r2", "m9"), ("r3", None)], "r string, m string")
    dims = spark.createDataFrame([("m1", "A", "c1"), ("m1", "B", "c1")], "uuid string, mname string, city string")
    cities = spark.createDataFrame([("c1", "Town")], "uuid string, cname string")
    out = enrich_hierarchy(facts, [(dims, "m", "uuid", {"mname": "mname", "city": "city"}), (cities, "city", "uuid", {"cname": "cname"})])
    assert rows_of(out, ["r", "mname", "cname"]) == Counter(
        {("r1", "A", "Town"): 1, ("r1", "B", "Town"): 1, ("r2", None, None): 1, ("r3", None, None): 1}
    )
    assert lookup(facts, dims, "m", "uuid", {"mname": "mname"}).count() == 4


def test_fan_out_emits_max_one_and_tokens(spark):
    df = spark.createDataFrame([(1, ["a", "a"]), (2, []), (3, None)], "i int, t array<string>")
    out = with_columns(fan_out(df, "t", "tok"), {"n": F.lit(1)})
    assert rows_of(out, ["i", "tok"]) == Counter({(1, "a"): 2, (2, ""): 1, (3, ""): 1})


def test_snapshot_keeps_previous_until_new_is_complete(spark):
    target = tempfile.mkdtemp(prefix="lodgekit-snap-") + "/t"
    first = publish_snapshot(spark.createDataFrame([(1,), (2,)], "x int"), target)
    assert first.rows == 2
    failing = spark.createDataFrame([(0,), (1,)], "x int").select((F.lit(1) / F.col("x")).cast("int").alias("x"))
    with pytest.raises(Exception):
        publish_snapshot(failing.select(F.assert_true(F.col("x") < 0).cast("int").alias("x")), target)
    assert rows_of(read_snapshot(spark, target)) == Counter({(1,): 1, (2,): 1})
    empty = publish_snapshot(spark.createDataFrame([], "x int"), target)
    assert empty.rows == 0
    assert read_snapshot(spark, target).count() == 0


def test_failed_replay_of_a_version_keeps_its_rows(spark):
    target = tempfile.mkdtemp(prefix="lodgekit-snap-") + "/t"
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    publish_snapshot(rows, target, version="b1")
    with pytest.raises(Exception):
        publish_snapshot(rows.select(F.raise_error(F.lit("stopped")).cast("int").alias("x")), target, version="b1")
    assert rows_of(read_snapshot(spark, target)) == Counter({(1,): 1, (2,): 1})
    publish_snapshot(rows.where("x = 2"), target, version="b1")
    assert rows_of(read_snapshot(spark, target)) == Counter({(2,): 1})


def test_export_round_trips_awkward_values(spark):
    target = tempfile.mkdtemp(prefix="lodgekit-csv-") + "/e"
    rows = [(" lead", "trail ", 1), ('say "hi", ok', "two\nlines", None), ("", None, 3), ("\\N-ish", ",", 0), ("\\N", "\\\\N", 5)]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    back = read_published(spark, export_delimited(df.repartition(3), target, ["A", "B", "N"]))
    assert back.columns == ["A", "B", "N"]
    assert rows_of(back) == as_counter(rows)
    empty = read_published(spark, export_delimited(df.limit(0), target + "-empty", ["A", "B", "N"]))
    assert empty.count() == 0 and empty.columns == ["A", "B", "N"]
