"""Ranks and neighbours over keys that are cut into many ranges."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lodgekit.operators.dedup import rank_by_recency_split, recency_order
from lodgekit.operators.ranges import RANGE, in_ranges, next_in_ranges

START = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def rows():
    """A third of the rows share one location and instant; locations, times and whole rows repeat."""
    draw = random.Random(1)
    hot = [("hot", START, f"id{draw.randint(0, 400):03}") for _ in range(500)]
    others = [
        (draw.choice([None, "", "a", "hot", "z"]), draw.choice([None, START + timedelta(hours=draw.randint(-50, 50))]), f"id{draw.randint(0, 99)}")
        for _ in range(1000)
    ]
    return hot + others


def _frame(spark, rows):
    return spark.createDataFrame(rows, "location string, updated_at timestamp_ntz, id string").repartition(5)


def _recency(row):
    return row[1] is None, row[1] or START, row[2]


@pytest.mark.parametrize("ranges", [1, 16, 200])
def test_ranks_of_a_hot_instant(spark, rows, ranges):
    found = defaultdict(list)
    for r in rank_by_recency_split(_frame(spark, rows), ["location"], ranges=ranges).collect():
        found[r["location"]].append((r["recency_rank"], (r["location"], r["updated_at"], r["id"])))
    expected = defaultdict(list)
    for row in rows:
        expected[row[0]].append(row)
    assert found.keys() == expected.keys()
    for location, ranked in found.items():
        ranked.sort(key=lambda x: x[0])
        assert [rank for rank, _ in ranked] == list(range(1, len(ranked) + 1))
        assert [row for _, row in ranked] == sorted(expected[location], key=_recency, reverse=True)


def test_a_hot_instant_is_spread(spark, rows):
    stored = in_ranges(_frame(spark, rows), ["location"], recency_order(), 16)
    sizes = [r["count"] for r in stored.groupBy(RANGE).count().collect()]
    assert len(sizes) >= 12 and max(sizes) < len(rows) / 5


@pytest.mark.parametrize("ranges", [1, 16, 200])
def test_next_of_each_row(spark, rows, ranges):
    dated = sorted({(r[0] or "-", r[1], r[2]) for r in rows if r[1]})
    order = ["updated_at", "id"]
    stored = in_ranges(_frame(spark, dated), ["location"], [F.col(c) for c in order], ranges)
    found = {(r["location"], r["updated_at"], r["id"]): r["next"] for r in next_in_ranges(stored, ["location"], order, "next").collect()}
    follows = {row: after[1] if after and after[0] == row[0] else None for row, after in zip(dated, [*dated[1:], None], strict=True)}
    assert found == follows
