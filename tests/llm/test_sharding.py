"""Balance, slots and repeated keys of the shard ring on made-up rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lodgekit.llm.sharding import assign_shards


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_every_row_has_a_slot_and_shards_are_even(spark, shards):
    """A third of the rows share one key, some keys are null, and the input already has a column ``shard``."""
    keys = [5 if i % 3 == 0 else None if i % 50 == 1 else i for i in range(1000)]
    rows = [(k, f"text {i // 2}", 99) for i, k in enumerate(keys)]
    placed = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(4), "doc_id", shards)
    assert placed.columns == ["doc_id", "text", "shard", "slot"]
    slots, found = defaultdict(list), []
    for r in placed.collect():
        slots[r["shard"]].append(r["slot"])
        found.append((r["doc_id"], r["text"]))
    assert sorted(found, key=repr) == sorted([r[:2] for r in rows], key=repr)
    assert set(slots) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = ({r["doc_id"]: r["shard"] for r in assign_shards(rows, "doc_id", n).collect()} for n in (20, 21))
    moved = sum(before[k] != after[k] for k in before) / len(before)
    # Dealing the rows anew would move about 95 percent.
    assert moved < 0.6


def test_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long"), "doc_id", 3).collect() == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(spark.range(3), "id", 0)
