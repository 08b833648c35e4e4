"""Packed sequences: nothing lost, every limit kept, little padding, on made-up examples."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodgekit.llm.packing import TOKENIZER_FILE, Limits, pack_examples, packed_documents


def _examples(spark, seed, count, longest):
    """Made-up chat examples: a prompt without loss, then an answer that bears it."""
    draw = random.Random(seed)
    rows = []
    for key in range(count):
        size = draw.choice([0, 1, 2, 5, longest // 3, longest])
        prompt = draw.randint(0, size)
        ids = np.array([key * 100_000 + i for i in range(size)], "<u4").tobytes()
        rows.append((key, ids, bytes([0] * prompt + [1] * (size - prompt)) if key % 3 else None))
    rows.append((count, None, None))
    return rows, spark.createDataFrame(rows, "key long, ids binary, scored binary").repartition(2)


@pytest.mark.parametrize("cut", [True, False])
@pytest.mark.parametrize("limits", [Limits(64, 4, 64), Limits(64, 64, 20), Limits(50, 3, 7), Limits(1, 1, 1)])
def test_examples_are_packed_whole_within_the_limits(spark, limits, cut):
    rows, examples = _examples(spark, 4, 700, 150)
    found = defaultdict(list)
    sequences = pack_examples(examples, limits, cut).collect()
    assert len({s["sequence_id"] for s in sequences}) == len(sequences)
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert 0 < len(ids) <= limits.tokens
        assert len(sequence["parts"]) <= limits.segments
        assert len(sequence["scored"]) == len(ids)
        assert sum(sequence["scored"]) <= limits.scored
        if cut:
            assert len(ids) == limits.tokens or len(ids).bit_count() == 1
        at = 0
        for part in sequence["parts"]:
            assert part["offset"] == at
            at += part["length"]
            span = slice(part["offset"], at)
            found[part["key"]].append((part["start"], ids[span].tobytes(), bytes(sequence["scored"])[span], part["example_tokens"]))
        assert at == len(ids)
    for key, ids, scored in rows:
        parts = sorted(found.pop(key, []))
        assert b"".join(p[1] for p in parts) == (ids or b"")
        size = len(ids or b"") // 4
        assert b"".join(p[2] for p in parts) == (bytes(scored) if scored is not None else b"\1" * size)
        assert all(p[3] == size for p in parts)
        if not cut and size <= limits.tokens and sum(scored if scored is not None else [1] * size) <= limits.scored:
            assert len(parts) <= 1
    assert not found


def test_limits_are_used_together(spark):
    """Long prompts and short answers with much loss share sequences, so that few are needed."""
    prompt = (np.zeros(90, "<u4").tobytes(), bytes([0] * 89 + [1]))
    answer = (np.zeros(10, "<u4").tobytes(), bytes([1] * 10))
    rows = [(i, *(prompt if i % 2 else answer)) for i in range(400)]
    examples = spark.createDataFrame(rows, "key long, ids binary, scored binary").coalesce(1)
    assert pack_examples(examples, Limits(100, 2, 11), cut=False).count() == 200


def test_documents(spark, tmp_path):
    """Ids equal the tokenizer library's, every id lies in one part, and columns that clash are ignored."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of the tokenizer files")
    tokenizer = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
    texts = [None, "", " ", "One", "It's  a Tést.\n\nwith\ttabs, é and ́marks 123", "word " * 9000, "x" * 5000, "ΌΣΟΣ Σ", "😀 " * 40]
    rows = [(i, text, "clash") for i, text in enumerate(texts * 3)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    parts, lengths = defaultdict(list), defaultdict(int)
    for row in packed_documents(spark, str(tmp_path), folder).collect():
        parts[row["doc_id"]].append(row)
        lengths[row["sequence_id"]] += row["length"]
    for key, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for row in sorted(parts[key], key=lambda r: r["start"]):
            assert (row["start"], row["doc_tokens"]) == (at, len(ids))
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"] : at].tobytes())
        assert at == len(ids)
    assert all(size == 2048 or size.bit_count() == 1 for size in lengths.values())
    empty = spark.createDataFrame([], "doc_id long, text string")
    empty.write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert packed_documents(spark, f"{tmp_path}/empty", folder).collect() == []
