"""Sequences in training order: every id found again, one order however the files are split, resumable shards."""

from __future__ import annotations

import tempfile
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from lodgekit.llm.tokens import PATTERN
from lodgekit.llm.training_order import feistel, resume, write_training_order

# A small made-up table of ranks: all bytes and a few merges.
RANKS = {bytes([b]): b for b in range(256)} | {b"th": 256, b"the": 257, b" the": 258, b"er": 259}
TOKENS, SHARD_ROWS = 16, 10
TEXTS = [None, "", " ", "the other", "ün the ß 😀", "there  the \n the", *(f"the text {i} " * (i % 7) for i in range(60)), "the " * 3000]


@pytest.fixture(scope="module")
def stored(spark):
    """Several files with repeated rows, a row without an id and a column named like one of the result."""
    folder = f"{tempfile.mkdtemp()}/documents"
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "the last", None)]
    spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(3).write.parquet(folder)
    return folder, rows


def _write(spark, folder, key=7):
    out = f"{tempfile.mkdtemp()}/run"
    found = write_training_order(spark.read.parquet(folder), RANKS, key, out, TOKENS, SHARD_ROWS)
    return found, Path(out) / "shards"


def test_every_document_is_found_again(spark, stored):
    folder, rows = stored
    encode = tiktoken.Encoding("made-up", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}).encode_ordinary
    found = _write(spark, folder)[0].collect()
    assert sorted(r["slot"] for r in found) == list(range(len(found)))
    assert sum(r["n_tokens"] < TOKENS for r in found) <= 1
    pieces = []
    for r in found:
        ids = np.frombuffer(r["ids"], "<u2").tolist()
        assert len(ids) == TOKENS and sum(r["lengths"]) == r["n_tokens"]
        at = 0
        for doc_id, start, length in zip(r["doc_ids"], r["doc_starts"], r["lengths"], strict=True):
            pieces.append((-1 if doc_id is None else doc_id, start, ids[at : at + length]))
            at += length
    documents: dict[int, list[int]] = {}
    for doc_id, _, ids in sorted(pieces, key=lambda p: p[:2]):
        documents.setdefault(doc_id, []).extend(ids)
    repeated = encode(TEXTS[3]) + [len(RANKS)]
    assert len(documents.pop(3)) == 2 * len(repeated)
    assert documents == {
        -1 if i is None else i: [*encode(text or ""), len(RANKS)] for i, text, _ in rows if i != 3
    }


def test_order_does_not_depend_on_splits(spark, stored):
    first = {r["slot"]: r["ids"] for r in _write(spark, stored[0])[0].collect()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        again = {r["slot"]: r["ids"] for r in _write(spark, stored[0])[0].collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert again == first
    assert {r["slot"]: r["ids"] for r in _write(spark, stored[0], key=8)[0].collect()} != first


def test_shards_are_of_equal_size_in_order_and_resumable(spark, stored):
    found, folder = _write(spark, stored[0])
    files = sorted(folder.glob("*.parquet"))
    slots = [pq.ParquetFile(f).read(["slot"])["slot"].to_pylist() for f in files]
    assert [s for file in slots for s in file] == list(range(found.count()))
    assert {len(s) for s in slots[:-1]} == {SHARD_ROWS} and len(files) > 5
    assert sorted(r["slot"] for r in resume(found, 37).collect()) == list(range(37, found.count()))


def test_empty_table(spark):
    folder = f"{tempfile.mkdtemp()}/documents"
    spark.createDataFrame([], "doc_id long, text string").write.parquet(folder)
    assert _write(spark, folder)[0].collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_feistel_is_a_permutation(size):
    assert sorted(feistel(np.arange(size), size, 5)) == list(range(size))
