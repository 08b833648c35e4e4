"""Removal of long byte strings that an earlier document already holds.

Prefix-free parsing keeps the work near the size of the distinct text.  Rolling
hashes set triggers: the least hash among the grams of every ``MATCH_BYTES``
window.  All windows with one trigger make a phrase, and equal text is cut into
equal phrases wherever it stands.

1. The dictionary: phrases are gathered by their trigger.  A phrase that an
   earlier document holds is removed whole, without looking inside.
2. Phrases that differ but share a trigger and the text on one side of it may
   still share windows.  Only for these are the suffixes put in order, to the depth of
   ``MATCH_BYTES``: equal beginnings meet, and the earliest document keeps them.

Documents are dealt into blocks by number.  A block sends each key once, with its
earliest document, so a passage that a third of all documents share costs one
entry a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.corpus import read_table, ship_package
from lodgekit.llm.wordhash import PART_BYTES, ByteHashes, texts_of

MATCH_BYTES = 50
GRAM_BYTES = 24
SIDE_BYTES = (MATCH_BYTES - GRAM_BYTES) // 2
#: Text of one block; the number of blocks grows with the table.
BLOCK_BYTES = 12 << 20

NO_DOC = np.iinfo(np.int64).max


class _Part:
    """Some documents' bytes, the starts of their windows and the phrases that these form."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        self.data, self.offsets, self.doc_ids = data, offsets, doc_ids
        self.hashes = ByteHashes(data)
        size = np.diff(offsets)
        count = np.maximum(size - MATCH_BYTES + 1, 0)
        doc = np.repeat(np.arange(len(size)), count)
        #: Start of every window that lies inside one document.
        self.starts = offsets[doc] + np.arange(len(doc)) - (np.cumsum(count) - count)[doc]
        self.doc = doc
        if not len(doc):
            self.first = self.last = np.zeros(0, np.int64)
            self.phrase = self.trigger = self.left = self.right = np.zeros(0, np.uint64)
            return
        grams = self.hashes.of(np.arange(len(data) - GRAM_BYTES + 1), GRAM_BYTES)
        # The leftmost least gram of each window: hash above, position below.
        least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
        width, span = 1, MATCH_BYTES - GRAM_BYTES + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        at = (least[self.starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(doc), bool)
        new[1:] = (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])
        #: Phrase ``i`` holds windows ``first[i]`` to ``last[i]``.
        self.first = np.flatnonzero(new)
        self.last = np.append(self.first[1:], len(doc)) - 1
        at = at[self.first]
        self.trigger = grams[at]
        self.phrase = self.hashes.between(self.starts[self.first], self.starts[self.last] + MATCH_BYTES)
        # A shared window reaches SIDE_BYTES beyond the trigger on one side at least.
        begin, end = offsets[:-1][doc[self.first]], offsets[1:][doc[self.first]]
        self.left, self.right = self.phrase.copy(), self.phrase.copy()
        has = at - SIDE_BYTES >= begin
        self.left[has] = self.hashes.of(at[has] - SIDE_BYTES, GRAM_BYTES + SIDE_BYTES)
        has = at + GRAM_BYTES + SIDE_BYTES <= end
        self.right[has] = self.hashes.of(at[has], GRAM_BYTES + SIDE_BYTES)

    def windows(self, phrases: np.ndarray) -> np.ndarray:
        """Numbers of the windows in the given phrases."""
        size = self.last[phrases] - self.first[phrases] + 1
        return np.repeat(self.first[phrases] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def _parts(texts: pa.Table) -> Iterator[_Part]:
    for column, ids in zip(texts["text"].chunks, texts["doc_id"].chunks, strict=True):
        data, offsets = texts_of(column)
        ids, row = ids.to_numpy(zero_copy_only=False), 0
        while row < len(ids):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PART_BYTES, "right")) - 1)
            yield _Part(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], ids[row:end])
            row = end


def _least(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their least document, and a row that holds it."""
    order = np.lexsort((docs, keys))
    keys, first = np.unique(keys[order], return_index=True)
    return keys, docs[order][first], order[first]


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


KEYS_SCHEMA = "bucket int, block int, key binary, left binary, right binary, doc binary"
REPLY_SCHEMA = "block int, kind int, key binary, doc binary, open binary"


def _send(block: int, buckets: int, key: np.ndarray, doc: np.ndarray, near: tuple[np.ndarray, ...] = ()) -> pa.Table:
    """One row for each bucket; ``near`` holds the trigger that decides a phrase's bucket, and its two sides."""
    bucket = ((near[0] if near else key) >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(b, order[i:j]) for b, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if i < j]
    rows = [(b, r[np.argsort(doc[r], kind="stable")]) for b, r in rows]
    return pa.table(
        {
            "bucket": pa.array([b for b, _ in rows], pa.int32()),
            "block": pa.array([block] * len(rows), pa.int32()),
            "key": pa.array([key[r].tobytes() for _, r in rows], pa.binary()),
            # Half a hash will do for the sides: phrases that meet by chance are only looked at more closely.
            **{
                name: pa.array([(side[r] >> np.uint64(32)).astype(np.uint32).tobytes() for _, r in rows], pa.binary())
                if near
                else pa.nulls(len(rows), pa.binary())
                for name, side in zip(("left", "right"), near[1:] or (key, key), strict=True)
            },
            "doc": pa.array([_pack_ascending(doc[r]) for _, r in rows], pa.binary()),
        }
    )


def _pack_ascending(values: np.ndarray) -> bytes:
    """Ascending numbers as the first one and steps of as few bytes as the largest needs."""
    steps = np.diff(values).view(np.uint64)
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not len(steps) or int(steps.max()) < 1 << 8 * w)
    return bytes([width]) + values[:1].tobytes() + steps.astype(f"<u{width}").tobytes()


def _unpack_ascending(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, f"<u{packed[0]}", offset=9).astype(np.int64)
    return np.cumsum(np.concatenate([np.frombuffer(packed[1:9], np.int64), steps]))


def _resolve(kind: int):
    """Answer every block with the keys that earlier documents hold, and those that others nearly share."""

    def run(sent: pa.Table) -> pa.Table:
        blocks = sent["block"].to_pylist()
        key = np.frombuffer(b"".join(sent["key"].to_pylist()), np.uint64)
        doc = np.concatenate([_unpack_ascending(d) for d in sent["doc"].to_pylist()])
        source = np.repeat(np.arange(len(blocks)), [len(k) // 8 for k in sent["key"].to_pylist()])
        keys, least, rows = _least(key, doc)
        is_open = np.zeros(len(keys), bool)
        for side in ("left", "right") if kind == 1 else ():
            hashes = np.frombuffer(b"".join(sent[side].to_pylist()), np.uint32)[rows]
            _, at, phrases = np.unique(hashes, return_inverse=True, return_counts=True)
            is_open |= (phrases > 1)[at]
        here = np.searchsorted(keys, key)
        is_open = is_open[here]
        tell = (least[here] < doc) | is_open
        key, doc, is_open, source = key[tell], least[here][tell], is_open[tell], source[tell]
        ends = np.searchsorted(source, np.arange(len(blocks) + 1))
        rows = [(b, slice(i, j)) for b, i, j in zip(blocks, ends[:-1], ends[1:], strict=True) if i < j]
        return pa.table(
            {
                "block": pa.array([b for b, _ in rows], pa.int32()),
                "kind": pa.array([kind] * len(rows), pa.int32()),
                "key": pa.array([key[r].tobytes() for _, r in rows], pa.binary()),
                "doc": pa.array([doc[r].tobytes() for _, r in rows], pa.binary()),
                "open": pa.array([is_open[r].tobytes() for _, r in rows], pa.binary()),
            }
        )

    return run


def _answers(replies: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = [r for r in replies.to_pylist() if r["kind"] == kind]
    key, doc, is_open = (
        np.frombuffer(b"".join(r[name] for r in rows), of) for name, of in (("key", np.uint64), ("doc", np.int64), ("open", bool))
    )
    order = np.argsort(key)
    return key[order], doc[order], is_open[order]


def _phrases(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Distinct phrases of a block, their least documents, and their triggers with both sides."""
    found = [(p.phrase, p.doc_ids[p.doc[p.first]], p.trigger, p.left, p.right) for p in _parts(texts)]
    phrase, doc, *near = (np.concatenate(c) for c in zip(*found, strict=True))
    phrase, doc, row = _least(phrase, doc)
    return phrase, doc, tuple(n[row] for n in near)


def _open_windows(texts: pa.Table, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Windows that only their own hash can settle, with the least document of the block that holds each."""
    known, held_by, is_open = _answers(replies, 1)
    hashes, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in _parts(texts):
        doc = part.doc_ids[part.doc[part.first]]
        unsettled = (_look_up(known, is_open, part.phrase, 0) > 0) & (_look_up(known, held_by, part.phrase, NO_DOC) >= doc)
        windows = part.windows(np.flatnonzero(unsettled))
        hashes.append(part.hashes.of(part.starts[windows], MATCH_BYTES))
        docs.append(part.doc_ids[part.doc[windows]])
    return _least(np.concatenate(hashes), np.concatenate(docs))[:2]


def _strip(texts: pa.Table, replies: pa.Table) -> Iterator[tuple[int, int, int, int, bytes]]:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` of every document of a block."""
    phrases, phrase_doc, _ = _phrases(texts)
    windows, window_doc = _open_windows(texts, replies)
    known, held_by, is_open = _answers(replies, 1)
    known_windows, window_held_by, _ = _answers(replies, 2)
    for part in _parts(texts):
        doc = part.doc_ids[part.doc[part.first]]
        earliest = np.minimum(_look_up(phrases, phrase_doc, part.phrase, NO_DOC), _look_up(known, held_by, part.phrase, NO_DOC))
        whole = earliest < doc
        some = part.windows(np.flatnonzero(~whole & (_look_up(known, is_open, part.phrase, 0) > 0)))
        hashes = part.hashes.of(part.starts[some], MATCH_BYTES)
        earliest = np.minimum(_look_up(windows, window_doc, hashes, NO_DOC), _look_up(known_windows, window_held_by, hashes, NO_DOC))
        some = some[earliest < part.doc_ids[part.doc[some]]]
        change = np.zeros(len(part.data) + 1, np.int32)
        np.add.at(change, part.starts[part.first[whole]], 1)
        np.add.at(change, part.starts[part.last[whole]] + MATCH_BYTES, -1)
        np.add.at(change, part.starts[some], 1)
        np.add.at(change, part.starts[some] + MATCH_BYTES, -1)
        removed = np.cumsum(change[:-1]) > 0
        for doc_id, a, b in zip(part.doc_ids.tolist(), part.offsets[:-1], part.offsets[1:], strict=True):
            gone = removed[a:b]
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            yield doc_id, int(b - a), int(gone.sum()), spans, part.data[a:b][~gone].tobytes()


def remove_repeated(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row of ``docs``.

    ``kept`` holds the remaining bytes, or null without ``keep_text``.  Null and
    empty texts have none; texts shorter than a match lose nothing.  Rows that
    share a ``doc_id`` keep equal text, since neither is earlier.  Rows without a
    ``doc_id`` are left out: they have no place in the order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    texts = rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text")

    def dictionary(group: pa.Table) -> pa.Table:
        phrase, doc, near = _phrases(group)
        return _send(group["block"][0].as_py(), blocks, phrase, doc, near)

    def suffixes(group: pa.Table, replies: pa.Table) -> pa.Table:
        block = (group if len(group) else replies)["block"][0].as_py()
        windows, doc = _open_windows(group, replies)
        return _send(block, blocks, windows, doc)

    def strip(group: pa.Table, replies: pa.Table) -> pa.Table:
        found = [(d, n, r, s, hashlib.sha256(k).hexdigest(), k if keep_text else None) for d, n, r, s, k in _strip(group, replies)]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    # One plan for all steps: the dealt texts and keys are shuffled once and read again.
    sent = texts.groupBy("block").applyInArrow(dictionary, KEYS_SCHEMA)
    phrases = sent.groupBy("bucket").applyInArrow(_resolve(1), REPLY_SCHEMA)
    by_block = texts.groupBy("block")
    sent = by_block.cogroup(phrases.groupBy("block")).applyInArrow(suffixes, KEYS_SCHEMA)
    windows = sent.groupBy("bucket").applyInArrow(_resolve(2), REPLY_SCHEMA)
    return by_block.cogroup(phrases.unionAll(windows).groupBy("block")).applyInArrow(
        strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once strings of an earlier document are removed."""
    return remove_repeated(read_table(spark, folder, "documents"), keep_text=False).drop("kept")
