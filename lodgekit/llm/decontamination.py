"""Benchmark decontamination: passages within a few word edits of a benchmark item.

An item of ``n`` words may differ from a passage by ``k`` edits.  Cut into ``k + 1``
pieces, at least one piece then stands in the passage unchanged, whatever the edits
are and wherever they fall.  So every run of words in the documents is looked up
among the pieces of the items, and where one meets, the item is aligned with the text
around it and kept if its exact edit distance is small enough.  No passage within the
distance is missed; an item too short for an edit is its own single piece and is
matched exactly.  The benchmark is taken in blocks of bounded size, each broadcast to
one pass over the documents; no document rows are shuffled.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.corpus import read_table, ship_package
from lodgekit.llm.wordhash import Words, mix

#: Words of a piece that are looked up; the rest of a longer piece is left to the alignment.
PIECE_WORDS = 6
#: Items per pass over the documents.
BLOCK_ITEMS = 20_000
#: Largest edit distance, as a share of the item's words.
MOST_EDITS = 0.2
#: Places aligned at once, and cells of their common table; they bound a worker's memory only.
BATCH_PLACES, BATCH_CELLS = 1 << 18, 1 << 17


def run_keys(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For 1, 2, ... ``longest`` words, the keys of the runs of so many words from each word on."""
    key = np.zeros(len(words), np.uint64)
    for n in range(min(longest, len(words))):
        key = mix(key[: len(words) - n] * np.uint64(0x9E3779B97F4A7C15) + words[n:])
        yield n + 1, key


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into some run of ``text``, and that run's ends."""
    n = len(text)
    row, begin = np.zeros(n + 1, np.int64), np.arange(n + 1)
    order = np.arange(n + 1)
    for i, word in enumerate(item, 1):
        change = row[:-1] + (text != word)
        drop = row[1:] + 1
        best, source = np.minimum(change, drop), np.where(change <= drop, begin[:-1], begin[1:])
        cost, source = np.append(i, best), np.append(begin[0], source)
        # Insertions run along the row: a prefix minimum of cost minus position.
        least = np.minimum.accumulate(cost - order)
        behind = np.maximum.accumulate(np.where(cost - order == least, order, 0))
        row, begin = least + order, source[behind]
    end = int(np.argmin(row))
    return int(row[end]), int(begin[end]), end


class _Items:
    """One block of benchmark items, ready to be probed."""

    def __init__(self, ids: list, texts: list[str | None], most_edits: float):
        self.ids = ids
        held = Words([t or "" for t in texts])
        self.hashes, self.starts, self.sizes = held.hashes, held.bounds[:-1], np.diff(held.bounds)
        self.edits = (most_edits * self.sizes).astype(np.int64)
        pieces = defaultdict(list)
        for item, (size, edits) in enumerate(zip(self.sizes.tolist(), self.edits.tolist(), strict=True)):
            for begin, end in pairwise(size * k // (edits + 1) for k in range(edits + 2)):
                if end > begin:
                    pieces[min(end - begin, PIECE_WORDS)].append((item, begin))
        self.longest = max(pieces, default=0)
        self.pieces = {}
        for size, key in run_keys(held.hashes, self.longest):
            if size in pieces:
                item, offset = np.array(pieces[size], np.int64).T
                keys = key[self.starts[item] + offset]
                order = np.argsort(keys, kind="stable")
                seen = np.zeros(1 << 22, bool)
                seen[keys >> np.uint64(42)] = True
                self.pieces[size] = keys[order], item[order], offset[order], seen

    def places(self, held: Words) -> Iterator[np.ndarray]:
        """Batches of ``(text, item, word the item would start at)`` where a piece of the item stands in the text."""
        for size, key in run_keys(held.hashes, self.longest):
            if size not in self.pieces:
                continue
            keys, items, offsets, seen = self.pieces[size]
            at = np.flatnonzero(seen[key >> np.uint64(42)])
            text = np.searchsorted(held.bounds, at, "right") - 1
            inside = at + size <= held.bounds[text + 1]
            at, text = at[inside], text[inside]
            low = np.searchsorted(keys, key[at], "left")
            count = np.searchsorted(keys, key[at], "right") - low
            total = np.cumsum(count)
            for done in range(0, int(total[-1]) if len(total) else 0, BATCH_PLACES):
                nth = np.arange(done, min(done + BATCH_PLACES, int(total[-1])))
                run = np.searchsorted(total, nth, "right")
                entry = low[run] + nth - (total[run] - count[run])
                batch = np.stack([text[run], items[entry], at[run] - offsets[entry]])
                batch = batch[:, np.lexsort(batch)]
                yield batch[:, np.append(True, (batch[:, 1:] != batch[:, :-1]).any(0))]

    def near(self, held: Words, text: np.ndarray, item: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, begin, end)`` of the stretches of text that hold their item within its edits."""
        order = np.argsort(-self.sizes[item], kind="stable")
        text, item, first = text[order], item[order], first[order]
        sizes, edits = self.sizes[item], self.edits[item]
        begins = np.maximum(first - edits, held.bounds[text])
        ends = np.minimum(first + sizes + edits, held.bounds[text + 1])
        padded = np.append(held.hashes, np.uint64(0))
        a = 0
        while a < len(item):
            width = int(sizes[a] + 2 * edits[a])
            b = min(len(item), a + max(1, BATCH_CELLS // width))
            at = begins[a:b] + np.arange(width)[:, None]
            words = padded[np.where(at < ends[a:b], at, len(held.hashes))]
            order = np.arange(width + 1, dtype=np.int32)[:, None]
            row = np.zeros((width + 1, b - a), np.int32)
            # Longest items come first, so those with words left are always the first columns.
            for i in range(int(sizes[a])):
                left = int(np.searchsorted(-sizes[a:b], -i, "left"))
                old = row[:, :left]
                new = np.empty_like(old)
                new[0] = i + 1
                word = self.hashes[self.starts[item[a : a + left]] + i]
                np.minimum(old[:-1] + (words[:, :left] != word), old[1:] + 1, out=new[1:])
                row[:, :left] = np.minimum.accumulate(new - order, axis=0) + order
            for k in np.flatnonzero(row.min(axis=0) <= edits[a:b]) + a:
                yield int(text[k]), int(item[k]), int(begins[k]), int(ends[k])
            a = b

    def probe(self, held: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text, item, first word, end word, edits)`` of each item's occurrences, which do not overlap."""
        stretches = defaultdict(set)
        for batch in self.places(held):
            for text, item, a, b in self.near(held, *batch):
                stretches[text, item].add((a, b))
        for (text, item), around in sorted(stretches.items()):
            base = int(held.bounds[text])
            for begin, end, edits in self.occurrences(item, held.hashes, around):
                yield text, item, begin - base, end - base, edits

    def occurrences(self, item: int, hashes: np.ndarray, around: set[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """``(begin, end, edits)`` of the item in these stretches, the closest first served."""
        words = self.hashes[self.starts[item] : self.starts[item] + self.sizes[item]]
        runs, kept = [], []

        def align(a: int, b: int) -> None:
            if b - a >= len(words) - self.edits[item]:
                edits, begin, end = edit_distance(words, hashes[a:b])
                if edits <= self.edits[item]:
                    heappush(runs, (edits, a + begin, a + end, a, b))

        for a, b in around:
            align(a, b)
        while runs:
            edits, begin, end, a, b = heappop(runs)
            k = bisect(kept, (begin, end, edits))
            taken = next((r for r in kept[max(k - 1, 0) : k + 1] if r[0] < end and begin < r[1]), None)
            if taken is None:
                kept.insert(k, (begin, end, edits))
            else:
                # Another occurrence may still stand beside the one that took these words.
                align(a, min(b, taken[0])), align(max(a, taken[1]), b)
        return kept


def find_benchmark(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """``(doc_id, item_id, first_word, end_word, edits)`` of each benchmark passage found in ``docs``.

    A passage is a run of words at most ``most_edits`` (below 1) of the item's words
    away from it.  Words are lower-cased runs between ASCII white space.  Null and
    empty texts and items match nothing; repeated rows are each reported; an empty
    benchmark gives an empty result.  The items are read to the driver block by block.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text").where(F.length("text") > 0)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id long, first_word int, end_word int, edits int"
    items = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("long"), "text")

    def one_pass(ids: list, texts: list) -> DataFrame:
        block = spark.sparkContext.broadcast((ids, texts))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            probe = _Items(*block.value, most_edits)
            for batch in batches:
                for at, held in Words.parts(batch.column(1)):
                    found = list(probe.probe(held))
                    if found:
                        text, item, first, end, edits = (list(c) for c in zip(*found, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column(0).take(pa.array([at + t for t in text])),
                                pa.array([probe.ids[i] for i in item], pa.int64()),
                                pa.array(first, pa.int32()),
                                pa.array(end, pa.int32()),
                                pa.array(edits, pa.int32()),
                            ],
                            ["doc_id", "item_id", "first_word", "end_word", "edits"],
                        )

        return rows.mapInArrow(run, schema)

    passes, ids, texts = [], [], []
    for row in items.toLocalIterator():
        ids.append(row["item_id"]), texts.append(row["text"])
        if len(ids) == BLOCK_ITEMS:
            passes, ids, texts = [*passes, one_pass(ids, texts)], [], []
    if ids:
        passes.append(one_pass(ids, texts))
    return reduce(DataFrame.unionAll, passes) if passes else spark.createDataFrame([], schema)


#: A document is dropped for passages of so many words; shorter ones, such as a one-word answer, occur in any text.
LEAST_DROPPED_WORDS = 5


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage of ``LEAST_DROPPED_WORDS`` words or more."""
    long_enough = F.col("end_word") - F.col("first_word") >= LEAST_DROPPED_WORDS
    found = find_benchmark(docs, benchmark).where(long_enough).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in the documents, with its place and edit distance."""
    return find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
