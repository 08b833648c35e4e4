"""Packing of training examples into sequences under several limits at once.

A sequence may hold so many tokens, so many segments (examples or parts of them,
kept apart by the attention mask) and so many tokens that bear loss.  Each
sequence is filled by vector bin packing: of the waiting examples that fit, the
one whose needs point most in the direction of what is left goes in, so none of
the limits is used up while the others stay idle.

Every task packs its own rows and holds a bounded number of waiting examples;
nothing is shuffled, and a task that runs again packs its rows the same way.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgekit.llm.corpus import read_table, ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
#: The id that ends each document.
END = 1
#: Examples that wait in a task for a sequence they suit.
WAITING = 512
#: Words, and stretches of text, that a worker remembers before it starts afresh.
MEMO_WORDS = 600_000

Batches = Iterator[pa.RecordBatch]


def slices(batches: Batches, rows: int = 256) -> Batches:
    """The batches in parts of few rows, so that a task holds few texts and ids at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 128
    scored: int = 2048


@dataclass
class _Example:
    key: object
    ids: np.ndarray
    #: How many ids before each position bear loss.
    scored: np.ndarray
    start: int = 0

    def reach(self, tokens: int, scored: int) -> int:
        """How many ids from ``start`` on fit into both."""
        end = np.searchsorted(self.scored, self.scored[self.start] + scored, "right") - 1
        return int(min(end, self.start + tokens)) - self.start


class Packer:
    """Fills one sequence after another from a bounded set of waiting examples."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.cut = limits, cut
        self.most = np.array([limits.tokens, limits.segments, limits.scored], float)
        self.waiting: list[_Example | None] = [None] * WAITING
        self.needs = np.full((WAITING, 3), np.inf)
        self.free = list(range(WAITING))

    def _place(self, at: int, example: _Example) -> None:
        self.waiting[at] = example
        self.needs[at] = len(example.ids) - example.start, 1, example.scored[-1] - example.scored[example.start]

    def add(self, key: object, ids: np.ndarray, scored: np.ndarray | None) -> Iterator[list[tuple]]:
        """Take in an example; yields the sequences that became ready."""
        before = np.arange(len(ids) + 1) if scored is None else np.r_[0, np.cumsum(scored != 0)]
        example, whole = _Example(key, ids, before), self.limits.tokens
        while len(ids) - example.start >= whole and example.reach(whole, self.limits.scored) == whole:
            yield [(example, example.start, whole)]
            example.start += whole
        if example.start < len(ids):
            self._place(self.free.pop(), example)
            while not self.free:
                yield self.fill()

    def rest(self) -> Iterator[list[tuple]]:
        """The sequences that hold what still waits."""
        while len(self.free) < WAITING:
            yield self.fill()

    def _choose(self, needs: np.ndarray, left: np.ndarray, empty: bool) -> tuple[int, int]:
        """The next example and how many of its ids to take; 0 if the sequence is complete."""
        inside = (needs <= left).all(1)
        if inside.any() and not (self.cut and left[1] == 1):
            towards = np.where(inside[:, None], needs, 0) @ (left / self.most**2)
            at = int(np.where(inside, towards, -1).argmax())
            return at, int(needs[at, 0])
        if self.cut or empty:
            # Nothing fits whole, or only one segment is left: the longest example fills the gap.
            at = int(np.where(np.isfinite(needs[:, 0]), needs[:, 0], -1).argmax())
            if self.waiting[at] is not None and np.isfinite(needs[at, 0]):
                return at, self.waiting[at].reach(int(left[0]), int(left[2]))
        return 0, 0

    def fill(self) -> list[tuple]:
        """``(example, start, length)`` of the parts of one sequence, taken from those waiting."""
        left, needs, parts = self.most.copy(), self.needs.copy(), []
        while left[0] and left[1]:
            at, length = self._choose(needs, left, not parts)
            if not length:
                break
            example = self.waiting[at]
            end = example.start + length
            left -= length, 1, example.scored[end] - example.scored[example.start]
            needs[at] = np.inf
            parts.append((at, length))
        total = sum(length for _, length in parts)
        if self.cut and total < self.limits.tokens:
            # A length that is a power of two needs no padding; what is beyond it waits on.
            spare = total - (1 << total.bit_length() - 1)
            while spare:
                at, length = parts.pop()
                if length > spare:
                    parts.append((at, length - spare))
                spare -= min(spare, length)
        out = []
        for at, length in parts:
            example = self.waiting[at]
            out.append((example, example.start, length))
            if example.start + length < len(example.ids):
                self._place(at, _Example(example.key, example.ids, example.scored, example.start + length))
            else:
                self.waiting[at], self.needs[at] = None, np.inf
                self.free.append(at)
        return out


def pack_examples(examples: DataFrame, limits: Limits = Limits(), cut: bool = True) -> DataFrame:
    """``(sequence_id, ids, scored, parts)``: one row for each packed sequence.

    ``examples`` has ``key``, ``ids`` (unsigned 32-bit integers, little-endian)
    and ``scored`` (one byte for each id, not 0 where it bears loss; null: all
    do).  ``parts`` lists what the sequence holds, in order: the example's key and
    number of ids, the part's start in it, its length and its offset in the
    sequence.  Examples with null or no ids are in no sequence.

    With ``cut``, examples are cut wherever that fills a sequence, and one that
    another limit closes early gets a length that is a power of two.  Without it,
    only an example that exceeds a limit by itself is cut, and sequences may be
    short.
    """
    if min(limits.tokens, limits.segments, limits.scored) < 1:
        raise ValueError("every limit must be at least 1")
    ship_package(examples.sparkSession)
    key_type = examples.schema["key"].dataType.simpleString()

    def run(batches: Batches) -> Batches:
        packer = Packer(limits, cut)
        # Sequences of a task are numbered from a multiple of 2**33 on.
        number = TaskContext.get().partitionId() << 33
        ready: list[tuple] = []

        def rows(key: pa.DataType) -> pa.RecordBatch:
            part = pa.struct(
                [("key", key), ("example_tokens", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64())]
            )
            ids, scored, parts = zip(*ready, strict=True)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(range(number - len(ready), number), pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(scored, pa.binary()),
                    pa.array(parts, pa.list_(part)),
                ],
                ["sequence_id", "ids", "scored", "parts"],
            )

        def keep(sequence: list[tuple]) -> None:
            nonlocal number
            at, parts = 0, []
            for example, start, length in sequence:
                parts.append({"key": example.key, "example_tokens": len(example.ids), "start": start, "length": length, "offset": at})
                at += length
            ids = b"".join([e.ids[s : s + n].tobytes() for e, s, n in sequence])
            scored = b"".join([np.diff(e.scored[s : s + n + 1]).astype(np.uint8).tobytes() for e, s, n in sequence])
            ready.append((ids, scored, parts))
            number += 1

        key = None
        for part in slices(batches):
            key = part.schema.field(0).type
            for name, ids, scored in zip(*(c.to_pylist() for c in part.columns), strict=True):
                mask = None if scored is None else np.frombuffer(scored, np.uint8)
                for sequence in packer.add(name, np.frombuffer(ids or b"", "<u4"), mask):
                    keep(sequence)
                if len(ready) >= 512:
                    yield rows(key)
                    ready.clear()
        for sequence in packer.rest():
            keep(sequence)
        if ready:
            yield rows(key)

    return examples.select("key", "ids", "scored").mapInArrow(
        run,
        f"sequence_id long, ids binary, scored binary, parts array<struct<key:{key_type},"
        "example_tokens:bigint,start:bigint,length:bigint,offset:bigint>>",
    )


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Memo(dict):
    """Remembers what ``work`` returns, for keys of ordinary length."""

    def __init__(self, work: Callable[[str], bytes]):
        self.work = work

    def __missing__(self, key: str) -> bytes:
        found = self.work(key)
        if len(key) < 64:
            self[key] = found
        return found


class Encoder:
    """A tokenizer whose tokens never cross a space, with what it gave for earlier words.

    Texts are encoded in the stretches between their spaces.  In those of Latin
    letters the tokenizer's own steps (lower case, split into words, signs and
    single digits) are simple enough to take here, so that only new words reach its
    model; all others, and those that may hold a special token, go through the whole
    tokenizer.
    """

    def __init__(self, tokenizer: str):
        self.whole = Tokenizer.from_str(tokenizer)
        self.model = self.whole.model
        self.letters = _byte_letters()
        self.latin = re.compile("[\0-\u024f]*").fullmatch
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\xa0\p{L}\p{N}]+").findall
        self.words = _Memo(self._word)
        self.stretches = _Memo(self._stretch)

    def _word(self, word: str) -> bytes:
        letters = word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _stretch(self, text: str) -> bytes:
        if (text.isascii() or self.latin(text)) and "<|" not in text:
            text = text.lower()
            if text.isalpha():
                return self._word(text)
            if text[:-1].isalpha() and text[-1] in ".,":
                return self.words[text[:-1]] + self.words[text[-1]]
            return b"".join(map(self.words.__getitem__, self.split(text)))
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        ids = b"".join(map(self.stretches.__getitem__, text.split(" ")))
        for memo in (self.words, self.stretches):
            if len(memo) > MEMO_WORDS:
                memo.clear()
        return ids


_encoders: dict[str, Encoder] = {}


def encoder_of(tokenizer: str) -> Encoder:
    """This worker's encoder, kept from one task to the next."""
    if tokenizer not in _encoders:
        _encoders.clear()
        _encoders[tokenizer] = Encoder(tokenizer)
    return _encoders[tokenizer]


def encode_examples(docs: DataFrame, tokenizer: str, end: int = END) -> DataFrame:
    """``(key, ids, scored)`` of every document: its text's ids and the ``end`` id; all of them bear loss.

    ``tokenizer`` is the text of a tokenizer file whose tokens never cross a
    space.  A null text counts as empty and gives the ``end`` id alone.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Batches) -> Batches:
        encoder, last = encoder_of(sent.value), np.array([end], "<u4").tobytes()
        for part in slices(batches):
            ids = [encoder.ids(text or "") + last for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], ["key", "ids", "scored"]
            )

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"key {rows.schema['doc_id'].dataType.simpleString()}, ids binary, scored binary")


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each part of each document lies in the packed sequences, with a digest of its ids.

    The tokenizer's folder defaults to ``TOKENIZER_DIR``.  Repeated rows are packed
    each for itself; an empty table gives no rows.
    """
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    sequences = pack_examples(encode_examples(read_table(spark, folder, "documents"), tokenizer))
    parts = sequences.select("sequence_id", "ids", F.explode("parts").alias("part"))
    return parts.select(
        F.col("part.key").alias("doc_id"),
        "part.start",
        "part.length",
        F.expr("crc32(substring(ids, cast(4 * part.offset + 1 as int), cast(4 * part.length as int)))").alias("ids_crc32"),
        F.col("part.example_tokens").alias("doc_tokens"),
        "sequence_id",
        "part.offset",
    )
