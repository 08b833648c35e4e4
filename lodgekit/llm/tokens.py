"""Byte-level BPE encoding and decoding in linear time.

A text is split by the tokenizer's pattern; each piece is encoded on its own.
Bytes are mapped to Latin-1 characters so that an Aho-Corasick automaton over
strings can find the longest token at a position.  The encoder takes longest
tokens from the left and backtracks to the next shorter one whenever two
neighbours could not stand side by side after the ranked merges; that test is
memoised for each pair of tokens.  The result equals the merge procedure's.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lodgekit.llm.corpus import read_table, ship_package

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces, and chunks of pieces, that a worker remembers before it starts afresh.
MEMO_PIECES, MEMO_CHUNKS = 500_000, 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


#: A space that another white space or the end of the text follows.
LOOSE_SPACE = regex.compile(r" (?:\s|\Z)").search


class _Chunks(dict):
    """Ids of the chunks that follow a space, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(" " + chunk)
        if len(chunk) < 64:
            self[chunk] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder for one table of ranks; workers build it once from the broadcast table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.id_of = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.longest = ahocorasick.Automaton()
        for token, rank in self.id_of.items():
            self.longest.add_word(token, rank)
        self.longest.make_automaton()
        self.length = {rank: len(token) for rank, token in self.bytes_of.items()}
        self.code = {rank: rank.to_bytes(4, "little") for rank in self.bytes_of}
        self.most = max(self.length.values())
        #: For every beginning of a token, the longest token that it begins with.
        self.best: dict[str, int] = {}
        for token in sorted(self.id_of):
            for n in range(1, len(token) + 1):
                start = token[:n]
                if start not in self.best:
                    self.best[start] = self.id_of[start] if start in self.id_of else self.best[start[:-1]]
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.shorter: dict[int, int | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.chunks = _Chunks(self._encode_chunk)
        # Lower ranks were merged first, so a token's halves are known before the token itself.
        for rank in sorted(self.bytes_of):
            token = self.bytes_of[rank].decode("latin-1")
            self.shorter[rank] = next((self.id_of[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.id_of), None)
            if len(token) > 1:
                parts = self._merge_below(token, rank)
                if len(parts) == 2:
                    self.halves[rank] = parts[0], parts[1]
                    self.merged[parts[0], parts[1]] = rank

    def _merge_below(self, token: str, limit: int) -> list[int]:
        """``token`` as the merges ranked below ``limit`` leave it."""
        parts = list(token)
        while len(parts) > 2:
            rank, at = min((self.id_of.get(parts[i] + parts[i + 1], limit), i) for i in range(len(parts) - 1))
            if rank >= limit:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.id_of[p] for p in parts]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the merges, run over both tokens' bytes, would leave this boundary standing.

        Both tokens are taken apart in the reverse order of their merges; a
        merge across the boundary that ranks before the one being undone would
        have come first.
        """
        a, b, limit = left, right, len(self.bytes_of) + 1
        while True:
            across = self.merged.get((a, b))
            if across is not None and across < limit:
                verdict = False
                break
            # Undo the later of the two merges; of equal ones, the right, since the left one ran first.
            if a > b and a in self.halves:
                limit, a = a, self.halves[a][1]
            elif b in self.halves:
                limit, b = b + 1, self.halves[b][0]
            elif a in self.halves:
                limit, a = a, self.halves[a][1]
            else:
                verdict = True
                break
        self.fits[left, right] = verdict
        return verdict

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as Latin-1 text standing for its bytes."""
        whole = self.id_of.get(piece)
        if whole is not None:
            return [whole]
        reach, best, fits, length, shorter = self.longest.longest_prefix, self.best, self.fits, self.length, self.shorter
        ids: list[int] = []
        at, total, dead_ends = 0, len(piece), set()
        ahead = piece
        token: int | None = best[ahead[: reach(ahead)]]
        while True:
            while token is not None:
                if not ids:
                    if at + length[token] not in dead_ends:
                        break
                    token = shorter[token]
                    continue
                fit = fits.get((ids[-1], token))
                if fit is None:
                    fit = self._compatible(ids[-1], token)
                if fit and at + length[token] not in dead_ends:
                    break
                token = shorter[token]
            if token is None:
                dead_ends.add(at)
                token = ids.pop()
                at -= length[token]
                token = shorter[token]
                continue
            ids.append(token)
            at += length[token]
            if at == total:
                return ids
            ahead = piece[at : at + self.most]
            token = best[ahead[: reach(ahead)]]

    def _encode_chunk(self, chunk: str) -> bytes:
        known, code, out = self.pieces, self.code, []
        word = chunk[1:]
        if chunk[:1] == " " and word.isalpha():
            pieces = [chunk]
        elif chunk[:1] == " " and word[-1:] in (".", ",") and word[:-1].isalpha():
            pieces = [chunk[:-1], word[-1]]
        else:
            pieces = self.split(chunk)
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = b"".join([code[i] for i in self.encode_piece(piece.encode().decode("latin-1"))])
                if len(piece) < 64:
                    known[piece] = ids
            out.append(ids)
        if len(known) > MEMO_PIECES:
            known.clear()
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        A space before a visible character always starts a piece, so where all
        spaces stand like that the text falls into chunks that can be looked up.
        """
        if LOOSE_SPACE(text):
            return self._encode_chunk(text)
        first, *rest = text.split(" ")
        ids = self._encode_chunk(first) + b"".join(map(self.chunks.__getitem__, rest))
        if len(self.chunks) > MEMO_CHUNKS:
            self.chunks.clear()
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids of :meth:`encode` stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[int, BytePairCodec] = {}


def codec_of(table) -> BytePairCodec:
    """This worker's codec for a broadcast rank table."""
    key = id(table)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(table.value)
    return _codecs[key]


def _digest_batches(table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(table)
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for text in batch.column(1).to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                decoded_sha.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids)`` of every row; ``ids`` holds unsigned 32-bit integers, none for a null or empty text.

    The rank table is broadcast: its size is that of the vocabulary, not of the data.
    """
    ship_package(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(table)
        for batch in batches:
            ids = [codec.encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count, digest of the ids and digest of the bytes decoded from them, for every row."""
    ship_package(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select("doc_id", "text")
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        _digest_batches(table), f"doc_id {doc_id}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document encoded and decoded; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    docs = read_table(spark, folder, "documents")
    return token_digests(docs, read_ranks(rank_file(tokenizer_folder)))
