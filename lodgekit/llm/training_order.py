"""Token sequences materialised in training order.

The documents of a table, file after file and row after row, are encoded into one
stream of ids, which is cut into sequences of one length.  A keyed Feistel network
permutes the sequence numbers: walking its cycle until the value falls inside the
range gives every sequence its own global slot, without a sort by random keys and
without a table of the permutation.  Tasks take ranges of slots and write them in
order as shards, files of equal numbers of equal rows, so a reader goes through them
from front to back and can resume at any slot by arithmetic.

The order depends on the table and the key alone.  However Spark splits the files,
each task finds its place in the stream from the number of ids in the splits before.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.llm.corpus import read_table, ship_package
from lodgekit.llm.tokens import PATTERN, rank_file, read_ranks
from lodgekit.session import materialize, run_dir

SEQUENCE_TOKENS = 1024
#: Sequences in a shard; with two bytes a token a shard holds 16 MB.
SHARD_ROWS = 8192
#: Shards that one task writes at most; fewer while there are not several tasks for every core.
TASK_SHARDS = 16
ROUNDS = 6


def encode_stream(docs: DataFrame, ranks: dict[bytes, int], tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(file, first, start, doc_id, doc_start, n_ids, ids)``: the documents' ids in pieces of at most ``tokens``.

    ``docs`` must be read from files.  Rows that a task reads one after another from
    a file form a run, named by the file and the first row's number; ``start`` counts
    the run's ids before the piece and ``doc_start`` the document's.  Each document
    ends with an id one above the ranks, which is all that null and empty texts have.
    """
    if len(ranks) >= 1 << 16:
        raise ValueError("ids must fit 16 bits")
    ship_package(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    stride = 2 * tokens
    schema = pa.schema(
        [
            ("file", pa.string()),
            ("first", pa.int64()),
            ("start", pa.int64()),
            ("doc_id", pa.int64()),
            ("doc_start", pa.int64()),
            ("n_ids", pa.int32()),
            ("ids", pa.binary()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table.value, special_tokens={}).encode_ordinary
        end = [len(table.value)]
        file, first, last, start = None, 0, -1, 0
        for batch in batches:
            pieces = []
            for doc_id, text, path, row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if path != file or row != last + 1:
                    file, first, start = path, row, 0
                last = row
                ids = np.array(array("H", encode(text or "") + end), "<u2").tobytes()
                for at in range(0, len(ids), stride):
                    piece = ids[at : at + stride]
                    pieces.append((file, first, start, doc_id, at // 2, len(piece) // 2, piece))
                    start += len(piece) // 2
            if pieces:
                columns = zip(*pieces, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    read = docs.select(F.col("doc_id").cast("long"), "text", "_metadata.file_path", "_metadata.row_index")
    return read.mapInArrow(run, "file string, first long, start long, doc_id long, doc_start long, n_ids int, ids binary")


def feistel(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of ``range(size)`` chosen by ``key``, applied to ``index``."""
    half = max(1, ((max(size, 2) - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, ROUNDS, np.uint64) | np.uint64(1)
    out = index.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * k
            left, right = right, left ^ (mixed >> np.uint64(64 - half) & low)
        out[walking] = left << np.uint64(half) | right
        walking = out >= np.uint64(size)
    return out.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    ranks: dict[bytes, int],
    key: int,
    folder: str,
    tokens: int = SEQUENCE_TOKENS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Write ``docs`` as shuffled sequences to the new folder ``folder`` and return them as read from there.

    ``docs`` must be read from files and have ``doc_id`` and ``text``; other columns are
    left out, and repeated rows are documents like any other.  The shards are in
    ``folder/shards``: file by file in the order of their names, ``shard_rows`` rows each but
    the last, by rising ``slot``.  A row holds ``ids`` (``tokens`` unsigned 16-bit
    numbers, ``n_tokens`` of them before the padding) and, for each piece of a document in
    it, ``doc_ids``, ``doc_starts`` (the document's ids before the piece) and ``lengths``.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    stored = materialize(encode_stream(docs, ranks, tokens), f"{folder}/stream")
    # A row for each run of rows that one task read; written, so that Spark knows how small it is.
    sizes = stored.groupBy("file", "first").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("file", "first").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialize(sizes.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0))), f"{folder}/runs")
    total = runs.agg(F.sum("size")).first()[0] or 0
    sequences = -(-total // tokens)
    shards = max(1, -(-sequences // shard_rows))
    task_shards = max(1, min(TASK_SHARDS, shards // (8 * spark.sparkContext.defaultParallelism)))

    @F.pandas_udf("long")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(feistel(number.to_numpy(), sequences, key))

    # A piece is no longer than a sequence, so it lies in one or two.
    room = F.lit(tokens) - F.col("at") % tokens

    def part(number, skipped, ids):
        return F.struct(number.alias("number"), (F.col("doc_start") + skipped).alias("doc_start"), (F.col("at") + skipped).alias("at"), ids.alias("ids"))

    here = F.floor(F.col("at") / tokens)
    parts = F.array(
        part(here, F.lit(0), F.expr(f"substring(ids, 1, int(2 * ({tokens} - at % {tokens})))")),
        part(here + 1, room, F.expr(f"substring(ids, int(2 * ({tokens} - at % {tokens})) + 1)")),
    )
    pieces = (
        stored.join(runs.select("file", "first", "base"), ["file", "first"])
        .withColumn("at", F.col("base") + F.col("start"))
        .select("doc_id", F.inline(parts))
        .where(F.length("ids") > 0)
        .withColumn("slot", slot_of("number"))
    )
    tasks = -(-shards // task_shards)
    # Spark deals rows to partitions by hash; for each partition, a number whose hash leads there.
    # So grouping by slot needs no second shuffle, and partitions follow each other in slot order.
    places = spark.range(64 * tasks).groupBy(F.pmod(F.hash("id"), F.lit(tasks)).alias("task")).agg(F.min("id").alias("place"))
    sequence = F.sort_array(F.collect_list(F.struct("at", "doc_id", "doc_start", "ids"))).alias("pieces")
    padding = F.lit(np.full(tokens, len(ranks), "<u2").tobytes())
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda joined, piece: F.concat(joined, piece))
    ordered = (
        pieces.withColumn("task", F.floor(F.col("slot") / (shard_rows * task_shards)).cast("int"))
        .join(F.broadcast(places), "task")
        .repartition(tasks, "place")
        .groupBy("place", "slot")
        .agg(sequence)
        .sortWithinPartitions("slot")
        .select(
            F.floor(F.col("slot") / shard_rows).alias("shard"),
            "slot",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.doc_start").alias("doc_starts"),
            F.transform("pieces", lambda piece: (F.length(piece["ids"]) / 2).cast("int")).alias("lengths"),
            ids.alias("ids"),
        )
        .withColumn("n_tokens", (F.length("ids") / 2).cast("int"))
        .withColumn("ids", F.substring(F.concat("ids", padding), 1, 2 * tokens))
    )
    ordered.write.option("maxRecordsPerFile", shard_rows).option("compression", "zstd").parquet(f"{folder}/shards")
    return spark.read.schema(ordered.schema).parquet(f"{folder}/shards")


def resume(shards: DataFrame, slot: int) -> DataFrame:
    """The rows of written shards from ``slot`` on; files before it are skipped by their statistics."""
    return shards.where(F.col("slot") >= slot)


def training_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None, key: int = 2024) -> DataFrame:
    """All documents as shuffled fixed-length token sequences, read from the shards written for them."""
    ranks = read_ranks(rank_file(tokenizer_folder or os.environ["TOKENIZER_DIR"]))
    return write_training_order(read_table(spark, folder, "documents"), ranks, key, run_dir(spark, "training-order"))
