"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into a fixed number of arcs.  Every shard owns many arcs, spread
by hashing its virtual nodes.  A key belongs to the shard that owns its arc
unless that shard is full; then it continues clockwise to the next shard with
room.  Capacities add up to the number of keys, so shard sizes differ by one
row at most, while most keys stay where their arc puts them.

Only the count of keys on each arc reaches the driver (``2 ** ARC_BITS`` numbers,
however large the table), which returns a plan of rank ranges.  Rows find their
shard and slot from their rank inside their own small arc.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgekit.llm.corpus import read_table

ARC_BITS = 14
VIRTUAL_NODES = 64


def arc_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES, bits: int = ARC_BITS) -> list[int]:
    """The shard owning each arc: that of the first virtual node at or clockwise after it."""
    arcs = 1 << bits
    nodes: dict[int, tuple[str, int]] = {}
    for shard in range(shards):
        for copy in range(virtual_nodes):
            digest = hashlib.sha256(f"{shard}/{copy}".encode()).hexdigest()
            at = int(digest[:16], 16) % arcs
            nodes[at] = min(nodes.get(at, (digest, shard)), (digest, shard))
    owners, owner = [0] * arcs, nodes[min(nodes)][1]
    for arc in reversed(range(arcs)):
        owner = nodes[arc][1] if arc in nodes else owner
        owners[arc] = owner
    return owners


def plan_loads(counts: dict[int, int], shards: int, owners: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Rank ranges ``(arc, first, last, shard, slot)``, with ``slot`` that of the first rank.

    Shards first take keys of their own arcs up to their capacity; what is left
    of each arc then moves clockwise to shards that still have room.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    slot = [0] * shards
    plan = []

    def place(arc: int, first: int, left: int, shard: int) -> int:
        taken = min(left, room[shard])
        if taken:
            plan.append((arc, first, first + taken, shard, slot[shard]))
            room[shard] -= taken
            slot[shard] += taken
        return taken

    over = []
    for arc, count in sorted(counts.items()):
        taken = place(arc, 0, count, owners[arc])
        if taken < count:
            over.append((arc, taken, count))
    for arc, first, count in over:
        at = arc
        while first < count:
            at = (at + 1) % len(owners)
            first += place(arc, first, count - first, owners[at])
    return plan


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` (gapless from 0 within a shard).

    Null keys are keys like any other; rows with equal keys are told apart by
    their other columns' hash, and rows equal throughout take neighbouring slots
    in either order.  All rows of a key are ranked in one task, so keys should be
    nearly unique.  Columns that are already named ``shard`` or ``slot`` are
    replaced.  An empty table gives an empty result.
    """
    if shards < 1 or shards > (1 << ARC_BITS):
        raise ValueError(f"shards must lie between 1 and {1 << ARC_BITS}")
    spark, rows = rows.sparkSession, rows.drop("shard", "slot")
    # The key's hash gives the place on the ring; a second one orders rows of equal keys.
    placed = rows.withColumns(
        {
            "_at": F.xxhash64(F.col(key).cast("string")),
            "_row": F.xxhash64(*[F.col(c) for c in rows.columns]),
        }
    ).withColumn("_arc", F.shiftrightunsigned("_at", 64 - ARC_BITS).cast("int"))
    counts = {r["_arc"]: r["count"] for r in placed.groupBy("_arc").count().collect()}
    plan = spark.createDataFrame(
        plan_loads(counts, shards, arc_owners(shards, virtual_nodes)),
        "_arc int, _first long, _last long, shard int, _slot long",
    )
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_arc").orderBy("_at", "_row")) - 1)
    return (
        ranked.join(F.broadcast(plan), "_arc")
        .where((F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last")))
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
        .select(*rows.columns, "shard", "slot")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot; shard row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(rows, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
