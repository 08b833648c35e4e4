"""Hard negatives for contrastive training: rows of another label that score close below a positive.

All rows are dealt to the leaves of a split-point tree that is fitted on a bounded
sample.  A first search, in each anchor's own leaf, shows how near its positives
are at least; a second visits the leaves that can hold nearer ones; a third visits
those that can hold rows between the two scores that make a negative hard.  Scores
in the visited leaves are computed in full, so the result is exact whatever the
sample.  Leaves are split into blocks and anchors into groups of bounded size, so a
vector that many rows share, or a long list of anchors, is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lodgekit.llm.corpus import read_table, ship_package
from lodgekit.llm.split_tree import SplitTree
from lodgekit.llm.vectors import matrix, whole_vectors
from lodgekit.session import materialize, run_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A hard negative scores from 50 to 95 percent of the positive.
EASIEST, HARDEST = 50, 95
#: Rows that the tree is fitted on at most (about), rows of a block and anchors of a group.
SAMPLE_ROWS, BLOCK_ROWS, GROUP_ANCHORS = 32_768, 8_192, 32_768
#: Scores that a task holds at once.
TILE = 1 << 22

Batches = Iterator[pa.RecordBatch]


def fit_tree(rows: DataFrame, width: int, sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS) -> SplitTree:
    """A tree over the rows' ``vector`` with the distance ranges of all of them."""
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, c: total + c.cast("long") * c)
    whole = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(square).alias("reach2")).first()
    count, reach2 = whole["rows"], float(whole["reach2"] or 0)
    if reach2 >= 2**50:
        raise ValueError("vectors are too long for exact scores")
    sample = rows.select("vector")
    if count > sample_rows:
        sample = sample.sample(sample_rows / count, seed=0).limit(2 * sample_rows)
    tree = SplitTree(matrix(sample.toArrow().column(0).combine_chunks(), width), reach2, count, block_rows)
    sent = rows.sparkSession.sparkContext.broadcast(tree)

    def ranges(batches: Batches) -> Batches:
        low, high = {}, {}
        for batch in batches:
            for node, _, child, apart in sent.value.descend(matrix(batch.column(0), width)):
                for j in np.unique(child) if node >= 0 else ():
                    mine = apart[child == j]
                    low[node, j] = np.minimum(low.get((node, j), np.inf), mine.min(0))
                    high[node, j] = np.maximum(high.get((node, j), 0), mine.max(0))
        found = [(node, j, i, low[node, j][i], high[node, j][i]) for node, j in low for i in range(len(low[node, j]))]
        if found:
            types = [pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], ["node", "child", "point", "low", "high"]
            )

    # One row for each pair of a node's points: bounded by the sample.
    seen = rows.select("vector").mapInArrow(ranges, "node int, child int, point int, low double, high double")
    by_child = seen.groupBy("node", "child", "point").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    for row in by_child.collect():
        tree.low[row["node"]][row["point"], row["child"]] = row["low"]
        tree.high[row["node"]][row["point"], row["child"]] = row["high"]
    return tree


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, falling; of equal ones, the smaller id comes first."""
    if len(scores) > count:
        keep = np.nonzero(scores >= np.partition(scores, -count)[-count])[0]
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))][:count]


def _nearest_alike(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
    """An anchor's best rows of its own label."""
    alike = np.nonzero((labels == anchor["label"]) & (ids != anchor["anchor_id"]))[0]
    for at in alike[_best(ids[alike], scores[alike], POSITIVES)]:
        yield anchor["anchor_id"], ids[at], scores[at], None, None


def _hard_unlike(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
    """The best rows of other labels below each of an anchor's positives."""
    other = np.nonzero((labels != anchor["label"]) & (100 * scores >= EASIEST * min(p["score"] for p in anchor["positives"])))[0]
    ids, scores = ids[other], scores[other]
    for positive in anchor["positives"]:
        hard = np.nonzero((100 * scores <= HARDEST * positive["score"]) & (100 * scores >= EASIEST * positive["score"]))[0]
        for at in hard[_best(ids[hard], scores[hard], NEGATIVES)]:
            yield anchor["anchor_id"], positive["id"], positive["score"], ids[at], scores[at]


FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


class Search:
    """Rows in the leaves of their tree, ready to be searched for anchors."""

    def __init__(self, rows: DataFrame, width: int, folder: str, sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS):
        spark = rows.sparkSession
        ship_package(spark)
        self.width = width
        self.tree = spark.sparkContext.broadcast(fit_tree(rows, width, sample_rows, block_rows))
        tree = self.tree

        def place(batches: Batches) -> Batches:
            for batch in batches:
                *_, (_, _, leaf, _) = tree.value.descend(matrix(batch.column(2), width))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], ["id", "label", "vector", "leaf"])

        placed = rows.mapInArrow(place, "id long, label int, vector array<int>, leaf int")
        self.rows = materialize(placed, f"{folder}/placed")
        # One row for each leaf: bounded by the sample.
        self.blocks = self.rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))

    def visits(self, anchors: DataFrame) -> DataFrame:
        """Anchors with each leaf that can hold a score from ``least`` to ``most``."""
        tree, width = self.tree, self.width

        def run(batches: Batches) -> Batches:
            for batch in batches:
                query = matrix(batch.column("vector"), width)
                least, most = (batch.column(name).to_numpy().astype(float) for name in ("least", "most"))
                at, leaf = np.nonzero(tree.value.visits(query, least, most))
                chosen = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(leaf, pa.int32())], [*batch.schema.names, "leaf"])

        return anchors.mapInArrow(run, StructType([*anchors.schema, StructField("leaf", IntegerType())]))

    def run(self, visits: DataFrame, groups: int, find: Callable[..., Iterator[tuple]]) -> DataFrame:
        """What ``find`` returns for each anchor over each block of the leaves it visits."""
        width = self.width

        def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
            found: list[tuple] = []
            if rows.num_rows and anchors.num_rows:
                ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
                vectors = matrix(rows["vector"].combine_chunks(), width)
                # A repeated row counts once.
                once = np.unique(np.c_[ids, labels, vectors.astype(np.int64)], axis=0, return_index=True)[1]
                if len(once) < len(ids):
                    ids, labels, vectors = ids[once], labels[once], vectors[once]
                step = max(1, TILE // len(ids))
                for start in range(0, anchors.num_rows, step):
                    part = anchors.slice(start, step)
                    scores = (matrix(part["vector"].combine_chunks(), width) @ vectors.T).astype(np.int64)
                    for anchor, row in zip(part.drop_columns("vector").to_pylist(), scores, strict=True):
                        found += find(anchor, ids, labels, row)
            columns = zip(*found, strict=True) if found else [[]] * 5
            return pa.table([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in FOUND.split(", ")])

        group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
        blocks = F.broadcast(self.blocks)
        rows = self.rows.join(blocks, "leaf").select(
            "leaf", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), group.alias("group"), "id", "label", "vector"
        )
        dealt = visits.join(blocks, "leaf").select(
            *visits.columns,
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int").alias("group"),
        )
        keys = ["leaf", "block", "group"]
        return rows.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(search, FOUND)


def _first(found: DataFrame, keys: list[str], by: str, count: int) -> DataFrame:
    """The first rows of each key by falling score, then by id, numbered in ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{by}_score"), f"{by}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(rows: DataFrame, is_anchor: F.Column, width: int, folder: str, **sizes: int) -> DataFrame:
    """Hard negatives of every anchor and positive: see :func:`embedding_negatives` for the columns.

    ``rows`` has ``id``, ``label`` and ``vector`` (whole numbers, ``width`` each);
    ``is_anchor`` picks the anchors among them.  ``folder`` is a new one that all
    executors reach.  Rows repeated in full count once; of an anchor id with several
    labels or vectors, the greatest counts.
    """
    search = Search(rows, width, folder, **sizes)
    anchors = (
        search.rows.where(is_anchor)
        .groupBy(F.col("id").alias("anchor_id"))
        .agg(F.max(F.struct("label", "vector", "leaf")).alias("row"))
        .select("anchor_id", "row.*")
    )
    anchors = materialize(anchors, f"{folder}/anchors")
    groups = max(1, -(-anchors.count() // GROUP_ANCHORS))

    at_home = materialize(search.run(anchors, groups, _nearest_alike), f"{folder}/at-home")
    # The last of enough positives at home bounds the search elsewhere.
    reached = (
        _first(at_home, ["anchor_id"], "positive", POSITIVES)
        .where(F.col("rank") == POSITIVES)
        .select("anchor_id", F.col("positive_score").alias("reached"))
    )
    nearer = anchors.withColumnRenamed("leaf", "home").join(reached, "anchor_id", "left").select(
        "anchor_id",
        "label",
        "vector",
        "home",
        F.coalesce(F.col("reached").cast("double"), F.lit(-float("inf"))).alias("least"),
        F.lit(float("inf")).alias("most"),
    )
    elsewhere = search.run(search.visits(nearer).where("leaf <> home"), groups, _nearest_alike)
    positives = _first(at_home.unionAll(elsewhere), ["anchor_id"], "positive", POSITIVES)
    listed = materialize(
        positives.groupBy("anchor_id").agg(
            F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
        ),
        f"{folder}/positives",
    )
    # Below a negative positive score no row is both at least half of it and at most 95 percent.
    ring = (
        anchors.drop("leaf")
        .join(listed.withColumn("positives", F.filter("positives", lambda p: p["score"] >= 0)).where(F.size("positives") > 0), "anchor_id")
        .withColumn("least", F.array_min("positives.score") * (EASIEST / 100))
        .withColumn("most", F.array_max("positives.score") * (HARDEST / 100))
    )
    hard = search.run(search.visits(ring), groups, _hard_unlike)
    return _first(hard, ["anchor_id", "positive_id"], "negative", NEGATIVES)


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding.

    Rows without an id or label, and those whose vector is null or not finite
    throughout, take no part.  Every seventh row's label is moved on by one, which
    stands for noise in the labels.  An anchor without positives, or a positive
    without hard negatives, gives no rows.
    """
    table, width = whole_vectors(read_table(spark, folder, "embeddings").where("vec_id is not null and label is not null"))
    rows = table.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("int").alias("label"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("int")).alias("vector"),
    )
    found = mine_negatives(rows, F.col("id") % 50 == 0, width, run_dir(spark, "hard-negatives"))
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
