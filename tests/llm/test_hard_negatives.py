"""Hard negatives against comparing every pair, and the tree's searches against all distances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgekit.llm.hard_negatives import embedding_negatives, mine_negatives
from lodgekit.llm.split_tree import SplitTree


def _clustered(count, width, seed, spread=0.05):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((12, width))
    vectors = centres[draw.integers(0, 12, count)] + spread * draw.standard_normal((count, width))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * draw.uniform(0.5, 1.5, (count, 1))


def test_tree_leaves_out_only_what_cannot_match():
    """No vector between the two scores lies in a leaf that is left out, and clustered vectors leave out most."""
    vectors = np.floor(256 * _clustered(4000, 8, 1))
    tree = SplitTree(vectors[:1000], float((vectors * vectors).sum(1).max()), len(vectors), 100)
    for node, rows, child, apart in tree.descend(vectors):
        if node < 0:
            leaf = child
            continue
        for j in np.unique(child):
            tree.set_ranges(node, j, apart[child == j].min(0), apart[child == j].max(0))
        assert len(rows) == len(child) == len(apart)
    queries, scores = vectors[:200], vectors[:200] @ vectors.T
    most = np.sort(scores, axis=1)[:, -20]
    least = most * 0.98
    visited = tree.visits(queries, least, most)
    inside = (scores >= least[:, None]) & (scores <= most[:, None])
    assert inside.any()
    assert visited[np.nonzero(inside)[0], leaf[np.nonzero(inside)[1]]].all()
    assert visited.mean() < 0.5
    assert not tree.visits(queries, most + 1, most).any()


def _plain(rows, anchors):
    """The definition, pair by pair: ``(anchor, positive, rank, negative, positive score, negative score)``."""
    found = []
    for a in anchors:
        label, vector = next((r[1], r[2]) for r in rows if r[0] == a)
        scored = sorted((-int(np.dot(vector, v)), i, own) for i, own, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found += [(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(hard, 1)]
    return found


@pytest.mark.parametrize("sizes", [{"sample_rows": 300, "block_rows": 60}, {"sample_rows": 10, "block_rows": 5000}])
def test_small_blocks_and_shared_vectors(spark, tmp_path, sizes):
    """A third of the rows share one vector, so many scores tie and one leaf is split into blocks."""
    vectors = np.floor(256 * _clustered(600, 6, 2, 0.3)).astype(int)
    vectors[::3] = vectors[0]
    rows = [(i, i % 4, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + rows[::40], "id long, label int, vector array<int>").repartition(3)
    found = mine_negatives(frame, F.col("id") % 25 == 0, 6, f"{tmp_path}/run", **sizes).collect()
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r[c] for c in columns) for r in found) == sorted(_plain(rows, range(0, 600, 25)))


def test_embeddings(spark, tmp_path):
    """Odd rows take no part, and a column that clashes is ignored."""
    vectors = _clustered(400, 8, 3, 0.4).astype(np.float32)
    rows = [(i, [float(c) for c in v], i % 3, "x") for i, v in enumerate(vectors)]
    rows[50] = (50, rows[50][1], None, "x")
    rows[51] = (51, None, 1, "x")
    rows[52] = (52, [math.nan] * 8, 1, "x")
    rows[53] = (53, [None] * 8, 1, "x")
    rows[54] = (54, [], 1, "x")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id string").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [
        (i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.array(v, float)).astype(int))
        for i, v, label, _ in rows
        if not 50 <= i <= 54
    ]
    found = [tuple(r) for r in embedding_negatives(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(_plain(whole, [i for i in range(0, 400, 50) if i != 50]))


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_negatives(spark, str(tmp_path)).collect() == []
