"""Eigenpairs and whitening against plain linear algebra on small made-up vectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from lodgekit.llm.eigen import count_below, leading_pairs
from lodgekit.llm.whitening import whitened_embeddings


def _symmetric(values, seed=3):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    matrix = basis @ np.diag(values) @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [[4.0], [3, 3], [5, 5, 5, 1, 0], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.1], [0, 0, 0], list(np.linspace(2, 1, 40)), [1e9, 1, 1e-9]],
)
def test_leading_pairs(values):
    matrix = _symmetric(np.array(values, float))
    found, vectors = leading_pairs(matrix, 4)
    expected = sorted(values, reverse=True)[:4]
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(found, expected, atol=1e-13 * size, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * size * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(expected))).max() < 1e-13


def test_count_below():
    diagonal, beside = np.array([1.0, 2, 3, 4]), np.array([0.5, 0, 0.25])
    exact = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))
    values = np.linspace(-1, 6, 50)
    assert count_below(diagonal, beside, values).tolist() == [int((exact < v).sum()) for v in values]


def _write(spark, folder, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, whitened int")
    frame.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_whitening_matches_plain_algebra(spark, tmp_path):
    """Odd rows take no part, a repeated row counts twice, and clashing columns are ignored."""
    mix = np.random.default_rng(5)
    vectors = (mix.standard_normal((300, 5)) @ mix.standard_normal((5, 5)) * 0.1).astype(np.float32)
    vectors[:, 4] = 0.25  # a dimension without variance
    good = [(i, [float(c) for c in v], "x", 1) for i, v in enumerate(vectors)]
    good.append(good[7])
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [], [1.0, 2.0]]
    folder = _write(spark, tmp_path, good + [(1000 + i, v, None, None) for i, v in enumerate(odd)])
    rows = whitened_embeddings(spark, folder).collect()

    x = [[math.floor(1024 * c) + 100_000 for c in row[1]] for row in good]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    deviation = {row[0]: sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for row, v in zip(good, x, strict=True)}
    centred = np.array([[float(c - Fraction(s, n)) for c, s in zip(v, sums, strict=True)] for v in x])
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]

    assert len(rows) == 4 * n
    assert {r["component"] for r in rows} == {1, 2, 3, 4}
    for row in rows:
        k, i = row["component"] - 1, row["vec_id"]
        assert row["n"] == n
        assert row["deviation"] == int(row["exact_deviation"]) == deviation[i]
        assert abs(row["whitened"]) == pytest.approx(abs(centred[i] @ directions[:, k]) / math.sqrt(values[k]), abs=1e-9)
        assert row["explained"] == pytest.approx(values[k] / np.trace(covariance), rel=1e-9)
        assert row["identity_error"] < 1e-9
    # One sign holds for all rows of a component.
    for k in range(4):
        signs = {
            round(np.sign(r["whitened"] * (centred[r["vec_id"]] @ directions[:, k])))
            for r in rows
            if r["component"] == k + 1 and abs(r["whitened"]) > 1e-6
        }
        assert len(signs) == 1


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, [0.5, 0.5], None, None), (2, [0.5, 0.5], None, None)]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert whitened_embeddings(spark, _write(spark, tmp_path, rows)).collect() == []
