"""Whitening of embeddings: leading components with unit variance and no correlation.

Entries become whole numbers, so every sum over the table is exact and does not
depend on how the rows are dealt to tasks.  One pass finds the means.  A second
multiplies entries centred on the nearest whole number to their mean; what the
mean differs from it is taken off the finished sums exactly.  The eigenpairs of
that covariance are found on the driver, whose work depends on the number of
dimensions alone, and sent to all tasks, which project their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.corpus import read_table, ship_package
from lodgekit.llm.eigen import leading_pairs
from lodgekit.llm.vectors import matrix, whole_vectors

#: An entry ``c`` becomes ``floor(SCALE * c) + OFFSET``.
SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Components with less than this share of the greatest variance are rounding errors, not directions.
LEAST_SHARE = 1e-12
_LIMIT = 2**62

Batches = Iterator[pa.RecordBatch]


def _whole_numbers(vectors: np.ndarray) -> np.ndarray:
    scaled = np.floor(SCALE * vectors) + OFFSET
    if np.abs(scaled).max(initial=0) >= 2**24:
        raise ValueError("an embedding's entry is too large to be summed exactly")
    return scaled


def _sums(width: int, entries: Callable[[np.ndarray], np.ndarray], kind: type, products: bool) -> Callable[[Batches], Batches]:
    """Sums of a task's entries (``j`` is -1), of their products in pairs if asked for, and its row count (both -1)."""

    def run(batches: Batches) -> Batches:
        rows, single, double = 0, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            x = entries(matrix(batch.column(0), width))
            rows += len(x)
            single = single + x.sum(0).astype(kind)
            if products:
                # Products of doubles are exact below 2**53; larger whole numbers are multiplied as such.
                exact = kind is float or np.abs(x).max() ** 2 * len(x) < 2**53
                double = double + (x.T @ x if exact else x.astype(kind).T @ x.astype(kind)).astype(kind)
            if kind is not float and max(np.abs(single).max(), np.abs(double).max()) > _LIMIT:
                raise OverflowError("sums of a task leave 64 bits")
        if not rows:
            return
        upper = np.triu_indices(len(single)) if products else (np.zeros(0, int), np.zeros(0, int))
        i = np.r_[-1, np.arange(len(single)), upper[0]]
        j = np.r_[-1, np.full(len(single), -1), upper[1]]
        total = np.r_[np.array([rows], kind), single, double[upper] if products else np.zeros(0, kind)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total)], ["i", "j", "total"]
        )

    return run


def _gather(vectors: DataFrame, run: Callable[[Batches], Batches], kind: str) -> dict[tuple[int, int], int | float]:
    """The tasks' sums added up: a table of one value for each pair of dimensions."""
    sums = vectors.select("embedding").mapInArrow(run, f"i int, j int, total {kind}")
    return {(r["i"], r["j"]): r["total"] for r in sums.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}


@dataclass(frozen=True)
class Whitening:
    """What whitening a vector takes: its size follows the number of dimensions only."""

    width: int
    rows: int
    #: Whole numbers next to the means, and the exact sums of what the entries differ from them.
    pivot: np.ndarray
    rest: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Whole-number distances of the entries from the pivot."""
        return _whole_numbers(vectors) - self.pivot

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred - np.array([r / self.rows for r in self.rest])) @ (self.vectors / np.sqrt(self.values))


def fit_whitening(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Components of the rows' covariance, numbered by falling variance; None without rows.

    Directions without variance have no whitened value, so there can be fewer
    components than asked for.
    """
    ship_package(vectors.sparkSession)
    first = _gather(vectors, _sums(width, _whole_numbers, np.int64, False), "long")
    if not first:
        return None
    n = first[-1, -1]
    pivot = np.array([round(Fraction(first[i, -1], n)) for i in range(width)], float)
    rest = [first[i, -1] - n * int(pivot[i]) for i in range(width)]
    second = _gather(vectors, _sums(width, lambda v: _whole_numbers(v) - pivot, np.int64, True), "long")
    covariance = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            covariance[i, j] = covariance[j, i] = Fraction(n * second[i, j] - rest[i] * rest[j], n * n)
    values, directions = leading_pairs(covariance, components)
    real = values > LEAST_SHARE * max(values.max(initial=0), 1e-300)
    return Whitening(width, n, pivot, rest, values[real], directions[:, real], float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``(vec_id, exact_deviation, whitened)`` of each row.

    ``exact_deviation`` is the squared distance of the row's whole numbers from
    their means, times the squared number of rows; ``whitened`` has one value for
    each component.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(fitted)

    def run(batches: Batches) -> Batches:
        fit = sent.value
        n, rest = fit.rows, np.array(fit.rest, np.int64)
        square = sum(r * r for r in fit.rest)
        for batch in batches:
            x = fit.centred(matrix(batch.column(1), fit.width))
            whole = x.astype(np.int64)
            own, cross = (whole * whole).sum(1).tolist(), (whole * rest).sum(1).tolist()
            deviation = [Decimal(n * n * a - 2 * n * b + square) for a, b in zip(own, cross, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(fit.project(x)), pa.list_(pa.float64()))],
                ["vec_id", "exact_deviation", "whitened"],
            )

    rows = vectors.select("vec_id", "embedding")
    vec_id = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {vec_id}, exact_deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    ship_package(vectors.sparkSession)
    sums = _gather(vectors, _sums(fitted.width, lambda v: fitted.project(fitted.centred(v)), float, True), "double")
    n, k = fitted.rows, len(fitted.values)
    return max(
        (abs(sums[i, j] / n - sums[i, -1] / n * sums[j, -1] / n - (i == j)) for i in range(k) for j in range(i, k)), default=0.0
    )


def whitened_embeddings(spark: SparkSession, folder: str, components: int = COMPONENTS) -> DataFrame:
    """One row for each embedding and component, with the shares and the accuracy of the fit.

    Rows with a null vector or one that holds null, NaN or infinite entries are
    left out.  Repeated rows count each time.  A table without whole vectors, or
    whose vectors are all equal, gives no rows.  ``deviation`` is null where it
    would leave 64 bits; ``exact_deviation`` always holds it.
    """
    vectors, width = whole_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    fitted = fit_whitening(vectors, width, components) if width else None
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double,"
        " identity_error double, exact_deviation decimal(38,0)"
    )
    if fitted is None or not len(fitted.values):
        return spark.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values])
    return (
        whiten(vectors, fitted)
        .select("vec_id", "exact_deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(fitted.rows).cast("long").alias("n"),
            F.col("exact_deviation").try_cast("long").alias("deviation"),
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(identity_error(vectors, fitted)).alias("identity_error"),
            "exact_deviation",
        )
    )
