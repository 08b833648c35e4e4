"""Embedding rows that can be computed with, and their entries as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """Rows whose vector has every entry, each finite, and the number of entries.

    The longest vector sets the number; a shorter one lacks entries and is left
    out like one that holds a null.
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = rows.where(F.col(column).isNotNull() & finite)
    width = whole.agg(F.max(F.size(column)).alias("width")).first()["width"] or 0
    return whole.where(F.size(column) == width), width


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """One row for each vector of a batch, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), width)
