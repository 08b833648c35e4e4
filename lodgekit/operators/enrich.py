"""Hierarchy enrichment through left equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    dim: DataFrame,
    left_key: str,
    right_key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left-join ``dim`` on ``df[left_key] == dim[right_key]``, adding ``columns``.

    ``columns`` maps output name to dimension column.  Unmatched rows stay with
    NULLs, and a key repeated in ``dim`` multiplies rows: dimensions are not
    deduplicated.  Small dimensions are broadcast by Spark's size estimate, so
    a skewed fact key costs nothing extra; large ones sort-merge, and adaptive
    execution splits skewed partitions.
    """
    key = f"__{right_key}_lookup"
    right = dim.select(F.col(right_key).alias(key), *[F.col(c).alias(o) for o, c in columns.items()])
    return df.join(right, F.col(left_key) == F.col(key), "left").drop(key)


def enrich_hierarchy(df: DataFrame, levels: Sequence[tuple]) -> DataFrame:
    """Chain of lookups: each level's key may be a column added by an earlier level.

    ``levels`` holds ``(dim, left_key, right_key, columns)`` tuples, applied in order.
    """
    for dim, left_key, right_key, columns in levels:
        df = lookup(df, dim, left_key, right_key, columns)
    return df
