"""Reshaping: projections with renames, and fan-out of list columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: dict[str, Column | str]) -> DataFrame:
    """Select and rename: ``{alias: column or expression}``, in order."""
    return df.select([(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def with_columns(df: DataFrame, mapping: dict[str, Column]) -> DataFrame:
    """Replace or append columns in one projection (existing names keep their place)."""
    return df.withColumns(mapping)


def fan_out(df: DataFrame, array_col: str, out: str, default: str = "") -> DataFrame:
    """One row per element of ``array_col``, other columns copied.

    An empty or NULL array gives one row with ``default``.  Repeated elements
    give repeated rows.  A generator runs inside the same stage: no shuffle.
    """
    others = [c for c in df.columns if c != array_col]
    exploded = df.select(*others, F.explode_outer(array_col).alias(out))
    return exploded.withColumn(out, F.coalesce(F.col(out), F.lit(default)))
