"""Row filters: live status, decommission markers and deny lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL is dropped."""
    return df.where(F.col(column) == F.lit(value))


def exclude_like(df: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Drop rows where any column matches its LIKE pattern.

    The predicates combine with AND in three-valued logic, so a NULL in any
    tested column drops the row.  Catalyst rewrites ``%x%`` and ``%x`` into
    ``Contains`` and ``EndsWith`` and pushes them into the scan.
    """
    cond = None
    for column, pattern in patterns.items():
        keep = ~F.col(column).like(pattern)
        cond = keep if cond is None else cond & keep
    return df if cond is None else df.where(cond)


def merge_lists(*lists: DataFrame, column: str = "name") -> DataFrame:
    """Distinct union of one-column name lists."""
    merged = lists[0].select(column)
    for other in lists[1:]:
        merged = merged.unionByName(other.select(column))
    return merged.distinct()


def exclude_literals(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Drop rows whose ``column`` is exactly one of ``values``; NULL stays.

    For a short literal list; ``isin`` becomes a hashed ``InSet`` above ten
    values.  A bare ``~isin`` would drop NULLs, hence the ``coalesce``.
    """
    return df.where(~F.coalesce(F.col(column).isin(values), F.lit(False)))


def exclude_values(df: DataFrame, column: str, deny: DataFrame, deny_column: str = "name") -> DataFrame:
    """Drop rows whose ``column`` equals some ``deny_column`` value exactly; NULL stays.

    A left anti join: the deny side is never deduplicated or collected, and
    Spark broadcasts it only when its measured size is under the broadcast
    threshold (adaptive execution re-checks this at run time), otherwise it
    sort-merges.  NULL never equals anything, so NULL names are kept, unlike
    ``~isin(...)``.
    """
    key = "__deny_key"
    right = deny.select(F.col(deny_column).alias(key))
    return df.join(right, F.col(column) == F.col(key), "left_anti")
