"""Newest-row-per-key deduplication over a version log.

Rows are ranked newest first: the greater timestamp wins, a NULL timestamp
counts as newer than any value, and the tie-break columns, each greater first
with NULL last (binary string order), decide between equal timestamps.  Keys
compare exactly, and all NULL keys form one group.  ``newest_key`` states the
same order as an orderable struct, so ``max_by`` aggregations (streaming
state, skew-safe group-bys) pick exactly the row the window would.

``latest_per_key`` is ``row_number() ... = 1``; Catalyst turns that filter into
a partial ``WindowGroupLimit`` below the shuffle, so every map task forwards at
most one row per key.  A key that holds a large share of all rows (a
company-wide location) therefore costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.operators.ranges import in_ranges, number_in_ranges

_RN = "__recency_rn"

Tiebreak = str | Sequence[str]


def _tiebreak(tiebreak: Tiebreak) -> list[str]:
    return [tiebreak] if isinstance(tiebreak, str) else list(tiebreak)


def recency_order(ts: str = "updated_at", tiebreak: Tiebreak = "id") -> list[Column]:
    """Newest first, NULL time newest, then each tie-break column greatest first."""
    return [F.col(ts).desc_nulls_first(), *[F.col(c).desc_nulls_last() for c in _tiebreak(tiebreak)]]


def newest_key(ts: str = "updated_at", tiebreak: Tiebreak = "id") -> Column:
    """The recency order as a struct whose maximum is the newest row."""
    return F.struct(F.col(ts).isNull(), F.col(ts), *[F.col(c) for c in _tiebreak(tiebreak)])


def rank_by_recency(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "updated_at",
    tiebreak: Tiebreak = "id",
    out: str = "recency_rank",
) -> DataFrame:
    """Number rows within each key 1, 2, 3 ... newest first, without gaps."""
    window = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*recency_order(ts, tiebreak))
    return df.withColumn(out, F.row_number().over(window))


def rank_by_recency_split(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "updated_at",
    tiebreak: Tiebreak = "id",
    out: str = "recency_rank",
    ranges: int | None = None,
) -> DataFrame:
    """``rank_by_recency`` without gathering a whole key, or a whole instant of one, into one task."""
    order = recency_order(ts, tiebreak)
    return number_in_ranges(in_ranges(df, keys, order, ranges), keys, order, out)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], ts: str = "updated_at", tiebreak: Tiebreak = "id"
) -> DataFrame:
    """Keep the newest whole row of each key."""
    ranked = rank_by_recency(df, keys, ts, tiebreak, _RN)
    return ranked.where(F.col(_RN) == 1).drop(_RN)


def cascade_latest(
    df: DataFrame, key_sets: Sequence[Sequence[str]], ts: str = "updated_at", tiebreak: Tiebreak = "id"
) -> DataFrame:
    """Apply ``latest_per_key`` once per key set, in order.

    The order matters: with ``[["location"], ["name"]]`` a location whose
    newest row then loses on name disappears, and its runner-up is not
    promoted.
    """
    for keys in key_sets:
        df = latest_per_key(df, keys, ts, tiebreak)
    return df
