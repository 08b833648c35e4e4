"""Property tests of the dedup and fan-out operators on generated version logs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodgekit.operators.dedup import cascade_latest, latest_per_key
from lodgekit.operators.reshape import fan_out

from .helpers import rows_of

SCHEMA = "id string, k string, name string, ts timestamp_ntz"
BASE = datetime(2024, 1, 1)

versions = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d"]),
        st.sampled_from([None, "loc1", "loc2", "loc3"]),
        st.sampled_from([None, "x", "y", "x "]),
        st.one_of(st.none(), st.integers(0, 5).map(lambda h: BASE + timedelta(hours=h))),
    ),
    max_size=30,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    # Drop rows tied on (key, time, id) with different content, so the newest row is unique.
    unique = {(r[1], r[3], r[0]): r for r in rows}
    return spark.createDataFrame(list(unique.values()), SCHEMA)


@SETTINGS
@given(rows=versions)
def test_latest_is_idempotent_and_partition_free(spark, rows):
    df = _frame(spark, rows)
    once = rows_of(latest_per_key(df, ["k"], "ts", "id"))
    assert rows_of(latest_per_key(df.repartition(5), ["k"], "ts", "id")) == once
    assert rows_of(latest_per_key(latest_per_key(df, ["k"], "ts", "id"), ["k"], "ts", "id")) == once
    assert sum(once.values()) == len({r[1] for r in {(r[1], r[3], r[0]): r for r in rows}.values()})


@SETTINGS
@given(rows=versions)
def test_cascade_unique_on_both_keys(spark, rows):
    out = cascade_latest(_frame(spark, rows), [["k"], ["name"]], "ts", "id").collect()
    assert len({r["k"] for r in out}) == len(out) == len({r["name"] for r in out})


@SETTINGS
@given(lists=st.lists(st.one_of(st.none(), st.lists(st.sampled_from(["p", "q", ""]), max_size=4)), max_size=12))
def test_fan_out_emits_max_one_and_tokens(spark, lists):
    df = spark.createDataFrame(list(enumerate(lists)), "i int, t array<string>")
    got = Counter(r[0] for r in rows_of(fan_out(df, "t", "tok"), ["i"]).elements())
    for i, tokens in enumerate(lists):
        assert got[i] == max(1, len(tokens or []))
