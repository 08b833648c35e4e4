"""Values that must not change on the way in, whole copies, and slices of a warehouse read."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgekit.schemas import ALLOCATION_RULES
from lodgekit.sinks.snapshot import latest_commit
from lodgekit.sources import extract
from lodgekit.sources.tables import as_derived_table, conform, hash_slices


def _as(spark, value, stored, declared):
    frame = spark.createDataFrame([(value,), (None,)], f"x {stored}")
    return [r["x"] for r in conform(frame, StructType.fromDDL(f"x {declared}")).collect()]


@pytest.mark.parametrize(
    ("value", "stored", "declared", "expected"),
    [
        (12.35, "double", "decimal(5,2)", Decimal("12.35")),
        (Decimal("12.300"), "decimal(10,3)", "decimal(5,2)", Decimal("12.30")),
        ("12.5", "string", "decimal(5,2)", Decimal("12.50")),
        (7, "bigint", "int", 7),
        (7.0, "double", "int", 7),
        ("2025-01-02 03:04:05.123456", "string", "timestamp_ntz", datetime(2025, 1, 2, 3, 4, 5, 123456)),
        (date(2025, 1, 2), "date", "timestamp_ntz", datetime(2025, 1, 2)),
    ],
)
def test_values_that_fit(spark, value, stored, declared, expected):
    assert _as(spark, value, stored, declared) == [expected, None]


@pytest.mark.parametrize(
    ("value", "stored", "declared"),
    [
        (12.345, "double", "decimal(5,2)"),
        (Decimal("12.345"), "decimal(10,3)", "decimal(5,2)"),
        ("12.345", "string", "decimal(5,2)"),
        (1234.5, "double", "decimal(5,2)"),
        (7.9, "double", "int"),
        (2**40, "bigint", "int"),
        ("7.9", "string", "int"),
        ("2025-01-02 03:04:05+02:00", "string", "timestamp_ntz"),
        ("2025-01-02 03:04:05.1234567", "string", "timestamp_ntz"),
    ],
)
def test_values_that_would_change_are_refused(spark, value, stored, declared):
    with pytest.raises(Exception, match="does not fit|CAST|NUMERIC|out of range"):
        _as(spark, value, stored, declared)


def test_zoned_times_are_not_shifted(spark):
    frame = spark.sql("select timestamp '2025-01-02 03:04:05 UTC' as x")
    plain = StructType.fromDDL("x timestamp_ntz")
    assert conform(frame, plain).first()["x"] == datetime(2025, 1, 2, 3, 4, 5)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        with pytest.raises(Exception, match="does not fit"):
            conform(frame, plain).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _rules(spark, *loads):
    rows = [(f"r{i}", datetime.fromisoformat(loaded)) for i, loaded in enumerate(loads)]
    frame = spark.createDataFrame(rows, "id string, loaded_at timestamp_ntz")
    return frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ALLOCATION_RULES])


def test_a_copy_replaces_the_one_before_it(spark, tmp_path):
    """Load dates that left the source leave the copy, and a failed run changes nothing."""
    target = f"{tmp_path}/rules"

    def copied():
        return sorted((r["id"], r["load_date"]) for r in extract.read_extract(spark, target).collect())

    extract.write_by_load_date(_rules(spark, "2025-01-01 10:00:00", "2025-01-02 10:00:00", "2025-01-02 10:00:00", "2025-01-03 10:00:00"), target)
    assert copied() == [("r0", date(2025, 1, 1)), ("r1", date(2025, 1, 2)), ("r2", date(2025, 1, 2)), ("r3", date(2025, 1, 3))]
    smaller = _rules(spark, "2025-01-02 11:00:00")
    with pytest.raises(Exception, match="stopped"):
        extract.write_by_load_date(smaller.withColumn("name", F.raise_error(F.lit("stopped")).cast("string")), target)
    assert len(copied()) == 4
    extract.write_by_load_date(smaller, target)
    assert copied() == [("r0", date(2025, 1, 2))]
    assert list(latest_commit(spark, target)["partitions"]) == ["load_date=2025-01-02"]
    extract.write_by_load_date(smaller.where("id is null"), target)
    assert copied() == []


@pytest.mark.parametrize("slices", [1, 7])
def test_slices_cover_a_statement_once(slices):
    """The predicates are plain SQL, so another engine can show that no row is missed or read twice."""
    con = duckdb.connect()
    con.execute("create table t as select case when i % 11 = 0 then null else 'id' || i end as id, i from range(1000) r(i)")
    predicates = hash_slices("id", slices, "(hash({}) % 2001)::bigint - 1000")
    found = [row for p in predicates for row in con.execute(f"select i from {as_derived_table('select * from t where i < 900; ')} where {p}").fetchall()]
    assert sorted(found) == [(i,) for i in range(900)]
    with pytest.raises(ValueError, match="slice"):
        hash_slices("id", 0)
