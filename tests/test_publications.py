"""Joint publication and the removal of old versions."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lodgekit.plans import publications
from lodgekit.session import job_dir
from lodgekit.sinks.publication import Publisher, published_versions, read_publication

from . import bruteforce
from .helpers import as_counter, assert_same_rows, rows_of


def _numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def _read(spark, target):
    return {name: sorted(r["x"] for r in rows.collect()) for name, rows in read_publication(spark, target).items()}


def test_tables_switch_together(spark, tmp_path):
    """A run that stops after the first of two tables leaves both old ones readable."""
    publisher, target = Publisher(spark, f"{tmp_path}/joint"), f"{tmp_path}/joint"
    publisher.publish({"a": _numbers(spark, 1), "b": _numbers(spark, 1, 2)})
    broken = _numbers(spark, 3).select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))
    with pytest.raises(Exception, match="stopped"):
        publisher.publish({"a": _numbers(spark, 3), "b": broken})
    assert _read(spark, target) == {"a": [1], "b": [1, 2]}
    record = publisher.publish({"a": _numbers(spark), "b": _numbers(spark, 4)})
    assert [table["rows"] for table in record["tables"].values()] == [0, 1]
    assert _read(spark, target) == {"a": [], "b": [4]}


def _files(target):
    return sorted(str(f.relative_to(target)) for f in Path(target).rglob("*") if f.is_file())


def test_expiry_removes_old_versions_and_failed_attempts(spark, tmp_path):
    target = f"{tmp_path}/kept"
    other = Publisher(spark, target)
    other.publish({"a": _numbers(spark, 0)}, "v0")
    publisher = Publisher(spark, target)
    for version in (1, 2, 3, 4):
        publisher.publish({"a": _numbers(spark, version)}, f"v{version}")
    broken = _numbers(spark, 5).select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))
    for version in ("v4", "v5"):
        with pytest.raises(Exception, match="stopped"):
            publisher.publish({"a": _numbers(spark, 5), "b": broken}, version)
    publisher.publish({"a": _numbers(spark, 33)}, "v3")

    assert publisher.expire(2) == ["v1", "v2"]
    # The version of another run is old too, but only that run may remove it.
    records = published_versions(spark, target)
    assert [r["version"] for r in records] == ["v0", "v3", "v4"]
    assert [read_publication(spark, target, r)["a"].first()["x"] for r in records] == [0, 33, 4]
    left = _files(target)
    folders = {"/".join(f.split("/")[1:3]) for f in left if f.startswith("data/")}
    assert folders == {f"version={r['version']}/{r['attempt']}" for r in records}
    assert publisher.expire(2) == []
    assert _files(target) == left
    with pytest.raises(ValueError, match="at least one"):
        publisher.expire(0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_refresh(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    counts = {r["report"]: r["published_rows"] for r in publications.published_reports_refresh(spark, source).collect()}
    reports = read_publication(spark, job_dir(spark, "published_reports"))
    assert counts == {name: rows.count() for name, rows in reports.items()}
    assert_same_rows(rows_of(reports["allocation_report"]), as_counter(bruteforce.allocation_report(source)))
    assert_same_rows(rows_of(reports["property_roster"]), as_counter(bruteforce.roster_rows(source)))
