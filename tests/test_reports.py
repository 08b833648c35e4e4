"""The two reports against straightforward Python versions, on sample and odd tables."""

from __future__ import annotations

import pytest

from lodgekit.plans import allocation, roster
from lodgekit.schemas import ALLOCATION_REPORT_COLUMNS, PROPERTY_ROSTER_COLUMNS
from lodgekit.sources.tables import read_deny, read_rules

from . import bruteforce
from .helpers import as_counter, assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def test_allocation_report_matches_python(spark, source):
    df = allocation.allocation_report_rows(read_rules(spark, source), read_deny(spark, source))
    assert df.columns == ALLOCATION_REPORT_COLUMNS
    assert_same_rows(rows_of(df), as_counter(bruteforce.allocation_report(source)))


def test_allocation_report_publishes_snapshot(spark, sf001):
    first = allocation.allocation_report(spark, sf001)
    second = allocation.allocation_report(spark, sf001)
    assert first.columns == ALLOCATION_REPORT_COLUMNS
    assert_same_rows(rows_of(first), rows_of(second))
    assert_same_rows(rows_of(first), as_counter(bruteforce.allocation_report(sf001)))


def test_property_roster_matches_python(spark, source):
    df = roster.property_roster(spark, source)
    assert df.columns == PROPERTY_ROSTER_COLUMNS
    assert_same_rows(rows_of(df), as_counter(bruteforce.roster_rows(source)))


def test_roster_row_count_is_observed_during_publish(spark, source):
    count = roster.property_roster_row_count(spark, source).collect()[0]["published_rows"]
    assert count == len(bruteforce.roster_rows(source))


def test_roster_export_round_trips(spark, source):
    df = roster.property_roster_export(spark, source)
    assert df.columns == PROPERTY_ROSTER_COLUMNS
    assert dict(df.dtypes)["room_count"] == "int"
    assert_same_rows(rows_of(df), as_counter(bruteforce.roster_rows(source)))
