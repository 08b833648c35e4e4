"""Views over the allocation report and roster, against straightforward Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lodgekit.functions.labels import extract_labels

from . import bruteforce


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def report(source):
    return bruteforce.allocation_report(source)


def _covered(report):
    per = defaultdict(set)
    for row in report:
        if row[6] == "Residence" and row[7] != "":
            per[row[7]].add(row[0])
    return per


def test_bed_quantiles_within_rank_tolerance(spark, source):
    import math

    from lodgekit.plans import roster

    beds = defaultdict(list)
    for row in bruteforce.roster_rows(source):
        if row[8] is not None and row[5] is not None:
            beds[row[8]].append(row[5])
    got = {r["city_name"]: r for r in roster.approx_bed_quantiles_by_city(spark, source).collect()}
    assert set(got) == set(beds)
    for city, values in beds.items():
        values.sort()
        n = len(values)
        assert got[city]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[city][col]]
            assert positions and min(abs(p - target) for p in positions) <= slack, (city, col)
