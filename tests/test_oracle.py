"""Every query that has oracle SQL, against DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pytest

from lodgekit.plans import (
    allocation,
    history,
    oracle,
    publications,
    roster,
    roster_history,
    rule_audits,
)

from .helpers import as_counter, assert_same_rows, rows_of

JOBS = {}
for module in (allocation, history, publications, roster, roster_history, rule_audits):
    for name in oracle.names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

TABLES = ["allocation_rules", "deny_names", "residences", "micromarkets", "cities", "residence_captures"]


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{source}/{t}.parquet')")
    return con


def test_every_oracle_query_has_a_job():
    assert sorted(JOBS) == oracle.names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", oracle.names())
def test_query_matches_oracle_sql(spark, data_root, scale, name):
    source = f"{data_root}/{scale}"
    df = JOBS[name](spark, source)
    con = duck(source)
    result = con.execute(oracle.sql_text(name))
    columns = [d[0] for d in result.description]
    assert df.columns == columns
    assert_same_rows(rows_of(df), as_counter(result.fetchall()))
