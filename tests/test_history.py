"""Reports through time, incremental folding, streaming and the lake extract."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lodgekit.plans import history, incremental, streams
from lodgekit.plans.allocation import newest_per_location
from lodgekit.schemas import ALLOCATION_REPORT_COLUMNS, ALLOCATION_RULES, RULE_COLUMNS
from lodgekit.sources import extract
from lodgekit.sources.tables import read_deny, read_rules
from lodgekit.streaming import daily_updates, rules as rule_streams

from . import bruteforce
from .helpers import as_counter, assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def _report_loaded_by(source, instant):
    rows = [r for r in bruteforce.load(source, "allocation_rules") if r["loaded_at"] <= instant]
    return bruteforce.report_rows(rows, bruteforce.load(source, "deny_names"))


def test_report_as_of(spark, source):
    got = history.allocation_report_as_of(spark, source)
    assert got.columns == ALLOCATION_REPORT_COLUMNS
    assert_same_rows(rows_of(got), as_counter(_report_loaded_by(source, datetime(2025, 1, 1))))


def test_report_as_of_before_first_load_is_empty(spark, source):
    assert history.allocation_report_as_of(spark, source, datetime(1990, 1, 1)).count() == 0


def test_snapshot_diff(spark, source):
    before = as_counter(_report_loaded_by(source, datetime(2025, 1, 1)))
    after = as_counter(_report_loaded_by(source, datetime(2026, 1, 1)))
    expected = [row + ("added", n) for row, n in (after - before).items()]
    expected += [row + ("removed", n) for row, n in (before - after).items()]
    assert_same_rows(rows_of(history.allocation_snapshot_diff(spark, source)), as_counter(expected))


def _newest_per_location(source):
    rules = [r for r in bruteforce.load(source, "allocation_rules") if r["status"] == "ACTIVE"]
    return [tuple(r[c] for c in RULE_COLUMNS) for r in bruteforce.latest_per(rules, "location")]


def test_incremental_report_equals_full_run(spark, source):
    got = incremental.allocation_report_incremental(spark, source)
    assert_same_rows(rows_of(got), as_counter(bruteforce.allocation_report(source)))


def test_merge_equals_newest_per_location(spark, source):
    assert_same_rows(rows_of(incremental.latest_per_location_merge(spark, source)), as_counter(_newest_per_location(source)))


def test_incremental_survives_restart_and_replay(spark, sf01):
    rules, deny = read_rules(spark, sf01), read_deny(spark, sf01)
    state = tempfile.mkdtemp(prefix="lodgekit-incr-")
    bounds = incremental.load_bounds(rules, 5)
    # First run stops after two batches; the rerun resumes from the commit log.
    incremental.run_incremental(spark, rules, state, bounds[:2], deny)
    first = incremental.progress(spark, state)
    assert first.batch == 2
    # Replaying an already consumed bound changes nothing.
    assert incremental.fold_batch(spark, rules, state, bounds[1], deny).batch == 2
    done = incremental.run_incremental(spark, rules, state, bounds, deny)
    assert done.batch == len(bounds)
    report = incremental.read_record(spark, incremental.latest_commit(spark, f"{state}/report"))
    assert_same_rows(rows_of(report), as_counter(bruteforce.allocation_report(sf01)))


def test_report_left_behind_by_a_stop_is_republished(spark, sf01):
    state = tempfile.mkdtemp(prefix="lodgekit-incr-")
    # Merging without a report leaves what a run stopped between its two commits leaves.
    incremental.latest_per_location_merge(spark, sf01, state_dir=state)
    got = incremental.allocation_report_incremental(spark, sf01, state_dir=state)
    assert_same_rows(rows_of(got), as_counter(bruteforce.allocation_report(sf01)))


@pytest.mark.parametrize("name", ["streaming_allocation_report", "streaming_latest_rule_per_location", "streaming_rule_updates_daily"])
def test_streaming_jobs_resume_in_their_folder(spark, sf01, name):
    job, state = getattr(streams, name), tempfile.mkdtemp(prefix="lodgekit-stream-")
    first = rows_of(job(spark, sf01, state_dir=state))
    assert first and rows_of(job(spark, sf01, state_dir=state)) == first


def _landing(spark, source, slices):
    """Copy the rule table into a landing folder as load-ordered files, as loads would arrive."""
    rules = read_rules(spark, source)
    bounds = incremental.load_bounds(rules, slices)
    folder = tempfile.mkdtemp(prefix="lodgekit-landing-")
    lower = None
    paths = []
    for i, upper in enumerate(bounds):
        part = rules.where(F.col("loaded_at") <= F.lit(str(upper)).cast("timestamp_ntz"))
        if lower is not None:
            part = part.where(F.col("loaded_at") > F.lit(str(lower)).cast("timestamp_ntz"))
        paths.append((f"{folder}/load-{i:03d}", part))
        lower = upper
    return folder, paths


def test_streaming_report_restart_equals_batch(spark, sf01):
    folder, slices = _landing(spark, sf01, 4)
    work = tempfile.mkdtemp(prefix="lodgekit-stream-")
    deny = read_deny(spark, sf01)
    for i, (path, part) in enumerate(slices):
        part.coalesce(1).write.parquet(path)
        if i in (1, 3):
            # Stop after two loads, then restart from the checkpoint after the rest land.
            stream = rule_streams.read_rule_stream(spark, f"{folder}/*", max_files_per_trigger=1)
            rule_streams.start_allocation_report(stream, deny, f"{work}/report", f"{work}/ckpt").awaitTermination()
    got = rule_streams.read_current(spark, f"{work}/report")
    assert_same_rows(rows_of(got), as_counter(bruteforce.allocation_report(sf01)))


def test_streaming_latest_per_location_equals_batch(spark, sf01):
    folder, slices = _landing(spark, sf01, 3)
    for path, part in slices:
        part.coalesce(1).write.parquet(path)
    work = tempfile.mkdtemp(prefix="lodgekit-stream-")
    stream = rule_streams.read_rule_stream(spark, f"{folder}/*", max_files_per_trigger=1)
    rule_streams.start_latest_per_location(stream, f"{work}/t", f"{work}/ckpt").awaitTermination()
    got = rule_streams.read_current(spark, f"{work}/t").select(RULE_COLUMNS)
    assert_same_rows(rows_of(got), rows_of(newest_per_location(read_rules(spark, sf01)).select(RULE_COLUMNS)))


def _daily_counts(source):
    rows = [r for r in bruteforce.load(source, "allocation_rules") if r["updated_at"] is not None]
    per_load = defaultdict(lambda: datetime.min)
    for r in rows:
        per_load[r["loaded_at"]] = max(per_load[r["loaded_at"]], r["updated_at"])
    prior, best = {}, None
    for load in sorted(per_load):
        prior[load] = best
        best = per_load[load] if best is None else max(best, per_load[load])
    counts = defaultdict(lambda: [0, 0])
    late = 0
    for r in rows:
        seen = prior[r["loaded_at"]]
        day = r["updated_at"].date()
        day_end = datetime(day.year, day.month, day.day) + timedelta(days=1)
        if seen is not None and day_end <= seen - timedelta(hours=48):
            late += 1
            continue
        counts[day][0] += 1
        counts[day][1] += r["status"] == "ACTIVE"
    return [(d, a, b) for d, (a, b) in counts.items()], late


def test_streaming_daily_updates_restart_equals_definition(spark, sf01):
    folder, slices = _landing(spark, sf01, 4)
    work = tempfile.mkdtemp(prefix="lodgekit-daily-")
    for i, (path, part) in enumerate(slices):
        part.coalesce(1).write.parquet(path)
        if i in (1, 3):
            stream = rule_streams.read_rule_stream(spark, f"{folder}/*", max_files_per_trigger=1)
            daily_updates.start_daily_updates(stream, f"{work}/state", f"{work}/ckpt").awaitTermination()
    expected, late = _daily_counts(sf01)
    assert_same_rows(rows_of(daily_updates.current_counts(spark, f"{work}/state")), as_counter(expected))
    assert daily_updates.late_rows(spark, f"{work}/state").count() == late


def test_late_rule_updates_count_matches_definition(spark, sf01):
    from lodgekit.plans import rule_audits

    _, late = _daily_counts(sf01)
    marked = rule_audits.late_rule_updates(spark, sf01)
    assert marked.where(F.date_add(F.to_date("updated_at"), 1).cast("timestamp_ntz") <= F.col("watermark")).count() == late


def test_extract_round_trip_and_rerun(spark, sf01):
    target = tempfile.mkdtemp(prefix="lodgekit-extract-") + "/rules"
    source = read_rules(spark, sf01)
    extract.write_by_load_date(source, target)
    extract.write_by_load_date(source, target)
    got = extract.read_extract(spark, target)
    expected = source.select(*RULE_COLUMNS, F.to_date("loaded_at").alias("load_date"))
    assert_same_rows(rows_of(got), rows_of(expected))


def test_extract_rejects_values_that_do_not_fit(spark):
    target = tempfile.mkdtemp(prefix="lodgekit-extract-") + "/rules"
    # Made-up row whose percentage does not fit decimal(5,2).
    bad = spark.createDataFrame(
        [("r1", "n", "ACTIVE", None, datetime(2024, 1, 1), None, None, None, 1234.5, 1.0, 1.0, 1.0)],
        "id string, name string, status string, updated_at timestamp_ntz, loaded_at timestamp_ntz, location string, "
        "location_type string, booking_type string, scholar_pct double, wp_pct double, hydra_pct double, coaching_pct double",
    )
    with pytest.raises(Exception):
        extract.write_by_load_date(bad, target)


def test_incremental_over_lake_table_prunes_partitions(spark, sf01):
    target = tempfile.mkdtemp(prefix="lodgekit-lake-") + "/rules"
    extract.write_by_load_date(read_rules(spark, sf01), target)
    lake = extract.read_extract(spark, target)
    state = tempfile.mkdtemp(prefix="lodgekit-incr-")
    bounds = incremental.load_bounds(lake, 3)
    # The batch filter on a partitioned source must reach the partition listing.
    plan = lake.where(F.col("load_date") <= F.lit(bounds[0].date()))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_date" in plan
    incremental.run_incremental(spark, lake, state, bounds)
    got = incremental.read_record(spark, incremental.latest_commit(spark, f"{state}/state")).select(RULE_COLUMNS)
    assert_same_rows(rows_of(got), as_counter(_newest_per_location(sf01)))


def _rule(location, name, updated):
    """A made-up active rule row."""
    row = dict.fromkeys(RULE_COLUMNS) | {"id": f"{name}-{updated}", "name": name, "status": "ACTIVE", "location": location}
    return tuple((row | {"updated_at": datetime(2025, 1, updated), "loaded_at": datetime(2025, 2, updated)}).values())


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = f"{tmp_path}/state"
    locations = [None, *[f"place {i}" for i in range(40)]]
    first = incremental.merge_changes(spark, table, spark.createDataFrame([_rule(p, "a", 1) for p in locations], ALLOCATION_RULES), "b1")
    held = first.record["partitions"]
    assert first.rows == 41 and len(held) > 8

    changed = spark.createDataFrame([_rule("place 7", "b", 3), _rule("place 7", "c", 2), _rule("place 7", "d", 1)], ALLOCATION_RULES)
    for version in ("b2", "b2", "b3"):
        second = incremental.merge_changes(spark, table, changed, version)
        moved = [bucket for bucket, folder in second.record["partitions"].items() if folder != held[bucket]]
        assert len(moved) == 1 and second.rows < 12
        names = {r["location"]: r["name"] for r in incremental.read_record(spark, second.record).collect()}
        assert names == {p: "b" if p == "place 7" else "a" for p in locations}
    nothing = incremental.merge_changes(spark, table, changed.where("id is null"), "b4")
    assert nothing.rows == 0 and nothing.record["partitions"] == second.record["partitions"]


def test_stream_publishes_only_changed_locations(spark, tmp_path):
    stream = rule_streams.read_rule_stream(spark, f"{tmp_path}/loads/*", max_files_per_trigger=1)
    for load, rows in enumerate([[_rule(f"place {i}", "a", 2) for i in range(40)], [_rule("place 3", "b", 3), _rule("place 4", "c", 1)]]):
        spark.createDataFrame(rows, ALLOCATION_RULES).coalesce(1).write.parquet(f"{tmp_path}/loads/{load}")
        rule_streams.start_latest_per_location(stream, f"{tmp_path}/t", f"{tmp_path}/checkpoint").awaitTermination()
    record = incremental.latest_commit(spark, f"{tmp_path}/t")
    # The rows of the buckets that the second load touched, not of the whole table.
    assert record["rows"] < 20
    names = {r["location"]: r["name"] for r in rule_streams.read_current(spark, f"{tmp_path}/t").collect()}
    assert names == {f"place {i}": "b" if i == 3 else "a" for i in range(40)}


def test_diff_unpacks_only_rules_that_changed(spark, sf01, monkeypatch):
    """Equal rules cancel before their documents are read."""
    seen = []
    unpack = history.unpack_rules
    monkeypatch.setattr(history, "unpack_rules", lambda rules, keep: seen.append(rules) or unpack(rules, keep))
    history.allocation_snapshot_diff(spark, sf01)
    rules, deny = read_rules(spark, sf01), read_deny(spark, sf01)
    both = [
        {tuple(r) for r in history.report_rules(history.loaded_by(rules, t), deny).select("id", "location").collect()}
        for t in (history.DIFF_FROM, history.DIFF_TO)
    ]
    changed = {(r["id"], r["location"]) for r in seen[0].collect()}
    assert both[0] ^ both[1] <= changed < both[0] | both[1]
