"""Keep the newest-per-location table and the allocation report current as rule rows load.

New rule rows arrive in loads with increasing ``loaded_at``.  Instead of
recomputing from the whole history, a batch job folds each batch of new loads
into a state table holding the newest active row per location:

    state' = newest per location over (state UNION active rows of the batch)

which is exact because "newest" is a maximum under a fixed order: a late row
whose update time sorts newer still wins, and a batch merged twice changes
nothing.  From the state, the name stage, deny list and label unpacking
rebuild the report, which is republished after every batch.

The state is kept in buckets by location.  A batch reads and rewrites only the
buckets that its locations fall into; the commit record lists all buckets with the
folders that hold them, and names the loads consumed (their upper ``loaded_at``
bound).  A restarted job reads the newest commit and resumes after its bound:
loads are neither skipped nor applied twice, and a crash between writing state and
committing only leaves unreferenced files behind.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators.filters import exclude_values
from lodgekit.plans.allocation import active_rows, allocation_report_rows, newest_per, unpack_rules
from lodgekit.schemas import ALLOCATION_RULES, RULE_COLUMNS
from lodgekit.session import materialize, remove_own_folder, run_dir
from lodgekit.sinks.snapshot import Published, latest_commit, publish_snapshot, read_published, read_record
from lodgekit.sources.tables import read_deny, read_rules

STATE = "state"
REPORT = "report"
BUCKET = "bucket"
#: Buckets of a new state table; a batch of few locations touches few of them.
BUCKETS = 16


@dataclass(frozen=True)
class Progress:
    """What the last committed batch consumed."""

    batch: int
    loaded_through: datetime | None
    record: dict | None


def _ts(value: datetime) -> F.Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def progress(spark: SparkSession, state_dir: str) -> Progress:
    record = latest_commit(spark, f"{state_dir}/{STATE}")
    if record is None:
        return Progress(0, None, None)
    meta = json.loads(record.get("meta", "{}"))
    through = meta.get("loaded_through")
    return Progress(int(meta["batch"]), datetime.fromisoformat(through) if through else None, record)


def newest_by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Newest of ``rows`` for each location, with the location's ``bucket``."""
    newest = newest_per(rows.select(RULE_COLUMNS), ["location"])
    return newest.withColumn(BUCKET, F.pmod(F.xxhash64("location"), F.lit(buckets)).cast("int"))


def merge_changes(
    spark: SparkSession, table: str, changes: DataFrame, version: str, meta: dict | None = None, buckets: int = BUCKETS
) -> Published:
    """Merge rows into the newest-per-location table at ``table``, rewriting only the buckets they touch.

    The table keeps the number of buckets it began with.  Merging the same rows
    again, as a replayed batch does, changes no row.
    """
    record = latest_commit(spark, table)
    meta = {"buckets": buckets, **(json.loads(record["meta"]) if record else {}), **(meta or {})}
    scratch = f"{run_dir(spark, 'merge')}/changes"
    # Read twice: for the buckets it touches, then for the merge.
    changes = materialize(newest_by_bucket(changes, meta["buckets"]), scratch)
    touched = {f"{BUCKET}={row[BUCKET]}" for row in changes.select(BUCKET).distinct().collect()}
    held = record["partitions"] if record else {}
    merged = changes
    if record and touched & held.keys():
        before = read_record(spark, {**record, "path": None, "partitions": {b: held[b] for b in touched & held.keys()}})
        merged = newest_by_bucket(before.unionByName(changes), meta["buckets"])
    # One file for each bucket, so that the next merge reads no more than it needs.
    published = publish_snapshot(
        merged.repartition(BUCKET), table, version=version, count_rows=True, meta=json.dumps(meta), partition_by=BUCKET, carry=held
    )
    remove_own_folder(spark, scratch)
    return published


def report_from_state(state: DataFrame, deny: DataFrame) -> DataFrame:
    """The allocation report from the newest-per-location state."""
    return unpack_rules(exclude_values(newest_per(state, ["name"]), "name", deny))


def fold_batch(
    spark: SparkSession,
    rules: DataFrame,
    state_dir: str,
    upper: datetime,
    deny: DataFrame | None = None,
    done: Progress | None = None,
) -> Progress:
    """Merge loads after the last committed bound and up to ``upper`` into the state.

    When ``deny`` is given the report is republished from the new state.  A
    bound at or before the committed one merges nothing and changes nothing.
    ``done`` is the progress just read or returned by the previous batch; by
    default it is read from the commit log.
    """
    done = done or progress(spark, state_dir)
    if done.loaded_through is not None and upper <= done.loaded_through:
        return done
    batch = rules.where(F.col("loaded_at") <= _ts(upper))
    if "load_date" in rules.columns:
        # On the load-date partitioned lake table the batch reads only its own partitions.
        batch = batch.where(F.col("load_date") <= F.lit(upper.date()))
    if done.loaded_through is not None:
        batch = batch.where(F.col("loaded_at") > _ts(done.loaded_through))
        if "load_date" in rules.columns:
            batch = batch.where(F.col("load_date") >= F.lit(done.loaded_through.date()))
    number = done.batch + 1
    version = f"b{number:012d}"
    meta = {"batch": number, "loaded_through": upper.isoformat(sep=" ")}
    published = merge_changes(spark, f"{state_dir}/{STATE}", active_rows(batch), version, meta)
    if deny is not None:
        publish_snapshot(report_from_state(read_published(spark, published), deny), f"{state_dir}/{REPORT}", version=version)
    return Progress(number, upper, published.record)


def load_bounds(rules: DataFrame, batches: int) -> list[datetime]:
    """Upper ``loaded_at`` bounds cutting the loads into about ``batches`` time slices.

    Only the first and last load instants reach the driver.
    """
    row = rules.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    lo, hi = row["lo"], row["hi"]
    step = (hi - lo) / batches
    bounds = [lo + step * i for i in range(1, batches)]
    return [b for b in bounds if b < hi] + [hi]


def run_incremental(
    spark: SparkSession,
    rules: DataFrame,
    state_dir: str,
    bounds: list[datetime],
    deny: DataFrame | None = None,
) -> Progress:
    """Fold every bound in order; safe to call again after a stop.

    A run stopped between committing its state and its report left an older
    report behind; that one is republished first.
    """
    done = progress(spark, state_dir)
    if deny is not None and done.record is not None:
        report = latest_commit(spark, f"{state_dir}/{REPORT}")
        version = done.record["version"]
        if report is None or report["version"] < version:
            publish_snapshot(report_from_state(read_record(spark, done.record), deny), f"{state_dir}/{REPORT}", version=version)
    for upper in bounds:
        done = fold_batch(spark, rules, state_dir, upper, deny, done)
    return done


def latest_per_location_merge(
    spark: SparkSession, source_dir: str, batches: int = 4, state_dir: str | None = None
) -> DataFrame:
    """Upsert the rule table in load-time batches into a newest-per-location table; return it.

    Given the ``state_dir`` of an earlier run, the job resumes where that one stopped.
    """
    rules = read_rules(spark, source_dir)
    state_dir = state_dir or run_dir(spark, "latest_per_location_merge")
    run_incremental(spark, rules, state_dir, load_bounds(rules, batches))
    record = latest_commit(spark, f"{state_dir}/{STATE}")
    if record is None:
        return spark.createDataFrame([], ALLOCATION_RULES)
    return read_record(spark, record).select(RULE_COLUMNS)


def allocation_report_incremental(
    spark: SparkSession, source_dir: str, batches: int = 4, state_dir: str | None = None
) -> DataFrame:
    """Keep the allocation report current by folding in rule loads in batches; return the last publication.

    Given the ``state_dir`` of an earlier run, the job resumes where that one stopped.
    """
    rules, deny = read_rules(spark, source_dir), read_deny(spark, source_dir)
    state_dir = state_dir or run_dir(spark, "allocation_report_incremental")
    run_incremental(spark, rules, state_dir, load_bounds(rules, batches), deny)
    record = latest_commit(spark, f"{state_dir}/{REPORT}")
    if record is None:
        return allocation_report_rows(rules.limit(0), deny)
    return read_record(spark, record)
