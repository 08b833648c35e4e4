"""How the residence master changed between the publications of the roster.

``residence_captures`` holds the master as it stood at each publication.  The
publications are few (one a month), so the table that numbers them is broadcast
by Spark's own size estimate; every other step is keyed by residence, and
repeated rows of a capture are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.plans.roster import live
from lodgekit.sources.tables import read_table


def publications(captures: DataFrame) -> DataFrame:
    """``(published_at, number, next_at)`` of each publication in time order; the last has no ``next_at``."""
    # One row for each publication: a window over all of them is small.
    in_order = Window.orderBy("published_at")
    return (
        captures.select("published_at")
        .distinct()
        .select(
            "published_at",
            F.row_number().over(in_order).alias("number"),
            F.lead("published_at").over(in_order).alias("next_at"),
        )
    )


def residence_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state of a residence with the time it held.

    A state held over neighbouring publications is one row, from the first of them
    until the publication after the last; a state that returns later starts a new row.
    """
    captures = read_table(spark, source_dir, "residence_captures")
    state = [c for c in captures.columns if c != "published_at"]
    seen = captures.distinct().join(publications(captures), "published_at")
    # Along a run of neighbouring publications, number and rank grow together.
    run = F.col("number") - F.row_number().over(Window.partitionBy(*state).orderBy("number"))
    return (
        seen.withColumn("run", run)
        .groupBy(*state, "run")
        .agg(F.min("published_at").alias("valid_from"), F.max_by("next_at", "number").alias("valid_to"))
        .drop("run")
    )


def roster_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residences that a publication's roster gained or lost against the publication before it."""
    captures = read_table(spark, source_dir, "residence_captures")
    numbered = publications(captures)
    listed = live(captures.select("uuid", "published_at", "residence_name", "core_residence_name"))
    present = (
        captures.select("uuid", "published_at", F.lit(None).cast("string").alias("name"), F.lit(False).alias("listed"))
        .unionAll(listed.select("uuid", "published_at", "residence_name", F.lit(True)))
        .groupBy("uuid", "published_at")
        .agg(F.max("name").alias("name"), F.max("listed").alias("listed"))
        .join(numbered, "published_at")
    )
    # Every capture of a residence speaks for its own publication and for the one after it.
    after = present.where("next_at is not null").select(
        "uuid", F.col("next_at").alias("published_at"), F.lit(False).alias("later"), "name", "listed"
    )
    now = present.where("number > 1").select("uuid", "published_at", F.lit(True), "name", "listed")
    both = after.unionAll(now).groupBy("published_at", "uuid").agg(
        F.coalesce(F.max(F.when(F.col("later"), F.col("listed"))), F.lit(False)).alias("on_later"),
        F.coalesce(F.max(F.when(~F.col("later"), F.col("listed"))), F.lit(False)).alias("on_earlier"),
        (F.count(F.lit(1)) == 2).alias("in_both_captures"),
        F.max("name").alias("residence_name"),
    )
    return both.where(F.col("on_later") != F.col("on_earlier")).select(
        "published_at",
        "uuid",
        F.when(F.col("on_later"), F.lit("added")).otherwise(F.lit("dropped")).alias("change"),
        "in_both_captures",
        "residence_name",
    )


def roster_capacity_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beds opened, closed, moved and resized in each micromarket between neighbouring publications.

    ``beds_before + opened - closed + moved_in - moved_out + resized = beds_after``.
    """
    captures = read_table(spark, source_dir, "residence_captures")
    listed = (
        live(captures)
        .groupBy("uuid", "published_at")
        .agg(F.max(F.struct("micromarket_id", "bed_count")).alias("state"))
        .join(publications(captures), "published_at")
        .withColumn("state", F.struct("state.micromarket_id", F.coalesce("state.bed_count", F.lit(0)).alias("beds")))
    )
    # Every listing speaks for its own publication and, as the state before, for the next one.
    before = listed.where("next_at is not null").select("uuid", F.col("next_at").alias("published_at"), F.lit(False).alias("later"), "state")
    after = listed.where("number > 1").select("uuid", "published_at", F.lit(True), "state")
    pairs = before.unionAll(after).groupBy("published_at", "uuid").agg(
        F.max(F.when(~F.col("later"), F.col("state"))).alias("old"), F.max(F.when(F.col("later"), F.col("state"))).alias("new")
    )
    stayed = F.col("old").isNotNull() & F.col("new").isNotNull()
    moved = stayed & ~F.col("old.micromarket_id").eqNullSafe(F.col("new.micromarket_id"))
    old, new = F.coalesce("old.beds", F.lit(0)), F.coalesce("new.beds", F.lit(0))

    def side(present: Column, state: str, **beds: Column) -> Column:
        """What one residence adds to the micromarket of one of its two states."""
        names = ["beds_before", "opened_beds", "closed_beds", "moved_in_beds", "moved_out_beds", "resized_beds", "beds_after"]
        sums = [F.coalesce(beds.get(name, F.lit(0)), F.lit(0)).cast("bigint").alias(name) for name in names]
        return F.when(present, F.struct(F.col(f"{state}.micromarket_id").alias("micromarket_id"), *sums))

    sides = F.array(
        side(
            F.col("old").isNotNull(),
            "old",
            beds_before=old,
            closed_beds=F.when(~stayed, old),
            moved_out_beds=F.when(moved, old),
            resized_beds=F.when(stayed & ~moved, new - old),
        ),
        side(F.col("new").isNotNull(), "new", beds_after=new, opened_beds=F.when(~stayed, new), moved_in_beds=F.when(moved, new)),
    )
    parts = pairs.select("published_at", F.explode(sides).alias("side")).where("side is not null").select("published_at", "side.*")
    sums = [F.sum(name).alias(name) for name in parts.columns[2:]]
    return parts.groupBy("published_at", "micromarket_id").agg(*sums)
