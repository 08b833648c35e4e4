"""Jobs that publish several reports together or keep a history of publications."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.plans.allocation import allocation_report_rows
from lodgekit.plans.roster import roster_for, roster_rows
from lodgekit.session import job_dir, run_dir
from lodgekit.sinks.publication import Publisher, published_versions, read_publication
from lodgekit.sources.tables import read_cities, read_deny, read_micromarkets, read_rules, read_table

KEPT_VERSIONS = 3


def published_reports_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the allocation report and the roster together; one row for each with the rows it holds.

    Readers (``read_publication``) find both reports of one refresh at any moment.
    """
    reports = {
        "allocation_report": allocation_report_rows(read_rules(spark, source_dir), read_deny(spark, source_dir)),
        "property_roster": roster_for(spark, source_dir),
    }
    record = Publisher(spark, job_dir(spark, "published_reports")).publish(reports)
    counts = [(name, table["rows"]) for name, table in record["tables"].items()]
    return spark.createDataFrame(counts, "report string, published_rows bigint")


def published_version_expiry(spark: SparkSession, source_dir: str, keep: int = KEPT_VERSIONS) -> DataFrame:
    """Publish the roster of every capture as a version, remove all but the ``keep`` newest, and count what is left.

    Publications are few (one a month), so they are published one after another.
    """
    captures = read_table(spark, source_dir, "residence_captures")
    micromarkets, cities = read_micromarkets(spark, source_dir), read_cities(spark, source_dir)
    publisher = Publisher(spark, run_dir(spark, "roster-versions"))
    instants = captures.select("published_at").distinct().orderBy("published_at")
    for row in instants.toLocalIterator():
        capture = captures.where(F.col("published_at") == F.lit(row["published_at"]).cast("timestamp_ntz"))
        version = f"v{row['published_at']:%Y%m%dT%H%M%S%f}"
        publisher.publish({"property_roster": roster_rows(capture, micromarkets, cities)}, version)
    publisher.expire(keep)
    counts = [
        read_publication(spark, publisher.target, record)["property_roster"].agg(
            F.to_timestamp_ntz(F.lit(record["version"][1:]), F.lit("yyyyMMdd'T'HHmmssSSSSSS")).alias("published_at"),
            F.count(F.lit(1)).alias("published_rows"),
        )
        for record in published_versions(spark, publisher.target)
    ]
    empty = spark.createDataFrame([], "published_at timestamp_ntz, published_rows bigint")
    return reduce(DataFrame.unionAll, counts, empty)
