"""Several tables published as one, and the removal of old publications.

The rows of all tables are written first; one commit record then names them all,
so readers pass from the old publication to the new one at a single moment and
never meet tables of different publications.  A run that stops earlier leaves no
record, and readers keep the publication before it.

Removing goes the other way round: first the commit record, so that no reader
picks the version, then its files.  A :class:`Publisher` removes only what it
published itself, failed attempts included.  Versions of other runs are counted
among those to keep but never touched.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from lodgekit.session import remove_own_folder
from lodgekit.sinks.snapshot import commit, commits, latest_commit, new_version, read_record, write_rows


class Publisher:
    """Publishes versions of a group of tables under ``target`` and removes its own old ones."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target
        #: Version and folder of everything that this object has begun to write.
        self.begun: list[tuple[str, str]] = []

    def publish(self, tables: dict[str, DataFrame], version: str | None = None) -> dict:
        """Replace all ``tables`` at once; returns the commit record with each table's row count.

        Versions sort by name; by default each call's sorts after the earlier ones.
        """
        attempt = new_version()
        version = version or attempt
        folder = f"{self.target}/data/version={version}/{attempt}"
        self.begun.append((version, folder))
        written = {name: write_rows(rows, f"{folder}/{name}") for name, rows in tables.items()}
        record = {"version": version, "attempt": attempt, "tables": written}
        commit(self.spark, self.target, record)
        return record

    def expire(self, keep: int) -> list[str]:
        """Remove all but the ``keep`` newest versions, and what failed or repeated attempts left; returns the versions removed.

        Doing it again removes nothing.
        """
        if keep < 1:
            raise ValueError("at least one version must stay readable")
        records = committed(self.spark, self.target)
        kept = sorted(records)[-keep:]
        own = {folder.rsplit("/", 1)[1] for _, folder in self.begun}
        expired = [v for v in sorted(records) if v not in kept and own.issuperset(r["attempt"] for r in records[v])]
        for version in expired:
            remove_own_folder(self.spark, f"{self.target}/_log/version={version}")
        readable = {records[version][-1]["attempt"] for version in records if version not in expired}
        for _, folder in self.begun:
            if folder.rsplit("/", 1)[1] not in readable:
                remove_own_folder(self.spark, folder)
        self.begun = [(version, folder) for version, folder in self.begun if folder.rsplit("/", 1)[1] in readable]
        return expired


def committed(spark: SparkSession, target: str) -> dict[str, list[dict]]:
    """Each version's commit records, the one that counts last; a few for each publication."""
    log = commits(spark, target)
    records: dict[str, list[dict]] = {}
    for row in [] if log is None else log.toLocalIterator():
        record = json.loads(row["value"])
        records.setdefault(record["version"], []).append(record)
    return {version: sorted(found, key=lambda r: r["attempt"]) for version, found in records.items()}


def published_versions(spark: SparkSession, target: str) -> list[dict]:
    """The commit record that counts for each version of ``target``, oldest first."""
    return [records[-1] for _, records in sorted(committed(spark, target).items())]


def read_publication(spark: SparkSession, target: str, record: dict | None = None) -> dict[str, DataFrame]:
    """Every table of the newest publication, or of the one that ``record`` names."""
    record = record or latest_commit(spark, target)
    if record is None:
        raise FileNotFoundError(f"nothing published at {target}")
    return {name: read_record(spark, table) for name, table in record["tables"].items()}
