"""Reading the corpus tables and picking columns without clashing names."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus, by a path only Spark needs to be able to open."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package where it is not installed on the executors.

    The package's sources are sent once for each application.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="lodgekit-package-")) / "lodgekit.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in root.rglob("*.py"):
            out.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


_shipped: set[str] = set()
