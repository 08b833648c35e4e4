"""Session helpers: the shared work folder and per-run output locations.

Jobs that publish snapshots, keep state or cut lineage need a folder that every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; jobs read
it from the session and never invent a machine-local one on a cluster.  Only a
``local[...]`` session without the setting (a laptop or a test) gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "lodgekit.output.dir"
WORK_DIR_CONF = "lodgekit.work.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """Root of the cluster-wide work folder (``spark.checkpoint.dir``)."""
    root = _conf(spark, "spark.checkpoint.dir") or _conf(spark, WORK_DIR_CONF)
    if root:
        return root.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="lodgekit-")
    spark.conf.set(WORK_DIR_CONF, root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their tables: ``lodgekit.output.dir`` or a folder under the shared one."""
    return _conf(spark, OUTPUT_DIR_CONF) or f"{shared_dir(spark)}/lodgekit"


def job_dir(spark: SparkSession, job: str) -> str:
    """Stable folder for one job's published output."""
    return f"{output_root(spark)}/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run's scratch output (state, staging, checkpoints)."""
    return f"{output_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df, folder: str):
    """Write ``df`` as a Parquet table under ``folder`` and read it back.

    Cuts lineage in a single pass (``checkpoint()`` computes the last stage
    twice), and the table lives in the shared folder, so it survives the loss
    of any executor.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder this run created (best effort)."""
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    except Exception:
        pass
