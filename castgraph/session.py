"""Session settings and the shared working folder.

Jobs that persist intermediate tables (silver tables, graph snapshots, landed
pages, streaming checkpoints) write them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage so that a lost
executor, or a restarted driver, can read what was written.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job here: adaptive execution re-plans joins and
# coalesces small shuffles at run time, and splits skewed join partitions (a
# prolific actor is a hot key in every self-join of the edge table).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Read from ``spark.checkpoint.dir``, or from the directory set with
    ``SparkContext.setCheckpointDir``. Only a session that runs in one process
    may go without: it gets a temporary folder once. On a cluster this raises,
    since a machine-local folder would lose data with its machine.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="castgraph-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/castgraph/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Like ``saved``, but as Parquet: smaller for large tables, and read column by column."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
