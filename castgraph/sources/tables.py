"""Parquet tables: plain reads and writes, and append-only versioned tables.

Nothing here deletes or overwrites existing files. Plain Parquet has no
transactions, and replacing a table that is being read would destroy it, so
a table that must be *replaced* is written as a new version folder and then
made current by appending a one-line publish record. Readers take the
latest published version; a crashed write is never published and is simply
ignored, and earlier versions stay readable until someone removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


def write_table(df: DataFrame, base: str, name: str, partitions: int | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet table ``name`` under ``base``; fails if it exists.

    ``partitions`` spreads the rows over that many files first (a hash
    repartition); by default the plan's own partitioning is kept.
    """
    path = table_path(base, name)
    if partitions:
        df = df.repartition(partitions)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, base: str, name: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table and return the table read back.

    Reading back cuts the lineage: later stages, and recomputation after an
    executor loss, start from the written files instead of the whole plan.
    """
    write_table(df, base, name, partition_by=partition_by)
    return read_table(spark, base, name)


def read_or_empty(spark: SparkSession, paths: str | list[str], schema: str, base: str | None = None) -> DataFrame:
    """Parquet files read with a declared schema; no rows when nothing was written there yet.

    Only a missing path counts as nothing written. Any other read error is
    raised, since taking it for an empty table would write everything again.
    """
    reader = spark.read.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    try:
        return reader.parquet(*([paths] if isinstance(paths, str) else paths))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_version_id() -> str:
    """A fresh version name that sorts after every earlier one written by this clock."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` current under ``root`` by appending a publish record."""
    spark.range(0, 1, 1, 1).select(F.lit(version).alias("version")) \
        .write.mode("append").text(f"{root.rstrip('/')}/_published")


def published_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """All published versions under ``root`` (column ``version``), or None when there is none."""
    try:
        return spark.read.text(f"{root.rstrip('/')}/_published").withColumnRenamed("value", "version")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing published yet


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest published version under ``root``, or None."""
    versions = published_versions(spark, root)
    if versions is None:
        return None
    return versions.agg(F.max("version")).first()[0]


def write_version(spark: SparkSession, df: DataFrame, root: str, name: str,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root`` and publish it."""
    version = new_version_id()
    write_table(df, f"{root}/{name}", version, partition_by=partition_by)
    publish(spark, f"{root}/{name}", version)
    return version


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current (latest published) version of table ``name`` under ``root``."""
    version = current_version(spark, f"{root}/{name}")
    if version is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return read_table(spark, f"{root}/{name}", version)


def publish_snapshot(spark: SparkSession, root: str, snapshot: str) -> None:
    """Make the graph snapshot folder ``snapshot`` under ``root`` current.

    Call only after every table of the snapshot is written; until then
    readers keep seeing the previous snapshot.
    """
    publish(spark, root, snapshot)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Name of the current graph snapshot under ``root``, or None."""
    return current_version(spark, root)
