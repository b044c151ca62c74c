"""Continuous jobs over the response log, read as a stream of Parquet files.

Both jobs keep their running result in Spark's state store (checkpointed
under the query's checkpoint folder) and emit only the keys a micro-batch
changed. The sink appends those changes under ``batch_id=<n>``; replaying a
batch after a crash appends the same rows again, and readers take one row
of the latest batch per key, so a replay adds nothing and nothing is deleted.

Neither job sets a watermark: rows may arrive days late and must still be
counted, so state is kept for every key. On a cluster, use the RocksDB
state store provider so state can exceed memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castgraph import schemas
from castgraph.operators.common import first_per_key
from castgraph.sources import responses as log

FILING_KEY = ["ingest_month", "movie_id"]
HOUR_KEY = ["window_start", "kind", "status"]


def read_log_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The response log as a stream of Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(schemas.RESPONSE_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _change_writer(out: str, key: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
            .parquet(f"{out}/changes/batch_id={batch_id}")

    return write


def read_changes(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """The current result of a change-log sink: the latest change of each key."""
    changes = spark.read.parquet(f"{out}/changes")
    return first_per_key(changes, key, [F.col("batch_id").desc()]).drop("batch_id")


def credit_filings(stream: DataFrame) -> DataFrame:
    """Running earliest readable credits payload per (ingest_month, movie_id).

    min() over (requested_at, response_id) is insensitive to order and to
    repeated rows, so late rows replace a filing made before they arrived and
    a replayed row changes nothing. Unreadable rows enter the min as null, so
    no filter sits below the parse (which would parse each body twice).
    """
    parsed = log.parse_credits(stream).select(
        "ingest_month", F.col("request_key").alias("movie_id"), "response_id", "requested_at", "parsed_ok",
        F.coalesce(F.json_array_length("cast"), F.lit(0)).cast("int").alias("cast_entries"),
        F.coalesce(F.json_array_length("crew"), F.lit(0)).cast("int").alias("crew_entries"),
    )
    entry = F.struct("requested_at", "response_id", "cast_entries", "crew_entries")
    best = parsed.groupBy(*FILING_KEY).agg(F.min(F.when(F.col("parsed_ok"), entry)).alias("p"))
    return best.filter(F.col("p").isNotNull()).select(
        *FILING_KEY, "p.response_id", "p.requested_at", "p.cast_entries", "p.crew_entries"
    )


def hourly_status_counts(stream: DataFrame) -> DataFrame:
    """Running count of distinct responses per (hour of requested_at, kind, status)."""
    unique = stream.select("response_id", "kind", "status", "requested_at").dropDuplicates(["response_id"])
    hours = unique.groupBy(F.window("requested_at", "1 hour").alias("w"), "kind", "status").count()
    return hours.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), "kind", "status",
        F.col("count").alias("responses"),
    )


def start(result: DataFrame, out: str, checkpoint: str, key: list[str], available_now: bool = True,
          name: str | None = None) -> StreamingQuery:
    """Start writing a running result's changes to ``out``; resumes from ``checkpoint``."""
    writer = (result.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_change_writer(out, key)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
