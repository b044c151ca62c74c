"""Exact deduplication by content hash, with a byte comparison inside each hash group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.corpus import digest_bytes, lower_ascii, read, text_or_empty


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest", digest=F.md5) -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Texts are equal when their bytes agree after lower-casing A-Z. The grouping
    key is a 128-bit hash followed by the text itself, so equal hashes of
    different texts stay apart; ``digest`` can be replaced to provoke that. The
    aggregation combines copies before the shuffle, so a text that a third of
    all rows share reaches its reducer as one row per map task, and only
    digests, never texts, are joined back to the rows.

    Returns ``id_col``, ``keep_id`` (the smallest or largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``. Null texts count as empty. A
    row without an id is kept only when no row of its group has one. Rows that
    repeat an id are kept or dropped together. An empty table gives no rows.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), lower_ascii(text_or_empty(text_col)).alias("norm"))
    groups = (
        rows.groupBy(digest_bytes(digest("norm")).alias("hash"), "norm")
        .agg(choose("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", digest_bytes(F.sha2("norm", 256)).alias("sha"), "keep_id", "group_size")
    )
    keyed = rows.select("id", digest_bytes(digest("norm")).alias("hash"), digest_bytes(F.sha2("norm", 256)).alias("sha"))
    return keyed.join(groups, ["hash", "sha"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return exact_groups(read(spark, base, "documents"), keep="largest")
