"""What the text operators share: reading tables and carrying whole input rows along."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAST_ID = 2**63 - 1


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    ``lower`` is several times faster than ``translate`` and does the same to plain ASCII.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def digest_bytes(hexadecimal: Column) -> Column:
    """A hexadecimal digest as bytes; never null, so that joins on it need no second evaluation."""
    return F.coalesce(F.unhex(hexadecimal), F.lit(b""))


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def ordered_id(doc_id: str) -> Column:
    """The id as a sort key; documents without an id count as one document after all others."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.lit(LAST_ID))


def packed(docs: DataFrame) -> DataFrame:
    """Every input row as one struct ``row``, so that its column names clash with nothing."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def unpacked(rows: DataFrame, columns: list[str], **replaced: Column) -> DataFrame:
    """The input columns again, with some of them replaced."""
    return rows.select(*(replaced.get(c, F.col("row").getField(c)).alias(c) for c in columns))
