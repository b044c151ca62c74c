"""Removal of lines that many documents repeat, such as menus, notices and license lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.corpus import digest_bytes, lower_ascii, ordered_id, packed, read, text_or_empty, unpacked

BLANKS = " \t\n\v\f\r"
MIN_CHARS = 10
MIN_DOCS = 2


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The positions of the lines each document loses: ``id``, ``version``, ``dropped``.

    Lines are compared by a 128-bit hash of the stripped, lower-cased line.
    A line that ``min_docs`` or more documents hold stays in the document with
    the smallest id. Counting combines rows before each shuffle, and adaptive
    execution splits the join on a very common line. ``version`` is a hash of
    the text, which keeps rows apart that repeat an id with another text.
    """
    lines = (
        docs.select(ordered_id(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("version"),
                    F.split(text_or_empty(text_col), "\n", -1).alias("lines"))
        .select("id", "version", F.posexplode("lines").alias("pos", "line"))
        .select("id", "version", "pos", F.btrim("line", F.lit(BLANKS)).alias("key"))
        .filter(F.char_length("key") >= min_chars)
        .select("id", "version", "pos", digest_bytes(F.md5(lower_ascii(F.col("key")))).alias("hash"))
    )
    common = (
        lines.groupBy("hash", "id").agg(F.lit(1).alias("one"))
        .groupBy("hash").agg(F.count(F.lit(1)).alias("docs"), F.min("id").alias("first_id"))
        .filter(F.col("docs") >= min_docs).select("hash", "first_id")
    )
    return (
        lines.join(common, "hash").filter(F.col("id") != F.col("first_id"))
        .groupBy("id", "version").agg(F.array_sort(F.collect_set("pos")).alias("dropped"))
    )


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted positions ``dropped``: the stretches between them, in order."""
    def stretch(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(dropped, i - 1) + 1)
        end = F.coalesce(F.get(dropped, i), F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``row`` (the input row), ``n_lines``, ``n_dropped`` and ``kept_text`` per document.

    Lines end at ``\\n``; a null or empty text is one empty line. Lines shorter
    than ``min_chars`` after stripping always stay. A document may lose every
    line; its text is then empty. Documents without an id count as one
    document that comes last. Repeated rows get the same result each. An empty
    table gives no rows.
    """
    drops = repeated_lines(docs, id_col, text_col, min_chars, min_docs)
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    rows = packed(docs).withColumns({
        "id": F.coalesce(F.col("row").getField(id_col).cast("bigint"), F.lit(2**63 - 1)),
        "version": F.xxhash64(text),
    })
    joined = rows.join(drops, ["id", "version"], "left").select(
        "row", F.split(text, "\n", -1).alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    return joined.select(
        "row", F.size("lines").cast("bigint").alias("n_lines"), F.size("dropped").cast("bigint").alias("n_dropped"),
        F.array_join(_without(F.col("lines"), F.col("dropped")), "\n").alias("kept_text"),
    )


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The documents with their repeated lines removed and ``n_chars`` counted anew."""
    rows = drop_repeated_lines(docs)
    return unpacked(rows, docs.columns, text=F.col("kept_text"),
                    n_chars=F.char_length("kept_text").cast(dict(docs.dtypes).get("n_chars", "bigint")))


def boilerplate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its lines, how many of them repeat another document's, and the hash of the rest."""
    return drop_repeated_lines(read(spark, base, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
