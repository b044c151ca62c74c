"""From crawled documents to encoded training text, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castgraph.llm import decontaminate, encoding, line_dedup, simhash_dedup, toxicity
from castgraph.llm.corpus import read
from castgraph.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that a classifier trained on the table ``labels`` does not find toxic."""
    return toxicity.without_toxic(docs, read(spark, base, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document without the lines that an earlier document holds."""
    return line_dedup.cleaned_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash_dedup.one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that hold no passage of the table ``benchmark``."""
    return decontaminate.without_benchmark(docs, read(spark, base, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents with their token ids and the text these decode to."""
    return encoding.encode(docs, encoding.definition())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base``; each result is written before the next stage reads it."""
    work = new_work_dir(spark, "corpus")
    docs = read(spark, base, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        out = f"{work}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, base).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
