"""Benchmark passages inside training documents, found by spaced seeds over words."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.corpus import ordered_id, packed, read, text_or_empty, unpacked
from castgraph.session import saved

#: 1 marks the words that a seed hashes, 0 those it ignores. Six words make a chance hit rare.
#: The ignored places differ, so that one changed word in any place leaves a seed that still matches.
MASKS = ("1111011", "110100111")
OVERLAP_WORDS = 13
MIN_EQUAL = 0.8
#: Seeds that are broadcast at once: about 50 MB. More seeds are searched in further blocks.
BLOCK_SEEDS = 100_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _seed(found: Column, at: Column, mask: str, number: int) -> Column:
    """The hash of a mask's words from position ``at``, or null if the text ends before."""
    picked = [F.get(found, at + i) for i, use in enumerate(mask) if use == "1"]
    return F.when(at + len(mask) <= F.size(found), F.xxhash64(F.lit(number), *picked))


def _seeds(texts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """One row per text, position and mask: ``id``, ``words``, ``at``, ``seed``."""
    # The outer form, as Spark would normalise every text twice to skip empty word lists, which there are none of.
    placed = texts.select("id", "words", F.posexplode_outer("words").alias("at", "word"))
    keys = F.array(*(_seed(F.col("words"), F.col("at"), m, i) for i, m in enumerate(masks)))
    return placed.select("id", "words", "at", F.explode(keys).alias("seed")).filter(F.col("seed").isNotNull())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                       text_col: str = "text", masks: tuple[str, ...] = MASKS, overlap_words: int = OVERLAP_WORDS,
                       min_equal: float = MIN_EQUAL, block_seeds: int = BLOCK_SEEDS) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    A seed hit counts when, in any stretch of ``overlap_words`` words of the
    item that holds it (the whole item if shorter), at least ``min_equal`` of
    the words stand in the document at the same places. ``first_word`` and
    ``last_word`` bound the document's matching stretches, and ``equal_words``
    is the most found in one stretch.

    The benchmark's seeds are broadcast in blocks of bounded size; documents
    stream past them and are never shuffled or exploded to disk, so a passage
    in a third of all documents costs only its own result rows. Null or empty
    texts and items shorter than a mask match nothing. Rows without an item id
    are ignored; documents without an id are reported together with a null id.
    """
    items = benchmark.select(F.col(item_col).alias("id"), words(text_or_empty(text_col)).alias("words")) \
        .filter(F.col("id").isNotNull()).distinct()
    size = F.least(F.lit(overlap_words), F.size("words"))
    begin = F.greatest(F.lit(0), F.least(F.col("at") + min(map(len, masks)), F.size("words")) - size)
    length = F.least(F.size("words"), F.col("at") + size) - begin
    seeds = _seeds(items, masks).select(
        "seed", F.col("id").alias("item"), (F.col("at") - begin).alias("offset"), size.alias("size"),
        F.slice("words", begin + 1, length).alias("around"))
    blocks = max(1, ceil(seeds.count() / block_seeds))

    texts = docs.select(ordered_id(id_col).alias("id"), words(text_or_empty(text_col)).alias("words"))
    found = _seeds(texts, masks)
    start = F.col("at") - F.col("offset")
    before = F.greatest(-start, F.lit(0))  # places that lie before the document's first word
    hits = None
    for block in range(blocks):
        part = seeds.filter(F.pmod(F.xxhash64("item", "offset", "around"), F.lit(blocks)) == block)
        near = found.join(F.broadcast(part), "seed").select(
            "id", "item", "size", start.alias("start"), "around", before.alias("before"),
            F.slice("words", start + before + 1, F.size("around") - before).alias("there"))
        hits = near if hits is None else hits.unionByName(near)
    # Written out first: within the scan, the comparison would copy a document's whole word list for every hit.
    hits = saved(hits.distinct())
    same = F.transform("around", lambda word, i: F.when(F.get("there", i - F.col("before")) == word, 1).otherwise(0))
    stretches = F.transform(
        F.sequence(F.lit(0), F.size("around") - F.col("size")),
        lambda at: F.struct((F.col("start") + at).alias("first"), F.aggregate(
            F.slice("same", at + 1, F.col("size")), F.lit(0), lambda total, one: total + one).alias("equal")))
    hits = hits.withColumn("same", same).select("id", "item", "size", F.inline(stretches)) \
        .filter(F.col("equal") >= F.col("size") * min_equal)
    return hits.groupBy("id", "item").agg(
        F.greatest(F.min("first"), F.lit(0)).alias("first_word"), F.max(F.col("first") + F.col("size") - 1).alias("last_word"),
        F.max("equal").alias("equal_words"),
    ).select(F.when(F.col("id") != 2**63 - 1, F.col("id")).alias(id_col), F.col("item").alias(item_col),
             "first_word", "last_word", "equal_words")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark. Documents without an id go together."""
    leaked = benchmark_overlaps(docs, benchmark).select(ordered_id("doc_id").alias("id")).distinct()
    rows = packed(docs).withColumn("id", ordered_id("row.doc_id"))
    return unpacked(rows.join(leaked, "id", "left_anti"), docs.columns)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The documents that hold passages of the benchmark, and which."""
    return benchmark_overlaps(read(spark, base, "documents"), read(spark, base, "benchmark"))
