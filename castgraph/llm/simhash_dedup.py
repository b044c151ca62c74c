"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.corpus import ordered_id, packed, read, text_or_empty, unpacked
from castgraph.operators.components import connected_components
from castgraph.session import saved

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits that over half of the text's shingle hashes have set.

    Words are separated by ASCII white space and A-Z is lower-cased. A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    begins = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(begins), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(begins[i:i + HASHES_AT_ONCE], ends[i:i + HASHES_AT_ONCE])], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(begins), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``print`` (the 64 bits as a signed integer) per row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "print": prints.view(np.int64)})

    return docs.select(ordered_id(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text")) \
        .mapInPandas(run, "id bigint, print bigint")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one misses any ``radius`` chosen bits.

    Every bit gets a non-zero vector of ``radius + 1`` binary digits, and every
    non-zero vector v a mask: the bits whose vectors have an odd product with
    v. Any ``radius`` vectors leave some v that is orthogonal to them all, so
    two fingerprints that differ in at most so many bits agree under its mask.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << bit for bit in range(BITS) if (v & (1 + bit % len(vectors))).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _colliding(prints: DataFrame, radius: int) -> DataFrame:
    """The fingerprints that share a masked value with another one."""
    tables = F.array(*(F.col("print").bitwiseAND(F.lit(_signed(m))) for m in covering_masks(radius)))
    keyed = prints.select("print", F.posexplode(tables).alias("table", "key"))
    shared = (keyed.groupBy("table", "key").agg(F.min("print").alias("least"), F.max("print").alias("most"))
              .filter(F.col("least") < F.col("most")).select("table", "key"))
    return keyed.join(shared, ["table", "key"]).select("print").distinct()


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that connect exactly the fingerprints within ``radius`` bits of one another.

    Two fingerprints are that close if and only if some value lies within half
    the radius of both. Every such value collects the few fingerprints around
    it and links them to the smallest, so no group of near copies, however
    large, is turned into pairs.
    """
    flips = [_signed(sum(1 << b for b in bits)) for n in range(radius // 2 + 1) for bits in combinations(range(BITS), n)]
    around: Column = F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("print").bitwiseXOR(flip))
    near = prints.select("print", F.explode(around).alias("value"))
    hubs = near.groupBy("value").agg(F.min("print").alias("least"), F.max("print").alias("most")) \
        .filter(F.col("least") < F.col("most")).select("value", "least")
    return near.join(hubs, "value").filter(F.col("print") != F.col("least")).select("print", "least").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``print`` and ``component`` (the smallest id linked, directly or not) per row.

    Documents link when their fingerprints differ in at most ``max_bits`` bits
    (an even number). Equal fingerprints are joined into one first; the masks
    then leave out all that have no close partner. Null and empty texts have
    fingerprint 0 and link like any other. Rows without an id count as one
    document after all others. An empty table gives no rows.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words))
    first = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    close = saved(_links(_colliding(first.select("print"), max_bits), max_bits))
    edges = (close.join(first, "print").select("least", F.col("first_id").alias("a"))
             .join(first.withColumnRenamed("print", "least"), "least").select("a", F.col("first_id").alias("b")))
    groups = first.join(connected_components(edges, "a", "b"), F.col("first_id") == F.col("node"), "left") \
        .select("print", F.coalesce("component", "first_id").alias("component"))
    return prints.join(groups, "print").select("id", "print", "component")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near copy with a smaller id; repeated rows all stay."""
    firsts = near_duplicate_groups(docs).filter(F.col("id") == F.col("component")).select("id").distinct()
    rows = packed(docs).withColumn("id", ordered_id("row.doc_id"))
    return unpacked(rows.join(firsts, "id", "left_semi"), docs.columns)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return near_duplicate_groups(read(spark, base, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), BITS // 4, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))
