"""Removal of passages that an earlier document holds, by hashing short pieces of lines."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castgraph.llm.corpus import ordered_id, read, text_or_empty
from castgraph.session import saved, written

#: Fewer repeated words in a row are ordinary phrases, headings or notices.
MIN_WORDS = 20
#: A line is cut where the hash of two neighbouring words is the least among so many on either side.
CUT_REACH = 4
#: Pieces of more words, such as one word over and over, have no such place inside and are cut into even parts.
LONG_PIECE, PART_WORDS = 64, 16
#: How far a match is followed beyond its pieces; these are much shorter.
CONTEXT_CHARS = 800
WORD = re.compile(r"\S+")


def cuts(codes: np.ndarray, line: np.ndarray, reach: int = CUT_REACH) -> np.ndarray:
    """Which words begin a piece, by each word's hash and the number of its line.

    Only the words nearby decide, so a passage is cut alike wherever it stands.
    """
    begins = np.flatnonzero(np.diff(line, prepend=-1))
    if len(codes) > 2 * reach + 1:
        pair = ((codes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ codes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(16)
        size = len(pair) - 2 * reach
        middle = pair[reach:reach + size]
        least = line[:size] == line[2 * reach + 1:]
        for away in range(1, reach + 1):
            least &= (middle < pair[reach - away:][:size]) & (middle <= pair[reach + away:][:size])
        begins = np.union1d(begins, np.flatnonzero(least) + reach + 1)
    ends = np.append(begins[1:], len(codes))
    long = ends - begins > LONG_PIECE
    return np.unique(np.concatenate([begins, *(np.arange(b, e, PART_WORDS) for b, e in zip(begins[long], ends[long]))]))


def text_units(texts: Iterable[str]) -> pd.DataFrame:
    """The pieces of every line: text ``number``, ``begin``, ``end``, ``words`` and a hash ``h1``, ``h2`` of the normal form.

    The words of all texts are hashed and cut together, which takes a fraction of the time of going line by line.
    """
    codes, sizes, lengths, lines, normal, spaced = [], [], [], [], [], []
    for number, text in enumerate(texts):
        at = 0
        for line in text.split("\n"):
            own = line.split()
            if own:
                if " ".join(own) != line:  # other spacing: the words' places cannot be told from their lengths
                    spaced.append((len(codes), [at + w.start() for w in WORD.finditer(line)]))
                lines.append((number, at, len(codes)))
                lengths.extend(map(len, own))
                normal.append(" ".join(line.lower().split()).encode("utf-8", "replace"))
                words = normal[-1].split(b" ")
                codes.extend(map(crc32, words))
                sizes.extend(map(len, words))
            at += len(line) + 1
    if not lines:
        return pd.DataFrame({c: [] for c in ("number", "begin", "end", "words", "h1", "h2")})
    number, at, first = np.array(lines, np.int64).T
    count = len(codes)
    line = np.repeat(np.arange(len(lines)), np.diff(first, append=count))
    length = np.array(lengths, np.int64)
    before = np.cumsum(length + 1) - length - 1
    begin = at[line] + before - before[first][line]
    for k, places in spaced:
        begin[k:k + len(places)] = places
    starts = cuts(np.array(codes, np.uint64), line)
    ends = np.append(starts[1:], count)
    size = np.array(sizes, np.int64)
    to = np.cumsum(size + 1) - 1
    joined = b" ".join(normal)
    digests = b"".join(xxhash.xxh3_128_digest(joined[b:e]) for b, e in zip((to - size)[starts].tolist(), to[ends - 1].tolist()))
    h1, h2 = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"number": number[line[starts]], "begin": begin[starts], "end": (begin + length)[ends - 1],
                         "words": ends - starts, "h1": h1, "h2": h2})


def shared_words(own: str, other: str, backwards: bool) -> list[tuple[int, int]]:
    """Begin and end of the words of ``own`` that ``other`` shares, from the begin on or back from the end."""
    step = -1 if backwards else 1
    found, at = [], len(own) if backwards else 0
    for word, low, twin in zip(own.split()[::step], own.lower().split()[::step], other.lower().split()[::step]):
        if low != twin:
            break
        begin = own.rindex(word, 0, at) if backwards else own.index(word, at)
        found.append((begin, begin + len(word)))
        at = begin if backwards else begin + len(word)
    return found


def widened(runs: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """Runs with the shared words around them: where these begin (``around``) and how far they reach (``low``, ``high``)."""
    rows = []
    for r in runs.itertuples():
        origin = r.begin - len(r.own_before)
        before = [(origin + b, origin + e) for b, e in shared_words(r.own_before, r.first_before, True)]
        after = [(r.end + b, r.end + e) for b, e in shared_words(r.own_after, r.first_after, False)]
        around = [b for b, _ in before + after]
        if r.words + len(around) >= min_words:
            rows.append((r.id, r.begin, r.end, r.words, r.first_id, min([r.begin, *around]), max([r.end, *(e for _, e in after)]), around))
    return pd.DataFrame(rows, columns=["id", "begin", "end", "words", "first_id", "low", "high", "around"])


def joined_passages(runs: list[dict]) -> list[tuple[int, int, int, int]]:
    """Begin, end, words and first id of one document's passages: widened runs, in order, that overlap become one."""
    out: list[dict] = []
    for r in runs:
        new = {"begin": r["low"], "end": r["high"], "cores": [(r["begin"], r["end"], r["words"])], "around": set(r["around"]),
               "first_id": r["first_id"]}
        while out and new["begin"] < out[-1]["end"]:
            last = out.pop()
            new = {"begin": min(last["begin"], new["begin"]), "end": max(last["end"], new["end"]), "cores": last["cores"] + new["cores"],
                   "around": last["around"] | new["around"], "first_id": min(last["first_id"], new["first_id"])}
        out.append(new)
    rows = []
    for p in out:
        inside = sum(any(b <= at < e for b, e, _ in p["cores"]) for at in p["around"]) if len(p["cores"]) > 1 else 0
        rows.append((p["begin"], p["end"], sum(n for _, _, n in p["cores"]) + len(p["around"]) - inside, p["first_id"]))
    return rows


def units(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``unit`` (its number in the text), ``begin``, ``end``, ``words`` and a 128-bit hash ``h1``, ``h2``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = text_units(part["text"])
                if len(found):
                    number = found.pop("number")
                    found.insert(0, "id", part["id"].to_numpy()[number])
                    found.insert(1, "unit", number.groupby(number).cumcount())
                    yield found

    return docs.select(ordered_id(id_col).alias("id"), text_or_empty(text_col).alias("text")) \
        .mapInPandas(run, "id bigint, unit int, begin int, end int, words int, h1 bigint, h2 bigint")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage to remove: ``begin`` and ``end`` in the original text, ``words``, ``first_id``.

    A piece of a line repeats when the same words, whatever their case and
    spacing, come earlier: in a document with a smaller id or further up. The
    earliest occurrence stays. Repeated pieces in a row form a passage, which is
    followed word by word beyond its first and last piece for as long as the
    earlier occurrence has the same words, and counts from ``min_words`` words
    on; ``first_id`` is the smallest id that a piece of it came from. The pieces
    are found and dealt out by their hash once, for the earliest occurrences and
    for the repeats alike.

    Null and empty texts have no passages. Rows that repeat an id are one
    document. Documents without an id come last and are reported with a null id.
    """
    found = units(docs, id_col, text_col).repartition("h1", "h2")
    # The number of words is in the struct so that both sides of the join have the same columns and share one shuffle.
    first = found.groupBy("h1", "h2").agg(F.min(F.struct("id", "unit", "begin", "end", "words")).alias("first"), F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") > 1).select("h1", "h2", "first")
    repeats = found.join(first, ["h1", "h2"]).filter((F.col("id") != F.col("first.id")) | (F.col("unit") != F.col("first.unit"))) \
        .select("id", "unit", "begin", "end", "words", "first").distinct()
    row = F.row_number().over(Window.partitionBy("id").orderBy("unit"))
    runs = saved(repeats.withColumn("run", F.col("unit") - row).groupBy("id", "run").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.sum("words").alias("words"),
        F.min("first.id").alias("first_id"), F.min_by("first", "unit").alias("head"), F.max_by("first", "unit").alias("tail")))
    return followed(runs, docs, id_col, text_col, min_words).select(
        F.when(F.col("id") != 2**63 - 1, F.col("id")).alias(id_col), "begin", "end", "words", "first_id")


def followed(runs: DataFrame, docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """The passages that ``runs`` make with the words around them that their earlier occurrence shares."""
    places = {"own_before": ("id", "begin", True), "own_after": ("id", "end", False),
              "first_before": ("head.id", "head.begin", True), "first_after": ("tail.id", "tail.end", False)}
    wanted = runs.select(F.explode(F.array(*(
        F.struct(F.col(i).alias("id"), F.col(at).alias("at"), F.lit(back).alias("back")) for i, at, back in places.values()
    ))).alias("w")).select("w.*").distinct()
    texts = docs.select(ordered_id(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    start = F.greatest(F.col("at") - CONTEXT_CHARS, F.lit(0))
    around = F.when(F.col("back"), F.substring("text", start + 1, F.col("at") - start)) \
        .otherwise(F.substring("text", F.col("at") + 1, F.lit(CONTEXT_CHARS)))
    # Rows that repeat an id are one document; the least text stands for them.
    near = written(wanted.join(texts, "id").select("id", "at", "back", around.alias("near"))
                   .groupBy("id", "at", "back").agg(F.min("near").alias("near")), "passage-contexts")
    for name, (doc, at, back) in places.items():
        side = near.filter(F.col("back") == back).select(F.col("id").alias("_id"), F.col("at").alias("_at"), F.col("near").alias(name))
        runs = runs.join(side, (F.col(doc) == F.col("_id")) & (F.col(at) == F.col("_at"))).drop("_id", "_at")

    def widen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from (widened(batch, min_words) for batch in batches)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(one, *p) for one, its in zip(batch["id"], batch["runs"]) for p in joined_passages(its)]
            yield pd.DataFrame(rows, columns=["id", "begin", "end", "words", "first_id"])

    wide = runs.select("id", "begin", "end", "words", "first_id", *places).mapInPandas(
        widen, "id bigint, begin int, end int, words bigint, first_id bigint, low int, high int, around array<int>")
    per_text = wide.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(*wide.columns[1:]))).alias("runs"))
    return per_text.mapInPandas(join, "id bigint, begin int, end int, words bigint, first_id bigint")


def without_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_words: int = MIN_WORDS) -> DataFrame:
    """``id_col`` and ``kept``: the pieces of each text that stay, each with its ``begin`` in the original."""
    spans = repeated_passages(docs, id_col, text_col, min_words).groupBy(ordered_id(id_col).alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    rows = docs.select(F.col(id_col).alias("own"), ordered_id(id_col).alias("id"), text_or_empty(text_col).alias("text")) \
        .join(spans, "id", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<begin:int,end:int>>"))
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["begin"]), F.array(F.char_length("text")))
    pieces = F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("begin"), F.substring("text", b + 1, e - b).alias("text")))
    return rows.select(F.col("own").alias(id_col), F.filter(pieces, lambda p: p["text"] != "").alias("kept"))


def passages(spark: SparkSession, base: str) -> DataFrame:
    """The passages of every document that an earlier one already holds."""
    return repeated_passages(read(spark, base, "documents"))
