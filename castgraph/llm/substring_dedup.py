"""Removal of long byte strings that occur earlier in the corpus, by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.corpus import ordered_id, read, text_or_empty
from castgraph.session import written

LENGTH = 100
#: An anchor is the string of this length with the smallest hash in a window of LENGTH bytes.
ANCHOR = 24
BEFORE = LENGTH - ANCHOR
#: Bytes hashed at a time. Few enough to stay in a processor's cache.
SLICE_BYTES = 1 << 17
#: Bytes whose suffixes one task sorts at a time, and contexts that one anchor may bring to a task.
SORTED_BYTES = 1 << 20
HOT_CONTEXTS = SORTED_BYTES // (2 * LENGTH)
#: Windows of a context that may each become a row.
FEW_WINDOWS = 5

_RANDOM = np.random.default_rng(20240229)
BYTE_HASH, BYTE_HASH_2 = _RANDOM.integers(1, 2**63, (2, 256), np.uint64) * 2 + 1
BASE, BASE_2, MIX = (np.array([x], np.uint64) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))

POWERS = np.cumprod(np.full(SLICE_BYTES + 4 * LENGTH, BASE_2, np.uint64), dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def string_hashes(data: np.ndarray, length: int, table: np.ndarray = BYTE_HASH, base: np.ndarray = BASE) -> np.ndarray:
    """The hash of every string of ``length`` bytes, put together from hashes of half the length."""
    whole, part, size, power = None, table[data], 1, base
    done = 0
    while True:
        if length & size:
            if whole is None:
                whole = part
            else:
                n = len(data) - done - size + 1
                whole = whole[:n] * power + part[done:done + n]
            done += size
        if done == length:
            return _mixed(whole)
        n = len(part) - size
        part, power, size = part[:n] * power + part[size:], power * power, size * 2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors, and the hashes at all places.

    Every window of LENGTH bytes without a border inside holds an anchor, and equal windows hold equal ones.
    """
    hashes = string_hashes(data, ANCHOR)
    least = window_minima(hashes, BEFORE + 1)
    # Windows that a border cuts count as holding no minimum.
    cut = np.zeros(len(least) + 1, np.int32)
    np.add.at(cut, np.clip(borders - LENGTH + 1, 0, len(least)), 1)
    np.add.at(cut, np.clip(borders, 0, len(least)), -1)
    least[np.cumsum(cut[:-1]) > 0] = 0
    # A string is an anchor when it equals the minimum of some window that holds it.
    around = np.concatenate((np.zeros(BEFORE, np.uint64), least, np.zeros(BEFORE, np.uint64)))
    return np.flatnonzero(hashes == ~window_minima(~around, BEFORE + 1)), hashes


def contexts(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Number of the text, hash of the anchor, hash of its context, start of the first window that could hold it, and bounds.

    A context is made of the windows whose smallest hash is this anchor's, so that few windows belong to two.
    ``data`` holds the texts one after another, text ``i`` from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    for at in range(int(bounds[0]), int(bounds[-1]), SLICE_BYTES):
        low, high = max(int(bounds[0]), at - LENGTH), min(int(bounds[-1]), at + SLICE_BYTES + LENGTH)
        if high - low < LENGTH:
            continue
        part = data[low:high]
        places, hashes = anchors(part, bounds[slice(*np.searchsorted(bounds, (low + 1, high)))] - low)
        # Between two anchors, windows go over to the second when it enters, if it is smaller, or else when the first leaves.
        smaller = hashes[places[1:]] < hashes[places[:-1]]
        begin, end = places - BEFORE, places + LENGTH
        begin[1:] = np.where(smaller, begin[1:], np.maximum(begin[1:], places[:-1] + 1))
        end[:-1] = np.where(smaller, np.minimum(end[:-1], places[1:] - BEFORE - 1 + LENGTH), end[:-1])
        text = np.searchsorted(bounds, places + low, side="right") - 1
        begin, end = np.maximum(begin, bounds[text] - low), np.minimum(end, bounds[text + 1] - low)
        own = (places + low >= at) & (places + low < at + SLICE_BYTES) & (end - begin >= LENGTH)
        places, text, begin, end = places[own], text[own], begin[own], end[own]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_HASH_2[part] * POWERS[:len(part)], dtype=np.uint64)))
        # Multiplying by the missing powers makes equal strings equal wherever they stand.
        context = (sums[end] - sums[begin]) * POWERS[len(POWERS) - 1 - begin]
        context = _mixed(context ^ _mixed((places - begin).astype(np.uint64) << np.uint64(32) | (end - begin).astype(np.uint64)))
        start = bounds[text] - low
        yield text, hashes[places].view(np.int64), context.view(np.int64), places - BEFORE - start, begin - start, end - start


def sorted_suffixes(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """The places of all suffixes in the order of their first ``depth`` bytes.

    Two stages: suffixes smaller than their successor are sorted directly. All
    others begin with a byte at least as large as their successor does, so one
    scan over the buckets of first bytes puts them in order: whenever a suffix
    is met, the one that begins a byte earlier is next in its own bucket.
    """
    size = len(data)
    rises = np.sign(np.diff(data.astype(np.int16), append=-1))
    turn = np.where(rises != 0, np.arange(size), size)
    small = rises[np.minimum.accumulate(turn[::-1])[::-1]] > 0
    padded = np.concatenate((data, np.zeros(depth, np.uint8)))
    places = np.flatnonzero(small)
    strings = np.lib.stride_tricks.sliding_window_view(padded, depth)[places]
    places = places[np.argsort(np.ascontiguousarray(strings).view(f"S{depth}").ravel(), kind="stable")]
    direct = np.split(places, np.searchsorted(data[places], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([size - 1]))

    def induce(met: np.ndarray, bucket: int) -> np.ndarray:
        """Append the larger predecessors of ``met`` to their buckets; those of this very bucket are returned."""
        earlier = met[met > 0] - 1
        earlier = earlier[~small[earlier]]
        first = data[earlier]
        later = earlier[first != bucket]
        later = later[np.argsort(data[later], kind="stable")]
        for group in np.split(later, np.flatnonzero(np.diff(data[later])) + 1) if len(later) else ():
            induced[data[group[0]]].append(group)
        return earlier[first == bucket]

    order = []
    for bucket in range(256):
        wave = np.concatenate([*induced[bucket], places[:0]])
        while len(wave):
            order.append(wave)
            wave = induce(wave, bucket)
        if len(direct[bucket]):
            order.append(direct[bucket])
            induce(direct[bucket], bucket)
    return np.concatenate(order)


def repeated_windows(ids: np.ndarray, begins: np.ndarray, texts: list[bytes], length: int = LENGTH) -> pd.DataFrame:
    """``id``, ``begin``, ``end`` of all strings of ``length`` bytes that occur earlier in the given texts.

    Of neighbours in suffix order that share a prefix of ``length`` bytes, all
    but the one with the smallest id and place are reported.
    """
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum([0, *(sizes[:-1] + 1)])
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    offset = np.arange(len(data)) - starts[owner]
    names, number = np.unique(ids, return_inverse=True)
    key = number[owner].astype(np.int64) << 40 | (begins[owner] + offset)
    order = sorted_suffixes(data)
    order = order[offset[order] + length <= sizes[owner[order]]]
    if len(order) < 2:
        return pd.DataFrame({"id": names[:0], "begin": begins[:0], "end": begins[:0]})
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    same = _same_neighbours(windows, order)
    groups = np.flatnonzero(np.concatenate(([True], ~same)))
    first = np.minimum.reduceat(key[order], groups)
    later = np.unique(key[order][key[order] > np.repeat(first, np.diff([*groups, len(order)]))])
    if not len(later):
        return pd.DataFrame({"id": names[:0], "begin": begins[:0], "end": begins[:0]})
    breaks = np.flatnonzero(np.diff(later) != 1)
    low, high = later[np.concatenate(([0], breaks + 1))], later[np.concatenate((breaks, [len(later) - 1]))]
    place = (1 << 40) - 1
    return pd.DataFrame({"id": names[low >> 40], "begin": low & place, "end": (high & place) + length})


def _same_neighbours(windows: np.ndarray, order: np.ndarray, step: int = 1 << 16) -> np.ndarray:
    """Whether each suffix shares a whole window with the next one in order."""
    parts = []
    for i in range(0, len(order) - 1, step):
        left = order[i:min(i + step, len(order) - 1)]
        parts.append((windows[left] == windows[order[i + 1:i + 1 + len(left)]]).all(1))
    return np.concatenate(parts)


def _occurrences(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("id").to_numpy(), batch.column("text").cast(pa.large_binary())
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
            for text, anchor, context, *place in contexts(np.frombuffer(data or b"", np.uint8), bounds):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text]), pa.array(anchor), pa.array(context), *(pa.array(x.astype(np.int32)) for x in place)],
                    names=["id", "anchor", "context", "low", "begin", "end"])

    return rows.mapInArrow(run, "id bigint, anchor bigint, context bigint, low int, begin int, end int")


def _told_apart(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contexts that repeat an earlier one as a whole, and the first of each kind for anchors that have several kinds.

    The second table counts the kinds of the anchor as ``n``.
    """
    repeated = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("anchor")
    found = written(found.join(repeated, "anchor"), "anchors")
    place = ["id", "begin", *(c for c in found.columns if c not in ("anchor", "context", "id", "begin"))]
    first = written(found.groupBy("anchor", "context").agg(F.min(F.struct(*place)).alias("first")), "contexts")
    copies = found.join(first.select("anchor", "context", F.struct("first.id", "first.begin").alias("first")), ["anchor", "context"]) \
        .filter(F.struct("id", "begin") > F.col("first")).select("id", "begin", "end")
    sizes = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return copies, first.join(sizes, "anchor").select("anchor", "n", "first.*")


def _context_texts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted contexts: ``bucket``, ``hot``, ``id``, ``low``, ``begin``, ``text``."""
    by_doc = wanted.groupBy("id").agg(F.collect_list(F.struct("bucket", "hot", "low", "begin", "end")).alias("wanted"))
    cut = F.transform("wanted", lambda w: F.struct(
        w["bucket"].alias("bucket"), w["hot"].alias("hot"), w["low"].alias("low"), w["begin"].alias("begin"),
        F.substring("text", w["begin"] + 1, w["end"] - w["begin"]).alias("text")))
    return rows.join(by_doc, "id").select("id", F.inline(cut))


def _halves(hot: DataFrame, width: int) -> DataFrame:
    """Both halves of contexts whose windows start at ``width`` places from ``low`` on.

    All windows of a half share the bytes in its middle, which are its anchor:
    longer than the anchor of the whole, and so less common.
    """
    half = (width + 1) // 2
    low, begin = F.col("low"), F.col("begin")
    cut = F.transform(F.array(low, low + (width - half)), lambda at: F.struct(
        at.alias("low"), F.greatest(at, begin).alias("begin"),
        F.substring("text", F.greatest(at, begin) - begin + 1, at + (half + LENGTH - 1) - F.greatest(at, begin)).alias("text")))
    middle = F.substring("text", low + half - begin, F.lit(LENGTH + 1 - half))
    return hot.select("id", F.inline(cut)).filter(F.octet_length("text") >= LENGTH).select(
        "id", F.xxhash64(middle).alias("anchor"), F.xxhash64("text").alias("context"),
        "low", "begin", (begin + F.octet_length("text")).alias("end"), "text")


def _windows_by_hash(hot: DataFrame) -> DataFrame:
    """The same as ``repeated_windows`` for contexts of few windows that are too many for one task.

    Every window is a row of its own, grouped by a 128-bit hash; Spark combines equal ones before the shuffle.
    Only the first of each group goes on to its document, where all other windows are the repeated ones. So
    what moves follows the different windows and not the copies of a common one.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            long = batch[batch["text"].map(len) >= LENGTH]
            for at in range(0, len(long), 1000):
                part = long.iloc[at:at + 1000]
                data, sizes = np.frombuffer(b"".join(part["text"]), np.uint8), part["text"].map(len).to_numpy()
                owner = np.repeat(np.arange(len(part)), sizes)
                offset = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[owner]
                whole = np.flatnonzero(offset + LENGTH <= sizes[owner])
                one, two = string_hashes(data, LENGTH)[whole], string_hashes(data, LENGTH, BYTE_HASH_2, BASE_2)[whole]
                yield pd.DataFrame({"id": part["id"].to_numpy()[owner[whole]],
                                    "begin": part["begin"].to_numpy()[owner[whole]] + offset[whole],
                                    "h1": one.view(np.int64), "h2": two.view(np.int64)})

    windows = hot.select("id", "begin", "text").mapInPandas(run, "id bigint, begin int, h1 bigint, h2 bigint")
    first = windows.groupBy("h1", "h2").agg(F.min(F.struct("id", "begin")).alias("first")).select("first.*") \
        .groupBy("id").agg(F.collect_list("begin").alias("first"))
    searched = hot.filter(F.octet_length("text") >= LENGTH).groupBy("id").agg(
        F.collect_list(F.struct("begin", (F.col("begin") + F.octet_length("text") - LENGTH + 1).alias("end"))).alias("searched"))

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, ranges, firsts in zip(batch["id"], batch["searched"], batch["first"]):
                begins = np.concatenate([np.arange(x["begin"], x["end"]) for x in ranges])
                later = np.setdiff1d(begins, () if firsts is None else firsts)
                if len(later):
                    breaks = np.flatnonzero(np.diff(later) != 1)
                    yield pd.DataFrame({"id": name, "begin": later[np.concatenate(([0], breaks + 1))],
                                        "end": later[np.concatenate((breaks, [len(later) - 1]))] + LENGTH})

    return searched.join(first, "id", "left").mapInPandas(others, "id bigint, begin int, end int")


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``id``, ``begin``, ``end``: stretches of ``text`` (bytes) covered by strings that occur earlier.

    Sorting every suffix of a corpus would move many times its size. So equal
    surroundings of anchors are found by hash first: a later copy repeats as a
    whole. Only anchors seen in different surroundings send one copy of each to
    a task that sorts its suffixes. Such tasks are filled up to a fixed size;
    anchors with very many surroundings have them halved, and each half is
    compared anew by the longer string that its windows share.
    """
    copies, varied = _told_apart(_occurrences(rows))
    buckets = max(1, varied.count() * 2 * LENGTH // SORTED_BYTES)

    def dealt(varied: DataFrame) -> DataFrame:
        return varied.withColumns({"hot": F.col("n") > HOT_CONTEXTS, "bucket": F.pmod(F.xxhash64("anchor"), F.lit(buckets))})

    def parts(texts: DataFrame, hot: bool) -> DataFrame:
        return texts.filter(F.col("hot") == hot).select("bucket", "id", "low", "begin", "text")

    texts = written(_context_texts(rows, dealt(varied)), "context-texts")
    few, many, width = parts(texts, False), parts(texts, True), BEFORE + 1
    while width > FEW_WINDOWS and not many.isEmpty():
        again, varied = _told_apart(_halves(many, width))
        texts = written(dealt(varied), "halves")
        copies, few, many, width = copies.unionByName(again), few.unionByName(parts(texts, False)), parts(texts, True), (width + 1) // 2

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        return repeated_windows(group["id"].to_numpy(), group["begin"].to_numpy(np.int64), list(group["text"]))

    sorted_out = few.groupBy("bucket").applyInPandas(sort, "id bigint, begin int, end int")
    return copies.unionByName(sorted_out).unionByName(_windows_by_hash(many))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept`` (the remaining bytes).

    A byte goes when some string of LENGTH bytes that covers it also starts
    earlier, in a document with a smaller id or further up in the same one.
    Null counts as empty; texts shorter than LENGTH stay whole. Ids must be
    unique; rows without an id count as one document after all others. An empty
    table gives no rows.
    """
    rows = docs.select(ordered_id(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text"))
    spans = repeated_spans(rows).groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    kind = dict(docs.dtypes)[id_col]
    joined = docs.select(F.col(id_col).alias("own"), ordered_id(id_col).alias("id"),
                         text_or_empty(text_col).cast("binary").alias("text")).join(spans, "id", "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["spans"]):
                kept, at, removed, runs = [], 0, 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in (() if found is None else found)):
                    if begin > at or not runs:
                        kept.append(text[at:begin])
                        runs += 1
                        at = begin
                    removed += max(0, end - at)
                    at = max(at, end)
                kept.append(text[at:])
                out.append((len(text), removed, runs, b"".join(kept)))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(own=batch["own"].to_numpy())

    return joined.select("own", "text", "spans").mapInPandas(
        run, f"own {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("own", id_col)


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier text, and the hash of what is left."""
    return remove_repeats(read(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
