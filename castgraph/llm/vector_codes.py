"""Vector compression by product quantisation, with exact k-means over metric trees."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.corpus import read
from castgraph.session import written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Scaled components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 2**28
#: A ball of no more points than this is not divided.
LEAF_POINTS = 48


class Tree(NamedTuple):
    """A metric tree over the points of one part; every node is a ball around a stretch of ``points``.

    A node's left child follows it; ``right`` has the place of the other, or 0
    for a leaf. ``order`` has the place of each point in the original rows.
    """

    points: np.ndarray
    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    right: np.ndarray
    sums: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def anchors(points: np.ndarray) -> list[np.ndarray]:
    """Divide points among about the square root of their number of anchors; returns the places of each anchor's points.

    Every new anchor is the point farthest from its present one. It takes the
    points that lie nearer to it, and an anchor's points within half the
    distance between the two anchors need not be looked at.
    """
    def distances(places: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return np.sqrt(((points[places] - anchor) ** 2).sum(axis=1))

    owned = [(points[0], every := np.arange(len(points)), distances(every, points[0]))]
    for _ in range(int(len(points) ** 0.5)):
        widest = max(range(len(owned)), key=lambda i: owned[i][2].max())
        _, places, far = owned[widest]
        if far.max() == 0:
            break  # all that is left are copies of the anchors
        new = points[places[far.argmax()]]
        taken, taken_far = [], []
        for i, (anchor, places, far) in enumerate(owned):
            near = np.flatnonzero(far > np.sqrt(((anchor - new) ** 2).sum()) / 2)
            if len(near):
                to_new = distances(places[near], new)
                moves = to_new < far[near]
                taken.append(places[near[moves]])
                taken_far.append(to_new[moves])
                stays = np.ones(len(places), bool)
                stays[near[moves]] = False
                owned[i] = anchor, places[stays], far[stays]
        owned.append((new, np.concatenate(taken), np.concatenate(taken_far)))
    return [places for _, places, _ in owned if len(places)]


def joined(balls: list[np.ndarray], points: np.ndarray) -> list:
    """A binary tree over balls, as nested pairs: the two with the smallest common ball are joined first."""
    centres = np.array([points[b].mean(axis=0) for b in balls])
    radii = np.array([np.sqrt(((points[b] - c) ** 2).sum(axis=1).max()) for b, c in zip(balls, centres)])
    sizes, trees = np.array([len(b) for b in balls], float), list(balls)
    gaps = np.sqrt(np.maximum(((centres[:, None] - centres[None]) ** 2).sum(axis=2), 0))
    wide = (gaps + radii[:, None] + radii[None]) / 2
    np.fill_diagonal(wide, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(wide.argmin()), len(balls))
        trees[a], trees[b] = [trees[a], trees[b]], None
        centre = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
        radii[a] = max(radii[i] + np.sqrt(((centres[i] - centre) ** 2).sum()) for i in (a, b))
        centres[a], sizes[a] = centre, sizes[a] + sizes[b]
        alive = np.array([t is not None for t in trees])
        row = np.where(alive, (np.sqrt(((centres - centre) ** 2).sum(axis=1)) + radii + radii[a]) / 2, np.inf)
        row[a] = np.inf
        wide[a], wide[:, a] = row, row
        wide[b], wide[:, b] = np.inf, np.inf
    return next(t for t in trees if t is not None)


def build(points: np.ndarray) -> Tree:
    """The tree of one block of points, from the middle out.

    Anchors divide the points into balls of medium size. These are joined
    upwards to the root, and each is divided downwards in the same way.
    """
    as_float = points.astype(float)
    order, nodes = [], []
    todo = [(np.arange(len(points)), None)]
    done = 0
    while todo:
        item, parent = todo.pop()
        if parent is not None:
            nodes[parent][2] = len(nodes)
        if not isinstance(item, list) and len(item) > LEAF_POINTS:
            balls = anchors(as_float[item])
            if len(balls) > 1:
                item = joined([item[b] for b in balls], as_float)
        here = len(nodes)
        if isinstance(item, list):
            nodes.append([done, None, 0])
            todo += [(item[1], here), (item[0], None)]
        else:
            order.append(item)
            nodes.append([done, done := done + len(item), 0])
    order = np.concatenate(order)
    begin, end, right = (np.array(x, object) for x in zip(*nodes))
    for i in reversed(range(len(nodes))):  # a node ends where its right child does
        if right[i]:
            end[i] = end[right[i]]
    begin, end, right = (x.astype(np.int64) for x in (begin, end, right))
    sorted_points = points[order]
    running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(sorted_points, axis=0)])
    sums = running[end] - running[begin]
    centres = sums / (end - begin)[:, None]
    radii = np.array([np.sqrt(((sorted_points[b:e] - c) ** 2).sum(axis=1).max()) for b, e, c in zip(begin, end, centres)])
    return Tree(sorted_points, order, begin, end, right, sums, centres, radii)


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The place of the nearest entry to each point, the lower of equals; exact, as all numbers are whole."""
    largest = max(abs(points).max(initial=0), abs(entries).max(initial=0))
    if 16 * points.shape[1] * int(largest) ** 2 < 2**53:
        # floating-point numbers hold these sums exactly and multiply faster
        points, entries = points.astype(float), entries.astype(float)
        return ((entries ** 2).sum(axis=1) - 2 * (points @ entries.T)).argmin(axis=1)
    return np.array([((entries - p) ** 2).sum(axis=1).argmin() for p in points], np.int64)


def owners(tree: Tree, entries: np.ndarray) -> Iterator[tuple[int, int | np.ndarray]]:
    """Whole balls and leaves with what they belong to: a node and one entry, or a leaf and an entry per point.

    A ball starts with the entries that its parent has left. One that is farther
    than another from every point of the ball is struck off, for the ball and
    all below it, until a single entry owns the whole ball.
    """
    as_float = entries.astype(float)
    between = np.sqrt(np.maximum(((as_float[:, None] - as_float[None]) ** 2).sum(axis=2), 0))
    todo = [(0, np.arange(len(entries)))]
    while todo:
        node, left = todo.pop()
        far = ((as_float[left] - tree.centres[node]) ** 2).sum(axis=1)
        best = int(far.argmin())
        # how much nearer the best entry is to the ball's point that favours the other most, less a margin for rounding
        lead = far - far[best] - 2 * tree.radii[node] * between[left[best], left]
        left = left[lead <= 1e-9 * (far + far[best] + tree.radii[node] ** 2 + 1)]
        if len(left) == 1:
            yield node, int(left[0])
        elif tree.right[node]:
            todo += [(int(tree.right[node]), left), (node + 1, left)]
        else:
            yield node, left[nearest(tree.points[tree.begin[node]:tree.end[node]], entries[left])]


def totals(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """Per entry the sum of its points and, in the last column, their number."""
    out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    for node, owner in owners(tree, entries):
        begin, end = tree.begin[node], tree.end[node]
        if isinstance(owner, int):
            out[owner, :-1] += tree.sums[node]
            out[owner, -1] += end - begin
        else:
            np.add.at(out[:, :-1], owner, tree.points[begin:end])
            out[:, -1] += np.bincount(owner, minlength=len(entries))
    return out


def assigned(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every original row the place of its entry, and the squared distance to it."""
    code = np.zeros(len(tree.points), np.int64)
    for node, owner in owners(tree, entries):
        code[tree.begin[node]:tree.end[node]] = owner
    error = ((tree.points - entries[code]) ** 2).sum(axis=1)
    back = np.argsort(tree.order)
    return code[back], error[back]


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    scaled = np.floor(np.stack(vectors.to_numpy()).astype(float) * SCALE)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)


def usable(vector: Column) -> Column:
    """The vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def forest(rows: DataFrame, parts: int) -> DataFrame:
    """Trees over blocks of ``id``, ``label``, ``vector`` rows: one row per block, with a tree for each part."""
    def grow(batches):
        for batch in batches:
            if len(batch):
                points = np.split(whole_numbers(batch["vector"]), parts, axis=1)
                yield pd.DataFrame({"rows": [batch["row"].tolist()], "trees": [[pickle.dumps(build(p)) for p in points]]})

    kind = dict(rows.dtypes)["row"]
    return written(rows.mapInPandas(grow, f"rows array<{kind}>, trees array<binary>"), "vector-trees")


def moved(trees: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each entry becomes the floor of its points' mean; unused ones stay.

    Tasks add up whole balls, and only one total per entry and component
    reaches the driver, however many vectors there are.
    """
    def add_up(batches):
        found = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            for block in batch["trees"]:
                for total, tree, book in zip(found, block, books):
                    total += totals(pickle.loads(tree), book)
        flat = np.concatenate([f.ravel() for f in found])
        yield pd.DataFrame({"place": np.arange(len(flat)), "total": flat})

    sums = trees.select("trees").mapInPandas(add_up, "place int, total bigint").groupBy("place").agg(F.sum("total").alias("total"))
    flat = sums.toPandas().sort_values("place")["total"].to_numpy(np.int64)
    out, at = [], 0
    for book in books:
        total = flat[at:at + len(book) * (book.shape[1] + 1)].reshape(len(book), -1)
        at += total.size
        out.append(np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), book))
    return out


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for all usable vectors, and the codebook of each part.

    Components are scaled by 1024 and rounded down, and vectors cut into
    ``parts`` equal parts. Each part's codebook starts as that part of the
    ``entries`` vectors with the smallest ids and is improved by ``rounds``
    rounds of k-means over all vectors, in whole numbers, so that the result
    does not depend on how rows are dealt to tasks. Trees over bounded blocks of
    rows are built once and walked in every round.

    Returns ``row`` (the input row without its vector), ``codes`` (an entry per
    part) and ``error`` (the squared distance to those entries). Vectors that
    are null or have null or non-finite components are left out, and so are
    those of another length than the vector with the smallest id. Repeated rows
    get the same codes; without usable vectors there are no rows and no
    codebooks. The length must be a multiple of ``parts``.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector_col]
    good = vectors.filter(usable(F.col(vector_col))).select(F.struct(*others).alias("row"), F.col(vector_col).alias("vector"))
    order = F.asc_nulls_last(f"row.`{id_col}`"), "vector"
    schema = f"row {dict(good.dtypes)['row']}, codes array<int>, error bigint"
    length = good.orderBy(*order).select(F.size("vector")).first()
    if not length:
        return vectors.sparkSession.createDataFrame([], schema), []
    if length[0] % parts:
        raise ValueError(f"vectors of length {length[0]} cannot be cut into {parts} equal parts")
    good = good.filter(F.size("vector") == length[0])
    first = good.orderBy(*order).select("vector").limit(entries).toPandas()["vector"]
    books = np.split(whole_numbers(first), parts, axis=1)
    trees = forest(good, parts)
    for _ in range(rounds):
        books = moved(trees, books)

    def encode(batches):
        for batch in batches:
            for rows, block in zip(batch["rows"], batch["trees"]):
                codes, errors = zip(*(assigned(pickle.loads(t), book) for t, book in zip(block, books)))
                yield pd.DataFrame({"row": list(rows), "codes": list(np.stack(codes, axis=1)), "error": reduce(add, errors)})

    return trees.mapInPandas(encode, schema), books


def compressed_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding as a code of four bytes, with its error and the summed error of its label."""
    found, books = compress(read(spark, base, "embeddings").select("vec_id", "embedding", "label"))
    numbers = ",".join(str(x) for book in books for x in book.ravel())
    code = F.concat(*(F.lpad(F.lower(F.hex(F.col("codes")[i])), 2, "0") for i in range(PARTS)))
    coded = written(found.select("row.vec_id", code.alias("code"), "error", "row.label"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
