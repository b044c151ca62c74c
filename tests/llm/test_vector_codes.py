"""Product quantisation against a plain version of the same k-means, on made-up vectors."""

import numpy as np
import pytest

from castgraph.llm import vector_codes as vc

SCHEMA = "vec_id bigint, embedding array<float>, label int, codes string"


def plain_version(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64)
    codes, error, books = [], 0, []
    nearest = lambda p, book: ((p[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
    for p in np.split(x, parts, axis=1):
        book = p[:entries].copy()
        for _ in range(rounds):
            owner = nearest(p, book)
            for j in set(owner):
                book[j] = p[owner == j].sum(axis=0) // (owner == j).sum()
        codes.append(nearest(p, book))
        error = error + ((p - book[codes[-1]]) ** 2).sum(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), error, books


@pytest.mark.parametrize("scale, entries", [(1.0, 16), (0.002, 300), (20_000.0, 8)])
def test_codes_and_codebooks_equal_the_plain_version(spark, scale, entries):
    rng = np.random.default_rng(int(entries))
    centres = rng.normal(size=(6, 8))
    vectors = (scale * (centres[rng.integers(0, 6, 700)] + 0.1 * rng.normal(size=(700, 8)))).astype(np.float32)
    vectors[200:400] = vectors[0]  # a third of all rows are copies
    rows = [(i, v.tolist(), i % 3, "clash") for i, v in enumerate(vectors)]
    found, books = vc.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=entries, rounds=3)
    got = sorted(found.collect(), key=lambda r: r.row.vec_id)
    codes, error, want = plain_version(vectors, 4, entries, 3)
    assert [r.codes for r in got] == codes.tolist() and [r.error for r in got] == error.tolist()
    assert all((a == b).all() for a, b in zip(books, want))


def test_unusable_vectors_are_left_out(spark):
    fine = [0.5, -0.25, 0.0, 1.0]
    rows = [(1, fine, None, None), (2, None, 1, None), (3, [0.5, None, 0.0, 1.0], 1, None), (4, [float("nan")] * 4, 1, None),
            (5, [float("-inf")] * 4, 1, None), (6, [], 1, None), (7, [1.0] * 8, 1, None), (1, fine, None, None), (None, fine, 2, None)]
    found, books = vc.compress(spark.createDataFrame(rows, SCHEMA))
    got = found.collect()
    assert sorted((r.row.vec_id or 0, r.row.label or 0) for r in got) == [(0, 2), (1, 0), (1, 0)]
    assert all(r.codes == [0] * 4 and r.error == 0 for r in got) and [len(b) for b in books] == [3] * 4


def test_tables_without_usable_vectors(spark):
    found, books = vc.compress(spark.createDataFrame([(1, None, 1, None)], SCHEMA))
    assert found.collect() == [] and books == []
    with pytest.raises(ValueError, match="equal parts"):
        vc.compress(spark.createDataFrame([(1, [1.0] * 6, 1, None)], SCHEMA))


def test_balls_far_from_all_but_one_entry_are_assigned_whole():
    rng = np.random.default_rng(2)
    centres = 1_000 * rng.normal(size=(9, 4))
    points = (centres[rng.integers(0, 9, 3_000)] + rng.normal(size=(3_000, 4))).astype(np.int64)
    tree = vc.build(points)
    found = list(vc.owners(tree, centres.astype(np.int64)))
    assert sum(tree.end[n] - tree.begin[n] for n, _ in found) == 3_000
    assert all(isinstance(owner, int) for _, owner in found) and len(found) < 100
    assert (points[tree.order] == tree.points).all()
