"""Attention over co-stars against the plain sum over pairs, on a made-up graph."""

import random
from collections import Counter

import numpy as np
import pytest

from castgraph.operators import embeddings


@pytest.mark.parametrize("cast_part", [2, 2_000])
def test_attention_layer_equals_the_sum_over_costars(spark, monkeypatch, cast_part):
    monkeypatch.setattr(embeddings, "CAST_PART", cast_part)
    monkeypatch.setattr(embeddings, "GROUP_CREDITS", 10)
    pick = random.Random(3)
    credits = sorted({(pick.randint(1, 8), pick.randint(1, 15)) for _ in range(45)} | {(99, 16)})  # 16 has no co-star
    people = sorted({p for _, p in credits})
    vectors = {p: np.array([pick.gauss(0, 1) for _ in range(4)]) for p in people}
    vectors = {p: v / np.linalg.norm(v) for p, v in vectors.items()}
    shared = Counter((p, q) for m, p in credits for n, q in credits if m == n and p != q)

    pairs = spark.createDataFrame(credits, "movie_id bigint, person_id bigint")
    start = spark.createDataFrame([(p, v.tolist()) for p, v in vectors.items()], "person_id bigint, vec array<double>")
    casts = embeddings.dealt_casts(pairs)
    assert casts.filter("asks").count() == len(credits)
    got = {r.person_id: r.vec for r in embeddings.attention_layer(start, casts, 0.5).collect()}
    assert got.keys() == vectors.keys()
    for p in people:
        want = np.exp(2) * vectors[p] + sum(shared[p, q] * np.exp(vectors[p] @ vectors[q] / 0.5) * vectors[q] for q in people)
        assert np.allclose(got[p], want / np.linalg.norm(want), atol=1e-5)
