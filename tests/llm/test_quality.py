"""The quality discriminant: held-out accuracy on made-up texts, and its densities against numpy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from castgraph.llm import quality

DOCS = "doc_id bigint, text string, words string, quality string"


def words(pick, n):
    return ["".join(pick.choice("abcdefghilmnoprstu") for _ in range(pick.randint(2, 9))) for _ in range(n)]


def good(pick):
    return " ".join(" ".join(words(pick, pick.randint(4, 12))).capitalize() + "." for _ in range(pick.randint(1, 20)))


def bad(pick):
    kind = pick.randrange(3)
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in words(pick, pick.randint(20, 80)))
    if kind == 1:
        return " ".join(w + pick.choice(["$$$", "###"]) for w in words(pick, pick.randint(20, 80)))
    return " ".join(words(pick, 1) * pick.randint(30, 200))


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(5)
    truth = [i % 4 != 0 for i in range(400)]
    rows = [(i, good(pick) if t else bad(pick), "clash", None) for i, t in enumerate(truth)]
    labels = [(i, int(t), None) for i, t in enumerate(truth)] + [(None, 1, None), (5, None, None), (9_999, 0, None)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), truth


def test_held_out_documents_are_told_apart(corpus):
    docs, labels, truth = corpus
    rows = quality.quality_scores(docs, labels).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 400 and len(held) > 50
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_labels_of_held_out_documents_are_not_used(corpus):
    docs, labels, _ = corpus
    turned = labels.withColumn("quality", F.when(quality.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    score = lambda known: {r.doc_id: round(r.score, 9) for r in quality.quality_scores(docs, known).collect()}
    assert score(labels) == score(turned)


def test_odd_texts_get_a_score(spark, corpus):
    _, labels, _ = corpus
    docs, known, _ = corpus
    odd = spark.createDataFrame([(1_000, None, None, None), (1_001, "", None, None), (None, "No id here.", None, None),
                                 (1_002, "y " * 200_000, None, None), (1_002, "y " * 200_000, None, None)], DOCS)
    got = quality.quality_scores(docs.unionByName(odd), known).filter("doc_id is null or doc_id >= 1000").collect()
    scores = {}
    for r in got:
        scores.setdefault(r.doc_id, []).append(r.score)
    assert len(got) == 5 and scores[1_000] == scores[1_001] and len(set(scores[1_002])) == 1
    assert all(0 <= s <= 1 for each in scores.values() for s in each)


def test_nothing_is_rejected_without_both_labels(spark, corpus):
    docs, labels, _ = corpus
    assert quality.quality_scores(docs, labels.filter("quality = 1")).filter("predicted = 0").isEmpty()
    assert quality.quality_scores(docs.limit(0), labels).isEmpty()


def test_densities_equal_those_of_numpy(spark):
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)), 2 + rng.normal(size=(100, 3))])
    label = np.repeat([0, 1], [200, 100])
    rows = spark.createDataFrame([(int(k), *map(float, x)) for k, x in zip(label, data)], "label int, a double, b double, c double")
    model = quality.fit(rows, "label", ["a", "b", "c"], pooled=0, spherical=0)
    got = np.array(rows.select("a", *(model.log_density(k, [F.col(n) for n in "abc"]).alias(f"d{k}") for k in (0, 1))).collect())
    for k in (0, 1):
        part = data[label == k]
        mean, cov = part.mean(axis=0), np.cov(part.T, bias=True)
        x = data - mean
        want = np.log(len(part) / 300) - np.log(np.linalg.det(cov)) / 2 - np.einsum("ij,jk,ik->i", x, np.linalg.inv(cov), x) / 2
        assert np.allclose(got[:, k + 1], want)
