"""Quality scores from a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.corpus import read, text_or_empty
from castgraph.session import written

THRESHOLD = 0.7
#: Each label's covariance is moved by this share towards that of all documents, then towards equal variances.
POOLED = 0.1
SPHERICAL = 0.02


def statistics(text: Column) -> dict[str, Column]:
    """What a text is described by, on scales where documents of one kind lie close together.

    Shares are taken as log odds. Every text is measured as if ten usual words
    stood before it, so that a very short or empty one counts as usual rather
    than as extreme.
    """
    size, words = F.char_length(text), F.split(F.btrim(text), r"\s+")
    count = F.size(words)

    def odds(part: Column, whole: Column, usual: float, of: int) -> Column:
        return F.log((part + usual) / (F.greatest(whole - part, F.lit(0)) + of - usual))

    def found(pattern: str) -> Column:
        return size - F.char_length(F.regexp_replace(text, pattern, ""))

    letters, blanks = found(r"\p{L}+"), found(r"\s+")
    return {
        "word_length": F.log((size - blanks + 50) / (count + 10)),
        "capitals": odds(found(r"\p{Lu}+"), letters, 1.5, 50),
        "stops": odds(found(r"[.,;:?!]+"), size - blanks, 1.5, 50),
        "signs": odds(found(r"[^\p{L}\p{M}\p{N}\s.,;:?!]+"), size - blanks, 0.5, 50),
        "distinct": F.log(F.size(F.array_distinct(words)) + 10) / F.log(count + 10),
    }


class Discriminant(NamedTuple):
    """Per label the logarithm of its share, its mean, and the inverse Cholesky factor of its covariance."""

    shares: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def log_density(self, label: int, x: list[Column]) -> Column:
        """The logarithm of the label's share and normal density at ``x``, up to a constant common to both labels."""
        centred = [c - float(m) for c, m in zip(x, self.means[label])]
        factor = self.factors[label]
        # the factor is triangular: row i needs only the first i + 1 statistics
        squares = [F.pow(reduce(add, (c * float(w) for c, w in zip(centred, row[:i + 1]))), 2) for i, row in enumerate(factor)]
        constant = self.shares[label] + float(np.log(np.diag(factor)).sum())
        return F.lit(constant) - reduce(add, squares) / 2


def moments(rows: DataFrame, label: str, names: list[str]) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Per label the number of rows, the mean and the covariance of ``names``, from one aggregation.

    Only these few numbers reach the driver, however many rows there are.
    """
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    found = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.array(*(F.avg(c) for c in names)).alias("mean"),
                                    F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("cov"))
    out = {}
    for r in found.collect():
        lower = np.zeros((len(names), len(names)))
        lower[np.tril_indices(len(names))] = r["cov"]
        out[r[label]] = r["n"], np.array(r["mean"]), lower + np.tril(lower, -1).T
    return out


def fit(rows: DataFrame, label: str, names: list[str], pooled: float = POOLED, spherical: float = SPHERICAL) -> Discriminant | None:
    """The discriminant between the labels 0 and 1; None unless both occur."""
    found = moments(rows.filter(F.col(label).isin(0, 1)), label, names)
    if len(found) < 2:
        return None
    total = sum(n for n, _, _ in found.values())
    common = sum(n * cov for n, _, cov in found.values()) / total
    scale = np.diag(np.maximum(np.diag(common), 1e-6))
    shares, means, factors = [], [], []
    for n, mean, cov in (found[0], found[1]):
        cov = (1 - spherical) * ((1 - pooled) * cov + pooled * common) + spherical * scale
        shares.append(float(np.log(n / total)))
        means.append(mean)
        factors.append(np.linalg.inv(np.linalg.cholesky(cov)))
    return Discriminant(shares, means, factors)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) per row.

    The score is the chance of label 1 under the two fitted normal densities.
    All labelled documents outside the held-out quarter are learned from. Only
    the text decides a score; null counts as empty. Without labels of both
    kinds every score is 1, so that nothing is rejected unlearned. Repeated
    rows are scored alike, rows without an id are scored too, and an empty
    table gives no rows.
    """
    measures = statistics(text_or_empty("text"))
    # written once, as learning and scoring both read these few numbers instead of the texts
    described = written(docs.select("doc_id", *(c.alias(n) for n, c in measures.items())), "document-statistics")
    known = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = fit(described.join(known, "doc_id"), "quality", list(measures))
    if model is None:
        scored = described.select("doc_id", F.lit(1.0).alias("score"))
    else:
        x = [F.col(n) for n in measures]
        margin = model.log_density(1, x) - model.log_density(0, x)
        scored = described.select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is to be labelled good."""
    return quality_scores(read(spark, base, "documents"), read(spark, base, "labels"))
