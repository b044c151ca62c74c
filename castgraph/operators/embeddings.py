"""Learning actor embeddings from the collaboration graph.

Two stages, both distributed:

1. Factorisation. Implicit-feedback ALS on the actor-movie incidence gives
   each actor a learned vector: actors who share movies, or share co-stars'
   movies, get similar vectors.
2. Graph attention. Each layer replaces an actor's vector by the
   attention-weighted mean of its own and its co-stars' vectors. A
   co-star's weight is shared_movies * exp(cosine / temperature), normalised
   over the neighbourhood: the softmax attention of a graph attention layer,
   with the similarity of the current vectors as the attention score. Two
   people meet once in every movie they share, so the sums are made movie by
   movie: a vector travels once per credit and not once per co-star.

Each layer is checkpointed to the shared checkpoint folder, so an executor
lost late in training does not replay the earlier layers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.session import saved

#: Credits whose vectors one task holds at a time, and people of one cast who are compared with all others at a time.
GROUP_CREDITS = 20_000
CAST_PART = 2_000


def _normalised(vec):
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))
    return F.transform(vec, lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)))


def factorise(edges: DataFrame, rank: int = 64, iterations: int = 10, seed: int = 7) -> DataFrame:
    """Implicit ALS factors per actor: (person_id, vec array<double>), unit length."""
    from pyspark.ml.recommendation import ALS

    ratings = edges.select(
        F.col("person_id").alias("user"), F.col("movie_id").alias("item"), F.lit(1.0).alias("rating")
    )
    model = ALS(rank=rank, maxIter=iterations, implicitPrefs=True, alpha=10.0, regParam=0.05, seed=seed,
                userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop").fit(ratings)
    factors = model.userFactors.select(
        F.col("id").cast("long").alias("person_id"), F.col("features").cast("array<double>").alias("vec")
    )
    return factors.select("person_id", _normalised(F.col("vec")).alias("vec"))


def _cast_sums(casts: pd.DataFrame, temperature: float) -> pd.DataFrame:
    """For every person who asks: the total attention paid to the others of each movie, and their mean vector under it."""
    casts = casts.sort_values(["movie_id", "part"])
    vectors, asks = np.stack(casts["vec"].to_numpy()).astype(np.float64), casts["asks"].to_numpy()
    sums, totals = np.zeros_like(vectors), np.zeros(len(casts))
    keys = casts[["movie_id", "part"]].to_numpy()
    borders = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(casts)]
    for low, high in zip(borders, borders[1:]):
        others = vectors[low:high]
        asking = np.flatnonzero(asks[low:high])
        weights = np.exp(others[asking] @ others.T / temperature)
        weights[np.arange(len(asking)), asking] = 0
        sums[low + asking], totals[low + asking] = weights @ others, weights.sum(1)
    people, number = np.unique(casts["person_id"].to_numpy(), return_inverse=True)
    total = np.bincount(number, totals)
    order = np.argsort(number, kind="stable")
    means = np.add.reduceat(sums[order], np.searchsorted(number[order], np.arange(len(people))))
    found = total > 0
    return pd.DataFrame({"person_id": people[found], "w": total[found],
                         "hj": list((means[found] / total[found, None]).astype(np.float32))})


def dealt_casts(pairs: DataFrame) -> DataFrame:
    """The distinct credits dealt into groups of whole casts, about ``GROUP_CREDITS`` in each.

    A cast of more than ``CAST_PART`` people is dealt several times. In each
    ``part`` only some of its people ask for their sums, so that no task
    compares all people of a huge cast with each other.
    """
    sizes = pairs.groupBy("movie_id").agg(F.ceil(F.count(F.lit(1)) / CAST_PART).cast("int").alias("parts"))
    groups = max(1, pairs.count() // GROUP_CREDITS)
    return pairs.join(sizes.filter("parts > 1"), "movie_id", "left").select(
        "movie_id", "person_id", F.coalesce("parts", F.lit(1)).alias("parts"),
        F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")).select(
        "movie_id", "person_id", "part", (F.pmod(F.xxhash64("person_id"), "parts") == F.col("part")).alias("asks"),
        F.pmod(F.xxhash64("movie_id", "part"), F.lit(groups)).alias("group"))


def attention_layer(vectors: DataFrame, casts: DataFrame, temperature: float = 0.5) -> DataFrame:
    """One graph attention layer: the softmax-weighted mean of self and co-star vectors.

    ``casts`` comes from :func:`dealt_casts`.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    sent = vectors.select("person_id", F.col("vec").cast("array<float>").alias("vec"))
    sums = casts.join(sent, "person_id").groupBy("group").applyInPandas(
        lambda group: _cast_sums(group, temperature), "person_id bigint, w double, hj array<float>")
    own = sent.select("person_id", F.exp(F.lit(1.0 / temperature)).alias("w"), F.col("vec").alias("hj"))
    # dealt before they are summed, as a sum in the making is larger than a vector
    summary = sums.unionByName(own).repartition("person_id").groupBy("person_id").agg(
        Summarizer.mean(array_to_vector("hj"), F.col("w")).alias("mean")
    )
    return summary.select("person_id", _normalised(vector_to_array("mean", "float64")).alias("vec"))


def train_actor_embeddings(edges: DataFrame, rank: int = 64, layers: int = 3, temperature: float = 1.0,
                           iterations: int = 10, seed: int = 7) -> DataFrame:
    """A learned, unit-length embedding per actor: (person_id, embedding array<float>)."""
    pairs = edges.select("movie_id", "person_id").distinct()
    casts = saved(dealt_casts(pairs))
    vectors = saved(factorise(pairs, rank, iterations, seed))
    for _ in range(layers):
        vectors = saved(attention_layer(vectors, casts, temperature))
    return vectors.select("person_id", F.col("vec").cast("array<float>").alias("embedding"))
