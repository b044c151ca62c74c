"""How central people are in the network of people and movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.session import written

FOLLOW = 0.85
TOLERANCE = 0.005


def weighted_links(*edges: DataFrame) -> DataFrame:
    """One row per person and movie with the summed weight of all their edges."""
    links = edges[0].select("person_id", "movie_id", "weight")
    for more in edges[1:]:
        links = links.unionByName(more.select("person_id", "movie_id", "weight"))
    return links.groupBy("person_id", "movie_id").agg(F.sum("weight").alias("weight"))


def person_influence(links: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """The long-run share of steps that a random walker over people and movies spends at each person.

    At every step the walker follows one of the vertex's links with probability
    ``follow``, chosen in proportion to ``weight``, and otherwise jumps to a
    vertex drawn evenly from all people and movies. ``links`` holds one row per
    ``person_id`` and ``movie_id``, with a positive weight.

    A round goes from people to movies and back, so movies need no state of
    their own. With b the share that reaches a person within a round from jumps
    alone, the exact shares are the sum of what becomes of b in all later rounds.
    So if another round changes no person's share by more than ``tolerance`` times
    b, none is off by more than ``tolerance`` times itself, and the rounds end.

    Links lead both ways, so all parts of an error shrink without changing sign,
    each by a factor between 0 and ``follow`` squared. Chebyshev's iteration makes
    use of that: a round adds to its correction a share of the last one, which
    takes about a third of the rounds that plain repetition needs. Their number
    depends on ``follow`` and ``tolerance`` and hardly on the size of the network.
    Each round is written to the shared folder and only its largest change
    reaches the driver.

    Returns ``person_id`` and ``influence``; an empty table gives no rows.
    """
    links = written(links.select("person_id", "movie_id", "weight"), "links")
    size = links.agg(F.count_distinct("person_id").alias("people"), F.count_distinct("movie_id").alias("movies"),
                     F.sum("weight").alias("weight")).first()
    if not size["people"]:
        return links.select("person_id", F.lit(0.0).alias("influence"))
    jump = (1 - follow) / (size["people"] + size["movies"])
    # where all movies and people were linked alike, people would hold this share, divided by weight
    at_people = jump * (size["people"] + follow * size["movies"]) / (1 - follow ** 2)
    movies = links.groupBy("movie_id").agg((1 / F.sum("weight")).alias("part"))
    now = written(links.join(movies, "movie_id").groupBy("person_id").agg(
        F.sum("weight").alias("weight"), (F.lit(jump) * (1 + follow * F.sum(F.col("weight") * F.col("part")))).alias("base"),
        (F.sum("weight") * (at_people / size["weight"])).alias("next"), F.lit(0.0).alias("step")), "influence")
    middle, half = 1 - follow ** 2 / 2, follow ** 2 / 2
    rate, keep, add = half / middle, 0.0, 1 / middle
    while True:
        # what a vertex passes on for each unit of a link's weight
        people = now.select("person_id", (F.col("next") / F.col("weight")).alias("part"))
        movies = links.join(people, "person_id").groupBy("movie_id").agg(
            (F.sum(F.col("weight") * F.col("part")) / F.sum("weight")).alias("part"))
        back = links.join(movies, "movie_id").groupBy("person_id").agg(F.sum(F.col("weight") * F.col("part")).alias("back"))
        after = F.col("base") + follow ** 2 * F.col("back")
        step = keep * F.col("step") + add * (after - F.col("next"))
        now = written(now.join(back, "person_id").select(
            "person_id", "weight", "base", after.alias("influence"), (F.col("next") + step).alias("next"), step.alias("step"),
            (F.abs(after - F.col("next")) / F.col("base")).alias("change")), "influence")
        if now.agg(F.max("change")).first()[0] <= tolerance:
            return now.select("person_id", "influence")
        last, rate = rate, 1 / (2 * middle / half - rate)
        keep, add = rate * last, 2 * rate / half
