import random

import numpy as np
import pandas as pd
import pytest

from castgraph.operators import traverse


def plain_ranking(edges, keep):
    """Candidates of every person by network overlap, counted path by path."""
    casts, films = {}, {}
    for person, movie in edges:
        casts.setdefault(movie, set()).add(person)
        films.setdefault(person, set()).add(movie)
    out = set()
    for target, own in films.items():
        co_stars = set().union(*(casts[m] for m in own)) - {target}
        scores = {}
        for movie in set().union(*(films[c] for c in co_stars)) - own if co_stars else ():
            for x in casts[movie] - {target}:
                if (co_stars & casts[movie]) - {x}:
                    scores[x] = scores.get(x, 0) + 1
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:keep(target)]
        out |= {(target, x, n, rank) for rank, (x, n) in enumerate(best, 1)}
    return out


def test_recommending_by_name_writes_no_row_per_reached_movie(spark):
    edges = spark.createDataFrame([(p, m) for m in range(1, 301) for p in (0, m)], "person_id bigint, movie_id bigint")
    persons = spark.range(301).selectExpr("id", "concat('name ', id) name")
    found = traverse.recommend_alternatives(edges, persons, persons.selectExpr("name target_name", "id person_id"))
    assert "FlatMapCoGroupsInPandas" in found._jdf.queryExecution().optimizedPlan().toString()


def test_ranking_all_actors_writes_no_row_per_reached_movie(spark):
    """A prolific actor's co-stars all reach each other's movies: 300 people and 90,000 such rows."""
    edges = spark.createDataFrame([(p, m) for m in range(1, 301) for p in (0, m)], "person_id bigint, movie_id bigint")
    plan = traverse.alternatives_by_id(edges, None)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan
