"""Whole-network questions and name matching against plain versions, on made-up graphs and on the input tables."""

import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from castgraph.operators import components, influence, names, traverse
from castgraph.plans import serving

LINKS = "person_id bigint, movie_id bigint, weight double"


def dense_influence(links, follow=0.85):
    """The same walk as one matrix over all people and movies."""
    people, movies = (sorted({r[i] for r in links}) for i in (0, 1))
    size = len(people) + len(movies)
    weights = np.zeros((size, size))
    for person, movie, weight in links:
        p, m = people.index(person), len(people) + movies.index(movie)
        weights[p, m] = weights[m, p] = weights[p, m] + weight
    step = weights / weights.sum(axis=1, keepdims=True)
    share = np.linalg.solve(np.eye(size) - follow * step.T, np.full(size, (1 - follow) / size))
    return dict(zip(people, share))


def assert_near(got, want):
    assert got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) <= 0.01 * want[p] for p in want)


def test_influence_equals_the_dense_solution(spark):
    pick = random.Random(4)
    links = {(pick.randint(1, 40), pick.randint(1, 30)): float(pick.randint(1, 5)) for _ in range(90)}
    links |= {(1, m): 1.0 for m in range(1, 60)}  # someone in most movies
    links |= {(p, 99): 2.0 for p in range(50, 70)} | {(80, 100): 1.0}  # groups cut off from the rest
    rows = [(*pair, w) for pair, w in links.items()]
    got = {r.person_id: r.influence for r in influence.person_influence(spark.createDataFrame(rows, LINKS)).collect()}
    assert_near(got, dense_influence(rows))
    assert sum(got.values()) < 1


def test_influence_settles_within_few_rounds(spark, monkeypatch):
    pick, tables = random.Random(5), []
    rows = [(p, m, 1.0) for p, m in {(pick.randint(1, 200), pick.randint(1, 90)) for _ in range(500)}]
    monkeypatch.setattr(influence, "written", lambda df, label: tables.append(label) or df.localCheckpoint())
    got = {r.person_id: r.influence for r in influence.person_influence(spark.createDataFrame(rows, LINKS)).collect()}
    assert_near(got, dense_influence(rows))
    assert tables.count("influence") <= 10


def test_weights_of_one_pair_add_up_and_an_empty_network_is_empty(spark):
    rows = spark.createDataFrame([(1, 7, 1.0), (2, 7, 1.0)], LINKS)
    links = influence.weighted_links(rows, spark.createDataFrame([(1, 7, 2.0)], LINKS))
    assert sorted(map(tuple, links.collect())) == [(1, 7, 3.0), (2, 7, 1.0)]
    assert influence.person_influence(rows.limit(0)).collect() == []


def plain(name):
    return " ".join(x for x in name.lower().split(" ") if x)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(wanted, people, most):
    return sorted((w, i, d) for w in {w for w in wanted if w is not None} for i, n in people if n is not None
                  if abs(len(plain(w)) - len(plain(n))) <= most and (d := edits(plain(w), plain(n))) <= most)


def matched(spark, wanted, people, most):
    requests = spark.createDataFrame([(w,) for w in wanted], "actor_name string")
    return sorted(map(tuple, names.match_names(requests, spark.createDataFrame(people, "id bigint, name string"), most).collect()))


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_names_match_as_if_all_pairs_were_compared(spark, most):
    pick = random.Random(most)
    word = lambda: "".join(pick.choice("abé ") for _ in range(pick.randint(0, 9)))
    wanted = [word() for _ in range(60)] + [None, "", "A  B", "a b", "a b"]
    people = [(i, word()) for i in range(200)] + [(900, None), (901, ""), (902, " A B ")]
    assert matched(spark, wanted, people, most) == all_pairs(wanted, people, most)


def test_requested_names_match_as_if_all_pairs_were_compared(spark, sf0001):
    wanted = [r[0] for r in spark.read.parquet(f"{sf0001}/lookup_targets.parquet").select("actor_name").collect()]
    people = [tuple(r) for r in spark.read.parquet(f"{sf0001}/graph_persons.parquet").select("id", "name").collect()]
    found = serving.match_requested_names(spark, sf0001)
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()
    assert sorted(map(tuple, found.collect())) == all_pairs(wanted, people, 2)


def plain_groups(people, edges):
    group = {p: p for p in {*people, *(p for p, _ in edges)}}
    casts = {}
    for p, m in edges:
        casts.setdefault(m, []).append(p)
    changed = True
    while changed:
        changed = False
        for cast in casts.values():
            low = min(group[p] for p in cast)
            changed |= any(group[p] != low for p in cast)
            group.update(dict.fromkeys(cast, low))
    sizes = list(group.values())
    return sorted((p, g, sizes.count(g)) for p, g in group.items())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 25), st.integers(1, 15)), max_size=30), st.integers(1, 50))
def test_groups_equal_the_plain_version(spark, edges, hot_rows):
    people = spark.createDataFrame([(i,) for i in [*range(20, 30), None, 20]], "id bigint")
    found = components.collaboration_groups(people, spark.createDataFrame([*edges, (None, 3), (4, None)], "person_id bigint, movie_id bigint"), hot_rows)
    assert sorted(map(tuple, found.collect())) == plain_groups(range(20, 30), edges)


def test_an_actor_whose_best_candidates_are_all_in_the_cast(spark):
    # 3, 4, 5 and 8 share movies 11 to 13 and so head the list of 1, in this order; the first three are in 14 as well
    cast = {10: [1, 8], 11: [8, 3, 4, 5], 12: [8, 3, 4, 5], 13: [8, 3, 4, 5, 6], 14: [1, 3, 4, 5]}
    edges = spark.createDataFrame([(p, m) for m, people in cast.items() for p in people] + [(9, 20)], "person_id bigint, movie_id bigint")
    got = {(r.movie_id, r.person_id): (r.replacement_id, r.similarity_score) for r in traverse.recast_movies(edges).collect()}
    assert len(got) == edges.count()
    assert got[10, 1] == (3, 3) and got[14, 1] == (8, 3) and got[20, 9] == (None, None)
