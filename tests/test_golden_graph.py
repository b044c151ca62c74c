"""A small hand-made graph whose answers are worked out by hand.

People 1 and 6 share the name Ann, 4 and 9 the name Dee; person 8 has no
name; two movies share the title Alpha; Fay (7) acts alone.
"""

import pytest

from castgraph.operators import traverse as tr

PEOPLE = [
    (1, "Ann", [1.0, 0.0]), (2, "Bob", [0.8, 0.6]), (3, "Cy", [0.6, 0.8]), (4, "Dee", [0.0, 1.0]),
    (5, "Eve", [-0.6, 0.8]), (6, "Ann", [0.96, 0.28]), (7, "Fay", [-1.0, 0.0]), (8, None, None),
    (9, "Dee", [-0.8, 0.6]),
]
MOVIES = [(10, "Alpha", [1, 2, 3]), (11, "Alpha", [1, 2]), (12, "Beta", [2, 4]), (13, "Gamma", [2, 3, 5]),
          (14, "Delta", [3, 4, 9]), (15, "Solo", [7]), (16, "Echo", [5, 6, 8]), (17, "Zeta", [4, 5])]


@pytest.fixture(scope="module")
def graph(spark):
    persons = spark.createDataFrame(PEOPLE, "id long, name string, embedding array<float>")
    movies = spark.createDataFrame([(m, t, None, None) for m, t, _ in MOVIES],
                                   "id long, title string, release_date string, popularity float")
    edges = spark.createDataFrame([(p, m, None) for m, _, cast in MOVIES for p in cast],
                                  "person_id long, movie_id long, character string")
    return persons, movies, tr.edge_pairs(edges)


def _names(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "actor_name string")


def test_ego_network_merges_titles_and_keeps_duplicates(spark, graph):
    persons, movies, edges = graph
    resolved = tr.resolve_targets(persons, _names(spark, "Ann", "Bob", "Fay"))
    got = {(r.target_name, r.movie_title): list(r.co_actors)
           for r in tr.ego_network(edges, persons, movies, resolved).collect()}
    assert got == {
        ("Ann", "Alpha"): ["Bob", "Bob", "Cy"], ("Ann", "Echo"): ["Eve"],
        ("Bob", "Alpha"): ["Ann", "Ann", "Cy"], ("Bob", "Beta"): ["Dee"], ("Bob", "Gamma"): ["Cy", "Eve"],
    }


def test_alternatives_by_id_counts_movies_through_other_co_stars(spark, graph):
    _, _, edges = graph
    targets = spark.createDataFrame([(1,)], "target_id long")
    got = [(r.candidate_id, r.similarity_score, r.rank) for r in
           tr.alternatives_by_id(edges, targets).orderBy("rank").collect()]
    assert got == [(4, 2, 1), (2, 1, 2), (3, 1, 3), (5, 1, 4), (9, 1, 5)]


def test_alternatives_by_name_pool_namesakes_and_null_names(spark, graph):
    persons, _, edges = graph
    resolved = tr.resolve_targets(persons, _names(spark, "Ann", "Bob", "Fay"))
    got = {}
    for r in tr.recommend_alternatives(edges, persons, resolved).orderBy("target_name", "rank").collect():
        got.setdefault(r.target_name, []).append((r.recommended_actor, r.similarity_score))
    assert got["Ann"] == [("Dee", 3), ("Bob", 1), ("Cy", 1), ("Eve", 1)]
    assert got["Bob"] == [("Dee", 2), ("Ann", 1), ("Cy", 1), ("Eve", 1), (None, 1)]
    assert "Fay" not in got


def test_isolated_actor_has_no_answers(spark, graph):
    persons, movies, edges = graph
    resolved = tr.resolve_targets(persons, _names(spark, "Fay", "Nobody"))
    assert tr.ego_network(edges, persons, movies, resolved).count() == 0
    assert tr.recommend_alternatives(edges, persons, resolved).count() == 0
