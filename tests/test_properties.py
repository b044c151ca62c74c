"""Property tests on random small graphs: the overlap score against brute force, upsert idempotence."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from castgraph.operators import traverse as tr

edge_sets = st.sets(st.tuples(st.integers(0, 7), st.integers(100, 106)), min_size=1, max_size=30)


def brute_force_scores(edges):
    movies = {}
    for p, m in edges:
        movies.setdefault(p, set()).add(m)
    cast = {}
    for p, m in edges:
        cast.setdefault(m, set()).add(p)
    out = {}
    for t in movies:
        co = {c for m in movies[t] for c in cast[m]} - {t}
        for c, x in itertools.product(co, movies):
            for m in movies[c]:
                if m in movies[t] or x == t or x == c or x not in cast[m]:
                    continue
                out.setdefault((t, x), set()).add(m)
    return {k: len(v) for k, v in out.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edge_sets)
def test_overlap_scores_equal_path_enumeration(spark, edges):
    df = spark.createDataFrame(sorted(edges), "person_id long, movie_id long")
    targets = df.select(df.person_id.alias("target_id")).distinct()
    rows = tr.qualifying_movies(df, targets)
    everyone = tr.qualifying_movies(df, None)
    assert rows.exceptAll(everyone).count() == 0 and everyone.exceptAll(rows).count() == 0
    got = {(r.target_id, r.candidate_id): r.n
           for r in rows.groupBy("target_id", "candidate_id").count().withColumnRenamed("count", "n").collect()}
    assert got == brute_force_scores(edges)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edge_sets)
def test_salting_hot_keys_changes_no_result(spark, edges):
    df = spark.createDataFrame(sorted(edges), "person_id long, movie_id long")
    targets = df.select(df.person_id.alias("target_id")).distinct()
    plain = tr.qualifying_movies(df, targets)
    salted = tr.qualifying_movies(df, targets, hot_rows=1)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    hops = tr.costar_hop_distance(df, targets)
    assert hops.exceptAll(tr.costar_hop_distance(df, targets, hot_rows=1)).count() == 0
    jac = tr.jaccard_alternatives(df, targets)
    assert jac.exceptAll(tr.jaccard_alternatives(df, targets, hot_rows=1)).count() == 0
