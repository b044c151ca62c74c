"""Collaboration-graph queries over the stored ACTED_IN edges.

Every query takes a DataFrame of targets and answers all of them in one job;
one actor is the one-row case. Traversals are equi-joins on the edge table
written outward from the targets, so Catalyst pushes the targets into the
first join and adaptive execution sizes (and, when small, broadcasts) each
side at run time.

Network-overlap score. Let M(p) be the movies of p and C(t) the other people
in the movies of target t. A movie m qualifies for candidate x when m is not
in M(t), x acted in m, and some c in C(t) other than x acted in m; the score
is the number of qualifying movies. Paths are never enumerated: per (t, m)
only the smallest and largest co-star reaching m are kept, and "some c other
than x" holds exactly when they differ or x is not that one co-star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castgraph.functions.columns import iso_date
from castgraph.operators.common import HOT_KEY_ROWS, distinct_non_null, salted_join, top_k_per_key
from castgraph.operators.overlap import best_names, best_replacements
from castgraph.session import written


def edge_pairs(acted_in: DataFrame) -> DataFrame:
    """Distinct (person_id, movie_id) pairs of the edge table."""
    return acted_in.select("person_id", "movie_id").distinct()


def resolve_targets(persons: DataFrame, requests: DataFrame, name_col: str = "actor_name") -> DataFrame:
    """Every person whose name equals a requested name exactly: (target_name, person_id).

    Null names match nothing; a shared name gives one row per person.
    """
    names = distinct_non_null(requests, name_col, "target_name")
    people = persons.select(F.col("name").alias("target_name"), F.col("id").alias("person_id"))
    return names.join(people, "target_name")


def target_ids(requests: DataFrame, id_col: str = "person_id") -> DataFrame:
    """The distinct non-null requested person ids as ``target_id``."""
    return distinct_non_null(requests, id_col, "target_id")


def co_star_rows(edges: DataFrame, targets: DataFrame | None) -> DataFrame:
    """(target_id, movie_id, co_star_id) for every movie of each target and every other actor in it.

    ``targets`` None means every actor of ``edges``.
    """
    mine = edges if targets is None else edges.join(
        targets.select(F.col("target_id").alias("person_id")).distinct(), "person_id")
    mine = mine.select(F.col("person_id").alias("target_id"), "movie_id")
    others = edges.select("movie_id", F.col("person_id").alias("co_star_id"))
    return mine.join(others, "movie_id").filter(F.col("co_star_id") != F.col("target_id")) \
        .select("target_id", "movie_id", "co_star_id")


def co_star_pairs(edges: DataFrame, resolved: DataFrame) -> DataFrame:
    """(target_name, target_id, movie_id, co_star_id) for targets resolved by name."""
    targets = resolved.select("target_name", F.col("person_id").alias("target_id"))
    rows = co_star_rows(edges, targets)
    return targets.join(rows, "target_id").select("target_name", "target_id", "movie_id", "co_star_id")


def _titled_groups(rows: DataFrame, key: str, persons: DataFrame, movies: DataFrame,
                   limit: int) -> DataFrame:
    names = persons.select(F.col("id").alias("co_star_id"), F.col("name").alias("co_star_name"))
    titles = movies.select(F.col("id").alias("movie_id"), F.col("title").alias("movie_title"))
    # The titles are chosen first, so that names are collected for these alone.
    by_title = Window.partitionBy(key).orderBy(F.col("movie_title").asc_nulls_last())
    shown = rows.join(titles, "movie_id", "left").withColumn("_rank", F.dense_rank().over(by_title)) \
        .filter(F.col("_rank") <= limit)
    return shown.join(names, "co_star_id", "left").groupBy(key, "movie_title") \
        .agg(F.array_sort(F.collect_list("co_star_name")).alias("co_actors"))


def ego_network(edges: DataFrame, persons: DataFrame, movies: DataFrame, resolved: DataFrame,
                limit: int = 10) -> DataFrame:
    """Co-star names per movie title for each requested name, for up to ``limit`` titles.

    Movies sharing a title merge, names keep duplicates and drop nulls and
    are sorted; the smallest titles are kept, a null title last.
    """
    rows = co_star_pairs(edges, resolved)
    return _titled_groups(rows, "target_name", persons, movies, limit)


def ego_network_by_id(edges: DataFrame, persons: DataFrame, movies: DataFrame, targets: DataFrame,
                      limit: int = 10) -> DataFrame:
    """The ego network per requested person id, so namesakes stay apart."""
    rows = co_star_rows(edges, targets)
    return _titled_groups(rows, "target_id", persons, movies, limit)


def qualifying_movies(edges: DataFrame, targets: DataFrame | None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Distinct (target_id, movie_id, candidate_id) rows that count toward the overlap score.

    ``edges`` must hold distinct (person_id, movie_id) pairs; ``targets`` None
    means every actor. A prolific
    co-star's movies are spread over several tasks (see ``salted_join``).
    """
    by_person = edges.select(F.col("person_id").alias("co_star_id"), F.col("movie_id").alias("movie_id"))
    co_stars = co_star_rows(edges, targets).select("target_id", "co_star_id").distinct()
    # Movies the co-stars reach, reduced per (target, movie) before the cast is joined.
    reached = salted_join(co_stars, by_person, "co_star_id", "movie_id", hot_rows)
    reached = reached.groupBy("target_id", "movie_id").agg(
        F.min("co_star_id").alias("lo"), F.max("co_star_id").alias("hi")
    )
    own = edges.select(F.col("person_id").alias("target_id"), "movie_id")
    reached = reached.join(own, ["target_id", "movie_id"], "left_anti")
    cast = edges.select("movie_id", F.col("person_id").alias("candidate_id"))
    return reached.join(cast, "movie_id").filter(
        (F.col("candidate_id") != F.col("target_id"))
        & ((F.col("lo") != F.col("hi")) | (F.col("candidate_id") != F.col("lo")))
    ).select("target_id", "movie_id", "candidate_id")


def second_degree_paths(edges: DataFrame, resolved: DataFrame) -> DataFrame:
    """(target_name, target_id, movie_id, candidate_id) second-degree rows for targets by name."""
    targets = resolved.select("target_name", F.col("person_id").alias("target_id"))
    rows = qualifying_movies(edges, targets.select("target_id").distinct())
    return targets.join(rows, "target_id").select("target_name", "target_id", "movie_id", "candidate_id")


def overlap_scores(paths: DataFrame, persons: DataFrame) -> DataFrame:
    """Per (target_name, candidate_name): distinct qualifying movies, namesakes pooled.

    Null candidate names form one group.
    """
    names = persons.select(F.col("id").alias("candidate_id"), F.col("name").alias("candidate_name"))
    return (
        paths.join(names, "candidate_id", "left")
        .groupBy("target_name", "candidate_name")
        .agg(F.count_distinct("movie_id").alias("score"))
    )


def recommend_alternatives(edges: DataFrame, persons: DataFrame, resolved: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best replacements per requested name by network overlap.

    Ties go to the smaller candidate name, a null name last. The scores are those
    of :func:`overlap_scores`, counted by blocks of actors, since the paths to
    them grow much faster than the graph (see :mod:`castgraph.operators.overlap`).
    """
    return best_names(edges, persons, resolved, k).select(
        "target_name",
        F.col("candidate_name").alias("recommended_actor"),
        "similarity_score",
        F.col("rank").cast("int").alias("rank"),
    )


def alternatives_by_id(edges: DataFrame, targets: DataFrame | None, k: int = 5) -> DataFrame:
    """The ``k`` best replacements per target id by network overlap, ties to the smaller candidate id.

    ``targets`` None answers for every actor of ``edges``, by blocks of actors
    (see :mod:`castgraph.operators.overlap`).
    """
    if targets is None:
        everyone = edges.select(F.col("person_id").alias("target_id")).distinct()
        return best_replacements(edges, everyone.withColumn("keep", F.lit(k)))
    rows = qualifying_movies(edges, targets)
    # rows are distinct per (target, movie, candidate), so a count is the distinct-movie count
    scores = rows.groupBy("target_id", "candidate_id").agg(F.count(F.lit(1)).alias("similarity_score"))
    top = top_k_per_key(
        scores, ["target_id"], [F.col("similarity_score").desc(), F.col("candidate_id").asc()], k
    )
    return top.select("target_id", "candidate_id", "similarity_score", F.col("rank").cast("int"))


def costar_counts(edges: DataFrame) -> DataFrame:
    """(person_a, person_b, shared_movies) for every pair sharing a movie, person_a < person_b."""
    a = edges.select("movie_id", F.col("person_id").alias("person_a"))
    b = edges.select("movie_id", F.col("person_id").alias("person_b"))
    return a.join(b, "movie_id").filter(F.col("person_a") < F.col("person_b")) \
        .groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("shared_movies"))


def co_star_sets(edges: DataFrame) -> DataFrame:
    """Distinct (person_id, co_star_id) for every two people sharing a movie, both directions."""
    a = edges.select("movie_id", "person_id")
    b = edges.select("movie_id", F.col("person_id").alias("co_star_id"))
    return a.join(b, "movie_id").filter(F.col("person_id") != F.col("co_star_id")) \
        .select("person_id", "co_star_id").distinct()


def actor_degree_stats(edges: DataFrame, persons: DataFrame) -> DataFrame:
    """Per stored person: movies acted in and distinct co-stars (0 and 0 without edges).

    Edges of people missing from ``persons`` are ignored on both ends.
    """
    ids = persons.select("id").filter(F.col("id").isNotNull()).distinct()
    mine = edges.join(ids.select(F.col("id").alias("person_id")), "person_id", "left_semi")
    movies = mine.groupBy("person_id").agg(F.count(F.lit(1)).alias("movies"))
    co = co_star_sets(mine).groupBy("person_id").agg(F.count(F.lit(1)).alias("co_stars"))
    return (
        ids.join(movies.withColumnRenamed("person_id", "id"), "id", "left")
        .join(co.withColumnRenamed("person_id", "id"), "id", "left")
        .select(
            "id",
            F.coalesce("movies", F.lit(0)).cast("long").alias("movies"),
            F.coalesce("co_stars", F.lit(0)).cast("long").alias("co_stars"),
        )
    )


def approx_costar_counts(edges: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct co-stars per actor with a HyperLogLog sketch.

    The sketch is merged map-side, so no (person, co-star) pair is ever
    shuffled. It lists few co-stars exactly and only grows to its full
    2 ** log_buckets registers for many, where the standard error is about 0.8%.
    """
    a = edges.select("movie_id", "person_id")
    b = edges.select("movie_id", F.col("person_id").alias("co_star_id"))
    other = F.when(F.col("co_star_id") != F.col("person_id"), F.col("co_star_id"))
    return a.join(b, "movie_id").groupBy("person_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(other, log_buckets)).cast("long").alias("co_stars_estimate")
    )


def jaccard_alternatives(edges: DataFrame, targets: DataFrame, k: int = 5,
                         hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The ``k`` candidates per target with the highest Jaccard overlap of co-star sets.

    Only people sharing at least one co-star with the target are scored;
    ties go to the smaller candidate id.
    """
    pairs = co_star_sets(edges)
    sizes = pairs.groupBy("person_id").agg(F.count(F.lit(1)).alias("size"))
    mine = pairs.join(targets.select(F.col("target_id").alias("person_id")).distinct(), "person_id") \
        .select(F.col("person_id").alias("target_id"), F.col("co_star_id").alias("via"))
    reach = pairs.select(F.col("person_id").alias("via"), F.col("co_star_id").alias("candidate_id"))
    shared = salted_join(mine, reach, "via", "candidate_id", hot_rows) \
        .filter(F.col("candidate_id") != F.col("target_id")) \
        .groupBy("target_id", "candidate_id").agg(F.count(F.lit(1)).alias("shared"))
    scored = (
        shared.join(sizes.select(F.col("person_id").alias("target_id"), F.col("size").alias("t_size")), "target_id")
        .join(sizes.select(F.col("person_id").alias("candidate_id"), F.col("size").alias("c_size")), "candidate_id")
        .withColumn("jaccard", F.col("shared") / (F.col("t_size") + F.col("c_size") - F.col("shared")))
    )
    top = top_k_per_key(scored, ["target_id"], [F.col("jaccard").desc(), F.col("candidate_id").asc()], k)
    return top.select("target_id", "candidate_id", "jaccard", F.col("rank").cast("int"))


def costar_hop_distance(edges: DataFrame, targets: DataFrame, max_hops: int = 3,
                        hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Shortest co-star hop count from each target to every person within ``max_hops``.

    Breadth-first: each round joins the frontier to its movies, then to their
    casts, keeps distinct (target, person) pairs and drops those already seen.
    """
    by_person = edges.select("person_id", "movie_id")
    by_movie = edges.select("movie_id", F.col("person_id").alias("next_id"))
    seen = targets.select("target_id", F.col("target_id").alias("person_id"), F.lit(0).alias("hops"))
    frontier = seen.select("target_id", "person_id")
    found = None
    for hop in range(1, max_hops + 1):
        movies = salted_join(frontier, by_person, "person_id", "movie_id", hot_rows) \
            .select("target_id", "movie_id").distinct()
        reached = movies.join(by_movie, "movie_id").select(
            "target_id", F.col("next_id").alias("person_id")
        ).distinct()
        frontier = reached.join(seen.select("target_id", "person_id"), ["target_id", "person_id"], "left_anti")
        level = frontier.withColumn("hops", F.lit(hop))
        seen = seen.unionByName(level)
        found = level if found is None else found.unionByName(level)
    return found.select("target_id", "person_id", F.col("hops").cast("int"))


def director_regulars(crew: DataFrame, acted_in: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` actors each director has cast most: (director_id, actor_id, shared_movies, rank).

    Counts distinct movies where the person holds a DIRECTED edge and the actor an
    ACTED_IN edge; a director acting in their own movie is not their own regular.
    Ties go to the smaller actor id.
    """
    directed = crew.filter(F.col("rel_type") == "DIRECTED").select(
        F.col("person_id").alias("director_id"), "movie_id").distinct()
    cast = acted_in.select(F.col("person_id").alias("actor_id"), "movie_id").distinct()
    shared = directed.join(cast, "movie_id").filter(F.col("director_id") != F.col("actor_id")) \
        .groupBy("director_id", "actor_id").agg(F.count(F.lit(1)).alias("shared_movies"))
    top = top_k_per_key(shared, ["director_id"], [F.col("shared_movies").desc(), F.col("actor_id").asc()], k)
    return top.select("director_id", "actor_id", "shared_movies", F.col("rank").cast("int"))


def career_spans(edges: DataFrame, movies: DataFrame, unknown_date: str = "1900-01-01") -> DataFrame:
    """Per actor: movies, movies with a known release date, and the first and last such date.

    A release date is known when it is a valid 'yyyy-MM-dd' date other than
    ``unknown_date``, the default written for a missing date.
    """
    dates = movies.select(
        F.col("id").alias("movie_id"),
        F.when(F.col("release_date") != unknown_date, iso_date(F.col("release_date"))).alias("released"),
    )
    return edges.join(dates, "movie_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("released").alias("dated_movies"),
        F.min("released").alias("first_release"),
        F.max("released").alias("last_release"),
    )


def recast_movies(edges: DataFrame) -> DataFrame:
    """For every person in every movie, the best replacement by network overlap who is not in that movie.

    Candidates are ranked per person as in :func:`alternatives_by_id`. A movie's
    cast can take at most as many of the first ranks as it has other members, so
    each person's list is kept as long as their largest cast and no longer. The
    replacement holds the first rank that nobody of the cast holds.

    ``edges`` must hold distinct pairs. Columns: movie_id, person_id,
    replacement_id, similarity_score (both null without such a candidate).
    """
    casts = edges.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast"))
    needed = edges.join(casts, "movie_id").groupBy(F.col("person_id").alias("target_id")).agg(F.max("cast").alias("keep"))
    ranked = written(best_replacements(edges, needed), "ranked-alternatives")
    # ranks taken by the cast: as long as they run 1, 2, 3 ... without a gap, the next one may be free
    taken = co_star_rows(edges, None).join(
        ranked.select("target_id", F.col("candidate_id").alias("co_star_id"), "rank"), ["target_id", "co_star_id"])
    in_turn = F.row_number().over(Window.partitionBy("target_id", "movie_id").orderBy("rank"))
    first = taken.withColumn("_turn", in_turn).groupBy("target_id", "movie_id").agg(
        F.count_if(F.col("rank") == F.col("_turn")).alias("_without_gap"))
    rows = edges.select(F.col("person_id").alias("target_id"), "movie_id").join(first, ["target_id", "movie_id"], "left") \
        .select("target_id", "movie_id", (F.coalesce("_without_gap", F.lit(0)) + 1).cast("int").alias("rank"))
    return rows.join(ranked, ["target_id", "rank"], "left").select(
        "movie_id", F.col("target_id").alias("person_id"), F.col("candidate_id").alias("replacement_id"), "similarity_score")
