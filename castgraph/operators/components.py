"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.common import HOT_KEY_ROWS, salted_join
from castgraph.session import saved, written


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest id reachable) for every end of an edge.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Both keep the
    components and need a number of rounds that grows with the logarithm of the
    node count. The smallest neighbour is found by a partial aggregation and
    joined back, so a node with very many neighbours is never gathered in one
    task. Only a count and a checksum reach the driver. Edges with a null end
    are ignored; an edge from a node to itself makes it a component.
    """
    ends = edges.select(F.col(a).cast("bigint").alias("x"), F.col(b).cast("bigint").alias("y")).dropna()
    now = saved(ends.select(F.greatest("x", "y").alias("node"), F.least("x", "y").alias("low")).distinct())
    before = None
    while before != (before := _fingerprint(now)):
        both = now.unionByName(now.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
        up = both.join(least, "node").filter(F.col("low") > F.col("node")).select(F.col("low").alias("node"), "root")
        up = up.unionByName(least.filter(F.col("node") == F.col("root"))).distinct().withColumnRenamed("root", "low")
        least = up.groupBy("node").agg(F.min("low").alias("root"))
        down = up.join(least, "node").select(F.col("low").alias("node"), "root").unionByName(least)
        now = saved(down.distinct().withColumnRenamed("root", "low"))
    return now.groupBy("node").agg(F.min("low").alias("component"))


def collaboration_groups(persons: DataFrame, edges: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Everyone's group: the people linked by shared movies, over any number of steps.

    A movie links each of its cast to the member with the smallest id, which
    joins them as well as all pairs would. People are the distinct ids of
    ``persons`` and ``edges``; those who share no movie form a group of one. The
    main network may hold nearly everyone, so its size is handed out in several
    tasks. Null ids and edges with a null end are ignored.

    Returns ``person_id``, ``group_id`` (the group's smallest id) and ``group_size``.
    """
    edges = edges.select("person_id", "movie_id").dropna()
    first = edges.groupBy("movie_id").agg(F.min("person_id").alias("first_id"))
    links = edges.join(first, "movie_id").select("person_id", "first_id").distinct()
    groups = connected_components(links, "person_id", "first_id")
    people = persons.select(F.col("id").alias("person_id")).unionByName(edges.select("person_id")).dropna().distinct()
    members = written(people.join(groups.withColumnRenamed("node", "person_id"), "person_id", "left").select(
        "person_id", F.coalesce("component", "person_id").alias("group_id")), "collaboration-groups")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return salted_join(sizes, members, "group_id", "person_id", hot_rows).select("person_id", "group_id", "group_size")
