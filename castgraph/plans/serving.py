"""The lookup service's questions, answered for every request at once.

Requests name actors (``actor_name``) or give a person id (``person_id``).
Name-based queries resolve every person with exactly that name; id-based
queries keep namesakes apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castgraph.operators import names
from castgraph.operators import results as res
from castgraph.operators import traverse as tr
from castgraph.operators import vectors as vec
from castgraph.plans import inputs


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return tr.edge_pairs(inputs.graph_acted_in(spark, base))


def _resolved(spark: SparkSession, base: str) -> DataFrame:
    return tr.resolve_targets(inputs.graph_persons(spark, base), inputs.lookup_targets(spark, base))


def _id_targets(spark: SparkSession, base: str) -> DataFrame:
    return tr.target_ids(inputs.lookup_targets(spark, base))


def resolve_targets(spark: SparkSession, base: str) -> DataFrame:
    return _resolved(spark, base)


def match_requested_names(spark: SparkSession, base: str, max_distance: int = names.MAX_DISTANCE) -> DataFrame:
    """Stored people whose names nearly equal a requested name: other case, stray spaces or typing errors."""
    return names.match_names(inputs.lookup_targets(spark, base), inputs.graph_persons(spark, base), max_distance)


def co_star_pairs(spark: SparkSession, base: str) -> DataFrame:
    return tr.co_star_pairs(_edges(spark, base), _resolved(spark, base))


def ego_network(spark: SparkSession, base: str) -> DataFrame:
    return tr.ego_network(_edges(spark, base), inputs.graph_persons(spark, base),
                          inputs.graph_movies(spark, base), _resolved(spark, base))


def ego_network_by_id(spark: SparkSession, base: str) -> DataFrame:
    return tr.ego_network_by_id(_edges(spark, base), inputs.graph_persons(spark, base),
                                inputs.graph_movies(spark, base), _id_targets(spark, base))


def second_degree_paths(spark: SparkSession, base: str) -> DataFrame:
    return tr.second_degree_paths(_edges(spark, base), _resolved(spark, base))


def overlap_scores(spark: SparkSession, base: str) -> DataFrame:
    paths = tr.second_degree_paths(_edges(spark, base), _resolved(spark, base))
    return tr.overlap_scores(paths, inputs.graph_persons(spark, base))


def recommend_alternatives(spark: SparkSession, base: str) -> DataFrame:
    """For each requested name, the five best replacements by network overlap."""
    return tr.recommend_alternatives(_edges(spark, base), inputs.graph_persons(spark, base),
                                     _resolved(spark, base))


def recommend_alternatives_by_id(spark: SparkSession, base: str) -> DataFrame:
    return tr.alternatives_by_id(_edges(spark, base), _id_targets(spark, base))


def all_actor_alternatives(spark: SparkSession, base: str) -> DataFrame:
    """Network-overlap replacements for every actor of the stored graph."""
    return tr.alternatives_by_id(_edges(spark, base), None)


def costar_counts(spark: SparkSession, base: str) -> DataFrame:
    return tr.costar_counts(_edges(spark, base))


def actor_degree_stats(spark: SparkSession, base: str) -> DataFrame:
    return tr.actor_degree_stats(_edges(spark, base), inputs.graph_persons(spark, base))


def approx_costar_counts(spark: SparkSession, base: str) -> DataFrame:
    return tr.approx_costar_counts(_edges(spark, base))


def jaccard_alternatives(spark: SparkSession, base: str) -> DataFrame:
    return tr.jaccard_alternatives(_edges(spark, base), _id_targets(spark, base))


def costar_hop_distance(spark: SparkSession, base: str) -> DataFrame:
    return tr.costar_hop_distance(_edges(spark, base), _id_targets(spark, base))


def recommendation_documents(spark: SparkSession, base: str) -> DataFrame:
    return res.recommendation_documents(recommend_alternatives(spark, base))


def _answers(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    persons = inputs.graph_persons(spark, base)
    edges = _edges(spark, base)
    requests = inputs.lookup_targets(spark, base)
    # each endpoint answers only the names asked of it
    by_endpoint = {
        e: tr.resolve_targets(persons, requests.filter(requests.endpoint == e))
        for e in res.ENDPOINTS
    }
    ego = tr.ego_network(edges, persons, inputs.graph_movies(spark, base), by_endpoint["ego-graph"])
    alts = tr.recommend_alternatives(edges, persons, by_endpoint["alternatives"])
    similar = vec.recommend_similar(persons, by_endpoint["vector-ai"])
    return ego, alts, similar


def unanswered_targets(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose endpoint answers nothing: unknown, isolated, or without a usable embedding."""
    persons = inputs.graph_persons(spark, base)
    edges = _edges(spark, base)
    requests = inputs.lookup_targets(spark, base)
    resolved = tr.resolve_targets(persons, requests)
    ego = tr.ego_network(edges, persons, inputs.graph_movies(spark, base), resolved)
    alts = tr.recommend_alternatives(edges, persons, resolved)
    similar = vec.recommend_similar(persons, resolved)
    return res.unanswered_targets(requests, ego, alts, similar)


def serve_lookup_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every request answered with its endpoint's JSON envelope (status 200) or not found (404)."""
    ego, alts, similar = _answers(spark, base)
    return res.serve_requests(
        inputs.lookup_targets(spark, base),
        res.ego_documents(ego), res.recommendation_documents(alts), res.similar_documents(similar),
    )


def actor_career_span(spark: SparkSession, base: str) -> DataFrame:
    """Per actor of the stored graph: movies and the first and last known release date."""
    return tr.career_spans(_edges(spark, base), inputs.graph_movies(spark, base))
