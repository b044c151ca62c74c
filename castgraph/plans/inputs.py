"""Reading the input tables of a deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castgraph.sources.tables import read_table

RESPONSE_COLUMNS = ["response_id", "kind", "request_key", "ingest_month", "requested_at", "status", "body"]


def responses(spark: SparkSession, base: str) -> DataFrame:
    """The captured response log."""
    return read_table(spark, base, "api_responses").select(*RESPONSE_COLUMNS)


def person_docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "person_docs")


def mark_state(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mark_state").select("run_id", "written_at", "last_updated")


def lookup_targets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lookup_targets")


def graph_movies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "graph_movies").select("id", "title", "release_date", "popularity")


def graph_persons(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "graph_persons").select("id", "name", "embedding")


def graph_acted_in(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "graph_acted_in").select("person_id", "movie_id", "character")
