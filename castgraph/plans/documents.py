"""Silver tables from landed JSON documents: movies with their nested credits, and people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph import schemas
from castgraph.functions.columns import json_integer, json_number
from castgraph.operators import normalize as norm
from castgraph.plans import inputs
from castgraph.session import new_work_dir, written
from castgraph.sources import responses as log
from castgraph.sources.documents import MOVIE_DOCUMENT, PERSON_DOCUMENT, land_documents, read_documents
from castgraph.sources.tables import read_current, write_version

MOVIE_FIELDS = ("page", "position", "landed_at", "title", "release_date", "popularity", "vote_average", "vote_count")


def _readable(spark: SparkSession, path: str, schema) -> DataFrame:
    # written once, as the corrupt-record column can only be tested on rows that were read in full
    return written(read_documents(spark, path, schema, one_per_line=True), "documents").filter(F.col(schemas.CORRUPT).isNull())


def _time(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def document_entries(movies: DataFrame, kind: str, *fields: str) -> DataFrame:
    """One row per entry of the documents' ``credits.cast`` or ``credits.crew``; none for a null or empty list."""
    entries = movies.select("ingest_month", json_integer(F.col("id")).alias("movie_id"), F.posexplode(f"credits.{kind}").alias("position", "e"))
    return entries.select("ingest_month", "movie_id", "position", json_integer(F.col("e.id")).alias("person_id"), *(f"e.{f}" for f in fields))


def silver_of_documents(movies: DataFrame, persons: DataFrame) -> dict[str, DataFrame]:
    """The four silver tables from movie and person documents alone.

    Documents of one movie from several months pool their credits; its vertex
    comes from the latest. A movie without credits has a vertex but no edges.
    """
    results = movies.select(
        "ingest_month", json_integer(F.col("page")).alias("page"), json_integer(F.col("position")).alias("position"),
        _time(F.col("landed_at")).alias("landed_at"), json_integer(F.col("id")).alias("movie_id"), "title", "release_date",
        json_number(F.col("popularity")).alias("popularity"), json_number(F.col("vote_average")).alias("vote_average"),
        json_integer(F.col("vote_count")).alias("vote_count"))
    people = persons.select(
        json_integer(F.col("doc_id")).alias("doc_id"), _time(F.col("landed_at")).alias("landed_at"), json_integer(F.col("id")).alias("id"),
        "name", "known_for_department", json_number(F.col("popularity")).alias("popularity"))
    return {
        "nodes_movies": norm.movie_nodes(results),
        "nodes_persons": norm.person_nodes(people),
        "edges_acted_in": norm.acted_in_edges(document_entries(movies, "cast", "character")),
        "edges_vip_crew": norm.crew_edges(document_entries(movies, "crew", "job")),
    }


def write_silver_from_documents(spark: SparkSession, movies: str, persons: str, root: str) -> None:
    """Read the documents in the folders ``movies`` and ``persons`` and write the silver tables under ``root``."""
    tables = silver_of_documents(_readable(spark, movies, MOVIE_DOCUMENT), _readable(spark, persons, PERSON_DOCUMENT))
    for name, rows in tables.items():
        write_version(spark, rows, root, name)


def silver_from_documents(spark: SparkSession, base: str) -> DataFrame:
    """Land every discovered movie with its credits, and every person, as JSON, and build silver from the files alone.

    Returns the rows of both edge tables.
    """
    root = new_work_dir(spark, "documents")
    responses = inputs.responses(spark, base)
    movies = norm.attach_credits(log.discover_results(log.discover_landings(responses)), log.credit_payloads(responses), MOVIE_FIELDS)
    land_documents(movies.withColumnRenamed("movie_id", "id"), f"{root}/movies")
    land_documents(inputs.person_docs(spark, base), f"{root}/persons")
    write_silver_from_documents(spark, f"{root}/movies", f"{root}/persons", f"{root}/silver")
    return read_current(spark, f"{root}/silver", "edges_acted_in").unionByName(read_current(spark, f"{root}/silver", "edges_vip_crew"))
