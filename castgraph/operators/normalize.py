"""Bronze to silver: typed vertex and edge tables from landed documents.

Movie vertices come from landed discovery results, person vertices from
person documents, and edges from filed credits payloads. Duplicate documents
of one movie pool their credits; where several entries give one edge, the
entry from the earliest month, then the earliest position, names its role.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph import schemas
from castgraph.functions.columns import json_entries, json_integer
from castgraph.operators.common import first_per_key

# The crew jobs kept as graph edges, with the edge type each becomes.
KEY_CREW_JOBS = {
    "Director": "DIRECTED",
    "Screenplay": "WROTE",
    "Writer": "WROTE",
    "Original Music Composer": "COMPOSED_MUSIC",
}

UNKNOWN_TITLE = "Unknown Title"
UNKNOWN_RELEASE_DATE = "1900-01-01"
DEFAULT_ROLE = "Acting"
UNNAMED_CHARACTER = "Unnamed"
ACTED_IN_WEIGHT = 1.0
CREW_WEIGHT = 2.0


def _entries(payloads: DataFrame, list_col: str, schema, fields: list[str]) -> DataFrame:
    exploded = payloads.select(
        "ingest_month", "movie_id",
        F.posexplode(json_entries(F.col(list_col), schema)).alias("position", "e"),
    )
    return exploded.select(
        "ingest_month",
        "movie_id",
        F.col("position").cast("int").alias("position"),
        json_integer(F.col("e.id")).alias("person_id"),
        *[F.col(f"e.{f}").alias(f) for f in fields],
    )


def cast_credits(payloads: DataFrame) -> DataFrame:
    """One row per cast entry of each filed payload; a null, missing or empty cast gives none.

    Columns: ingest_month, movie_id, position, person_id, name, character.
    """
    return _entries(payloads, "cast", schemas.CAST_ENTRIES, ["name", "character"])


def crew_credits(payloads: DataFrame) -> DataFrame:
    """One row per crew entry of each filed payload.

    Columns: ingest_month, movie_id, position, person_id, job, department.
    """
    return _entries(payloads, "crew", schemas.CREW_ENTRIES, ["job", "department"])


def key_crew(crew: DataFrame, jobs: dict[str, str] = KEY_CREW_JOBS) -> DataFrame:
    """Crew entries whose job is exactly one of the key jobs (case and spaces matter)."""
    return crew.filter(F.col("job").isin(list(jobs)))


def classify_jobs(crew: DataFrame, jobs: dict[str, str] = KEY_CREW_JOBS) -> DataFrame:
    """Add ``rel_type``, the edge type of each key job (null for any other job)."""
    mapping = F.create_map(*[F.lit(x) for pair in jobs.items() for x in pair])
    return crew.withColumn("rel_type", F.element_at(mapping, F.col("job")))


def _earliest_entry(entries: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_key(entries, keys, [F.col("ingest_month").asc(), F.col("position").asc()])


def acted_in_edges(cast: DataFrame) -> DataFrame:
    """ACTED_IN edges of weight 1.0, one per (person_id, movie_id), from all months.

    role_details is the character of the earliest entry, 'Unnamed' when null.
    """
    entries = cast.filter(F.col("person_id").isNotNull())
    first = _earliest_entry(entries, ["person_id", "movie_id"])
    return first.select(
        "person_id",
        "movie_id",
        F.coalesce(F.col("character"), F.lit(UNNAMED_CHARACTER)).alias("role_details"),
        F.lit("ACTED_IN").alias("rel_type"),
        F.lit(ACTED_IN_WEIGHT).alias("weight"),
    )


def crew_edges(crew: DataFrame) -> DataFrame:
    """Key-crew edges of weight 2.0, one per (person_id, movie_id, rel_type).

    Screenplay and Writer on one movie give one WROTE edge; role_details is
    the job of the earliest entry.
    """
    entries = classify_jobs(key_crew(crew)).filter(F.col("person_id").isNotNull())
    first = _earliest_entry(entries, ["person_id", "movie_id", "rel_type"])
    return first.select(
        "person_id",
        "movie_id",
        F.col("job").alias("role_details"),
        "rel_type",
        F.lit(CREW_WEIGHT).alias("weight"),
    )


def movie_nodes(results: DataFrame) -> DataFrame:
    """Typed movie vertices, one per movie id, from landed discovery results.

    The kept result is from the latest month, then the latest landing, then
    the smallest page and position. A null title becomes 'Unknown Title' and
    a null date '1900-01-01'; empty or malformed text is kept as it is.
    """
    order = [
        F.col("ingest_month").desc(),
        F.col("landed_at").desc(),
        F.col("page").asc(),
        F.col("position").asc(),
    ]
    kept = first_per_key(results.filter(F.col("movie_id").isNotNull()), ["movie_id"], order)
    return kept.select(
        F.col("movie_id").alias("id"),
        F.coalesce(F.col("title"), F.lit(UNKNOWN_TITLE)).alias("title"),
        F.col("popularity").cast("float").alias("popularity"),
        F.coalesce(F.col("release_date"), F.lit(UNKNOWN_RELEASE_DATE)).alias("release_date"),
        F.col("vote_average").cast("float").alias("vote_average"),
        F.col("vote_count").try_cast("int").alias("vote_count"),
    )


def person_nodes(person_docs: DataFrame) -> DataFrame:
    """Typed person vertices, one per id, from the latest document of each person.

    Latest by landed_at, ties to the larger doc_id. The primary role defaults
    to 'Acting'; a null name stays null.
    """
    docs = person_docs.filter(F.col("id").isNotNull())
    latest = first_per_key(docs, ["id"], [F.col("landed_at").desc(), F.col("doc_id").desc()])
    return latest.select(
        "id",
        "name",
        F.coalesce(F.col("known_for_department"), F.lit(DEFAULT_ROLE)).alias("primary_role"),
        F.col("popularity").cast("float").alias("popularity"),
    )


def distinct_roles(cast: DataFrame) -> DataFrame:
    """Distinct (actor_id, movie_id, character_name), a null character read as 'Unnamed'."""
    return cast.filter(F.col("person_id").isNotNull()).select(
        F.col("person_id").alias("actor_id"),
        "movie_id",
        F.coalesce(F.col("character"), F.lit(UNNAMED_CHARACTER)).alias("character_name"),
    ).distinct()


def person_vertices(acted_in: DataFrame, persons: DataFrame) -> DataFrame:
    """People to load: every actor of the edges, named from the person vertices (null if none)."""
    actors = acted_in.select(F.col("person_id").alias("id")).distinct()
    return actors.join(persons.select("id", "name"), "id", "left")


def incoming_edges(acted_in: DataFrame) -> DataFrame:
    """Silver ACTED_IN edges as graph edges: (person_id, movie_id, character)."""
    return acted_in.select("person_id", "movie_id", F.col("role_details").alias("character"))


def attach_credits(results: DataFrame, payloads: DataFrame, fields: Sequence[str] = ("title", "release_date")) -> DataFrame:
    """Each movie discovered in a month paired with that month's filed credits, nested.

    A movie on several pages of a month is taken from the smallest page, then
    position. ``credits`` is struct<cast, crew> with lists in payload order and
    null when nothing was filed that month. ``fields`` names what else to keep
    of the landed result.
    """
    movies = first_per_key(
        results.filter(F.col("movie_id").isNotNull()),
        ["ingest_month", "movie_id"], [F.col("page").asc(), F.col("position").asc()],
    ).select("ingest_month", "movie_id", *fields)
    cast = F.transform(
        json_entries(F.col("cast"), schemas.CAST_ENTRIES),
        lambda e: F.struct(json_integer(e["id"]).alias("id"), e["character"].alias("character")),
    )
    crew = F.transform(
        json_entries(F.col("crew"), schemas.CREW_ENTRIES),
        lambda e: F.struct(json_integer(e["id"]).alias("id"), e["job"].alias("job")),
    )
    credits = payloads.select(
        "ingest_month", "movie_id", F.struct(cast.alias("cast"), crew.alias("crew")).alias("credits")
    )
    return movies.join(credits, ["ingest_month", "movie_id"], "left")
