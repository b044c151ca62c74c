"""The captured web-API response log and what was landed from it.

The log (``api_responses``) holds every HTTP response the crawler received,
with copies of some rows. A *landing* is a readable discovery page; a
*payload* is a readable credits document. Both are chosen per
(ingest_month, request_key): the latest landing of a page replaces earlier
ones, while the earliest credits payload of a movie and month is kept for good.

Bodies are parsed once, JVM-side, with declared schemas (no inference) and a
corrupt-record column, so a truncated body is detected without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph import schemas
from castgraph.functions.columns import json_entries, json_integer, json_number
from castgraph.operators.common import first_per_key

LOG_KEY = ["ingest_month", "request_key"]


def _is_object(body: Column, parsed: Column) -> Column:
    """The body is one complete JSON object."""
    text = F.trim(body)
    return (
        body.isNotNull()
        & text.startswith("{")
        & text.endswith("}")
        & parsed.isNotNull()
        & parsed.getField(schemas.CORRUPT).isNull()
    )


def parse_discover(responses: DataFrame) -> DataFrame:
    """Status-200 discovery responses with their parse outcome.

    Adds ``parsed_ok`` (a JSON object), ``results`` (the raw text of the
    'results' value) and ``is_landing`` (an object whose 'results' is an array).
    """
    j = F.from_json("body", schemas.DISCOVER_BODY, schemas.PARSE_OPTIONS)
    ok = _is_object(F.col("body"), F.col("_j"))
    return (
        responses.filter((F.col("kind") == "discover") & (F.col("status") == 200))
        .withColumn("_j", j)
        .withColumn("parsed_ok", F.coalesce(ok, F.lit(False)))
        .withColumn("results", F.when(F.col("parsed_ok"), F.col("_j.results")))
        .withColumn(
            "is_landing",
            F.col("parsed_ok") & F.coalesce(F.json_array_length("results").isNotNull(), F.lit(False)),
        )
        .drop("_j")
    )


def parse_credits(responses: DataFrame) -> DataFrame:
    """Status-200 credits responses with their parse outcome.

    Adds ``parsed_ok`` (a JSON object), ``payload_id`` (its 'id' as text) and
    the raw text of its 'cast' and 'crew' values.
    """
    j = F.from_json("body", schemas.CREDITS_BODY, schemas.PARSE_OPTIONS)
    ok = _is_object(F.col("body"), F.col("_j"))
    return (
        responses.filter((F.col("kind") == "credits") & (F.col("status") == 200))
        .withColumn("_j", j)
        .withColumn("parsed_ok", F.coalesce(ok, F.lit(False)))
        .withColumn("payload_id", F.when(F.col("parsed_ok"), F.col("_j.id")))
        .withColumn("cast", F.when(F.col("parsed_ok"), F.col("_j.cast")))
        .withColumn("crew", F.when(F.col("parsed_ok"), F.col("_j.crew")))
        .drop("_j")
    )


def readable_200(responses: DataFrame) -> DataFrame:
    """Every response row with ``readable``: status 200 and a body that is a JSON object.

    Only status-200 bodies are parsed; other rows get ``readable`` false.
    """
    j = F.from_json("body", "a string, " + schemas.CORRUPT + " string", schemas.PARSE_OPTIONS)
    ok = _is_object(F.col("body"), j)
    return responses.withColumn(
        "readable", F.when(F.col("status") == 200, F.coalesce(ok, F.lit(False))).otherwise(F.lit(False))
    )


def discover_landings(responses: DataFrame) -> DataFrame:
    """The landing kept for each (ingest_month, page): the latest by requested_at, then response_id.

    Columns: ingest_month, page, response_id, landed_at, results (raw JSON text), body.
    """
    return latest_landings(parse_discover(responses))


def latest_landings(parsed: DataFrame) -> DataFrame:
    """The kept landing per (ingest_month, page) among parsed discovery responses."""
    # Readable pages are ranked first and filtered after the window: a filter on
    # the parse result would be pushed below it and parse every body again.
    latest = first_per_key(
        parsed, LOG_KEY,
        [F.col("is_landing").desc(), F.col("requested_at").desc(), F.col("response_id").desc()],
    ).filter("is_landing")
    body = [c for c in ("body",) if c in parsed.columns]
    return latest.select(
        "ingest_month",
        F.col("request_key").alias("page"),
        "response_id",
        F.col("requested_at").alias("landed_at"),
        "results",
        *body,
    )


def discover_results(landings: DataFrame) -> DataFrame:
    """One row per movie of each kept landing, typed as the landed-page table.

    Columns: ingest_month, page, position, movie_id, title, release_date,
    popularity, vote_average, vote_count, landed_at, response_id (of the landing).
    """
    movies = json_entries(F.col("results"), schemas.DISCOVER_RESULTS)
    exploded = landings.select(
        "ingest_month", "page", "landed_at", "response_id", F.posexplode(movies).alias("position", "m")
    )
    return exploded.select(
        "ingest_month",
        "page",
        F.col("position").cast("int").alias("position"),
        json_integer(F.col("m.id")).alias("movie_id"),
        F.col("m.title").alias("title"),
        F.col("m.release_date").alias("release_date"),
        json_number(F.col("m.popularity")).alias("popularity"),
        json_number(F.col("m.vote_average")).alias("vote_average"),
        json_integer(F.col("m.vote_count")).alias("vote_count"),
        "landed_at",
        "response_id",
    )


def credit_payloads(responses: DataFrame) -> DataFrame:
    """The payload filed for each (ingest_month, movie): the earliest readable one.

    Earliest by requested_at, ties to the smaller response_id. Columns:
    ingest_month, movie_id, response_id, requested_at, cast_entries,
    crew_entries, cast, crew (raw JSON text of the lists), body.
    """
    return earliest_payloads(parse_credits(responses))


def earliest_payloads(parsed: DataFrame) -> DataFrame:
    """The filed payload per (ingest_month, movie) among parsed credits responses."""
    # readable first, filtered after the window so each body is parsed once
    earliest = first_per_key(
        parsed, LOG_KEY,
        [F.col("parsed_ok").desc(), F.col("requested_at").asc(), F.col("response_id").asc()],
    ).filter("parsed_ok")
    if "body" not in parsed.columns:
        earliest = earliest.withColumn("body", F.lit(None).cast("string"))
    return with_entry_counts(earliest.withColumnRenamed("request_key", "movie_id"))


def with_entry_counts(payloads: DataFrame) -> DataFrame:
    """Add cast_entries and crew_entries: list lengths, 0 when a list is null, missing or not a list."""
    return payloads.select(
        "ingest_month",
        "movie_id",
        "response_id",
        "requested_at",
        F.coalesce(F.json_array_length("cast"), F.lit(0)).cast("int").alias("cast_entries"),
        F.coalesce(F.json_array_length("crew"), F.lit(0)).cast("int").alias("crew_entries"),
        "cast",
        "crew",
        "body",
    )


def quarantine_reasons(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is not the expected document, each response once.

    reason is 'unparseable' (null, truncated, not a JSON object) or
    'wrong_shape' (a discovery object whose 'results' is not an array, or a
    credits object without an 'id'). Columns: response_id, kind, request_key,
    ingest_month, reason, body.
    """
    return quarantine_from(parse_all(responses))


def parse_all(responses: DataFrame) -> DataFrame:
    """Every status-200 response parsed once, by its kind, in a single scan.

    Columns: response_id, kind, request_key, ingest_month, requested_at,
    parsed_ok, is_landing, results (discovery), payload_id, cast, crew
    (credits), and body, kept only for bodies that are not the expected
    document (the quarantine needs them).
    """
    ok200 = responses.filter(F.col("status") == 200)
    dj = F.when(F.col("kind") == "discover", F.from_json("body", schemas.DISCOVER_BODY, schemas.PARSE_OPTIONS))
    cj = F.when(F.col("kind") == "credits", F.from_json("body", schemas.CREDITS_BODY, schemas.PARSE_OPTIONS))
    parsed = ok200.withColumn("_d", dj).withColumn("_c", cj)
    d_ok = F.coalesce(_is_object(F.col("body"), F.col("_d")), F.lit(False))
    c_ok = F.coalesce(_is_object(F.col("body"), F.col("_c")), F.lit(False))
    parsed = parsed.withColumn(
        "parsed_ok", F.when(F.col("kind") == "discover", d_ok).when(F.col("kind") == "credits", c_ok)
        .otherwise(F.lit(False))
    ).select(
        "response_id", "kind", "request_key", "ingest_month", "requested_at", "parsed_ok",
        F.when(F.col("parsed_ok"), F.col("_d.results")).alias("results"),
        F.when(F.col("parsed_ok"), F.col("_c.id")).alias("payload_id"),
        F.when(F.col("parsed_ok"), F.col("_c.cast")).alias("cast"),
        F.when(F.col("parsed_ok"), F.col("_c.crew")).alias("crew"),
        "body",
    ).withColumn(
        "is_landing", (F.col("kind") == "discover") & F.col("parsed_ok")
        & F.coalesce(F.json_array_length("results").isNotNull(), F.lit(False))
    )
    expected = F.when(F.col("kind") == "discover", F.col("is_landing")).otherwise(
        F.col("parsed_ok") & F.col("payload_id").isNotNull())
    return parsed.withColumn("body", F.when(~expected, F.col("body")))


def quarantine_from(parsed: DataFrame) -> DataFrame:
    """The quarantine rows of :func:`parse_all` output, each response once."""
    reason = (
        F.when(~F.col("parsed_ok"), "unparseable")
        .when((F.col("kind") == "discover") & ~F.col("is_landing"), "wrong_shape")
        .when((F.col("kind") == "credits") & F.col("payload_id").isNull(), "wrong_shape")
    )
    bad = parsed.filter(F.col("kind").isin("discover", "credits")).withColumn("reason", reason)
    # the reason is computed before the de-duplication, which it cannot pass below
    return bad.dropDuplicates(["response_id"]).filter(F.col("reason").isNotNull()).select(
        "response_id", "kind", "request_key", "ingest_month", "reason", "body"
    )


def payload_lists(filed: DataFrame) -> DataFrame:
    """Filed payloads (with their raw ``body``) plus the raw text of their 'cast' and 'crew' lists."""
    j = F.from_json("body", schemas.CREDITS_BODY, schemas.PARSE_OPTIONS)
    return filed.withColumn("_j", j).withColumn("cast", F.col("_j.cast")).withColumn(
        "crew", F.col("_j.crew")).drop("_j")
