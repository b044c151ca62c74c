"""Declared schemas for the JSON bodies in the response log.

Scalars are read as strings and typed afterwards (see
:mod:`castgraph.functions.columns`); lists are read as raw JSON text first and
unnested with their own schema, so a list of an unexpected type cannot make
the enclosing document unreadable.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

PARSE_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

S = T.StringType()

# One page of discovery results: the list is kept as raw text.
DISCOVER_BODY = T.StructType([
    T.StructField("page", S),
    T.StructField("results", S),
    T.StructField(CORRUPT, S),
])

# One movie inside a discovery page.
DISCOVER_MOVIE = T.StructType([
    T.StructField(name, S)
    for name in ("id", "title", "release_date", "popularity", "vote_average", "vote_count")
])
DISCOVER_RESULTS = T.ArrayType(DISCOVER_MOVIE)

# One movie's credits: both lists kept as raw text.
CREDITS_BODY = T.StructType([
    T.StructField("id", S),
    T.StructField("cast", S),
    T.StructField("crew", S),
    T.StructField(CORRUPT, S),
])

CAST_ENTRIES = T.ArrayType(T.StructType([
    T.StructField(name, S) for name in ("id", "name", "character", "order")
]))

CREW_ENTRIES = T.ArrayType(T.StructType([
    T.StructField(name, S) for name in ("id", "name", "job", "department")
]))

RESPONSE_LOG = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", S),
    T.StructField("request_key", T.LongType()),
    T.StructField("ingest_month", S),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", S),
])
