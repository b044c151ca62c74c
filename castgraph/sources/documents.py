"""JSON documents on storage: landed movie and person documents.

A file may hold one JSON object, an array of them, or one object a line. Schemas are always
declared: inference would scan the data twice and type an always-empty list
as an array of strings. Records that do not parse keep their raw text in
``_corrupt_record`` instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from castgraph import schemas

S = T.StringType()

# Where and when a document was landed; null in documents that don't tell.
MOVIE_LANDING = [T.StructField(name, S) for name in ("ingest_month", "landed_at", "page", "position")]
PERSON_LANDING = [T.StructField(name, S) for name in ("doc_id", "landed_at")]

MOVIE_DOCUMENT = T.StructType([
    *MOVIE_LANDING,
    T.StructField("id", S), T.StructField("title", S), T.StructField("popularity", S),
    T.StructField("release_date", S), T.StructField("vote_average", S), T.StructField("vote_count", S),
    T.StructField("credits", T.StructType([
        T.StructField("cast", schemas.CAST_ENTRIES), T.StructField("crew", schemas.CREW_ENTRIES),
    ])),
    T.StructField(schemas.CORRUPT, S),
])

PERSON_DOCUMENT = T.StructType([
    *PERSON_LANDING,
    T.StructField("id", S), T.StructField("name", S), T.StructField("known_for_department", S),
    T.StructField("popularity", S), T.StructField(schemas.CORRUPT, S),
])


def read_documents(spark: SparkSession, path: str, schema: T.StructType, one_per_line: bool = False) -> DataFrame:
    """JSON documents under ``path`` (a file, folder or glob), one row per object.

    Files with one object a line can be split among tasks; any others are read
    whole, one file per task.
    """
    return (spark.read.schema(schema).option("multiLine", not one_per_line)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", schemas.CORRUPT)
            .json(path))


def land_documents(documents: DataFrame, path: str) -> None:
    """Write documents as JSON files with one object a line; times are written in full."""
    times = {c: documents[c].cast("string") for c, kind in documents.dtypes if kind.startswith("timestamp")}
    documents.withColumns(times).write.mode("errorifexists").json(path)
