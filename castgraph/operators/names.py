"""Finding people whose names nearly equal a requested name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.operators.common import distinct_non_null

MAX_DISTANCE = 2


def comparable_name(name: Column) -> Column:
    """Lower case, without spaces at the ends, and with single spaces inside; accents stay."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def _piece(size: Column, i: Column, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``i`` when ``size`` characters are cut into nearly equal ``pieces``."""
    start = F.floor(size * i / pieces)
    return start, F.floor(size * (i + 1) / pieces) - start


def _pieces(names: DataFrame, pieces: int) -> DataFrame:
    """Each name's pieces, keyed by the name's length, the piece's number and its text."""
    size = F.char_length("name")
    start, length = _piece(size, F.col("i"), pieces)
    return names.select("name", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("i")).select(
        "name", size.cast("int").alias("size"), "i", F.substr("name", start.cast("int") + 1, length.cast("int")).alias("piece"))


def _probes(names: DataFrame, pieces: int) -> DataFrame:
    """Where the pieces of any name within reach would stand in each of ``names``."""
    reach = F.sequence(F.lit(1 - pieces), F.lit(pieces - 1))
    sizes = names.select("wanted", F.explode(reach).alias("longer")) \
        .select("wanted", (F.char_length("wanted") + F.col("longer")).cast("int").alias("size")).filter("size >= 0")
    numbered = sizes.select("wanted", "size", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("i"))
    start, length = _piece(F.col("size"), F.col("i"), pieces)
    shifted = numbered.select("wanted", "size", "i", start.cast("int").alias("start"), length.cast("int").alias("length"),
                              F.explode(reach).alias("shift")).withColumn("at", F.col("start") + F.col("shift"))
    inside = (F.col("at") >= 0) & (F.col("at") + F.col("length") <= F.char_length("wanted"))
    return shifted.filter(inside).select("wanted", "size", "i", F.substr("wanted", F.col("at") + 1, F.col("length")).alias("piece")).distinct()


def match_names(requests: DataFrame, persons: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every person whose name is within ``max_distance`` edits of a requested name.

    An edit inserts, deletes or replaces one character of the names as
    :func:`comparable_name` gives them. Stored names are cut into one piece more
    than edits are allowed, so at least one piece stays whole in any name near
    enough, at most ``max_distance`` places from its own. Names that share such
    a piece are compared in full, and no others. Only distinct names are
    compared, so a name that very many people bear costs no more than a rare one.

    Returns ``actor_name`` (as requested), ``person_id`` and ``distance``. Null
    names match nobody; repeated requests count once; each namesake gets a row.
    """
    wanted = distinct_non_null(requests, "actor_name").withColumn("wanted", comparable_name(F.col("actor_name")))
    people = persons.filter(F.col("name").isNotNull()).select(
        F.col("id").alias("person_id"), comparable_name(F.col("name")).alias("name"))
    pieces = max_distance + 1
    near = (
        _pieces(people.select("name").distinct(), pieces)
        .join(_probes(wanted.select("wanted").distinct(), pieces), ["size", "i", "piece"])
        .withColumn("distance", F.levenshtein("wanted", "name", max_distance))
        .filter(F.col("distance") >= 0).select("wanted", "name", "distance").distinct()
    )
    return near.join(wanted, "wanted").join(people, "name").select("actor_name", "person_id", "distance")
