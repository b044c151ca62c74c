"""Small building blocks used by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first in ``order``.

    Written as ``row_number() == 1`` so that Spark inserts a partial
    window-group limit before the shuffle: each map task forwards at most one
    row per key, which keeps a hot key from flooding one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order within a key so the cut is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def distinct_non_null(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """The distinct non-null values of one column."""
    return df.select(F.col(column).alias(alias or column)).filter(F.col(alias or column).isNotNull()).distinct()


# A join key with more rows than this on the heavy side is spread over several tasks.
HOT_KEY_ROWS = 1_000_000


def salted_join(light: DataFrame, heavy: DataFrame, key: str, spread: str,
                hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Inner equi-join on ``key`` that splits hot keys of ``heavy`` over several tasks.

    Keys with more than ``hot_rows`` rows in ``heavy`` get ceil(rows / hot_rows)
    salts: their heavy rows are spread by a hash of ``spread`` and their light
    rows are copied once per salt. Other keys join unchanged. The hot-key
    table has at most len(heavy) / hot_rows rows, so broadcasting it is safe.
    Finding the hot keys is one aggregation of ``heavy``; when there are none
    the join is planned without salts.
    """
    hot = (heavy.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > hot_rows)
           .select(key, F.ceil(F.col("_n") / hot_rows).cast("int").alias("_salts")))
    if hot.isEmpty():  # no hot key: a plain join, without salt columns
        return light.join(heavy, key)
    hot = F.broadcast(hot)
    heavy_salted = heavy.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(spread), F.col("_salts"))).cast("int")
    ).drop("_salts")
    light_salted = light.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return light_salted.join(heavy_salted, [key, "_salt"]).drop("_salt")
