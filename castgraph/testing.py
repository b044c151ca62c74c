"""Comparing query results: Spark DataFrames against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import math
from pathlib import Path

import numpy as np
import pandas as pd

TABLES = ("api_responses", "person_docs", "graph_movies", "graph_persons", "graph_acted_in",
          "lookup_targets", "mark_state")


def duckdb_frame(sql: str, base: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every input table of ``base`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = Path(base) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    """A comparable form: numbers as rounded floats, times as ISO text, lists as tuples."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def compare(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> list[str]:
    """Differences between a Spark result and an expected frame, as readable lines (empty when equal)."""
    columns = columns or list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    if got == want:
        return []
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return [f"rows: got {len(got)} want {len(want)}", f"unexpected: {extra}", f"missing: {missing}"]
