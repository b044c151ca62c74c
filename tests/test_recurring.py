"""Jobs that run again and again on one store, on a response log made up for these tests and on the input tables."""

import datetime as dt
import json
import logging

import pytest
from pyspark.sql import functions as F
from castgraph.plans import landing, recurring

LOG = "kind string, ingest_month string, request_key bigint, requested_at string, status int, body string"


def page(*movies):
    return json.dumps({"results": [{"id": i, "title": f"Film {i}", "release_date": date} for i, date in movies]})


def cast(movie, *people):
    return json.dumps({"id": movie, "cast": [{"id": p, "character": f"Role {p}"} for p in people], "crew": []})


RESPONSES = [
    ("discover", "2024-01", 1, "2024-01-05", 200, page((1, "2024-01-01"), (2, "1999-05-05"), (None, "2024-01-01"))),
    ("credits", "2024-01", 1, "2024-01-06", 200, cast(1, 10, 11)), ("credits", "2024-01", 2, "2024-01-07", 429, None),
    ("credits", "2024-01", 3, "2024-01-07", 200, cast(3, 12)),  # never discovered
    # a page fails: the mark stays, its pages and credits are kept
    ("discover", "2024-02", 1, "2024-02-10", 200, page((2, "2024-01-31"), (4, "2024-01-05"), (5, "2024-01-04"), (6, "2024"))),
    ("discover", "2024-02", 2, "2024-02-11", 500, None), ("credits", "2024-02", 2, "2024-02-12", 200, cast(2, 10, 12)),
    ("discover", "2024-03", 1, "2024-03-09", 429, None), ("discover", "2024-03", 1, "2024-03-10", 200, page((1, "2024-01-05"), (7, "2023-12-31"))),
    ("credits", "2024-03", 1, "2024-03-11", 200, cast(1, 13)), ("credits", "2024-04", 9, "2024-04-01", 200, cast(9, 1)),
]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("made-up"))
    rows = spark.createDataFrame(RESPONSES, LOG).coalesce(1).withColumns({
        "response_id": F.monotonically_increasing_id(), "requested_at": F.col("requested_at").cast("timestamp_ntz")})
    rows.unionByName(rows.limit(3)).write.parquet(f"{base}/api_responses.parquet")  # the log repeats some rows
    return base


def test_each_month_starts_from_the_mark_that_earlier_ones_left(spark, made_up):
    got = sorted(map(tuple, recurring.monthly_crawl(spark, made_up).collect()))
    assert got == [
        ("2024-01", True, "2000-01-01", "2024-01-05", 1, 1),
        ("2024-02", False, "2024-01-05", None, 2, 1),
        ("2024-03", True, "2024-01-05", "2024-03-10", 1, 1),
    ]


def test_months_in_any_order_file_each_payload_once(spark, made_up, tmp_path, caplog):
    caplog.set_level(logging.INFO)
    extract = lambda month: {r.movie_id: (r.outcome, r.response_id is not None) for r in recurring.extract_credits_for_month(
        spark, made_up, month, dt.date(2024, 2, 29), str(tmp_path)).collect()}
    assert extract("2024-03") == {1: ("filed", True), 7: ("missing", False)}
    assert extract("2024-01") == {1: ("filed", True), 2: ("retry", False)}
    assert extract(None) == {2: ("filed", True), 4: ("missing", False), 5: ("missing", False), 6: ("missing", False)}
    assert extract("2024-01") == {1: ("filed", True), 2: ("retry", False)} and extract("2024-04") == {}
    filed = landing.read_filed_payloads(spark, str(tmp_path)).select("ingest_month", "movie_id").collect()
    assert sorted(map(tuple, filed)) == [("2024-01", 1), ("2024-02", 2), ("2024-03", 1)]
    assert [m.args[0] for m in caplog.records if "new credits" in m.message] == [1, 1, 1, 0, 0]


def test_a_page_that_reaches_the_log_late_does_not_replace_a_newer_one(spark, tmp_path):
    rows = [("discover", "2024-01", 1, "2024-01-05", 200, page((1, None))), ("discover", "2024-01", 1, "2024-01-04", 200, page((2, None))),
            ("discover", "2024-01", 1, "2024-01-06", 200, page((3, None)))]
    log_rows = spark.createDataFrame(rows, LOG).coalesce(1).withColumns({
        "response_id": F.monotonically_increasing_id(), "requested_at": F.col("requested_at").cast("timestamp_ntz")})
    land = lambda some: landing.land_pages(recurring.log.discover_landings(some), str(tmp_path))
    land(log_rows.filter("response_id = 0"))
    newer = recurring.newer_pages(spark, log_rows, str(tmp_path))
    assert [r.response_id for r in newer.collect()] == [2]
