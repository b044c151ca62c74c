"""The stores of landed pages and filed payloads, on a few responses made up for these tests."""

import pytest
from pyspark.errors import AnalysisException

from castgraph.operators import normalize
from castgraph.plans import landing
from castgraph.sources import responses as log
from castgraph.sources.tables import publish, read_or_empty

SCHEMA = ("response_id bigint, kind string, request_key bigint, ingest_month string, requested_at timestamp_ntz, "
          "status int, body string")


def responses(spark, *rows):
    filled = [(i, kind, key, "2024-01", None, status, body) for i, kind, key, status, body in rows]
    return spark.createDataFrame(filled, SCHEMA).selectExpr(
        "response_id", "kind", "request_key", "ingest_month",
        "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, cast(response_id as int)) requested_at", "status", "body")


def test_a_page_landed_again_without_results_is_empty(spark, tmp_path):
    def land(*rows):
        landing.land_pages(log.discover_landings(responses(spark, *rows)), str(tmp_path))

    land((1, "discover", 1, 200, '{"results": [{"id": 5}]}'), (2, "discover", 2, 200, '{"results": [{"id": 6}]}'))
    land((3, "discover", 1, 200, '{"results": []}'))
    pages = landing.read_landed_pages(spark, str(tmp_path))
    assert [(r.page, r.movie_id) for r in pages.collect()] == [(2, 6)]
    assert dict(pages.dtypes)["page"] == "bigint"


def test_files_follow_the_amount_of_data_and_not_the_number_of_pages(spark, tmp_path):
    def land(*rows):
        landing.land_pages(landing.parsed_landings(responses(spark, *rows)), str(tmp_path))

    land(*((i, "discover", i, 200, f'{{"results": [{{"id": {i}}}, {{"id": {i}}}]}}') for i in range(200)))
    assert len(list(tmp_path.glob("discover_pages/run=*/ingest_month=2024-01/**/*.parquet"))) < 50
    land((200, "discover", 7, 200, '{"results": [{"id": 1000}]}'))
    pages = landing.read_landed_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page, r.position, r.movie_id) for r in pages) == sorted(
        [(i, k, i) for i in range(200) if i != 7 for k in (0, 1)] + [(7, 0, 1000)])


def test_a_log_of_rate_limits_gives_empty_stores(spark, tmp_path):
    limited = responses(spark, (1, "discover", 1, 429, None), (2, "credits", 9, 429, None))
    landing.land_pages(log.discover_landings(limited), str(tmp_path))
    assert landing.read_landed_pages(spark, str(tmp_path)).count() == 0
    assert landing.file_payloads(spark, log.credit_payloads(limited), str(tmp_path)) == 0
    assert landing.read_filed_payloads(spark, str(tmp_path)).count() == 0


def test_a_missing_run_is_an_error_and_not_an_empty_store(spark, tmp_path):
    landing.land_pages(log.discover_landings(responses(spark, (1, "discover", 1, 200, '{"results": [{"id": 5}]}'))), str(tmp_path))
    publish(spark, f"{tmp_path}/discover_pages", "lost-run")
    with pytest.raises(AnalysisException, match="lost-run"):
        landing.read_landed_pages(spark, str(tmp_path)).count()


def test_only_a_missing_path_counts_as_empty(spark):
    with pytest.raises(Exception, match="noscheme"):
        read_or_empty(spark, "noscheme://x/y", "a int").count()


def test_an_odd_entry_leaves_the_others_of_its_list_readable(spark):
    rows = responses(spark, (1, "discover", 1, 200, '{"results": [{"id": 5, "title": "A"}, 7, "x", null, [1], {"id": "6"}]}'),
                     (2, "credits", 5, 200, '{"id": 5, "cast": [{"id": 1, "character": "B"}, 5], "crew": ["x", {"id": 2, "job": "Writer"}]}'))
    results, payloads = log.discover_results(log.discover_landings(rows)), log.credit_payloads(rows)
    assert sorted((r.position, r.movie_id, r.title) for r in results.collect()) == [
        (0, 5, "A"), (1, None, None), (2, None, None), (3, None, None), (4, None, None), (5, 6, None)]
    assert sorted((r.position, r.person_id, r.character) for r in normalize.cast_credits(payloads).collect()) == [(0, 1, "B"), (1, None, None)]
    assert sorted((r.position, r.person_id, r.job) for r in normalize.crew_credits(payloads).collect()) == [(0, None, None), (1, 2, "Writer")]
    paired = {r.movie_id: r.credits for r in normalize.attach_credits(results, payloads).collect()}
    assert [e.id for e in paired[5].cast] == [1, None] and [e.id for e in paired[5].crew] == [None, 2] and paired[6] is None
