"""Rules of the ingestion, normalisation and load operators on small made-up logs.

Every response body, name and id here is invented for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from castgraph import schemas
from castgraph.operators import normalize as norm
from castgraph.sources import responses as log

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _log(spark, rows):
    """rows: (response_id, kind, request_key, month, minutes after T0, status, body or dict)."""
    data = [(rid, kind, key, month, T0 + dt.timedelta(minutes=m), status,
             json.dumps(body) if isinstance(body, dict) else body)
            for rid, kind, key, month, m, status, body in rows]
    return spark.createDataFrame(data, schemas.RESPONSE_LOG)


def _credits(movie, cast=None, crew=None, **extra):
    body = {"id": movie, **extra}
    if cast is not None:
        body["cast"] = cast
    if crew is not None:
        body["crew"] = crew
    return body


def test_movie_nodes_defaults_and_lenient_numbers(spark):
    page = {"page": 1, "results": [
        {"id": 1, "title": None, "release_date": None, "popularity": 1.5, "vote_count": "many"},
        {"id": 2, "title": "", "release_date": "", "vote_count": "12"},
        {"id": "3", "title": " Padded ", "release_date": "2021-02-30", "vote_count": 7},
    ]}
    resp = _log(spark, [(1, "discover", 1, "2024-01", 0, 200, page)])
    nodes = {r.id: r for r in norm.movie_nodes(log.discover_results(log.discover_landings(resp))).collect()}
    assert (nodes[1].title, nodes[1].release_date, nodes[1].vote_count) == ("Unknown Title", "1900-01-01", None)
    assert (nodes[2].title, nodes[2].release_date, nodes[2].vote_count) == ("", "", 12)
    assert (nodes[3].title, nodes[3].release_date, nodes[3].vote_count) == (" Padded ", "2021-02-30", 7)


def test_earliest_payload_is_filed_and_entries_unnest(spark):
    cast = [{"id": 5, "character": None, "order": 0}, {"id": "6", "character": "", "order": 1},
            {"id": 5, "character": "Twin", "order": 2}, {"id": None, "character": "x", "order": 3}]
    crew = [{"id": 7, "job": "Director"}, {"id": 7, "job": "Writer"}, {"id": 7, "job": "Screenplay"},
            {"id": 8, "job": "director"}, {"id": 8, "job": "Producer"}, {"id": 9, "job": None},
            {"id": 9, "job": "Original Music Composer"}]
    resp = _log(spark, [
        (1, "credits", 100, "2024-01", 10, 200, _credits(100, cast, crew)),
        (2, "credits", 100, "2024-01", 20, 200, _credits(100, [{"id": 99}], [])),
        (3, "credits", 100, "2024-01", 5, 429, {"error": "rate_limited"}),
        (4, "credits", 101, "2024-01", 5, 200, _credits(101)),
    ])
    payloads = log.credit_payloads(resp)
    filed = {r.movie_id: r for r in payloads.collect()}
    assert filed[100].response_id == 1 and (filed[100].cast_entries, filed[100].crew_entries) == (4, 7)
    assert (filed[101].cast_entries, filed[101].crew_entries) == (0, 0)
    edges = {(r.person_id, r.movie_id): r.role_details
             for r in norm.acted_in_edges(norm.cast_credits(payloads)).collect()}
    assert edges == {(5, 100): "Unnamed", (6, 100): ""}
    crew_edges = {(r.person_id, r.rel_type): r.role_details
                  for r in norm.crew_edges(norm.crew_credits(payloads)).collect()}
    assert crew_edges == {(7, "DIRECTED"): "Director", (7, "WROTE"): "Writer", (9, "COMPOSED_MUSIC"):
                          "Original Music Composer"}
    roles = norm.distinct_roles(norm.cast_credits(payloads)).filter("actor_id = 5").count()
    assert roles == 2


def test_two_months_pool_credits_into_one_movie(spark):
    resp = _log(spark, [
        (1, "credits", 100, "2024-01", 0, 200, _credits(100, [{"id": 1, "character": "A"}])),
        (2, "credits", 100, "2024-02", 0, 200, _credits(100, [{"id": 2, "character": "B"}, {"id": 1, "character": "C"}])),
    ])
    edges = {(r.person_id, r.role_details) for r in norm.acted_in_edges(
        norm.cast_credits(log.credit_payloads(resp))).collect()}
    assert edges == {(1, "A"), (2, "B")}


@pytest.mark.parametrize("body,reason", [
    (None, "unparseable"), ('{"id": 1, "cast": [', "unparseable"), ("[1, 2]", "unparseable"),
    ('{"cast": []}', "wrong_shape"), ('{"id": 1}', None),
])
def test_quarantine_reasons(spark, body, reason):
    resp = _log(spark, [(1, "credits", 1, "2024-01", 0, 200, body)])
    got = [r.reason for r in log.quarantine_reasons(resp).collect()]
    assert got == ([] if reason is None else [reason])


def test_read_documents_objects_arrays_and_truncated_files(spark, tmp_path):
    from castgraph.sources.documents import PERSON_DOCUMENT, read_documents

    (tmp_path / "a.json").write_text('{"id": 1, "name": "A"}')
    (tmp_path / "b.json").write_text('[{"id": 2, "name": "B"},\n {"id": "3", "name": null}]')
    (tmp_path / "c.json").write_text('{"id": 4, "name": ')
    docs = read_documents(spark, str(tmp_path), PERSON_DOCUMENT).collect()
    good = sorted(r.id for r in docs if r._corrupt_record is None)
    assert good == ["1", "2", "3"] and sum(r._corrupt_record is not None for r in docs) == 1


def test_landing_pages_twice_replaces_only_the_relanded_page(spark, tmp_path):
    from castgraph.plans.landing import land_pages, read_landed_pages, read_month_pages

    first = _log(spark, [(1, "discover", 1, "2024-01", 0, 200, {"results": [{"id": 1}]}),
                         (2, "discover", 2, "2024-01", 0, 200, {"results": [{"id": 2}]})])
    again = _log(spark, [(3, "discover", 2, "2024-01", 9, 200, {"results": [{"id": 3}, {"id": 4}]})])
    root = str(tmp_path)
    land_pages(log.discover_landings(first), root)
    land_pages(log.discover_landings(again), root)
    got = sorted((r.page, r.movie_id) for r in read_landed_pages(spark, root).collect())
    assert got == [(1, 1), (2, 3), (2, 4)]
    assert read_month_pages(spark, root, "2024-01").count() == 3


def test_movie_documents_keep_nested_credits_and_lenient_ids(spark, tmp_path):
    from castgraph.functions.columns import json_integer
    from castgraph.sources.documents import MOVIE_DOCUMENT, read_documents

    (tmp_path / "m.json").write_text(json.dumps([
        {"id": 7, "title": "T", "vote_count": "many",
         "credits": {"cast": [{"id": "5", "character": None}], "crew": [{"id": 6, "job": "Director"}]}},
        {"id": 8, "credits": {"cast": []}},
    ]))
    docs = read_documents(spark, str(tmp_path), MOVIE_DOCUMENT)
    rows = {r.id: r for r in docs.select(json_integer(F.col("id")).alias("id"), "credits").collect()}
    assert rows[7].credits.cast[0].id == "5" and rows[7].credits.crew[0].job == "Director"
    assert rows[8].credits.cast == [] and rows[8].credits.crew is None
