"""Silver tables built from JSON documents, on documents made up for these tests and on the input tables."""

import json

from castgraph.operators import normalize as norm
from castgraph.plans import documents
from castgraph.sources import documents as source
from castgraph.sources.tables import read_current

MOVIES = [
    {"ingest_month": "2024-01", "id": 1, "title": "Old\nname", "credits": {
        "cast": [{"id": 7, "character": None}, {"id": "8", "character": "Ann"}, {"id": None}], "crew": [{"id": 7, "job": "Writer"}, {"id": 7, "job": "Grip"}]}},
    {"ingest_month": "2024-02", "id": 1, "title": "New name", "vote_count": "many", "credits": {
        "cast": [{"id": 7, "character": "Bo"}, {"id": 9, "character": ""}], "crew": [{"id": 7, "job": "Screenplay"}, {"id": 7, "job": "Director"}]}},
    {"ingest_month": "2024-02", "id": 2, "credits": None}, {"ingest_month": "2024-02", "id": 3, "title": "", "credits": {"cast": [], "crew": None}},
]
PERSONS = [{"doc_id": 1, "landed_at": "2024-01-01 00:00:00.000002", "id": 7, "name": "Newer"}, {"doc_id": 2, "landed_at": "2024-01-01 00:00:00.000001", "id": 7, "name": "Older"}]


def test_documents_pool_their_credits_and_keep_movies_without_any(spark, tmp_path):
    for name, rows in (("movies", MOVIES), ("persons", PERSONS)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.json").write_text("\n".join([*map(json.dumps, rows), '{"id": 5, "title": "cut o']))
    documents.write_silver_from_documents(spark, f"{tmp_path}/movies", f"{tmp_path}/persons", f"{tmp_path}/silver")
    table = lambda name, *columns: sorted(map(tuple, read_current(spark, f"{tmp_path}/silver", name).select(*columns).collect()))
    edge = "person_id", "movie_id", "role_details", "rel_type", "weight"
    assert table("nodes_movies", "id", "title", "vote_count") == [(1, "New name", None), (2, "Unknown Title", None), (3, "", None)]
    assert table("nodes_persons", "id", "name", "primary_role") == [(7, "Newer", "Acting")]
    assert table("edges_acted_in", *edge) == [(7, 1, "Unnamed", "ACTED_IN", 1.0), (8, 1, "Ann", "ACTED_IN", 1.0), (9, 1, "", "ACTED_IN", 1.0)]
    assert table("edges_vip_crew", *edge) == [(7, 1, "Director", "DIRECTED", 2.0), (7, 1, "Writer", "WROTE", 2.0)]


def test_files_with_an_array_or_one_object_over_several_lines(spark, tmp_path):
    (tmp_path / "array.json").write_text(json.dumps(MOVIES, indent=1))
    (tmp_path / "single.json").write_text(json.dumps(MOVIES[0], indent=1))
    assert source.read_documents(spark, str(tmp_path), source.MOVIE_DOCUMENT).count() == len(MOVIES) + 1
