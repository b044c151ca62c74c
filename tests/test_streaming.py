"""Streaming credits filing: a stop and restart reaches the batch result, late rows included.

The response bodies are invented for the test.
"""

import datetime as dt
import json
import tempfile

from castgraph import schemas
from castgraph.sources import responses as log
from castgraph.streaming import log_stream as ls

T0 = dt.datetime(2024, 1, 1)


def _row(rid, key, minutes, status=200, body=None):
    body = json.dumps({"id": key, "cast": [{"id": 1}], "crew": []}) if body is None else body
    return (rid, "credits", key, "2024-01", T0 + dt.timedelta(minutes=minutes), status, body)


def test_stream_filings_survive_restart_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    first = [_row(1, 10, 50), _row(2, 11, 60), _row(3, 12, 5, 429, '{"error": "rate_limited"}')]
    # a late row with an earlier request time, a repeated row, and an unreadable body
    second = [_row(4, 10, 10), _row(4, 10, 10), _row(5, 12, 70, 200, '{"id": 12, "cast": ['), _row(6, 12, 80)]
    source, out, checkpoint = f"{root}/source", f"{root}/out", f"{root}/checkpoint"
    for rows in (first, second):
        spark.createDataFrame(rows, schemas.RESPONSE_LOG).coalesce(1).write.mode("append").parquet(source)
        stream = ls.read_log_stream(spark, source, files_per_trigger=1)
        ls.start(ls.credit_filings(stream), out, checkpoint, ls.FILING_KEY).awaitTermination()
    got = {r.movie_id: r.response_id for r in ls.read_changes(spark, out, ls.FILING_KEY).collect()}
    batch = spark.createDataFrame(first + second, schemas.RESPONSE_LOG)
    want = {r.movie_id: r.response_id for r in log.credit_payloads(batch).collect()}
    assert got == want == {10: 4, 11: 2, 12: 6}


def test_hourly_counts_count_each_response_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    rows = [_row(1, 10, 5), _row(1, 10, 5), _row(2, 11, 50), _row(3, 12, 70, 429, "{}")]
    spark.createDataFrame(rows, schemas.RESPONSE_LOG).write.parquet(f"{root}/source")
    stream = ls.read_log_stream(spark, f"{root}/source")
    ls.start(ls.hourly_status_counts(stream), f"{root}/out", f"{root}/cp", ls.HOUR_KEY).awaitTermination()
    got = {(r.window_start.hour, r.status): r.responses for r in ls.read_changes(spark, f"{root}/out", ls.HOUR_KEY).collect()}
    assert got == {(0, 200): 2, (1, 429): 1}
