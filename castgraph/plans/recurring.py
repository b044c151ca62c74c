"""Jobs that run again and again on one store, each run taking up where the last one ended.

A store is a folder that keeps landed pages, filed credits, silver tables and
graph snapshots, with a ledger of finished runs beside them. A run adds its row
to the ledger last. So a run that stopped part way is not in the ledger, and
the next one does its work again: pages are replaced by equal ones, credits
already filed are skipped, and the graph is built anew from the snapshot that
the last finished run left.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.functions.columns import iso_date
from castgraph.operators import graph as g
from castgraph.operators import ingest
from castgraph.plans import inputs, loading
from castgraph.plans.landing import (DEFAULT_RUN_DATE, file_payloads, land_pages, parsed_landings, read_filed_payloads,
                                     read_landed_pages)
from castgraph.plans.silver import SILVER_TABLES, silver_tables
from castgraph.session import new_work_dir, written
from castgraph.sources import responses as log
from castgraph.sources.tables import read_current, read_or_empty, table_path, write_version

logger = logging.getLogger(__name__)

RUN_ENDS = (dt.datetime(2023, 9, 1), dt.datetime(2024, 5, 1))
TARGET_MONTH = "2023-08"

REFRESH_RUNS = "run int, snapshot string"
CRAWL_RUNS = ("ingest_month string, run_ok boolean, mark_before string, mark_written string, records_saved bigint, "
              "credits_filed bigint")


def _ledger(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return read_or_empty(spark, table_path(root, "runs"), schema)


def _finish(run: DataFrame, root: str) -> None:
    """Add a finished run, the one row of ``run``, to the ledger."""
    run.coalesce(1).write.mode("append").parquet(table_path(root, "runs"))


def _before(rows: DataFrame, column: str, end: dt.datetime | None) -> DataFrame:
    # from text: a datetime literal would pass through the local time zone
    return rows if end is None else rows.filter(F.col(column) < F.lit(end.isoformat(" ")).cast("timestamp_ntz"))


# -- the graph, refreshed with what has arrived ------------------------------

def newer_pages(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Discovery responses that came later than the landing that the store has of their page.

    Only these need to be parsed. A response that reached the log late, behind a
    newer landing of its page, is left out.
    """
    asked = responses.filter(F.col("kind") == "discover")
    try:
        stored = read_landed_pages(spark, root)
    except FileNotFoundError:  # nothing has been landed yet
        return asked
    stored = stored.groupBy("ingest_month", F.col("page").alias("request_key")).agg(
        F.max(F.struct("landed_at", "response_id")).alias("_stored"))
    newer = F.struct(F.col("requested_at").alias("landed_at"), "response_id") > F.col("_stored")
    return asked.join(stored, log.LOG_KEY, "left").filter(F.col("_stored").isNull() | newer).drop("_stored")


def unfiled_credits(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Credits responses of movies that have no payload in the store for their month."""
    filed = read_filed_payloads(spark, root).select("ingest_month", F.col("movie_id").alias("request_key"))
    return responses.filter(F.col("kind") == "credits").join(filed, log.LOG_KEY, "left_anti")


def refresh_once(spark: SparkSession, responses: DataFrame, person_docs: DataFrame, graph: dict[str, DataFrame],
                 root: str) -> tuple[int, dict[str, DataFrame], dict[str, DataFrame]]:
    """One refresh of the store at ``root`` from all rows that have arrived by now.

    Lands new pages and files missing credits, rebuilds the silver tables from
    the store, and loads them into the graph that the last finished run left, or
    into ``graph`` in the first run. Returns the run's number and the graph
    before and after it. A run without new rows changes nothing.
    """
    last = _ledger(spark, root, REFRESH_RUNS).orderBy(F.col("run").desc()).first()
    before = loading.read_snapshot(spark, f"{root}/graph", last["snapshot"]) if last else graph
    land_pages(parsed_landings(newer_pages(spark, responses, root)), root)
    file_payloads(spark, log.credit_payloads(unfiled_credits(spark, responses, root)), root)
    payloads = written(log.payload_lists(read_filed_payloads(spark, root)).drop("body"), "credit-lists")
    for name, rows in silver_tables(read_landed_pages(spark, root), payloads, person_docs).items():
        write_version(spark, rows, f"{root}/silver", name)
    silver = {name: read_current(spark, f"{root}/silver", name) for name in SILVER_TABLES}
    snapshot = loading.load_batch(spark, before, loading.batch_from_silver(silver), f"{root}/graph")
    run = last["run"] + 1 if last else 1
    _finish(spark.createDataFrame([(run, snapshot)], REFRESH_RUNS), root)
    return run, before, loading.read_snapshot(spark, f"{root}/graph", snapshot)


def incremental_refresh(spark: SparkSession, base: str, run_ends: tuple[dt.datetime, ...] = RUN_ENDS) -> DataFrame:
    """Refresh the stored graph once for each of ``run_ends`` and once more for everything, all on one store.

    A run sees the responses and person documents from before its end. Returns
    what each run did to each table: ``run``, ``table``, ``inserted``,
    ``updated``, ``unchanged`` and ``rows_after``.
    """
    root = new_work_dir(spark, "recurring-refresh")
    changes = []
    for end in (*run_ends, None):
        run, before, after = refresh_once(
            spark, _before(inputs.responses(spark, base), "requested_at", end),
            _before(inputs.person_docs(spark, base), "landed_at", end), loading.stored_graph(spark, base), root)
        changes += [g.table_changes(before[t], after[t], loading.GRAPH_KEYS[t], t).select(F.lit(run).alias("run"), "*")
                    for t in loading.GRAPH_TABLES]
    return reduce(DataFrame.unionByName, changes).select(
        "run", "table", "inserted", "updated", "unchanged",
        (F.col("inserted") + F.col("updated") + F.col("unchanged")).alias("rows_after"))


# -- the crawl, month by month -----------------------------------------------

def file_month_credits(spark: SparkSession, responses: DataFrame, movie_ids: DataFrame, root: str, month: str) -> DataFrame:
    """File the credits of the movies discovered in ``month`` and tell each movie's outcome.

    ``responses`` and ``movie_ids`` hold that month only. Payloads are appended
    to those in the store; movies filed in that month before are skipped, and
    other months don't count. The number newly filed is logged. Columns:
    ingest_month, movie_id, outcome, attempts, response_id (of the filed payload).
    """
    asked = unfiled_credits(spark, responses, root).join(
        movie_ids.withColumnRenamed("movie_id", "request_key"), log.LOG_KEY, "left_semi")
    count = file_payloads(spark, log.credit_payloads(asked), root)
    logger.info("filed %d new credits payloads for %s", count, month)
    filed = read_filed_payloads(spark, root).filter(F.col("ingest_month") == month)
    outcomes = ingest.credit_outcomes(movie_ids, filed, responses)
    return outcomes.join(filed.select("ingest_month", "movie_id", "response_id"), ["ingest_month", "movie_id"], "left")


def extract_credits_for_month(spark: SparkSession, base: str, target_month: str | None = TARGET_MONTH,
                              run_date: dt.date = DEFAULT_RUN_DATE, root: str | None = None) -> DataFrame:
    """File the credits of the movies discovered in one month, leaving all other months alone.

    ``target_month`` is 'yyyy-MM', and the month of ``run_date`` if None.
    ``root`` is the store to add to, and a new one if None. Returns ``movie_id``,
    ``outcome`` and ``response_id`` (null unless filed); a month without
    discovered movies gives no rows.
    """
    month = target_month or run_date.strftime("%Y-%m")
    responses = inputs.responses(spark, base).filter(F.col("ingest_month") == month)
    ids = written(ingest.distinct_movie_ids(log.discover_results(log.discover_landings(responses))), "month-movies")
    done = file_month_credits(spark, responses, ids, root or new_work_dir(spark, "month-credits"), month)
    return done.select("movie_id", "outcome", "response_id")


def crawl_month(spark: SparkSession, responses: DataFrame, root: str, month: str) -> None:
    """One run of the crawler over the responses of ``month``, on the store at ``root``.

    Reads the mark that earlier runs wrote, lands the month's pages, files the
    credits of its movies, and only then writes the run with its new mark: the
    date of the month's latest discovery response. When a page failed, the pages
    and credits stay and the mark is as before.
    """
    runs = _ledger(spark, root, CRAWL_RUNS)
    mark = ingest.current_mark(runs.select(F.col("mark_written").alias("last_updated")))
    landings = parsed_landings(responses)
    land_pages(landings, root)
    found = log.discover_results(landings).filter(F.col("movie_id").isNotNull())
    credits = file_month_credits(spark, responses, ingest.distinct_movie_ids(found), root, month)
    pages = ingest.page_outcomes(responses, landings).agg((F.count_if(F.col("outcome") == "failed") == 0).alias("run_ok"))
    latest = responses.filter(F.col("kind") == "discover").agg(F.to_date(F.max("requested_at")).cast("string").alias("latest"))
    since = iso_date(F.col("release_date")) >= F.to_date("mark")
    saved = found.crossJoin(F.broadcast(mark)).agg(F.count_if(since).alias("records_saved"))
    filed = credits.agg(F.count_if(F.col("outcome") == "filed").alias("credits_filed"))
    # each side is one row
    run = mark.crossJoin(pages).crossJoin(latest).crossJoin(saved).crossJoin(filed)
    _finish(run.select(
        F.lit(month).alias("ingest_month"), "run_ok", F.col("mark").alias("mark_before"),
        F.when(F.col("run_ok"), F.col("latest")).alias("mark_written"), "records_saved", "credits_filed"), root)


def monthly_crawl(spark: SparkSession, base: str) -> DataFrame:
    """Run the crawler month after month on one store and return its ledger of runs.

    The log is dealt by month once, so that each run reads its own month only.
    """
    root = new_work_dir(spark, "crawl")
    by_month = f"{root}/log"
    # rebalance: a busy month is split over several tasks
    inputs.responses(spark, base).hint("rebalance", "ingest_month").write.partitionBy("ingest_month").parquet(by_month)
    responses = spark.read.option("basePath", by_month).schema(inputs.responses(spark, base).schema).parquet(by_month)
    months = responses.filter(F.col("kind") == "discover").select("ingest_month").distinct().orderBy("ingest_month").collect()
    for (month,) in months:  # one row per month of crawling
        crawl_month(spark, responses.filter(F.col("ingest_month") == month), root, month)
    return _ledger(spark, root, CRAWL_RUNS)
