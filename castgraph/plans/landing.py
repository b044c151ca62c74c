"""Crawler jobs over the response log: landing pages and credits, marks, run status.

Landed discovery pages are filed by ingest_month and ranges of pages, one folder
per landing run; readers take each page from its latest run, so a later landing
of a page replaces the earlier one without deleting it.
Credits payloads are appended by ingest_month and never replaced: a run
first anti-joins what is already filed, so a rerun files nothing twice and a
stopped run resumes where it left off. The high-water mark is appended only
after the run's data has been written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.functions.columns import iso_date
from castgraph.operators import ingest, normalize
from castgraph.plans import inputs
from castgraph.session import new_work_dir, written
from castgraph.sources import responses as log
from castgraph.sources.tables import (new_version_id, publish, published_versions, read_current, read_table,
                                      read_or_empty, table_path, write_table, write_version)

DEFAULT_RUN_DATE = dt.date(2025, 1, 1)
DEFAULT_RUN_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_SINCE = dt.date(2015, 1, 1)

PAGE_COLUMNS = ["ingest_month", "page", "position", "movie_id", "title", "release_date",
                "popularity", "vote_average", "vote_count"]
PAGE_SCHEMA = ("position int, movie_id bigint, title string, release_date string, popularity double, vote_average double, "
               "vote_count bigint, landed_at timestamp_ntz, response_id bigint, run string, ingest_month string, page bigint")
LANDED_SCHEMA = "ingest_month string, page bigint, run string"
PAYLOAD_SCHEMA = ("movie_id bigint, response_id bigint, requested_at timestamp_ntz, cast_entries int, crew_entries int, "
                  "body string, ingest_month string")
PAYLOAD_COLUMNS = ["ingest_month", "movie_id", "response_id", "requested_at", "cast_entries", "crew_entries"]


# -- stores ---------------------------------------------------------------

def land_pages(landings: DataFrame, root: str) -> str:
    """File the results of ``landings`` under ``root`` as one landing run; returns the run's name.

    A run is written into its own folder, partitioned by ranges of ingest_month
    and page, and published once complete: every month has a folder, and every
    file in it holds a range of whole pages. So the number of files follows the
    amount of data and not the number of pages. Readers see, for each (ingest_month, page),
    the rows of the latest run that landed it: a rerun replaces only the pages
    it lands again, and nothing earlier is deleted. The list of landed pages is
    written beside the results, as a page landed without any leaves no rows.
    ``landings`` is read three times, so it should be a written table.
    """
    spark = landings.sparkSession
    pages_root = f"{root.rstrip('/')}/discover_pages"
    run = new_version_id()
    # dealt out while a page is still one row, so that no page is split
    rows = log.discover_results(landings.repartitionByRange("ingest_month", "page"))
    rows.write.mode("errorifexists").partitionBy("ingest_month").parquet(f"{pages_root}/run={run}")
    landings.select("ingest_month", "page").distinct().write.parquet(f"{pages_root}/_landed/run={run}")
    publish(spark, pages_root, run)
    return run


def parsed_landings(responses: DataFrame) -> DataFrame:
    """The landing kept for each page, written once, as several steps read it."""
    return written(log.discover_landings(responses).drop("body"), "landings")


def read_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed results under ``root``: per (ingest_month, page), the rows of its latest run.

    Raises if the folder of a published run is missing.
    """
    pages_root = f"{root.rstrip('/')}/discover_pages"
    versions = published_versions(spark, pages_root)
    if versions is None:
        raise FileNotFoundError(f"no landed pages under {root}")
    runs = [r.version for r in versions.distinct().collect()]  # one row per landing run

    def read(folder: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).option("basePath", folder).parquet(*(f"{folder}/run={r}" for r in runs))

    rows, landed = read(pages_root, PAGE_SCHEMA), read(f"{pages_root}/_landed", LANDED_SCHEMA)
    latest = landed.groupBy("ingest_month", "page").agg(F.max("run").alias("run"))
    return rows.join(latest, ["ingest_month", "page", "run"], "left_semi").drop("run")


def read_month_pages(spark: SparkSession, root: str, month: str) -> DataFrame:
    """One ingest_month of the landed pages under ``root``; only that month's folders are scanned."""
    return read_landed_pages(spark, root).filter(F.col("ingest_month") == month)


def file_payloads(spark: SparkSession, payloads: DataFrame, root: str) -> int:
    """Append payloads whose (ingest_month, movie_id) is not filed yet; return how many.

    The raw payload text is kept. Filings are never replaced, so a rerun, or
    a run resumed after a stop, files only what is still missing.
    """
    new = payloads.select(*PAYLOAD_COLUMNS, "body")
    new = new.join(read_filed_payloads(spark, root).select("ingest_month", "movie_id"), ["ingest_month", "movie_id"], "left_anti")
    staged = new.withColumn("_filed_at", F.current_timestamp().cast("timestamp_ntz"))
    # stage first: the count and the append then read the same rows
    stage_root = f"{root}/_staging/{new_version_id()}"
    write_table(staged, stage_root, "batch")
    staged = read_table(spark, stage_root, "batch")
    count = staged.count()
    if count:
        # rebalance: adaptive execution sizes the write tasks, so a busy month is
        # split over several tasks and a quiet one does not scatter into small files
        staged.drop("_filed_at").hint("rebalance", "ingest_month").write.mode("append") \
            .partitionBy("ingest_month").parquet(table_path(root, "credit_payloads"))
    _record_progress(spark, root, count)
    return count


def _record_progress(spark: SparkSession, root: str, filed: int) -> None:
    """Append a progress row; written only after the data it describes has committed."""
    spark.range(1).select(
        F.current_timestamp().cast("timestamp_ntz").alias("at"), F.lit(filed).cast("long").alias("filed")
    ).write.mode("append").parquet(table_path(root, "_progress"))


def read_filed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """All filed payloads; no rows when nothing was filed yet."""
    return read_or_empty(spark, table_path(root, "credit_payloads"), PAYLOAD_SCHEMA)


# -- queries ----------------------------------------------------------------

def land_discover_pages(spark: SparkSession, base: str) -> DataFrame:
    """Land every kept discovery page and return the filed results."""
    root = new_work_dir(spark, "landing")
    land_pages(parsed_landings(inputs.responses(spark, base)), root)
    return read_landed_pages(spark, root).select(*PAGE_COLUMNS)


def land_credit_payloads(spark: SparkSession, base: str) -> DataFrame:
    """File the earliest readable credits payload per movie and month and return the filings."""
    root = new_work_dir(spark, "credits")
    file_payloads(spark, log.credit_payloads(inputs.responses(spark, base)), root)
    return read_filed_payloads(spark, root).select(*PAYLOAD_COLUMNS)


def quarantine_bad_responses(spark: SparkSession, base: str) -> DataFrame:
    """Write unreadable status-200 responses, with their raw body, to a quarantine table."""
    root = new_work_dir(spark, "quarantine")
    bad = log.quarantine_reasons(inputs.responses(spark, base))
    write_table(bad, root, "quarantine")
    return read_table(spark, root, "quarantine").select(
        "response_id", "kind", "request_key", "ingest_month", "reason"
    )


def triage_responses(spark: SparkSession, base: str) -> DataFrame:
    return ingest.triage_responses(inputs.responses(spark, base))


def retry_queue(spark: SparkSession, base: str) -> DataFrame:
    return ingest.retry_queue(inputs.responses(spark, base))


def current_mark(spark: SparkSession, base: str) -> DataFrame:
    return ingest.current_mark(inputs.mark_state(spark, base))


def advance_mark(spark: SparkSession, base: str, run_date: dt.date = DEFAULT_RUN_DATE,
                 run_time: dt.datetime = DEFAULT_RUN_TIME, succeeded: bool = True) -> DataFrame:
    """The state table after a run; a successful run appends its run date as the mark."""
    return ingest.advance_mark(inputs.mark_state(spark, base), run_date, run_time, succeeded)


def _landed_results(spark: SparkSession, base: str) -> DataFrame:
    return log.discover_results(log.discover_landings(inputs.responses(spark, base)))


def movies_since_mark(spark: SparkSession, base: str, mark: dt.date = DEFAULT_SINCE) -> DataFrame:
    return ingest.movies_since_mark(_landed_results(spark, base), mark)


def distinct_movie_ids(spark: SparkSession, base: str) -> DataFrame:
    return ingest.distinct_movie_ids(_landed_results(spark, base))


def pending_credits(spark: SparkSession, base: str) -> DataFrame:
    resp = inputs.responses(spark, base)
    ids = ingest.distinct_movie_ids(log.discover_results(log.discover_landings(resp)))
    return ingest.pending_credits(ids, log.credit_payloads(resp))


def ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    resp = inputs.responses(spark, base)
    results = log.discover_results(log.discover_landings(resp))
    return ingest.ingest_counts(results, ingest.distinct_movie_ids(results), log.credit_payloads(resp))


def month_run_status(spark: SparkSession, base: str) -> DataFrame:
    resp = inputs.responses(spark, base)
    return ingest.month_run_status(resp, log.discover_landings(resp))


def attach_credits(spark: SparkSession, base: str) -> DataFrame:
    """Each discovered movie of a month with the credits filed for it that month, nested."""
    resp = inputs.responses(spark, base)
    return normalize.attach_credits(log.discover_results(log.discover_landings(resp)), log.credit_payloads(resp))


def extract_credits(spark: SparkSession, base: str) -> DataFrame:
    """The credits job: file what is missing, then report each discovered movie's outcome."""
    root = new_work_dir(spark, "credits")
    resp = inputs.responses(spark, base)
    file_payloads(spark, log.credit_payloads(resp), root)
    filed = read_filed_payloads(spark, root)
    ids = ingest.distinct_movie_ids(log.discover_results(log.discover_landings(resp)))
    return ingest.credit_outcomes(ids, filed, resp)


def run_discovery(spark: SparkSession, resp: DataFrame, state: DataFrame, root: str,
                  run_date: dt.date, run_time: dt.datetime) -> tuple[DataFrame, DataFrame, bool]:
    """The discovery job: land pages, keep movies since the mark, advance the mark on success.

    Returns (kept results, state after the run, succeeded). The run fails when
    a page without a landing last answered with a status other than 200 or
    429; the mark then stays as it was.
    """
    mark = ingest.current_mark(state)
    landings = parsed_landings(resp)
    land_pages(landings, root)
    landed = read_landed_pages(spark, root)
    failed = ingest.page_outcomes(resp, landings).filter(F.col("outcome") == "failed").limit(1).count()
    succeeded = failed == 0
    new_state = ingest.advance_mark(state, run_date, run_time, succeeded)
    write_version(spark, new_state, root, "mark_state")
    dated = landed.filter(F.col("movie_id").isNotNull()).withColumn(
        "release_date", iso_date(F.col("release_date"))
    )
    kept = dated.crossJoin(F.broadcast(mark.select(F.to_date("mark").alias("_mark")))) \
        .filter(F.col("release_date") >= F.col("_mark"))
    return kept.select("ingest_month", "page", "position", "movie_id", "release_date"), \
        read_current(spark, root, "mark_state"), succeeded


def extract_recent_movies(spark: SparkSession, base: str, run_date: dt.date = DEFAULT_RUN_DATE,
                          run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    root = new_work_dir(spark, "discovery")
    kept, _, _ = run_discovery(spark, inputs.responses(spark, base), inputs.mark_state(spark, base),
                               root, run_date, run_time)
    return kept
