"""Incrementally update stored listings from late, duplicate and out-of-order data.

Pagination and deduplication need a complete run, and late data is always accepted, so no watermark
could bound their state. Instead, each batch's new rows are appended to a journal and the affected
runs are rebuilt from it. A batch of duplicates is a no-op, which makes replays idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from jobtide import schemas
from jobtide.operators.cleaning import (
    DEFAULT_LABELLING,
    Labelling,
    dedup_listings,
    dedup_titled_adverts,
    standardize,
)
from jobtide.plans.ingest import PageIngestor
from jobtide.sources.history import History, RunJournal, RunTable, collect_run_ids
from jobtide.sources.scratch import Workspace
from jobtide.sources.sites import SITES, Site
from jobtide.streaming.feed import Feed

_CANDIDATES_SCHEMA = schemas.build_schema(
    schemas.CLEAN_LISTINGS, raw_title=schemas.TEXT, raw_company=schemas.TEXT
)


def incremental_ingest(
    spark: SparkSession,
    feed: Feed,
    history_path: str,
    sites: Sequence[Site] = SITES,
    labelling: Labelling = DEFAULT_LABELLING,
) -> StreamingQuery:
    """Ingest all available result pages into the history, then stop.

    A late page can remove or replace listings in its run, in which case that run's rows get new
    IDs; other runs are unaffected. This also applies to runs written by `ingest_pages`. Pages for
    imported, appended or restored runs are skipped with a warning.
    """
    ingestor = PageIngestor(History(spark, history_path), sites, labelling)

    def process_batch(pages_df: DataFrame) -> None:
        with Workspace(spark) as workspace:
            scanned_df = workspace.store(ingestor.scan(pages_df))
            ingestor.take_in(scanned_df, collect_run_ids(scanned_df))

    return feed.drain(feed.read(spark, schemas.LISTING_PAGES), process_batch)


def cleaned_table(spark: SparkSession, path: str) -> RunTable:
    """Return the output table of `stream_clean_listings`."""
    return RunTable(spark, path, schemas.CLEAN_LISTINGS)


def stream_clean_listings(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    labelling: Labelling = DEFAULT_LABELLING,
) -> StreamingQuery:
    """Update the cleaned listings table from all available raw rows, then stop.

    The journal holds the earliest occurrences of each job posting seen so far, with labels. A
    late-arriving row replaces the stored one if it was scraped earlier.
    """
    table = cleaned_table(spark, table_path)
    table.create()
    journal = RunJournal(spark, f"{feed.checkpoint_dir}/journal", _CANDIDATES_SCHEMA)

    def process_batch(raw_df: DataFrame) -> None:
        run_ids = collect_run_ids(raw_df)
        raw_cols = {"raw_title": col("title"), "raw_company": col("company")}
        dedup_keys = ["run_id", *raw_cols]
        incoming_df = dedup_titled_adverts(raw_df).withColumns(raw_cols)
        existing_df = journal.read(run_ids)
        join_conditions = [incoming_df[key] == existing_df[key] for key in dedup_keys]
        join_conditions.append(incoming_df["ingest_seq"] >= existing_df["ingest_seq"])
        journal.add(
            standardize(
                incoming_df.join(existing_df, join_conditions, "left_anti"), labelling
            )
        )
        if stale_runs := journal.ahead_of(table, run_ids):
            table.replace(
                dedup_listings(journal.read(stale_runs), dedup_keys), stale_runs
            )

    return feed.drain(feed.read(spark, schemas.RAW_LISTINGS), process_batch)
