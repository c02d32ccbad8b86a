"""Ingestion of runs into the history from landed pages, a raw feed or another table."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, coalesce, isnotnull

from jobtide import schemas
from jobtide.functions.measures import total
from jobtide.operators.audits import page_counts
from jobtide.operators.cleaning import DEFAULT_LABELLING, Labelling, build_history_rows
from jobtide.operators.extraction import (
    COLLECTION_ORDER,
    PAGE_KEY,
    flag_usable_pages,
    extract_usable_listings,
    scan_pages,
    scanned_schema,
)
from jobtide.plans.snapshots import sync_snapshots
from jobtide.sources.history import (
    JOURNAL_FILES,
    History,
    RunJournal,
    in_runs,
    collect_run_ids,
)
from jobtide.sources.results import run_concurrently
from jobtide.sources.scratch import Workspace
from jobtide.sources.sites import SITES, Site
from jobtide.sources.tables import repartition_small_scan

log = logging.getLogger(__name__)

# All unreadable pages and cards are counted, but at most this many are logged individually.
MAX_LOGGED_ERRORS = 20

# A refetched page (e.g. a retry after a failure) is not a duplicate of its first fetch.
_FETCH_KEY = (*PAGE_KEY, "status", "fetched_at")


@dataclass(frozen=True)
class IngestReport:
    """Result of one `ingest_pages` call. The counts cover only runs not previously stored."""

    added_runs: list[int]
    snapshots: list[str]
    pages: int
    failed_pages: int
    unreadable_pages: int
    cards: int
    unreadable_cards: int
    listings: int
    clean_rows: int


class PageIngestor:
    """Builds history runs from their pages. Shared by the batch and streaming jobs.

    Scanned pages are journalled inside the history folder. When either job receives a late-arriving
    page, its run can be rebuilt from all its pages without rereading any HTML.
    """

    def __init__(self, history: History, sites: Sequence[Site], labelling: Labelling):
        self.history = history
        self.sites = sites
        self.labelling = labelling
        folder = history.folder.create() / "_pages"
        self.journal = RunJournal(folder.spark, folder.path, scanned_schema())

    def scan(self, pages: DataFrame) -> DataFrame:
        """Parse the pages, replacing their HTML with the extracted cards."""
        return scan_pages(repartition_small_scan(pages, *PAGE_KEY), self.sites)

    def take_in(self, scanned: DataFrame, run_ids: Collection[int]) -> None:
        """Append the new fetches for `run_ids` to the journal and rebuild the affected runs.

        Runs that were not ingested from pages cannot be rebuilt and are left unchanged.
        """
        run_metadata = self.history.notes(run_ids)
        if skipped_runs := [
            run_id
            for run_id, metadata in run_metadata.items()
            if JOURNAL_FILES not in metadata
        ]:
            log.warning(
                "Ignored the pages of runs that were not stored from pages: %s",
                skipped_runs,
            )
        if not (run_ids := sorted(set(run_ids).difference(skipped_runs))):
            return
        scanned, existing = scanned.where(in_runs(run_ids)), self.journal.read(run_ids)
        join_condition = [
            scanned[name].eqNullSafe(existing[name]) for name in _FETCH_KEY
        ]
        self.journal.add(scanned.join(existing, join_condition, "left_anti"))

        if stale_runs := self.journal.ahead_of(self.history, run_ids):
            raw_listings = extract_usable_listings(self.paged(stale_runs), self.sites)
            first_id = self.history.next_id()
            with Workspace(scanned.sparkSession) as workspace:
                rows = build_history_rows(
                    raw_listings,
                    first_id,
                    COLLECTION_ORDER,
                    self.labelling,
                    workspace.store,
                )
                self.history.replace(rows, stale_runs)

    def paged(self, run_ids: Collection[int]) -> DataFrame:
        """Read the journalled pages for `run_ids` and flag those the pagination rule allows."""
        return flag_usable_pages(self.journal.read(run_ids))


def ingest_pages(
    spark: SparkSession,
    pages_path: str,
    history_path: str,
    snapshot_dir: str,
    sites: Sequence[Site] = SITES,
    labelling: Labelling = DEFAULT_LABELLING,
) -> IngestReport:
    """Extract, clean, store and snapshot every landed run that is not yet in the history.

    Stored runs are skipped before their pages are scanned. A run with no clean listings produces no
    rows and no snapshot. After an interruption, a rerun adds any missing runs and snapshots.
    """
    history = History(spark, history_path)
    ingestor = PageIngestor(history, sites, labelling)
    pages = history.unstored(
        spark.read.schema(schemas.LISTING_PAGES).parquet(pages_path)
    )
    landed_runs = collect_run_ids(pages)
    ingestor.take_in(ingestor.scan(pages), landed_runs)
    run_metadata = history.notes()
    added_runs = [run_id for run_id in landed_runs if run_id in run_metadata]
    journalled_runs = [
        run_id for run_id, metadata in run_metadata.items() if JOURNAL_FILES in metadata
    ]

    snapshots, totals = run_concurrently(
        spark,
        lambda: sync_snapshots(history, journalled_runs, snapshot_dir),
        lambda: _compute_page_totals(ingestor.paged(landed_runs), sites),
    )
    report = IngestReport(
        added_runs, snapshots, **totals, clean_rows=history.count(added_runs)
    )
    log.info(
        "Found %d raw listings and saved %d clean ones",
        report.listings,
        report.clean_rows,
    )
    return report


def append_jobs(
    raw_listings: DataFrame, history_path: str, labelling: Labelling = DEFAULT_LABELLING
) -> int:
    """Clean and append the new runs of a raw feed, and return the number of rows written.

    Ids continue from the maximum stored id, ordered by run and then by collection order.
    """
    raw_listings = schemas.enforce_schema(raw_listings, schemas.RAW_LISTINGS)
    history = History(raw_listings.sparkSession, history_path)
    history.create()
    with Workspace(raw_listings.sparkSession) as workspace:
        new_listings = history.unstored(raw_listings)
        rows = build_history_rows(
            new_listings, history.next_id(), labelling=labelling, store=workspace.store
        )
        saved_count = history.count(history.put(rows))
    log.info("Saved %d rows to %s", saved_count, history_path)
    return saved_count


def import_history(jobs: DataFrame, history_path: str) -> list[int]:
    """Import rows that already have ids and labels as is, and return the new run ids."""
    history = History(jobs.sparkSession, history_path)
    jobs = history.unstored(
        schemas.enforce_schema(jobs, history.schema, history.optional)
    )
    if history.run_ids() and not jobs.join(history.read(), "id", "left_semi").isEmpty():
        raise schemas.SchemaError(
            f"Some of the ids are already in use in {history_path}"
        )
    return history.put(jobs.hint("rebalance", "run_id"))


def _compute_page_totals(pages: DataFrame, sites: Sequence[Site]) -> dict[str, int]:
    counts = page_counts(pages, sites).drop(*PAGE_KEY)
    totals = (
        counts.agg(*(total(name).alias(name) for name in counts.columns))
        .first()
        .asDict()
    )
    if totals["unreadable_pages"] or totals["unreadable_cards"]:
        _log_parse_errors(pages)
    return totals


def _log_parse_errors(pages: DataFrame) -> None:
    parse_error = coalesce("error", array_min("cards.error"))
    error_pages = pages.select(*PAGE_KEY, parse_error.alias("problem")).where(
        isnotnull("problem")
    )
    for page in error_pages.take(MAX_LOGGED_ERRORS):
        log.warning(
            "Skipped unreadable markup in run %d, search %d, %s page %d: %s", *page
        )
