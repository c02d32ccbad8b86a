"""Test that streaming output matches batch output despite late data, restarts and replays."""

from datetime import timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from jobtide import schemas
from jobtide.plans.ingest import import_history, ingest_pages
from jobtide.queries import cleaning, collection, reports
from jobtide.queries.storage import INGESTED_COLUMNS
from jobtide.sources.csv_files import SnapshotFolder
from jobtide.sources.folders import Folder
from jobtide.sources.history import History
from jobtide.sources.results import VersionedTable
from jobtide.sources.tables import TABLES
from jobtide.streaming import listings, monitors
from jobtide.streaming.feed import Feed
from tests.expected_ingest import expected_ingested_rows
from tests.support import (
    MONDAY,
    assert_rows,
    make_job_cards_html,
    get_data_file_mtimes,
    make_jobs_df,
    make_listing_page,
    make_raw_row,
    read_rows,
    run_sql,
    collect_sorted_rows,
    write_parquet,
)


class StreamingJobHarness:
    """Write input files and restart a streaming job from its checkpoint on each delivery."""

    def __init__(self, base_dir, schema, job):
        self.schema = schema
        self.job = job
        self.numbers = count()
        self.feed = Feed(
            str(base_dir / "landing"), str(base_dir / "checkpoint"), files_per_batch=1
        )
        self.output = str(base_dir / "output")

    def deliver(self, *batches):
        for rows in batches:
            path = f"{self.feed.landing_dir}/{next(self.numbers)}.parquet"
            write_parquet(path, self.schema, rows)
        self.job(self.feed, self.output)

    def deliver_and_crash(self, rows):
        """Fail after some of the micro-batch's output is visible, forcing a replay on restart."""
        install = Folder.install

        def install_then_fail(*args):
            install(*args)
            raise OSError("made up for the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Folder, "install", install_then_fail)
            self.deliver(rows)

    def deliver_roughly(self, rows):
        self.deliver(rows[2::3])
        self.deliver_and_crash(rows[1::3])
        self.deliver([], rows[::3])


@pytest.mark.parametrize(
    "job, table, stored, statement",
    [
        (
            listings.stream_clean_listings,
            "raw_listings",
            listings.cleaned_table,
            cleaning.CLEAN_LISTINGS_SQL,
        ),
        (
            monitors.stream_daily_trend,
            "job_history",
            VersionedTable,
            reports.DAILY_TREND_SQL,
        ),
        (
            monitors.stream_internship_targets,
            "job_history",
            VersionedTable,
            reports.INTERNSHIP_TARGETS_SQL,
        ),
        (
            monitors.stream_fetch_health,
            "listing_pages",
            VersionedTable,
            collection.FETCH_HEALTH_SQL,
        ),
    ],
    ids=["clean listings", "daily trend", "internship targets", "fetch health"],
)
def test_stream_equals_batch(
    spark, awkward_dir, tmp_path, job, table, stored, statement
):
    harness = StreamingJobHarness(tmp_path, TABLES[table], partial(job, spark))
    harness.deliver_roughly(read_rows(awkward_dir, table))
    assert_rows(stored(spark, harness.output).read(), run_sql(awkward_dir, statement))


@pytest.fixture
def ingest(spark, tmp_path):
    return StreamingJobHarness(
        tmp_path, schemas.LISTING_PAGES, partial(listings.incremental_ingest, spark)
    )


def test_incremental_ingest_equals_batch(spark, awkward_dir, tmp_path, ingest):
    pages = read_rows(awkward_dir, "listing_pages")
    ingest.deliver_roughly(pages)
    history_df = History(spark, ingest.output).read()
    assert_rows(
        history_df.select(*INGESTED_COLUMNS), expected_ingested_rows(pages, tmp_path)
    )
    assert history_df.select("id").distinct().count() == history_df.count()


def test_late_pages_replace_and_delete_listings_only_within_their_run(spark, ingest):
    def read_page_keys():
        return collect_sorted_rows(
            History(spark, ingest.output).read(), "run_id", "term_idx", "page_no"
        )

    card_html = make_job_cards_html("Analyst")
    ingest.deliver(
        [
            make_listing_page(card_html, 2, term_idx=5),
            make_listing_page(card_html, run_id=2),
        ]
    )
    other_run_mtimes = get_data_file_mtimes(f"{ingest.output}/run_id=2")

    ingest.deliver([make_listing_page(card_html, 3)])
    assert read_page_keys() == [(1, 0, 3), (2, 0, 1)]
    ingest.deliver([make_listing_page("<p>No results</p>", 2)])
    assert read_page_keys() == [(1, 5, 2), (2, 0, 1)]
    assert (
        len(set(collect_sorted_rows(History(spark, ingest.output).read(), "id"))) == 2
    )
    ingest.deliver([make_listing_page("", 1, term_idx=5)])
    assert read_page_keys() == [(2, 0, 1)]
    assert get_data_file_mtimes(f"{ingest.output}/run_id=2") == other_run_mtimes


def test_each_new_internship_triggers_one_alert(spark, tmp_path):
    history_df = make_jobs_df(
        spark, {"title": "Known Intern", "company": "Acme", "job_type": "Other"}
    )
    job = partial(monitors.stream_new_internships, history_df)
    harness = StreamingJobHarness(tmp_path, schemas.RAW_LISTINGS, job)
    earlier_timestamp = MONDAY - timedelta(days=9)
    alerts = monitors.alerts_table(spark, harness.output)

    harness.deliver(
        [
            make_raw_row(1, " known INTERN"),
            make_raw_row(2, "new intern"),
            make_raw_row(3, "analyst"),
        ]
    )
    (first_alert,) = alerts.read().collect()
    assert (first_alert.title, first_alert.first_seen) == ("New Intern", MONDAY)

    harness.deliver_and_crash(
        [
            make_raw_row(4, "NEW INTERN ", scraped_at=earlier_timestamp),
            make_raw_row(5, None),
        ]
    )
    harness.deliver([make_raw_row(6, "graduate", None), make_raw_row(2, "new intern")])
    new_alert, updated_alert = collect_sorted_rows(alerts.read())
    assert updated_alert == (
        "New Intern",
        "Acme",
        earlier_timestamp,
        first_alert.raised_at,
    )
    assert new_alert[:3] == ("Graduate", "Not Specified", MONDAY)
    assert new_alert[3] > first_alert.raised_at


def test_late_page_is_merged_into_batch_ingested_run(spark, tmp_path, ingest):
    pages = [make_listing_page(make_job_cards_html("a", "b", "c"))]
    pages_path = write_parquet(tmp_path / "pages.parquet", schemas.LISTING_PAGES, pages)
    run_batch_ingest = partial(
        ingest_pages, spark, pages_path, ingest.output, str(tmp_path / "snapshots")
    )
    run_batch_ingest()
    ingest.deliver([make_listing_page(make_job_cards_html("late", "a"), 2)])
    expected = [("A",), ("B",), ("C",), ("Late",)]
    assert (
        collect_sorted_rows(History(spark, ingest.output).read(), "title") == expected
    )
    run_batch_ingest()
    assert (
        collect_sorted_rows(
            SnapshotFolder(spark, tmp_path / "snapshots").read(), "title"
        )
        == expected
    )


def test_late_page_does_not_overwrite_imported_run(spark, ingest, caplog):
    import_history(make_jobs_df(spark, {"title": "Imported"}), ingest.output)
    ingest.deliver(
        [
            make_listing_page(make_job_cards_html("late")),
            make_listing_page(make_job_cards_html("new"), run_id=2),
        ]
    )
    assert collect_sorted_rows(History(spark, ingest.output).read(), "title") == [
        ("Imported",),
        ("New",),
    ]
    assert "not stored from pages: [1]" in caplog.text


@pytest.mark.parametrize(
    "job, table, rows",
    [
        (
            listings.incremental_ingest,
            "listing_pages",
            [make_listing_page(make_job_cards_html("a"), n) for n in (1, 2)],
        ),
        (
            listings.stream_clean_listings,
            "raw_listings",
            [make_raw_row(n, "a") for n in (1, 2)],
        ),
    ],
    ids=["pages", "raw listings"],
)
def test_duplicate_only_batch_does_not_rewrite_data_files(
    spark, tmp_path, job, table, rows
):
    harness = StreamingJobHarness(tmp_path, TABLES[table], partial(job, spark))
    harness.deliver(rows)
    original_mtimes = get_data_file_mtimes(harness.output)
    harness.deliver(rows[1:])
    assert original_mtimes and get_data_file_mtimes(harness.output) == original_mtimes


def test_unchanged_company_enters_top_n_when_leader_score_drops(spark, tmp_path):
    job = partial(monitors.stream_internship_targets, spark, limit=1)
    harness = StreamingJobHarness(tmp_path, schemas.JOB_HISTORY, job)
    row_with_salary = {"company": "Leader", "job_type": "A", "salary_clean": "40k"}
    harness.deliver(
        [
            row_with_salary,
            row_with_salary,
            *({"company": "Second", "job_type": job_type} for job_type in "AB"),
        ]
    )
    assert collect_sorted_rows(
        VersionedTable(spark, harness.output).read(), "company"
    ) == [("Leader",)]
    harness.deliver([row_with_salary | {"salary_clean": None}] * 30)
    assert collect_sorted_rows(
        VersionedTable(spark, harness.output).read(), "company"
    ) == [("Second",)]


def test_alerts_use_updated_history_after_restart(spark, tmp_path):
    history_rows = [{"title": "Old Intern", "company": "Acme"}]

    def run_alert_stream(feed, output_dir):
        monitors.stream_new_internships(
            make_jobs_df(spark, *history_rows), feed, output_dir
        )

    harness = StreamingJobHarness(tmp_path, schemas.RAW_LISTINGS, run_alert_stream)
    harness.deliver([make_raw_row(1, "old intern")])
    history_rows.append({"title": "Recent Intern", "company": "Acme", "run_id": 2})
    harness.deliver(
        [
            make_raw_row(n, f"{age} intern")
            for n, age in enumerate(["old", "recent", "new"])
        ]
    )
    assert collect_sorted_rows(
        monitors.alerts_table(spark, harness.output).read(), "title"
    ) == [("New Intern",)]


def test_retried_page_is_ingested_after_failed_fetch(spark, ingest):
    ingest.deliver(
        [make_listing_page(None, status=None)],
        [make_listing_page(make_job_cards_html("retried"))],
    )
    assert collect_sorted_rows(History(spark, ingest.output).read(), "title") == [
        ("Retried",)
    ]
