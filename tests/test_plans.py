"""Tests for batch job outputs, failure recovery and idempotency."""

import csv
import re
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count, product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit, raise_error

from jobtide import schemas
from jobtide.functions.labels import KeywordRules
from jobtide.operators.cleaning import Labelling, clean_listings
from jobtide.operators.dashboard import Facets
from jobtide.operators.reports import REPORTS
from jobtide.operators.snapshots import validate_records
from jobtide.plans import ingest, maintenance, publishing, snapshots, weekly
from jobtide.queries import catalog, storage
from jobtide.queries import publishing as publishing_queries
from jobtide.queries import reports as report_queries
from jobtide.sources import results
from jobtide.sources.csv_files import RECORD_PATTERN, SnapshotFolder
from jobtide.sources.folders import Folder
from jobtide.sources.history import History, create_jobs_table
from jobtide.sources.results import publish
from jobtide.sources.scratch import create_scratch_path
from jobtide.sources.tables import table_path
from tests.expected_ingest import expected_ingested_rows
from tests.support import (
    MONDAY,
    UNPARSEABLE_HTML,
    assert_rows,
    make_job_cards_html,
    get_data_file_mtimes,
    make_df,
    make_jobs_df,
    make_listing_page,
    make_raw_df,
    make_raw_row,
    read_rows,
    run_sql,
    setting,
    collect_sorted_rows,
    write_parquet,
    write_tables,
)

NEXT_MONDAY = MONDAY + timedelta(weeks=1)
SNAPSHOTS = ["jobs_20250106_0600.csv", "jobs_20250113_0600.csv"]
HEADER = ",".join(schemas.LISTING.names)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_after(steps, step="install"):
    """Fail the job after `steps` successful calls to the `Folder` method named by `step`."""
    original_method = getattr(Folder, step)
    call_counter = count()

    def call_or_fail(folder, staged, name):
        if next(call_counter) >= steps:
            raise SimulatedJobFailure
        original_method(folder, staged, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Folder, step, call_or_fail)
        yield


@pytest.fixture
def history(tmp_path):
    return str(tmp_path / "history")


@pytest.fixture
def snapshot_dir(tmp_path):
    return str(tmp_path / "snapshots")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def landed(tmp_path):
    """Write pages for two successful runs and one failed run, including unparseable HTML."""
    pages = [
        make_listing_page(
            make_job_cards_html("intern", "intern", UNPARSEABLE_HTML, "analyst")
        ),
        make_listing_page(f'<p id="{UNPARSEABLE_HTML}">', 2),
        make_listing_page(
            make_job_cards_html("intern"), run_id=2, fetched_at=NEXT_MONDAY
        ),
        make_listing_page(make_job_cards_html("blocked"), run_id=3, status=403),
    ]
    return write_parquet(tmp_path / "pages.parquet", schemas.LISTING_PAGES, pages)


def test_ingest_pages(spark, data_dir, tmp_path):
    expected = expected_ingested_rows(read_rows(data_dir, "listing_pages"), tmp_path)
    assert_rows(storage.ingest_pages(spark, data_dir), expected)


def test_ingest_reports_metrics_and_is_idempotent(
    spark, landed, history, snapshot_dir, caplog
):
    assert ingest.ingest_pages(
        spark, landed, history, snapshot_dir
    ) == ingest.IngestReport(
        added_runs=[1, 2],
        snapshots=SNAPSHOTS,
        pages=4,
        failed_pages=1,
        unreadable_pages=1,
        cards=5,
        unreadable_cards=1,
        listings=4,
        clean_rows=3,
    )
    assert caplog.text.count("Skipped unreadable markup in run 1") == 2

    mtimes_before = get_data_file_mtimes(history), get_data_file_mtimes(snapshot_dir)
    assert ingest.ingest_pages(spark, landed, history, snapshot_dir).clean_rows == 0
    assert (
        get_data_file_mtimes(history),
        get_data_file_mtimes(snapshot_dir),
    ) == mtimes_before


@pytest.mark.parametrize("installs", [1, 3], ids=["between runs", "between snapshots"])
def test_rerun_completes_interrupted_ingest(
    spark, landed, history, snapshot_dir, installs
):
    with stop_after(installs):
        ingest.ingest_pages(spark, landed, history, snapshot_dir)
    ingest.ingest_pages(spark, landed, history, snapshot_dir)
    assert collect_sorted_rows(
        History(spark, history).read(), "id", "run_id", "title"
    ) == [
        (1, 1, "Intern"),
        (2, 1, "Analyst"),
        (3, 2, "Intern"),
    ]
    assert collect_sorted_rows(
        SnapshotFolder(spark, snapshot_dir).read(), "snapshot_name", "title"
    ) == [
        (SNAPSHOTS[0], "Analyst"),
        (SNAPSHOTS[0], "Intern"),
        (SNAPSHOTS[1], "Intern"),
    ]


def test_append_continues_from_max_id_after_failure(spark, history):
    ingest.import_history(make_jobs_df(spark, {"id": 40, "title": "old"}), history)
    mtimes_before = get_data_file_mtimes(history)
    raw_df = make_raw_df(
        spark,
        make_raw_row(1, "already stored"),
        make_raw_row(9, "b", run_id=2),
        make_raw_row(4, "a", run_id=2),
        make_raw_row(1, " ", run_id=3),
        make_raw_row(1, "a", run_id=10),
    )
    with stop_after(1):
        ingest.append_jobs(raw_df, history)
    assert [ingest.append_jobs(raw_df, history) for _ in range(2)] == [1, 0]
    assert History(spark, history).run_ids() == [1, 2, 10]
    assert collect_sorted_rows(History(spark, history).read(), "id", "title") == [
        (40, "old"),
        (41, "A"),
        (42, "B"),
        (43, "A"),
    ]
    assert mtimes_before.items() <= get_data_file_mtimes(history).items()


def test_append_rejects_schema_mismatch(spark, history):
    raw_df = (
        make_raw_df(spark, make_raw_row(1, "a"))
        .drop("url")
        .withColumn("scraped_at", lit("today"))
    )
    with pytest.raises(
        schemas.SchemaError, match="url is missing; scraped_at is string"
    ):
        ingest.append_jobs(raw_df, history)
    assert not History(spark, history).exists()


def test_rejects_null_run_id_or_duplicate_id(spark, history):
    ingest.import_history(make_jobs_df(spark, {"id": 7}), history)
    with pytest.raises(schemas.SchemaError, match="already in use"):
        ingest.import_history(make_jobs_df(spark, {"id": 7, "run_id": 2}), history)
    raw_df = make_raw_df(
        spark, make_raw_row(1, "a", run_id=None), make_raw_row(1, "a", run_id=3)
    )
    with pytest.raises(schemas.SchemaError, match="run_id is null"):
        ingest.append_jobs(raw_df, history)
    assert History(spark, history).run_ids() == [1]


def test_append_rejects_table_not_partitioned_by_run_id(spark, history):
    make_jobs_df(spark, {}).write.parquet(history)
    with pytest.raises(ValueError, match="not partitioned by run_id"):
        ingest.append_jobs(make_raw_df(spark, make_raw_row(1, "a", run_id=2)), history)


def test_catalog_table_stays_in_sync_with_history(spark, history):
    create_jobs_table(spark, "all_jobs", history)
    assert sorted(spark.table("all_jobs").dtypes) == sorted(
        History(spark, history).read().dtypes
    )
    for run_id in (1, 2):
        ingest.append_jobs(
            make_raw_df(spark, make_raw_row(1, "a", run_id=run_id)), history
        )
        create_jobs_table(spark, "all_jobs", history)
    assert collect_sorted_rows(spark.table("all_jobs"), "id", "run_id") == [
        (1, 1),
        (2, 2),
    ]
    spark.sql("DROP TABLE all_jobs")
    assert History(spark, history).run_ids() == [1, 2]


def test_write_overwrites_only_snapshot_with_same_name(spark, snapshot_dir):
    folder = SnapshotFolder(spark, snapshot_dir)
    for name, title in [
        (SNAPSHOTS[0], "first"),
        (SNAPSHOTS[1], "other"),
        (SNAPSHOTS[0], "again"),
    ]:
        folder.write(
            make_jobs_df(spark, {"title": title}).withColumn("snapshot_name", lit(name))
        )
    assert collect_sorted_rows(folder.read(), "snapshot_name", "title") == [
        (SNAPSHOTS[0], "again"),
        (SNAPSHOTS[1], "other"),
    ]


def test_csv_round_trips_special_characters_in_spark_and_python(spark, snapshot_dir):
    fragments = ["", '"', ",", "\\", "\n", "\r", " ", "#", "é", "NA"]
    texts = sorted({"".join(parts) for parts in product(fragments, repeat=3)} - {""})
    jobs_df = make_jobs_df(
        spark, *({"title": text, "salary_clean": text} for text in texts)
    )
    SnapshotFolder(spark, snapshot_dir).write(
        jobs_df.withColumn("snapshot_name", lit(SNAPSHOTS[0]))
    )

    expected = [(text, text) for text in texts]
    assert (
        collect_sorted_rows(
            SnapshotFolder(spark, snapshot_dir).read(), "title", "salary_clean"
        )
        == expected
    )
    loaded_df = snapshots.load_jobs(spark, None, snapshot_dir)
    assert collect_sorted_rows(loaded_df, "title", "salary_clean") == expected
    records = []
    for path in get_data_file_mtimes(snapshot_dir):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, strict=True)
    assert sorted((row["title"], row["salary_clean"]) for row in records) == expected
    assert list(records[0]) == schemas.LISTING.names
    assert records[0]["scraped_at"] == "2025-01-06 06:00:00"


@pytest.fixture(params=["\n", "\r\n"], ids=["lf", "crlf"])
def old_snapshots(tmp_path, request):
    """Single-file snapshots from another tool. Their damage is made up for the test."""
    files = {
        SNAPSHOTS[0]: ["older,,,,,,,,,2025-01-06 06:00:00,,,,"],
        SNAPSHOTS[1]: [
            '"new\n""one""",NA,,,,,,,,,,,,',
            "cut,off",
            HEADER,
            "late,,,,,,,,,soon,,,,",
        ],
        "jobs_20250120_0600.csv.tmp": ["unfinished,,,,,,,,,,,,,"],
    }
    folder = tmp_path / "old"
    folder.mkdir()
    for name, records in files.items():
        (folder / name).write_text(
            request.param.join([HEADER, *records, ""]), newline=""
        )
    return str(folder)


def test_load_jobs_prefers_history_then_latest_snapshot(spark, history, old_snapshots):
    empty_df = snapshots.load_jobs(spark, history, f"{old_snapshots}/absent")
    assert (empty_df.columns, empty_df.count()) == (schemas.LISTING.names, 0)
    assert collect_sorted_rows(
        snapshots.load_jobs(spark, history, old_snapshots), "title", "company"
    ) == [
        ("late", None),
        ('new\n"one"', "NA"),
    ]
    ingest.import_history(make_jobs_df(spark, {"title": "stored"}), history)
    assert collect_sorted_rows(
        snapshots.load_jobs(spark, history, old_snapshots), "title"
    ) == [("stored",)]


def test_restore_is_idempotent_for_history_and_quarantine(
    spark, history, old_snapshots, output
):
    folder = SnapshotFolder(spark, old_snapshots)
    for _ in range(2):
        snapshots.restore_history(folder.lines(folder.names()), history, output)
    assert collect_sorted_rows(
        History(spark, history).read(), "id", "run_id", "title", "summary"
    ) == [
        (1, 202501060600, "older", ""),
        (2, 202501130600, 'new\n"one"', ""),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(output), "outcome", "file_name", "csv_text"
    ) == [
        ("bad_time", SNAPSHOTS[1], "late,,,,,,,,,soon,,,,"),
        ("malformed", SNAPSHOTS[1], "cut,off"),
    ]


def test_relabel_recovers_from_failure_and_is_idempotent(spark, history, output):
    jobs_df = make_jobs_df(
        spark, {"title": "Intern", "job_type": "Other"}, {"run_id": 2, "summary": "SQL"}
    )
    with stop_after(1):
        maintenance.relabel_history(jobs_df, history)
    changes_df = maintenance.relabel_history(jobs_df, history)
    assert (1, "job_type", "Other", "Internship / Graduate") in collect_sorted_rows(
        changes_df
    )
    assert changes_df.count() == 8

    updated_df = History(spark, history).read()
    unchanged_columns = ("id", "run_id", *schemas.ADVERT.names)
    assert collect_sorted_rows(updated_df, *unchanged_columns) == collect_sorted_rows(
        jobs_df, *unchanged_columns
    )
    assert maintenance.relabel_history(updated_df, output).isEmpty()


def test_vacancy_upsert_handles_late_and_duplicate_records(spark, output):
    table = maintenance.VacancyTable(spark, output)
    existing_row = {
        "title": "A",
        "company": "Acme",
        "location": "Cork",
        "scraped_at": NEXT_MONDAY,
    }
    table.add_history(make_jobs_df(spark, existing_row))
    late_df = clean_listings(
        make_raw_df(spark, make_raw_row(1, "a", location="Sligo"), make_raw_row(2, "b"))
    )
    with stop_after(0):
        table.upsert(late_df)
    assert collect_sorted_rows(table.vacancies(), "seen_in") == [("stored",)]

    for _ in range(2):
        table.upsert(late_df)
        assert collect_sorted_rows(
            table.vacancies(), "first_seen", "last_seen", "location", "seen_in"
        ) == [
            (MONDAY, MONDAY, "Ireland", "new"),
            (MONDAY, NEXT_MONDAY, "Cork", "both"),
        ]


def test_published_reports_match_reference_sql(spark, awkward_dir, output):
    published = publishing.publish_reports(
        spark, table_path(awkward_dir, "job_history"), output
    )
    assert list(published) == list(REPORTS)
    for name, report_df in published.items():
        expected = run_sql(awkward_dir, catalog.get_query_sql(catalog.queries()[name]))
        assert report_df.columns == list(expected[0])
        assert_rows(report_df, expected)


def test_failed_publish_preserves_previous_output(spark, output):
    publish(spark, {"a": spark.range(1), "b": spark.range(1)}, output)
    mtimes_before = get_data_file_mtimes(output)
    failing_df = spark.range(1).select(raise_error(lit("no luck")).cast("long"))
    with pytest.raises(Exception, match="no luck"):
        publish(spark, {"a": spark.range(2), "b": failing_df}, output)
    assert get_data_file_mtimes(output) == mtimes_before
    assert publish(spark, {"a": spark.range(3)}, output)["a"].count() == 3


def test_dashboard_falls_back_to_snapshot(spark, history, old_snapshots, output):
    with pytest.raises(publishing.NoDataError, match="ingest some pages first"):
        publishing.refresh_dashboard(spark, history, output)
    published = publishing.refresh_dashboard(
        spark, history, output, snapshot_dir=old_snapshots
    )
    assert (published["listings"].count(), len(published["listings"].columns)) == (2, 9)


def test_dashboard_facet_options_and_last_updated_ignore_filters(
    spark, history, output
):
    jobs_df = make_jobs_df(
        spark, {"source": "Board"}, {"source": "Network", "scraped_at": NEXT_MONDAY}
    )
    ingest.import_history(jobs_df, history)
    published = publishing.refresh_dashboard(
        spark, history, output, Facets(source="Board")
    )
    assert ("source", 2, "Network") in collect_sorted_rows(published["facet_options"])
    assert collect_sorted_rows(published["last_updated"]) == [("2025-01-13",)]
    assert collect_sorted_rows(published["listings"], "source") == [("Board",)]


def test_export_file_name_includes_date(spark, output):
    jobs_df = make_jobs_df(
        spark, {"location": "Cork", "scraped_at": datetime(2025, 3, 30, 1, 30)}
    )
    for facets, expected_count in [(Facets(source="nowhere"), 0), (Facets(), 1)]:
        exported_df = publishing.export_filtered(
            jobs_df, output, date(2025, 4, 1), facets
        )
        assert exported_df.count() == expected_count
    assert collect_sorted_rows(exported_df, "city", "scraped_at") == [
        ("Cork", datetime(2025, 3, 30, 1, 30))
    ]
    assert Folder(spark, output).names() == ["listings_20250401.csv"]


def test_weekly_refresh(spark, data_dir, tmp_path):
    existing_rows = read_rows(data_dir, "job_history")
    existing_run_ids = {row["run_id"] for row in existing_rows}
    pages = [
        row
        for row in read_rows(data_dir, "listing_pages")
        if row["run_id"] not in existing_run_ids
    ]
    # Only pre-existing rows have ids here, so the SQL can use id to identify them.
    refreshed_dir = write_tables(
        tmp_path / "after",
        job_history=existing_rows + expected_ingested_rows(pages, tmp_path),
    )
    expected = run_sql(
        refreshed_dir,
        f"""
        SELECT now.*, total_roles - ifnull(roles, 0) AS added_roles,
            if(roles >= 2, score, NULL) AS previous_score
        FROM ({report_queries.INTERNSHIP_TARGETS_SQL}) AS now
        LEFT JOIN {report_queries.company_metrics_sql("(FROM job_history WHERE id NOTNULL)")} AS earlier
            ON earlier.company IS NOT DISTINCT FROM now.company
        """,
    )
    assert_rows(publishing_queries.weekly_refresh(spark, data_dir), expected)


@pytest.mark.parametrize(
    "installs", [0, 2, 4, 7], ids=["start", "runs", "snapshots", "reports"]
)
def test_rerun_completes_interrupted_weekly_refresh(
    spark, landed, history, snapshot_dir, output, installs
):
    existing_row = {"run_id": 0, "company": "Not Specified", "job_type": "Data Analyst"}
    ingest.import_history(make_jobs_df(spark, existing_row, existing_row), history)
    with stop_after(installs):
        weekly.weekly_refresh(spark, landed, history, snapshot_dir, output)
    mtimes_before = get_data_file_mtimes(history)
    changes_df = weekly.weekly_refresh(spark, landed, history, snapshot_dir, output)
    assert collect_sorted_rows(
        changes_df, "total_roles", "added_roles", "previous_score"
    ) == [(5, 3, 2.0)]
    assert mtimes_before.items() <= get_data_file_mtimes(history).items()
    assert Folder(spark, output).names() == sorted(REPORTS)
    assert Folder(spark, snapshot_dir).names() == SNAPSHOTS
    assert spark.sql("SELECT count(*) FROM jobs").first()[0] == 5


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_path(spark)
    second_path = create_scratch_path(spark)
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_rerun_of_completed_weekly_refresh_reports_no_added_roles(
    spark, landed, history, snapshot_dir, output
):
    for expected_added in (3, 0):
        changes_df = weekly.weekly_refresh(spark, landed, history, snapshot_dir, output)
        assert collect_sorted_rows(changes_df, "total_roles", "added_roles") == [
            (3, expected_added)
        ]


def test_runs_in_same_minute_get_separate_snapshots(
    spark, tmp_path, history, snapshot_dir
):
    second_run = {"run_id": 2, "fetched_at": MONDAY + timedelta(seconds=20)}
    pages = [
        make_listing_page(make_job_cards_html("first")),
        make_listing_page(make_job_cards_html("second"), **second_run),
    ]
    pages_path = write_parquet(tmp_path / "pages.parquet", schemas.LISTING_PAGES, pages)
    with stop_after(3):
        ingest.ingest_pages(spark, pages_path, history, snapshot_dir)
    for expected_snapshots in (["jobs_20250106_0601.csv"], []):
        assert (
            ingest.ingest_pages(spark, pages_path, history, snapshot_dir).snapshots
            == expected_snapshots
        )
    assert collect_sorted_rows(
        SnapshotFolder(spark, snapshot_dir).read(), "snapshot_name", "title"
    ) == [
        ("jobs_20250106_0600.csv", "First"),
        ("jobs_20250106_0601.csv", "Second"),
    ]


def test_ingest_after_restore_adds_no_runs(
    spark, tmp_path, landed, history, snapshot_dir
):
    ingest.ingest_pages(spark, landed, history, snapshot_dir)
    run_log_df = make_df(
        spark,
        schemas.SCRAPE_RUNS,
        [{"run_id": 1, "finished_at": MONDAY.replace(hour=9)}],
    )
    snapshots.write_snapshots(History(spark, history).read(), run_log_df, snapshot_dir)

    restored_path = str(tmp_path / "restored")
    quarantine_path = str(tmp_path / "quarantine")
    snapshots.restore_from_folder(
        SnapshotFolder(spark, snapshot_dir), restored_path, quarantine_path
    )
    assert (
        ingest.ingest_pages(spark, landed, restored_path, snapshot_dir).added_runs == []
    )
    assert collect_sorted_rows(
        History(spark, restored_path).read(), "run_id", "title"
    ) == [
        (1, "Analyst"),
        (1, "Intern"),
        (2, "Intern"),
    ]


def test_restore_resolves_external_snapshot_run_ids_from_run_log(
    spark, history, old_snapshots, output
):
    run_log_df = make_df(
        spark, schemas.SCRAPE_RUNS, [{"run_id": 7, "finished_at": MONDAY}]
    )
    snapshots.restore_from_folder(
        SnapshotFolder(spark, old_snapshots), history, output, run_log_df
    )
    assert History(spark, history).run_ids() == [7, 202501130600]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_malformed_record_does_not_affect_other_records(spark, tmp_path, line_end):
    empty_fields = "," * 11
    # The malformed records are synthetic test data.
    expected_outcomes = {
        'cut,Acme,"Dublin, Ire': "malformed",
        f"plain,Acme,Cork{empty_fields}": "restored",
        f'quoted,Acme,"Cork, Ireland"{empty_fields}': "restored",
        f'"ab"cd,Acme,Cork{empty_fields}': "malformed",
        f'x"y,Acme,Cork{empty_fields}': "malformed",
        f'"two{line_end}lines",Acme,Cork{empty_fields}': "restored",
    }
    text = line_end.join([HEADER, *expected_outcomes])
    (tmp_path / SNAPSHOTS[0]).write_text(text, encoding="utf-8-sig", newline="")
    validated_df = validate_records(
        SnapshotFolder(spark, tmp_path).lines(SNAPSHOTS[:1])
    )
    actual = collect_sorted_rows(validated_df, "line_id", "csv_text", "outcome")
    assert [row[1:] for row in actual] == list(expected_outcomes.items())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_record_boundaries_are_preserved_across_input_splits(spark, tmp_path, line_end):
    empty_fields = "," * 13
    multiline_record = f'"é\n""b""\n\nc","d\ne"{empty_fields[1:]}'
    ambiguous_quote_line = f'{empty_fields}"'
    # The malformed records are synthetic test data.
    fragments = [
        f"plain{empty_fields}",
        multiline_record,
        ambiguous_quote_line,
        'cut,"off',
        'x"y',
        "",
    ]
    multi_split_record = '"' + "line\n" * 200 + f'"{empty_fields}'
    text = "\n".join(
        [
            multi_split_record,
            *Random(1).choices(fragments, k=400),
            f"last{empty_fields}",
        ]
    )
    text = text.replace("\n", line_end)
    (tmp_path / SNAPSHOTS[0]).write_text(text, encoding="utf-8-sig", newline="")

    sc, job_group = spark.sparkContext, str(tmp_path)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
            actual = collect_sorted_rows(
                SnapshotFolder(spark, tmp_path).lines(SNAPSHOTS[:1])
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    expected = re.findall(rf"(?!\Z)({RECORD_PATTERN}|[^\n]*?)(?:\r?\n|\Z)", text)
    assert [row[1:] for row in actual] == [
        (SNAPSHOTS[0], record) for record in expected
    ]
    tracker = sc.statusTracker()
    scan_stage_id = min(
        tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group))).stageIds
    )
    assert tracker.getStageInfo(scan_stage_id).numTasks > 10


@pytest.mark.parametrize("renames", [1, 2])
def test_overwrite_interrupted_between_renames_does_not_lose_run(
    spark, history, renames
):
    table = History(spark, history)
    table.put(make_jobs_df(spark, {"title": "old"}))
    with stop_after(renames, "adopt"):
        table.put(make_jobs_df(spark, {"title": "new"}))
    assert collect_sorted_rows(table.read(), "title") == [
        ("old" if renames == 1 else "new",)
    ]
    table.put(make_jobs_df(spark, {"title": "newer"}))
    assert collect_sorted_rows(table.read(), "title") == [("newer",)]


def test_relabel_with_custom_rules_updates_history(spark, history):
    jobs_df = make_jobs_df(spark, {"title": "Chef", "job_type": "Other"})
    maintenance.relabel_history(jobs_df, history)
    custom_rules = Labelling(job_type=KeywordRules({"Cook": ["chef"]}, default="Other"))
    assert (1, "job_type", "Other", "Cook") in collect_sorted_rows(
        maintenance.relabel_history(jobs_df, history, custom_rules)
    )
    assert collect_sorted_rows(History(spark, history).read(), "job_type") == [
        ("Cook",)
    ]
    mtimes_before = get_data_file_mtimes(history)
    maintenance.relabel_history(jobs_df, history, custom_rules)
    assert get_data_file_mtimes(history) == mtimes_before


def test_append_does_not_scan_existing_rows(spark, history):
    ingest.import_history(make_jobs_df(spark, {"id": 40}), history)
    for path in get_data_file_mtimes(history):
        path.write_bytes(b"made up for the test: no longer Parquet")
    assert (
        ingest.append_jobs(make_raw_df(spark, make_raw_row(1, "a", run_id=2)), history)
        == 1
    )
    assert collect_sorted_rows(History(spark, history).read([2]), "id") == [(41,)]


def test_append_supports_history_without_metadata(spark, history):
    make_jobs_df(spark, {"id": 40}).write.partitionBy("run_id").parquet(history)
    ingest.append_jobs(make_raw_df(spark, make_raw_row(1, "a", run_id=2)), history)
    assert collect_sorted_rows(History(spark, history).read(), "id") == [(40,), (41,)]


def test_large_run_is_written_by_multiple_tasks(spark, history, snapshot_dir):
    ids_df = spark.range(6_000, numPartitions=3).withColumn(
        "run_id", lit(1).cast("long")
    )
    jobs_df = ids_df.join(make_jobs_df(spark, {}).drop("id"), "run_id")
    run_log_df = make_df(
        spark, schemas.SCRAPE_RUNS, [{"run_id": 1, "finished_at": MONDAY}]
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"):
        ingest.import_history(jobs_df, history)
        snapshots.write_snapshots(jobs_df, run_log_df, snapshot_dir)
    assert (
        len(get_data_file_mtimes(history)),
        len(get_data_file_mtimes(snapshot_dir)),
    ) == (3, 3)


def test_upsert_writes_only_changed_rows_until_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(results, "CHANGES_PER_VERSION", 2)
    table = maintenance.VacancyTable(spark, output)
    table.add_history(
        make_jobs_df(spark, *({"title": f"T{n}", "company": "Acme"} for n in range(50)))
    )
    mtimes_before = get_data_file_mtimes(output)
    table.upsert(clean_listings(make_raw_df(spark, make_raw_row(1, "t0"))))
    assert mtimes_before.items() <= get_data_file_mtimes(output).items()
    assert (
        spark.read.parquet(
            *map(str, get_data_file_mtimes(output).keys() - mtimes_before)
        ).count()
        == 1
    )

    for title in ("t1", "t1", "fresh"):
        table.upsert(clean_listings(make_raw_df(spark, make_raw_row(1, title))))
    counts_df = table.vacancies().groupBy("seen_in").count()
    assert collect_sorted_rows(counts_df) == [("both", 2), ("new", 1), ("stored", 48)]
    superseded_paths = table.folder.superseded(datetime.now())
    assert len(superseded_paths) == 3 and all(
        Path(path).exists() for path in superseded_paths
    )
    assert table.folder.superseded(datetime.now() - timedelta(days=1)) == []


def test_dashboard_scans_history_twice(spark, history, output, monkeypatch):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    jobs_df = make_jobs_df(spark, {"source": "Board"})
    monkeypatch.setattr(
        publishing,
        "load_jobs",
        lambda *_: jobs_df.mapInArrow(count_scans, jobs_df.schema),
    )
    publishing.refresh_dashboard(spark, history, output)
    assert scan_count.value == 2


def test_reports_ignore_input_columns_named_like_aggregates(spark):
    jobs_df = make_jobs_df(spark, {"company": "Acme"}, {"company": "Acme"})
    extended_df = jobs_df.withColumns(
        {"with_salary": lit("yes"), "total_roles": lit(9)}
    )
    for name in ("top_companies", "source_share"):
        assert collect_sorted_rows(REPORTS[name](extended_df)) == collect_sorted_rows(
            REPORTS[name](jobs_df)
        )
