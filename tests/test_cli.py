"""The command line, through the life of one small history."""

import json
from dataclasses import replace

import pytest

from jobtide.cli import main
from jobtide.plans.maintenance import VacancyTable
from jobtide.sources.folders import Folder
from jobtide.sources.history import History
from jobtide.sources.sites import SITES
from jobtide.sources.tables import TABLES
from tests.support import (
    MONDAY,
    make_job_cards_html,
    make_listing_page,
    make_raw_row,
    collect_sorted_rows,
    write_parquet,
    write_tables,
)

OWN_SITES = [
    replace(site, name="Kitchen Jobs") for site in SITES if site.name == "Board"
]


@pytest.fixture
def jobtide(spark, tmp_path, capsys):
    """Runs a command line, in which ~ is the test's folder, and returns what it printed."""

    def run(line, *more):
        main([word.replace("~", str(tmp_path)) for word in line.split()] + list(more))
        return capsys.readouterr().out

    return run


def test_from_landed_pages_to_answers(spark, tmp_path, jobtide):
    write_tables(
        tmp_path,
        listing_pages=[
            make_listing_page(make_job_cards_html("data intern", "analyst"))
        ],
        raw_listings=[make_raw_row(1, "engineer", run_id=2, source="Network")],
        scrape_runs=[
            {"run_id": 2, "started_at": MONDAY, "finished_at": MONDAY.replace(hour=9)}
        ],
    )
    assert jobtide("manifest").count("https://") == 36
    assert (
        jobtide("manifest --pages ~/listing_pages.parquet --depth 2").count("missing")
        == 3
    )
    landed = "--pages ~/listing_pages.parquet --history ~/h --snapshots ~/s"
    assert "clean_rows=2" in jobtide(f"ingest {landed}")
    jobtide("append --raw ~/raw_listings.parquet --history ~/h")
    assert "Not Specified" in jobtide(f"weekly {landed} --output ~/reports")
    assert "|3 " in jobtide("sql --history ~/h", "SELECT max(id) FROM jobs")
    found = jobtide("search --history ~/h --source Board", "intern|engineer")
    assert (
        "Salary Clean" in found and "Data Intern" in found and "Engineer" not in found
    )

    jobtide("export --history ~/h --output ~/exports --date 2025-02-03")
    assert Folder(spark, tmp_path / "exports").names() == ["listings_20250203.csv"]
    jobtide("vacancies --history ~/h --raw ~/raw_listings.parquet --output ~/vacancies")
    assert VacancyTable(spark, tmp_path / "vacancies").read().count() == 3

    jobtide("snapshot --history ~/h --runs ~/scrape_runs.parquet --snapshots ~/s")
    jobtide("restore --snapshots ~/s --history ~/restored --quarantine ~/q")
    jobtide("relabel --history ~/restored --output ~/relabelled")
    jobtide("import --jobs ~/relabelled --history ~/imported")
    assert collect_sorted_rows(
        History(spark, tmp_path / "imported").read(), "id", "title"
    ) == [
        (1, "Data Intern"),
        (2, "Analyst"),
        (3, "Engineer"),
    ]


def test_streams_and_ready_made_queries(spark, tmp_path, jobtide):
    landing = tmp_path / "raw_listings.parquet"
    write_parquet(
        landing / "1.parquet", TABLES["raw_listings"], [make_raw_row(1, "intern")]
    )
    assert "Internship / Graduate" in jobtide("query classify_job_type --data ~")
    jobtide(
        "stream clean --landing ~/raw_listings.parquet --checkpoint ~/c --output ~/clean"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "clean")), "title"
    ) == [("Intern",)]


def test_missing_data_ends_with_a_message(jobtide):
    with pytest.raises(SystemExit, match="No listings in"):
        jobtide("dashboard --history ~/absent --output ~/out")


def test_the_weekly_cycle_with_a_users_own_rules_and_site(spark, tmp_path, jobtide):
    rules = {"job_type": {"keywords": {"Cook": ["chef"]}, "default": "Service"}}
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    write_tables(
        tmp_path,
        listing_pages=[
            make_listing_page(
                make_job_cards_html("chef", "host"), source="Kitchen Jobs"
            )
        ],
    )
    sites = f"--sites {__name__}:OWN_SITES"
    assert jobtide(f"manifest {sites} --depth 1").count("Kitchen Jobs") == 6
    assert "location=Isle%20of%20Man" in jobtide("manifest --location", "Isle of Man")

    landed = "--pages ~/listing_pages.parquet --history ~/h --snapshots ~/s"
    jobtide(f"weekly {landed} --output ~/reports --rules ~/rules.json {sites}")
    shares = spark.read.parquet(str(tmp_path / "reports" / "job_type_share"))
    assert collect_sorted_rows(shares) == [("Cook", 1, 50.0), ("Service", 1, 50.0)]
    assert jobtide("expired --output ~/reports") == ""
    assert "_superseded" in jobtide("expired --output ~/reports --days 0")
