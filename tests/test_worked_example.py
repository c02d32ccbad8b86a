"""Test cleaning, reports and the dashboard on ten raw rows against hand-calculated results."""

from datetime import datetime

import pytest

from jobtide import schemas
from jobtide.functions.labels import KeywordRules
from jobtide.operators import cleaning, dashboard, reports
from jobtide.operators.dashboard import Facets
from tests.support import (
    make_df,
    make_jobs_df,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
)

RUN_TIMESTAMPS = {
    1: datetime(2024, 12, 23, 6),
    2: datetime(2025, 1, 2, 6),
    3: datetime(2025, 1, 13, 6),
}
RAW_COLUMNS = ("run_id", "title", "company", "location", "salary", "summary", "source")
RAW_ROWS = [
    (
        1,
        "data analyst intern",
        "acme",
        "Dublin 2",
        "€30,000",
        "SQL and Excel",
        "Network",
    ),
    (1, "data analyst intern", "acme", "Cork", "Not specified", "", "Board"),
    (
        1,
        "Senior Data Engineer",
        "ACME",
        "dublin",
        "package",
        "Spark, Python, SQL; hybrid",
        "Board",
    ),
    (1, " ", "acme", "Cork", None, "", "Board"),
    (1, None, "acme", "Cork", None, "", "Board"),
    (1, "BI Developer", None, None, "Competitive", "Power BI, MySQL", "Board"),
    (2, "data analyst intern", "acme", "Dublin 2", None, "SQL and Excel", "Network"),
    (2, "data analyst (remote)", "o'neill", "Waterford", "45k", None, "Board"),
    (2, "DATA ANALYST (REMOTE)", "o'neill", "Remote", "nan", "python", "Network"),
    (3, "Analytics Manager", "birch", "Hybrid", "", "", "Network"),
]
INTERN = "Internship / Graduate"
ANALYST = "Data Analyst"
ENGINEER = "Data Engineer"
BI_CATEGORY = "BI / Visualisation"

# Expected rows for each report, in output order.
EXPECTED_REPORTS = {
    "overview": [(7, 4, 5, RUN_TIMESTAMPS[1], RUN_TIMESTAMPS[3])],
    "source_share": [("Network", 4, 57.1), ("Board", 3, 42.9)],
    "job_type_share": [
        (ANALYST, 2, 28.6),
        (INTERN, 2, 28.6),
        (BI_CATEGORY, 1, 14.3),
        (ENGINEER, 1, 14.3),
        ("Other", 1, 14.3),
    ],
    "top_companies": [
        ("Acme", 3, 2, f"{ENGINEER},{INTERN}"),
        ("O'Neill", 2, 1, ANALYST),
        ("Birch", 1, 1, "Other"),
        ("Not Specified", 1, 1, BI_CATEGORY),
    ],
    "intern_companies": [("Acme", 2, "Data Analyst Intern")],
    "seniority_breadth": [("Acme", 2, "Junior / Entry,Senior")],
    "skill_demand": [
        ("sql", 3, 1),
        ("excel", 2, 2),
        ("python", 2, 2),
        ("power bi", 1, 4),
        ("spark", 1, 4),
    ],
    "intern_skill_demand": [("excel", 2), ("sql", 2)],
    "skill_gap": [("python", 1, 0), ("spark", 1, 0), ("sql", 1, 1), ("excel", 0, 1)],
    "location_share": [
        ("Dublin", 3, 42.9),
        ("Other / Not Specified", 2, 28.6),
        ("Hybrid / Flexible", 1, 14.3),
        ("Remote", 1, 14.3),
    ],
    "work_model_split": [("On-site / Not Specified", 4), ("Remote", 2), ("Hybrid", 1)],
    "salary_disclosure": [("No Salary Listed", 4, 57.1), ("Salary Listed", 3, 42.9)],
    "salary_transparency": [("Acme", 3, 2, 67.0)],
    "daily_trend": [
        (RUN_TIMESTAMPS[1].date(), 3, 3),
        (RUN_TIMESTAMPS[2].date(), 3, 6),
        (RUN_TIMESTAMPS[3].date(), 1, 7),
    ],
    "weekly_change": [
        (BI_CATEGORY, "52", 1, None, None),
        (ANALYST, "00", 2, None, None),
        (ENGINEER, "52", 1, None, None),
        (INTERN, "00", 1, None, None),
        (INTERN, "52", 1, 1, 0),
        ("Other", "02", 1, None, None),
    ],
    "internship_targets": [
        ("Acme", 3, 2, 2, 67.0, 13.0),
        ("O'Neill", 2, 0, 1, 50.0, 5.0),
    ],
    "hiring_rank": [
        (1, "Acme", 3, f"{ENGINEER},{INTERN}"),
        (2, "O'Neill", 2, ANALYST),
        (3, "Birch", 1, "Other"),
        (3, "Not Specified", 1, BI_CATEGORY),
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        make_raw_row(
            seq,
            scraped_at=RUN_TIMESTAMPS[values[0]],
            **dict(zip(RAW_COLUMNS, values, strict=True)),
        )
        for seq, values in enumerate(RAW_ROWS, 1)
    ]
    return make_raw_df(spark, *reversed(rows))


@pytest.fixture(scope="module")
def jobs(spark, raw):
    cleaned_rows = cleaning.clean_listings(raw).collect()
    return make_df(
        spark, schemas.CLEAN_LISTINGS, [row.asDict() for row in cleaned_rows]
    )


@pytest.mark.parametrize(
    "options, kept",
    [
        ({}, [1, 3, 6, 7, 8, 9, 10]),
        ({"normalize_keys": True}, [1, 3, 6, 7, 8, 10]),
        ({"scope": "history"}, [1, 3, 6, 8, 9, 10]),
    ],
)
def test_cleaning_keeps_valid_deduplicated_rows(raw, options, kept):
    cleaned_df = cleaning.clean_listings(raw.repartition(3), **options)
    assert cleaned_df.columns == schemas.CLEAN_LISTINGS.names
    assert collect_sorted_rows(cleaned_df, "ingest_seq") == [(seq,) for seq in kept]


def test_cleaning_rejects_duplicate_and_untitled_rows(raw):
    assert collect_sorted_rows(
        cleaning.rejected_listings(raw), "ingest_seq", "reason", "kept_seq"
    ) == [
        (2, "duplicate", 1),
        (4, "untitled", None),
        (5, "untitled", None),
    ]


def test_labelling_rules_can_be_overridden(raw):
    rules = cleaning.Labelling(
        job_type=KeywordRules({"Builder": ["DEVELOPER"]}, default="-"),
        skills=["MySQL"],
        pay_markers=["competitive"],
    )
    developer_df = cleaning.clean_listings(raw, rules).where("ingest_seq = 6")
    assert collect_sorted_rows(developer_df, *schemas.LABELS.names) == [
        ("Builder", "Mid-Level", "mysql", "Competitive")
    ]


@pytest.mark.parametrize("name", reports.REPORTS)
def test_report(jobs, name):
    assert [
        tuple(row) for row in reports.REPORTS[name](jobs).collect()
    ] == EXPECTED_REPORTS[name]


@pytest.mark.parametrize(
    "report",
    [report for report, summary_fn in reports.SHARED_SUMMARY.items() if summary_fn],
)
def test_report_from_shared_summary(jobs, report):
    summary = reports.SHARED_SUMMARY[report](jobs)
    assert [tuple(row) for row in report(summary).collect()] == EXPECTED_REPORTS[
        report.__name__
    ]


def test_hiring_rank_limit_breaks_ties_by_company_name(jobs):
    assert collect_sorted_rows(
        reports.hiring_rank(jobs, limit=3), "hiring_rank", "company"
    )[-1] == (3, "Birch")


def test_scoring_weights_are_configurable(jobs):
    targets_df = reports.internship_targets(jobs, intern_weight=10, min_roles=3)
    assert collect_sorted_rows(targets_df, "company", "internship_target_score") == [
        ("Acme", 27.0)
    ]


def test_percentages_divide_before_scaling(spark):
    jobs_df = make_jobs_df(
        spark, *[{"salary_clean": "50k"}] * 23, *[{"salary_clean": None}] * 17
    )
    assert collect_sorted_rows(reports.salary_transparency(jobs_df)) == [
        (None, 40, 23, 57.0)
    ]
    assert collect_sorted_rows(reports.salary_disclosure(jobs_df)) == [
        ("Salary Listed", 40, 100.0)
    ]


def test_facets_filter_kpis_but_not_last_updated(jobs):
    assert collect_sorted_rows(dashboard.compute_kpis(jobs)) == [
        (7, 4, 2, 3, 2, "2025-01-13")
    ]
    assert collect_sorted_rows(
        dashboard.compute_kpis(jobs, Facets(source="Board"))
    ) == [(3, 3, 0, 2, 1, "2025-01-13")]
    assert collect_sorted_rows(
        dashboard.compute_kpis(jobs, Facets(source="board"))
    ) == [(0, 0, 0, 0, 0, "2025-01-13")]
    assert collect_sorted_rows(
        dashboard.compute_kpis(jobs.drop("scraped_at")), "last_updated"
    ) == [("N/A",)]


@pytest.mark.parametrize(
    "dataset, expected",
    [
        (dashboard.job_type_counts, [(BI_CATEGORY, 1), (ANALYST, 1)]),
        (dashboard.seniority_counts, [("Mid-Level", 2)]),
        (dashboard.source_counts, [("Board", 2)]),
        (dashboard.company_counts, [("Not Specified", 1), ("O'Neill", 1)]),
        (dashboard.skill_counts, [("all", "power bi", 1)]),
        (dashboard.city_counts, [("Other", 1), ("Waterford", 1)]),
    ],
)
def test_dashboard_dataset_applies_facet_filters(jobs, dataset, expected):
    assert (
        collect_sorted_rows(
            dataset(jobs, Facets(source="Board", seniority="Mid-Level"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "pattern, literal, found",
    [("", False, 7), ("^ACME$", False, 3), ("t (r", True, 2), ("and excel", False, 0)],
)
def test_search(jobs, pattern, literal, found):
    assert dashboard.search_listings(jobs, pattern, literal=literal).count() == found


def test_listing_table_handles_missing_columns(jobs):
    matched_df = dashboard.search_listings(
        jobs.select("salary_clean", "url", "title"), "45K"
    )
    assert dashboard.with_display_headers(matched_df).first().asDict() == {
        "Title": "Data Analyst (Remote)",
        "Salary Clean": "45k",
    }
