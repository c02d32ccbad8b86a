"""Test analysis operators on small inputs against hand-calculated results."""

from datetime import date, datetime, timedelta

from pytest import approx

from jobtide import schemas
from jobtide.functions.labels import INTERNSHIP, JUNIOR, SENIOR
from jobtide.operators import (
    audits,
    cleaning,
    dashboard,
    employers,
    pay,
    skills,
    trends,
    vacancies,
)
from tests.support import (
    MONDAY,
    make_df,
    make_jobs_df,
    make_listing_page,
    create_pages_df,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
)


def make_listing(title, day_offset=0, **others):
    scraped_at = MONDAY + timedelta(day_offset)
    return {"title": title, "company": "Acme", "scraped_at": scraped_at} | others


def date_at_offset(day_offset):
    return MONDAY.date() + timedelta(day_offset)


def asking(stored, **others):
    return {"skills_mentioned": stored} | others


def test_vacancy_spell_splits_when_gap_exceeds_21_days(spark):
    jobs_df = make_jobs_df(
        spark,
        make_listing("A"),
        make_listing("A", 21),
        make_listing("B"),
        make_listing("B", 22),
        make_listing("C", 1),
    )
    spells_df = vacancies.vacancy_spells(jobs_df).drop("company")
    assert collect_sorted_rows(spells_df) == [
        ("A", 1, date_at_offset(0), date_at_offset(21), 2, 22, True),
        ("B", 1, date_at_offset(0), date_at_offset(0), 1, 1, False),
        ("B", 2, date_at_offset(22), date_at_offset(22), 1, 1, True),
        ("C", 1, date_at_offset(1), date_at_offset(1), 1, 1, True),
    ]


def test_survival_includes_every_week_and_censors_open_spells(spark):
    overrides = {"job_type": "As stored"}
    sightings = [("Intern", 0), ("B", 0), ("B", 14), ("C", 0), ("C", 15), ("Open", 60)]
    jobs_df = make_jobs_df(
        spark, *(make_listing(*sighting, **overrides) for sighting in sightings)
    )
    assert collect_sorted_rows(vacancies.vacancy_survival(jobs_df)) == [
        ("As stored", 1, 4, 1, 0.75),
        ("As stored", 2, 2, 0, 0.75),
        ("As stored", 3, 2, 2, 0.0),
    ]


def test_source_lead(spark):
    board_rows = [make_listing("A", 0), make_listing("B", 2), make_listing("Own", 0)]
    network_rows = [make_listing("A", 3), make_listing("A", 9), make_listing("B", 2)]
    rows = [row | {"source": "Board"} for row in board_rows] + [
        row | {"source": "Net"} for row in network_rows
    ]
    assert collect_sorted_rows(vacancies.source_lead(make_jobs_df(spark, *rows))) == [
        ("Board", 1, 2, 2, 0.0),
        ("Net", 0, 2, 1, 1.5),
    ]


def test_churn_skips_weeks_without_runs(spark):
    jobs_df = make_jobs_df(
        spark,
        make_listing("A"),
        make_listing("B"),
        make_listing("A", 14),
        make_listing("B", 21),
        make_listing("C", 21),
    )
    assert collect_sorted_rows(vacancies.vacancy_churn(jobs_df)) == [
        (date_at_offset(0), 2, 2, 0, 0, 0),
        (date_at_offset(14), 1, 0, 1, 0, 1),
        (date_at_offset(21), 2, 1, 0, 1, 1),
    ]


def test_first_sighting_uses_earliest_non_null_timestamp(spark):
    undated_row = make_listing("A", scraped_at=None)
    jobs_df = make_jobs_df(
        spark,
        undated_row,
        make_listing("A", 7, run_id=2),
        make_listing("A"),
        make_listing("A"),
    )
    assert collect_sorted_rows(
        vacancies.first_sightings(jobs_df), "id", "sightings", "runs_seen"
    ) == [(3, 4, 2)]


def test_quartiles_are_interpolated(spark):
    salaries = ["30k", "40k", "50k", "70k", "per review", "Not specified"]
    jobs_df = make_jobs_df(spark, *({"salary_clean": salary} for salary in salaries))
    assert collect_sorted_rows(pay.salary_benchmarks(jobs_df)) == [
        (None, None, 6, 5, 4, 37_500, 45_000, 55_000)
    ]


def test_pay_premium_is_computed_within_roles(spark):
    jobs_df = make_jobs_df(
        spark,
        asking("sql", salary_clean="30k", seniority=JUNIOR),
        asking("dbt", salary_clean="50k", seniority=JUNIOR),
        asking("aws", salary_clean="90k", seniority=SENIOR),
    )
    assert collect_sorted_rows(pay.skill_pay_premium(jobs_df)) == [
        ("aws", 1, 90_000, 0.0),
        ("dbt", 1, 50_000, 0.25),
        ("sql", 1, 30_000, -0.25),
    ]


def test_pay_changes_excludes_zero_net_change(spark):
    offers = [
        ("A", 0, "40k"),
        ("A", 7, "50k"),
        ("B", 0, "40k"),
        ("B", 7, "45k"),
        ("B", 9, "40k"),
    ]
    jobs_df = make_jobs_df(
        spark,
        *(
            make_listing(title, day_offset, salary_clean=salary)
            for title, day_offset, salary in offers
        ),
    )
    assert collect_sorted_rows(pay.pay_changes(jobs_df)) == [
        ("A", "Acme", date_at_offset(0), 40_000, date_at_offset(7), 50_000, 0.25)
    ]


def test_run_counts_as_appended_twice_only_if_all_rows_are_duplicated(spark):
    duplicated_rows = [make_listing(title, run_id=1) for title in "ABAB"]
    jobs_df = make_jobs_df(
        spark, *duplicated_rows, *(make_listing(title, run_id=2) for title in "AAB")
    )
    assert collect_sorted_rows(audits.count_stored_duplicates(jobs_df)) == [
        (1, 4, 2, 2),
        (2, 3, 1, 1),
    ]


def test_search_yield(spark):
    other_term = {"search_term": "bi"}
    other_source = {"source": "Network"}
    raw_df = make_raw_df(
        spark,
        *(make_raw_row(seq, title) for seq, title in enumerate("aabc")),
        make_raw_row(7, "a", **other_term),
        make_raw_row(8, "b", **other_source),
    )
    assert collect_sorted_rows(audits.search_yield(raw_df)) == [
        ("Board", "bi", 1, 1, 0, 0, 1),
        ("Board", "data", 4, 3, 3, 1, 2),
        ("Network", "data", 1, 1, 0, 0, 0),
    ]


def test_field_coverage_counts_duplicate_rows_once(spark):
    locations = [(1, None), (2, " "), (3, "Ireland"), (4, "Cork"), (4, "Cork")]
    raw_df = make_raw_df(
        spark,
        *(make_raw_row(seq, "a", location=location) for seq, location in locations),
    )
    coverage_df = audits.field_coverage(raw_df).where("field = 'location'")
    assert collect_sorted_rows(coverage_df) == [
        (1, "Board", "location", 4, 1, 1, 1, 0.25)
    ]


def test_reconcile_runs_reports_each_state(spark):
    run_log = [
        {"run_id": n, "finished_at": None if n == 4 else MONDAY} for n in range(1, 6)
    ]
    states_df = audits.reconcile_runs(
        make_df(spark, schemas.SCRAPE_RUNS, run_log),
        create_pages_df(
            spark, make_listing_page("", run_id=2), make_listing_page("", run_id=2)
        ),
        make_raw_df(spark, make_raw_row(1, "a"), make_raw_row(1, "a", run_id=3)),
        make_jobs_df(spark, {}),
    )
    assert collect_sorted_rows(states_df.drop("started_at")) == [
        (1, 0, 1, 1, "stored"),
        (2, 1, 0, 0, "pending"),
        (3, 0, 1, 0, "pending"),
        (4, 0, 0, 0, "unfinished"),
        (5, 0, 0, 0, "no_data"),
    ]


def test_dedup_normalized_merges_case_and_whitespace_variants(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row(5, "ANALYST"),
        make_raw_row(2, " analyst"),
        make_raw_row(2, " analyst"),
    )
    assert collect_sorted_rows(
        cleaning.dedup_normalized(raw_df), "title", "ingest_seq", "sightings"
    ) == [("Analyst", 2, 2)]


def test_weekly_change_calendar_fills_missing_weeks_with_zero(spark):
    jobs_df = make_jobs_df(
        spark, make_listing("A", -7), make_listing("B", -7), make_listing("A", 7)
    )
    assert collect_sorted_rows(
        trends.weekly_change_calendar(jobs_df).drop("job_type")
    ) == [
        (date(2024, 12, 30), 2, None, None),
        (date_at_offset(0), 0, 2, -2),
        (date_at_offset(7), 1, 0, 1),
    ]


def test_forecast_ignores_missing_weeks(spark):
    rows = [
        make_listing("A"),
        make_listing("A", 1),
        *(make_listing(title, 14) for title in "ABC"),
    ]
    jobs_df = make_jobs_df(spark, *(row | {"job_type": "T"} for row in rows))
    assert collect_sorted_rows(
        trends.forecast_weekly_demand(jobs_df, weeks_ahead=2)
    ) == [
        ("T", date_at_offset(21), 2, approx(1), approx(4)),
        ("T", date_at_offset(28), 2, approx(1), approx(5)),
    ]


def test_location_weekly_share(spark):
    cork_rows = [
        make_listing(title, location="Cork") for title in ("Remote A", "Hybrid B")
    ]
    jobs_df = make_jobs_df(
        spark,
        *cork_rows,
        make_listing("C", 6, location="Dublin"),
        make_listing("D", 7, location="Cork"),
    )
    assert collect_sorted_rows(trends.location_weekly_share(jobs_df)) == [
        (date_at_offset(0), "Cork", 2, 1, 1, 1, 66.7),
        (date_at_offset(0), "Dublin", 1, 0, 0, 1, 33.3),
        (date_at_offset(7), "Cork", 1, 0, 0, 1, 100.0),
    ]


def test_hiring_streak_spans_year_boundary(spark):
    months = [(2024, 9), (2024, 11), (2024, 12), (2024, 12), (2025, 1)]
    rows = (
        make_listing("A", job_type=INTERNSHIP, scraped_at=datetime(*month, 15))
        for month in months
    )
    streaks_df = employers.intern_hiring_streaks(make_jobs_df(spark, *rows))
    assert collect_sorted_rows(streaks_df) == [("Acme", 4, 3, date(2024, 11, 1))]


def test_skill_pair_confidence_and_lift(spark):
    jobs_df = make_jobs_df(spark, *map(asking, ["a, b", "a", "c", "c", ""]))
    assert collect_sorted_rows(skills.skill_pairs(jobs_df)) == [
        ("a", "b", 1, 0.5, 2.0),
        ("b", "a", 1, 1.0, 2.0),
    ]


def test_skill_gap_between_senior_and_junior_roles(spark):
    senior_rows = [asking(skill_list, seniority=SENIOR) for skill_list in ("a, b", "a")]
    jobs_df = make_jobs_df(
        spark, *senior_rows, asking("b", seniority=JUNIOR), asking("c")
    )
    assert collect_sorted_rows(skills.skill_gap_counts(jobs_df)) == [
        ("a", 2, 0, 1.0, 0.0, 1.0),
        ("b", 1, 1, 0.5, 1.0, -0.5),
    ]


def test_skill_demand_by_role_keeps_ties_at_max_rank(spark):
    jobs_df = make_jobs_df(spark, *map(asking, ["a, b, c", "a, b, c", "a, d", "a"]))
    top_skills_df = skills.skill_demand_by_role(jobs_df, max_rank=2).drop(
        "job_type", "seniority"
    )
    assert collect_sorted_rows(top_skills_df) == [
        ("a", 4, 1.0, 1),
        ("b", 2, 0.5, 2),
        ("c", 2, 0.5, 2),
    ]


def test_intern_skill_counts_include_repeated_mentions(spark):
    jobs_df = make_jobs_df(
        spark, asking("sql,dbt, sql", job_type=INTERNSHIP), asking("aws")
    )
    assert collect_sorted_rows(dashboard.intern_skill_counts(jobs_df)) == [
        ("dbt", 1),
        ("sql", 2),
    ]


def test_kpi_cube_covers_all_facet_combinations(spark):
    jobs_df = make_jobs_df(
        spark,
        {
            "company": "A",
            "source": "Board",
            "salary_clean": "40k",
            "job_type": INTERNSHIP,
        },
        {"company": "A", "source": "Net", "salary_clean": "Not specified"},
    )
    assert collect_sorted_rows(dashboard.compute_kpi_cube(jobs_df)) == [
        ("All", "All", "All", 2, 1, 1, 1, 2),
        ("All", "Board", "All", 1, 1, 1, 1, 1),
        ("All", "Net", "All", 1, 1, 0, 0, 1),
        (INTERNSHIP, "All", "All", 1, 1, 1, 1, 1),
        (INTERNSHIP, "Board", "All", 1, 1, 1, 1, 1),
    ]
