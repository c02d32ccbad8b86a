"""Test that sketches stay within error bounds and models beat their baselines on held-out rows."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from jobtide.models.job_type import predict_job_type
from jobtide.models.salary import estimate_salary
from jobtide.models.segments import segment_employers
from jobtide.operators import sketches
from jobtide.queries import estimates
from jobtide.queries import sql_terms as sql
from jobtide.queries.estimates import TRAINING_CUTOFF
from jobtide.sources.tables import read_jobs
from tests.support import (
    assert_rows,
    make_jobs_df,
    read_rows,
    run_sql,
    setting,
    skills_of,
    collect_sorted_rows,
)

LATER_SCRAPE = {"scraped_at": datetime(2025, 10, 1)}


def test_approx_overview(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """
        SELECT ifnull(month, 'all') AS period, count(*) AS total_listings,
            count(DISTINCT company) AS unique_companies, count(DISTINCT title) AS unique_job_titles
        FROM (SELECT *, ifnull(strftime(scraped_at, '%Y-%m'), 'unknown') AS month FROM job_history)
        GROUP BY ROLLUP (month)
        """,
    )
    actual = {
        row.period: row for row in estimates.approx_overview(spark, data_dir).collect()
    }
    assert len(actual) == len(exact_rows)
    for row in exact_rows:
        assert actual[row["period"]].total_listings == row["total_listings"]
        for name in ("unique_companies", "unique_job_titles"):
            assert actual[row["period"]][name] == pytest.approx(row[name], rel=0.02)


def assert_frequent_titles(result_df, exact_counts):
    estimated_counts = dict(collect_sorted_rows(result_df))
    tolerance = exact_counts.total() / 1_000
    assert {
        title for title, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(estimated_counts)
    for title, estimate in estimated_counts.items():
        assert exact_counts[title] >= tolerance
        assert abs(estimate - exact_counts[title]) <= tolerance


def test_approx_frequent_titles(spark, data_dir):
    titles = (row["title"] for row in read_rows(data_dir, "job_history"))
    exact_counts = Counter(title for title in titles if title is not None)
    assert_frequent_titles(
        estimates.approx_frequent_titles(spark, data_dir), exact_counts
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "if(id % 500 = 0, '', if(id % 1100 = 1, 'rare', if(id < 1e5, 'hot', string(id))))"
    jobs_df = spark.range(300_000, numPartitions=5).select(
        expr(title_expr).alias("title")
    )
    exact_counts = Counter(jobs_df.toArrow()["title"].to_pylist())
    assert_frequent_titles(sketches.approx_frequent_titles(jobs_df), exact_counts)


def test_approx_salary_quantiles(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""
        SELECT {sql.REPORT_CITY} AS city, job_type, list(pay ORDER BY pay) AS pays
        FROM {sql.WITH_PAY} WHERE pay NOTNULL GROUP BY ALL
        """,
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_salary_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for group in groups:
        row, salaries = actual[group["city"], group["job_type"]], group["pays"]
        assert row.with_pay == len(salaries)
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:], strict=True):
            assert value in salaries
            assert (
                bisect_left(salaries, value) + 1
                <= (quantile + 0.01) * len(salaries) + 1
            )
            assert (
                bisect_right(salaries, value) >= (quantile - 0.01) * len(salaries) - 1
            )


def test_job_type_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = predict_job_type(read_jobs(spark, sample_dir), TRAINING_CUTOFF)
    labelled_rows = [
        row for row in predictions.rows.collect() if row.job_type is not None
    ]
    accuracy = np.mean(
        [row.job_type == row.predicted_job_type for row in labelled_rows]
    )
    assert (predictions.checked, predictions.score) == (
        len(labelled_rows),
        pytest.approx(accuracy),
    )
    assert accuracy >= predictions.baseline + 0.25


def test_predicts_job_type_for_all_non_training_rows_with_summary(spark, data_dir):
    expected = run_sql(
        data_dir,
        """
        FROM job_history WHERE summary <> ''
            AND (job_type ISNULL OR scraped_at ISNULL OR scraped_at >= '2025-10-01')
        """,
    )
    predictions_df = estimates.predict_job_type(spark, data_dir)
    assert_rows(predictions_df.select("id", "job_type"), expected)
    summary_by_id = {row["id"]: row["summary"] for row in expected}
    prediction_by_summary = {}
    for row in predictions_df.collect():
        assert 0 <= row.confidence <= 1
        assert (
            prediction_by_summary.setdefault(summary_by_id[row.id], row[2:]) == row[2:]
        )


def test_salary_model_beats_mean_baseline(spark, sample_dir):
    predictions = estimate_salary(read_jobs(spark, sample_dir), TRAINING_CUTOFF)
    labelled_rows = [
        row for row in predictions.rows.collect() if row.stated_pay is not None
    ]
    mae = np.mean([abs(row.stated_pay - row.estimated_pay) for row in labelled_rows])
    assert (predictions.checked, predictions.score) == (
        len(labelled_rows),
        pytest.approx(mae),
    )
    assert mae <= 0.4 * predictions.baseline


def test_salary_estimates_do_not_depend_on_partitioning(spark, sample_dir):
    jobs_df = read_jobs(spark, sample_dir)
    original = estimate_salary(jobs_df, TRAINING_CUTOFF)
    with setting(spark, "spark.sql.adaptive.enabled", False):
        repartitioned = estimate_salary(jobs_df.repartition(5), TRAINING_CUTOFF)
    assert repartitioned.score == pytest.approx(original.score)


def test_estimates_plausible_salary_for_all_non_training_rows(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""
        SELECT id, pay AS stated_pay FROM {sql.WITH_PAY}
        WHERE pay ISNULL OR scraped_at ISNULL OR scraped_at >= '2025-10-01'
        """,
    )
    predictions_df = estimates.estimate_salary(spark, data_dir)
    assert_rows(predictions_df.select("id", "stated_pay"), expected)
    assert all(
        10_000 <= row.estimated_pay <= 1_000_000 for row in predictions_df.collect()
    )


def test_held_out_rows_do_not_leak_into_training(spark):
    training_row = {"summary": "tables", "job_type": "A", "salary_clean": "40k"}
    held_out_row = {
        "summary": "🚀",
        "job_type": "B",
        "salary_clean": "90k",
    } | LATER_SCRAPE
    jobs_df = make_jobs_df(spark, training_row, held_out_row)
    assert collect_sorted_rows(predict_job_type(jobs_df, TRAINING_CUTOFF).rows) == [
        (2, "B", "A", 1.0)
    ]
    predictions_df = estimate_salary(jobs_df, TRAINING_CUTOFF).rows
    assert collect_sorted_rows(predictions_df) == [(2, 90_000, pytest.approx(40_000))]


def test_predictions_are_null_without_training_rows(spark):
    jobs_df = make_jobs_df(
        spark, {"summary": "tables", "job_type": "A", "salary_clean": "40k"}
    )
    assert collect_sorted_rows(predict_job_type(jobs_df, date(2020, 1, 1)).rows) == [
        (1, "A", None, None)
    ]
    assert collect_sorted_rows(estimate_salary(jobs_df, date(2020, 1, 1)).rows) == [
        (1, 40_000, None)
    ]


def test_employer_segments(spark, data_dir, sample_dir):
    skills_by_company = defaultdict(list)
    for row in read_rows(data_dir, "job_history"):
        if skills_of(row) and row["company"] not in (None, "Not Specified"):
            skills_by_company[row["company"]].append(skills_of(row))
    members = estimates.employer_segments(spark, data_dir).collect()
    assert {row.company: row.listings for row in members} == {
        company: len(skill_sets)
        for company, skill_sets in skills_by_company.items()
        if len(skill_sets) >= 10
    }
    if not members:
        return

    skill_names = sorted(
        {
            skill
            for skill_sets in skills_by_company.values()
            for skills in skill_sets
            for skill in skills
        }
    )
    profiles = np.array(
        [
            np.mean(
                [
                    [s in skills for s in skill_names]
                    for skills in skills_by_company[m.company]
                ],
                0,
            )
            for m in members
        ]
    )
    segment_ids, assignments = np.unique(
        [row.segment for row in members], return_inverse=True
    )
    centroids = np.array(
        [profiles[assignments == index].mean(0) for index in range(len(segment_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(members)), assignments]
    assert [row.distance for row in members] == pytest.approx(
        assigned_distances, abs=1e-7
    )
    if data_dir == sample_dir:
        assert list(segment_ids) == list(range(6))
        assert np.mean(assigned_distances <= distances.min(1) + 1e-12) >= 0.98
        assert (assigned_distances**2).sum() <= 0.75 * (
            (profiles - profiles.mean(0)) ** 2
        ).sum()


def test_segments_report_size_and_mean_profile(spark):
    company_skills = [
        ("A", "sql"),
        ("A", "sql, dbt"),
        ("B", "sql"),
        ("B", "dbt, sql"),
        ("C", "excel"),
    ]
    jobs_df = make_jobs_df(
        spark,
        *(
            {"company": name, "skills_mentioned": skills}
            for name, skills in company_skills
        ),
    )
    segments_df = segment_employers(jobs_df, segments=2, min_listings=1).segments
    assert collect_sorted_rows(segments_df, "companies", "skill", "mean_share") == [
        (1, "excel", 1.0),
        (2, "dbt", 0.5),
        (2, "sql", 1.0),
    ]


def test_salary_model_learns_rare_employer_effect(spark):
    typical_rows = [
        {"company": f"Firm {n}", "location": location, "salary_clean": "40k"}
        for n in range(600)
        for location in "abc"
    ]
    rare_rows = [
        {"company": "Rare", "location": location, "salary_clean": "90k"}
        for location in "ab"
    ]
    held_out_rows = [{"company": name} | LATER_SCRAPE for name in ("Firm 1", "Rare")]
    predictions_df = estimate_salary(
        make_jobs_df(spark, *typical_rows, *rare_rows, *held_out_rows), TRAINING_CUTOFF
    ).rows
    (_, typical_estimate), (_, rare_estimate) = collect_sorted_rows(
        predictions_df, "id", "estimated_pay"
    )
    assert typical_estimate == pytest.approx(40_000, rel=0.01)
    assert rare_estimate > 55_000


def test_predicts_rarest_of_many_labels(spark):
    common_rows = [
        {"summary": f"word{n}", "job_type": f"Type {n}"} for n in range(200)
    ] * 2
    rare_row = {"summary": "unusual duties", "job_type": "Rarest"}
    predictions_df = predict_job_type(
        make_jobs_df(spark, *common_rows, rare_row, rare_row | LATER_SCRAPE),
        TRAINING_CUTOFF,
    ).rows
    assert collect_sorted_rows(predictions_df, "predicted_job_type") == [("Rarest",)]


@pytest.mark.parametrize("niches", [1, 6])
def test_rarest_of_many_skills_distinguish_segments(spark, niches):
    shared_skills = ", ".join(f"skill {n}" for n in range(128))
    rows = (
        {"company": f"F{n}", "skills_mentioned": f"{shared_skills}, {n % niches}"}
        for n in range(12)
    )
    members = segment_employers(
        make_jobs_df(spark, *rows), min_listings=1
    ).members.collect()
    assert len({row.segment for row in members}) == niches
    assert [row.distance for row in members] == pytest.approx([0] * 12, abs=1e-6)
