"""Test skill analyses that have no SQL equivalent, and the thresholds of those that do."""

from collections import Counter
from datetime import timedelta
from math import comb
from random import Random

import pytest
from pyspark.sql.functions import lower

from jobtide import schemas
from jobtide.operators import skills
from jobtide.operators.discovery import discover_skills
from jobtide.operators.employers import similar_employers
from jobtide.operators.learning_order import skill_learning_order
from jobtide.queries import market
from jobtide.sources.tables import read_jobs, read_table
from tests.support import (
    MONDAY,
    make_df,
    make_jobs_df,
    read_rows,
    skills_of,
    collect_sorted_rows,
)


def compute_greedy_coverage(rows):
    internships = (row for row in rows if row["job_type"] == "Internship / Graduate")
    skill_sets = [required for required in map(skills_of, internships) if required]
    skill_counts = Counter(skill for required in skill_sets for skill in required)
    learned, prev_covered, steps = set(), 0, []
    while len(learned) < len(skill_counts):
        candidates = skill_counts.keys() - learned
        coverage = {
            s: sum(required <= learned | {s} for required in skill_sets)
            for s in candidates
        }
        skill = min(coverage, key=lambda s: (-coverage[s], -skill_counts[s], s))
        learned.add(skill)
        covered = coverage[skill]
        steps.append(
            (
                len(learned),
                skill,
                covered - prev_covered,
                covered,
                covered / len(skill_sets),
            )
        )
        prev_covered = covered
    return steps


def test_learning_order(spark, data_dir):
    expected = compute_greedy_coverage(read_rows(data_dir, "job_history"))
    assert collect_sorted_rows(market.skill_learning_order(spark, data_dir)) == expected


def test_learning_order_matches_reference_when_frequency_and_coverage_disagree(spark):
    rng = Random(8)
    skill_lists = [
        rng.sample("abcdefghijklmnopqrst", rng.randint(1, 5)) for _ in range(150)
    ]
    internship = {"job_type": "Internship / Graduate"}
    rows = [internship | {"skills_mentioned": ",".join(names)} for names in skill_lists]
    assert collect_sorted_rows(
        skill_learning_order(make_jobs_df(spark, *rows))
    ) == compute_greedy_coverage(rows)


def test_min_support_threshold_is_inclusive(spark):
    skill_lists = ["a, b"] * 7 + ["a, c"] * 6 + ["a"] * 337
    jobs_df = make_jobs_df(
        spark, *({"skills_mentioned": skill_list} for skill_list in skill_lists)
    )
    itemsets_df = skills.frequent_skill_sets(jobs_df)
    assert collect_sorted_rows(itemsets_df, "skills", "listings") == [
        ("a", 350),
        ("a, b", 7),
        ("b", 7),
    ]


def test_all_subsets_of_frequent_itemset_are_frequent(spark):
    jobs_df = make_jobs_df(spark, {"skills_mentioned": ", ".join("abcdefg")})
    size_counts = Counter(
        row.set_size for row in skills.frequent_skill_sets(jobs_df).collect()
    )
    assert size_counts == {size: comb(7, size) for size in range(1, 8)}


def test_listing_with_all_skills_does_not_cause_combinatorial_explosion(spark):
    names = [f"skill {n}" for n in range(40)]
    skill_lists = [*names * 3, ", ".join(names)]
    jobs_df = make_jobs_df(
        spark, *({"skills_mentioned": skill_list} for skill_list in skill_lists)
    )
    assert (
        collect_sorted_rows(skills.frequent_skill_sets(jobs_df), "set_size", "listings")
        == [(1, 4)] * 40
    )


@pytest.mark.parametrize(
    "now, weeks_later, is_spike", [(6, 4, True), (5, 4, False), (6, 5, False)]
)
def test_spike_requires_50_percent_share_increase_over_previous_four_weeks(
    spark, now, weeks_later, is_spike
):
    later_week = {"scraped_at": MONDAY + timedelta(weeks=weeks_later)}
    dbt_row = {"skills_mentioned": "dbt"}
    sql_row = {"skills_mentioned": "sql"}
    jobs_df = make_jobs_df(
        spark,
        dbt_row,
        *[sql_row] * 4,
        *[dbt_row | later_week] * now,
        *[sql_row | later_week] * (20 - now),
    )
    weekly_df = skills.skill_spikes(jobs_df).where("skill = 'dbt'")
    assert collect_sorted_rows(weekly_df, "listings", "is_spike") == [
        (1, False),
        (now, is_spike),
    ]


def test_similar_employers_pads_with_zero_similarity_matches_in_name_order(spark):
    profiles = {"Target": "sql", "Zed": "sql", "C": "c", "B": "b", "A": "a"}
    rows = [
        {"company": name, "skills_mentioned": skill} for name, skill in profiles.items()
    ]
    similar_df = similar_employers(make_jobs_df(spark, *rows * 5), limit=3).where(
        "company = 'Target'"
    )
    assert collect_sorted_rows(
        similar_df, "position", "similar_company", "similarity"
    ) == [
        (1, "Zed", 1.0),
        (2, "A", 0.0),
        (3, "B", 0.0),
    ]


def test_discovery_finds_held_out_dictionary_phrases(spark, sample_dir):
    held_out = {
        "snowflake",
        "airflow",
        "kanban",
        "time series",
        "c++",
        "git",
        "rest apis",
        "dbt",
    }
    dictionary_df = read_table(spark, sample_dir, "skill_terms")
    reduced_dictionary_df = dictionary_df.where(~lower("phrase").isin(held_out))
    jobs_df = read_jobs(spark, sample_dir)
    discovered = {
        row.phrase for row in discover_skills(jobs_df, reduced_dictionary_df).collect()
    }
    baseline = {
        row.phrase for row in market.discover_skills(spark, sample_dir).collect()
    }
    assert discovered - baseline == held_out


def test_discovery_classifies_candidates_and_ignores_benefits(spark):
    known_terms = [("SQL", "sql"), ("Power BI", "power bi"), ("python", "python")]
    dictionary_df = make_df(
        spark, schemas.SKILL_TERMS, [{"phrase": p, "skill": s} for p, s in known_terms]
    )
    advert = (
        "We use SQL, Kafka, Python, PowerBI, SQL; advanced SQL and Python. "
        "We offer lunch, a pension, a bike and more."
    )
    summaries = [None, "", ", , ,", *(f"{advert} Ref {n}" for n in (1, 2, 3, 3))]
    discovered_df = discover_skills(
        make_jobs_df(spark, *({"summary": text} for text in summaries)), dictionary_df
    )
    assert collect_sorted_rows(
        discovered_df, "phrase", "kind", "skill", "mentions"
    ) == [
        ("advanced sql", "variant", "sql", 3),
        ("kafka", "new_skill", None, 3),
        ("powerbi", "spelling", "power bi", 3),
    ]


@pytest.mark.parametrize(
    "advert, expected",
    [
        ("Skills: Kafka, SQL, Python and Flink.", ["flink", "kafka"]),
        ("Tools: Python or Apache Beam.", ["apache beam"]),
        (
            "We use SQL, Python daily. We use Python, SQL daily. We use Ray, SQL, Dask daily.",
            ["dask", "ray"],
        ),
    ],
    ids=["both ends", "list of two", "inside a sentence"],
)
def test_discovery_finds_first_and_last_list_items(spark, advert, expected):
    terms = [{"phrase": name, "skill": name} for name in ("sql", "python")]
    jobs_df = make_jobs_df(spark, *({"summary": f"{advert} Ref {n}"} for n in range(3)))
    discovered_df = discover_skills(jobs_df, make_df(spark, schemas.SKILL_TERMS, terms))
    assert collect_sorted_rows(discovered_df, "phrase", "mentions") == [
        (phrase, 3) for phrase in expected
    ]


def test_discovery_excludes_known_dictionary_phrases(spark, data_dir):
    known_phrases = {
        row["phrase"].lower() for row in read_rows(data_dir, "skill_terms")
    }
    assert not known_phrases & {
        row.phrase for row in market.discover_skills(spark, data_dir).collect()
    }
