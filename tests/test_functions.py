"""Tests for column expressions against known examples and Python's standard library."""

import re
import unicodedata
from datetime import date, datetime, timedelta
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobtide import schemas
from jobtide.functions import dates, labels, pay, skills, text, urls
from tests.support import MONDAY, evaluate_expression

TRICKY_CHARS = "aAbZéÉßǆǅΣσŉª1'-/ \t\n\xa0\x1f ​分🚀+*~%"
TEXT_BATCHES = st.lists(st.text(TRICKY_CHARS, max_size=12), min_size=50, max_size=100)
batch_settings = settings(max_examples=8, deadline=None, database=None)


def assert_expression_results(spark, expression, examples):
    assert (
        dict(
            zip(examples, evaluate_expression(spark, expression, examples), strict=True)
        )
        == examples
    )


@batch_settings
@given(TEXT_BATCHES)
def test_strip_matches_python(spark, values):
    assert evaluate_expression(spark, text.strip, values) == [
        value.strip() for value in values
    ]


@batch_settings
@given(TEXT_BATCHES)
def test_title_case_matches_python(spark, values):
    # Python skips apostrophes when choosing the lowercase sigma form; both forms are valid.
    actual = [
        value.replace("ς", "σ")
        for value in evaluate_expression(spark, text.title_case, values)
    ]
    assert actual == [value.title().replace("ς", "σ") for value in values]


def test_title_case_handles_unicode_3_2_characters(spark):
    assigned_chars = [
        chr(n) for n in range(0x2000) if unicodedata.ucd_3_2_0.category(chr(n)) != "Cn"
    ]
    values = [f"{char}x{char}X" for char in assigned_chars]
    # Unicode 16 added uppercase forms for two of these; Spark has them but older Pythons do not.
    uppercase_overrides = {"ƛ": "\ua7dc", "ɤ": "\ua7cb"}
    expected = [
        uppercase_overrides.get(title[0], title[0]) + title[1:]
        for title in map(str.title, values)
    ]
    assert evaluate_expression(spark, text.title_case, values) == expected


@batch_settings
@given(TEXT_BATCHES)
def test_url_quote_matches_python(spark, values):
    assert evaluate_expression(spark, urls.url_quote, values) == [
        quote(value) for value in values
    ]


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(st.text("abÉ_ .+\\𠀀🚀", max_size=10), min_size=40, max_size=60),
    st.lists(st.text("abé .+\\𠀀🚀", min_size=1, max_size=3), max_size=25, unique=True),
)
def test_extract_whole_phrases_matches_per_phrase_regex(spark, values, phrases):
    expected = [
        [
            p
            for p in phrases
            if re.search(rf"(?<!\w){re.escape(p)}(?!\w)", value.lower())
        ]
        for value in values
    ]
    assert (
        evaluate_expression(
            spark, lambda value: text.extract_whole_phrases(value, phrases), values
        )
        == expected
    )


def test_week_num_matches_strftime(spark):
    timestamps = [
        datetime(1999, 12, 1, 23, 59) + timedelta(days=n) for n in range(11_000)
    ]
    actual = evaluate_expression(spark, dates.week_num, timestamps, schemas.TIME)
    assert actual == [timestamp.strftime("%W") for timestamp in timestamps]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2025, 3, 30, 1, 30)
    assert evaluate_expression(
        spark, dates.hour_start, [dst_gap_time], schemas.TIME
    ) == [dst_gap_time.replace(minute=0)]
    assert evaluate_expression(spark, dates.parse_time, [str(dst_gap_time)]) == [
        dst_gap_time
    ]


@pytest.mark.parametrize(
    "value",
    [
        "2025-02-29 06:00:00",
        "2025-01-06 06:00:60",
        "2025-01-06T06:00:00",
        "0000-01-01 00:00:00",
    ],
)
def test_parse_time_is_strict(spark, value):
    assert evaluate_expression(spark, dates.parse_time, [value]) == [None]


def test_parse_posted_date(spark):
    seen_at = lit(str(MONDAY)).cast("timestamp_ntz")
    examples = {
        " Today": date(2025, 1, 6),
        "30+ days ago": date(2024, 12, 7),
        "1 WEEK AGO": date(2024, 12, 30),
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "posted 3 days ago": None,
    }
    assert_expression_results(
        spark, lambda posted: dates.parse_posted_date(posted, seen_at), examples
    )


def test_classify_job_type(spark):
    examples = {
        "International Analyst": "Internship / Graduate",
        "Data Science Engineer": "Data Scientist",
        "Business Intelligence Engineer": "Data Engineer",
        "BI Analyst": "BI / Visualisation",
        "Head Of Bi": "Other",
        "Analytics Manager": "Other",
        None: "Other",
    }
    assert_expression_results(spark, labels.classify_job_type, examples)


def test_classify_seniority(spark):
    examples = {
        "Senior Internal Auditor": "Junior / Entry",
        "Senior Manager": "Senior",
        "Sr. Analyst": "Senior",
        "Sr Analyst": "Mid-Level",
        "Grad Analyst": "Mid-Level",
        "VP Data": "Manager / Director",
        None: "Mid-Level",
    }
    assert_expression_results(spark, labels.classify_seniority, examples)


def test_dashboard_and_reports_bucket_locations_differently(spark):
    locations = ["Waterford / Remote", "Cork or DUBLIN", "hybrid", "", None]
    assert evaluate_expression(spark, labels.extract_city, locations) == [
        *("Waterford", "Dublin", "Hybrid", "Other", "Not Specified")
    ]
    assert evaluate_expression(spark, labels.location_bucket, locations) == [
        *("Remote", "Dublin", "Hybrid / Flexible", *["Other / Not Specified"] * 2)
    ]


def test_extract_skills_returns_whole_words_in_dictionary_order(spark):
    examples = {
        "Spark, T-SQL, python, SQL": "python, sql, spark",
        "PySpark, MySQL, excellent": "",
        "𠀀sql aws𠀀 🚀gcp🚀": "gcp",
        "filler " * 20_000 + "dbt": "dbt",
        None: "",
    }
    assert_expression_results(spark, skills.extract_skills, examples)


def test_skill_list_parsers(spark):
    skill_lists = ["sql, python,sql, , sql\t"]
    assert evaluate_expression(spark, skills.split_at_separator, skill_lists) == [
        ["sql", "python,sql", "sql\t"]
    ]
    assert evaluate_expression(spark, skills.split_at_commas, skill_lists) == [
        ["sql", "python", "sql", "sql"]
    ]
    assert evaluate_expression(spark, skills.skill_set, skill_lists) == [
        ["python", "sql"]
    ]


def test_clean_salary(spark):
    valid_salaries = {
        " 60K\xa0": "60K",
        "Depends on experience": "Depends on experience",
    }
    assert_expression_results(
        spark,
        pay.clean_salary,
        valid_salaries | dict.fromkeys(["$50", "nan", "", None], "Not specified"),
    )


def test_yearly_pay(spark):
    amounts = {
        "45k-55k": 50_000,
        "€45-55k": 55_000,
        "€32.3K + 10% bonus": 32_300,
        "10,000": 10_000,
    }
    invalid_salaries = [
        "£60,000",
        "€20,000 a month",
        "9999",
        "9" * 400,
        "Not specified",
        None,
    ]
    assert_expression_results(
        spark, pay.yearly_pay, amounts | dict.fromkeys(invalid_salaries)
    )


def test_advert_address(spark):
    examples = {
        "https://x/1#a?b": "https://x/1",
        "http://x?b#a": "http://x",
        "/v/1": None,
    }
    assert_expression_results(spark, urls.advert_address, examples)
