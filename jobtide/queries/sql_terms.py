"""DuckDB SQL fragments shared across queries."""

_SPACE = r"[\t-\r\x1c-\x1f\x85\pZ]"
_BOUNDARY = r"[^\pL\pN_]"

IS_INTERNSHIP = "job_type = 'Internship / Graduate'"
HAS_SALARY = "salary_clean <> 'Not specified'"
MAY_HAVE_SALARY = "salary_clean IS DISTINCT FROM 'Not specified'"
WEEK_START = "date_trunc('week', scraped_at)::DATE"


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def normalize_name_sql(expr: str) -> str:
    """Build SQL that trims `expr` and converts it to title case."""
    tokens = (
        rf"regexp_extract_all({strip_sql(expr)}, '(?s)[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|.')"
    )
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def mark_word_boundaries_sql(expr: str) -> str:
    """Build SQL that lowercases `expr` and marks word boundaries with X for whole-word matching."""
    return rf"'X' || regexp_replace(lower({expr}), '{_BOUNDARY}', 'X\0X', 'g') || 'X'"


def _first_matching_label_sql(expr: str, patterns: dict[str, str], default: str) -> str:
    label_exprs = (
        f"if(regexp_matches(lower({expr}), '{pattern}'), '{label}', NULL)"
        for label, pattern in patterns.items()
    )
    return f"coalesce({', '.join(label_exprs)}, '{default}')"


def _patterns_from_names(names: str) -> dict[str, str]:
    return {name: name.lower() for name in names.split()}


# Label expressions using the default keywords, locations, skills and salary markers.
JOB_TYPE = _first_matching_label_sql(
    "title",
    {
        "Internship / Graduate": "intern|grad|placement",
        "Data Scientist": "scientist|science",
        "Data Engineer": "engineer",
        "BI / Visualisation": "bi |business intelligence|power bi|tableau",
        "Data Analyst": "analyst",
    },
    "Other",
)
SENIORITY = _first_matching_label_sql(
    "title",
    {
        "Junior / Entry": "intern|junior|graduate|entry|jr|placement",
        "Senior": r"senior|sr\.|lead|principal|head|staff",
        "Manager / Director": "manager|director|vp|chief",
    },
    "Mid-Level",
)
REPORT_CITY = _first_matching_label_sql(
    "location",
    _patterns_from_names("Dublin Cork Limerick Galway Remote")
    | {"Hybrid / Flexible": "hybrid"},
    "Other / Not Specified",
)
DASHBOARD_CITY = _first_matching_label_sql(
    "location",
    _patterns_from_names("Dublin Cork Limerick Galway Waterford Remote Hybrid")
    | {"Other": ""},
    "Not Specified",
)
WORK_MODEL = _first_matching_label_sql(
    "title || concat(' ', summary)",
    _patterns_from_names("Remote Hybrid"),
    "On-site / Not Specified",
)
_SKILLS = (
    "python, sql, power bi, tableau, excel, machine learning, azure, aws, gcp, dbt, airflow, "
    "pandas, scikit-learn, tensorflow, pytorch, snowflake, databricks, spark"
)
SKILLS_MENTIONED = f"""array_to_string(
    [
        [skill FOR skill IN split('{_SKILLS}', ', ') IF contains(advert, {mark_word_boundaries_sql("skill")})]
        FOR advert IN [{mark_word_boundaries_sql("summary")}]
    ][1],
    ', '
)"""
SALARY_CLEAN = f"""if(
    regexp_matches(lower(salary), '€|£|k|per|year|annual|000'),
    {strip_sql("salary")},
    'Not specified'
)"""

PARSED_SKILLS = f"""[
    skill FOR skill IN [{strip_sql("piece")} FOR piece IN split(skills_mentioned, ',')]
    IF skill <> ''
]"""

# History rows that mention at least one skill, with a deduplicated `skills` array.
WITH_SKILLS = f"""(
    FROM (SELECT *, list_distinct({PARSED_SKILLS}) AS skills FROM job_history) WHERE len(skills) > 0
)"""

# History rows with the annual salary parsed into `pay`.
WITH_PAY = r"""(
    SELECT *, (list_min(amounts) + list_max(amounts)) / 2 AS pay
    FROM (
        SELECT *, [
            amount FOR amount IN [
                rtrim(number, 'k')::DOUBLE * if(number LIKE '%k', 1000, 1)
                FOR number IN regexp_extract_all(pay_text, '\d+(\.\d+)?k?')
            ]
            IF amount BETWEEN 1e4 AND 1e6
                AND NOT regexp_matches(pay_text, '[£$]|hour|day|week|month')
        ] AS amounts
        FROM (SELECT *, replace(lower(salary_clean), ',', '') AS pay_text FROM job_history)
    )
)"""

# Deduplicated raw listings with a non-blank title. Null companies default to 'Not specified'.
LISTINGS_WITH_TITLE = f"""(
    SELECT DISTINCT * REPLACE (ifnull(company, 'Not specified') AS company)
    FROM raw_listings
    WHERE {strip_sql("title")} <> ''
)"""

# History rows with a non-null title, company and scrape timestamp.
SIGHTINGS = """(
    FROM job_history WHERE title NOTNULL AND company NOTNULL AND scraped_at NOTNULL
)"""

LISTING_COLUMNS = (
    "title, company, location, salary, summary, posted, url, source, search_term, scraped_at, "
    "job_type, seniority, skills_mentioned, salary_clean"
)
