"""The seventeen job market reports built from `job_history`."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import reports
from jobtide.queries import sql_terms as sql
from jobtide.sources.tables import read_jobs

_PERCENT_OF_ALL = "round(count(*) * 100 / (SELECT count(*) FROM job_history), 1)"
_MENTIONS = """(
    FROM (SELECT *, trim(unnest(split(skills_mentioned, ', ')), ' ') AS skill FROM job_history)
    WHERE skill <> ''
)"""


def company_metrics_sql(history: str = "job_history") -> str:
    """Build a subquery that aggregates `history` into the per-company metrics used by reports."""
    return f"""(
        SELECT company, count(*) AS roles,
            count(*) FILTER ({sql.IS_INTERNSHIP}) AS internships,
            count(*) FILTER ({sql.HAS_SALARY}) AS salaried,
            count(DISTINCT job_type) AS type_count,
            string_agg(DISTINCT job_type, ',' ORDER BY job_type) AS type_list,
            round(salaried / roles * 100) AS openness,
            3 * internships + 2 * type_count + round(openness / 20) AS score
        FROM {history}
        GROUP BY company
    )"""


OVERVIEW_SQL = """
SELECT count(*) AS total_listings,
    count(DISTINCT company) AS unique_companies, count(DISTINCT title) AS unique_job_titles,
    min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped
FROM job_history
"""


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts and the scrape time range of the job history."""
    return reports.overview(read_jobs(spark, data_dir))


SOURCE_SHARE_SQL = f"""
SELECT source, count(*) AS total_listings, {_PERCENT_OF_ALL} AS pct_of_total
FROM job_history
GROUP BY source
"""


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of listings per source."""
    return reports.source_share(read_jobs(spark, data_dir))


JOB_TYPE_SHARE_SQL = f"""
SELECT job_type, count(*) AS total, {_PERCENT_OF_ALL} AS pct FROM job_history GROUP BY job_type
"""


def job_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of listings per job type."""
    return reports.job_type_share(read_jobs(spark, data_dir))


TOP_COMPANIES_SQL = f"""
SELECT company, roles AS open_roles, type_count AS role_types, type_list AS types_hiring
FROM {company_metrics_sql()}
ORDER BY roles DESC, company NULLS FIRST
LIMIT 20
"""


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by listing count, with their job types."""
    return reports.top_companies(read_jobs(spark, data_dir))


INTERN_COMPANIES_SQL = f"""
SELECT company, count(*) AS intern_roles,
    string_agg(DISTINCT title, ',' ORDER BY title) AS intern_titles
FROM job_history
WHERE {sql.IS_INTERNSHIP}
GROUP BY company
ORDER BY intern_roles DESC, company NULLS FIRST
LIMIT 20
"""


def intern_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by internship listing count, with their internship titles."""
    return reports.intern_companies(read_jobs(spark, data_dir))


SENIORITY_BREADTH_SQL = """
SELECT company, len(found) AS seniority_levels, array_to_string(list_sort(found), ',') AS levels
FROM (SELECT company, list_distinct(list(seniority)) AS found FROM job_history GROUP BY company)
WHERE len(found) >= 2
ORDER BY len(found) DESC, company NULLS FIRST
LIMIT 20
"""


def seniority_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by number of distinct seniority levels."""
    return reports.seniority_breadth(read_jobs(spark, data_dir))


SKILL_DEMAND_SQL = f"""
SELECT *, rank() OVER (ORDER BY mentions DESC) AS demand_rank
FROM (SELECT skill, count(*) AS mentions FROM {_MENTIONS} GROUP BY skill)
ORDER BY demand_rank, skill
LIMIT 20
"""


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 skills, ranked by mention count."""
    return reports.skill_demand(read_jobs(spark, data_dir))


INTERN_SKILL_DEMAND_SQL = f"""
SELECT skill, count(*) AS mentions
FROM {_MENTIONS}
WHERE {sql.IS_INTERNSHIP}
GROUP BY skill
ORDER BY mentions DESC, skill
LIMIT 15
"""


def intern_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 skills by mention count in internship listings."""
    return reports.intern_skill_demand(read_jobs(spark, data_dir))


SKILL_GAP_SQL = f"""
SELECT skill, bool_or(seniority = 'Senior')::BIGINT AS senior_demand,
    bool_or(seniority = 'Junior / Entry')::BIGINT AS junior_demand
FROM {_MENTIONS}
GROUP BY skill
HAVING senior_demand + junior_demand > 0
ORDER BY senior_demand DESC, skill
LIMIT 20
"""


def skill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether skills appear in senior listings, junior listings or both."""
    return reports.skill_gap(read_jobs(spark, data_dir))


LOCATION_SHARE_SQL = f"""
SELECT {sql.REPORT_CITY} AS city, count(*) AS listings, {_PERCENT_OF_ALL} AS pct
FROM job_history
GROUP BY city
"""


def location_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of listings per city."""
    return reports.location_share(read_jobs(spark, data_dir))


WORK_MODEL_SPLIT_SQL = f"""
SELECT {sql.WORK_MODEL} AS work_model, count(*) AS listings FROM job_history GROUP BY ALL
"""


def work_model_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by work model: remote, hybrid or on-site."""
    return reports.work_model_split(read_jobs(spark, data_dir))


SALARY_DISCLOSURE_SQL = f"""
SELECT if({sql.MAY_HAVE_SALARY}, 'Salary Listed', 'No Salary Listed') AS salary_transparency,
    count(*) AS listings, {_PERCENT_OF_ALL} AS pct
FROM job_history
GROUP BY salary_transparency
"""


def salary_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of listings with and without a salary."""
    return reports.salary_disclosure(read_jobs(spark, data_dir))


SALARY_TRANSPARENCY_SQL = f"""
SELECT company, roles AS total_roles, salaried AS roles_with_salary,
    openness AS salary_transparency_pct
FROM {company_metrics_sql()}
WHERE roles >= 3
ORDER BY openness DESC, company NULLS FIRST
LIMIT 20
"""


def salary_transparency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by salary disclosure rate."""
    return reports.salary_transparency(read_jobs(spark, data_dir))


DAILY_TREND_SQL = """
SELECT DISTINCT scrape_date, count(*) OVER (PARTITION BY scrape_date) AS new_listings,
    count(*) OVER (ORDER BY scrape_date NULLS FIRST) AS cumulative_total
FROM (SELECT scraped_at::DATE AS scrape_date FROM job_history)
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily listing counts with a running total."""
    return reports.daily_trend(read_jobs(spark, data_dir))


WEEKLY_CHANGE_SQL = """
SELECT *, listings - prev_week AS week_on_week_change
FROM (
    SELECT job_type, strftime(scraped_at, '%W') AS week_num, count(*) AS listings,
        lag(count(*)) OVER (PARTITION BY job_type ORDER BY week_num NULLS FIRST) AS prev_week
    FROM job_history
    GROUP BY job_type, week_num
)
"""


def weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in listing count by job type and week number."""
    return reports.weekly_change(read_jobs(spark, data_dir))


def shortlist_sql(history: str) -> str:
    """Build the internship shortlist query over `history`."""
    return f"""
        SELECT company, roles AS total_roles, internships AS intern_roles,
            type_count AS role_diversity, openness AS salary_transparency,
            score AS internship_target_score
        FROM {company_metrics_sql(history)}
        WHERE roles >= 2
        ORDER BY score DESC, company NULLS FIRST
        LIMIT 20
    """


INTERNSHIP_TARGETS_SQL = shortlist_sql("job_history")


def internship_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by internship target score."""
    return reports.internship_targets(read_jobs(spark, data_dir))


HIRING_RANK_SQL = f"""
SELECT rank() OVER (ORDER BY roles DESC) AS hiring_rank, company, roles AS total_listings,
    type_list AS role_types
FROM {company_metrics_sql()}
ORDER BY hiring_rank, company NULLS FIRST
LIMIT 25
"""


def hiring_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 companies, ranked by listing count."""
    return reports.hiring_rank(read_jobs(spark, data_dir))
