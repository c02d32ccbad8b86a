"""Queries that build the dashboard datasets from `job_history`."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.functions.labels import JUNIOR, extract_city, location_bucket, work_model
from jobtide.operators import dashboard
from jobtide.operators.dashboard import ALL_FACETS, Facets
from jobtide.queries import sql_terms as sql
from jobtide.sources.tables import read_jobs

JUNIOR_ROLES = Facets(seniority=JUNIOR)
SAVED_SEARCH = "power ?bi|^senior.*engineer|SONRAÍ|galway"

_FACET_VALUES = "job_history UNPIVOT (value FOR facet IN (job_type, source, seniority))"
_KPIS = f"""
    count(*) AS total_listings,
    count(DISTINCT company) AS unique_companies,
    count(*) FILTER (jobs.{sql.IS_INTERNSHIP}) AS internship_roles,
    count(*) FILTER ({sql.MAY_HAVE_SALARY}) AS roles_with_salary,
    count(DISTINCT jobs.source) AS sources_scraped
"""

FACET_OPTIONS_SQL = f"""
SELECT unnest(['job_type', 'source', 'seniority']) AS facet, 0 AS position, 'All' AS value
UNION
SELECT facet, (dense_rank() OVER (PARTITION BY facet ORDER BY value))::INT, value
FROM {_FACET_VALUES}
"""


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the job type, source and seniority filters."""
    return dashboard.facet_options(read_jobs(spark, data_dir))


LAST_UPDATED_SQL = (
    "SELECT strftime(max(scraped_at), '%Y-%m-%d') AS last_updated FROM job_history"
)


def last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scrape date."""
    return dashboard.last_updated(read_jobs(spark, data_dir))


KPIS_SQL = f"""
SELECT {_KPIS}, strftime(max(scraped_at), '%Y-%m-%d') AS last_updated FROM job_history AS jobs
"""


def kpis(spark: SparkSession, data_dir: str, facets: Facets = ALL_FACETS) -> DataFrame:
    """Compute the five KPIs and the latest scrape date."""
    return dashboard.compute_kpis(read_jobs(spark, data_dir), facets)


KPIS_ALL_SELECTIONS_SQL = f"""
SELECT if(grouping(jobs.job_type), 'All', nullif(jobs.job_type, 'All')) AS job_type,
    if(grouping(jobs.source), 'All', nullif(jobs.source, 'All')) AS source,
    if(grouping(jobs.seniority), 'All', nullif(jobs.seniority, 'All')) AS seniority,
    {_KPIS}
FROM job_history AS jobs
GROUP BY CUBE (jobs.job_type, jobs.source, jobs.seniority)
HAVING count(*) > 0
    AND (grouping(jobs.job_type) OR jobs.job_type <> 'All')
    AND (grouping(jobs.source) OR jobs.source <> 'All')
    AND (grouping(jobs.seniority) OR jobs.seniority <> 'All')
"""


def kpis_all_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for every combination of the three filters."""
    return dashboard.compute_kpi_cube(read_jobs(spark, data_dir))


FACET_COUNTS_SQL = (
    f"SELECT facet, value, count(*) AS listings FROM {_FACET_VALUES} GROUP BY ALL"
)


def facet_counts(
    spark: SparkSession, data_dir: str, facets: Facets = ALL_FACETS
) -> DataFrame:
    """Count listings per job type, per seniority and per source."""
    return dashboard.facet_counts(read_jobs(spark, data_dir), facets)


def _facet_counts_sql(facet: str, name: str) -> str:
    return f"""
        SELECT value AS {facet}, listings AS {name}
        FROM ({FACET_COUNTS_SQL})
        WHERE facet = '{facet}'
    """


JOB_TYPE_COUNTS_SQL = _facet_counts_sql("job_type", "count")


def job_type_counts(
    spark: SparkSession, data_dir: str, facets: Facets = ALL_FACETS
) -> DataFrame:
    """Return listing counts for the job type chart."""
    return dashboard.job_type_counts(read_jobs(spark, data_dir), facets)


SENIORITY_COUNTS_SQL = _facet_counts_sql("seniority", "count")


def seniority_counts(
    spark: SparkSession, data_dir: str, facets: Facets = ALL_FACETS
) -> DataFrame:
    """Return listing counts for the seniority chart."""
    return dashboard.seniority_counts(read_jobs(spark, data_dir), facets)


SOURCE_COUNTS_SQL = _facet_counts_sql("source", "listings")


def source_counts(
    spark: SparkSession, data_dir: str, facets: Facets = ALL_FACETS
) -> DataFrame:
    """Return listing counts for the source chart."""
    return dashboard.source_counts(read_jobs(spark, data_dir), facets)


def company_counts_sql(condition: str) -> str:
    """Build SQL for the top 20 companies by number of listings matching `condition`."""
    return f"""
        SELECT company, count(*) AS open_roles
        FROM job_history
        WHERE company NOTNULL AND {condition}
        GROUP BY company
        ORDER BY open_roles DESC, company
        LIMIT 20
    """


COMPANY_COUNTS_SQL = company_counts_sql("seniority = 'Junior / Entry'")


def company_counts(
    spark: SparkSession, data_dir: str, facets: Facets = JUNIOR_ROLES
) -> DataFrame:
    """Return the top 20 companies by listings matching `facets` (junior roles by default)."""
    return dashboard.company_counts(read_jobs(spark, data_dir), facets)


SKILL_COUNTS_SQL = f"""
WITH pieces AS (SELECT job_type, unnest({sql.PARSED_SKILLS}) AS skill FROM job_history)
(
    SELECT 'all' AS audience, skill, count(*) AS mentions FROM pieces
    GROUP BY skill ORDER BY mentions DESC, skill LIMIT 15
) UNION ALL (
    SELECT 'intern', skill, count(*) AS mentions FROM pieces WHERE {sql.IS_INTERNSHIP}
    GROUP BY skill ORDER BY mentions DESC, skill LIMIT 15
)
"""


def skill_counts(
    spark: SparkSession, data_dir: str, facets: Facets = ALL_FACETS
) -> DataFrame:
    """Return the top 15 skills overall and for internships."""
    return dashboard.skill_counts(read_jobs(spark, data_dir), facets)


INTERN_SKILL_COUNTS_SQL = f"""
SELECT skill, mentions FROM ({SKILL_COUNTS_SQL}) WHERE audience = 'intern'
"""


def intern_skill_counts(
    spark: SparkSession, data_dir: str, facets: Facets = ALL_FACETS
) -> DataFrame:
    """Return the top 15 skills for the internship skills chart."""
    return dashboard.intern_skill_counts(read_jobs(spark, data_dir), facets)


CITY_COUNTS_SQL = f"""
SELECT {sql.DASHBOARD_CITY} AS city, count(*) AS listings FROM job_history GROUP BY ALL
"""


def city_counts(
    spark: SparkSession, data_dir: str, facets: Facets = ALL_FACETS
) -> DataFrame:
    """Count listings per city."""
    return dashboard.city_counts(read_jobs(spark, data_dir), facets)


CLASSIFY_PLACES_SQL = f"""
SELECT id, location, {sql.DASHBOARD_CITY} AS city, {sql.REPORT_CITY} AS location_bucket,
    {sql.WORK_MODEL} AS work_model
FROM job_history
"""


def classify_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listing's dashboard city, report location bucket and work model."""
    return read_jobs(spark, data_dir).select(
        "id",
        "location",
        extract_city("location").alias("city"),
        location_bucket("location").alias("location_bucket"),
        work_model("title", "summary").alias("work_model"),
    )


BROWSE_LISTINGS_SQL = """
SELECT title AS "Title", company AS "Company", location AS "Location", job_type AS "Job Type",
    seniority AS "Seniority", salary_clean AS "Salary Clean",
    skills_mentioned AS "Skills Mentioned", source AS "Source", posted AS "Posted"
FROM job_history
WHERE seniority = 'Junior / Entry'
"""


def browse_listings(
    spark: SparkSession, data_dir: str, facets: Facets = JUNIOR_ROLES
) -> DataFrame:
    """Return the listings matching `facets` (junior roles by default) with display headers."""
    return dashboard.with_display_headers(
        dashboard.select_browse_columns(read_jobs(spark, data_dir), facets)
    )


_SHOWN = "title, company, location, job_type, seniority, salary_clean, skills_mentioned, source, posted"
SEARCH_LISTINGS_SQL = f"""
SELECT {_SHOWN}
FROM job_history
WHERE list_bool_or([regexp_matches(cell, '{SAVED_SEARCH}', 'i') FOR cell IN [{_SHOWN}]])
"""


def search_listings(
    spark: SparkSession,
    data_dir: str,
    pattern: str = SAVED_SEARCH,
    facets: Facets = ALL_FACETS,
) -> DataFrame:
    """Return the listings where any displayed column matches the regex `pattern`."""
    return dashboard.search_listings(read_jobs(spark, data_dir), pattern, facets)
