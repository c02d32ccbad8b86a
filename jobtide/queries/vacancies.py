"""Queries that track vacancies and employers over time in `job_history`."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import employers, vacancies
from jobtide.queries import sql_terms as sql
from jobtide.queries.reports import INTERNSHIP_TARGETS_SQL
from jobtide.sources.tables import read_jobs

FIRST_SIGHTINGS_SQL = """
SELECT DISTINCT ON (title, company)
    title, company, id, run_id, scraped_at, source, location, job_type,
    count(*) OVER vacancy AS sightings, count(DISTINCT run_id) OVER vacancy AS runs_seen
FROM job_history
WINDOW vacancy AS (PARTITION BY title, company)
ORDER BY scraped_at NULLS LAST, id
"""


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by title and company, keeping the earliest record."""
    return vacancies.first_sightings(read_jobs(spark, data_dir))


VACANCY_SPELLS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT title, company, scraped_at::DATE AS day FROM {sql.SIGHTINGS}
), starts AS (
    SELECT *, row_number() OVER (PARTITION BY title, company ORDER BY day) AS spell_no
    FROM seen ANTI JOIN seen AS earlier
        ON earlier.title = seen.title AND earlier.company = seen.company
        AND seen.day - earlier.day BETWEEN 1 AND 21
)
SELECT title, company, spell_no, min(day) AS first_day, max(day) AS last_day,
    count(*) AS days_seen, max(day) - min(day) + 1 AS days_open,
    (SELECT max(day) FROM seen) - max(day) <= 21 AS still_open
FROM seen ASOF JOIN starts USING (title, company, day)
GROUP BY title, company, spell_no
"""


def vacancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vacancy into posting periods to show durations and reposts."""
    return vacancies.vacancy_spells(read_jobs(spark, data_dir))


VACANCY_SURVIVAL_SQL = f"""
WITH spells AS (
    SELECT DISTINCT ON (title, company, spell_no)
        job_type, (days_open + 6) // 7 AS weeks, still_open
    FROM ({VACANCY_SPELLS_SQL}) JOIN job_history USING (title, company)
    WHERE scraped_at::DATE = last_day
    ORDER BY scraped_at DESC, id DESC
), steps AS (
    SELECT job_type, week, count(*) AS at_risk,
        count(*) FILTER (weeks = week AND NOT still_open) AS closed
    FROM (SELECT *, unnest(generate_series(1, weeks)) AS week FROM spells)
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY job_type ORDER BY week) AS open_share
FROM steps
"""


def vacancy_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of vacancies still open after each week by job type (Kaplan-Meier)."""
    return vacancies.vacancy_survival(read_jobs(spark, data_dir))


SOURCE_LEAD_SQL = f"""
WITH firsts AS (
    SELECT title, company, source, min(scraped_at::DATE) AS day
    FROM {sql.SIGHTINGS}
    WHERE source NOTNULL
    GROUP BY ALL
), compared AS (
    SELECT source, day, (
        SELECT min(day) FROM firsts AS other
        WHERE title = firsts.title AND company = firsts.company AND source <> firsts.source
    ) AS elsewhere
    FROM firsts
)
SELECT source, count(*) - count(elsewhere) AS exclusive, count(elsewhere) AS shared,
    count(*) FILTER (day <= elsewhere) AS shown_first,
    avg(greatest(day - elsewhere, 0)) FILTER (elsewhere NOTNULL) AS mean_lag_days
FROM compared
GROUP BY source
"""


def source_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sources by exclusive vacancies and how often they list shared vacancies first."""
    return vacancies.source_lead(read_jobs(spark, data_dir))


VACANCY_CHURN_SQL = f"""
WITH seen AS (
    SELECT DISTINCT (title, company) AS vacancy, {sql.WEEK_START} AS week_start,
        dense_rank() OVER (ORDER BY {sql.WEEK_START}) AS nth
    FROM {sql.SIGHTINGS}
), marked AS (
    SELECT *, nth = min(nth) OVER (PARTITION BY vacancy) AS is_first,
        (vacancy, nth - 1) IN (SELECT (vacancy, nth) FROM seen) AS was_there,
        (vacancy, nth + 1) IN (SELECT (vacancy, nth) FROM seen) AS stays
    FROM seen
)
SELECT week_start, count(*) AS vacancies, count(*) FILTER (is_first) AS opened,
    count(*) FILTER (was_there) AS continued,
    count(*) FILTER (NOT is_first AND NOT was_there) AS returned,
    lag(count(*) FILTER (NOT stays), 1, 0) OVER (ORDER BY week_start) AS closed
FROM marked
GROUP BY week_start
"""


def vacancy_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, continued, returned and closed vacancies per week."""
    return vacancies.vacancy_churn(read_jobs(spark, data_dir))


POSTING_DATES_SQL = rf"""
SELECT id, posted, CASE
    WHEN said SIMILAR TO '\d{{4}}-\d\d-\d\d' THEN TRY_CAST(said AS DATE)
    WHEN said = 'today' THEN seen
    WHEN said = 'yesterday' THEN seen - 1
    WHEN said SIMILAR TO '\d{{1,3}}\+? (day|week)s? ago'
        THEN seen - regexp_extract(said, '\d+')::INT * if(said LIKE '%week%', 7, 1)
END AS posted_date, (seen - posted_date)::INT AS age_days
FROM (
    SELECT id, posted, lower({sql.strip_sql("posted")}) AS said, scraped_at::DATE AS seen
    FROM job_history
)
"""


def posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's `posted` text into a date and an age in days."""
    return vacancies.posting_dates(read_jobs(spark, data_dir))


def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to a vacancy cluster, linking reposts and title changes."""
    return vacancies.vacancy_clusters(read_jobs(spark, data_dir))


def employer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name to its canonical spelling."""
    return employers.cluster_employer_names(read_jobs(spark, data_dir))


def merged_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 employers by listing count after merging name variants."""
    return employers.merged_top_companies(read_jobs(spark, data_dir))


INTERN_HIRING_STREAKS_SQL = f"""
WITH RECURSIVE active AS (
    SELECT DISTINCT company, date_trunc('month', scraped_at)::DATE AS month
    FROM job_history
    WHERE {sql.IS_INTERNSHIP} AND company NOTNULL AND scraped_at NOTNULL
), streaks AS (
    SELECT company, month AS since, 1::BIGINT AS length FROM active
    UNION ALL
    SELECT company, since, length + 1
    FROM streaks JOIN active USING (company)
    WHERE date_diff('month', since, month) = length
)
SELECT company, count(DISTINCT since) AS active_months, max(length) AS longest_streak,
    last(since ORDER BY length, since) AS streak_start
FROM streaks
GROUP BY company
"""


def intern_hiring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's active month count and longest monthly streak for internships."""
    return employers.intern_hiring_streaks(read_jobs(spark, data_dir))


SIMILAR_EMPLOYERS_SQL = f"""
WITH mentioned AS (
    SELECT company, flatten(list(skills)) AS mentions,
        (SELECT list_distinct(flatten(list(skills))) FROM {sql.WITH_SKILLS}) AS vocabulary
    FROM {sql.WITH_SKILLS}
    WHERE company NOTNULL
    GROUP BY company
    HAVING count(*) >= 5
), profiles AS MATERIALIZED (
    SELECT company,
        [len([1 FOR mention IN mentions IF mention = skill]) FOR skill IN vocabulary] AS counts
    FROM mentioned
), scored AS (
    SELECT target.company, other.company AS similar_company,
        round(list_cosine_similarity(target.counts::DOUBLE[], other.counts::DOUBLE[]), 6)
            AS similarity
    FROM profiles AS target JOIN profiles AS other ON other.company <> target.company
    WHERE target.company IN (SELECT company FROM ({INTERNSHIP_TARGETS_SQL}))
)
SELECT company, similar_company,
    (row_number() OVER (PARTITION BY company ORDER BY similarity DESC, similar_company))::INT
        AS position,
    similarity
FROM scored
QUALIFY position <= 10
"""


def similar_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shortlisted company's top 10 matches by cosine similarity of skill counts."""
    return employers.similar_employers(read_jobs(spark, data_dir))
