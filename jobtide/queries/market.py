"""Job market queries over `job_history`: trends, skills and pay."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import discovery, learning_order, pay, skills, trends
from jobtide.queries import sql_terms as sql
from jobtide.sources.tables import read_jobs, read_table

WEEKLY_CHANGE_CALENDAR_SQL = f"""
WITH dated AS (
    SELECT job_type, {sql.WEEK_START} AS week FROM job_history WHERE scraped_at NOTNULL
), calendar AS (
    SELECT job_type, unnest(
        (SELECT generate_series(min(week), max(week), INTERVAL 7 DAYS) FROM dated)
    )::DATE AS week_start
    FROM (SELECT DISTINCT job_type FROM dated)
), counted AS (
    SELECT calendar.*, count(week) AS listings
    FROM calendar LEFT JOIN dated
        ON dated.job_type IS NOT DISTINCT FROM calendar.job_type AND week = week_start
    GROUP BY ALL
)
SELECT now.*, earlier.listings AS prev_week, now.listings - earlier.listings AS week_on_week_change
FROM counted AS now LEFT JOIN counted AS earlier
    ON earlier.job_type IS NOT DISTINCT FROM now.job_type
    AND earlier.week_start = now.week_start - 7
"""


def weekly_change_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-on-week change in listings per job type, zero-filling missing weeks."""
    return trends.weekly_change_calendar(read_jobs(spark, data_dir))


LOCATION_WEEKLY_SHARE_SQL = f"""
SELECT {sql.WEEK_START} AS week_start, {sql.REPORT_CITY} AS city, count(*) AS listings,
    count(*) FILTER ({sql.WORK_MODEL} = 'Remote') AS remote_listings,
    count(*) FILTER ({sql.WORK_MODEL} = 'Hybrid') AS hybrid_listings,
    count(DISTINCT company) AS companies,
    round(listings * 100 / sum(listings) OVER (PARTITION BY week_start), 1) AS pct
FROM job_history
WHERE scraped_at NOTNULL
GROUP BY week_start, city
"""


def location_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's weekly share of listings."""
    return trends.location_weekly_share(read_jobs(spark, data_dir))


FORECAST_WEEKLY_DEMAND_SQL = f"""
WITH demand AS (
    SELECT job_type, {sql.WEEK_START} AS week, count(DISTINCT (title, company)) AS y,
        max(week) OVER () AS latest, (week - latest) / 7 AS x
    FROM {sql.SIGHTINGS}
    WHERE job_type NOTNULL
    GROUP BY job_type, week
), fitted AS (
    SELECT job_type, latest, count(*) AS weeks_fitted, covar_pop(x, y) / var_pop(x) AS slope,
        avg(x) AS mean_x, avg(y) AS mean_y, unnest([1, 2, 3, 4]) AS ahead
    FROM demand
    GROUP BY job_type, latest
    HAVING count(*) >= 2
)
SELECT job_type, latest + 7 * ahead AS week_start, weeks_fitted, slope,
    mean_y + slope * (ahead - mean_x) AS forecast
FROM fitted
"""


def forecast_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per job type for the next four weeks using a linear trend."""
    return trends.forecast_weekly_demand(read_jobs(spark, data_dir))


SKILL_GAP_COUNTS_SQL = f"""
WITH used AS (
    SELECT skills, seniority = 'Senior' AS is_senior
    FROM {sql.WITH_SKILLS}
    WHERE seniority IN ('Senior', 'Junior / Entry')
), counted AS (
    SELECT skill, count(*) FILTER (is_senior) AS senior_listings,
        count(*) FILTER (NOT is_senior) AS junior_listings
    FROM (SELECT is_senior, unnest(skills) AS skill FROM used)
    GROUP BY skill
), shares AS (
    SELECT *,
        senior_listings / (SELECT nullif(count(*), 0) FROM used WHERE is_senior) AS senior_share,
        junior_listings / (SELECT nullif(count(*), 0) FROM used WHERE NOT is_senior) AS junior_share
    FROM counted
)
SELECT *, senior_share - junior_share AS gap FROM shares
"""


def skill_gap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each skill's share of senior and junior listings."""
    return skills.skill_gap_counts(read_jobs(spark, data_dir))


SKILL_DEMAND_BY_ROLE_SQL = f"""
SELECT job_type, seniority, skill, count(*) AS listings, count(*) / role_rows AS share,
    rank() OVER (PARTITION BY job_type, seniority ORDER BY count(*) DESC) AS demand_rank
FROM (
    SELECT job_type, seniority, unnest(skills) AS skill,
        count(*) OVER (PARTITION BY job_type, seniority) AS role_rows
    FROM {sql.WITH_SKILLS}
)
GROUP BY job_type, seniority, skill, role_rows
QUALIFY demand_rank <= 5
"""


def skill_demand_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five skills per job type and seniority level."""
    return skills.skill_demand_by_role(read_jobs(spark, data_dir))


SKILL_SPIKES_SQL = f"""
WITH used AS (
    SELECT skills, {sql.WEEK_START} AS week FROM {sql.WITH_SKILLS} WHERE scraped_at NOTNULL
), counted AS (
    SELECT skill, week_start,
        count(*) FILTER (week = week_start AND skill IN skills) AS listings,
        count(*) FILTER (week = week_start) AS week_rows,
        count(*) FILTER (week < week_start AND skill IN skills) AS earlier_listings,
        count(*) FILTER (week < week_start) AS earlier_rows
    FROM (SELECT DISTINCT unnest(skills) AS skill, week AS week_start FROM used)
        JOIN used ON week BETWEEN week_start - 28 AND week_start
    GROUP BY ALL
)
SELECT skill, week_start, listings, listings / week_rows AS share,
    earlier_listings / nullif(earlier_rows, 0) AS baseline_share,
    earlier_rows > 0 AND listings >= 5
        AND 2 * listings * earlier_rows >= 3 * earlier_listings * week_rows AS is_spike
FROM counted
"""


def skill_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly demand per skill and flag spikes."""
    return skills.skill_spikes(read_jobs(spark, data_dir))


SKILL_PAIRS_SQL = f"""
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS skill_rows
    FROM (SELECT id, unnest(skills) AS skill, count(*) OVER () AS used_rows FROM {sql.WITH_SKILLS})
)
SELECT one.skill, other.skill AS with_skill, count(*) AS listings,
    listings / max(one.skill_rows) AS confidence,
    confidence / max(other.skill_rows / other.used_rows) AS lift
FROM mentions AS one JOIN mentions AS other ON other.id = one.id AND other.skill <> one.skill
GROUP BY one.skill, other.skill
"""


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, confidence and lift for skill pairs."""
    return skills.skill_pairs(read_jobs(spark, data_dir))


FREQUENT_SKILL_SETS_SQL = f"""
WITH RECURSIVE subsets AS (
    SELECT skills AS offered, [unnest(skills)] AS chosen FROM {sql.WITH_SKILLS}
    UNION ALL
    SELECT offered, list_append(chosen, unnest([skill FOR skill IN offered IF skill > chosen[-1]]))
    FROM subsets
)
SELECT array_to_string(chosen, ', ') AS skills, len(chosen)::INT AS set_size, count(*) AS listings,
    count(*) / (SELECT count(*) FROM {sql.WITH_SKILLS}) AS support
FROM subsets
GROUP BY chosen
HAVING 50 * count(*) >= (SELECT count(*) FROM {sql.WITH_SKILLS})
"""


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of skills with at least 2% support."""
    return skills.frequent_skill_sets(read_jobs(spark, data_dir))


def skill_learning_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill learning order that qualifies for the most internships soonest."""
    return learning_order.skill_learning_order(read_jobs(spark, data_dir))


def discover_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skills and spellings that appear in adverts but are missing from `skill_terms`."""
    skill_terms = read_table(spark, data_dir, "skill_terms")
    return discovery.discover_skills(read_jobs(spark, data_dir), skill_terms)


SALARY_BENCHMARKS_SQL = f"""
SELECT job_type, seniority, count(*) AS listings,
    count(*) FILTER ({sql.HAS_SALARY}) AS with_salary, count(pay) AS with_pay,
    quantile_cont(pay, 0.25) AS pay_p25, median(pay) AS pay_median,
    quantile_cont(pay, 0.75) AS pay_p75
FROM {sql.WITH_PAY}
GROUP BY ALL
"""


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary disclosure counts and annual salary quartiles per job type and seniority."""
    return pay.salary_benchmarks(read_jobs(spark, data_dir))


SKILL_PAY_PREMIUM_SQL = f"""
SELECT skill, count(*) AS listings, avg(pay) AS mean_pay, sum(pay) / sum(role_mean) - 1 AS premium
FROM (
    SELECT unnest(skills) AS skill, pay,
        avg(pay) OVER (PARTITION BY job_type, seniority) AS role_mean
    FROM {sql.WITH_SKILLS} JOIN (SELECT id, pay FROM {sql.WITH_PAY} WHERE pay NOTNULL) USING (id)
)
GROUP BY skill
"""


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's pay premium relative to the mean for the same job type and seniority."""
    return pay.skill_pay_premium(read_jobs(spark, data_dir))


PAY_CHANGES_SQL = f"""
SELECT title, company,
    min(scraped_at)::DATE AS first_day, first(pay ORDER BY scraped_at, id) AS first_pay,
    max(scraped_at)::DATE AS last_day, last(pay ORDER BY scraped_at, id) AS last_pay,
    last_pay / first_pay - 1 AS change
FROM {sql.WITH_PAY} SEMI JOIN {sql.SIGHTINGS} USING (id)
WHERE pay NOTNULL
GROUP BY title, company
HAVING first_pay <> last_pay
"""


def pay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vacancies whose latest advertised pay differs from their earliest."""
    return pay.pay_changes(read_jobs(spark, data_dir))
