"""Queries that write a history table, snapshots or a derived table and return the stored data."""

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.operators.cleaning import clean_listings
from jobtide.plans import ingest, maintenance, snapshots
from jobtide.queries import sql_terms as sql
from jobtide.queries.cleaning import CLEAN_LISTINGS_SQL
from jobtide.sources.csv_files import SnapshotFolder
from jobtide.sources.history import History
from jobtide.sources.scratch import create_scratch_path
from jobtide.sources.tables import read_jobs, read_table, table_path

INGESTED_COLUMNS = ("run_id", *schemas.CARD_ORIGIN.names, *schemas.LISTING.names)

# The listing columns after a CSV round trip.
THROUGH_CSV = """
    nullif(COLUMNS('^(title|company|location|salary)$'), ''),
    ifnull(summary, '') AS summary,
    nullif(COLUMNS('^(posted|url|source|search_term)$'), ''),
    date_trunc('second', scraped_at) AS scraped_at,
    nullif(COLUMNS('^(job_type|seniority)$'), ''),
    ifnull(skills_mentioned, '') AS skills_mentioned,
    nullif(salary_clean, '') AS salary_clean
"""


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest `listing_pages` and return the resulting history with its card lineage columns."""
    scratch_path = create_scratch_path(spark)
    pages_path = table_path(data_dir, "listing_pages")
    ingest.ingest_pages(
        spark, pages_path, f"{scratch_path}/history", f"{scratch_path}/snapshots"
    )
    return History(spark, f"{scratch_path}/history").read().select(*INGESTED_COLUMNS)


APPEND_JOBS_SQL = f"""
FROM job_history
UNION ALL
SELECT (SELECT ifnull(max(id), 0) FROM job_history)
        + row_number() OVER (ORDER BY run_id, ingest_seq),
    run_id, {sql.LISTING_COLUMNS}
FROM ({CLEAN_LISTINGS_SQL})
WHERE run_id NOT IN (SELECT run_id FROM job_history)
"""


def append_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new runs from `raw_listings` to a copy of `job_history` and return the result."""
    history_path = f"{create_scratch_path(spark)}/history"
    ingest.import_history(read_jobs(spark, data_dir), history_path)
    ingest.append_jobs(read_table(spark, data_dir, "raw_listings"), history_path)
    return snapshots.load_jobs(spark, history_path)


WRITE_SNAPSHOTS_SQL = f"""
WITH written AS (
    SELECT DISTINCT ON (snapshot_name)
        run_id, strftime(finished_at, 'jobs_%Y%m%d_%H%M.csv') AS snapshot_name
    FROM scrape_runs SEMI JOIN job_history USING (run_id)
    WHERE finished_at NOTNULL
    ORDER BY finished_at DESC, run_id DESC
)
SELECT snapshot_name, {THROUGH_CSV} FROM job_history JOIN written USING (run_id)
"""


def write_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CSV snapshots for the finished runs in `job_history` and read them back."""
    snapshots_path = create_scratch_path(spark)
    runs = read_table(spark, data_dir, "scrape_runs")
    snapshots.write_snapshots(read_jobs(spark, data_dir), runs, snapshots_path)
    return SnapshotFolder(spark, snapshots_path).read()


_FIELD = r'("(?:[^"]|"")*"|[^,"\r\n]*)'
_CHECKED_RECORDS = rf"""(
    WITH split AS (
        SELECT line_id, file_name,
            csv_text SIMILAR TO '({_FIELD},){{13}}{_FIELD}' AS is_whole,
            [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(csv_text || ',', '{_FIELD},', 1)
            ] AS f
        FROM snapshot_lines
        WHERE file_name LIKE '%.csv'
            AND csv_text NOT IN ('', replace('{sql.LISTING_COLUMNS}', ' ', ''))
    ), named AS (
        SELECT *, f[1] AS title, f[2] AS company, f[3] AS location, f[4] AS salary,
            f[5] AS summary, f[6] AS posted, f[7] AS url, f[8] AS source, f[9] AS search_term,
            if(f[10] SIMILAR TO '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d',
                try_strptime(f[10], '%Y-%m-%d %H:%M:%S'), NULL) AS scraped_at,
            f[11] AS job_type, f[12] AS seniority, f[13] AS skills_mentioned, f[14] AS salary_clean
        FROM split
    )
    SELECT line_id, file_name, CASE
        WHEN NOT is_whole THEN 'malformed'
        WHEN f[10] <> '' AND scraped_at ISNULL THEN 'bad_time'
        ELSE 'restored'
    END AS outcome, {THROUGH_CSV}
    FROM named
)"""

LOAD_JOBS_SQL = f"""
SELECT {sql.LISTING_COLUMNS}
FROM {_CHECKED_RECORDS}
WHERE outcome <> 'malformed'
    AND file_name = (SELECT max(file_name) FROM snapshot_lines WHERE file_name LIKE '%.csv')
"""


def load_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the latest snapshot, the fallback when no history table exists."""
    return snapshots.load_jobs(
        spark, None, read_table(spark, data_dir, "snapshot_lines")
    )


RESTORE_HISTORY_SQL = f"""
FROM {_CHECKED_RECORDS} WHERE outcome = 'restored'
UNION ALL BY NAME
SELECT line_id, file_name, outcome FROM {_CHECKED_RECORDS} WHERE outcome <> 'restored'
"""


def restore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a history table from `snapshot_lines` and return each record's outcome."""
    scratch_path = create_scratch_path(spark)
    lines = read_table(spark, data_dir, "snapshot_lines")
    return snapshots.restore_history(
        lines, f"{scratch_path}/history", f"{scratch_path}/quarantine"
    )


RELABEL_HISTORY_SQL = f"""
FROM (
    SELECT id, unnest(['job_type', 'seniority', 'skills_mentioned', 'salary_clean']) AS field,
        unnest([job_type, seniority, skills_mentioned, salary_clean]) AS old_value,
        unnest([{sql.JOB_TYPE}, {sql.SENIORITY}, {sql.SKILLS_MENTIONED}, {sql.SALARY_CLEAN}])
            AS new_value
    FROM job_history
)
WHERE old_value IS DISTINCT FROM new_value
"""


def relabel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel a copy of `job_history` using the current rules and return the changed labels."""
    return maintenance.relabel_history(
        read_jobs(spark, data_dir), f"{create_scratch_path(spark)}/history"
    )


UPSERT_VACANCIES_SQL = f"""
WITH sightings AS (
    SELECT *, id AS place, false AS is_new FROM {sql.SIGHTINGS}
    UNION ALL BY NAME
    SELECT *, ingest_seq AS place, true AS is_new FROM ({CLEAN_LISTINGS_SQL})
)
SELECT DISTINCT ON (title, company)
    title, company, min(scraped_at) OVER vacancy AS first_seen, scraped_at AS last_seen,
    location, salary_clean, url,
    CASE WHEN bool_and(is_new) OVER vacancy THEN 'new'
        WHEN bool_or(is_new) OVER vacancy THEN 'both'
        ELSE 'stored' END AS seen_in
FROM sightings
WINDOW vacancy AS (PARTITION BY title, company)
ORDER BY scraped_at DESC, is_new DESC, run_id DESC, place DESC
"""


def upsert_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned `raw_listings` into a vacancy table built from `job_history` and return it."""
    table = maintenance.VacancyTable(spark, create_scratch_path(spark))
    table.add_history(read_jobs(spark, data_dir))
    table.upsert(clean_listings(read_table(spark, data_dir, "raw_listings")))
    return table.vacancies()
