"""Data collection queries: request manifests, page extraction and ingestion audits."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import audits, extraction, manifests
from jobtide.queries import sql_terms as sql
from jobtide.sources.sites import BOARD, NETWORK
from jobtide.sources.tables import read_table, repartition_small_scan


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "listing_pages"), *extraction.PAGE_KEY
    )


REQUEST_MANIFEST_SQL = """
SELECT term_idx, search_term, source, page_no, if(
    source = 'Network',
    format('https://network.example/jobs/search/?keywords={}&location=Ireland&start={}',
        term, 25 * (page_no - 1)),
    format('https://board.example/ShowResults.aspx?Keywords={}&Location=101&Page={}&SortType=date',
        term, page_no)
) AS url
FROM (
    SELECT *, unnest([1, 2, 3]) AS page_no, replace(url_encode(search_term), '%2F', '/') AS term
    FROM (SELECT *, unnest(['Network', 'Board']) AS source FROM search_terms)
)
"""


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of result pages to request for `search_terms`."""
    return manifests.request_manifest(read_table(spark, data_dir, "search_terms"))


def refetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests still pending after fetch failures or an interrupted run."""
    terms = read_table(spark, data_dir, "search_terms")
    return manifests.refetch_manifest(_pages(spark, data_dir), terms)


def select_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the advert cards from all landed pages."""
    return extraction.select_cards(_pages(spark, data_dir))


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successfully fetched pages that precede each search's first empty page."""
    return extraction.filter_usable_pages(_pages(spark, data_dir))


def extract_network_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from the networking site's pages."""
    return extraction.extract_listings(_pages(spark, data_dir), NETWORK).drop("summary")


def extract_board_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from the job board's pages, with salaries and absolute URLs."""
    return extraction.extract_listings(_pages(spark, data_dir), BOARD).drop("summary")


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both sites' listings into one raw feed, in collection order."""
    return extraction.combine_sources(_pages(spark, data_dir))


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, failures, cards and listings at page, search and run level."""
    return audits.ingest_stats(_pages(spark, data_dir))


FETCH_HEALTH_SQL = """
SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS pages,
    count(*) - count(status) AS no_response,
    count(*) FILTER (status BETWEEN 400 AND 599) AS http_errors,
    (no_response + http_errors) / count(*) AS failure_share
FROM (SELECT DISTINCT * EXCLUDE html FROM listing_pages)
GROUP BY source, hour_start
"""


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fetch failure counts and rates per source and hour."""
    return audits.fetch_health(read_table(spark, data_dir, "listing_pages"))


PENDING_RUNS_SQL = """
WITH known AS (
    SELECT run_id FROM scrape_runs UNION SELECT run_id FROM listing_pages
    UNION SELECT run_id FROM raw_listings UNION SELECT run_id FROM job_history
), counted AS (
    SELECT run_id, started_at, finished_at,
        (SELECT count(DISTINCT (term_idx, source, page_no)) FROM listing_pages
            WHERE run_id = known.run_id) AS landed_pages,
        (SELECT count(DISTINCT ingest_seq) FROM raw_listings
            WHERE run_id = known.run_id) AS landed_listings,
        (SELECT count(*) FROM job_history WHERE run_id = known.run_id) AS stored_rows
    FROM known LEFT JOIN scrape_runs USING (run_id)
)
SELECT * EXCLUDE finished_at, CASE
    WHEN stored_rows > 0 THEN 'stored'
    WHEN landed_pages > 0 OR landed_listings > 0 THEN 'pending'
    WHEN finished_at ISNULL THEN 'unfinished'
    ELSE 'no_data'
END AS state
FROM counted
"""


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every known run, showing which still need ingesting after a restart."""
    table_names = ("scrape_runs", "listing_pages", "raw_listings", "job_history")
    return audits.reconcile_runs(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


FIELD_COVERAGE_SQL = f"""
WITH cells AS (
    SELECT run_id, source, field, {sql.strip_sql("content")} AS bare
    FROM (SELECT DISTINCT * FROM raw_listings) UNPIVOT INCLUDE NULLS (
        content FOR field IN (title, company, location, salary, summary, posted, url)
    )
)
SELECT run_id, source, field, count(*) AS listings,
    count(*) - count(bare) AS null_rows,
    count(*) FILTER (bare = '') AS blank_rows,
    count(*) FILTER (
        field IN ('company', 'salary') AND bare = 'Not specified'
        OR field = 'location' AND bare = 'Ireland'
    ) AS default_rows,
    (listings - null_rows - blank_rows - default_rows) / listings AS filled_share
FROM cells
GROUP BY run_id, source, field
"""


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each raw listing field, per run and source."""
    return audits.field_coverage(read_table(spark, data_dir, "raw_listings"))


SEARCH_YIELD_SQL = f"""
WITH finds AS (
    SELECT source, search_term, (run_id, title, company) AS advert,
        ingest_seq = min(ingest_seq) OVER same AS is_first,
        count(DISTINCT (source, search_term)) OVER same AS searches,
        count(DISTINCT source) OVER same AS sources
    FROM {sql.LISTINGS_WITH_TITLE}
    WINDOW same AS (PARTITION BY run_id, title, company)
)
SELECT source, search_term, count(*) AS listings, count(DISTINCT advert) AS adverts,
    count(*) FILTER (is_first) AS found_first,
    count(DISTINCT advert) FILTER (searches = 1) AS only_here,
    count(DISTINCT advert) FILTER (sources = 1) AS only_source
FROM finds
GROUP BY ALL
"""


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's total and exclusive adverts to identify redundant searches."""
    return audits.search_yield(read_table(spark, data_dir, "raw_listings"))


STORED_REPEATS_SQL = """
SELECT run_id, sum(copies)::BIGINT AS stored_rows, stored_rows - count(*) AS repeated_rows,
    min(copies) AS times_appended
FROM (SELECT * EXCLUDE id, count(*) AS copies FROM job_history GROUP BY ALL)
GROUP BY run_id
"""


def stored_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per stored run to detect runs that were appended more than once."""
    return audits.count_stored_duplicates(read_table(spark, data_dir, "job_history"))
