"""Queries that clean and label `raw_listings`."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.functions import labels, pay, skills
from jobtide.operators import cleaning, matching
from jobtide.operators.cleaning import LISTING_KEY
from jobtide.queries import sql_terms as sql
from jobtide.sources.tables import read_table, repartition_small_scan


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


DEDUP_LISTINGS_SQL = f"""
SELECT DISTINCT ON (run_id, title, company) * FROM {sql.LISTINGS_WITH_TITLE} ORDER BY ingest_seq
"""


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop untitled listings and deduplicate the rest per run, without normalising their text."""
    return cleaning.dedup_titled_adverts(_read_raw_listings(spark, data_dir))


_TIDIED = f"""* REPLACE (
    {sql.normalize_name_sql("title")} AS title,
    {sql.normalize_name_sql("company")} AS company,
    {sql.strip_sql("ifnull(location, 'Ireland')")} AS location
)"""
NORMALIZE_LISTINGS_SQL = f"SELECT {_TIDIED} FROM raw_listings"


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the title, company and location of each raw listing."""
    return cleaning.normalize_location(
        cleaning.normalize_names(_read_raw_listings(spark, data_dir))
    )


CLEAN_LISTINGS_SQL = f"""
SELECT *, {sql.JOB_TYPE} AS job_type, {sql.SENIORITY} AS seniority,
    {sql.SKILLS_MENTIONED} AS skills_mentioned, {sql.SALARY_CLEAN} AS salary_clean
FROM (SELECT {_TIDIED} FROM ({DEDUP_LISTINGS_SQL}))
"""


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate, normalise and label each run's listings."""
    return cleaning.clean_listings(_read_raw_listings(spark, data_dir))


CLASSIFY_JOB_TYPE_SQL = f"""
SELECT run_id, ingest_seq, title, {sql.JOB_TYPE} AS job_type FROM raw_listings
"""


def classify_job_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw listing's job type from its title."""
    job_type = labels.classify_job_type("title").alias("job_type")
    return _read_raw_listings(spark, data_dir).select(*LISTING_KEY, "title", job_type)


CLASSIFY_SENIORITY_SQL = f"""
SELECT run_id, ingest_seq, title, {sql.SENIORITY} AS seniority FROM raw_listings
"""


def classify_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw listing's seniority from its title."""
    seniority = labels.classify_seniority("title").alias("seniority")
    return _read_raw_listings(spark, data_dir).select(*LISTING_KEY, "title", seniority)


EXTRACT_SKILLS_SQL = f"""
SELECT run_id, ingest_seq, {sql.SKILLS_MENTIONED} AS skills_mentioned FROM raw_listings
"""


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract known skills from each raw listing's summary."""
    skills_mentioned = skills.extract_skills("summary").alias("skills_mentioned")
    return _read_raw_listings(spark, data_dir).select(*LISTING_KEY, skills_mentioned)


CLEAN_SALARY_SQL = f"""
SELECT run_id, ingest_seq, salary, {sql.SALARY_CLEAN} AS salary_clean FROM raw_listings
"""


def clean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its salary text if that looks like pay, else 'Not specified'."""
    salary_clean = pay.clean_salary("salary").alias("salary_clean")
    return _read_raw_listings(spark, data_dir).select(
        *LISTING_KEY, "salary", salary_clean
    )


REJECTED_LISTINGS_SQL = f"""
WITH kept AS (
    SELECT run_id, ingest_seq,
        min(ingest_seq) OVER (PARTITION BY run_id, title, company) AS kept_seq
    FROM {sql.LISTINGS_WITH_TITLE}
)
SELECT DISTINCT run_id, ingest_seq, title, company, source,
    if(kept_seq ISNULL, 'untitled', 'duplicate') AS reason, kept_seq
FROM raw_listings LEFT JOIN kept USING (run_id, ingest_seq)
WHERE kept_seq IS DISTINCT FROM ingest_seq
"""


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings dropped by cleaning, with the rejection reason."""
    return cleaning.rejected_listings(_read_raw_listings(spark, data_dir))


DEDUP_NORMALIZED_SQL = f"""
SELECT DISTINCT ON (run_id, title, company)
    run_id, title, company, ingest_seq, source, location, salary,
    count(*) OVER (PARTITION BY run_id, title, company) AS sightings
FROM (
    SELECT * REPLACE ({sql.normalize_name_sql("title")} AS title, {sql.normalize_name_sql("company")} AS company)
    FROM {sql.LISTINGS_WITH_TITLE}
)
ORDER BY ingest_seq
"""


def dedup_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each run's adverts, ignoring case and surrounding whitespace."""
    return cleaning.dedup_normalized(_read_raw_listings(spark, data_dir))


CLASSIFY_WITH_RULES_SQL = """
WITH wanted AS (
    SELECT run_id, ingest_seq, title,
        unnest((SELECT list(DISTINCT rule_set) FROM keyword_rules)) AS rule_set
    FROM raw_listings
)
SELECT run_id, ingest_seq, wanted.rule_set,
    min(rule_id) AS rule_id, ifnull(arg_min(label, rule_id), 'Other') AS label
FROM wanted LEFT JOIN keyword_rules AS rule
    ON rule.rule_set = wanted.rule_set AND keyword <> '' AND contains(lower(title), lower(keyword))
GROUP BY ALL
"""


def classify_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every listing using each rule set in `keyword_rules`."""
    rules = read_table(spark, data_dir, "keyword_rules")
    return matching.classify_with_rules(_read_raw_listings(spark, data_dir), rules)


EXTRACT_DICTIONARY_SKILLS_SQL = f"""
SELECT run_id, ingest_seq, skill, count(DISTINCT lower(phrase)) AS phrases_found
FROM (SELECT *, {sql.mark_word_boundaries_sql("summary")} AS advert FROM raw_listings)
    JOIN (SELECT *, {sql.mark_word_boundaries_sql("phrase")} AS wanted FROM skill_terms) ON contains(advert, wanted)
WHERE phrase <> ''
GROUP BY ALL
"""


def extract_dictionary_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's skills by matching any of their spellings in `skill_terms`."""
    raw_listings = repartition_small_scan(
        _read_raw_listings(spark, data_dir), *LISTING_KEY
    )
    return matching.extract_dictionary_skills(
        raw_listings, read_table(spark, data_dir, "skill_terms")
    )
