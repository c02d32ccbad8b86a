"""Deduplication of sightings into vacancies, and vacancy lifecycle metrics.

The history has one row (a sighting) for every run in which an advert was seen. Vacancies are keyed
by exact title and company, except in `vacancy_clusters`, which also matches on URL.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    product,
    sequence,
    struct,
    when,
)

from jobtide.functions.dates import day_of, parse_posted_date, week_start
from jobtide.functions.measures import total
from jobtide.functions.urls import advert_address
from jobtide.operators.components import connected_components
from jobtide.operators.scaling import prepend_key_hash, with_group_aggregates

VACANCY_KEY = ("title", "company")
# Placeholder for a missing company after cleaning.
UNNAMED_COMPANY = "Not Specified"
# An advert that is not seen for more than this many days is considered closed.
MAX_GAP_DAYS = 21

# The first four columns are the sort key that picks the latest sighting; the rest are payload.
_LATEST_COLUMNS = (
    "last_seen",
    "is_new",
    "run_id",
    "place",
    "location",
    "salary_clean",
    "url",
)


def filter_valid_sightings(jobs: DataFrame) -> DataFrame:
    """Keep rows with a non-null vacancy key and scrape timestamp."""
    return jobs.where(
        "title IS NOT NULL AND company IS NOT NULL AND scraped_at IS NOT NULL"
    )


def first_sightings(jobs: DataFrame) -> DataFrame:
    """Return the earliest row of each vacancy, with its sighting and distinct run counts.

    Keys are compared null-safely. Null timestamps sort last, and ties are broken by the lowest id.
    """
    payload_cols = ("run_id", "source", "location", "job_type")
    sighting = struct(
        isnull("scraped_at").alias("undated"), "scraped_at", "id", *payload_cols
    )
    output_cols = ("id", "run_id", "scraped_at", "source", "location", "job_type")
    return (
        jobs.groupBy(*prepend_key_hash(VACANCY_KEY))
        .agg(
            F.min(sighting).alias("first"),
            count("*").alias("sightings"),
            count_distinct("run_id").alias("runs_seen"),
        )
        .select(
            *VACANCY_KEY,
            *(f"first.{name}" for name in output_cols),
            "sightings",
            "runs_seen",
        )
    )


def to_vacancy_rows(listings: DataFrame, *, new: bool) -> DataFrame:
    """Map each sighting to a vacancy row. `new` is True for a cleaned feed, False for a history."""
    return filter_valid_sightings(listings).select(
        *VACANCY_KEY,
        col("scraped_at").alias("first_seen"),
        col("scraped_at").alias("last_seen"),
        lit(new).alias("is_new"),
        "run_id",
        col("ingest_seq" if new else "id").alias("place"),
        "location",
        "salary_clean",
        "url",
        lit("new" if new else "stored").alias("seen_in"),
    )


def merge_vacancies(vacancies: DataFrame) -> DataFrame:
    """Deduplicate to one row per vacancy, keeping the attributes of its latest sighting.

    The merge is order-independent and idempotent.
    """
    has_single_origin = F.min("seen_in") == F.max("seen_in")
    return (
        vacancies.groupBy(*prepend_key_hash(VACANCY_KEY))
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(struct(*_LATEST_COLUMNS)).alias("latest"),
            when(has_single_origin, F.min("seen_in"))
            .otherwise("both")
            .alias("seen_in"),
        )
        .select(*VACANCY_KEY, "first_seen", "latest.*", "seen_in")
    )


def vacancy_spells(jobs: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Sessionize sightings into spells: periods in which a vacancy was continuously advertised.

    A gap of more than `max_gap_days` between sightings starts a new spell. Sightings are aggregated
    by day first, which limits each window partition to one row per calendar day.
    """
    return _build_labelled_spells(jobs, max_gap_days).drop("job_type")


def _build_labelled_spells(jobs: DataFrame, max_gap_days: int) -> DataFrame:
    """Build spells, labelling each with the stored `job_type` of its latest sighting."""
    sightings = filter_valid_sightings(jobs).withColumn("day", day_of("scraped_at"))
    latest_day = sightings.agg(F.max("day")).scalar()
    vacancy_window = Window.partitionBy(*VACANCY_KEY).orderBy("day")
    exceeds_max_gap = datediff("day", lag("day").over(vacancy_window)) > max_gap_days
    return (
        sightings.groupBy(*VACANCY_KEY, "day")
        .agg(F.max(struct("scraped_at", "id", "job_type")).alias("latest"))
        .withColumn("after_gap", exceeds_max_gap)
        .withColumn("spell_no", count_if("after_gap").over(vacancy_window) + 1)
        .groupBy(*VACANCY_KEY, "spell_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("days_seen"),
            F.max("latest")["job_type"].alias("job_type"),
        )
        .withColumn("days_open", (datediff("last_day", "first_day") + 1).cast("long"))
        .withColumn("still_open", datediff(latest_day, "last_day") <= max_gap_days)
    )


def vacancy_survival(jobs: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Estimate the survival curve per job type: the share of spells still open after each week.

    Uses the Kaplan-Meier estimator, so open spells are right-censored at their observed duration
    rather than treated as closed. A spell takes the stored job type of its latest sighting, and
    each type has a row for every week up to the duration of its longest spell.
    """
    duration_counts = (
        _build_labelled_spells(jobs, max_gap_days)
        .groupBy("job_type", ceil(col("days_open") / 7).alias("last_week"))
        .agg(count("*").alias("spells"), count_if(~col("still_open")).alias("ended"))
    )
    cumulative_window = Window.partitionBy("job_type").orderBy("week")
    return (
        duration_counts.withColumn("week", explode(sequence(lit(1), "last_week")))
        .groupBy("job_type", "week")
        .agg(
            F.sum("spells").alias("at_risk"),
            total("ended", where=col("week") == col("last_week")).alias("closed"),
        )
        .withColumn(
            "open_share",
            product(1 - col("closed") / col("at_risk")).over(cumulative_window),
        )
    )


def source_lead(jobs: DataFrame) -> DataFrame:
    """Count each source's exclusive and shared vacancies, with its mean lag on the shared ones.

    `shown_first` counts the shared vacancies that no other source listed on an earlier day.
    """
    first_seen_by_source = (
        filter_valid_sightings(jobs)
        .where(isnotnull("source"))
        .groupBy(*VACANCY_KEY, "source")
        .agg(day_of(F.min("scraped_at")).alias("day"))
    )
    vacancy_window = Window.partitionBy(*prepend_key_hash(VACANCY_KEY))
    lag_days = when(
        count("*").over(vacancy_window) > 1,
        datediff("day", F.min("day").over(vacancy_window)),
    )
    return (
        first_seen_by_source.withColumn("lag", lag_days)
        .groupBy("source")
        .agg(
            count_if(isnull("lag")).alias("exclusive"),
            count("lag").alias("shared"),
            count_if(col("lag") == 0).alias("shown_first"),
            avg("lag").alias("mean_lag_days"),
        )
    )


def vacancy_churn(jobs: DataFrame) -> DataFrame:
    """Count the vacancies that opened, continued, returned and closed in each week.

    Weeks without any sightings are skipped, since they mean that no run took place.
    """
    sightings = filter_valid_sightings(jobs).select(
        *VACANCY_KEY, week_start("scraped_at").alias("week_start")
    )
    vacancy_window = Window.partitionBy(*prepend_key_hash(VACANCY_KEY)).orderBy(
        "week_start"
    )
    transitions = (
        sightings.distinct()
        .withColumn("last_seen", lag("week_start").over(vacancy_window))
        .groupBy("week_start", "last_seen")
        .count()
    )
    # `last_seen` is never after the previous week, so only its maximum can match that week.
    weekly_counts = transitions.groupBy("week_start").agg(
        total("count").alias("vacancies"),
        total("count", where=isnull("last_seen")).alias("opened"),
        F.max(struct("last_seen", "count")).alias("recent"),
    )
    week_window = Window.orderBy("week_start")
    seen_previous_week = col("recent.last_seen") == lag("week_start").over(week_window)
    continued = when(seen_previous_week, col("recent.count")).otherwise(0)
    return weekly_counts.select(
        "week_start",
        "vacancies",
        "opened",
        continued.alias("continued"),
        (col("vacancies") - col("opened") - continued).alias("returned"),
        (lag("vacancies", default=0).over(week_window) - continued).alias("closed"),
    )


def posting_dates(jobs: DataFrame) -> DataFrame:
    """Parse each listing's posted date and compute its age in days at scrape time."""
    parsed = jobs.withColumn("posted_date", parse_posted_date("posted", "scraped_at"))
    age_days = datediff(day_of("scraped_at"), "posted_date")
    return parsed.select("id", "posted", "posted_date", age_days.alias("age_days"))


def vacancy_clusters(jobs: DataFrame) -> DataFrame:
    """Cluster rows that are transitively linked by a shared URL, or a shared title and company.

    A repost keeps its title and company and a retitled advert keeps its URL, so each cluster is
    one real vacancy. The cluster id is its lowest row id.

    The graph has a node per (title, company) pair, not per row, and edges only where several pairs
    share a URL. Connected components therefore iterates over a small fraction of the history.
    """
    has_vacancy_key = (col("title") != "") & ~col("company").isin("", UNNAMED_COMPANY)
    # The three kinds of node id start with a digit, 'http' and '#', so they never collide.
    vacancy_key = when(
        has_vacancy_key, concat_ws(":", length("title"), "title", "company")
    )
    advert_url = advert_address("url")
    node_id = coalesce(vacancy_key, advert_url, concat_ws("", lit("#"), "id"))
    listing_nodes = jobs.select(
        "id", node_id.alias("node"), advert_url.alias("address")
    )

    url_nodes = (
        listing_nodes.where(isnotnull("address")).select("address", "node").distinct()
    )
    edges = with_group_aggregates(url_nodes, ["address"], {"hub": F.min("node")})
    components = connected_components(edges.selectExpr("node AS a", "hub AS b"))
    clustered = listing_nodes.join(components, "node", "left").select(
        "id", coalesce("component", "node").alias("component")
    )
    aggregates = {"cluster_id": F.min("id"), "cluster_rows": count("*")}
    return with_group_aggregates(clustered, ["component"], aggregates).drop("component")
