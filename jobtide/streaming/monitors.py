"""Streaming reports and alerts, each written to a `VersionedTable`.

Late data is always included, so there are no watermarks. Counts are held in Spark's state store,
which commits together with the stream's progress, so each batch is counted exactly once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    max_by,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from jobtide import schemas
from jobtide.functions.labels import INTERNSHIP, classify_job_type, is_internship
from jobtide.functions.pay import has_salary
from jobtide.operators.audits import fetch_health
from jobtide.operators.cleaning import drop_untitled, fill_null_company, normalize_names
from jobtide.operators.extraction import PAGE_KEY
from jobtide.operators.reports import daily_trend, compute_target_scores
from jobtide.operators.scaling import drop_nearby_duplicates, top, with_costly_column
from jobtide.operators.summaries import (
    CompanyFigures,
    ListingCounts,
    aggregate_listing_counts,
)
from jobtide.operators.vacancies import VACANCY_KEY
from jobtide.sources.history import in_runs
from jobtide.sources.results import MergeOnReadTable, VersionedTable
from jobtide.sources.scratch import Workspace
from jobtide.streaming.feed import Feed

_SCORE_COLUMN = "internship_target_score"
# Points awarded to a company that discloses a salary in all its listings.
_PAY_POINTS = 5


def stream_daily_trend(
    spark: SparkSession, feed: Feed, table_path: str
) -> StreamingQuery:
    """Update `daily_trend` from a stream of history rows. The state holds one row per day."""
    table = VersionedTable(spark, table_path)
    counts_df = aggregate_listing_counts(
        feed.read(spark, schemas.JOB_HISTORY), "scrape_date"
    )
    return feed.drain(
        counts_df, lambda df: table.write(daily_trend(ListingCounts(df))), "complete"
    )


def stream_internship_targets(
    spark: SparkSession, feed: Feed, table_path: str, limit: int = 20
) -> StreamingQuery:
    """Update `internship_targets` from a stream of history rows.

    The state holds metrics for every company, and each batch emits only the updated ones. A score
    can drop by at most `_PAY_POINTS`, so a company further than that below the top-N cutoff cannot
    qualify until its own metrics change. Only the remaining candidates need to be retained.
    """
    table = VersionedTable(spark, table_path)
    candidates_table = VersionedTable(spark, f"{feed.checkpoint_dir}/contenders")
    metrics_df = (
        feed.read(spark, schemas.JOB_HISTORY)
        .groupBy("company")
        .agg(
            count("*").alias("total_roles"),
            count_if(is_internship()).alias("intern_roles"),
            count_if(has_salary()).alias("roles_with_salary"),
            size(collect_set("job_type")).cast("long").alias("job_type_count"),
        )
    )

    def update_rankings(updates_df: DataFrame) -> None:
        scores_df = compute_target_scores(CompanyFigures(updates_df))
        if candidates_table.exists():
            scores_df = scores_df.unionByName(candidates_table.read())
        latest_df = scores_df.groupBy("company").agg(
            max_by(struct("*"), "total_roles").alias("row")
        )
        with Workspace(spark) as workspace:
            scores_df = workspace.store(latest_df.select("row.*"))
            top_df = top(scores_df, _SCORE_COLUMN, "company", limit)
            top_count, cutoff_score = top_df.agg(
                count("*"), F.min(_SCORE_COLUMN)
            ).first()
            min_candidate_score = (
                cutoff_score - _PAY_POINTS if top_count == limit else 0
            )
            candidates_table.write(
                scores_df.where(col(_SCORE_COLUMN) >= min_candidate_score)
            )
            table.write(top_df)

    return feed.drain(metrics_df, update_rankings, "update")


def stream_fetch_health(
    spark: SparkSession, feed: Feed, table_path: str
) -> StreamingQuery:
    """Update `fetch_health` from a stream of pages without reading their HTML.

    The state holds every page key for deduplication, plus three counts per source and hour.
    """
    fetches_df = feed.read(spark, schemas.LISTING_PAGES).select(
        *PAGE_KEY, "status", "fetched_at"
    )
    hourly_health_df = fetch_health(drop_nearby_duplicates(fetches_df))
    return feed.drain(
        hourly_health_df, VersionedTable(spark, table_path).write, "complete"
    )


def alerts_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the output table of `stream_new_internships`."""
    return MergeOnReadTable(spark, path, VACANCY_KEY, _get_earliest_alerts)


def stream_new_internships(
    jobs: DataFrame, feed: Feed, alerts_path: str
) -> StreamingQuery:
    """Maintain one alert for each internship in the raw feed that is not in the `jobs` history.

    Each batch is upserted into `alerts_table`. A repeated vacancy can move `first_seen` earlier
    but keeps its `raised_at`, which notifiers can use to identify unsent alerts.
    """
    spark = jobs.sparkSession
    alerts = alerts_table(spark, alerts_path)
    known_df = _load_known_internships(jobs, f"{feed.checkpoint_dir}/known")

    def upsert_alerts(batch_df: DataFrame) -> None:
        alerts_df = _get_earliest_alerts(
            batch_df.withColumn("raised_at", current_timestamp())
        )
        alerts.merge(alerts_df.join(known_df, list(VACANCY_KEY), "left_anti"))

    normalized_df = normalize_names(
        fill_null_company(drop_untitled(feed.read(spark, schemas.RAW_LISTINGS)))
    )
    internships_df = (
        with_costly_column(normalized_df, "title", col("title"))
        .where(_is_internship_title())
        .select(*VACANCY_KEY, col("scraped_at").alias("first_seen"))
    )
    return feed.drain(internships_df, upsert_alerts)


def _is_internship_title() -> Column:
    return classify_job_type("title") == INTERNSHIP


def _load_known_internships(jobs: DataFrame, path: str) -> DataFrame:
    """Incrementally update the known internships table from new history rows, then read it."""
    known_table = MergeOnReadTable(
        jobs.sparkSession, path, VACANCY_KEY, DataFrame.distinct
    )
    progress = known_table.note() or {"runs": [], "last_id": 0}
    new_jobs_df = jobs.where(
        ~in_runs(progress["runs"]) | (col("id") > progress["last_id"])
    )
    run_ids, last_id = new_jobs_df.agg(collect_set("run_id"), F.max("id")).first()
    if run_ids or not known_table.exists():
        known_table.merge(
            new_jobs_df.where(_is_internship_title()).select(*VACANCY_KEY).dropna(),
            runs=sorted({*progress["runs"], *run_ids}),
            last_id=max(progress["last_id"], last_id or 0),
        )
    return known_table.read()


def _get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    min_timestamps = (F.min(name).alias(name) for name in ("first_seen", "raised_at"))
    return alerts.groupBy(*VACANCY_KEY).agg(*min_timestamps)
