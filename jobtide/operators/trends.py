"""Weekly demand trends. Weeks start on Monday and are keyed by that date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    when,
)

from jobtide.functions.dates import week_start
from jobtide.functions.labels import location_bucket, work_model
from jobtide.functions.measures import percent_of_total
from jobtide.operators.vacancies import VACANCY_KEY, filter_valid_sightings


def with_week(jobs: DataFrame) -> DataFrame:
    """Drop rows with a null `scraped_at` and add a `week_start` column."""
    return jobs.where(isnotnull("scraped_at")).withColumn(
        "week_start", week_start("scraped_at")
    )


def weekly_change_calendar(jobs: DataFrame) -> DataFrame:
    """Compute week-on-week change per job type, across years and with empty weeks zero-filled."""
    counts = (
        with_week(jobs).groupBy("job_type", col("week_start").alias("week")).count()
    )
    global_window = Window.partitionBy()
    observed_window = Window.partitionBy("job_type").orderBy("week")
    # Each observed week generates the empty weeks after it; the first also generates those before.
    is_first = row_number().over(observed_window) == 1
    fill_start = when(is_first, F.min("week").over(global_window)).otherwise(
        col("week")
    )
    fill_end = coalesce(
        lead("week").over(observed_window) - 7, F.max("week").over(global_window)
    )
    listings = when(col("week_start") == col("week"), col("count")).otherwise(0)
    calendar_window = Window.partitionBy("job_type").orderBy("week_start")
    return (
        counts.withColumn(
            "weeks", sequence(fill_start, fill_end, expr("INTERVAL 7 DAYS"))
        )
        .withColumn("week_start", explode("weeks"))
        .select("job_type", "week_start", listings.alias("listings"))
        .withColumn("prev_week", lag("listings").over(calendar_window))
        .withColumn("week_on_week_change", col("listings") - col("prev_week"))
    )


def location_weekly_share(jobs: DataFrame) -> DataFrame:
    """Compute each city's share of weekly listings, with its remote and hybrid counts."""
    return (
        with_week(jobs)
        .withColumn("work_model", work_model("title", "summary"))
        .groupBy("week_start", location_bucket("location").alias("city"))
        .agg(
            count("*").alias("listings"),
            count_if(col("work_model") == "Remote").alias("remote_listings"),
            count_if(col("work_model") == "Hybrid").alias("hybrid_listings"),
            count_distinct("company").alias("companies"),
        )
        .withColumn("pct", percent_of_total("listings", "week_start"))
    )


def forecast_weekly_demand(jobs: DataFrame, weeks_ahead: int = 4) -> DataFrame:
    """Forecast each job type's distinct vacancies per week using linear regression.

    Weeks without listings are missing observations, not zeros. A fit requires at least two weeks.
    """
    demand = (
        with_week(filter_valid_sightings(jobs))
        .where(isnotnull("job_type"))
        .groupBy("job_type", "week_start")
        .agg(count_distinct(*VACANCY_KEY).alias("demand"))
        .withColumn("latest", F.max("week_start").over(Window.partitionBy()))
    )
    weeks_after_latest = datediff("week_start", "latest") / 7
    coefficients = demand.groupBy("job_type", "latest").agg(
        count("*").alias("weeks_fitted"),
        regr_slope("demand", weeks_after_latest).alias("slope"),
        regr_intercept("demand", weeks_after_latest).alias("level"),
    )
    return (
        coefficients.where(col("weeks_fitted") >= 2)
        .withColumn("ahead", explode(sequence(lit(1), lit(weeks_ahead), lit(1))))
        .select(
            "job_type",
            date_add("latest", 7 * col("ahead")).alias("week_start"),
            "weeks_fitted",
            "slope",
            (col("level") + col("slope") * col("ahead")).alias("forecast"),
        )
    )
