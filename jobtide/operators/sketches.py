"""Approximate aggregations with bounded error, for histories too large to shuffle per query."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from jobtide.functions.dates import month_start
from jobtide.functions.labels import location_bucket
from jobtide.functions.measures import total
from jobtide.functions.pay import has_salary, yearly_pay

# 2^15 registers take 32 KB and give a standard error of 0.6%.
HLL_BITS = 15
# The count error for a tracked title is less than 0.05% of the total title count.
TRACKED_TITLES = 6_000
# Number of tasks that partially merge title sketches before the final merge.
MERGE_TASKS = 256
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

_DISTINCT_COUNT_ALIASES = {"company": "unique_companies", "title": "unique_job_titles"}


def build_monthly_sketches(jobs: DataFrame) -> DataFrame:
    """Return the row count and mergeable HLL sketches of companies and titles per `month`."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first: the sketch ignores empty strings, which count as a distinct value here.
        hashed = when(isnotnull(column), xxhash64(column))
        return hll_sketch_agg(hashed, HLL_BITS).alias(f"{column}_sketch")

    by_month = jobs.groupBy(month_start("scraped_at").alias("month"))
    return by_month.agg(
        count("*").alias("listings"), *map(build_hll_sketch, _DISTINCT_COUNT_ALIASES)
    )


def merge_sketches(sketches: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Estimate distinct companies and titles for any months from `build_monthly_sketches`."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{column}_sketch")).alias(name)
        for column, name in _DISTINCT_COUNT_ALIASES.items()
    ]
    return sketches.groupBy(*group_cols).agg(
        total("listings").alias("total_listings"), *estimates
    )


def approx_overview(sketches: DataFrame) -> DataFrame:
    """Return estimates per month, for null timestamps ('unknown'), and overall ('all')."""
    month = coalesce(substring(col("month").cast("string"), 1, 7), lit("unknown"))
    overall = merge_sketches(sketches).withColumn("period", lit("all"))
    return merge_sketches(sketches, month.alias("period")).unionByName(overall)


def approx_frequent_titles(jobs: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return titles with an estimated share of at least `min_share`, shuffling only sketches.

    With the default, every title with a share of 0.2% or more is reported, and none below 0.1%.
    """
    partial_sketches = (
        jobs.where(isnotnull("title"))
        .select("title", (spark_partition_id() % MERGE_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(
            count("*").alias("titles"),
            expr(f"approx_top_k_accumulate(title, {TRACKED_TITLES})").alias("sketch"),
        )
    )
    # Grouping by a constant returns no rows for empty input, where a global aggregate would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("titles").alias("titles"),
        expr(f"approx_top_k_combine(sketch, {TRACKED_TITLES})").alias("sketch"),
    )
    top_titles = expr(f"approx_top_k_estimate(sketch, {TRACKED_TITLES})")
    return (
        merged_sketch.select("titles", inline(top_titles).alias("title", "listings"))
        .where(col("listings") >= min_share * col("titles"))
        .drop("titles")
    )


def approx_salary_quantiles(jobs: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of yearly pay per city and job type."""
    quantiles = {"pay_p10": 0.1, "pay_median": 0.5, "pay_p90": 0.9}
    pay_quantiles = percentile_approx(
        "pay", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        jobs.where(has_salary())
        .withColumn("pay", yearly_pay())
        .groupBy(location_bucket("location").alias("city"), "job_type")
        .agg(count("pay").alias("with_pay"), pay_quantiles.alias("spread"))
        .where(col("with_pay") > 0)
        .withColumns(
            {name: get("spread", index) for index, name in enumerate(quantiles)}
        )
        .drop("spread")
    )
