"""Salary benchmarks, skill premiums and pay changes, based on advertised salaries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from jobtide.functions.dates import day_of
from jobtide.functions.measures import total
from jobtide.functions.pay import has_salary, yearly_pay
from jobtide.functions.skills import has_skills, skill_set
from jobtide.functions.text import any_of
from jobtide.operators.scaling import prepend_key_hash, with_costly_column
from jobtide.operators.vacancies import VACANCY_KEY, filter_valid_sightings

QUARTILES = {"pay_p25": 0.25, "pay_median": 0.5, "pay_p75": 0.75}

# Bucket width in euros. Yearly pay is bounded, so a group has at most a few thousand buckets.
_PAY_BUCKET_WIDTH = 250


def salary_benchmarks(jobs: DataFrame) -> DataFrame:
    """Compute salary disclosure and exact yearly pay quartiles per job type and seniority."""
    # Pre-aggregate so that each distinct salary string is parsed only once per role.
    salary_counts = (
        jobs.groupBy("job_type", "seniority", "salary_clean")
        .count()
        .withColumn("role", struct("job_type", "seniority"))
        .transform(with_costly_column, "pay", yearly_pay())
    )
    disclosure = salary_counts.groupBy("role").agg(
        total("count").alias("listings"),
        total("count", where=has_salary()).alias("with_salary"),
        total("count", where=isnotnull("pay")).alias("with_pay"),
    )
    return disclosure.join(
        compute_pay_quantiles(salary_counts, "role", QUARTILES), "role", "left"
    ).select("role.*", "listings", "with_salary", "with_pay", *QUARTILES)


def skill_pay_premium(jobs: DataFrame) -> DataFrame:
    """Compute each skill's mean pay and its premium over the average for the same roles.

    Controlling for job type and seniority keeps a skill from looking valuable only because senior
    listings mention it. Only listings with both a yearly pay and a skill are included.
    """
    role_key = ("job_type", "seniority")
    pay_by_skill_list = (
        jobs.where(has_salary() & has_skills("skills_mentioned"))
        .withColumn("pay", yearly_pay())
        .groupBy(*role_key, "skills_mentioned")
        .agg(count("pay").alias("listings"), F.sum("pay").alias("pay"))
        .where(col("listings") > 0)
    )
    # Prepend a null skill to every list to produce a subtotal row for each role.
    skill_or_subtotal = explode(array_prepend(skill_set("skills_mentioned"), lit(None)))
    role_mean = F.max(when(isnull("skill"), col("pay") / col("listings")))
    return (
        pay_by_skill_list.withColumn("skill", skill_or_subtotal)
        .groupBy(*role_key, "skill")
        .agg(F.sum("listings").alias("listings"), F.sum("pay").alias("pay"))
        .withColumn(
            "expected", col("listings") * role_mean.over(Window.partitionBy(*role_key))
        )
        .where(isnotnull("skill"))
        .groupBy("skill")
        .agg(
            F.sum("listings").alias("listings"),
            (F.sum("pay") / F.sum("listings")).alias("mean_pay"),
            (F.sum("pay") / F.sum("expected") - 1).alias("premium"),
        )
    )


def pay_changes(jobs: DataFrame) -> DataFrame:
    """Return the vacancies whose latest advertised yearly pay differs from their first."""
    pay_record = when(isnotnull("pay"), struct("scraped_at", "id", "pay"))
    return (
        filter_valid_sightings(jobs)
        .where(has_salary())
        .withColumn("pay", yearly_pay())
        .groupBy(*prepend_key_hash(VACANCY_KEY))
        .agg(F.min(pay_record).alias("first"), F.max(pay_record).alias("last"))
        .where(col("first.pay") != col("last.pay"))
        .select(
            *VACANCY_KEY,
            day_of("first.scraped_at").alias("first_day"),
            col("first.pay").alias("first_pay"),
            day_of("last.scraped_at").alias("last_day"),
            col("last.pay").alias("last_pay"),
            (col("last.pay") / col("first.pay") - 1).alias("change"),
        )
    )


def compute_pay_quantiles(
    pay_counts: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group from `pay` and `count` rows.

    A pay histogram locates the buckets that contain the quantiles, and only those buckets are
    sorted, so no task has to hold all the values of a group.
    """

    def quantile_position(quantile: float) -> Column:
        return (col("n") - 1) * quantile

    def contains_index(size_column: str, index: Column) -> Column:
        return (col("before") <= index) & (index < col("before") + col(size_column))

    def interpolate_quantile(quantile: float) -> Column:
        position = quantile_position(quantile)
        lower, upper = (
            F.max(when(contains_index("count", index), col("pay")))
            for index in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * (position - floor(position))

    bucket = floor(col("pay") / _PAY_BUCKET_WIDTH)
    bucketed = pay_counts.groupBy(key, bucket.alias("band"), "pay").agg(
        F.sum("count").alias("count")
    )
    group_window = Window.partitionBy(key)
    indices = [
        round_fn(quantile_position(q))
        for q in quantiles.values()
        for round_fn in (floor, ceil)
    ]
    quantile_buckets = (
        bucketed.where(isnotnull("band"))
        .groupBy(key, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn("n", F.sum("size").over(group_window))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("band")) - col("size")
        )
        .where(any_of(contains_index("size", index) for index in indices))
    )
    bucket_window = Window.partitionBy(key, "band").orderBy("pay")
    running_count = F.sum("count").over(bucket_window)
    return (
        bucketed.join(quantile_buckets, [key, "band"])
        .withColumn("before", col("before") + running_count - col("count"))
        .groupBy(key, "n")
        .agg(
            *(
                interpolate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
        .drop("n")
    )
