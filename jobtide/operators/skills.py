"""Skill demand by role and over time, and skill co-occurrence.

A listing counts once for each of its distinct skills, and shares are relative to the listings that
mention at least one skill. Identical skill lists are aggregated before they are split.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    try_divide,
    unix_date,
    when,
)

from jobtide.functions.labels import JUNIOR, SENIOR
from jobtide.functions.measures import total
from jobtide.functions.skills import SKILL_SEPARATOR, has_skills, skill_set
from jobtide.operators.trends import with_week
from jobtide.sources.scratch import Workspace, materialize

# Checkpoint interval for itemset mining, so that a pass does not recompute all earlier passes.
_PASSES_PER_CHECKPOINT = 3


def count_by_skill_list(jobs: DataFrame, *group_cols: str) -> DataFrame:
    """Count `listings` per group and non-empty `skills` array. The same array may repeat."""
    return (
        jobs.where(has_skills("skills_mentioned"))
        .groupBy(*group_cols, "skills_mentioned")
        .agg(count("*").alias("listings"))
        .select(*group_cols, skill_set("skills_mentioned").alias("skills"), "listings")
    )


def count_by_skill(jobs: DataFrame, *group_cols: str) -> DataFrame:
    """Count `listings` per group and `skill`, along with each group's total `with_skills`."""
    mentions = count_by_skill_list(jobs, *group_cols).select(
        *group_cols, "listings", posexplode_outer("skills").alias("position", "skill")
    )
    # Each listing has one first skill, so summing those gives the group total in the same pass.
    skill_counts = mentions.groupBy(*group_cols, "skill").agg(
        F.sum("listings").alias("listings"),
        total("listings", where=col("position") == 0).alias("as_first"),
    )
    with_skills = F.sum("as_first").over(Window.partitionBy(*group_cols))
    return skill_counts.select(
        *group_cols, "skill", "listings", with_skills.alias("with_skills")
    )


def skill_gap_counts(jobs: DataFrame) -> DataFrame:
    """Compute the gap between each skill's share of senior listings and of junior listings."""
    levels = {"senior": SENIOR, "junior": JUNIOR}
    skill_lists = count_by_skill_list(
        jobs.where(col("seniority").isin(SENIOR, JUNIOR)), "seniority"
    )
    count_exprs = [
        total("listings", where=col("seniority") == level).alias(f"{prefix}_listings")
        for prefix, level in levels.items()
    ]
    share_exprs = {
        f"{prefix}_share": try_divide(f"{prefix}_listings", f"all.{prefix}_listings")
        for prefix in levels
    }
    return (
        skill_lists.withColumn("skill", explode_outer("skills"))
        .groupBy("skill")
        .agg(*count_exprs)
        .withColumn("all", skill_lists.agg(struct(*count_exprs)).scalar())
        .withColumns(share_exprs)
        .withColumn("gap", col("senior_share") - col("junior_share"))
        .drop("all")
    )


def skill_demand_by_role(jobs: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return the top skills per job type and seniority. Ties share a rank and are all included."""
    role_cols = ("job_type", "seniority")
    rank = F.rank().over(Window.partitionBy(*role_cols).orderBy(desc("listings")))
    ranked = count_by_skill(jobs, *role_cols).select(
        *role_cols,
        "skill",
        "listings",
        (col("listings") / col("with_skills")).alias("share"),
        rank.cast("long").alias("demand_rank"),
    )
    return ranked.where(col("demand_rank") <= max_rank)


def skill_spikes(
    jobs: DataFrame,
    baseline_weeks: int = 4,
    min_listings: int = 5,
    min_rise_pct: int = 50,
) -> DataFrame:
    """Compute each skill's weekly share of listings and flag spikes above a trailing baseline."""

    def sum_over_baseline(count_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(unix_date("week_start"))
        return F.sum(count_col).over(window.rangeBetween(-7 * baseline_weeks, -1))

    def multiply_as_decimal(left: str, right: str) -> Column:
        return col(left).cast("decimal(16)") * col(right).cast("decimal(16)")

    skill_lists = count_by_skill_list(with_week(jobs), "week_start")
    # One row per calendar week.
    weekly_totals = (
        skill_lists.groupBy("week_start")
        .agg(F.sum("listings").alias("all_now"))
        .withColumn("all_before", sum_over_baseline("all_now"))
    )
    meets_min_rise = multiply_as_decimal("listings", "all_before") * 100 >= (
        multiply_as_decimal("before", "all_now") * (100 + min_rise_pct)
    )
    is_spike = (
        isnotnull("all_before") & (col("listings") >= min_listings) & meets_min_rise
    )
    return (
        skill_lists.withColumn("skill", explode_outer("skills"))
        .groupBy("skill", "week_start")
        .agg(F.sum("listings").alias("listings"))
        .withColumn("before", coalesce(sum_over_baseline("listings", "skill"), lit(0)))
        .join(weekly_totals, "week_start")
        .select(
            "skill",
            "week_start",
            "listings",
            (col("listings") / col("all_now")).alias("share"),
            (col("before") / col("all_before")).alias("baseline_share"),
            is_spike.alias("is_spike"),
        )
    )


def skill_pairs(jobs: DataFrame) -> DataFrame:
    """Return co-occurring skill pairs, with the confidence and lift of each direction.

    Pairs are generated within each distinct skill list, so listings are never self-joined.
    """
    skill_lists = count_by_skill_list(jobs)
    # A skill paired with itself gives its own count.
    skill_count = F.max(when(col("skill") == col("with_skill"), col("listings")))
    confidence = col("listings") / skill_count.over(Window.partitionBy("skill"))
    prevalence = skill_count.over(Window.partitionBy("with_skill")) / col(
        "all_listings"
    )
    return (
        skill_lists.withColumn("skill", explode_outer("skills"))
        .withColumn("with_skill", explode_outer("skills"))
        .groupBy("skill", "with_skill")
        .agg(F.sum("listings").alias("listings"))
        .withColumn("all_listings", skill_lists.agg(F.sum("listings")).scalar())
        .withColumn("confidence", confidence)
        .withColumn("lift", col("confidence") / prevalence)
        .where(col("skill") != col("with_skill"))
        .drop("all_listings")
    )


def frequent_skill_sets(jobs: DataFrame, min_support_pct: int = 2) -> DataFrame:
    """Find all skill itemsets contained in at least `min_support_pct` percent of listings.

    Each pass extends the frequent itemsets by one skill, in sorted order, and prunes the rest. The
    input is the distinct skill lists weighted by count, which MLlib's FP-growth does not support.
    """
    frequent_itemsets = []
    with Workspace(jobs.sparkSession) as workspace:
        empty_itemset = array().cast("array<string>")
        frontier = checkpoint = workspace.store(
            count_by_skill_list(jobs).withColumn("chosen", empty_itemset)
        )
        total_listings = checkpoint.agg(total("listings")).first()[0]
        while not frequent_itemsets or not frequent_itemsets[-1].isEmpty():
            candidates = frontier.select(
                "*", posexplode("skills").alias("place", "skill")
            ).selectExpr(
                "array_append(chosen, skill) AS chosen",
                "slice(skills, place + 2, size(skills)) AS skills",
                "listings",
            )
            support_counts = candidates.groupBy("chosen").agg(
                F.sum("listings").alias("listings")
            )
            is_frequent = col("listings") * 100 >= total_listings * min_support_pct
            frequent_itemsets.append(materialize(support_counts.where(is_frequent)))
            frontier = candidates.join(frequent_itemsets[-1], "chosen", "left_semi")
            if len(frequent_itemsets) % _PASSES_PER_CHECKPOINT == 0:
                frontier = checkpoint = workspace.replace(checkpoint, frontier)
    return reduce(DataFrame.union, frequent_itemsets).select(
        array_join("chosen", SKILL_SEPARATOR).alias("skills"),
        size("chosen").alias("set_size"),
        "listings",
        (col("listings") / total_listings).alias("support"),
    )
