"""The seventeen market reports over the stored history.

Rows are not deduplicated, so a listing seen in five runs counts five times. Text is compared as
stored, and null forms its own group. Ties at a limit are broken by name ascending, so results do
not depend on partitioning. Windows run only over aggregated rows, never over listings.

All reports except the two that need titles are built from one of the `summaries`, and accept that
summary in place of the history. Those two can read their company metrics from a summary.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    equal_null,
    explode,
    lag,
    rank,
)

from jobtide.functions.labels import JUNIOR, SENIOR, is_internship
from jobtide.functions.measures import (
    format_comma_list,
    percent_of_total,
    integer_percent,
)
from jobtide.functions.skills import split_at_separator
from jobtide.operators.scaling import top
from jobtide.operators.summaries import (
    CompanyFigures,
    Listings,
    Summary,
    aggregate_company_metrics,
    company_summary,
    market_summary,
    skill_summary,
    aggregate_listing_counts,
)

Report = Callable[[Listings], DataFrame]


def overview(jobs: DataFrame, companies: CompanyFigures | None = None) -> DataFrame:
    """Summarize the size and time span of the history in one row.

    Pass the history's `company_summary` as `companies` so that only titles need a distinct count.
    """
    if companies is None:
        n_companies = count_distinct("company")
    else:
        n_companies = companies.rows.agg(count("company")).scalar()
    return jobs.agg(
        count("*").alias("total_listings"),
        n_companies.alias("unique_companies"),
        count_distinct("title").alias("unique_job_titles"),
        F.min("scraped_at").alias("first_scraped"),
        F.max("scraped_at").alias("last_scraped"),
    )


def source_share(jobs: Listings) -> DataFrame:
    """Return the count and percentage of listings per source."""
    return _shares(jobs, "source").toDF("source", "total_listings", "pct_of_total")


def job_type_share(jobs: Listings) -> DataFrame:
    """Return the count and percentage of listings per stored job type."""
    return _shares(jobs, "job_type").withColumnRenamed("listings", "total")


def top_companies(jobs: Listings, limit: int = 20) -> DataFrame:
    """Return the companies with the most listings, and the job types they hire for."""
    companies = aggregate_company_metrics(jobs, "job_type").select(
        "company",
        col("total_roles").alias("open_roles"),
        col("job_type_count").alias("role_types"),
        format_comma_list("job_type_values").alias("types_hiring"),
    )
    return top(companies, "open_roles", "company", limit)


def intern_companies(
    jobs: DataFrame, limit: int = 20, companies: CompanyFigures | None = None
) -> DataFrame:
    """Return the companies with the most internship listings, and their distinct titles.

    Titles are free text, so they are collected only for the top companies. Pass the history's
    `company_summary` as `companies` to find those without an extra scan.
    """
    internships = jobs.where(is_internship())
    if companies is None:
        counts = internships.groupBy("company").agg(count("*").alias("intern_roles"))
    else:
        counts = companies.rows.where("intern_roles > 0").select(
            "company", "intern_roles"
        )
    top_employers = top(counts, "intern_roles", "company", limit)
    titles = internships.select(col("company").alias("employer"), "title")
    return (
        titles.join(broadcast(top_employers), equal_null("employer", "company"))
        .groupBy("company", "intern_roles")
        .agg(format_comma_list(collect_set("title")).alias("intern_titles"))
        .transform(top, "intern_roles", "company", limit)
    )


def seniority_breadth(
    jobs: Listings, min_levels: int = 2, limit: int = 20
) -> DataFrame:
    """Return the companies hiring across the most seniority levels, a proxy for data team size."""
    companies = aggregate_company_metrics(jobs, "seniority").select(
        "company",
        col("seniority_count").alias("seniority_levels"),
        format_comma_list("seniority_values").alias("levels"),
    )
    eligible_companies = companies.where(col("seniority_levels") >= min_levels)
    return top(eligible_companies, "seniority_levels", "company", limit)


def skill_demand(jobs: Listings, limit: int = 20) -> DataFrame:
    """Rank the most mentioned skills."""
    return _get_most_mentioned_skills(jobs, limit).withColumn(
        "demand_rank", _rank_by("mentions")
    )


def intern_skill_demand(jobs: Listings, limit: int = 15) -> DataFrame:
    """Return the most mentioned skills in internship listings."""
    return _get_most_mentioned_skills(jobs.where(is_internship()), limit)


def skill_gap(jobs: Listings, limit: int = 20) -> DataFrame:
    """Return 0/1 flags for whether each skill occurs in senior and in junior listings."""
    flag_levels = {"senior_demand": SENIOR, "junior_demand": JUNIOR}
    flags = [
        F.max((col("seniority") == level).cast("long")).alias(name)
        for name, level in flag_levels.items()
    ]
    mentions = explode_skills(
        jobs.where(col("seniority").isin(SENIOR, JUNIOR)), "seniority"
    )
    return top(mentions.groupBy("skill").agg(*flags), "senior_demand", "skill", limit)


def location_share(jobs: Listings) -> DataFrame:
    """Return the distribution of listings across cities, remote and hybrid work."""
    return _shares(jobs, "city")


def work_model_split(jobs: Listings) -> DataFrame:
    """Count the listings whose text offers remote work, hybrid work or neither."""
    return _shares(jobs, "work_model").drop("pct")


def salary_disclosure(jobs: Listings) -> DataFrame:
    """Return the share of listings that disclose a salary."""
    return _shares(jobs, "salary_transparency")


def salary_transparency(
    jobs: Listings, min_roles: int = 3, limit: int = 20
) -> DataFrame:
    """Return the companies with the highest salary disclosure rate."""
    return (
        aggregate_company_metrics(jobs)
        .select("company", "total_roles", "roles_with_salary")
        .where(col("total_roles") >= min_roles)
        .withColumn(
            "salary_transparency_pct",
            integer_percent("roles_with_salary", "total_roles"),
        )
        .transform(top, "salary_transparency_pct", "company", limit)
    )


def daily_trend(jobs: Listings) -> DataFrame:
    """Count the listings collected per day, with a running total. Null dates sort first."""
    running_total = F.sum("listings").over(Window.orderBy("scrape_date"))
    daily_counts = aggregate_listing_counts(jobs, "scrape_date").select(
        "scrape_date",
        col("listings").alias("new_listings"),
        running_total.alias("cumulative_total"),
    )
    return daily_counts.orderBy("scrape_date")


def weekly_change(jobs: Listings) -> DataFrame:
    """Compute each job type's week-on-week change, skipping weeks in which it has no listings.

    Equal week numbers from different years are merged; `trends.weekly_change_calendar` keeps them
    separate.
    """
    week_window = Window.partitionBy("job_type").orderBy("week_num")
    return (
        aggregate_listing_counts(jobs, "job_type", "week_num")
        .drop("with_salary")
        .withColumn("prev_week", lag("listings").over(week_window))
        .withColumn("week_on_week_change", col("listings") - col("prev_week"))
        .orderBy("job_type", "week_num")
    )


def internship_targets(jobs: Listings, limit: int = 20, **scoring: int) -> DataFrame:
    """Return the top companies for internship applications, ranked by `compute_target_scores`."""
    return top(
        compute_target_scores(jobs, **scoring),
        "internship_target_score",
        "company",
        limit,
    )


def hiring_rank(jobs: Listings, limit: int = 25) -> DataFrame:
    """Rank the top companies by hiring volume."""
    return top_companies(jobs, limit).select(
        _rank_by("open_roles").alias("hiring_rank"),
        "company",
        col("open_roles").alias("total_listings"),
        col("types_hiring").alias("role_types"),
    )


# Maps each report to the summary that it can share with other reports.
SHARED_SUMMARY: dict[Report, Callable[[DataFrame], Summary] | None] = {
    overview: None,
    source_share: market_summary,
    job_type_share: market_summary,
    top_companies: company_summary,
    intern_companies: None,
    seniority_breadth: company_summary,
    skill_demand: skill_summary,
    intern_skill_demand: skill_summary,
    skill_gap: skill_summary,
    location_share: market_summary,
    work_model_split: market_summary,
    salary_disclosure: market_summary,
    salary_transparency: company_summary,
    daily_trend: market_summary,
    weekly_change: market_summary,
    internship_targets: company_summary,
    hiring_rank: company_summary,
}
REPORTS: dict[str, Report] = {report.__name__: report for report in SHARED_SUMMARY}


def compute_target_scores(
    jobs: Listings,
    min_roles: int = 2,
    intern_weight: int = 3,
    diversity_weight: int = 2,
    percent_per_point: int = 20,
) -> DataFrame:
    """Score each company with at least `min_roles` listings as an internship target.

    The score is a weighted sum of its internship listing count, distinct job type count and
    salary disclosure percentage.
    """
    score = (
        intern_weight * col("intern_roles")
        + diversity_weight * col("role_diversity")
        + F.round(col("salary_transparency") / percent_per_point)
    )
    return (
        aggregate_company_metrics(jobs, "job_type")
        .select(
            "company",
            "total_roles",
            "intern_roles",
            col("job_type_count").alias("role_diversity"),
            integer_percent("roles_with_salary", "total_roles").alias(
                "salary_transparency"
            ),
        )
        .where(col("total_roles") >= min_roles)
        .withColumn("internship_target_score", score)
    )


def explode_skills(jobs: Listings, *by: str) -> DataFrame:
    """Explode each distinct skill list into one row per `skill`, keeping its `listings` count."""
    counts = aggregate_listing_counts(
        jobs.where(col("skills_mentioned") != ""), "skills_mentioned", *by
    )
    return counts.withColumn("skill", explode(split_at_separator("skills_mentioned")))


def _shares(jobs: Listings, by: str) -> DataFrame:
    shares = aggregate_listing_counts(jobs, by).select(
        by, "listings", percent_of_total("listings").alias("pct")
    )
    return shares.orderBy(desc("listings"), by)


def _get_most_mentioned_skills(jobs: Listings, limit: int) -> DataFrame:
    mentions = (
        explode_skills(jobs).groupBy("skill").agg(F.sum("listings").alias("mentions"))
    )
    return top(mentions, "mentions", "skill", limit)


def _rank_by(measure: str) -> Column:
    """Rank by `measure` descending. Ranks within the top N rows equal their global ranks."""
    return rank().over(Window.orderBy(desc(measure))).cast("long")
