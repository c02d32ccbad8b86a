"""Datasets for a dashboard with three filters: job type, source and seniority."""

import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    when,
)

from jobtide.functions.dates import day_of
from jobtide.functions.labels import extract_city, is_internship
from jobtide.functions.measures import total
from jobtide.functions.pay import has_salary_or_null
from jobtide.functions.skills import split_at_commas
from jobtide.functions.text import any_of, matches
from jobtide.operators.scaling import top
from jobtide.schemas import INT, TEXT, build_schema
from jobtide.sources.tables import literal_table

ALL = "All"
FACETS = ("job_type", "source", "seniority")
KPI_NAMES = (
    "total_listings",
    "unique_companies",
    "internship_roles",
    "roles_with_salary",
    "sources_scraped",
)
# Columns of the listing table, in display order.
BROWSE_COLUMNS = (
    "title",
    "company",
    "location",
    "job_type",
    "seniority",
    "salary_clean",
    "skills_mentioned",
    "source",
    "posted",
)


@dataclass(frozen=True)
class Facets:
    """Selected filter values. Each is either a value to match exactly or 'All'."""

    job_type: str = ALL
    source: str = ALL
    seniority: str = ALL


ALL_FACETS = Facets()


def filter_facets(jobs: DataFrame, facets: Facets = ALL_FACETS) -> DataFrame:
    """Return the rows that match the selected facet values."""
    for name, value in asdict(facets).items():
        if value != ALL:
            jobs = jobs.where(col(name) == value)
    return jobs


def facet_options(jobs: DataFrame) -> DataFrame:
    """Return each filter's options: 'All' at position 0, then the sorted distinct values."""
    position = row_number().over(Window.partitionBy("facet").orderBy("value"))
    options = facet_counts(jobs).select("facet", position.alias("position"), "value")
    schema = build_schema(facet=TEXT, position=INT, value=TEXT)
    defaults = literal_table(
        jobs.sparkSession, [(facet, 0, ALL) for facet in FACETS], schema
    )
    return defaults.unionByName(options)


def last_updated(jobs: DataFrame) -> DataFrame:
    """Return the latest scrape date as a string, or 'N/A' if there is no `scraped_at` column."""
    if "scraped_at" not in jobs.columns:
        return literal_table(
            jobs.sparkSession, [("N/A",)], build_schema(last_updated=TEXT)
        )
    return jobs.agg(day_of(F.max("scraped_at")).cast("string").alias("last_updated"))


def compute_kpis(jobs: DataFrame, facets: Facets = ALL_FACETS) -> DataFrame:
    """Compute the five KPIs for the selected facets, and `last_updated` for the unfiltered table."""
    preaggregated = _preaggregate_kpis(filter_facets(jobs, facets), "company", "source")
    kpis = preaggregated.agg(
        *_kpi_sums(),
        count_distinct("company").alias("unique_companies"),
        count_distinct("source").alias("sources_scraped"),
    )
    return kpis.select(*KPI_NAMES, last_updated(jobs).scalar().alias("last_updated"))


def compute_kpi_cube(jobs: DataFrame) -> DataFrame:
    """Precompute KPIs for every non-empty facet combination, so filtering needs no new query."""
    # Pre-aggregate listings before exploding them into their facet combinations.
    preaggregated = _preaggregate_kpis(jobs, *FACETS).withColumn(
        "stored_source", col("source")
    )
    kpis = _group_by_selection(preaggregated).agg(
        *_kpi_sums(), count_distinct("stored_source").alias("sources_scraped")
    )
    # Repartition by company so that the distinct count does not shuffle the exploded rows.
    company_facets = jobs.select("company", *FACETS).distinct().repartition("company")
    companies = _group_by_selection(company_facets).agg(
        count_distinct("company").alias("unique_companies")
    )
    return kpis.join(companies, list(FACETS)).select(*FACETS, *KPI_NAMES)


def facet_counts(jobs: DataFrame, facets: Facets = ALL_FACETS) -> DataFrame:
    """Count listings per job type, per source and per seniority in one pass, excluding nulls."""
    counts = filter_facets(jobs, facets).groupBy(*FACETS).count()
    return (
        counts.unpivot("count", FACETS, "facet", "value")
        .where(isnotnull("value"))
        .groupBy("facet", "value")
        .agg(F.sum("count").alias("listings"))
    )


def value_counts(jobs: DataFrame, column: str, count_column: str) -> DataFrame:
    """Count rows per non-null value of `column`, returning the counts in `count_column`."""
    return (
        jobs.where(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias(count_column))
    )


def job_type_counts(jobs: DataFrame, facets: Facets = ALL_FACETS) -> DataFrame:
    """Count listings per job type."""
    return value_counts(filter_facets(jobs, facets), "job_type", "count")


def seniority_counts(jobs: DataFrame, facets: Facets = ALL_FACETS) -> DataFrame:
    """Count listings per seniority level."""
    return value_counts(filter_facets(jobs, facets), "seniority", "count")


def source_counts(jobs: DataFrame, facets: Facets = ALL_FACETS) -> DataFrame:
    """Count listings per source."""
    return value_counts(filter_facets(jobs, facets), "source", "listings")


def company_counts(
    jobs: DataFrame, facets: Facets = ALL_FACETS, limit: int = 20
) -> DataFrame:
    """Return the top companies by listing count."""
    counts = value_counts(filter_facets(jobs, facets), "company", "open_roles")
    return top(counts, "open_roles", "company", limit)


def skill_counts(
    jobs: DataFrame, facets: Facets = ALL_FACETS, limit: int = 15
) -> DataFrame:
    """Return the most mentioned skills for two audiences: 'all' listings and 'intern' listings."""
    skill_lists = (
        filter_facets(jobs, facets)
        .where(col("skills_mentioned") != "")
        .groupBy("skills_mentioned", is_internship().alias("for_interns"))
        .count()
    )
    audiences = when(col("for_interns"), lit(["all", "intern"])).otherwise(lit(["all"]))
    rank_window = Window.partitionBy("audience").orderBy(desc("mentions"), "skill")
    return (
        skill_lists.withColumn("skill", explode(split_at_commas("skills_mentioned")))
        .withColumn("audience", explode(audiences))
        .groupBy("audience", "skill")
        .agg(F.sum("count").alias("mentions"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= limit)
        .drop("place")
    )


def intern_skill_counts(
    jobs: DataFrame, facets: Facets = ALL_FACETS, limit: int = 15
) -> DataFrame:
    """Return `skill_counts` for the 'intern' audience, reading only internships."""
    counts = skill_counts(jobs.where(is_internship()), facets, limit)
    return counts.where(col("audience") == "intern").drop("audience")


def with_city(jobs: DataFrame) -> DataFrame:
    """Add a `city` column derived from the location."""
    return jobs.withColumn("city", extract_city("location"))


def city_counts(jobs: DataFrame, facets: Facets = ALL_FACETS) -> DataFrame:
    """Count listings per city."""
    by_city = with_city(filter_facets(jobs, facets)).groupBy("city")
    return by_city.agg(count("*").alias("listings"))


def select_browse_columns(jobs: DataFrame, facets: Facets = ALL_FACETS) -> DataFrame:
    """Filter by facets and select the `BROWSE_COLUMNS` that are present in the input."""
    available_columns = [name for name in BROWSE_COLUMNS if name in jobs.columns]
    return filter_facets(jobs, facets).select(*available_columns)


def search_listings(
    jobs: DataFrame, pattern: str, facets: Facets = ALL_FACETS, literal: bool = False
) -> DataFrame:
    """Return the listing table rows in which any column matches `pattern`, ignoring case.

    `pattern` is a Java regular expression unless `literal` is set. An empty pattern keeps all rows.
    """
    listings = select_browse_columns(jobs, facets)
    if not pattern:
        return listings
    # Use Unicode case folding and character classes, with line feed as the only line terminator.
    regex = "(?iUd)" + (re.escape(pattern) if literal else pattern)
    string_columns = (col(name).cast("string") for name in listings.columns)
    return listings.where(any_of(matches(column, regex) for column in string_columns))


def with_display_headers(df: DataFrame) -> DataFrame:
    """Rename columns for display: salary_clean becomes 'Salary Clean'."""
    return df.toDF(*(name.replace("_", " ").title() for name in df.columns))


def _preaggregate_kpis(jobs: DataFrame, *group_columns: str) -> DataFrame:
    return jobs.groupBy(*group_columns).agg(
        count("*").alias("total_listings"),
        count_if(is_internship()).alias("internship_roles"),
        count_if(has_salary_or_null()).alias("roles_with_salary"),
    )


def _group_by_selection(df: DataFrame) -> GroupedData:
    """Group rows by every matching facet combination. Null and 'All' values roll up only to 'All'."""
    for facet in FACETS:
        is_selectable = col(facet) != ALL
        options = when(is_selectable, array(lit(ALL), facet)).otherwise(lit([ALL]))
        df = df.withColumn(facet, explode(options))
    return df.groupBy(*FACETS)


def _kpi_sums() -> list[Column]:
    additive_kpis = ("total_listings", "internship_roles", "roles_with_salary")
    return [total(name).alias(name) for name in additive_kpis]
