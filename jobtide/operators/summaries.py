"""Pre-aggregated summaries of the history that feed the market reports.

Each aggregation also accepts a finer-grained summary of the same type in place of the history. This
lets many reports share one scan, and lets a stream maintain a summary to build reports from.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, size, when

from jobtide.functions.dates import day_of, week_num
from jobtide.functions.labels import is_internship, location_bucket, work_model
from jobtide.functions.measures import total
from jobtide.functions.pay import has_salary_or_null, has_salary

# Derived columns that listings can be grouped by, in addition to their stored columns.
DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "city": lambda: location_bucket("location"),
    "work_model": lambda: work_model("title", "summary"),
    "salary_transparency": lambda: (
        when(has_salary_or_null(), "Salary Listed").otherwise("No Salary Listed")
    ),
    "scrape_date": lambda: day_of("scraped_at"),
    "week_num": lambda: week_num("scraped_at"),
}


@dataclass(frozen=True)
class Summary:
    """Pre-aggregated listings, identified by wrapper type rather than by column names."""

    rows: DataFrame

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply `func` to the rows (e.g. to materialize them), preserving the summary type."""
        return type(self)(func(self.rows))

    def where(self, condition: Column) -> Self:
        """Filter the summary to the groups that match `condition`."""
        return self.transform(lambda df: df.where(condition))


class ListingCounts(Summary):
    """A result of `aggregate_listing_counts`."""


class CompanyFigures(Summary):
    """A result of `aggregate_company_metrics`."""


Listings = DataFrame | Summary


def aggregate_listing_counts(jobs: Listings, *group_cols: str) -> DataFrame:
    """Count all `listings` and those `with_salary` per group."""
    if isinstance(jobs, ListingCounts):
        jobs = jobs.rows
        keys = group_cols
        listings = F.sum("listings")
        with_salary = F.sum("with_salary")
    else:
        keys = [
            DERIVED_COLUMNS[key]().alias(key) if key in DERIVED_COLUMNS else key
            for key in group_cols
        ]
        listings = count("*")
        with_salary = count_if(has_salary())
    return jobs.groupBy(*keys).agg(
        listings.alias("listings"), with_salary.alias("with_salary")
    )


def aggregate_company_metrics(jobs: Listings, *label_cols: str) -> DataFrame:
    """Return one row per company, with its `total_roles` and `roles_with_salary`.

    Each of `label_cols` adds the company's distinct `..._values` and their `..._count`; job_type
    also adds `intern_roles`. Pre-aggregating by company and labels limits skew from hot companies.
    """
    if isinstance(jobs, CompanyFigures):
        return jobs.rows
    metrics = {
        "total_roles": F.sum("listings"),
        "roles_with_salary": F.sum("with_salary"),
    }
    for label in label_cols:
        distinct_values = collect_set(label)
        # With a single label, pre-aggregation leaves one row per value, so a plain count suffices.
        distinct_count = (
            count(label) if len(label_cols) == 1 else size(distinct_values).cast("long")
        )
        metrics |= {
            f"{label}_count": distinct_count,
            f"{label}_values": distinct_values,
        }
    if "job_type" in label_cols:
        metrics["intern_roles"] = total("listings", where=is_internship())
    by_company = aggregate_listing_counts(jobs, "company", *label_cols).groupBy(
        "company"
    )
    return by_company.agg(*(metric.alias(name) for name, metric in metrics.items()))


def market_summary(jobs: DataFrame) -> ListingCounts:
    """Build the listing counts used by all share and trend reports."""
    return ListingCounts(
        aggregate_listing_counts(jobs, "source", "job_type", *DERIVED_COLUMNS)
    )


def skill_summary(jobs: DataFrame) -> ListingCounts:
    """Build the listing counts used by all skill reports."""
    return ListingCounts(
        aggregate_listing_counts(jobs, "skills_mentioned", "job_type", "seniority")
    )


def company_summary(jobs: DataFrame) -> CompanyFigures:
    """Build the metrics used by all company rankings."""
    return CompanyFigures(aggregate_company_metrics(jobs, "job_type", "seniority"))
