"""Publishing the market reports, the dashboard's datasets and CSV exports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import dashboard
from jobtide.operators.dashboard import ALL_FACETS, FACETS, Facets
from jobtide.operators.reports import SHARED_SUMMARY
from jobtide.operators.summaries import company_summary
from jobtide.plans.snapshots import load_jobs
from jobtide.sources.csv_files import read_csv, write_csv
from jobtide.sources.folders import Folder
from jobtide.sources.history import scan_jobs
from jobtide.sources.results import (
    map_concurrently,
    publication,
    publish,
    read_published,
    run_concurrently,
)
from jobtide.sources.scratch import Workspace


class NoDataError(RuntimeError):
    """Raised when the history has no rows and there is no snapshot to fall back on."""


def publish_reports(
    spark: SparkSession, history_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write each of the 17 reports to a folder named after it, then read them back and return them.

    Fifteen are built from three shared summaries, which take one scan each, and the other two take
    one scan each. The history stays registered as the `jobs` view, so it can be used for ad hoc
    SQL queries.
    """
    jobs = scan_jobs(spark, history_path)
    summary_fns = set(SHARED_SUMMARY.values()) - {None}
    with Workspace(spark) as workspace:
        summaries = map_concurrently(
            spark,
            lambda summary_fn: summary_fn(jobs).transform(workspace.store),
            summary_fns,
        )
        company_metrics = summaries[company_summary]
        reports = {
            report_fn.__name__: (
                report_fn(summaries[summary_fn])
                if summary_fn
                else report_fn(jobs, companies=company_metrics)
            )
            for report_fn, summary_fn in SHARED_SUMMARY.items()
        }
        return publish(spark, reports, output_dir)


def refresh_dashboard(
    spark: SparkSession,
    history_path: str,
    output_dir: str,
    facets: Facets = ALL_FACETS,
    snapshot_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Write all dashboard datasets for the selected facets, then read them back and return them.

    The history is scanned twice: once for the filter options and last-updated date, which do not
    depend on the selection, and once for the listings table. All charts are built from that table.
    """
    jobs = load_jobs(spark, history_path, snapshot_dir)
    facet_summary = jobs.groupBy(*FACETS).agg(F.max("scraped_at").alias("scraped_at"))
    with Workspace(spark) as workspace, publication(spark, output_dir) as write:
        facet_summary, tables = run_concurrently(
            spark,
            partial(workspace.store, facet_summary),
            partial(write, {"listings": dashboard.select_browse_columns(jobs, facets)}),
        )
        listings = tables["listings"]
        last_updated = dashboard.last_updated(facet_summary)
        widgets = {
            "facet_options": dashboard.facet_options(facet_summary),
            "last_updated": last_updated,
            "kpis": dashboard.compute_kpis(listings).withColumn(
                "last_updated", last_updated.scalar()
            ),
            "facet_counts": dashboard.facet_counts(listings),
            "company_counts": dashboard.company_counts(listings),
            "skill_counts": dashboard.skill_counts(listings),
            "city_counts": dashboard.city_counts(listings),
        }
        if facet_summary.isEmpty():
            message = (
                f"No listings in {history_path} or a snapshot; ingest some pages first"
            )
            raise NoDataError(message)
        write(widgets)
    return read_published(spark, tables | widgets, output_dir)


def export_filtered(
    jobs: DataFrame, output_dir: str, export_date: date, facets: Facets = ALL_FACETS
) -> DataFrame:
    """Export the filtered rows with their city to listings_YYYYMMDD.csv and read them back."""
    spark = jobs.sparkSession
    filtered_jobs = dashboard.with_city(dashboard.filter_facets(jobs, facets))
    folder = Folder(spark, output_dir)
    file_name = f"listings_{export_date:%Y%m%d}.csv"
    with folder.staging() as staged:
        write_csv(filtered_jobs, staged.path)
        folder.install(staged, file_name)
    return read_csv(spark, [(folder / file_name).path], filtered_jobs.schema)
