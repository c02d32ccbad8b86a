"""Queries that publish reports, dashboard datasets or an export, and return the written data."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jobtide.operators.dashboard import KPI_NAMES, Facets
from jobtide.plans import publishing, weekly
from jobtide.plans.ingest import import_history
from jobtide.queries import dashboard, reports
from jobtide.queries import sql_terms as sql
from jobtide.queries.storage import THROUGH_CSV
from jobtide.sources.scratch import create_scratch_path
from jobtide.sources.tables import read_jobs, table_path

BOARD_ONLY = Facets(source="Board")
BOARD_ANALYSTS = Facets(job_type="Data Analyst", source="Board", seniority="Mid-Level")

# Maps each report name to its (dimension, main metric).
HEADLINES = {
    "overview": ("NULL", "total_listings"),
    "source_share": ("source", "total_listings"),
    "job_type_share": ("job_type", "total"),
    "top_companies": ("company", "open_roles"),
    "intern_companies": ("company", "intern_roles"),
    "seniority_breadth": ("company", "seniority_levels"),
    "skill_demand": ("skill", "mentions"),
    "intern_skill_demand": ("skill", "mentions"),
    "skill_gap": ("skill", "senior_demand"),
    "location_share": ("city", "listings"),
    "work_model_split": ("work_model", "listings"),
    "salary_disclosure": ("salary_transparency", "listings"),
    "salary_transparency": ("company", "total_roles"),
    "daily_trend": ("scrape_date", "new_listings"),
    "weekly_change": ("job_type", "listings"),
    "internship_targets": ("company", "total_roles"),
    "hiring_rank": ("company", "hiring_rank"),
}


def _main_metric_exprs(report: str) -> list[str]:
    dimension, metric = HEADLINES[report]
    week = "week_num" if report == "weekly_change" else "NULL"
    return [
        f"'{report}' AS report",
        f"CAST({dimension} AS STRING) AS item",
        f"CAST({week} AS STRING) AS week_num",
        f"{metric} AS figure",
    ]


ANALYSIS_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {', '.join(_main_metric_exprs(name))} FROM ({getattr(reports, f'{name.upper()}_SQL')})"
    for name in HEADLINES
)


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all 17 reports and return the main metric of every published row."""
    history_path = table_path(data_dir, "job_history")
    published = publishing.publish_reports(
        spark, history_path, create_scratch_path(spark)
    )
    metric_dfs = (
        df.selectExpr(*_main_metric_exprs(name)) for name, df in published.items()
    )
    return reduce(DataFrame.union, metric_dfs)


DASHBOARD_REFRESH_SQL = f"""
WITH job_history AS (FROM main.job_history WHERE source = 'Board')
SELECT 'kpis' AS widget, label, amount
FROM ({dashboard.KPIS_SQL}) UNPIVOT (amount FOR label IN (COLUMNS(* EXCLUDE last_updated)))
UNION ALL FROM ({dashboard.FACET_COUNTS_SQL})
UNION ALL SELECT 'company', * FROM ({dashboard.company_counts_sql("true")})
UNION ALL SELECT if(audience = 'all', 'skills', 'intern_skills'), skill, mentions
    FROM ({dashboard.SKILL_COUNTS_SQL})
UNION ALL SELECT 'city', * FROM ({dashboard.CITY_COUNTS_SQL})
"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, facets: Facets = BOARD_ONLY
) -> DataFrame:
    """Publish the dashboard datasets for `facets` and return all widget metrics in long format."""
    history_path = table_path(data_dir, "job_history")
    published = publishing.refresh_dashboard(
        spark, history_path, create_scratch_path(spark), facets
    )
    skill_chart = when(col("audience") == "all", "skills").otherwise("intern_skills")
    widgets = [
        published["kpis"]
        .unpivot([], KPI_NAMES, "label", "amount")
        .select(lit("kpis"), "*"),
        published["facet_counts"],
        published["company_counts"].select(lit("company"), "*"),
        published["skill_counts"].select(skill_chart, "skill", "mentions"),
        published["city_counts"].select(lit("city"), "*"),
    ]
    return reduce(DataFrame.union, widgets).toDF("widget", "label", "amount")


EXPORT_FILTERED_SQL = f"""
SELECT id, run_id, {THROUGH_CSV}, {sql.DASHBOARD_CITY} AS city
FROM job_history
WHERE job_type = 'Data Analyst' AND source = 'Board' AND seniority = 'Mid-Level'
"""


def export_filtered(
    spark: SparkSession,
    data_dir: str,
    facets: Facets = BOARD_ANALYSTS,
    day: date | None = None,
) -> DataFrame:
    """Export the filtered listings and their cities to a CSV dated `day` (today by default)."""
    jobs = read_jobs(spark, data_dir)
    return publishing.export_filtered(
        jobs, create_scratch_path(spark), day or date.today(), facets
    )


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the internship shortlist changes from adding `listing_pages` to `job_history`."""
    scratch_dir = create_scratch_path(spark)
    history_path = f"{scratch_dir}/history"
    pages_path = table_path(data_dir, "listing_pages")
    import_history(read_jobs(spark, data_dir), history_path)
    return weekly.weekly_refresh(
        spark,
        pages_path,
        history_path,
        f"{scratch_dir}/snapshots",
        f"{scratch_dir}/reports",
    )
