"""Queries over `job_history` that compute estimates from sketches or trained models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtide.models import job_type, salary
from jobtide.models.segments import segment_employers
from jobtide.operators import sketches
from jobtide.sources.results import publish
from jobtide.sources.scratch import create_scratch_path
from jobtide.sources.tables import read_jobs

# Models are trained on rows scraped before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2025, 10, 1)


def approx_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies and titles per month and overall from stored monthly sketches."""
    datasets = {"monthly": sketches.build_monthly_sketches(read_jobs(spark, data_dir))}
    return sketches.approx_overview(
        publish(spark, datasets, create_scratch_path(spark))["monthly"]
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent job titles with approximate, error-bounded counts."""
    return sketches.approx_frequent_titles(read_jobs(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual salary quantiles per city and job type."""
    return sketches.approx_salary_quantiles(read_jobs(spark, data_dir))


def predict_job_type(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each held-out advert's job type from its text, alongside the stored label."""
    return job_type.predict_job_type(read_jobs(spark, data_dir), cutoff).rows


def estimate_salary(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the annual salary of every listing outside the training set."""
    return salary.estimate_salary(read_jobs(spark, data_dir), cutoff).rows


def employer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employers into six segments by skill mix, also storing segment sizes and profiles."""
    segmentation = segment_employers(read_jobs(spark, data_dir))
    datasets = {"members": segmentation.members, "segments": segmentation.segments}
    return publish(spark, datasets, create_scratch_path(spark))["members"]
