"""Read input tables with their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide import schemas

TABLES = {
    "job_history": schemas.JOB_HISTORY,
    "raw_listings": schemas.RAW_LISTINGS,
    "listing_pages": schemas.LISTING_PAGES,
    "snapshot_lines": schemas.SNAPSHOT_LINES,
    "search_terms": schemas.SEARCH_TERMS,
    "scrape_runs": schemas.SCRAPE_RUNS,
    "keyword_rules": schemas.KEYWORD_RULES,
    "skill_terms": schemas.SKILL_TERMS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table's Parquet file or directory in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` using its schema in `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `job_history`, the input to most analyses, from `data_dir`."""
    return read_table(spark, data_dir, "job_history")


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan by `keys` if it has too few partitions to use all cores.

    Pages and job posting text compress well, so even a small file can be expensive to process.
    Input with enough partitions is returned unchanged, so large tables are never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics available to the optimizer."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
