"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from jobtide import schemas
from jobtide.sources.tables import TABLES, literal_table, table_path

MONDAY = datetime(2025, 1, 6, 6, 0)
# Synthetic input: a numeric HTML entity that exceeds Python's integer conversion limit.
UNPARSEABLE_HTML = f"&#{'9' * 5000};"


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir, **tables):
    """Write all tables to data_dir and return its path. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(table_path(data_dir, name), schema, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    result = connection.sql(statement)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def make_df(spark, schema, rows):
    """Create a DataFrame from dictionaries, filling missing keys with null."""
    return literal_table(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_jobs_df(spark, *rows):
    rows_with_ids = (
        {"id": n, "run_id": 1, "scraped_at": MONDAY} | row
        for n, row in enumerate(rows, 1)
    )
    return make_df(spark, schemas.JOB_HISTORY, rows_with_ids)


def make_raw_row(ingest_seq, title, company="acme", **overrides):
    defaults = {
        "run_id": 1,
        "source": "Board",
        "search_term": "data",
        "scraped_at": MONDAY,
    }
    return (
        defaults
        | {"ingest_seq": ingest_seq, "title": title, "company": company}
        | overrides
    )


def make_raw_df(spark, *rows):
    return make_df(spark, schemas.RAW_LISTINGS, rows)


def make_listing_page(html, page_no=1, **overrides):
    defaults = {
        "run_id": 1,
        "term_idx": 0,
        "search_term": "data",
        "source": "Board",
        "status": 200,
    }
    return (
        defaults | {"html": html, "page_no": page_no, "fetched_at": MONDAY} | overrides
    )


def create_pages_df(spark, *pages):
    return make_df(spark, schemas.LISTING_PAGES, pages)


def make_job_cards_html(*titles):
    return "".join(f'<div class="job"><h2>{title}</h2></div>' for title in titles)


def skills_of(row):
    return {skill.strip() for skill in (row["skills_mentioned"] or "").split(",")} - {
        ""
    }


def evaluate_expression(spark, expression, values, data_type=schemas.TEXT):
    """Evaluate a column expression on each input value and return the results."""
    df = literal_table(
        spark, [[value] for value in values], schemas.build_schema(value=data_type)
    )
    return [row[0] for row in df.select(expression("value")).collect()]


@contextmanager
def setting(spark, key, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_rows(df, expected):
    """Assert that the DataFrame's rows match the expected dictionaries, ignoring order."""
    assert_same_rows(df.columns, df.collect(), expected)


def assert_same_rows(columns, rows, expected):
    def to_multiset(records):
        return Counter(
            tuple(
                round(row[c], 8) if isinstance(row[c], float) else row[c]
                for c in columns
            )
            for row in records
        )

    actual_counts = to_multiset(rows)
    expected_counts = to_multiset(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def get_data_file_mtimes(directory):
    """Map each non-hidden file under a directory to its modification time in nanoseconds."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {
        path: path.stat().st_mtime_ns
        for path in files
        if not any(
            part.startswith(("_", ".")) for part in path.relative_to(directory).parts
        )
    }
