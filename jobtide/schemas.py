"""Schema definitions and validation for all input and output tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT, TIME = StringType(), TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


class SchemaError(ValueError):
    """Raised when data does not match a table's declared columns, types or keys."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate `base_schemas` and append one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The scraped fields of a listing, and the labels derived from them during cleaning.
ADVERT = build_schema(
    title=TEXT,
    company=TEXT,
    location=TEXT,
    salary=TEXT,
    summary=TEXT,
    posted=TEXT,
    url=TEXT,
    source=TEXT,
    search_term=TEXT,
    scraped_at=TIME,
)
LABELS = build_schema(
    job_type=TEXT, seniority=TEXT, skills_mentioned=TEXT, salary_clean=TEXT
)
LISTING = build_schema(ADVERT, LABELS)

# Lineage columns identifying a listing's source card; null if it did not come from a landed page.
CARD_ORIGIN = build_schema(term_idx=LONG, page_no=INT, card_pos=INT)

RAW_LISTINGS = build_schema(build_schema(run_id=LONG, ingest_seq=LONG), ADVERT)
CLEAN_LISTINGS = build_schema(RAW_LISTINGS, LABELS)
JOB_HISTORY = build_schema(build_schema(id=LONG, run_id=LONG), LISTING)

LISTING_PAGES = build_schema(
    run_id=LONG,
    term_idx=LONG,
    search_term=TEXT,
    source=TEXT,
    page_no=INT,
    url=TEXT,
    status=INT,
    html=TEXT,
    fetched_at=TIME,
)
SNAPSHOT_LINES = build_schema(line_id=LONG, file_name=TEXT, csv_text=TEXT)
SEARCH_TERMS = build_schema(term_idx=LONG, search_term=TEXT)
SCRAPE_RUNS = build_schema(run_id=LONG, started_at=TIME, finished_at=TIME)
KEYWORD_RULES = build_schema(rule_id=LONG, rule_set=TEXT, keyword=TEXT, label=TEXT)
SKILL_TERMS = build_schema(phrase_id=LONG, phrase=TEXT, skill=TEXT)


def enforce_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select the columns of `schema`, or raise `SchemaError` listing missing or mistyped columns.

    Existing columns are never cast. Missing columns listed in `optional` are filled with nulls.
    """
    actual_types = dict(df.dtypes)
    errors, null_columns = [], {}
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name in actual_types:
            if actual_types[field.name] != expected_type:
                errors.append(
                    f"{field.name} is {actual_types[field.name]}, not {expected_type}"
                )
        elif field.name in optional:
            null_columns[field.name] = lit(None).cast(expected_type)
        else:
            errors.append(f"{field.name} is missing")
    if errors:
        raise SchemaError("; ".join(errors))
    return df.withColumns(null_columns).selectExpr(*schema.names)
