"""CSV snapshot naming and record-level validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    when,
)

from jobtide.functions.dates import parse_time
from jobtide.functions.text import matches
from jobtide.schemas import LISTING
from jobtide.sources.csv_files import (
    FIELD_PATTERN,
    NON_NULL_COLUMNS,
    RECORD_PATTERN,
    SNAPSHOT_SUFFIX,
    snapshot_name,
)

RESTORED = "restored"
BAD_TIME = "bad_time"
MALFORMED = "malformed"

_HEADER_PATTERN = (
    "^" + ",".join(f'(?:{name}|"{name}")' for name in LISTING.names) + r"\z"
)
_FULL_RECORD_PATTERN = rf"^{RECORD_PATTERN}\z"


def assign_snapshot_names(runs: DataFrame) -> DataFrame:
    """Map each `snapshot_name` to the `run_id` of the latest run that finished in that minute."""
    return (
        runs.where(isnotnull("finished_at"))
        .groupBy(snapshot_name("finished_at").alias("snapshot_name"))
        .agg(max_by("run_id", struct("finished_at", "run_id")).alias("run_id"))
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Parse the records of completed snapshots and add a validation `outcome` to each.

    Headers and empty records are skipped. A record with invalid quoting or the wrong field count is
    malformed, and all its fields are null. An invalid timestamp only sets `scraped_at` to null.
    """
    records = _filter_completed_snapshots(lines).where(
        (col("csv_text") != "") & ~matches("csv_text", _HEADER_PATTERN)
    )
    comma_terminated = concat("csv_text", lit(","))
    fields = regexp_extract_all(comma_terminated, lit(f"({FIELD_PATTERN}),"), 1)
    extracted = records.withColumn(
        "fields", when(matches("csv_text", _FULL_RECORD_PATTERN), fields)
    ).withColumns(
        {name: _extract_field(index, name) for index, name in enumerate(LISTING.names)}
    )
    outcome = (
        when(isnull("fields"), MALFORMED)
        .when(isnotnull("scraped_at") & isnull(parse_time("scraped_at")), BAD_TIME)
        .otherwise(RESTORED)
    )
    parsed = extracted.withColumns(
        {"outcome": outcome, "scraped_at": parse_time("scraped_at")}
    )
    return parsed.select(*lines.columns, "outcome", *LISTING.names)


def get_latest_snapshot_listings(lines: DataFrame) -> DataFrame:
    """Return the well-formed records of the latest completed snapshot, by file name."""
    latest_file = _filter_completed_snapshots(lines).agg(F.max("file_name")).first()[0]
    well_formed = lines.where(
        (col("file_name") == latest_file) & matches("csv_text", _FULL_RECORD_PATTERN)
    )
    return validate_records(well_formed).select(*LISTING.names)


def _filter_completed_snapshots(lines: DataFrame) -> DataFrame:
    return lines.where(col("file_name").endswith(SNAPSHOT_SUFFIX))


def _extract_field(index: int, name: str) -> Column:
    field = f"fields[{index}]"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    value = f"""if(startswith({field}, '"'), {unquoted}, {field})"""
    return expr(value if name in NON_NULL_COLUMNS else f"nullif({value}, '')")
