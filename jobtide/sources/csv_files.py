"""CSV I/O for snapshots and exports, and snapshot folder management."""

from collections.abc import Callable, Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    greatest,
    inline,
    input_file_name,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from jobtide import schemas
from jobtide.functions.text import ColumnOrName, as_column
from jobtide.sources.folders import Folder
from jobtide.sources.results import map_concurrently
from jobtide.sources.scratch import Workspace, materialize
from jobtide.sources.tables import literal_table

SNAPSHOT_SUFFIX = ".csv"

# CSV cannot distinguish null from "". Empty fields read as "" in these columns and null elsewhere.
NON_NULL_COLUMNS = ("summary", "skills_mentioned")

# Spark's CSV parser silently repairs malformed quoting, so validate records against this grammar.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'
RECORD_PATTERN = rf"(?:{FIELD_PATTERN},){{{len(schemas.LISTING) - 1}}}+{FIELD_PATTERN}"
_FIELDS_PATTERN = rf"\A(?:{FIELD_PATTERN},)*+{FIELD_PATTERN}\z"
_RECORDS_PER_FILE = 50_000

# Identifies an input split (the part of a file one task reads) by path and starting byte offset.
_SPLIT_KEY = ["path", "split"]

# RFC 4180 in UTF-8: quotes are doubled, backslashes are literal and whitespace is preserved.
_DIALECT_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_WRITE_OPTIONS = _DIALECT_OPTIONS | {
    "header": "true",
    "lineSep": "\n",
    "emptyValue": "",
}
_READ_OPTIONS = _WRITE_OPTIONS | {"multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write `df` as a folder of CSV part files, each with a header row."""
    writer = df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
    writer.partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    df = spark.read.options(**_READ_OPTIONS).schema(schema).csv(list(paths))
    return df.fillna("", [name for name in NON_NULL_COLUMNS if name in schema.names])


def snapshot_name(finished_at: ColumnOrName) -> Column:
    """Format a local timestamp as `jobs_YYYYMMDD_HHMM.csv`."""
    timestamp_pattern = r"^(\d+)-(\d+)-(\d+) (\d+):(\d+).*"
    replacement = f"jobs_$1$2$3_$4$5{SNAPSHOT_SUFFIX}"
    return regexp_replace(
        as_column(finished_at).cast("string"), timestamp_pattern, replacement
    )


class SnapshotFolder:
    """Timestamped CSV snapshots, one per run. Each is a folder of part files or a single file."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def names(self) -> list[str]:
        """List the names of committed snapshots, oldest first."""
        return [name for name in self.folder.names() if name.endswith(SNAPSHOT_SUFFIX)]

    def notes(self) -> dict[str, dict]:
        """Return each snapshot's metadata, such as `run_id`; empty if written by another tool."""
        return {name: (self.folder / name).note() for name in self.names()}

    def write(
        self, listings: DataFrame, metadata: Mapping[str, dict] | None = None
    ) -> list[str]:
        """Write one snapshot per `snapshot_name` in a single pass and return the names.

        Only existing snapshots with matching names are overwritten. Large snapshots are written
        by multiple tasks.
        """
        with self.folder.staging() as staged:
            output_df = listings.select("snapshot_name", *schemas.LISTING.names)
            write_csv(
                output_df.hint("rebalance", "snapshot_name"),
                staged.path,
                "snapshot_name",
            )
            partitions = {
                dir_name.removeprefix("snapshot_name="): staged / dir_name
                for dir_name in staged.names()
            }
            if metadata:
                map_concurrently(
                    staged.spark,
                    lambda name: partitions[name].write_note(metadata[name]),
                    partitions,
                )
            for name, partition in partitions.items():
                self.folder.install(partition, name)
        return list(partitions)

    def read(self) -> DataFrame:
        """Read all snapshots created by `write`, adding a `snapshot_name` column."""
        spark, names = self.folder.spark, self.names()
        if not names:
            name_schema = schemas.build_schema(snapshot_name=schemas.TEXT)
            return literal_table(
                spark, [], schemas.build_schema(name_schema, schemas.LISTING)
            )
        listings = read_csv(spark, self._paths(names), schemas.LISTING)
        return listings.select(_input_snapshot_name().alias("snapshot_name"), "*")

    def lines(self, names: Sequence[str]) -> DataFrame:
        """Read the named snapshots as raw text records, tolerating corrupt files.

        If a line does not start a well-formed record, it becomes its own record and parsing resumes
        on the next line, so corruption does not affect later records. Large files are read and
        split into records in parallel. `line_id` is the record's starting line number, counted
        continuously across files.
        """
        spark = self.folder.spark
        if not names:
            return literal_table(spark, [], schemas.SNAPSHOT_LINES)
        raw_lines = spark.read.text(self._paths(names), lineSep="\n").select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            _input_snapshot_name().alias("file_name"),
            "value",
            (regexp_count("value", lit('"')) % 2 == 1).alias("odd"),
        )
        with Workspace(spark) as workspace:
            lines = workspace.store(raw_lines)
            increments = {"line_id": lit(1), "stretch": col("odd").cast("int")}
            lines = workspace.replace(
                lines, _add_running_totals(lines, "place", increments, F.sum, add)
            )
            return materialize(
                _assemble_records(lines, workspace.store(_find_multiline_spans(lines)))
            )

    def _paths(self, names: Sequence[str]) -> list[str]:
        return [f"{self.folder.path}/{name}" for name in names]


def _add_running_totals(
    df: DataFrame,
    order_by: str,
    values: Mapping[str, Column],
    aggregate: Callable,
    combine: Callable,
) -> DataFrame:
    """Add running aggregates across splits. Only one row per split is shuffled to a single task."""
    split_window = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_splits_window = Window.orderBy(*_SPLIT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_totals = (
        df.groupBy(*_SPLIT_KEY)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .withColumns(
            {
                name: coalesce(aggregate(name).over(prior_splits_window), lit(0))
                for name in values
            }
        )
    )
    return df.join(prior_totals, _SPLIT_KEY).withColumns(
        {
            name: combine(col(name), aggregate(value).over(split_window))
            for name, value in values.items()
        }
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return each candidate multiline `record` with a `well_formed` flag and line join `keys`.

    A candidate starts on a line with an `odd` number of quotes and ends on the next such line.
    Lines are validated individually, so an unmatched quote cannot cause the rest of the file to be
    collected into one row.
    """
    value = col("value")
    has_odd_quotes = col("odd")
    span_id = col("stretch")
    quote = lit('"')
    padded_open_line = concat(when(has_odd_quotes, "").otherwise(quote), value, quote)
    padded_closing_line = concat(quote, _strip_carriage_return(value))
    fragments = lines.withColumns(
        {"record": span_id, "commas": _count_delimiters(padded_open_line)}
    ).unionByName(
        lines.where(has_odd_quotes).withColumns(
            {"record": span_id - 1, "commas": _count_delimiters(padded_closing_line)}
        )
    )
    is_well_formed = (count_if(has_odd_quotes) == 2) & (
        F.sum("commas") == len(schemas.LISTING) - 1
    )
    return fragments.groupBy("path", "record").agg(
        collect_set(struct("split", "stretch", "odd")).alias("keys"),
        F.min("split").alias("split"),
        is_well_formed.alias("well_formed"),
    )


def _assemble_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Concatenate valid multiline spans into records. Each remaining line is its own record."""
    # A line cannot both end one record and start another, so select alternate adjacent spans.
    malformed_markers = {
        "last_broken": when(col("well_formed"), 0).otherwise(col("record"))
    }
    record_keys = (
        _add_running_totals(spans, "record", malformed_markers, F.max, greatest)
        .where((col("record") - col("last_broken")) % 2 == 1)
        .select("path", "record", inline("keys"))
    )
    lines = lines.join(record_keys, [*_SPLIT_KEY, "stretch", "odd"], "left")
    sorted_lines = sort_array(collect_list(struct("line_id", "value")))["value"]
    multiline_records = (
        lines.where(isnotnull("record"))
        .groupBy("file_name", "record")
        .agg(
            array_join(sorted_lines, "\n").alias("value"),
            F.min("line_id").alias("line_id"),
        )
        .drop("record")
    )
    records = (
        lines.where(isnull("record"))
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    return records.select(
        "line_id", "file_name", _strip_carriage_return("value").alias("csv_text")
    )


def _count_delimiters(text: Column) -> Column:
    """Count field delimiters. Malformed quoting returns a count too high for a valid record."""
    delimiter_count = length(regexp_replace(text, r'"[^"]*+"|[^,"]++', ""))
    return when(text.rlike(_FIELDS_PATTERN), delimiter_count).otherwise(
        len(schemas.LISTING)
    )


def _strip_carriage_return(line: ColumnOrName) -> Column:
    return regexp_replace(line, r"\r\z", "")


def _input_snapshot_name() -> Column:
    """Return the row's input file name, or the parent folder name for a part file."""
    path = input_file_name()
    file_name = substring_index(path, "/", -1)
    folder_name = substring_index(substring_index(path, "/", -2), "/", 1)
    return when(file_name.startswith("part-"), folder_name).otherwise(file_name)
