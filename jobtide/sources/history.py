"""Parquet tables partitioned by scrape run, including the listing history."""

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, lit, struct
from pyspark.sql.types import StructType

from jobtide import schemas
from jobtide.sources.folders import Folder
from jobtide.sources.results import map_concurrently
from jobtide.sources.tables import literal_table

HISTORY = schemas.build_schema(schemas.JOB_HISTORY, schemas.CARD_ORIGIN)
# Metadata key for a run built from a journal: its number of journal files at build time.
JOURNAL_FILES = "journal_files"

_PARTITION_PREFIX = "run_id="
_NULL_PARTITION = f"{_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__"


def in_runs(run_ids: Collection[int]) -> Column:
    """Return a predicate matching the given runs. Enables partition pruning on a run table."""
    id_list = ", ".join(f"{run_id:d}" for run_id in run_ids)
    return expr(f"run_id IN ({id_list})" if id_list else "false")


def collect_run_ids(rows: DataFrame) -> list[int]:
    """Collect the sorted, distinct run IDs in `rows`, one per target table partition."""
    run_ids = [row.run_id for row in rows.select("run_id").distinct().collect()]
    if None in run_ids:
        raise schemas.SchemaError("run_id is null in some rows")
    return sorted(run_ids)


class RunTable:
    """A table partitioned by `run_id`, in which each run is written atomically.

    Writers can attach metadata (a note) to each run, which is committed together with its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        optional: Collection[str] = (),
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self.optional = optional

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.folder.exists()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.create()

    def run_ids(self) -> list[int]:
        """List the stored run IDs without reading any rows."""
        return _list_partition_run_ids(self.folder)

    def notes(self, run_ids: Collection[int] | None = None) -> dict[int, dict]:
        """Return the metadata of each stored run, optionally limited to `run_ids`."""
        stored_ids = [
            run for run in self.run_ids() if run_ids is None or run in run_ids
        ]
        return {
            run_id: (self.folder / f"{_PARTITION_PREFIX}{run_id}").note()
            for run_id in stored_ids
        }

    def read(self, run_ids: Collection[int] | None = None) -> DataFrame:
        """Read the table. If `run_ids` is given, list and read only those partitions."""
        spark, path = self.folder.spark, self.folder.path
        reader = spark.read.schema(self.schema)
        if run_ids is None:
            self.folder.recover()
            rows = reader.parquet(path)
        elif stored_ids := sorted(set(run_ids).intersection(self.run_ids())):
            partition_paths = (
                f"{path}/{_PARTITION_PREFIX}{run_id}" for run_id in stored_ids
            )
            rows = reader.option("basePath", path).parquet(*partition_paths)
        else:
            rows = literal_table(spark, [], self.schema)
        return schemas.enforce_schema(rows, self.schema)

    def unstored(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose run is not stored yet."""
        return rows.where(isnull("run_id") | ~in_runs(self.run_ids()))

    def append(self, rows: DataFrame, **metadata) -> list[int]:
        """Append the runs that are not stored yet and return their IDs.

        Runs are committed one at a time in ascending order, so a retry resumes where it stopped.
        """
        return self.put(
            self.unstored(schemas.enforce_schema(rows, self.schema, self.optional)),
            **metadata,
        )

    def put(self, rows: DataFrame, **metadata) -> list[int]:
        """Write the runs in `rows`, overwriting their existing partitions, and return their IDs."""
        return self._write(rows, defaultdict(lambda: metadata))

    def replace(self, rows: DataFrame, run_metadata: Mapping[int, dict]) -> None:
        """Overwrite the runs in `run_metadata` with `rows`, dropping any that have no rows."""
        written_ids = self._write(rows.where(in_runs(run_metadata)), run_metadata)
        for run_id in set(run_metadata).difference(written_ids):
            self.folder.supersede(f"{_PARTITION_PREFIX}{run_id}")

    def _write(self, rows: DataFrame, run_metadata: Mapping[int, dict]) -> list[int]:
        spark = self.folder.spark
        rows = schemas.enforce_schema(rows, self.schema, self.optional)
        with self.folder.staging() as staging:
            rows.write.partitionBy("run_id").parquet(staging.path)
            partitions = {
                run_id: staging / f"{_PARTITION_PREFIX}{run_id}"
                for run_id in _list_partition_run_ids(staging)
            }
            stats = self._figures(
                RunTable(spark, staging.path, self.schema), partitions
            )
            metadata = {
                run_id: run_metadata[run_id] | stats.get(run_id, {})
                for run_id in partitions
            }
            ids_with_metadata = [run_id for run_id in partitions if metadata[run_id]]
            map_concurrently(
                spark,
                lambda run_id: partitions[run_id].write_note(metadata[run_id]),
                ids_with_metadata,
            )
            for run_id, partition in partitions.items():
                self.folder.install(partition, f"{_PARTITION_PREFIX}{run_id}")
        return list(partitions)

    def _figures(self, table: "RunTable", run_ids: Collection[int]) -> dict[int, dict]:
        """Return per-run statistics to add to the metadata. Subclasses may override this."""
        return {}


class History(RunTable):
    """The listing history: one row per observation of a job posting in a run, with a unique ID.

    Each run's metadata records its row count (`rows`), `last_id` and `finished_at`, so appending
    does not need to scan existing rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType = HISTORY):
        super().__init__(spark, path, schema, optional=schemas.CARD_ORIGIN.names)

    def notes(self, run_ids: Collection[int] | None = None) -> dict[int, dict]:
        """Return each run's metadata, computing missing statistics from its rows."""
        run_metadata = super().notes(run_ids)
        stats = self._figures(
            self, [run for run, meta in run_metadata.items() if "rows" not in meta]
        )
        return {
            run_id: meta | stats.get(run_id, {})
            for run_id, meta in run_metadata.items()
        }

    def next_id(self) -> int:
        """Return the maximum stored ID plus one, or 1 if the history is empty."""
        return max((meta["last_id"] for meta in self.notes().values()), default=0) + 1

    def count(self, run_ids: Collection[int]) -> int:
        """Return the number of rows stored for the given runs."""
        return sum(meta["rows"] for meta in self.notes(run_ids).values())

    def _figures(self, table: RunTable, run_ids: Collection[int]) -> dict[int, dict]:
        if not run_ids:
            return {}
        stats_col = struct(
            F.count("*").alias("rows"),
            coalesce(F.max("id"), lit(0)).alias("last_id"),
            F.max("scraped_at").cast("string").alias("finished_at"),
        )
        run_stats = table.read(run_ids).groupBy("run_id").agg(stats_col).collect()
        return {run_id: stats.asDict() for run_id, stats in run_stats}


class RunJournal(RunTable):
    """A run table whose runs are appended to incrementally. Readers must deduplicate its rows."""

    def add(self, rows: DataFrame) -> None:
        """Append rows to their run partitions, creating partitions as needed."""
        rebalanced_df = schemas.enforce_schema(rows, self.schema).hint(
            "rebalance", "run_id"
        )
        with self.folder.staging() as staging:
            rebalanced_df.write.partitionBy("run_id").parquet(staging.path)
            for partition in (
                f"{_PARTITION_PREFIX}{run_id}"
                for run_id in _list_partition_run_ids(staging)
            ):
                source, target = staging / partition, (self.folder / partition).create()
                for name in source.names():
                    target.adopt(source / name, name)

    def ahead_of(self, table: RunTable, run_ids: Collection[int]) -> dict[int, dict]:
        """Map each given run that is stale in `table` to the metadata to write on rebuild."""
        processed_counts = {
            run: meta.get(JOURNAL_FILES) for run, meta in table.notes(run_ids).items()
        }
        file_counts = {
            run: len((self.folder / f"{_PARTITION_PREFIX}{run}").names())
            for run in run_ids
        }
        return {
            run: {JOURNAL_FILES: n}
            for run, n in file_counts.items()
            if n != processed_counts.get(run, 0)
        }


def create_jobs_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a history as a catalog table for SQL and BI clients, creating either if missing.

    The catalog tracks partitions separately, so call this again after adding runs.
    """
    history = History(spark, path)
    history.create()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({HISTORY.toDDL()}) "
        "USING parquet PARTITIONED BY (run_id) LOCATION :path",
        {"name": name, "path": history.folder.uri()},
    )
    spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})


def scan_jobs(spark: SparkSession, path: str, view_name: str = "jobs") -> DataFrame:
    """Read a history for analysis and register it as the temporary view `view_name`."""
    jobs_df = schemas.enforce_schema(History(spark, path).read(), schemas.JOB_HISTORY)
    jobs_df.createOrReplaceTempView(view_name)
    return jobs_df


def _list_partition_run_ids(folder: Folder) -> list[int]:
    names = folder.names()
    if _NULL_PARTITION in names:
        raise schemas.SchemaError("run_id is null in some rows")
    if not all(name.startswith(_PARTITION_PREFIX) for name in names):
        raise schemas.SchemaError(
            f"{folder.path} is not partitioned by run_id; import it first"
        )
    return sorted(int(name.removeprefix(_PARTITION_PREFIX)) for name in names)
