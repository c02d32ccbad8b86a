"""Scratch storage that is shared by all executors and survives executor loss."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from jobtide.sources.folders import Folder, TemporaryFolder

# Either `materialize` or `Workspace.store`.
Store = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = Lock()
_writers = Counter()
_usual_cleanup = {}


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application.

    A session without that setting uses its warehouse, which Spark also requires to be shared.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    )
    return TemporaryFolder(Folder(spark, root), "jobtide")


def create_scratch_path(spark: SparkSession) -> str:
    """Create a folder with `create_scratch_folder` and return its path."""
    return create_scratch_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage for the lifetime of the application.

    Use this for tables that a returned DataFrame still depends on. Otherwise use a `Workspace`.
    """
    return _write(rows, create_scratch_folder(rows.sparkSession))


class Workspace:
    """Context manager that holds intermediate tables in shared storage and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark)
        self._tables: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and truncate the lineage. Shuffle files are deleted immediately."""
        folder = TemporaryFolder(self._folder, "table")
        with _shuffle_cleanup_enabled(rows.sparkSession):
            table = _write(rows, folder)
        self._tables[table] = folder
        return table

    def replace(self, old_table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on `old_table`, then delete `old_table`."""
        new_table = self.store(rows)
        self.free(old_table)
        return new_table

    def free(self, *tables: DataFrame) -> None:
        """Delete materialized tables. They must not be read afterwards."""
        for table in tables:
            self._tables.pop(table).remove()


def _write(rows: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query until the last thread exits this context."""
    with _lock:
        if not _writers[spark]:
            _usual_cleanup[spark] = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _writers[spark] -= 1
            if not _writers[spark]:
                del _writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _usual_cleanup.pop(spark))
