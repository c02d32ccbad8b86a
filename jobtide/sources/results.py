"""Atomically updated outputs: published datasets, versioned tables and merge-on-read tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from jobtide.sources.folders import Folder

# Reports end in small stages, so running several concurrently improves cluster utilization.
CONCURRENT_JOBS = 8
CHANGES_PER_VERSION = 24

_CHANGE = "-change"

Datasets = dict[str, DataFrame]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> dict:
    """Run a Spark action for each item concurrently and return the results keyed by item."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run distinct Spark actions concurrently and return their results in order."""
    return list(map_concurrently(spark, call, actions).values())


@contextmanager
def publication(
    spark: SparkSession, path: str
) -> Iterator[Callable[[Datasets], Datasets]]:
    """Yield a function that stages datasets and reads them back for downstream use.

    Existing datasets with the same names are replaced only when the block exits successfully.
    """
    folder, staged_names = Folder(spark, path), []

    def stage_datasets(datasets: Datasets) -> Datasets:
        map_concurrently(
            spark,
            lambda name: datasets[name].write.parquet((staging / name).path),
            datasets,
        )
        staged_names.extend(datasets)
        return read_published(spark, datasets, staging.path)

    with folder.staging() as staging:
        yield stage_datasets
        for name in staged_names:
            folder.install(staging / name, name)


def publish(spark: SparkSession, datasets: Datasets, path: str) -> Datasets:
    """Write each dataset as Parquet to a folder named after it, then read them back."""
    with publication(spark, path) as stage_datasets:
        stage_datasets(datasets)
    return read_published(spark, datasets, path)


def read_published(spark: SparkSession, datasets: Datasets, path: str) -> Datasets:
    """Read published datasets from `path`, using the names and schemas of `datasets`."""
    return {
        name: spark.read.schema(df.schema).parquet(f"{path}/{name}")
        for name, df in datasets.items()
    }


class VersionedTable:
    """A table stored as numbered Parquet snapshots, where the highest version is current.

    A new version can be derived from the current one, and readers always see a complete snapshot.
    The previous version is retained for in-flight readers; older ones are superseded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been written."""
        return bool(self.folder.names())

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._read(self._current())

    def note(self) -> dict:
        """Return the metadata of the latest write, or an empty dict before the first write."""
        return (self.folder / self._current()[-1]).note() if self.exists() else {}

    def write(self, rows: DataFrame, **metadata) -> None:
        """Write `rows` as the new current version."""
        expired_names = (
            self.folder.names()[: -len(self._current())] if self.exists() else []
        )
        self._add(rows, metadata)
        for name in expired_names:
            self.folder.supersede(name)

    def _current(self) -> list[str]:
        """Return the folder names of the latest snapshot and the deltas written after it."""
        names = self.folder.names()
        if not names:
            raise FileNotFoundError(
                f"Nothing has been written to {self.folder.path} yet"
            )
        return names[
            max(i for i, name in enumerate(names) if not name.endswith(_CHANGE)) :
        ]

    def _read(self, names: list[str]) -> DataFrame:
        return self.folder.spark.read.parquet(
            *((self.folder / name).path for name in names)
        )

    def _add(self, rows: DataFrame, metadata: dict, suffix: str = "") -> None:
        versions = (int(name[1:].removesuffix(_CHANGE)) for name in self.folder.names())
        with self.folder.staging() as staging:
            rows.write.parquet(staging.path)
            if metadata:
                staging.write_note(metadata)
            self.folder.install(
                staging, f"v{max(versions, default=0) + 1:010d}{suffix}"
            )


class MergeOnReadTable(VersionedTable):
    """A table that is unique on `keys`, where merge cost scales only with the incoming rows.

    Each merge is stored as a delta alongside the latest snapshot. Reads apply `combine` to rows
    with changed keys and pass the rest through. `combine` must return one row per key, and its
    result must not depend on row order or duplicates. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path)
        self.keys, self.combine = list(keys), combine

    def read(self) -> DataFrame:
        """Read the latest snapshot with its deltas applied."""
        snapshot_name, *delta_names = self._current()
        base_df = self._read([snapshot_name])
        if not delta_names:
            return base_df
        delta_df = self._read(delta_names)
        changed_df = base_df.join(delta_df, self.keys, "left_semi").unionByName(
            delta_df
        )
        return self.combine(changed_df).unionByName(
            base_df.join(delta_df, self.keys, "left_anti")
        )

    def merge(self, rows: DataFrame, **metadata) -> None:
        """Upsert `rows`, periodically compacting the deltas into a new snapshot."""
        self._add(self.combine(rows), metadata, _CHANGE if self.exists() else "")
        if len(self._current()) > CHANGES_PER_VERSION:
            self.write(self.read(), **metadata)
