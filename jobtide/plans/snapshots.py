"""Write CSV snapshots and use them as a fallback when the history table is missing."""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_replace, when, xxhash64

from jobtide import schemas
from jobtide.operators.cleaning import assign_ids
from jobtide.operators.snapshots import (
    RESTORED,
    validate_records,
    assign_snapshot_names,
    get_latest_snapshot_listings,
)
from jobtide.sources.csv_files import SNAPSHOT_SUFFIX, SnapshotFolder
from jobtide.sources.history import History, RunTable, in_runs
from jobtide.sources.scratch import Workspace, materialize
from jobtide.sources.tables import literal_table

log = logging.getLogger(__name__)

QUARANTINE = schemas.build_schema(
    schemas.SNAPSHOT_LINES, outcome=schemas.TEXT, run_id=schemas.LONG
)

_RUN_NAMES = schemas.build_schema(snapshot_name=schemas.TEXT, run_id=schemas.LONG)


def write_snapshots(jobs: DataFrame, runs: DataFrame, snapshot_dir: str) -> list[str]:
    """Write a snapshot for each non-empty run with a logged end time, named after that time."""
    non_empty_runs = runs.join(jobs.select("run_id").distinct(), "run_id")
    metadata_by_name = {
        name: {"run_id": run_id}
        for name, run_id in assign_snapshot_names(non_empty_runs).collect()
    }
    return _write(jobs, metadata_by_name, snapshot_dir)


def sync_snapshots(
    history: History, run_ids: Collection[int], snapshot_dir: str
) -> list[str]:
    """Write a snapshot for each of the given runs whose snapshot is missing or stale.

    Existing snapshots keep their names. A new snapshot is named after the minute of the run's
    latest listing, or the next available minute if that name is already in use.
    """
    existing = SnapshotFolder(history.folder.spark, snapshot_dir).notes()
    name_by_run_id = {
        metadata.get("run_id"): name for name, metadata in existing.items()
    }
    pending = {}
    dated_runs = {
        run: metadata
        for run, metadata in history.notes(run_ids).items()
        if metadata["finished_at"]
    }
    for run_id in sorted(
        dated_runs, key=lambda run: (dated_runs[run]["finished_at"], run)
    ):
        name = name_by_run_id.get(run_id) or _next_available_name(
            dated_runs[run_id]["finished_at"], existing | pending
        )
        metadata = {"run_id": run_id, "last_id": dated_runs[run_id]["last_id"]}
        if existing.get(name) != metadata:
            pending[name] = metadata
    return _write(
        history.read([metadata["run_id"] for metadata in pending.values()]),
        pending,
        snapshot_dir,
    )


def load_jobs(
    spark: SparkSession,
    history_path: str | None,
    snapshots: str | DataFrame | None = None,
) -> DataFrame:
    """Load listings from the history, falling back to the latest snapshot, then an empty DataFrame.

    `snapshots` is a snapshot directory, or a DataFrame of the records in one.
    """
    if history_path and (history := History(spark, history_path)).exists():
        return schemas.enforce_schema(history.read(), schemas.JOB_HISTORY)
    if snapshots is None:
        return literal_table(spark, [], schemas.LISTING)
    if isinstance(snapshots, DataFrame):
        return get_latest_snapshot_listings(snapshots)
    folder = SnapshotFolder(spark, snapshots)
    return get_latest_snapshot_listings(folder.lines(folder.names()[-1:]))


def restore_from_folder(
    folder: SnapshotFolder,
    history_path: str,
    quarantine_path: str,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Run `restore_history` on a snapshot directory, preserving the original run IDs.

    Preserving IDs lets pages still in the landing area be recognised as already ingested. Snapshots
    from other tools carry no run ID, but it can be looked up in the run log `runs`. If a run has
    several snapshots, only the last is used.
    """
    logged_run_ids = {} if runs is None else dict(assign_snapshot_names(runs).collect())
    run_id_by_name = {
        name: metadata.get("run_id", logged_run_ids.get(name))
        for name, metadata in folder.notes().items()
    }
    latest_name_by_run_id = {run_id: name for name, run_id in run_id_by_name.items()}
    names = [
        name
        for name, run_id in run_id_by_name.items()
        if run_id is None or latest_name_by_run_id[run_id] == name
    ]
    return restore_history(
        folder.lines(names), history_path, quarantine_path, run_id_by_name
    )


def restore_history(
    lines: DataFrame,
    history_path: str,
    quarantine_path: str,
    run_id_by_name: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """Rebuild the history from all snapshot records and return each record with its `outcome`.

    Each snapshot becomes one run, whose ID is looked up in `run_id_by_name`. Records that cannot
    be restored are written to the quarantine table with their raw text. Previously ingested runs
    are skipped in both tables.
    """
    spark = lines.sparkSession
    is_restored = col("outcome") == RESTORED
    restored_columns = {
        name: when(is_restored, col(name)) for name in schemas.LISTING.names
    }
    run_id_lookup = literal_table(
        spark, (run_id_by_name or {}).items(), _RUN_NAMES
    ).toDF("file_name", "run_id")
    validated = materialize(
        validate_records(lines)
        .withColumns(
            restored_columns | {"csv_text": when(~is_restored, col("csv_text"))}
        )
        .join(run_id_lookup, "file_name", "left")
        .withColumn("run_id", coalesce("run_id", _resolve_run_id()))
    )
    RunTable(spark, quarantine_path, QUARANTINE).append(validated.where(~is_restored))

    history = History(spark, history_path)
    with Workspace(spark) as workspace:
        restored = history.unstored(validated.where(is_restored))
        added_runs = history.put(
            assign_ids(restored, history.next_id(), ["line_id"], workspace.store)
        )
    log.info("Restored %d snapshots to %s", len(added_runs), history_path)
    return validated.select("line_id", "file_name", "outcome", *schemas.LISTING.names)


def _write(
    jobs: DataFrame, metadata_by_name: Mapping[str, dict], snapshot_dir: str
) -> list[str]:
    if not metadata_by_name:
        return []
    spark = jobs.sparkSession
    run_id_by_name = {
        name: metadata["run_id"] for name, metadata in metadata_by_name.items()
    }
    name_lookup = literal_table(spark, run_id_by_name.items(), _RUN_NAMES)
    snapshot_rows = jobs.where(in_runs(run_id_by_name.values())).join(
        name_lookup, "run_id"
    )
    return SnapshotFolder(spark, snapshot_dir).write(snapshot_rows, metadata_by_name)


def _next_available_name(finished_at: str, used_names: Collection[str]) -> str:
    timestamps = (
        datetime.fromisoformat(finished_at) + timedelta(minutes=offset)
        for offset in count()
    )
    candidates = (
        f"jobs_{timestamp.year:04d}{timestamp:%m%d_%H%M}{SNAPSHOT_SUFFIX}"
        for timestamp in timestamps
    )
    return next(name for name in candidates if name not in used_names)


def _resolve_run_id() -> Column:
    """Derive a fallback run ID from the file name: its yyyyMMddHHmm timestamp, or else its hash."""
    timestamp = regexp_replace("file_name", r"^jobs_(\d{8})_(\d{4})\.csv\z", "$1$2")
    return coalesce(timestamp.try_cast("long"), xxhash64("file_name"))
