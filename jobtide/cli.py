"""Command-line interface with one subcommand per job. Configure Spark through `spark-submit`."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.operators import manifests
from jobtide.operators.cleaning import DEFAULT_LABELLING, Labelling, clean_listings
from jobtide.operators.dashboard import (
    ALL,
    FACETS,
    Facets,
    with_display_headers,
    search_listings,
)
from jobtide.plans import ingest, maintenance, publishing, snapshots, weekly
from jobtide.queries import catalog
from jobtide.sources.csv_files import SnapshotFolder
from jobtide.sources.folders import Folder
from jobtide.sources.history import History, create_jobs_table, scan_jobs
from jobtide.sources.sites import DEFAULT_LOCATION, SITES
from jobtide.streaming import listings, monitors
from jobtide.streaming.feed import Feed

STREAMS = {
    "ingest": listings.incremental_ingest,
    "clean": listings.stream_clean_listings,
    "daily-trend": monitors.stream_daily_trend,
    "internship-targets": monitors.stream_internship_targets,
    "fetch-health": monitors.stream_fetch_health,
}
LOCATIONS = {
    "terms": "Parquet table of searches; default: the six standard ones",
    "pages": "Parquet table of landed result pages",
    "raw": "Parquet table of raw listings",
    "jobs": "Parquet table of listings that already have ids and labels",
    "runs": "Parquet table that logs when each run started and finished",
    "history": "the history table",
    "snapshots": "folder of CSV snapshots",
    "quarantine": "table for the records that cannot be restored",
    "landing": "folder in which Parquet files land",
    "checkpoint": "folder in which this stream saves its progress",
    "data": "folder with one Parquet table per input",
    "output": "where to store the result",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobtide").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"jobtide {args.command}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()
    try:
        args.run(spark, args)
    except (publishing.NoDataError, schemas.SchemaError) as exc:
        raise SystemExit(f"jobtide {args.command}: {exc}") from exc


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler as `run`."""
    parser = ArgumentParser(
        prog="jobtide", description="Job-market analytics on Spark."
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *required: str, optional: Sequence[str] = ()
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for path_option in (*required, *optional):
            subparser.add_argument(
                f"--{path_option}",
                required=path_option in required,
                metavar="PATH",
                help=LOCATIONS[path_option],
            )
        subparser.set_defaults(run=handler)
        return subparser

    def with_facets(subparser: ArgumentParser) -> ArgumentParser:
        for facet in FACETS:
            subparser.add_argument(
                f"--{facet.replace('_', '-')}", default=ALL, help="default: All"
            )
        return subparser

    def with_stream_options(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all that have landed"
        )
        subparser.add_argument(
            "--state-partitions", type=int, help="default: the shuffle partitions"
        )
        return subparser

    def with_rules(subparser: ArgumentParser) -> ArgumentParser:
        help_text = (
            "JSON file with your own rules for job type, seniority, skills or pay"
        )
        subparser.add_argument(
            "--rules", type=_read_rules, default=DEFAULT_LABELLING, help=help_text
        )
        return subparser

    def with_sites(subparser: ArgumentParser) -> ArgumentParser:
        help_text = "your own list of site profiles, as MODULE:NAME"
        subparser.add_argument(
            "--sites", type=resolve_name, default=SITES, help=help_text
        )
        return subparser

    def with_rows(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to print without --output"
        )
        return subparser

    manifest = with_rows(
        add_command("manifest", _run_manifest, optional=["terms", "pages", "output"])
    )
    with_sites(manifest).add_argument(
        "--depth", type=int, default=manifests.PAGES_PER_SEARCH
    )
    manifest.add_argument(
        "--location", default=DEFAULT_LOCATION, help="default: %(default)s"
    )

    with_sites(
        with_rules(
            add_command(
                "weekly", _run_weekly, "pages", "history", "snapshots", "output"
            )
        )
    )
    with_sites(
        with_rules(add_command("ingest", _run_ingest, "pages", "history", "snapshots"))
    )
    with_rules(add_command("append", _run_append, "raw", "history"))
    add_command("import", _run_import, "jobs", "history")
    add_command("register", _run_register, "history").add_argument("table")
    add_command("snapshot", _run_snapshot, "history", "runs", "snapshots")
    add_command(
        "restore", _run_restore, "snapshots", "history", "quarantine", optional=["runs"]
    )
    with_rules(add_command("relabel", _run_relabel, "history", "output"))
    with_rules(
        add_command("vacancies", _run_vacancies, "output", optional=["history", "raw"])
    )
    add_command("expired", _run_expired, "output").add_argument(
        "--days", type=float, default=30
    )
    add_command("reports", _run_reports, "history", "output")
    with_facets(
        add_command(
            "dashboard", _run_dashboard, "history", "output", optional=["snapshots"]
        )
    )

    export = with_facets(
        add_command("export", _run_export, "history", "output", optional=["snapshots"])
    )
    export.add_argument("--date", type=date.fromisoformat, default=date.today())

    search = add_command(
        "search", _run_search, "history", optional=["snapshots", "output"]
    )
    with_rows(with_facets(search)).add_argument("pattern", nargs="?", default="")
    search.add_argument(
        "--literal", action="store_true", help="take the pattern as plain text"
    )

    stream = with_stream_options(
        add_command("stream", _run_stream, "landing", "checkpoint", "output")
    )
    with_sites(with_rules(stream)).add_argument("job", choices=STREAMS)
    with_stream_options(
        add_command("alerts", _run_alerts, "landing", "checkpoint", "history", "output")
    )

    with_rows(
        add_command("sql", _run_sql, "history", optional=["output"])
    ).add_argument("statement")
    query = with_rows(add_command("query", _run_query, "data", optional=["output"]))
    query.add_argument(
        "name", choices=catalog.queries(), metavar="NAME", help="%(choices)s"
    )
    return parser


def _run_manifest(spark: SparkSession, args: Namespace) -> None:
    """List the result pages to request or, with --pages, only those that still need fetching."""
    if args.terms:
        terms_df = spark.read.schema(schemas.SEARCH_TERMS).parquet(args.terms)
    else:
        terms_df = manifests.search_terms(spark)
    request_args = args.depth, args.location, args.sites
    if args.pages:
        pages_df = spark.read.schema(schemas.LISTING_PAGES).parquet(args.pages)
        _write_or_show(
            manifests.refetch_manifest(pages_df, terms_df, *request_args), args
        )
    else:
        _write_or_show(manifests.request_manifest(terms_df, *request_args), args)


def _run_weekly(spark: SparkSession, args: Namespace) -> None:
    """Ingest new runs, republish the reports and show changes to the internship shortlist."""
    paths = args.pages, args.history, args.snapshots, args.output
    weekly.weekly_refresh(spark, *paths, args.sites, args.rules).show(truncate=False)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Extract, clean, store and snapshot the landed runs that are not stored yet."""
    paths = args.pages, args.history, args.snapshots
    print(ingest.ingest_pages(spark, *paths, args.sites, args.rules))


def _run_append(spark: SparkSession, args: Namespace) -> None:
    """Clean raw listings and append their runs to the history table."""
    ingest.append_jobs(spark.read.parquet(args.raw), args.history, args.rules)


def _run_import(spark: SparkSession, args: Namespace) -> None:
    """Create a history table from an existing table of listings."""
    jobs_df = spark.read.parquet(args.jobs)
    # Partition type inference reads small run ids as 32-bit integers.
    if dict(jobs_df.dtypes).get("run_id") == "int":
        jobs_df = jobs_df.withColumn("run_id", jobs_df["run_id"].cast("long"))
    ingest.import_history(jobs_df, args.history)


def _run_register(spark: SparkSession, args: Namespace) -> None:
    """Register the history table in the catalog, or refresh its existing entry."""
    create_jobs_table(spark, args.table, args.history)


def _run_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a CSV snapshot for every finished run in the history table."""
    runs_df = spark.read.schema(schemas.SCRAPE_RUNS).parquet(args.runs)
    snapshots.write_snapshots(scan_jobs(spark, args.history), runs_df, args.snapshots)


def _run_restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the history table from all CSV snapshots."""
    folder = SnapshotFolder(spark, args.snapshots)
    runs_df = (
        spark.read.schema(schemas.SCRAPE_RUNS).parquet(args.runs) if args.runs else None
    )
    records_df = snapshots.restore_from_folder(
        folder, args.history, args.quarantine, runs_df
    )
    records_df.groupBy("outcome").count().show()


def _run_relabel(spark: SparkSession, args: Namespace) -> None:
    """Copy the history table, relabelling it with the current rules, and count the changes."""
    jobs_df = History(spark, args.history).read()
    changes_df = maintenance.relabel_history(jobs_df, args.output, args.rules)
    changes_df.groupBy("field").count().show()


def _run_vacancies(spark: SparkSession, args: Namespace) -> None:
    """Merge a history table, new raw listings or both into the vacancy table."""
    table = maintenance.VacancyTable(spark, args.output)
    if args.history:
        table.add_history(scan_jobs(spark, args.history))
    if args.raw:
        raw_df = schemas.enforce_schema(
            spark.read.parquet(args.raw), schemas.RAW_LISTINGS
        )
        table.upsert(clean_listings(raw_df, args.rules))


def _run_expired(spark: SparkSession, args: Namespace) -> None:
    """List superseded output versions that are past the retention period and can be deleted."""
    for path in Folder(spark, args.output).superseded(
        datetime.now() - timedelta(args.days)
    ):
        print(path)


def _run_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the seventeen market reports."""
    publishing.publish_reports(spark, args.history, args.output)


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard datasets for the selected filters."""
    publishing.refresh_dashboard(
        spark, args.history, args.output, _facets_from_args(args), args.snapshots
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export filtered listings as a dated CSV."""
    jobs_df = snapshots.load_jobs(spark, args.history, args.snapshots)
    publishing.export_filtered(jobs_df, args.output, args.date, _facets_from_args(args))


def _run_search(spark: SparkSession, args: Namespace) -> None:
    """Browse filtered listings, or search them with a regular expression."""
    jobs_df = snapshots.load_jobs(spark, args.history, args.snapshots)
    matches_df = search_listings(
        jobs_df, args.pattern, _facets_from_args(args), args.literal
    )
    _write_or_show(
        matches_df if args.output else with_display_headers(matches_df), args
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have landed since the last checkpoint, then stop."""
    job_args = {"ingest": (args.sites, args.rules), "clean": (args.rules,)}.get(
        args.job, ()
    )
    STREAMS[args.job](spark, _stream_config_from_args(args), args.output, *job_args)


def _run_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert for each newly landed internship that is not in the history table."""
    monitors.stream_new_internships(
        scan_jobs(spark, args.history), _stream_config_from_args(args), args.output
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement against the history table, exposed as `jobs`."""
    scan_jobs(spark, args.history)
    _write_or_show(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a data directory."""
    _write_or_show(catalog.queries()[args.name](spark, args.data), args)


def _read_rules(path: str) -> Labelling:
    return Labelling.from_json(Path(path).read_text(encoding="utf-8"))


def _facets_from_args(args: Namespace) -> Facets:
    return Facets(args.job_type, args.source, args.seniority)


def _stream_config_from_args(args: Namespace) -> Feed:
    return Feed(
        args.landing, args.checkpoint, args.files_per_batch, args.state_partitions
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
