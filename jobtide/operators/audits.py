"""Ingestion audits: fetch health, listing yield, data quality and run reconciliation."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    size,
    to_json,
    when,
)

from jobtide.functions.dates import hour_start
from jobtide.functions.measures import total
from jobtide.functions.pay import NOT_SPECIFIED
from jobtide.functions.text import strip
from jobtide.operators.cleaning import (
    ADVERT_KEY,
    LISTING_KEY,
    drop_untitled,
    fill_null_company,
)
from jobtide.operators.extraction import (
    CARD_FIELDS,
    PAGE_KEY,
    SEQUENCE_KEY,
    extract_usable_listings,
    is_failed,
    is_http_error,
    scan_and_flag_pages,
    is_valid_card,
)
from jobtide.operators.scaling import with_group_aggregates
from jobtide.schemas import LISTING
from jobtide.sources.sites import DEFAULT_LOCATION, SITES, Site

FIELD_DEFAULTS = {
    "company": NOT_SPECIFIED,
    "location": DEFAULT_LOCATION,
    "salary": NOT_SPECIFIED,
}

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def page_counts(scanned_pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Return additive ingestion counts for each distinct page from `scan_and_flag_pages`."""

    def count_if_usable(cards: Column | str) -> Column:
        return when(col("usable"), size(cards)).otherwise(0)

    counts = {
        "pages": lit(1),
        "failed_pages": is_failed().cast("int"),
        "unreadable_pages": isnotnull("error").cast("int"),
        "cards": count_if_usable("cards"),
        "unreadable_cards": count_if_usable(array_compact("cards.error")),
        "listings": count_if_usable(
            F.filter("cards", lambda card: is_valid_card(card, sites))
        ),
    }
    return scanned_pages.withColumns(counts).select(*PAGE_KEY, *counts).distinct()


def ingest_stats(pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Count pages, failures, cards and listings per page, search and run, and clean rows per run."""
    scanned_pages = scan_and_flag_pages(pages, sites)
    level = (
        when(isnotnull("page_no"), "page")
        .when(isnotnull("source"), "sequence")
        .otherwise("run")
    )
    metrics = ("pages", "failed_pages", "cards", "listings")
    stats_by_level = (
        page_counts(scanned_pages, sites)
        .groupingSets([PAGE_KEY, SEQUENCE_KEY, ["run_id"]], *PAGE_KEY)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .select(level.alias("level"), "*")
    )
    adverts = fill_null_company(
        drop_untitled(extract_usable_listings(scanned_pages, sites))
    )
    advert_counts = adverts.groupBy("run_id").agg(
        count_distinct("title", "company").alias("kept")
    )
    clean_rows = when(col("level") == "run", coalesce("kept", lit(0)))
    return stats_by_level.join(advert_counts, "run_id", "left").select(
        "level", *PAGE_KEY, *metrics, clean_rows.alias("clean_rows")
    )


def fetch_health(pages: DataFrame) -> DataFrame:
    """Count fetches and failures per source and clock hour. Also supports streaming input."""
    fetches = pages.select(
        *PAGE_KEY, "status", hour_start("fetched_at").alias("hour_start")
    )
    return (
        fetches.dropDuplicates(PAGE_KEY)
        .groupBy("source", "hour_start")
        .agg(
            count("*").alias("pages"),
            count_if(isnull("status")).alias("no_response"),
            count_if(is_http_error()).alias("http_errors"),
        )
        .withColumn("failure_share", expr("(no_response + http_errors) / pages"))
    )


def reconcile_runs(
    runs: DataFrame, pages: DataFrame, raw: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Reconcile the run log with landed and stored data, assigning each run a `state`."""
    datasets = {
        "landed_pages": pages.select(*PAGE_KEY).distinct(),
        "landed_listings": raw.select(*LISTING_KEY).distinct(),
        "stored_rows": jobs,
    }
    run_counts = [
        df.groupBy("run_id").agg(count("*").alias(name))
        for name, df in datasets.items()
    ]
    state = (
        when(col("stored_rows") > 0, "stored")
        .when(col("landed_pages") + col("landed_listings") > 0, "pending")
        .when(isnull("finished_at"), "unfinished")
        .otherwise("no_data")
    )
    return (
        _union_all([runs, *run_counts])
        .groupBy("run_id")
        .agg(
            F.max("started_at").alias("started_at"),
            F.max("finished_at").alias("finished_at"),
            *(total(name).alias(name) for name in datasets),
        )
        .select("run_id", "started_at", *datasets, state.alias("state"))
    )


def field_coverage(raw: DataFrame) -> DataFrame:
    """Count null, blank and default values for each field, per run and source.

    A drop in `filled_share` is the first sign that a site has changed its markup.
    """

    def classify_field(field: str) -> Column:
        return (
            when(isnull(field), "null")
            .when(strip(field) == "", "blank")
            .when(strip(field) == FIELD_DEFAULTS.get(field), "default")
            .otherwise("filled")
        )

    def count_state(state: str) -> Column:
        return count_if(col("state") == state)

    # Replace text values with their state before deduplicating to reduce the shuffle size.
    states = raw.select(
        *LISTING_KEY,
        "source",
        *(classify_field(field).alias(field) for field in CARD_FIELDS),
    )
    return (
        states.distinct()
        .unpivot(["run_id", "source"], CARD_FIELDS, "field", "state")
        .groupBy("run_id", "source", "field")
        .agg(
            count("*").alias("listings"),
            *(
                count_state(state).alias(f"{state}_rows")
                for state in ("null", "blank", "default")
            ),
            (count_state("filled") / count("*")).alias("filled_share"),
        )
    )


def search_yield(raw: DataFrame) -> DataFrame:
    """Count adverts per search: total, found first, unique to the search and unique to its source."""
    search_hits = (
        fill_null_company(drop_untitled(raw))
        .groupBy(*ADVERT_KEY, "source", "search_term")
        .agg(
            count_distinct("ingest_seq").alias("listings"),
            F.min("ingest_seq").alias("seq"),
        )
    )
    advert_aggregates = {
        "first_seq": F.min("seq"),
        "searches": count("*"),
        "least_source": F.min("source"),
        "greatest_source": F.max("source"),
    }
    return (
        with_group_aggregates(search_hits, ADVERT_KEY, advert_aggregates)
        .groupBy("source", "search_term")
        .agg(
            F.sum("listings").alias("listings"),
            count("*").alias("adverts"),
            count_if(col("seq") == col("first_seq")).alias("found_first"),
            count_if(col("searches") == 1).alias("only_here"),
            count_if(col("least_source") == col("greatest_source")).alias(
                "only_source"
            ),
        )
    )


def count_stored_duplicates(jobs: DataFrame) -> DataFrame:
    """Count duplicate rows per stored run, ignoring the id column.

    `times_appended` is the minimum number of copies of any listing in the run. A value above 1
    means that the run was appended more than once, which inflates every report.
    """
    # Shuffle only a hash of each row. JSON encoding distinguishes nulls from empty strings.
    values = array(*(col(name).cast("string") for name in LISTING.names))
    return (
        jobs.groupBy("run_id", md5(to_json(values)))
        .count()
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            F.min("count").alias("times_appended"),
        )
    )
