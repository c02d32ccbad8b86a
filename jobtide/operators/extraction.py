"""Extract raw listings from landed result pages.

HTML is parsed map-side and dropped before the first shuffle. Pagination, defaults, validation and
ordering are all applied to the much smaller scanned pages.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from jobtide.functions.urls import absolute_url
from jobtide.operators.scaling import add_row_numbers, configure_arrow_batch_size
from jobtide.schemas import LISTING_PAGES, LONG, TEXT, build_schema
from jobtide.sources import markup
from jobtide.sources import sites as site_profiles
from jobtide.sources.markup import Page, make_tag_parser
from jobtide.sources.scratch import materialize
from jobtide.sources.sites import SITES, Site

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(site_profiles)

SEQUENCE_KEY = ("run_id", "term_idx", "source")
PAGE_KEY = (*SEQUENCE_KEY, "page_no")
CARD_FIELDS = ("title", "company", "location", "salary", "summary", "posted", "url")
# Sort order of the listings within a run.
COLLECTION_ORDER = ("term_idx", "source_rank", "page_no", "card_pos")
# Maximum number of recent page keys that a task caches for deduplication.
REMEMBERED_PAGES = 20_000

_PAGE_COLUMNS = (*PAGE_KEY, "search_term", "status", "fetched_at")


def scanned_schema(fields: Sequence[str] = CARD_FIELDS) -> StructType:
    """Return the output schema of `scan_pages`."""
    card_schema = build_schema(
        card_tag=TEXT, card_class=TEXT, error=TEXT, **dict.fromkeys(fields, TEXT)
    )
    page_schema = StructType([LISTING_PAGES[name] for name in _PAGE_COLUMNS])
    return build_schema(
        page_schema, cards=ArrayType(card_schema), card_count=LONG, error=TEXT
    )


def is_http_error() -> Column:
    """Return whether a page has an HTTP error status, or null if there was no response."""
    return col("status").between(400, 599)


def is_failed() -> Column:
    """Return whether a page fetch got no response or an HTTP error."""
    return isnull("status") | is_http_error()


def is_end_of_results() -> Column:
    """Return whether a page was fetched and parsed successfully but has no cards."""
    return ~is_failed() & isnull("error") & (col("card_count") == 0)


def scan_pages(
    pages: DataFrame, sites: Sequence[Site] = SITES, fields: Sequence[str] = CARD_FIELDS
) -> DataFrame:
    """Replace each page's HTML with its parsed `cards`, or an `error` if parsing fails.

    Failed fetches and unknown sources have no cards. Deduplication is best effort: only nearby
    duplicates within a task are dropped. Task memory does not grow with the number of pages.
    """
    configure_arrow_batch_size(pages.sparkSession)
    schema = scanned_schema(fields)
    cards_type = to_arrow_type(schema["cards"].dataType)

    def scan_batches(batches):
        seen_keys = set()
        for batch in batches:
            # Recreate parsers per batch, as they cache tags of any size, such as inline images.
            parsers = {
                site.name: (site, make_tag_parser(site.selectors())) for site in sites
            }
            row_indices, cards, errors = [], [], []
            keys = zip(*(batch[name].to_pylist() for name in PAGE_KEY))
            for index, (key, body) in enumerate(zip(keys, batch["html"])):
                if key in seen_keys:
                    continue
                if len(seen_keys) == REMEMBERED_PAGES:
                    seen_keys.clear()
                seen_keys.add(key)
                page_cards, error = [], None
                if body.is_valid:
                    site, parse_tag = parsers[key[PAGE_KEY.index("source")]]
                    try:
                        page = Page(body.as_py().decode(errors="replace"), parse_tag)
                        page_cards = site.read_cards(page, fields)
                    except ValueError as exc:
                        error = str(exc)
                row_indices.append(index)
                cards.append(page_cards)
                errors.append(error)
            yield (
                batch.drop_columns("html")
                .take(pa.array(row_indices, pa.int64()))
                .append_column("cards", pa.array(cards, cards_type))
                .append_column("card_count", pa.array(map(len, cards), pa.int64()))
                .append_column("error", pa.array(errors, pa.string()))
            )

    should_scan = ~is_failed() & col("source").isin([site.name for site in sites])
    html = when(should_scan, col("html").cast("binary"))
    return pages.select(*_PAGE_COLUMNS, html.alias("html")).mapInArrow(
        scan_batches, schema
    )


def flag_usable_pages(scanned: DataFrame) -> DataFrame:
    """Add a `usable` flag to each scanned page, without dropping duplicates.

    Pagination ends at a search's first page without cards. Failed and unparseable pages are
    skipped and do not end it. The input is read twice, so it should be materialized.
    """
    end_pages = (
        scanned.where(is_end_of_results())
        .groupBy(*SEQUENCE_KEY)
        .agg(F.min("page_no").alias("end"))
    )
    is_before_end = isnull("end") | (col("page_no") < col("end"))
    return (
        scanned.join(end_pages, list(SEQUENCE_KEY), "left")
        .withColumn("usable", is_before_end & (col("card_count") > 0))
        .drop("end")
    )


def scan_and_flag_pages(
    pages: DataFrame, sites: Sequence[Site] = SITES, fields: Sequence[str] = CARD_FIELDS
) -> DataFrame:
    """Scan pages and flag the usable ones, materializing the scan to avoid parsing HTML twice."""
    return flag_usable_pages(materialize(scan_pages(pages, sites, fields)))


def is_valid_card(card: Column, sites: Sequence[Site] = SITES) -> Column:
    """Return whether a card parsed successfully and has every field that its site requires."""

    def is_valid_for_site(site: Site) -> Column:
        condition = isnull(card["error"])
        for name in CARD_FIELDS:
            if site.field(name).required:
                condition &= card[name] != ""
        return condition

    return lookup_site_value(sites, is_valid_for_site)


def lookup_site_value(sites: Sequence[Site], value: Callable[[Site], Column]) -> Column:
    """Return `value(site)` for the site matching a row's `source`, or null if none matches."""
    case_expr = when(lit(False), None)
    for site in sites:
        case_expr = case_expr.when(col("source") == site.name, value(site))
    return case_expr


def select_cards(pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Return one row per listing card on every successful page, ignoring the pagination cutoff."""
    scanned = scan_pages(pages, sites, fields=()).dropDuplicates(PAGE_KEY)
    return _explode_cards(scanned).select(
        *PAGE_KEY, "card_pos", "card.card_tag", "card.card_class"
    )


def filter_usable_pages(pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Return the distinct usable pages with their card counts."""
    usable = scan_and_flag_pages(pages, sites, fields=()).where("usable")
    return usable.select(
        *PAGE_KEY, col("card_count").alias("cards"), "fetched_at"
    ).distinct()


def extract_listings(pages: DataFrame, site: Site) -> DataFrame:
    """Extract listings from all successful pages of one site, ignoring the pagination cutoff."""
    scanned = scan_pages(pages.where(col("source") == site.name), [site])
    listings = _listings(scanned.dropDuplicates(PAGE_KEY), [site])
    return listings.select(*PAGE_KEY, "card_pos", *CARD_FIELDS)


def add_provenance(listings: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Add `source_rank`, and use the fetch time as `scraped_at` to keep replays deterministic."""
    rank = array_position(lit([site.name for site in sites]), col("source"))
    return listings.withColumnRenamed("fetched_at", "scraped_at").withColumn(
        "source_rank", rank
    )


def extract_usable_listings(
    flagged_pages: DataFrame, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Extract listings from usable pages, including the `COLLECTION_ORDER` columns.

    Expects the output of `flag_usable_pages`.
    """
    return add_provenance(_listings(flagged_pages.where("usable"), sites), sites)


def combine_sources(pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Build the raw feed for all sites, with `ingest_seq` following each run's collection order."""
    listings = extract_usable_listings(
        scan_and_flag_pages(pages, sites).dropDuplicates(PAGE_KEY), sites
    )
    return add_row_numbers(
        listings, ["run_id", *COLLECTION_ORDER], "ingest_seq"
    ).select(
        *("run_id", "ingest_seq", "term_idx", "page_no", "card_pos"),
        *CARD_FIELDS,
        *("source", "search_term", "scraped_at"),
    )


def _explode_cards(scanned: DataFrame) -> DataFrame:
    cards = scanned.select(
        *_PAGE_COLUMNS, posexplode("cards").alias("card_pos", "card")
    )
    return cards.withColumn("card_pos", col("card_pos") + 1)


def _listings(scanned: DataFrame, sites: Sequence[Site]) -> DataFrame:
    def resolve_field(name: str) -> Column:
        def resolve_for_site(site: Site) -> Column:
            value = coalesce(f"card.{name}", lit(site.field(name).default))
            return absolute_url(value, site.link_base) if name == "url" else value

        return lookup_site_value(sites, resolve_for_site).alias(name)

    return (
        _explode_cards(scanned)
        .where(is_valid_card(col("card"), sites))
        .select(
            *PAGE_KEY,
            "card_pos",
            "search_term",
            "fetched_at",
            *map(resolve_field, CARD_FIELDS),
        )
    )
