"""Build manifests of the result pages that a fetcher should request."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    get,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from jobtide.functions.urls import url_quote
from jobtide.operators.extraction import (
    PAGE_KEY,
    lookup_site_value,
    is_end_of_results,
    is_http_error,
    scan_pages,
)
from jobtide.schemas import SEARCH_TERMS
from jobtide.sources.sites import DEFAULT_LOCATION, DEFAULT_TERMS, SITES, Site
from jobtide.sources.tables import literal_table

PAGES_PER_SEARCH = 3


def search_terms(
    spark: SparkSession, terms: Sequence[str] = DEFAULT_TERMS
) -> DataFrame:
    """Create a DataFrame of search terms, indexed in the given order."""
    return literal_table(spark, enumerate(terms), SEARCH_TERMS)


def request_manifest(
    terms: DataFrame,
    depth: int = PAGES_PER_SEARCH,
    location: str = DEFAULT_LOCATION,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Return the URLs of the first `depth` result pages for each search term and site."""
    if depth < 1:
        raise ValueError(f"A search needs at least one page, not {depth}")
    return (
        terms.withColumn("source", explode(lit([site.name for site in sites])))
        .withColumn("page_no", explode(sequence(lit(1), lit(depth))))
        .withColumn(
            "url",
            lookup_site_value(sites, lambda site: _build_search_url(site, location)),
        )
    )


def refetch_manifest(
    pages: DataFrame,
    terms: DataFrame,
    depth: int = PAGES_PER_SEARCH,
    location: str = DEFAULT_LOCATION,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Return the requests to retry for the searches that each run started, with the `reason`.

    A page is retried if it is missing or its fetch failed, unless an earlier page of the same
    search marked the end of the results.
    """
    outcome = (
        when(isnull("status"), "no_response")
        .when(is_http_error(), "http_error")
        .when(is_end_of_results(), "last")
        .otherwise("fetched")
    )
    is_expected = (col("page_no") <= depth) & col("source").isin(
        [site.name for site in sites]
    )
    # Pages beyond `depth` still show that a search started, so keep the rows but skip parsing.
    pages_to_scan = pages.withColumn("html", when(is_expected, col("html")))
    page_outcome = when(
        is_expected, struct("source", "page_no", outcome.alias("outcome"))
    )
    searches = (
        scan_pages(pages_to_scan, sites, fields=())
        .groupBy("run_id", "term_idx")
        .agg(collect_set(page_outcome).alias("landed"))
    )

    requests = request_manifest(
        searches.join(terms, "term_idx"), depth, location, sites
    )
    source_pages = F.filter("landed", lambda page: page["source"] == col("source"))
    current_page = get(
        F.filter(source_pages, lambda page: page["page_no"] == col("page_no")), 0
    )
    is_past_end = exists(
        source_pages,
        lambda page: (page["outcome"] == "last") & (page["page_no"] < col("page_no")),
    )
    return (
        requests.where(~is_past_end)
        .withColumn("reason", coalesce(current_page["outcome"], lit("missing")))
        .where(~col("reason").isin("fetched", "last"))
        .select(*PAGE_KEY, "reason", "url")
    )


def _build_search_url(site: Site, location: str) -> Column:
    values = {
        "term": url_quote("search_term"),
        "location": url_quote(lit(location)),
        "page_no": col("page_no"),
        "offset": (col("page_no") - 1) * site.page_size,
    }
    parts = []
    for text, placeholder, _, _ in Formatter().parse(site.search_url):
        parts.append(lit(text))
        if placeholder:
            parts.append(values[placeholder].cast("string"))
    return concat(*parts)
