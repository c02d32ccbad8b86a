"""Tests for card selection, field extraction, pagination and their downstream queries."""

import time
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobtide import schemas
from jobtide.operators import audits, extraction, manifests
from jobtide.queries import collection
from jobtide.sources.markup import Page, make_tag_parser
from jobtide.sources.sites import BOARD, NETWORK, Field, Site, element
from tests import plain_pages
from tests.awkward_tables import MARKUP
from tests.support import (
    UNPARSEABLE_HTML,
    assert_rows,
    make_job_cards_html,
    make_df,
    make_listing_page,
    create_pages_df,
    read_rows,
    run_sql,
    collect_sorted_rows,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(MARKUP), max_size=60), st.sampled_from([NETWORK, BOARD])
)
def test_scanner_matches_reference_parser(fragments, site):
    html = "".join(fragments)
    scanned = Page(html, make_tag_parser(site.selectors()))
    actual = [
        (scanned.attribute(card, "class"), scanned.text(card))
        for card in site.cards(scanned)
    ]
    reference_cards = plain_pages.cards(make_listing_page(html, source=site.name))
    assert actual == [
        (card.attributes["class"], card.text()) for card in reference_cards
    ]


@pytest.mark.parametrize(
    "piece",
    ["<a ", '<a b="', "<!--", "<script>", "<script ", "<b></i>", '<a b=">" ', "<a =' "],
)
def test_scanner_is_fast_on_malformed_html(piece):
    start = time.perf_counter()
    Page(piece * 60_000, make_tag_parser(BOARD.selectors()))
    assert time.perf_counter() - start < 2


def test_truncated_trailing_tag_is_excluded_from_text():
    scanned = Page(
        '<div class="job"><h2>Analyst <span cla', make_tag_parser(BOARD.selectors())
    )
    assert BOARD.read_cards(scanned, ["title"]) == [("div", "job", None, "Analyst")]


def test_select_cards(spark, data_dir):
    expected = [
        page
        | {
            "card_pos": pos,
            "card_tag": card.tag,
            "card_class": card.attributes["class"],
        }
        for page in plain_pages.distinct(read_rows(data_dir, "listing_pages"))
        for pos, card in enumerate(plain_pages.cards(page), 1)
    ]
    assert_rows(collection.select_cards(spark, data_dir), expected)


def test_usable_pages(spark, data_dir):
    usable_pages = plain_pages.iter_usable_pages(read_rows(data_dir, "listing_pages"))
    expected = [page | {"cards": len(plain_pages.cards(page))} for page in usable_pages]
    assert_rows(collection.usable_pages(spark, data_dir), expected)


@pytest.mark.parametrize(
    "source, query",
    [
        ("Network", collection.extract_network_listings),
        ("Board", collection.extract_board_listings),
    ],
)
def test_extracted_listings(spark, data_dir, source, query):
    pages = plain_pages.distinct(read_rows(data_dir, "listing_pages"))
    expected = [
        row for p in pages if p["source"] == source for row in plain_pages.listings(p)
    ]
    assert_rows(query(spark, data_dir), expected)


def test_combined_feed_is_numbered_in_collection_order(spark, data_dir):
    feed = plain_pages.feed(read_rows(data_dir, "listing_pages"))
    expected = [row | {"ingest_seq": seq} for seq, row in enumerate(feed, 1)]
    assert_rows(collection.combine_sources(spark, data_dir), expected)


def test_ingest_stats(spark, data_dir):
    pages = plain_pages.distinct(read_rows(data_dir, "listing_pages"))
    usable_keys = {
        plain_pages.PAGE_KEY(page) for page in plain_pages.iter_usable_pages(pages)
    }
    advert_keys = {
        (row["run_id"], row["title"], row["company"]) for row in plain_pages.feed(pages)
    }
    clean_row_counts = Counter(run_id for run_id, _, _ in advert_keys)
    totals = defaultdict(Counter)
    for page in pages:
        key = plain_pages.PAGE_KEY(page)
        for level, depth in [("page", 4), ("sequence", 3), ("run", 1)]:
            totals[level, *key[:depth], *[None] * (4 - depth)].update(
                pages=1,
                failed_pages=plain_pages.is_failed_fetch(page),
                cards=len(plain_pages.cards(page)) * (key in usable_keys),
                listings=len(list(plain_pages.listings(page))) * (key in usable_keys),
            )
    expected = [
        dict(zip(("level", *extraction.PAGE_KEY), key, strict=True), **counts)
        | {"clean_rows": clean_row_counts[key[1]] if key[0] == "run" else None}
        for key, counts in totals.items()
    ]
    assert_rows(collection.ingest_stats(spark, data_dir), expected)


def test_refetch_manifest(spark, data_dir):
    pages_by_key = {
        plain_pages.PAGE_KEY(p): p for p in read_rows(data_dir, "listing_pages")
    }
    end_keys = [
        key
        for key, p in pages_by_key.items()
        if not (plain_pages.is_failed_fetch(p) or plain_pages.cards(p))
    ]
    expected = []
    for request in run_sql(data_dir, collection.REQUEST_MANIFEST_SQL):
        for run_id in {key[0] for key in pages_by_key if key[1] == request["term_idx"]}:
            run_request = request | {"run_id": run_id}
            key = plain_pages.PAGE_KEY(run_request)
            if any(end_key[:3] == key[:3] and end_key < key for end_key in end_keys):
                continue
            if key not in pages_by_key:
                expected.append(run_request | {"reason": "missing"})
            elif plain_pages.is_failed_fetch(pages_by_key[key]):
                has_response = pages_by_key[key]["status"] is not None
                expected.append(
                    run_request
                    | {"reason": "http_error" if has_response else "no_response"}
                )
    assert_rows(collection.refetch_manifest(spark, data_dir), expected)


def test_network_card_fields(spark):
    html = (
        '<div class="base-card"><a href="/v/1"></a><h3> Data <b>Analyst</b></h3><h4>A &amp; B</h4>'
        '<time datetime="2025-01-02">today</time></div>'
        '<div class="base-card"><h3></h3><span class="title">hidden</span><h4>Acme</h4></div>'
        '<div class="base-card"><h3>No company</h3></div>'
        '<li class="result-card"><h3>Other layout</h3><h4>Acme</h4></li>'
    )
    listings_df = extraction.extract_listings(
        create_pages_df(spark, make_listing_page(html, source="Network")), NETWORK
    )
    assert collect_sorted_rows(listings_df, *extraction.CARD_FIELDS) == [
        ("DataAnalyst", "A & B", "Ireland", "Not specified", "", "2025-01-02", "/v/1")
    ]


def test_wrapper_element_is_parsed_as_card_with_nested_fields(spark):
    html = (
        '<div class="job-list"><div class="job"><h2>One</h2><a href="/j/1">x</a></div>'
        '<div class="job"><h2>Two</h2><span class="salary">50k</span></div></div>'
    )
    listings_df = extraction.extract_listings(
        create_pages_df(spark, make_listing_page(html)), BOARD
    )
    assert collect_sorted_rows(listings_df, "card_pos", "title", "salary", "url") == [
        (1, "One", "50k", "https://board.example/j/1"),
        (2, "One", "Not specified", "https://board.example/j/1"),
        (3, "Two", "50k", None),
    ]


def test_card_limit_applies_before_empty_cards_are_dropped(spark):
    html = '<div class="job"></div>' * 5 + make_job_cards_html(*range(55))
    assert (
        extraction.select_cards(create_pages_df(spark, make_listing_page(html))).count()
        == 45
    )


@pytest.mark.parametrize(
    "second, kept",
    [
        (make_listing_page("<p>No results</p>", 2), [1]),
        (make_listing_page(None, 2, status=999), [1]),
        (make_listing_page("", 2, status=500), [1, 3]),
        (make_listing_page(make_job_cards_html("B"), 2, status=None), [1, 3]),
        (make_listing_page(f'<div class="{UNPARSEABLE_HTML}">', 2), [1, 3]),
        (make_listing_page(make_job_cards_html(""), 2), [1, 2, 3]),
    ],
    ids=[
        "empty",
        "no body",
        "error",
        "no answer",
        "unreadable",
        "card without listing",
    ],
)
def test_pagination_stop_condition(spark, second, kept):
    pages_df = create_pages_df(
        spark,
        make_listing_page(make_job_cards_html("C"), 3),
        second,
        make_listing_page(make_job_cards_html("A"), 1),
    )
    assert collect_sorted_rows(extraction.filter_usable_pages(pages_df), "page_no") == [
        (page_no,) for page_no in kept
    ]


def test_unparseable_card_is_dropped_without_affecting_others(spark):
    pages_df = create_pages_df(
        spark, make_listing_page(make_job_cards_html("A", UNPARSEABLE_HTML, "C"))
    )
    assert collect_sorted_rows(
        extraction.combine_sources(pages_df), "card_pos", "title"
    ) == [(1, "A"), (3, "C")]


def test_page_with_invalid_utf8_is_still_parsed(spark):
    # Synthetic test data: a page encoded as Latin-1.
    html = lit(make_job_cards_html("Café").encode("latin-1")).cast("string")
    pages_df = create_pages_df(spark, make_listing_page("")).withColumn("html", html)
    assert collect_sorted_rows(
        extraction.extract_listings(pages_df, BOARD), "title"
    ) == [("Caf�",)]


def test_deduplicates_pages_across_partitions(spark):
    pages_df = create_pages_df(
        spark, *[make_listing_page(make_job_cards_html("A", "B"))] * 12
    ).repartition(6)
    assert extraction.combine_sources(pages_df).count() == 2
    assert extraction.select_cards(pages_df).count() == 2
    assert extraction.filter_usable_pages(pages_df).count() == 1
    assert (
        collect_sorted_rows(audits.ingest_stats(pages_df), "pages", "listings")
        == [(1, 2)] * 3
    )


def test_deduplicates_pages_evicted_from_task_cache(spark, monkeypatch):
    monkeypatch.setattr(extraction, "REMEMBERED_PAGES", 2)
    pages = [
        make_listing_page(make_job_cards_html(title), page_no)
        for page_no, title in enumerate("ABC", 1)
    ]
    pages_df = create_pages_df(spark, *pages * 2).coalesce(1)
    assert extraction.scan_pages(pages_df).count() == 6
    assert collect_sorted_rows(extraction.combine_sources(pages_df), "title") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert extraction.extract_listings(pages_df, BOARD).count() == 3
    assert extraction.select_cards(pages_df).count() == 3
    assert extraction.filter_usable_pages(pages_df).count() == 3
    run_stats_df = audits.ingest_stats(pages_df).where("level = 'run'")
    assert collect_sorted_rows(run_stats_df, "pages", "listings", "clean_rows") == [
        (3, 3, 3)
    ]


def test_supports_custom_site_profile(spark):
    campus = Site(
        name="Campus",
        search_url="https://campus.example/{location}/{term}?from={offset}",
        page_size=10,
        card_layouts=(element("article"),),
        fields={
            "title": Field((element("h1"),), required=True),
            "summary": Field((element("p"),)),
        },
    )
    pages_df = create_pages_df(
        spark,
        make_listing_page(make_job_cards_html("Analyst")),
        make_listing_page(
            "<article><h1>Intern</h1><p>SQL</p></article>", source="Campus"
        ),
    )
    feed_df = extraction.combine_sources(
        pages_df, [campus, replace(BOARD, card_limit=None)]
    )
    assert collect_sorted_rows(feed_df, "ingest_seq", "title", "summary") == [
        (1, "Intern", "SQL"),
        (2, "Analyst", ""),
    ]

    terms_df = make_df(
        spark, schemas.SEARCH_TERMS, [{"term_idx": 0, "search_term": "c++"}]
    )
    requests_df = manifests.request_manifest(
        terms_df, depth=2, location="Co Cork", sites=[campus]
    )
    assert collect_sorted_rows(requests_df, "url") == [
        ("https://campus.example/Co%20Cork/c%2B%2B?from=0",),
        ("https://campus.example/Co%20Cork/c%2B%2B?from=10",),
    ]


def test_href_preserves_query_params_resembling_html_entities():
    html = '<div class="job" href="?a=1&region=IE&copy=2&amp;b=&#51;"><h2>A</h2></div>'
    scanned = Page(html, make_tag_parser(BOARD.selectors()))
    (card,) = BOARD.cards(scanned)
    assert scanned.attribute(card, "href") == "?a=1&region=IE&copy=2&b=3"
