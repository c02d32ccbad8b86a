"""Minimum cuts against all labellings, and extraction from pages made up for the tests."""

import re
import time
from html import unescape
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import queries
from jobtide.llm.main_text import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    main_text,
)
from jobtide.llm.min_cut import solve_min_cut
from jobtide.llm.tables import read_corpus_table
from jobtide.sources.tables import literal_table
from tests.llm.corpus import (
    PAGES,
    assert_passed_through,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

FIRST, SECOND, NOISE = (generate_text(36, seed) for seed in range(3))
STORY = (
    f"<h1>A title</h1><p>{FIRST}</p><p>Very short</p><h2>Part two</h2><p>{SECOND}</p>"
)
EXPECTED = f"A title\n{FIRST}\nVery short\nPart two\n{SECOND}"
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(6))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{NOISE}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{STORY}</article><aside><p>{NOISE}</p></aside></main>
        <footer>{NOISE}</footer>""",
    "classes": f"""<div id="masthead">Site</div><div class="cookieBar">{NOISE}</div>
        <div class="post-body">{STORY}</div><div class="sidebar"><p>{NOISE}</p></div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div>{STORY}</div><div>Buy two and save today.</div>
        <div>© 2025 A Publisher. All rights reserved.</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>Contact us today</table>",
    "comments": f"""<article>{STORY}<section id="comments"><h3>Replies</h3>
        {f'<article><div class="content"><p>{NOISE}</p></div></article>' * 5}
        </section></article>""",
    "unmarked comments": f"""<div>{STORY}</div><div><h3>3 comments</h3>
        {f'<div><b>reader</b><p>{NOISE}</p></div>' * 3}</div>""",
    "unmarked sidebar": f"<div><div>{STORY}</div><div><h3>About</h3><p>{NOISE}</p></div></div>",
    "sections": f"""<div><div><h1>A title</h1></div><section><p>{FIRST}</p><p>Very short</p>
        </section><section><h2>Part two</h2><p>{SECOND}</p></section></div><div>{NOISE}</div>""",
    "linked site name": f"""<div><h1><a href="/">Site</a></h1><p>All the news.</p></div>
        <div>{STORY.replace("h1>", "h2>")}</div><div><p>{NOISE}</p><p>More.</p></div>""",
    "title outside": f"<div>{NOISE}</div>{STORY.replace('</h1>', '</h1><article>')}</article>",
    "only divs": f"""<div class="a">{NOISE}</div>
        <div class="b">{re.sub("p>|h.>", "div>", STORY)}</div>
        <div class="c"><div>reader</div><div>{NOISE}</div></div>""",
    "misleading class": f'<article class="sponsored">{STORY}</article><aside>{NOISE * 9}</aside>',
    "inserts": "<article>"
    + STORY.replace(
        "<h2>", f'<div class="ad-slot">{NOISE}</div><form><p>{NOISE}</p></form><h2>'
    )
    + f'<div hidden>{NOISE}</div><p style="display: none">{NOISE}</p><ul>{LINKS}</ul></article>',
    "wrappers": f"""<body class="comments-open"><form><div class="sidebar-layout">
        <div>{STORY}</div><div class="sidebar">{NOISE}</div></div></form>""",
    "own header": "<article><header>"
    + STORY.replace("</h1>", "</h1></header>")
    + "</article>",
    "code": f"""<title>{NOISE}</title><style>p {{}}</style><script>w("<p>{NOISE}</p>")</script>
        <!-- <p>{NOISE}</p> --><noscript><p>{NOISE}</p></noscript>{STORY}<a href="cut""",
}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(gains, edges):
    def cost(labels):
        unary = sum(
            abs(gain) for gain, label in zip(gains, labels) if label != (gain > 0)
        )
        return unary + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(solve_min_cut(gains, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_block_weights(read_corpus_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(fitted, layout):
    assert main_text(LAYOUTS[layout]) == main_text(LAYOUTS[layout], fitted) == EXPECTED


def test_training_uses_only_pages_with_semantic_tags(spark):
    def fit(html):
        return fit_block_weights(
            literal_table(spark, [(1, None, html), (None,) * 3], PAGES)
        )

    assert fit(LAYOUTS["classes"]) == DEFAULT_WEIGHTS
    weights = fit(
        f"<article>{'<p>A short line' * 9}</article><aside>{f'<p>{NOISE}' * 9}</aside>"
    )
    assert (
        weights["length"] < DEFAULT_WEIGHTS["length"]
        and weights["bias"] > DEFAULT_WEIGHTS["bias"]
    )


def test_prefers_short_article_over_longer_text_far_from_title():
    html = f"<div>{NOISE}</div><div><h1>Brief</h1><p>{FIRST[:60]}.</p></div><div>{NOISE[:99]}</div>"
    assert main_text(html) == f"Brief\n{FIRST[:60]}."


def test_edge_weights_retain_low_scoring_block_between_content_blocks():
    html = f'<article><p>{FIRST}</p><p><a href="/">The source</a></p><p>{SECOND}</p></article>'
    assert "The source" in main_text(html)
    assert "The source" not in main_text(
        html, DEFAULT_WEIGHTS | {"adjacent_edge": 0, "sibling_edge": 0}
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    html = """<article><p> Fish &amp;amp;\n\tchi<b>ps</b>&nbsp;&lt;5&#x20AC;.<br>Next line.
        <p><i>Open.<ul><li>One<li>Two</ul></span>Tail.<br><br>Last.</p>End.</article>"""
    first_line, *remaining_lines = main_text(html).split("\n")
    assert first_line == "Fish &amp; chips <5€. Next line."
    assert remaining_lines == ["Open.", "One", "Two", "Tail.", "Last.", "End."]


MARKUP = [
    *"<p> </p> <div> </div> <li> <td> <tr> <h1> </h2> <br> <b> </b> <select> </select>".split(),
    *"<script> <!-- <![x <! </ < & &# <svg/> <nav> <article> </article> <main> Word.".split(),
    *(
        "<p hidden>",
        '<a href="',
        "<a href>",
        '<div class="ad">',
        " ",
        f"&#{'9' * 5_000};",
    ),
]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP), max_size=30))
def test_arbitrary_markup_yields_non_empty_normalised_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize(
    "piece", ["<div>Some text.", "<b>", "<b></i>", "<p>A.<p><a href=x>b</a>"]
)
def test_deeply_nested_or_long_pages_finish_within_time_limit(piece):
    start = time.process_time()
    main_text("<i><div>" + piece * 20_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(24, n) for n in range(5_000)]
    html_docs = [
        None,
        "",
        f"<nav>{NOISE}</nav>",
        FIRST,
        STORY,
        STORY,
        "<p>".join(["<article>", *paragraphs]),
    ]
    pages = literal_table(spark, [(None, None, html) for html in html_docs], PAGES)
    extracted_df = extract_main_text(add_conflicting_columns(pages, "text", "n_chars"))
    expected_texts = sorted(
        ["", "", "", FIRST, EXPECTED, EXPECTED, "\n".join(paragraphs)]
    )
    assert collect_sorted_rows(extracted_df, "text", "n_chars") == [
        (text, len(text)) for text in expected_texts
    ]
    assert_passed_through(extracted_df, "text", "n_chars")


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(html):
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in read_rows(sample_dir, "pages")
    ]
    assert collect_sorted_rows(
        queries.page_texts(spark, sample_dir), "page_id", "text"
    ) == sorted(expected)
