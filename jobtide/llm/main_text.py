"""Main text extraction from web pages using a minimum cut.

A linear classifier estimates each block's log odds of being content from its text and surrounding
elements. Blocks that are adjacent, or close in the DOM tree, incur a penalty if their labels
differ. The minimum-cost labelling therefore keeps a two-word paragraph inside an article and drops
a well-formed sentence inside a menu.

Training is weakly supervised: labels come from pages with article markup, not manual annotation.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from math import log
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from jobtide.llm.boosting import sigmoid
from jobtide.llm.frames import (
    map_text_batches,
    decode_utf8,
    flat_map_text_batches,
    to_utf8,
)
from jobtide.llm.min_cut import solve_min_cut
from jobtide.llm.page_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_blocks,
)
from jobtide.llm.page_layout import ARTICLE_TAGS, Layout
from jobtide.schemas import DOUBLE, LONG, TEXT, build_schema

# Block-level features that do not depend on page layout. Their weights are learned.
BLOCK_FEATURES = ("bias", "length", "ends_sentence", "heading", "title", "link_share")
# Feature weights (in log odds) before training, and the cut cost of each edge type.
DEFAULT_WEIGHTS = MappingProxyType(
    {
        "bias": -2.5,
        "length": 1.0,
        "ends_sentence": 1.0,
        "heading": 0.8,
        "title": 1.5,
        "link_share": -5.5,
        "reads_as_notice": -5.0,
        "in_article": 3.0,
        "outside_article": -6.0,
        "in_furniture": -14.0,
        "adjacent_edge": 1.6,
        "sibling_edge": 0.6,
    }
)

# Phrases that identify a short block as a boilerplate notice.
NOTICE_PATTERN = re.compile(
    r"^(©|copyright (©|\(c\)|\d{4})|advertisement$|sponsored\b|share (this|on)\b)"
    r"|all rights reserved|\buses? cookies|subscribe to our|sign up for our",
    re.IGNORECASE,
)

_SENTENCE_ENDS = tuple(".!?…:\"'”’)。！？")
_MAX_NOTICE_CHARS = 200
# Length is measured in six-character words and capped at the length of a full paragraph.
_WORD_CHARS, _PARAGRAPH_CHARS = 6, 240
_MAX_TREE_DISTANCE = 8
# Costs are scaled by this factor and rounded to integers so the max-flow computation is exact.
_COST_STEPS = 100
_NEWTON_STEPS = 200


def fit_block_weights(
    pages: DataFrame,
    html_column: str = "html",
    max_pages: int = 2_000,
    l2_penalty: float = 0.05,
) -> dict[str, float]:
    """Fit the classifier by logistic regression on up to `max_pages`, sampled by `page_id` hash.

    On pages with article markup, blocks inside the article are labelled as content. The
    `BLOCK_FEATURES` weights are trained to predict that label without the markup. `l2_penalty`
    regularizes them toward `DEFAULT_WEIGHTS` to avoid overfitting to one site. If no sampled page
    has article markup, the defaults are returned.
    """
    hashed_pages = pages.select(
        xxhash64("page_id").alias("draw"), to_utf8(html_column).alias("text")
    )
    sampled_keys = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(max_pages)
    )
    page_versions = hashed_pages.join(broadcast(sampled_keys), "draw").groupBy("draw")
    sample = page_versions.agg(F.min("text").alias("text")).drop("draw")
    columns = (*BLOCK_FEATURES, "label")
    examples = flat_map_text_batches(
        sample, _examples, build_schema(**dict.fromkeys(columns, DOUBLE))
    )
    table = examples.groupBy(*columns).count().toArrow()
    table = table.sort_by([(name, "ascending") for name in columns])

    features = np.column_stack([table[name] for name in BLOCK_FEATURES])
    labels = table["label"].to_numpy()
    counts = table["count"].to_numpy()
    weighted_features = features.T * counts / max(counts.sum(), 1)
    # Using an upper bound on the Hessian guarantees that every step is a descent step.
    hessian_bound = weighted_features @ features / 4 + l2_penalty * np.eye(
        len(BLOCK_FEATURES)
    )
    coefs = prior = np.array([DEFAULT_WEIGHTS[name] for name in BLOCK_FEATURES])
    for _ in range(_NEWTON_STEPS):
        gradient = weighted_features @ (
            sigmoid(features @ coefs) - labels
        ) + l2_penalty * (coefs - prior)
        coefs = coefs - np.linalg.solve(hessian_bound, gradient)
    return DEFAULT_WEIGHTS | dict(zip(BLOCK_FEATURES, coefs.tolist()))


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Add each page's main `text` and its length in code points (`n_chars`), without a shuffle.

    Blocks are emitted in document order, one per line, with character references decoded and
    whitespace collapsed to single spaces. Null, empty and boilerplate-only pages produce an empty
    string. A block is dropped if both labels have the same cost.

    Long pages are not truncated. All rows (including duplicates) and columns are preserved, except
    that existing `text` and `n_chars` columns are overwritten. Empty input returns an empty
    DataFrame.
    """
    extract = partial(main_text, weights=dict(weights))

    def extract_batch(htmls: list[str]) -> dict[str, list]:
        texts = list(map(extract, htmls))
        return {"text": texts, "n_chars": list(map(len, texts))}

    return map_text_batches(
        pages, html_column, extract_batch, build_schema(text=TEXT, n_chars=LONG)
    )


def main_text(html: str, weights: Mapping[str, float] = DEFAULT_WEIGHTS) -> str:
    """Extract the main text from a single HTML page."""
    blocks, elements = parse_blocks(html)
    layout = Layout(blocks, elements)
    scores = [
        round(
            _COST_STEPS
            * sum(
                weights[name] * value
                for name, value in _extract_features(block, layout)
            )
        )
        for block in blocks
    ]
    edges = (
        (a, b, round(_COST_STEPS * weights[edge_type] * strength))
        for a, b, edge_type, strength in _build_edges(blocks)
    )
    labels = solve_min_cut(scores, edges)
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _examples(htmls: pa.Array) -> tuple[np.ndarray, dict]:
    """Return the page index, `BLOCK_FEATURES` and `label` per block of pages with article markup."""
    page_indices, rows = [], []
    for page_index, html in enumerate(decode_utf8(htmls)):
        blocks, elements = parse_blocks(html)
        layout = Layout(blocks, elements)
        if any(element.tag in ARTICLE_TAGS for element in layout.article):
            for features in (
                dict(_extract_features(block, layout)) for block in blocks
            ):
                label = "in_article" in features and not features["in_furniture"]
                page_indices.append(page_index)
                rows.append([*map(features.get, BLOCK_FEATURES), label])
    columns = np.array(rows, float).reshape(-1, len(BLOCK_FEATURES) + 1).T
    return np.array(page_indices, np.int64), dict(
        zip((*BLOCK_FEATURES, "label"), columns)
    )


def _extract_features(block: Block, layout: Layout) -> Iterator[tuple[str, float]]:
    text, element = block.text, block.element
    in_article = element in layout.article
    yield "bias", 1
    yield "length", log(1 + min(len(text), _PARAGRAPH_CHARS) / _WORD_CHARS)
    yield "ends_sentence", text.endswith(_SENTENCE_ENDS)
    yield "heading", element.block.tag in HEADING_TAGS
    yield "title", element.block.tag == "h1"
    yield "link_share", block.link_share
    yield "in_article" if in_article else "outside_article", 1
    yield "in_furniture", element in layout.furniture
    # Skip article paragraphs, which may legitimately quote a notice.
    if len(text) < _MAX_NOTICE_CHARS and not (
        in_article and element.block.tag in PARAGRAPH_TAGS
    ):
        yield "reads_as_notice", NOTICE_PATTERN.search(text) is not None


def _build_edges(blocks: list[Block]) -> Iterator[tuple[int, int, str, float]]:
    """Yield weighted edges from each block to the next block and to its next sibling."""
    for i, (block, next_block) in enumerate(pairwise(blocks)):
        distance = _tree_distance(block.element.block, next_block.element.block)
        yield i, i + 1, "adjacent_edge", 1 / max(distance - 1, 1)
    last_index_by_parent = {}
    for i, block in enumerate(blocks):
        parent = block.element.block.parent
        if parent in last_index_by_parent:
            yield last_index_by_parent[parent], i, "sibling_edge", 1
        last_index_by_parent[parent] = i


def _tree_distance(a: Element, b: Element) -> int:
    """Return the path length between two elements, capped at `_MAX_TREE_DISTANCE`."""
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
        distance += 1
    return distance
