"""Score document quality with two heuristic rules and gradient-boosted trees on text statistics."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from jobtide.llm.arrays import (
    Spans,
    TextBatch,
    combine_hashes,
    run_start_mask,
    hash_windows,
    safe_ratio,
)
from jobtide.llm.boosting import BoostingParams, TreeEnsemble, fit_forest, sigmoid
from jobtide.llm.frames import map_text_batches
from jobtide.llm.sampling import sample_labelled_docs
from jobtide.schemas import DOUBLE, LONG, build_schema

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
# Each feature's effect on the score: non-increasing (-1), non-decreasing (1) or unconstrained (0).
MONOTONE_CONSTRAINTS = {
    "words": 0,
    "word_length": 0,
    "words_per_line": 0,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "stutter_share": -1,
    "capital_share": -1,
    "digit_share": 0,
    "letter_share": 1,
    "finished_line_share": 0,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_QUALITY_SCHEMA = build_schema(
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    base_failed=BooleanType(),
    kept=BooleanType(),
    score=DOUBLE,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train on at most `max_rows` documents using `labels` (`doc_id`, `quality`; 1 is good).

    Only statistics are collected to the driver, not text. Without labels every document scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_rows)
    schema = build_schema(**dict.fromkeys(MONOTONE_CONSTRAINTS, DOUBLE))
    table = (
        map_text_batches(sample, "text", statistics, schema)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_forest(
        _to_feature_matrix(table),
        table["label"].to_numpy(),
        list(MONOTONE_CONSTRAINTS.values()),
        boosting,
    )


def score_quality(
    docs: DataFrame,
    model: TreeEnsemble,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add the count columns from `statistics`, the model's `score`, `base_failed` and `kept`.

    A document fails the base rules if it has fewer than `min_words` words (including null and empty
    text) or more than `max_repeat_percent` percent of its words are in repeated trigrams. It is
    marked `kept` if it passes both rules and scores at least `min_score`.

    Long texts are not truncated. All rows are returned, including duplicates. Input columns are
    preserved unless an output column has the same name. Empty input produces an empty result.
    """
    thresholds = {"min_words": min_words, "max_repeat_percent": max_repeat_percent}
    score_fn = partial(_score_batch, model=model, min_score=min_score, **thresholds)
    return map_text_batches(docs, text_column, score_fn, _QUALITY_SCHEMA)


def statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """Compute the model features and five counts per text, splitting words on ASCII whitespace.

    `n_words` counts words, `word_chars` their code points and `n_symbols` those in `SYMBOLS`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by a trigram that occurs more than once in the text.
    """
    batch = TextBatch(texts)
    words = batch.words()
    # Include the text index in each hash so that words only match within the same text.
    word_hashes = combine_hashes(
        words.hashes(batch.points), words.owners.view(np.uint64)
    )
    n_words = words.per_text
    word_chars = np.bincount(
        words.owners, words.ends - words.starts, len(texts)
    ).astype(np.int64)
    n_repeat_words = words.count(_in_repeated_window(words, word_hashes))

    lines = batch.spans(batch.points != ord("\n"))
    nonblank_indices = np.flatnonzero(
        np.diff(np.searchsorted(words.starts, [lines.starts, lines.ends]).T)
    )
    line_hashes = combine_hashes(
        lines.hashes(batch.points), lines.owners.view(np.uint64)
    )[nonblank_indices]
    n_lines = lines.count(nonblank_indices)
    n_dup_lines = n_lines - lines.count(
        nonblank_indices[np.unique(line_hashes, return_index=True)[1]]
    )
    n_punctuated_lines = lines.count(
        batch.each(".?!\"'。".__contains__)[lines.ends - 1]
    )

    n_symbols, n_exclamations, n_letters, n_uppercase, n_digits = (
        batch.count(batch.each(predicate))
        for predicate in (
            SYMBOLS.__contains__,
            "!".__eq__,
            str.isalpha,
            str.isupper,
            str.isdigit,
        )
    )
    return dict(
        zip(
            _COUNT_COLUMNS,
            (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words),
        )
    ) | {
        "words": n_words.astype(float),
        "word_length": safe_ratio(word_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "symbols_per_word": safe_ratio(n_symbols, n_words),
        "exclamations_per_word": safe_ratio(n_exclamations, n_words),
        "duplicate_line_share": safe_ratio(n_dup_lines, n_lines),
        "repeated_word_share": safe_ratio(n_repeat_words, n_words),
        "stutter_share": safe_ratio(words.count(~run_start_mask(word_hashes)), n_words),
        "capital_share": safe_ratio(n_uppercase, n_letters),
        "digit_share": safe_ratio(n_digits, word_chars),
        "letter_share": safe_ratio(n_letters, word_chars),
        "finished_line_share": safe_ratio(n_punctuated_lines, n_lines),
    }


def _in_repeated_window(words: Spans, hashes: np.ndarray) -> np.ndarray:
    window_starts = words.windows(REPEAT_WINDOW)
    window_hashes = hash_windows(hashes, window_starts, REPEAT_WINDOW)
    order = np.argsort(window_hashes)
    is_duplicate = ~run_start_mask(window_hashes[order])
    repeated_starts = window_starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
    mask = np.zeros(len(hashes), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _to_feature_matrix(columns) -> np.ndarray:
    return np.column_stack([columns[name] for name in MONOTONE_CONSTRAINTS])


def _score_batch(
    texts: list[str],
    model: TreeEnsemble,
    min_words: int,
    max_repeat_percent: int,
    min_score: float,
) -> dict[str, np.ndarray]:
    stats = statistics(texts)
    n_words = stats["n_words"]
    score = sigmoid(model.margins(_to_feature_matrix(stats)))
    failed = (n_words < min_words) | (
        100 * stats["n_repeat_words"] > max_repeat_percent * n_words
    )
    return stats | {
        "base_failed": failed,
        "kept": ~failed & (score >= min_score),
        "score": score,
    }
