"""Tests for boosted trees, calibration, and the quality and toxicity filters built on them.

The abusive sentences are synthetic test data.
"""

from random import Random
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, when

from jobtide.llm import queries
from jobtide.llm.abuse_features import MONOTONE_CONSTRAINTS, Lexicon
from jobtide.llm.boosting import BoostingParams, fit_forest, fit_isotonic
from jobtide.llm.quality import fit_quality_model, score_quality
from jobtide.llm.sampling import in_fold, sample_labelled_docs
from jobtide.llm.tables import read_corpus_table
from jobtide.llm.toxicity import fit_toxicity_model, score_toxicity
from jobtide.sources.tables import literal_table, table_path
from tests.llm.corpus import (
    LABELS,
    assert_passed_through,
    make_docs_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows, read_rows, collect_sorted_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_forest_learns_interaction_and_matches_tree_traversal():
    features = np.random.default_rng(1).normal(size=(3_000, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    forest = fit_forest(
        features[:2_000], labels[:2_000], [0, 0, 0], BoostingParams(depth=4)
    )
    assert np.mean((forest.margins(features[2_000:]) > 0) == labels[2_000:]) > 0.95

    def traverse(node, row):
        child = forest.children[node][
            int(row[forest.features[node]] > forest.thresholds[node])
        ]
        return forest.values[node] if child == node else traverse(child, row)

    expected = [
        forest.bias + sum(traverse(root, row) for root in forest.roots)
        for row in features[:20]
    ]
    assert forest.margins(features[:20]) == pytest.approx(expected)


@pytest.mark.parametrize("direction", [1, -1])
def test_monotone_constraint_holds_with_non_monotonic_labels(direction):
    features = np.random.default_rng(2).uniform(-3, 3, size=(2_000, 2))
    forest = fit_forest(
        features,
        (np.sin(2 * features[:, 0]) > features[:, 1] / 3).astype(int),
        [direction, 0],
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-3, 3, 60)] * 2), axis=2).reshape(-1, 2)
    deltas = direction * np.diff(forest.margins(grid).reshape(60, 60))
    assert deltas.min() >= -1e-12 and deltas.max() > 0


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = fit_isotonic(np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 0, 1, 1]))
    assert calibration(np.array([0, 1.5, 2, 3, 9])) == pytest.approx(
        [0, 1 / 3, 2 / 3, 2 / 3, 1]
    )


def test_sampling_respects_limit_and_resolves_duplicate_labels(spark):
    docs = make_docs_df(spark, [(n % 50, f"text {n}") for n in range(200)])
    rows = [(n, 1, 0) for n in range(3, 90)] + [
        (1, 0, 0),
        (1, 0, 1),
        (2, 1, None),
        (None, 1, 1),
    ]
    labels = literal_table(spark, rows, LABELS)
    assert sample_labelled_docs(docs, labels, "toxic", 20).count() == 20
    actual = collect_sorted_rows(sample_labelled_docs(docs, labels, "toxic", 99))
    assert (len(actual), actual[0]) == (48, (1, 1, "text 1"))


def assert_base_rules(scored_df, docs):
    connection = duckdb.connect()
    connection.register("documents", docs.select("doc_id", "text").toArrow())
    result = connection.sql(queries.BASE_QUALITY_SQL)
    expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_rows(scored_df.select("doc_id", *COUNT_COLUMNS), expected)


def test_quality_counts_on_edge_cases_without_labels(spark):
    rng = Random(4)
    fragments = ["a", "A", "b ", "c ", " ", "\n", "\r\n", "\u00a0", "#", "<|>", "🚀"]
    rows = [(n, "".join(rng.choices(fragments, k=3 * n))) for n in range(100)]
    docs = add_conflicting_columns(
        make_docs_df(spark, rows + edge_case_rows()), *COUNT_COLUMNS, "kept", "score"
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, literal_table(spark, [], LABELS))
    )
    assert_base_rules(scored_df, docs)
    assert scored_df.where("kept = base_failed").isEmpty()
    assert_passed_through(scored_df, *COUNT_COLUMNS, "kept", "score")


def test_quality_counts_on_sample_corpus(spark, sample_dir):
    scored_df = queries.document_quality(spark, sample_dir)
    assert_base_rules(scored_df, read_corpus_table(spark, sample_dir))
    assert scored_df.where("kept AND base_failed").isEmpty()


def test_model_rejects_held_out_low_quality_docs_that_pass_base_rules(
    spark, sample_dir
):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where(~in_fold(3, 0)))
    scored_df = score_quality(docs, model).where(in_fold(3, 0) & ~col("base_failed"))
    outcomes = collect_sorted_rows(scored_df.join(labels, "doc_id"), "quality", "kept")
    assert (
        np.mean([is_kept for is_high_quality, is_kept in outcomes if is_high_quality])
        >= 0.98
    )
    assert (
        np.mean(
            [is_kept for is_high_quality, is_kept in outcomes if not is_high_quality]
        )
        <= 0.1
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You are an IDIOT!!", {"address_proximity": 1 / 3, "exclamation_rate": 0.5}),
        ("what a stuuupid 1d10t", {"insult_variety": 2, "stretch_rate": 0.5}),
        ("what a dumb 1d10t", {"insult_variety": 2, "disguise_rate": 0.75}),
        (
            "a book of 1930 for $15",
            {"abusive_density": 0, "disguise_rate": 0, "stretch_rate": 0},
        ),
        (
            "fool fool",
            {"insult_density": 1, "insult_variety": 1, "address_proximity": 0},
        ),
        ("", dict.fromkeys(MONOTONE_CONSTRAINTS, 0)),
    ],
)
def test_extracts_abuse_features(text, expected):
    features = Lexicon(np.array([], np.uint64), np.array([])).features(
        ["you", text, "you"]
    )
    actual = dict(zip(MONOTONE_CONSTRAINTS, features[1]))
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("one_in", [2, 6])
def test_learns_toxicity_in_unknown_language_and_scores_edge_cases(spark, one_in):
    def make_toxic_text(seed):
        return f"{generate_text(20, seed)} zorvux{'aeiou'[seed % 5]} {generate_text(20, -seed - 1)} quyzzt"

    rows = [
        (n, make_toxic_text(n) if n % one_in == 0 else generate_text(42, n))
        for n in range(240)
    ]
    label_rows = [(n, 1, int(n % one_in == 0)) for n in [*range(240), 901]]
    labels = literal_table(spark, label_rows, LABELS)
    model = fit_toxicity_model(
        add_conflicting_columns(make_docs_df(spark, rows + edge_case_rows())), labels
    )
    test_df = make_docs_df(
        spark,
        [(1, make_toxic_text(777)), (2, generate_text(42, 778)), *edge_case_rows()],
    )
    scored_df = score_toxicity(
        add_conflicting_columns(test_df, "score", "predicted"), model
    )
    assert collect_sorted_rows(scored_df.where("predicted = 1"), "doc_id") == [(1,)]
    assert scored_df.where("score BETWEEN 0 AND 1").count() == test_df.count()
    assert_passed_through(scored_df, "score", "predicted")


def test_predicts_non_toxic_without_labels(spark):
    docs = make_docs_df(spark, [(1, "you fool")])
    model = fit_toxicity_model(docs, literal_table(spark, [], LABELS))
    assert collect_sorted_rows(score_toxicity(docs, model), "score", "predicted") == [
        (0, 0)
    ]


def test_detects_held_out_toxicity_without_label_leakage(spark, sample_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    scored_rows = collect_sorted_rows(queries.document_toxicity(spark, sample_dir))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in scored_rows
    )
    assert all(predicted == (score >= 0.7) for *_, score, predicted in scored_rows)
    outcomes = [
        (true_labels[n], predicted)
        for n, held_out, _, predicted in scored_rows
        if held_out and n in true_labels
    ]
    assert np.mean([predicted for toxic, predicted in outcomes if toxic]) >= 0.7
    assert np.mean([predicted for toxic, predicted in outcomes if not toxic]) <= 0.02

    read_corpus_table(spark, sample_dir).write.parquet(
        table_path(tmp_path, "documents")
    )
    flipped_label = when(in_fold(3, 1), 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(table_path(tmp_path, "labels"))
    assert (
        collect_sorted_rows(queries.document_toxicity(spark, str(tmp_path)))
        == scored_rows
    )
