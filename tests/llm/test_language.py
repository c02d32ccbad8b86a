"""Tests for language identification against a reference scorer and on held-out documents."""

import re
from collections import Counter
from math import exp, log, sqrt
from statistics import fmean
from zlib import crc32

import pytest
from pyspark.sql.functions import col, when

from jobtide.llm import queries
from jobtide.llm.language import fit_language_model, identify_language
from jobtide.sources.tables import table_path
from tests.llm.corpus import (
    assert_passed_through,
    make_docs_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefg", "bb": "defghij"}
TRAINING = [
    (n, generate_text(80, n, ALPHABETS[lang]), lang)
    for n, lang in enumerate(["aa", "bb"] * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_docs_df(spark, [*TRAINING, *TRAINING, (8, "1", "cc"), (9, "zz")])
    )


def reference_prediction(text):
    def extract_features(word, size):
        return (
            [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]
            if size
            else [word]
        )

    counts = {(lang, size): Counter() for lang in ALPHABETS for size in range(6)}
    for _, example, lang in TRAINING:
        for word in re.findall("[a-z]+", example):
            for size in range(6):
                counts[lang, size].update(extract_features(word, size))

    words = re.findall("[a-z]+", text.lower())
    log_scores = dict.fromkeys(ALPHABETS, 0.0)
    for word in words:
        for size in (0, 5, 4, 3, 2, 1):
            counts_by_lang = {lang: counts[lang, size] for lang in ALPHABETS}
            min_prob = 0.1 / max(freqs.total() for freqs in counts_by_lang.values())
            if known_features := [
                f
                for f in extract_features(word, size)
                if any(f in freqs for freqs in counts_by_lang.values())
            ]:
                for lang, freqs in counts_by_lang.items():
                    log_scores[lang] += fmean(
                        log(freqs[f] / freqs.total() or min_prob)
                        for f in known_features
                    )
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, 1 / sum(
        exp((score - log_scores[best_lang]) / sqrt(len(words)))
        for score in log_scores.values()
    )


def test_scores_match_reference_implementation(spark, model):
    texts = [generate_text(n % 5 + 1, f"new {n}", "abcdefghij") for n in range(40)]
    texts.append(TRAINING[1][1].upper())
    predictions_df = identify_language(make_docs_df(spark, enumerate(texts)), model)
    for text, lang, score in collect_sorted_rows(
        predictions_df, "text", "lang_pred", "score"
    ):
        expected_lang, expected_score = reference_prediction(text)
        assert (lang, score) == (expected_lang, pytest.approx(expected_score, abs=1e-5))


def test_handles_edge_case_rows(spark, model):
    docs = make_docs_df(spark, [*edge_case_rows(), (1, "\u0301"), (2, "語")])
    predictions_df = identify_language(
        add_conflicting_columns(docs, "lang_pred", "score"), model
    )
    assert model.languages == ["aa", "bb"]
    undetermined = collect_sorted_rows(
        predictions_df.where("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == [(doc_id, 0) for doc_id in (None, 1, 900, 901, 902, 903)]
    assert predictions_df.where(
        "lang_pred != 'und' AND NOT score BETWEEN 0.5 AND 1"
    ).isEmpty()
    assert collect_sorted_rows(
        predictions_df.where("doc_id = 2"), "lang_pred", "score"
    ) == [("aa", 0.5)]
    assert_passed_through(predictions_df, "lang_pred", "score")


def test_end_of_long_text_affects_prediction(spark, model):
    text = f"{generate_text(2_000, 1, ALPHABETS['aa'])} {generate_text(60_000, 2, ALPHABETS['bb'])}"
    assert (
        identify_language(make_docs_df(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_small_sample_covers_all_languages_and_is_partition_invariant(spark):
    rows = [(n, generate_text(20, n, ALPHABETS["aa"]), "aa") for n in range(300)] + [
        TRAINING[1]
    ]
    docs = make_docs_df(spark, rows)
    sampled_model, repartitioned_model = (
        fit_language_model(docs.repartition(n), sample_bytes=900) for n in (1, 5)
    )
    texts = [text for _, text, _ in rows]
    assert sampled_model.languages == ["aa", "bb"]
    assert list(sampled_model(texts)["score"]) == list(
        repartitioned_model(texts)["score"]
    )
    assert list(sampled_model(texts)["score"]) != list(
        fit_language_model(docs)(texts)["score"]
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_docs_df(spark, [(1, "some words")])
    assert collect_sorted_rows(
        identify_language(docs, fit_language_model(docs)), "lang_pred"
    ) == [("und",)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    held_out_ids = [
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    docs = spark.read.parquet(table_path(sample_dir, "documents")).withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(table_path(tmp_path, "documents"))
    predictions = (
        queries.document_languages(spark, str(tmp_path)).where("held_out").collect()
    )
    assert sorted(row.doc_id for row in predictions) == sorted(held_out_ids)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions
    ) >= 0.98 * len(predictions)
