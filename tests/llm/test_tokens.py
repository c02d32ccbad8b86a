"""Test token counts against the tokenizers library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobtide.llm import queries
from jobtide.llm.tokens import TokenCounter, count_tokens
from tests.llm.corpus import (
    assert_passed_through,
    make_docs_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\x1c\x85'strevmldS1½é語🚀!.",
    "'ll",
    "aaaa",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def library_count(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_token_counts_match_library_for_arbitrary_text(counter, library_count, texts):
    assert list(counter(texts)["n_tokens"]) == list(map(library_count, texts))


def test_token_counts_match_library_across_unicode_versions(counter, library_count):
    code_points = [*range(0xD800), *range(0xE000, 0x33500, 7)]
    texts = [f"{chr(code_point)}'s 1{chr(code_point)}'d" for code_point in code_points]
    assert list(counter(texts)["n_tokens"]) == list(map(library_count, texts))


def test_handles_edge_case_rows_and_very_long_words(spark, vocabulary, library_count):
    rows = [
        *edge_case_rows(),
        (1, "a" * 100_001),
        (2, generate_text(2_000, 1).replace(" ", "").replace(".", "")),
    ]
    counts_df = count_tokens(
        add_conflicting_columns(make_docs_df(spark, rows), "n_tokens"), vocabulary
    )
    actual = collect_sorted_rows(counts_df, "text", "n_tokens")
    assert [n for _, n in actual] == [library_count(text) for text, _ in actual]
    assert len(actual) == len(rows)
    assert_passed_through(counts_df, "n_tokens")


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="not a byte-level BPE|not supported"):
        TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_match_library_on_sample_corpus(spark, sample_dir, library_count):
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == sorted(
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := library_count(row["text"]),
            n > 512,
        )
        for row in read_rows(sample_dir, "documents")
    )
