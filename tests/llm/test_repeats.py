"""Test suffix sorting against Python's sort, and substring deduplication against brute force."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import queries
from jobtide.llm.repeats import remove_duplicate_substrings
from jobtide.llm.suffix_sorting import sort_suffixes
from tests.llm.corpus import (
    assert_passed_through,
    make_docs_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain import remove_repeated_spans
from tests.support import read_rows, collect_sorted_rows

PHRASES = st.sampled_from(
    [b"a", b"b", b"\0", b"\xff", b"a" * 40, b"ab" * 25, bytes(range(45))]
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(PHRASES, max_size=25), st.integers(8, 90), st.integers(1, 3))
def test_sorts_suffixes_and_flags_ties(phrases, depth, n_buckets):
    data = b"".join(phrases) + b"a" * depth
    buckets = [
        range(offset, len(data) - depth + 1, n_buckets) for offset in range(n_buckets)
    ]
    sizes = np.array([len(bucket) for bucket in buckets])
    starts = np.array([start for bucket in buckets for start in bucket])
    suffixes, tie_flags = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, sizes, depth
    )
    keys = [(start % n_buckets, data[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == sorted(starts)
    assert keys == sorted(keys)
    assert list(tie_flags) == [
        key == prev_key for key, prev_key in zip(keys, [None, *keys])
    ]


def assert_matches_brute_force(result_df, rows, min_bytes):
    actual = [
        (r.doc_id, r.text, list(map(tuple, r.removed)), r.kept)
        for r in result_df.collect()
    ]
    reference_results = remove_repeated_spans([text for _, text in rows], min_bytes)
    expected = [(*row, *result) for row, result in zip(rows, reference_results)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_threshold_length_duplicates_and_edge_case_rows(spark):
    passage, short_passage, split_passage = (
        generate_text(90, seed)[:size] for seed, size in enumerate((200, 199, 200))
    )
    texts = [
        *(f"<{passage}>", f"[{passage}]", f"<{short_passage}>", f"[{short_passage}]"),
        *(split_passage[:100], split_passage[100:], split_passage),
        *(
            generate_text(50_000, "edge")[: 2**18 + 250],
            generate_text(50_000, "edge")[2**18 - 1 :][:201],
        ),
        *("y" * 200, "z" * 201, "ab" * 9_000),
        *(f"é{generate_text(60, 7)}é", f"©{generate_text(60, 7)}è"),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = remove_duplicate_substrings(
        add_conflicting_columns(make_docs_df(spark, rows), "removed", "kept")
    )
    assert_matches_brute_force(result_df, rows, 200)
    assert_passed_through(result_df, "removed", "kept")


@pytest.mark.parametrize("size, bucket_bytes", [(9, 300), (50, 600)])
def test_finds_all_duplicates_in_oversized_buckets(spark, size, bucket_bytes):
    rng = Random(size)
    passage = generate_text(20, "hot")

    def generate_padding():
        return "".join(rng.choices("ab", k=rng.randint(0, 14)))

    rows = [
        (n, generate_padding() + passage + generate_padding()) for n in range(150)
    ] + [(7, passage)] * 40
    assert_matches_brute_force(
        remove_duplicate_substrings(make_docs_df(spark, rows), size, bucket_bytes),
        rows,
        size,
    )


def test_repeated_passages_match_reference_on_sample_corpus(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    expected = [
        (
            row["doc_id"],
            n := len(row["text"].encode()),
            n - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for row, (removed_spans, retained_bytes) in zip(
            rows, remove_repeated_spans([row["text"] for row in rows], 200)
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == [
        (*fields, digest.hexdigest()) for *fields, digest in expected
    ]
