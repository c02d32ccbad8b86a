"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import pytest

from jobtide.llm import queries
from jobtide.llm.cliques import find_cliques
from jobtide.llm.jaccard import drop_near_duplicates, jaccard_join, with_prefix_lengths
from jobtide.sources.scratch import Workspace
from tests.llm.corpus import (
    assert_passed_through,
    make_docs_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain import find_jaccard_components
from tests.support import read_rows, collect_sorted_rows

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def assert_matches_brute_force(result_df, rows, width, threshold):
    expected = find_jaccard_components(rows, width, threshold)
    assert sorted(
        collect_sorted_rows(result_df, "doc_id", *RESULT_COLUMNS), key=repr
    ) == sorted(expected, key=repr)


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    words = generate_text(40, "limit").split()
    texts = [
        *(" ".join(words[:size]) for size in (10, 11, 12, 13)),
        *("Two Words", "two\twords", "two", "É A", "é a"),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = jaccard_join(
        add_conflicting_columns(make_docs_df(spark, rows), *RESULT_COLUMNS), 3, 0.9
    )
    assert_matches_brute_force(result_df, rows, 3, 0.9)
    assert_passed_through(result_df, *RESULT_COLUMNS)
    boundary_df = result_df.where("doc_id BETWEEN 0 AND 3")
    assert collect_sorted_rows(boundary_df, *RESULT_COLUMNS) == [
        (8, 0, 0),
        (9, 1, 1),
        (10, 1, 2),
        (11, 1, 1),
    ]


@pytest.mark.parametrize(
    "width, threshold, max_matches, block_shingles",
    [(3, 0.9, 8, 700), (5, 0.8, 1, 1 << 17), (1, 0.4, 20, 300), (2, 1.0, 8, 1)],
)
def test_finds_all_links_in_large_clusters(
    spark, width, threshold, max_matches, block_shingles
):
    rng, texts = Random(width), []
    for cluster_id, cluster_size in enumerate([120, 30, 5, 2, 2]):
        for _ in range(cluster_size):
            words = (
                f"{generate_text(25, 'shared')} {generate_text(50, cluster_id)}".split()
            )
            for _ in range(rng.randint(0, 4)):
                index = rng.randrange(len(words))
                words[index : index + rng.randint(0, 2)] = rng.choices("xyz", k=1)
            texts.append(" ".join(words))
    texts += [" ".join(rng.choices("pqrstuvw", k=rng.randint(1, 9))) for _ in range(80)]
    rows = list(zip(rng.sample(range(999), len(texts)), texts))
    result_df = jaccard_join(
        make_docs_df(spark, rows), width, threshold, max_matches, block_shingles
    )
    assert_matches_brute_force(result_df, rows, width, threshold)


def test_templated_docs_cluster_only_by_direct_or_transitive_similarity(spark):
    def make_variants(template, n_words, n_suffix_words):
        return [
            f"{generate_text(n_words, template)} {generate_text(n_suffix_words, f'{template}{n}')}"
            for n in range(6)
        ]

    similar = make_variants("a", 60, 1)
    dissimilar = make_variants("b", 40, 3)
    transitive = make_variants("c", 40, 3)
    rows = list(
        enumerate(
            [*similar, similar[0], *dissimilar, *transitive, generate_text(40, "c")]
        )
    )
    result_df = jaccard_join(make_docs_df(spark, rows), 3, 0.9)
    assert_matches_brute_force(result_df, rows, 3, 0.9)
    assert result_df.select("component_id").distinct().count() == 1 + 6 + 1


def test_single_template_corpus_avoids_pairwise_comparison(spark):
    text_expr = f"concat('{generate_text(60, 'template')} ', id)"
    docs = spark.range(100_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    assert collect_sorted_rows(
        jaccard_join(docs).select(*RESULT_COLUMNS).distinct()
    ) == [(57, 0, 99_999)]


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_counts_intra_cluster_inter_cluster_and_outlier_links_once(
    spark, width, threshold
):
    rng, texts = Random(width), []
    first_template = generate_text(130, "crowd").split()
    second_template = [*first_template[:-6], *generate_text(6, "other ending").split()]
    second_template[40] = "changed"
    for template in (first_template, second_template):
        for n_edits in [0] * 2 + [1] * 260 + [2, 3, 4] * 15:
            words = list(template)
            for _ in range(n_edits):
                words[rng.randrange(len(words))] = rng.choice("xyz")
            texts.append(" ".join(words))
    rows = list(enumerate(texts))
    result_df = jaccard_join(make_docs_df(spark, rows), width, threshold)
    assert_matches_brute_force(result_df, rows, width, threshold)


def test_clique_contains_exactly_the_sets_guaranteed_to_match(spark):
    centre = set(range(38))
    near_sets = [centre - {removed} | {100 + removed} for removed in centre]
    far_sets = [centre - {36, 37}, centre | {200, 201, 202}, {0, 1, 2}, {300, 301}]
    rows = [
        (node, len(shingles), list(shingles))
        for node, shingles in enumerate(near_sets + far_sets)
    ]
    sets_df = spark.createDataFrame(rows, "node long, size long, shingles array<long>")
    with Workspace(spark) as workspace:
        cliques_df = find_cliques(workspace, sets_df, Fraction(9, 10), min_crowd=10)
        assert {row.node for row in cliques_df.collect()} == set(range(len(near_sets)))
        assert cliques_df.select("clique").distinct().count() == 1


def test_prefix_extension_stops_before_frequent_shingles(spark):
    doc_frequencies = {
        1: [2] * 20,
        2: [2] * 5 + [9_000] * 15,
        3: [2] * 3 + [9_000] * 17,
        4: [2] * 17,
    }
    rows = [
        (node, 20, list(zip(counts, range(20))))
        for node, counts in doc_frequencies.items()
    ]
    schema = "node long, size long, ranked array<struct<holders: long, shingle: long>>"
    prefixes_df = with_prefix_lengths(
        spark.createDataFrame(rows, schema), Fraction(9, 10), max_matches=6
    )
    assert collect_sorted_rows(prefixes_df, "node", "matches", "prefix") == [
        (1, 6, 8),
        (2, 3, 5),
        (3, 1, 3),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(200, "group")
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, text),
        (1, None),
        (2, None),
    ]
    rows += [
        (3, f"{text} other"),
        (None, text),
        *((None, generate_text(n, "no id")) for n in (90, 91)),
    ]
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (1,), (2,), (3,)]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_matches_brute_force(
        queries.similar_documents(spark, sample_dir), rows, 3, 0.9
    )
