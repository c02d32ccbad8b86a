"""Test source mixing targets against iterative redistribution, and check schedule invariants."""

from collections import Counter, defaultdict
from random import Random

import pytest

from jobtide.llm import queries
from jobtide.llm.mixing import assign_cyclic_weights, mix_sources, get_mixed_documents
from jobtide.schemas import DOUBLE, TEXT, build_schema
from jobtide.sources.tables import literal_table
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain import split_words
from tests.support import read_rows, collect_sorted_rows

BLOCK = 16


def reference_targets(texts_and_sources):
    word_counts = Counter()
    for text, source in texts_and_sources:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (1.5 * word_counts.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * word_counts[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * word_counts[source]
            del weights[source]


def assert_targets_met(documents_df, texts_and_sources):
    targets = reference_targets(texts_and_sources)
    sampled_words = Counter()
    rows = documents_df.collect()
    for row in rows:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert len(rows) == len(texts_and_sources)
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(3)
    sources = rng.choices(["hot", "b", "Z", "é", None], [9, 3, 1, 3, 3], k=300)
    return make_docs_df(
        spark,
        [(n, generate_text(n % 70, n), None, name) for n, name in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), block_words=BLOCK, bucket_rows=4
    )


def test_each_source_meets_its_word_target(docs, mix):
    assert_targets_met(mix.documents, collect_sorted_rows(docs, "text", "source"))


def test_slots_contain_full_blocks_without_duplicate_words_per_epoch(mix):
    slot_sizes = Counter()
    source_by_slot = {}
    word_positions = defaultdict(list)
    for row in mix.schedule.orderBy("slot", "slot_offset").collect():
        assert row.slot_offset == slot_sizes[row.slot]
        assert source_by_slot.setdefault(row.slot, row.source) == row.source
        slot_sizes[row.slot] += row.n_words
        word_positions[row.doc_id, row.epoch] += range(
            row.first_word, row.first_word + row.n_words
        )
    last_slots = {source: slot for slot, source in source_by_slot.items()}.values()
    assert {size for slot, size in slot_sizes.items() if slot not in last_slots} == {
        BLOCK
    }
    assert all(
        positions == list(range(len(positions)))
        for positions in word_positions.values()
    )


def test_every_schedule_prefix_approximates_target_shares(mix):
    slot_sources = [
        source
        for _, source in collect_sorted_rows(
            mix.schedule.select("slot", "source").distinct()
        )
    ]
    totals = Counter(slot_sources)
    running_counts = Counter()
    for n, source in enumerate(slot_sources, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - n * totals[name] / len(slot_sources)) < 4
            for name in totals
        )


def test_schedule_order_depends_only_on_seed(docs, mix):
    weights_df = assign_cyclic_weights(docs, (5, 2, 1))
    repartitioned_mix = mix_sources(docs.repartition(7), weights_df, block_words=BLOCK)
    assert collect_sorted_rows(repartitioned_mix.schedule) == collect_sorted_rows(
        mix.schedule
    )
    reseeded_mix = mix_sources(docs, weights_df, block_words=BLOCK, seed=1)
    assert collect_sorted_rows(reseeded_mix.schedule) != collect_sorted_rows(
        mix.schedule
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (*row, None, "blank" if n < 3 else None)
        for n, row in enumerate(edge_case_rows())
    ]
    docs = add_conflicting_columns(
        make_docs_df(spark, [*rows, (1, "one", None, "small")]), "taken", "target"
    )
    mix = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert_targets_met(mix.documents, collect_sorted_rows(docs, "text", "source"))
    mixed_df = get_mixed_documents(docs, mix)
    assert mixed_df.columns == docs.columns
    epoch_counts = collect_sorted_rows(mix.documents, "doc_id", "epochs")
    assert collect_sorted_rows(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, n in epoch_counts for _ in range(n)
    ]


def test_skips_zero_or_missing_weight_sources_even_when_others_are_exhausted(spark):
    docs = make_docs_df(
        spark, [(n, "two words", None, source) for n, source in enumerate("abc")]
    )
    weights_df = literal_table(
        spark, [("a", 0.1), ("b", 0.0)], build_schema(source=TEXT, weight=DOUBLE)
    )
    assert collect_sorted_rows(
        mix_sources(docs, weights_df).documents, "source", "taken"
    ) == [
        ("a", 4),
        ("b", 0),
        ("c", 0),
    ]


def test_source_mix_meets_targets_on_sample_corpus(spark, sample_dir):
    rows = [(row["text"], row["source"]) for row in read_rows(sample_dir, "documents")]
    assert_targets_met(queries.source_mix(spark, sample_dir), rows)
