"""Test that sharding is balanced, is stable when the shard set changes, and preserves all rows."""

from collections import Counter

import pytest

from jobtide.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.corpus import (
    assert_passed_through,
    make_docs_df,
    edge_case_rows,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("count, slots", [(1, 2), (7, 7), (100, 65_537)])
def test_slot_counts_per_shard_differ_by_at_most_one(count, slots):
    lookup_table = build_lookup_table(shard_names(count), slots)
    slot_counts = Counter(lookup_table)
    assert sorted(slot_counts) == shard_names(count)
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1
    assert build_lookup_table(shard_names(count)[::-1] * 2, slots) == lookup_table


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before, after = (build_lookup_table(shard_names(count)) for count in (50, 51))
    reassigned_count = sum(
        old != new != "shard-00050" for old, new in zip(before, after)
    )
    assert reassigned_count < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [([], 7), (["a"], 9), ([*"abc"], 2), (["a" * 65], 7)]
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_duplicate_texts_are_distributed_evenly_without_shuffle(spark, capsys):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'same' AS text")
    sharded_df = assign_shards(docs, shard_names(4))
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert all(
        4_700 < n < 5_300 for _, n in sharded_df.groupBy("shard").count().collect()
    )


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    docs = make_docs_df(spark, edge_case_rows())
    shards = ["007", "b"]
    written_df = write_shards(
        add_conflicting_columns(docs, "slot", "shard"),
        str(tmp_path / "out"),
        shards,
        101,
    )
    assert collect_sorted_rows(written_df, *docs.columns) == collect_sorted_rows(docs)
    assert_passed_through(written_df, "slot", "shard")
    lookup_table = build_lookup_table(shards, 101)
    assert all(
        lookup_table[slot] == shard
        for slot, shard in collect_sorted_rows(written_df, "slot", "shard")
    )
    assert {path.name for path in (tmp_path / "out").glob("shard=*")} == {
        "shard=007",
        "shard=b",
    }
