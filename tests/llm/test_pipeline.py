"""Test the corpus pipeline stages, and run every corpus query on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from jobtide.llm.__main__ import main
from jobtide.llm.queries import QUERIES
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import table_path
from tests.llm import corpus
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_rows, write_parquet

SCHEMAS = {
    "documents": corpus.DOCUMENTS,
    "labels": corpus.LABELS,
    "benchmark": corpus.BENCHMARK,
    "pages": corpus.PAGES,
}


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        write_parquet(table_path(data_dir, name), schema, tables.get(name, []))
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(20, "item")
    original_text = generate_text(300, "original")
    data_dir = write_corpus(
        tmp_path, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )
    rows = [
        *((*row, "aa", "main") for row in edge_case_rows()),
        (1, original_text, "aa", "main"),
        (2, f"{original_text} more", None, "main"),
        (3, f"{generate_text(99, 3)} {benchmark_text}", "aa", "main"),
        (4, generate_text(80, 4, "qrstuvwxyz"), "bb", None),
        (5, "Ελληνικά", None, "main"),
    ]
    docs = add_conflicting_columns(
        make_docs_df(spark, rows), "score", "lang_pred", "component_id", "taken"
    )
    columns = docs.columns
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    raw, language_filtered, deduplicated, decontaminated, mixed, sharded = (
        id_counts_by_stage
    )
    assert raw - language_filtered == Counter([None, 5, 900, 901, 902, 903])
    assert language_filtered - deduplicated == Counter([2, 906])
    assert deduplicated - decontaminated == Counter([3])
    assert set(mixed) == set(decontaminated) and mixed[4] == 2
    assert sharded == mixed
    assert docs.columns == [*columns, "slot", "shard"]


def test_pipeline_preserves_row_values_on_sample_corpus(spark, sample_dir):
    input_by_id = {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}
    rows = corpus_pipeline.run(spark, sample_dir).drop("slot", "shard").collect()
    id_counts = Counter(row.doc_id for row in rows)
    assert all(row.asDict() == input_by_id[row.doc_id] for row in rows)
    assert set(id_counts.values()) == {1, 2}
    assert len({row.text for row in rows}) == len(id_counts) > 0.7 * len(input_by_id)


def test_query_runs_from_cli(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, pages=[{"page_id": 1, "html": "<article><p>A short note."}]
    )
    main(["page_texts", "--data", data_dir, "--output", f"{data_dir}/texts"])
    assert spark.read.parquet(f"{data_dir}/texts").first().text == "A short note."


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
