"""Test large-data and skew-handling code paths on small inputs, and check physical query plans."""

import tracemalloc
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, expr, lit, spark_partition_id

from jobtide.operators import cleaning, dashboard, extraction, matching, scaling
from jobtide.operators.reports import REPORTS
from jobtide.queries import cleaning as cleaning_queries
from jobtide.queries import collection
from jobtide.sources.folders import Folder
from jobtide.sources.scratch import Workspace
from jobtide.sources.sites import Site
from jobtide.sources.tables import read_jobs, read_table, repartition_small_scan
from tests.support import (
    assert_rows,
    make_job_cards_html,
    make_listing_page,
    create_pages_df,
    run_sql,
    setting,
    collect_sorted_rows,
    write_tables,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows: a third have a null key, and each non-null key appears twice."""
    return spark.range(9_000).withColumn("key", expr("if(id % 3 = 0, NULL, id div 3)"))


@pytest.mark.parametrize("hot_rows", [0, 1_000, 10_000])
def test_group_aggregates_are_independent_of_hot_key_threshold(skewed, hot_rows):
    aggregates = {"first": F.min("id"), "rows": F.count("*")}
    actual = collect_sorted_rows(
        scaling.with_group_aggregates(skewed, ["key"], aggregates, hot_rows),
        "id",
        *aggregates,
    )
    assert actual == [
        (n, n // 3 * 3 + 1, 2) if n % 3 else (n, 0, 3_000) for n in range(9_000)
    ]


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    with setting(spark, "spark.sql.adaptive.enabled", False):
        df = scaling.with_group_aggregates(
            skewed, ["key"], {"first": F.min("id")}, hot_rows=1_000
        )
        partition_counts = (
            df.groupBy(spark_partition_id())
            .agg(F.count("first").alias("rows"))
            .collect()
        )
    assert max(partition.rows for partition in partition_counts) < 1.2 * 9_000 / 8


def test_rows_are_numbered_across_partitions(spark):
    keys = Random(3).sample(range(-(2**61), 2**61), 2_000)
    df = spark.createDataFrame([(key % 2, key) for key in keys], "run long, seq long")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        numbered_df = scaling.add_row_numbers(df, ["run", "seq"], "n", start=10)
    assert len(numbered_df.inputFiles()) == 8
    sorted_keys = sorted(keys, key=lambda key: (key % 2, key))
    assert collect_sorted_rows(numbered_df, "n", "seq") == list(
        enumerate(sorted_keys, 10)
    )


def test_workspace_deletes_temp_tables_and_restores_session_config(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with Workspace(spark) as workspace:
        original_df = workspace.store(spark.range(10, numPartitions=1))
        replacement_df = workspace.replace(original_df, original_df.where("id < 3"))
        files = [
            Folder(spark, df.inputFiles()[0]) for df in (original_df, replacement_df)
        ]
        assert ([file.exists() for file in files], replacement_df.count()) == (
            [False, True],
            3,
        )
    assert not files[1].exists()
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


def test_nearby_duplicates_are_dropped_within_each_partition(spark):
    df = spark.range(3_000, numPartitions=2).selectExpr(
        "if(id % 2 = 0, NULL, 'copy') AS key"
    )
    assert collect_sorted_rows(scaling.drop_nearby_duplicates(df)) == [
        (None,),
        (None,),
        ("copy",),
        ("copy",),
    ]


def test_input_with_enough_splits_is_not_shuffled(spark):
    df = spark.range(1_000, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df, "id") is df


@pytest.mark.parametrize(
    "operator, table, statement",
    [
        (
            matching.classify_with_rules,
            "keyword_rules",
            cleaning_queries.CLASSIFY_WITH_RULES_SQL,
        ),
        (
            matching.extract_dictionary_skills,
            "skill_terms",
            cleaning_queries.EXTRACT_DICTIONARY_SKILLS_SQL,
        ),
    ],
    ids=["rules", "dictionary"],
)
def test_matching_equals_sql_with_auto_broadcast_disabled(
    spark, data_dir, operator, table, statement
):
    raw_df = read_table(spark, data_dir, "raw_listings")
    lookup_df = read_table(spark, data_dir, table)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert_rows(operator(raw_df, lookup_df), run_sql(data_dir, statement))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_and_prune_columns(spark, sample_dir, capsys, name):
    plan = get_query_plan(REPORTS[name](read_jobs(spark, sample_dir)), capsys)
    for forbidden in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "SortMergeJoin",
        "url:",
    ):
        assert forbidden not in plan
    assert ("summary:" in plan) == (name == "work_model_split")


def test_cleaning_applies_window_group_limit_before_single_shuffle(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        cleaning.clean_listings(read_table(spark, sample_dir, "raw_listings")), capsys
    )
    assert plan.count(") Exchange") == 1
    assert plan.count(") WindowGroupLimit") == 2
    assert "Python" not in plan


def test_facet_filters_are_pushed_down(spark, sample_dir, capsys):
    counts_df = dashboard.city_counts(
        read_jobs(spark, sample_dir), dashboard.Facets(source="Board")
    )
    assert "EqualTo(source,Board)" in get_query_plan(counts_df, capsys)


@pytest.mark.parametrize(
    "query",
    [collection.usable_pages, collection.refetch_manifest, collection.ingest_stats],
)
def test_each_page_is_scanned_once(spark, tmp_path, monkeypatch, query):
    scan_count = spark.sparkContext.accumulator(0)
    read_cards = Site.read_cards

    def counting_read_cards(*args):
        scan_count.add(1)
        return read_cards(*args)

    monkeypatch.setattr(Site, "read_cards", counting_read_cards)
    pages = [
        make_listing_page(make_job_cards_html("A"), 1),
        make_listing_page(make_job_cards_html("A"), 1),
        make_listing_page("", 2),
    ]
    terms = [{"term_idx": 0, "search_term": "data"}]
    query(
        spark, write_tables(tmp_path, listing_pages=pages, search_terms=terms)
    ).collect()
    assert scan_count.value == 2


@pytest.mark.parametrize(
    "count, padding",
    [
        (150_000, "''"),
        (1_000, "repeat('x', 50000)"),
        (1_000, "concat('<img src=', id, repeat('x', 50000), '>')"),
    ],
    ids=["many pages", "long pages", "long tags"],
)
def test_page_scan_uses_bounded_memory_per_task(spark, monkeypatch, count, padding):
    html = concat(expr(padding), lit(make_job_cards_html("A")))
    pages_df = (
        spark.range(count, numPartitions=1)
        .crossJoin(broadcast(create_pages_df(spark, make_listing_page(""))))
        .withColumns({"term_idx": col("id"), "html": html})
    )
    peak_bytes = spark.sparkContext.accumulator(0)
    map_in_arrow = type(pages_df).mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def trace_peak_memory(batches):
            # A worker's first Arrow array imports pandas; exclude that from the measurement.
            pa.array([0])
            tracemalloc.start()
            yield from func(batches)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return map_in_arrow(df, trace_peak_memory, schema)

    monkeypatch.setattr(type(pages_df), "mapInArrow", traced_map_in_arrow)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert collect_sorted_rows(
        extraction.scan_pages(pages_df).groupBy("card_count").count()
    ) == [(1, count)]
    assert 0 < peak_bytes.value < 24 << 20
