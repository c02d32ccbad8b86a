"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes a SparkSession, the previous stage's output and the directory of the other corpus
tables. Stages preserve the input columns regardless of their names, except that the last adds or
overwrites `slot` and `shard`. Text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtide.llm.decontamination import decontaminate
from jobtide.llm.frames import pack_columns, unpack_columns
from jobtide.llm.jaccard import drop_near_duplicates
from jobtide.llm.language import fit_language_model, identify_language
from jobtide.llm.mixing import assign_cyclic_weights, mix_sources, get_mixed_documents
from jobtide.llm.queries import SHARDS, SOURCE_WEIGHTS
from jobtide.llm.sharding import assign_shards
from jobtide.llm.tables import read_corpus_table
from jobtide.sources.scratch import Workspace, materialize

# The predicted language must be more probable than all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the `lang` column.

    Text that is null or has no letters is dropped. With no labelled rows to train on, all rows are
    dropped.
    """
    scored_df = identify_language(
        pack_columns(docs), fit_language_model(docs), "row.text"
    )
    return unpack_columns(scored_df.where(col("score") > MIN_LANGUAGE_SCORE), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Documents match when they share at least 80% of their five-word shingles. Duplicate rows are
    kept once, and text with no words never matches.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null text is kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to a budget of 150% of the input word count, using each document 0, 1 or 2 times.

    Source weights cycle through 5, 2 and 1, with the null source last. Documents with no words are
    never sampled.
    """
    return get_mixed_documents(
        docs, mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `slot` and `shard`, then rebalance and sort partitions by shard. No rows are dropped."""
    return (
        assign_shards(docs, SHARDS)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        docs = workspace.store(
            first_stage(spark, read_corpus_table(spark, sf_dir), sf_dir)
        )
        for stage in middle_stages:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
