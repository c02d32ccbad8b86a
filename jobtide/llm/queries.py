"""Predefined queries that run each corpus operator on a data directory with standard parameters.

Equivalent DuckDB SQL accompanies a query where it can express the result or its rule-based part.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from jobtide.llm.decontamination import flag_contaminated
from jobtide.llm.frames import to_utf8
from jobtide.llm.jaccard import jaccard_join
from jobtide.llm.language import fit_language_model, identify_language
from jobtide.llm.main_text import extract_main_text, fit_block_weights
from jobtide.llm.mixing import assign_cyclic_weights, mix_sources
from jobtide.llm.quality import fit_quality_model, score_quality
from jobtide.llm.repeats import remove_duplicate_substrings
from jobtide.llm.sampling import in_fold
from jobtide.llm.sharding import shard_names, write_shards
from jobtide.llm.tables import read_corpus_table
from jobtide.llm.tokens import count_tokens
from jobtide.llm.toxicity import fit_toxicity_model, score_toxicity
from jobtide.sources.scratch import create_scratch_path

SHARDS = shard_names(256)
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.json"

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 200+ bytes; return each document's removal counts and output hash."""
    n_bytes = length(to_utf8("text")).cast("long")
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or re-parameterised."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards in a scratch directory and return each one's shard and slot."""
    docs = read_corpus_table(spark, data_dir)
    sharded = write_shards(docs, f"{create_scratch_path(spark)}/shards", SHARDS)
    n_bytes = length(to_utf8("text")).cast("long")
    return sharded.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the `held_out` quarter from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return count_tokens(_read_texts(spark, data_dir), vocab_path).select(
        "doc_id",
        length(to_utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a mix of 150% of the corpus, capped at two epochs."""
    docs = read_corpus_table(spark, data_dir)
    mix = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


BASE_QUALITY_SQL = rf"""
WITH worded AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words
    FROM documents
), placed AS (
    SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
), windows AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS three
    FROM placed
    WINDOW onwards AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows QUALIFY count(three) OVER (PARTITION BY row_no, three) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word) AS n
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS word FROM repeated)
    GROUP BY row_no
), counted AS (
    SELECT *, coalesce(n, 0) AS n_repeat_words,
        [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM worded LEFT JOIN covered USING (row_no)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed
FROM counted
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and quality model."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, excluding the `held_out` third from training."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(3, 1))
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_toxicity_model(docs.where("NOT held_out"), labels)
    return score_toxicity(docs, model).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a classifier trained on pages with tagged main content."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, weights=fit_block_weights(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_join(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    ).drop("text")


QUERIES = (
    page_texts,
    document_languages,
    document_quality,
    document_toxicity,
    repeated_passages,
    similar_documents,
    benchmark_leaks,
    token_counts,
    source_mix,
    document_shards,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")
