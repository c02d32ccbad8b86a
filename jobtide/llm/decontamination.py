"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Documents and items are tokenized into templates, and their token windows are joined by hash. The
windows that a document shares with an item at the same offset form an alignment. It is valid only
if its slots are consistent: where the item repeats a value the document repeats one too, and
distinct names stay distinct. This separates a re-parameterised question from similarly worded text.

Windows match regardless of how many slots they contain. Slots alone cannot distinguish an item from
any other list of numbers or names, so each alignment must also match a minimum number of words:
half a window or, if the item has fewer, all of its words and at least two.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from jobtide.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    flat_map_text_batches,
    pack_columns,
    unpack_columns,
    to_utf8,
)
from jobtide.llm.templates import CHARACTER, NAME, WINDOWS_SCHEMA, WORD, WindowHasher
from jobtide.sources.scratch import Workspace, materialize

_DOC_ITEM_COLUMNS = ("doc_id", *DOCUMENT_KEY, "item_id", "item", "item_tokens")


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent windows of `window_tokens` tokens must cover at least `enough_tokens` of the item's
    tokens, or the fraction `enough_share` of them. In scripts without spaces each character is a
    token, but counts as half towards `enough_tokens` because it is less than a word.

    An item shorter than a window must match in full. An item with fewer than `min_item_tokens`
    tokens must match literally and span at least `min_item_chars` characters, since shorter ones
    would match ordinary text.

    `filter_bits` is the log2 size of the Bloom filter that prunes most windows before the join. It
    does not affect the result.
    """

    window_tokens: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.7
    min_item_tokens: int = 5
    filter_bits: int = 24
    min_item_chars: int = 20

    def __post_init__(self):
        if (
            not 1 <= self.min_item_tokens <= self.window_tokens
            or not 6 <= self.filter_bits <= 28
        ):
            raise ValueError(
                "Need 1 <= min_item_tokens <= window_tokens, 6 <= filter_bits <= 28"
            )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    `start` and `end` are the code point offsets enclosing the matches, `matched_tokens` is how many
    of the `item_tokens` matched, and `reparameterised` is true if any slot value differs. Duplicate
    rows in either input count once. Null and empty texts never match.
    """
    return _match_benchmark_items(docs_df, benchmark_df, rule).drop(*DOCUMENT_KEY)


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add `contaminated`, `n_items` and `matched_tokens` columns to the documents.

    Long texts are searched in full, and null or empty texts are never flagged. Each row is
    evaluated on its own text, even if its id is null or duplicated. Input columns are preserved
    unless they share a name with an added column. Empty input gives empty output.
    """
    match_counts_df = (
        _match_benchmark_items(docs_df, benchmark_df, rule)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count("*").alias("n_items"), F.sum("matched_tokens").alias("matched_tokens")
        )
    )
    return unpack_columns(
        pack_columns(docs_df, *document_key()).join(
            match_counts_df, list(DOCUMENT_KEY), "left"
        ),
        docs_df,
        contaminated=isnotnull("n_items"),
        n_items=coalesce("n_items", lit(0)),
        matched_tokens=coalesce("matched_tokens", lit(0)),
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop documents that contain a benchmark item. An empty benchmark drops nothing."""
    matches_df = _match_benchmark_items(docs_df, benchmark_df, rule)
    return unpack_columns(
        pack_columns(docs_df, *document_key()).join(
            matches_df, list(DOCUMENT_KEY), "anti"
        ),
        docs_df,
    )


class _BloomFilter:
    """A fixed-size Bloom filter that sets two bits per window hash."""

    def __init__(self, windows_df: DataFrame, log2_size: int):
        self._mask = (1 << log2_size) - 1
        hash_halves = F.array("window", shiftrightunsigned("window", 32))
        bit_indices_df = windows_df.select(explode(hash_halves).alias("half")).select(
            col("half").bitwiseAND(self._mask).alias("cell")
        )
        words = (
            bit_indices_df.groupBy(shiftright("cell", 6).alias("place"))
            .agg(expr("bit_or(shiftleft(1L, int(cell & 63))) AS word"))
            .toArrow()
        )
        self._words = np.zeros(1 << (log2_size - 6), np.int64)
        self._words[words["place"].to_numpy()] = words["word"].to_numpy()

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        candidates = np.flatnonzero(self._is_set(hashes))
        return candidates[self._is_set(hashes[candidates] >> 32)]

    def _is_set(self, hash_halves: np.ndarray) -> np.ndarray:
        bit_indices = (hash_halves & self._mask).view(np.int64)
        return (self._words[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1


def _match_benchmark_items(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    hasher = WindowHasher()
    text = to_utf8("text").alias("text")
    items_df = benchmark_df.select("item_id", xxhash64("text").alias("item"), text)
    hash_items = partial(hasher.read, widths=range(1, rule.window_tokens + 1))
    width = size("values")
    has_min_chars = col("end") - col("start") >= rule.min_item_chars
    is_distinctive = (width >= rule.min_item_tokens) | (col("literal") & has_min_chars)
    with Workspace(docs_df.sparkSession) as workspace:
        item_windows_df = workspace.store(
            flat_map_text_batches(
                items_df.distinct(), hash_items, WINDOWS_SCHEMA
            ).where(
                (width == least("n_tokens", lit(rule.window_tokens))) & is_distinctive
            )
        )
        widths = item_windows_df.agg(collect_set(width)).first()[0] or [
            rule.window_tokens
        ]
        hash_docs = partial(
            hasher.read,
            widths=widths,
            wanted=_BloomFilter(item_windows_df, rule.filter_bits),
        )
        texts_df = docs_df.select("doc_id", *document_key(), text)
        coverage_df = _aggregate_coverage(
            _find_alignments(
                flat_map_text_batches(texts_df, hash_docs, WINDOWS_SCHEMA),
                item_windows_df,
                rule,
            )
        )
        has_min_tokens = (
            col("matched_tokens") - col("characters") / 2 >= rule.enough_tokens
        )
        has_min_coverage = (
            col("matched_tokens") >= col("item_tokens") * rule.enough_share
        )
        return materialize(
            coverage_df.where(has_min_tokens | has_min_coverage).drop("characters")
        )


def _find_alignments(
    doc_windows_df: DataFrame, item_windows_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return consistent document-item alignments, with the matched item positions in `covers`."""
    item_windows_df = item_windows_df.selectExpr(
        "window",
        "item_id",
        "item",
        "types",
        "position AS item_position",
        "n_tokens AS item_tokens",
        "n_words AS item_words",
        "values AS item_values",
        "sequence(position, position + size(values) - 1) AS places",
    )
    item_position = col("item_position")
    slots = col("slots")
    tokens = arrays_zip("types", "item_values", "values")
    char_positions = F.filter("places", lambda _, i: col("types")[i] == CHARACTER)
    word_positions = F.filter("places", lambda _, i: _is_word_token(tokens[i]))
    min_words = least(lit(rule.window_tokens / 2), greatest("item_words", lit(2)))
    name_slots = F.filter(slots, lambda slot: slot["types"] == NAME)
    variables = transform(
        slots, lambda slot: struct(slot["types"], slot["item_values"])
    )
    return (
        doc_windows_df.drop("types")
        .join(item_windows_df, "window")
        .groupBy(
            *_DOC_ITEM_COLUMNS,
            "item_words",
            "literal",
            (col("position") - item_position).alias("offset")
        )
        .agg(
            _collect_array_union(col("places")).alias("covers"),
            _collect_array_union(char_positions).alias("characters"),
            size(_collect_array_union(word_positions)).alias("wording"),
            _collect_array_union(
                F.filter(tokens, lambda token: token["types"] > WORD)
            ).alias("slots"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .where(col("literal") | (col("wording") >= min_words))
        .where(_all_distinct(variables) & _all_distinct(name_slots["values"]))
        .withColumn(
            "changed", exists(slots, lambda slot: slot["item_values"] != slot["values"])
        )
    )


def _aggregate_coverage(alignments_df: DataFrame) -> DataFrame:
    return (
        alignments_df.groupBy(*_DOC_ITEM_COLUMNS)
        .agg(
            size(_collect_array_union(col("covers"))).alias("matched_tokens"),
            size(_collect_array_union(col("characters"))).alias("characters"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            bool_or("changed").alias("reparameterised"),
        )
        .drop("item")
    )


def _is_word_token(token: Column) -> Column:
    """Check whether a token counts as a word.

    Unchanged names count too, because the first word of a sentence is tokenized as a name.
    """
    is_unchanged = token["item_values"] == token["values"]
    return (token["types"] <= WORD) | ((token["types"] == NAME) & is_unchanged)


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _all_distinct(array: Column) -> Column:
    return size(array_distinct(array)) == size(array)
