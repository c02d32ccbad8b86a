"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the mean log frequency of its longest n-grams seen in training. If a known word or
n-gram never occurs in a language, it gets a smoothing floor below every observed frequency.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from jobtide.llm.arrays import (
    HashIndex,
    TextBatch,
    run_start_mask,
    hash_windows,
    segment_ids,
    concat_ranges,
)
from jobtide.llm.frames import map_text_batches, iter_chunk_slices, decode_utf8, to_utf8
from jobtide.schemas import DOUBLE, TEXT, build_schema
from jobtide.sources.scratch import Workspace

UNDETERMINED = "und"
LONGEST_GRAM = 5
# A higher-cardinality column is not a language label and would leave the model size unbounded.
MAX_LANGUAGES = 1_000

# Sentinel n-gram length for whole-word features.
_WORD_FEATURE = 0
# The smoothing floor is the relative frequency of this pseudocount in the largest language.
_SMOOTHING_COUNT = 0.1
# With less text per task, partial aggregation would barely reduce the number of n-gram rows.
_SAMPLE_BYTES_PER_TASK = 1 << 20


class LanguageModel:
    """Sparse feature-by-language matrix of log frequencies relative to the smoothing floor."""

    def __init__(self, counts: pa.Table):
        counts = counts.sort_by([("feature", "ascending"), ("lang", "ascending")])
        self.languages = sorted(counts["lang"].unique().to_pylist())
        self._langs = pc.index_in(
            counts["lang"], pa.array(self.languages, pa.string())
        ).to_numpy()

        features, lengths, n = (
            counts[name].to_numpy() for name in ("feature", "length", "n")
        )
        totals = np.zeros((LONGEST_GRAM + 1, len(self.languages)))
        np.add.at(totals, (lengths, self._langs), n)
        floors = _SMOOTHING_COUNT / totals.max(axis=1, initial=1)
        self._gains = np.log(n / totals[lengths, self._langs] / floors[lengths]).astype(
            np.float32
        )

        feature_offsets = np.flatnonzero(run_start_mask(features))
        self._index = HashIndex(features[feature_offsets].view(np.uint64))
        self._bounds = np.append(feature_offsets, [len(features)] * 2).astype(np.int32)

    def __call__(self, texts: list[str]) -> dict[str, np.ndarray]:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = _Words(texts)
        word_scores = self._word_gains(words)
        n_words = words.spans.per_text
        text_scores = np.column_stack(
            [
                np.bincount(words.spans.owners, scores[words.kinds], len(texts))
                for scores in word_scores.T
            ]
        )
        # Words are not independent, so scale logits to grow with the square root of the word count.
        logits = text_scores / np.sqrt(np.maximum(n_words, 1))[:, None]
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = np.array(self.languages, object)[text_scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(n_words > 0, predictions, UNDETERMINED),
            "score": np.where(n_words > 0, confidence, 0.0),
        }

    def _word_gains(self, words: "_Words") -> np.ndarray:
        """Score each distinct word per language, backing off to shorter n-grams until one is known."""
        scores = np.zeros((len(words.hashes), len(self.languages)))
        unscored_ids = np.arange(len(words.hashes))
        for length in (_WORD_FEATURE, *range(LONGEST_GRAM, 0, -1)):
            word_indices, features = words.features(unscored_ids, length)
            feature_ids = self._index.find(features)
            n_known = np.bincount(
                word_indices[feature_ids != self._index.absent],
                minlength=len(unscored_ids),
            )
            n_langs = self._bounds[feature_ids + 1] - self._bounds[feature_ids]
            entries = concat_ranges(self._bounds[feature_ids], n_langs)
            flat_indices = (
                np.repeat(word_indices, n_langs) * scores.shape[1]
                + self._langs[entries]
            )
            sums = np.bincount(
                flat_indices, self._gains[entries], len(unscored_ids) * scores.shape[1]
            )
            scores[unscored_ids] = (
                sums.reshape(-1, scores.shape[1]) / np.maximum(n_known, 1)[:, None]
            )
            unscored_ids = unscored_ids[n_known == 0]
        return scores


def fit_language_model(docs: DataFrame, sample_bytes: int = 8 << 20) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Training uses a sample of distinct, untruncated texts. The `sample_bytes` budget is split evenly
    across languages, and each may exceed its quota by one text. This also bounds the size of the
    model, which is sent to every task. Sampling is hash-based, so reruns are deterministic.
    """
    examples = docs.where(isnotnull("lang") & col("text").rlike(r"\p{L}")).select(
        "lang", to_utf8("text").alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        counts = (
            _sample_per_language(workspace, examples, sample_bytes)
            .coalesce(-(-sample_bytes // _SAMPLE_BYTES_PER_TASK))
            .mapInArrow(
                _count_features, "lang string, length int, feature long, n long"
            )
            .groupBy("lang", "length", "feature")
            .agg(F.sum("n").alias("n"))
        )
        return LanguageModel(counts.toArrow())


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and a confidence `score` (0 to 1), using only the text.

    Texts without letters get `und` and a score of 0, as do all texts if the model is empty. Ties are
    broken by language name, so text in an unknown script gets the first language and a score of
    1 / number of languages.

    Long texts are not truncated. All rows (including duplicates) and columns are preserved, except
    that existing `lang_pred` and `score` columns are overwritten. Empty input returns an empty
    DataFrame.
    """
    return map_text_batches(
        docs, text_column, model, build_schema(lang_pred=TEXT, score=DOUBLE)
    )


def _sample_per_language(
    workspace: Workspace, examples: DataFrame, sample_bytes: int
) -> DataFrame:
    """Sample each language's distinct texts in hash order until its byte quota is reached."""
    examples = examples.withColumn("draw", xxhash64("text"))
    sizes = workspace.store(
        examples.select("lang", "draw", F.length("text").alias("size")).distinct()
    )
    n_languages = sizes.select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has {n_languages} values, and may have {MAX_LANGUAGES}")
    quota_bytes = sample_bytes / max(n_languages, 1)

    def limit_to_quota(df: DataFrame, order_by: str) -> DataFrame:
        preceding_bytes = F.sum("size").over(
            Window.partitionBy("lang").orderBy(order_by)
        ) - col("size")
        return df.withColumn("before", preceding_bytes).where(
            col("before") < quota_bytes
        )

    # Each hash band is as wide as all lower bands combined, so only about twice the sample is sorted.
    sizes = sizes.withColumn(
        "band", F.length(F.bin(col("draw").bitwiseXOR(-(1 << 63))))
    )
    bands = limit_to_quota(
        sizes.groupBy("lang", "band").agg(F.sum("size").alias("size")), "band"
    )
    sampled_keys = limit_to_quota(
        sizes.join(broadcast(bands), ["lang", "band"], "semi"), "draw"
    )
    return (
        examples.join(broadcast(sampled_keys), ["lang", "draw"], "semi")
        .drop("draw")
        .distinct()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word and n-gram counts for each language."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunk_slices(texts):
                words = _Words(decode_utf8(texts[chunk]))
                word_counts = np.bincount(words.kinds)
                for length in range(LONGEST_GRAM + 1):
                    word_indices, features = words.features(
                        np.arange(len(words.hashes)), length
                    )
                    unique_features, inverse = np.unique(features, return_inverse=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_features)),
                            "length": np.full(len(unique_features), length, np.int32),
                            "feature": unique_features.view(np.int64),
                            "n": np.bincount(inverse, word_counts[word_indices]).astype(
                                np.int64
                            ),
                        }
                    )


class _Words:
    """Texts tokenized into lowercase letter sequences. `kinds` maps each token to its word ID."""

    def __init__(self, texts: list[str]):
        text_batch = TextBatch(texts)
        is_word_char = text_batch.each(str.isalpha)
        # A combining mark is part of a word if its base character is.
        mark_indices = np.flatnonzero(
            text_batch.each(lambda char: unicodedata.category(char)[0] == "M")
        )
        mark_run_starts = np.where(
            run_start_mask(mark_indices - np.arange(len(mark_indices))), mark_indices, 0
        )
        is_word_char[mark_indices] = is_word_char[
            np.maximum.accumulate(mark_run_starts) - 1
        ]

        letters = np.where(is_word_char, text_batch.lowered(), np.uint32(0))
        self.spans = text_batch.spans(is_word_char)
        self.hashes, self.kinds = np.unique(
            self.spans.hashes(letters), return_inverse=True
        )
        self._examples = np.empty(len(self.hashes), np.int64)
        self._examples[self.kinds] = np.arange(len(self.kinds))
        self._padded = np.append(np.uint32(0), letters)

    def features(
        self, word_ids: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's index into `word_ids` and its hash. Words are padded at both ends."""
        if length == _WORD_FEATURE:
            return np.arange(len(word_ids)), self.hashes[word_ids]
        token_indices = self._examples[word_ids]
        starts = self.spans.starts[token_indices]
        ends = self.spans.ends[token_indices]
        # Exclude padding from unigrams: it occurs in every word and carries no signal.
        starts, ends = (starts + 1, ends + 1) if length == 1 else (starts, ends + 2)
        counts = np.maximum(ends - starts - length + 1, 0)
        return segment_ids(counts), hash_windows(
            self._padded, concat_ranges(starts, counts), length
        )
