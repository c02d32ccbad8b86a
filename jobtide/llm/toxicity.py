"""Toxicity scoring with boosted trees over dense features, calibrated by isotonic regression.

The lexicon, the trees and the calibration are all fitted on the same labelled sample. To avoid
target leakage from one stage to the next, the sample is split into folds: the trees are trained on
out-of-fold lexicon features, and the calibration is fitted on out-of-fold margins.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from jobtide.llm.abuse_features import (
    MONOTONE_CONSTRAINTS,
    SUSPECT,
    TERM_LENGTHS,
    Lexicon,
    NormalizedWords,
)
from jobtide.llm.arrays import hash_windows, start_offsets
from jobtide.llm.boosting import (
    BoostingParams,
    Calibration,
    TreeEnsemble,
    fit_forest,
    fit_isotonic,
)
from jobtide.llm.frames import map_text_batches, to_list_array
from jobtide.llm.sampling import sample_labelled_docs
from jobtide.schemas import DOUBLE, INT, LONG, build_schema
from jobtide.sources.scratch import Workspace

FOLDS = 4

# Significance level for flagging a term that appears only in toxic documents.
_CHANCE = 0.015
# Clean documents are upweighted to reach at least this clean-to-toxic ratio.
_CLEAN_PER_TOXIC = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Predicts the probability that each text is labelled toxic."""

    lexicon: Lexicon
    forest: TreeEnsemble
    calibration: Calibration

    def __call__(self, texts: list[str]) -> np.ndarray:
        return self.calibration(self.forest.margins(self.lexicon.features(texts)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 1_000_000,
    boosting: BoostingParams = BoostingParams(trees=40),
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `toxic`) using at most `max_rows` labelled documents.

    Only the features and the lexicon are collected to the driver. The lexicon is sent to every
    task, so exceeding `max_terms` raises ValueError. With no toxic examples, all documents score 0.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_rows)
    with Workspace(docs.sparkSession) as workspace:
        with_terms = map_text_batches(
            sample,
            "text",
            _extract_terms,
            build_schema(family=LONG, terms=ArrayType(LONG)),
        )
        sample = workspace.store(
            with_terms.withColumn("fold", pmod(xxhash64("family"), lit(FOLDS)))
        )
        *fold_lexicons, lexicon = _fit_lexicons(sample, max_terms)
        fold_features = (
            map_text_batches(
                sample.where(col("fold") == fold),
                "text",
                partial(_extract_features, lexicon=fold_lexicon),
                build_schema(**dict.fromkeys(MONOTONE_CONSTRAINTS, DOUBLE)),
            ).select("doc_id", "label", "fold", *MONOTONE_CONSTRAINTS)
            for fold, fold_lexicon in enumerate(fold_lexicons)
        )
        training_table = (
            reduce(DataFrame.union, fold_features).toArrow().sort_by("doc_id")
        )

    features = np.column_stack([training_table[name] for name in MONOTONE_CONSTRAINTS])
    targets = training_table["label"].to_numpy()
    folds = training_table["fold"].to_numpy()
    fit = partial(
        fit_forest, directions=list(MONOTONE_CONSTRAINTS.values()), boosting=boosting
    )
    margins = np.zeros(len(features))
    for fold in range(FOLDS):
        is_holdout = folds == fold
        margins[is_holdout] = fit(features[~is_holdout], targets[~is_holdout]).margins(
            features[is_holdout]
        )
    return ToxicityModel(
        lexicon, fit(features, targets), fit_isotonic(margins, targets)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, and `predicted`: 1 if `score >= threshold`, else 0.

    The score depends only on the text. Null or empty texts are scored with all-zero features, and
    long texts are not truncated. All rows are preserved, including duplicates, as are all columns
    except an existing `score` or `predicted`. Empty input produces empty output.
    """

    def score_batch(texts: list[str]) -> dict[str, np.ndarray]:
        scores = model(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return map_text_batches(
        docs, text_column, score_batch, build_schema(score=DOUBLE, predicted=INT)
    )


def _extract_terms(texts: list[str]) -> dict:
    """Extract each text's distinct terms and a `family` key that near-duplicates usually share.

    The key is the MinHash of the text's word trigrams.
    """
    normalized = NormalizedWords(texts)
    words = normalized.words
    terms = np.column_stack([normalized.terms(length) for length in TERM_LENGTHS])
    distinct_terms = [
        np.unique(doc_terms)
        for doc_terms in np.split(terms, start_offsets(words.per_text)[1:])
    ]
    # Texts with fewer than three words have no trigrams, so fall back to the sum of term hashes.
    family_keys = np.array([doc_terms.sum() for doc_terms in distinct_terms], np.uint64)
    trigram_starts = words.windows(3)
    family_keys[words.owners[trigram_starts]] = ~np.uint64(0)
    np.minimum.at(
        family_keys,
        words.owners[trigram_starts],
        hash_windows(terms[:, 0], trigram_starts, 3),
    )
    lengths = np.array([len(doc_terms) for doc_terms in distinct_terms])
    return {
        "family": family_keys.view(np.int64),
        "terms": to_list_array(np.concatenate(distinct_terms).view(np.int64), lengths),
    }


def _extract_features(texts: list[str], lexicon: Lexicon) -> dict[str, np.ndarray]:
    return dict(zip(MONOTONE_CONSTRAINTS, lexicon.features(texts).T))


def _fit_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on the full sample.

    The sample is deduplicated to one text per `family` and label. Otherwise, every word of a
    heavily duplicated toxic text would be learned as toxic.
    """
    toxic_rate = sample.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    clean_weight = max(_CLEAN_PER_TOXIC * toxic_rate / (1 - toxic_rate), 1)
    smoothing = max(log(_CHANCE) / log(toxic_rate), 2)

    def compute_toxic_ratio(holdout_fold: int) -> Column:
        n_clean, n_toxic = (
            count_if(expr(f"fold != {holdout_fold} AND label = {label}"))
            for label in (0, 1)
        )
        return n_toxic / (n_toxic + clean_weight * n_clean + smoothing)

    deduplicated = sample.groupBy("family", "fold", "label").agg(
        min_by("terms", "doc_id").alias("own")
    )
    term_stats = (
        deduplicated.select("fold", "label", explode("own").alias("term"))
        .groupBy("term")
        .agg(array(*map(compute_toxic_ratio, range(FOLDS + 1))).alias("shares"))
        .where(array_max("shares") >= SUSPECT)
        .limit(max_terms + 1)
        .toArrow()
    )
    if term_stats.num_rows > max_terms:
        raise ValueError(f"More than {max_terms} terms look toxic; try fewer max_rows")
    terms = term_stats["term"].to_numpy().view(np.uint64)
    toxic_ratios = (
        term_stats["shares"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FOLDS + 1)
    )
    return [Lexicon(terms, ratios) for ratios in toxic_ratios.T]
