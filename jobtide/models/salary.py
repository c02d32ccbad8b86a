"""Estimate yearly pay for listings that do not state a salary."""

import logging
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
)

from jobtide.functions.labels import extract_city
from jobtide.functions.pay import MAX_YEARLY_PAY, MIN_YEARLY_PAY, yearly_pay
from jobtide.functions.text import words
from jobtide.models.holdout import Predictions, seen_before
from jobtide.operators.scaling import with_costly_column
from jobtide.sources.scratch import Workspace, materialize

log = logging.getLogger(__name__)

# Features are hashed into this many buckets, so the model size does not grow with the history.
NUM_FEATURES = 1 << 16
# L2 regularisation strength, expressed as a roughly equivalent number of training offers.
RIDGE_OFFERS = 2
DESCENT_STEPS = 50

_OFFERS_PER_TASK = 200_000
_FEATURE_COLUMNS = (
    "title",
    "company",
    "location",
    "job_type",
    "seniority",
    "skills_mentioned",
)


def estimate_salary(jobs: DataFrame, cutoff: date) -> Predictions:
    """Train on rows with stated pay scraped before `cutoff` and estimate pay for all other rows.

    The model is a ridge regression on log pay, so each feature has a multiplicative effect on the
    estimate. Training offers are deduplicated. The score is the mean absolute error, and the
    baseline always predicts the mean training pay.
    """
    jobs_with_pay = with_costly_column(jobs, "stated_pay", yearly_pay())
    is_training = seen_before(cutoff) & isnotnull("stated_pay")
    holdout = jobs_with_pay.where(~is_training)
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    with Workspace(jobs.sparkSession) as workspace:
        offers = workspace.store(
            jobs_with_pay.where(is_training)
            .groupBy(*_FEATURE_COLUMNS, "stated_pay")
            .count()
            .select(
                _feature_tokens(),
                F.log("stated_pay").alias("label"),
                "stated_pay",
                "count",
            )
        )
        stat_exprs = (
            "count(*)",
            "sum(stated_pay * count) / sum(count)",
            "stddev_pop(label)",
        )
        num_offers, mean_pay, label_stddev = offers.selectExpr(*stat_exprs).first()
        if not num_offers:
            null_predictions = holdout.selectExpr(
                "id", "stated_pay", "double(NULL) AS estimated_pay"
            )
            return Predictions(null_predictions)
        # MLlib applies the penalty to the mean loss and divides it by the label standard deviation.
        penalty = RIDGE_OFFERS * label_stddev / num_offers
        ridge = LinearRegression(
            solver="l-bfgs", regParam=penalty, standardization=False
        )
        # Gradients are summed in row order, so partition and sort by value for a reproducible fit.
        partitioned = offers.repartition(-(-num_offers // _OFFERS_PER_TASK), "traits")
        training = hashing_tf.transform(
            partitioned.sortWithinPartitions("traits", "label")
        )
        model = ridge.setMaxIter(DESCENT_STEPS).fit(training)

    holdout_features = hashing_tf.transform(
        holdout.select("id", "stated_pay", _feature_tokens())
    )
    min_pay = lit(MIN_YEARLY_PAY)
    max_pay = lit(MAX_YEARLY_PAY)
    estimate = least(greatest(exp("prediction"), min_pay), max_pay)
    predictions = materialize(
        model.transform(holdout_features).select(
            "id", "stated_pay", estimate.alias("estimated_pay")
        )
    )

    num_evaluated, mae, baseline = predictions.agg(
        count("stated_pay"),
        avg(F.abs(col("stated_pay") - col("estimated_pay"))),
        avg(F.abs(col("stated_pay") - mean_pay)),
    ).first()
    log.info(
        "Mean absolute error on %d held-out rows: %s, baseline %s",
        num_evaluated,
        mae,
        baseline,
    )
    return Predictions(predictions, num_evaluated, mae, baseline)


def _feature_tokens() -> Column:
    """Build feature tokens from a listing's job type, seniority, city, company, title and skills."""

    def make_token(prefix: str, *values: Column | str) -> Column:
        return concat_ws("=", lit(prefix), *values)

    categorical_tokens = array(
        make_token("type", "job_type"),
        make_token("level", "seniority"),
        make_token("role", "job_type", "seniority"),
        make_token("city", extract_city("location")),
        make_token("company", "company"),
    )
    return concat(
        categorical_tokens, words(concat_ws(" ", "title", "skills_mentioned"))
    ).alias("traits")
