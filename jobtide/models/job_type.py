"""Predict a listing's job type from its summary, for titles that are vague or misleading."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    desc,
    isnotnull,
    lit,
)

from jobtide.functions.text import words
from jobtide.models.holdout import Predictions, seen_before
from jobtide.sources.scratch import Workspace, materialize

log = logging.getLogger(__name__)

# The model is sent to every task and has one weight per label and feature. With many labels, the
# feature count is reduced to cap the model size, accepting more hash collisions to keep every label.
NUM_FEATURES = 1 << 16
MAX_MODEL_WEIGHTS = 1 << 23
# Most hash buckets are empty, so the default smoothing of 1 would outweigh the observed counts.
SMOOTHING = 0.01


def predict_job_type(jobs: DataFrame, cutoff: date) -> Predictions:
    """Train on labelled summaries scraped before `cutoff` and predict the job type of the rest.

    The model is naive Bayes over the words of the summary, which fits in one pass. Training
    examples are deduplicated. The score is accuracy, and the baseline always predicts the most
    frequent training label.
    """
    jobs_with_summary = jobs.where(col("summary") != "")
    is_training = isnotnull("job_type") & seen_before(cutoff)
    holdout = jobs_with_summary.where(~is_training)
    with Workspace(jobs.sparkSession) as workspace:
        examples = workspace.store(
            jobs_with_summary.where(is_training).groupBy("job_type", "summary").count()
        )
        label_counts = examples.groupBy("job_type").agg(F.sum("count").alias("count"))
        labels = [
            row.job_type
            for row in label_counts.orderBy(desc("count"), "job_type").collect()
        ]
        if not labels:
            null_columns = (
                "string(NULL) AS predicted_job_type",
                "double(NULL) AS confidence",
            )
            return Predictions(holdout.selectExpr("id", "job_type", *null_columns))
        model = _fit(examples, labels)

    predictions = materialize(
        model.transform(_with_words(holdout)).select(
            "id",
            "job_type",
            lit(labels)[col("prediction").cast("int")].alias("predicted_job_type"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )
    )

    num_evaluated, accuracy, baseline = predictions.agg(
        count("job_type"),
        avg((col("job_type") == col("predicted_job_type")).cast("int")),
        avg((col("job_type") == labels[0]).cast("int")),
    ).first()
    log.info(
        "Accuracy on %d held-out rows: %s, baseline %s",
        num_evaluated,
        accuracy,
        baseline,
    )
    return Predictions(predictions, num_evaluated, accuracy, baseline)


def _fit(examples: DataFrame, labels: list[str]) -> PipelineModel:
    num_features = min(NUM_FEATURES, -(-MAX_MODEL_WEIGHTS // len(labels)))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    training = examples.withColumn(
        "label", array_position(lit(labels), col("job_type")) - 1
    )
    return Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING)]).fit(
        _with_words(training)
    )


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", words("summary"))
