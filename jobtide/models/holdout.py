"""Time-based train/holdout split and model evaluation results."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit


@dataclass(frozen=True)
class Predictions:
    """Predictions for rows outside the training set, with evaluation metrics.

    `score` and `baseline` evaluate the model and a constant predictor on the `checked` rows that
    have ground truth. Both are None if there are no such rows or the training set was empty.
    """

    rows: DataFrame
    checked: int = 0
    score: float | None = None
    baseline: float | None = None


def seen_before(cutoff: date) -> Column:
    """Return whether a row was scraped before `cutoff`; false if `scraped_at` is null."""
    return isnotnull("scraped_at") & (
        col("scraped_at") < lit(cutoff).cast("timestamp_ntz")
    )
