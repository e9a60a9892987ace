"""Scores for any table of actual and predicted values.

Each metric is one aggregate (or one filter), so a table of any size is
scored in a single pass and only the summary row comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A rating this low that the model scores this high is a gross miss.
LOW_RATING = 1.0
HIGH_PREDICTION = 4.0


def align_on_keys(actual: DataFrame, predicted: DataFrame,
                  keys: tuple[str, ...] = ("user_id", "product")) -> DataFrame:
    """Put each actual value beside the prediction for the same key.

    For predictions made outside the model's own ``transform`` (which keeps
    the actual column already). Keys missing on either side drop out.
    """
    return actual.join(predicted, list(keys))


def rating_abs_error(pairs: DataFrame, actual: str = "rating",
                     predicted: str = "prediction") -> DataFrame:
    """Sum, count and mean of |actual - predicted|."""
    err = F.abs(F.col(actual) - F.col(predicted))
    return pairs.agg(F.sum(err).alias("abs_error_sum"), F.count(err).alias("pairs"),
                     F.avg(err).alias("mae"))


def is_false_positive(actual: str = "rating", predicted: str = "prediction") -> Column:
    """True for a rating of at most 1 that is predicted at least 4."""
    return (F.col(actual) <= F.lit(LOW_RATING)) & (F.col(predicted) >= F.lit(HIGH_PREDICTION))


def rating_false_positives(pairs: DataFrame, actual: str = "rating",
                           predicted: str = "prediction") -> DataFrame:
    """The pairs rated at most 1 but predicted at least 4."""
    return pairs.where(is_false_positive(actual, predicted))


def confusion_counts(predictions: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows, wrong rows, false positives and false negatives of a two-class
    prediction, with error, false-positive and false-negative shares of all
    rows."""
    y, p = F.col(label), F.col(prediction)
    n = F.count(F.lit(1))
    wrong = F.count_if(y != p)
    fp = F.count_if((y == 0.0) & (p == 1.0))
    fn = F.count_if((y == 1.0) & (p == 0.0))

    def share(x):
        return F.when(n > 0, x / n)

    return predictions.agg(n.alias("test_rows"), wrong.alias("wrong"), fp.alias("false_positives"),
                           fn.alias("false_negatives"), share(wrong).alias("test_error"),
                           share(fp).alias("fp_share"), share(fn).alias("fn_share"))


def accuracy(predictions: DataFrame, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """Rows, share predicted right, and one minus that share."""
    right = F.avg((F.col(prediction) == F.col(label)).cast("double"))
    return predictions.agg(F.count(F.lit(1)).alias("test_rows"), right.alias("accuracy")) \
        .withColumn("test_error", F.lit(1.0) - F.col("accuracy"))
