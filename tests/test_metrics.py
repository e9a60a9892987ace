"""Scoring functions on made-up prediction tables with known answers."""

import math

from pyspark.sql import functions as F

from tessera.models import metrics as MT


def test_confusion_counts_on_known_counts(spark):
    # 34,965 test rows with 5,489 false positives and 5,551 false negatives
    # give an error of 0.315744 and shares 0.156986 and 0.158759.
    n, fp, fn = 34965, 5489, 5551
    i = F.col("id")
    label = F.when(i < fp, 0.0).when(i < fp + fn, 1.0).otherwise((i % 2).cast("double"))
    prediction = F.when(i < fp, 1.0).when(i < fp + fn, 0.0).otherwise((i % 2).cast("double"))
    preds = spark.range(n).select(label.alias("label"), prediction.alias("prediction"))
    r = MT.confusion_counts(preds).collect()[0]
    assert (r.test_rows, r.false_positives, r.false_negatives, r.wrong) == (n, fp, fn, fp + fn)
    assert round(r.test_error, 6) == 0.315744
    assert (round(r.fp_share, 6), round(r.fn_share, 6)) == (0.156986, 0.158759)


def test_rating_errors_and_gross_misses(spark):
    pairs = spark.createDataFrame([(1.0, 4.0), (1.0, 3.9), (5.0, 4.5), (2.0, 4.0)],
                                  "rating double, prediction double")
    r = MT.rating_abs_error(pairs).collect()[0]
    assert r.pairs == 4 and math.isclose(r.abs_error_sum, 3.0 + 2.9 + 0.5 + 2.0)
    assert math.isclose(r.mae, r.abs_error_sum / 4)
    misses = MT.rating_false_positives(pairs).collect()
    assert [(m.rating, m.prediction) for m in misses] == [(1.0, 4.0)]


def test_accuracy_of_empty_input_is_null(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    r = MT.accuracy(empty).collect()[0]
    assert r.test_rows == 0 and r.accuracy is None


def test_align_on_composite_keys(spark):
    actual = spark.createDataFrame([(1, 10, 4.0), (1, 11, 2.0), (2, 10, 5.0)],
                                   "user_id bigint, product bigint, rating double")
    predicted = spark.createDataFrame([(1, 10, 3.5), (2, 10, 4.0), (3, 10, 1.0)],
                                      "user_id bigint, product bigint, prediction double")
    pairs = MT.align_on_keys(actual, predicted)
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 10, 4.0, 3.5), (2, 10, 5.0, 4.0)]
    assert MT.rating_abs_error(pairs).collect()[0].mae == 0.75
