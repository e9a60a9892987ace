"""Flight reports, features and the delay classifiers."""

import math

import pytest

from tessera.models import delay_tree as T
from tessera.plans import flights as FL
from tests.oracle import assert_matches, run_sql

CASES = [
    (FL.flight_delay_labels, FL.FLIGHT_DELAY_LABELS_SQL, False),
    (FL.carrier_delay_report, FL.CARRIER_DELAY_REPORT_SQL, False),
    (FL.route_delay_report, FL.ROUTE_DELAY_REPORT_SQL, True),
    (FL.origin_delay_share, FL.ORIGIN_DELAY_SHARE_SQL, True),
    (FL.origin_hour_delay_stream, FL.ORIGIN_HOUR_DELAY_STREAM_SQL, False),
    (FL.flight_category_codes, FL.FLIGHT_CATEGORY_CODES_SQL, False),
    (FL.flight_categorical_arity, FL.FLIGHT_CATEGORICAL_ARITY_SQL, False),
    (FL.flight_delay_features, FL.FLIGHT_DELAY_FEATURES_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql, ordered):
    base = request.getfixturevalue(which)
    assert_matches(query(spark, base), sql, base, ordered)


def test_quantiles_within_rank_error(spark, odd):
    got = {r.carrier: (r.p50, r.p90) for r in FL.delay_quantiles_by_carrier_approx(spark, odd)
           .collect()}
    data = run_sql("SELECT carrier, list_sort(list(depdelaymins)) AS v FROM flights "
                   "WHERE depdelaymins IS NOT NULL GROUP BY carrier", odd)
    assert set(got) == set(data["carrier"])
    for carrier, values in zip(data["carrier"], data["v"]):
        values = list(values)
        n = len(values)
        for q, x in zip((0.5, 0.9), got[carrier]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == x]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_balanced_sample_keeps_delayed_and_about_15_percent(spark, sf01):
    feats = FL.flight_delay_features(spark, sf01)
    sample = FL.balanced_flight_sample(spark, sf01)
    n1 = feats.where("label = 1.0").count()
    n0 = feats.where("label = 0.0").count()
    assert sample.where("label = 1.0").count() == n1
    kept0 = sample.where("label = 0.0").count()
    assert abs(kept0 - 0.15 * n0) <= 4 * math.sqrt(0.1275 * n0) + 1
    # The kept rows are a sub-bag of the input and the draw repeats on a rerun.
    assert sample.exceptAll(feats).count() == 0
    assert FL.balanced_flight_sample(spark, sf01).exceptAll(sample).count() == 0


def test_delay_of_exactly_40_is_on_time(spark):
    from tessera.functions.columns import delay_label
    df = spark.createDataFrame([(40.0,), (40.5,), (None,), (0.0,)], "d double")
    assert [r.l for r in df.select(delay_label("d").alias("l")).collect()] == [0.0, 1.0, None, 0.0]


def test_delay_tree_beats_majority_class(spark, sf01):
    r = T.flight_delay_tree(spark, sf01).collect()[0]
    assert r.wrong == r.false_positives + r.false_negatives
    assert math.isclose(r.test_error, r.wrong / r.test_rows)
    data = T.labelled_vectors(spark, sf01)
    _, test = T.train_test(data)
    ones = test.where("label = 1.0").count()
    majority_error = min(ones, r.test_rows - ones) / r.test_rows
    assert r.test_error < majority_error


def test_deptime_tree_accuracy_law(spark, sf01):
    r = T.flight_delay_deptime_tree(spark, sf01).collect()[0]
    assert math.isclose(r.test_error, 1 - r.accuracy)
    assert r.test_rows > 0
    rows = FL.with_draws(FL.flights(spark, sf01), T.SPLIT_SEED, "_split").where(
        "deptime IS NOT NULL AND arrdelay IS NOT NULL AND _split < 0.3")
    late = rows.where("arrdelay > 40").count()
    assert rows.count() == r.test_rows
    assert r.accuracy >= max(late, r.test_rows - late) / r.test_rows - 0.01


def test_tree_summary_reports_the_tree(spark, sf001):
    r = T.tree_summary(spark, sf001).collect()[0]
    assert 0 <= r.depth <= T.MAX_DEPTH and r.num_nodes >= 1 and r.num_features == 8
    assert "If" in r.rules or r.num_nodes == 1


def test_listed_predictions_match_the_error_counts(spark, sf001):
    from tessera.models.metrics import confusion_counts
    listed = T.delay_tree_predictions(spark, sf001)
    assert confusion_counts(listed).collect()[0] == T.flight_delay_tree(spark, sf001).collect()[0]


def test_two_known_flight_rows(spark, tmp_path):
    # Made-up flights between made-up airports, one 55 minutes late and one on time.
    from tessera.schemas import schema_of
    rows = [(9, 2, "QZ", "T100", 51, 70001, "XAA", 70002, "XBB", 1410.0, 1505.0, 55.0, 1540.0,
             1630.0, 50.0, 90.0, 410),
            (17, 6, "RY", "T200", 52, 70002, "XBB", 70001, "XAA", 730.0, 730.0, 0.0, 905.0,
             900.0, 0.0, 95.0, 410)]
    spark.createDataFrame(rows, schema_of("flights")).write.parquet(
        str(tmp_path / "flights.parquet"))
    got = sorted((r.label, r.features) for r in FL.flight_delay_features(spark, str(tmp_path))
                 .collect())
    assert got == [(0.0, [16.0, 5.0, 730.0, 905.0, 1.0, 95.0, 1.0, 0.0]),
                   (1.0, [8.0, 1.0, 1410.0, 1540.0, 0.0, 90.0, 0.0, 1.0])]


def test_tree_reports_share_a_saved_model(spark, sf001, scratch):
    folder = f"{scratch}/tree"
    first = T.tree_summary(spark, sf001, model_dir=folder).collect()[0]
    counts = T.flight_delay_tree(spark, sf001, model_dir=folder).collect()[0]
    again = T.tree_summary(spark, sf001, model_dir=folder).collect()[0]
    assert first == again
    assert counts == T.flight_delay_tree(spark, sf001).collect()[0]


def test_sample_does_not_depend_on_split_settings(spark, sf01):
    first = FL.balanced_flight_sample(spark, sf01).collect()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = FL.balanced_flight_sample(spark, sf01)
        assert FL.flights(spark, sf01).rdd.getNumPartitions() > 1
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
