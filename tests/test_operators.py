"""Generic operators on small made-up tables, including edge cases."""

import pytest

from tessera.functions.sql_functions import register_python_year_function, register_year_functions
from tessera.operators import relational as RL
from tessera.operators.partitioning import hash_partitioned, join_partitioned, partition_profile
from tessera.sources.tables import register_views


@pytest.fixture()
def letters(spark):
    return spark.createDataFrame(
        [("a",), ("b",), ("b",), ("c",), ("c",), (None,), (None,), ("d",)], "k string")


def test_top_k_breaks_ties_by_key_with_nulls_last(spark, letters):
    got = [tuple(r) for r in RL.top_k_by_count(letters, "k", 3, "n").collect()]
    assert got == [("b", 2), ("c", 2), (None, 2)]


def test_top_k_above_row_count_and_on_empty_input(spark, letters):
    assert RL.top_k_by_count(letters, "k", 100, "n").count() == 5
    empty = letters.where("false")
    assert RL.top_k_by_count(empty, "k", 3, "n").count() == 0
    stats = RL.group_size_stats(empty, "k").collect()[0]
    assert stats.min_count is None and stats.max_count is None and stats.avg_count is None


def test_group_size_stats_and_describe_on_one_row(spark):
    one = spark.createDataFrame([("x", 2.5)], "k string, v double")
    s = RL.group_size_stats(one, "k").collect()[0]
    assert (s.min_count, s.max_count, s.avg_count) == (1, 1, 1.0)
    d = RL.describe_column(one, "v").collect()[0]
    assert (d.v_count, d.v_mean, d.v_stddev, d.v_min, d.v_max) == (1, 2.5, None, 2.5, 2.5)


def test_lookup_keeps_left_rows_and_union_keeps_duplicates(spark, letters):
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "key string, v int")
    joined = RL.lookup(letters, dim, "k", "key")
    assert joined.count() == letters.count()
    assert "key" not in joined.columns
    assert RL.union_all(letters, letters).count() == 2 * letters.count()


def test_group_values_sorted_with_repeats(spark):
    df = spark.createDataFrame([("d1", "b"), ("d1", "a"), ("d1", "b"), ("d2", "z")],
                               "d string, a string")
    got = {r.d: r.vals for r in RL.group_values(df, "d", "a", "vals").collect()}
    assert got == {"d1": ["a", "b", "b"], "d2": ["z"]}


def test_preview_in_a_total_order(spark, letters):
    got = [r.k for r in RL.preview_rows(letters.where("k IS NOT NULL"), 2, ["k"]).collect()]
    assert got == ["a", "b"]
    assert RL.count_rows(letters).collect()[0][0] == 8
    assert RL.distinct_values(letters, "k").count() == 5


def test_partition_helpers(spark, letters):
    laid = hash_partitioned(letters, 3, "k")
    assert laid.rdd.getNumPartitions() == 3
    prof = partition_profile(laid).collect()
    assert sum(r.rows for r in prof) == 8
    other = spark.createDataFrame([("b", 1), ("c", 2)], "k string, v int")
    j = join_partitioned(letters, other, "k", 4)
    assert j.rdd.getNumPartitions() == 4 and j.count() == 4


def test_sql_functions_agree_and_only_python_form_leaves_the_jvm(spark, sf001):
    register_year_functions(spark)
    register_python_year_function(spark)
    register_views(spark, sf001, ("incidents",))
    native = spark.sql("SELECT getyear(date) AS y, count(*) AS n FROM incidents "
                       "WHERE getyear(date) = '15' GROUP BY getyear(date)")
    python = spark.sql("SELECT py_getyear(date) AS y, count(*) AS n FROM incidents "
                       "WHERE py_getyear(date) = '15' GROUP BY py_getyear(date)")
    assert native.collect() == python.collect()
    native_plan = native._jdf.queryExecution().executedPlan().toString()
    python_plan = python._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in python_plan or "BatchEvalPython" in python_plan
    assert "EvalPython" not in native_plan
    after = spark.sql("SELECT getyear_after_slash('7/9/2015') AS a").collect()[0].a
    assert after == "2015"


def test_dense_codes_span_many_partitions(spark):
    from tessera.operators.ranking import dense_codes
    rows = [(g, f"v{(i * 7919) % 5000:05d}") for g in ("a", "b") for i in range(5000)]
    rows += [("c", "only"), ("a", None), ("b", "v00001")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {(r.g, r.v): r.code for r in dense_codes(spark, df, "g", "v", partitions=7).collect()}
    expected = {}
    for g in ("a", "b", "c"):
        for code, v in enumerate(sorted({v for gg, v in rows if gg == g and v is not None})):
            expected[(g, v)] = code
    assert got == expected


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_equals_plain_join(spark, how):
    from tessera.operators.skew import hot_keys, salted_join
    # Made-up keys: "hot" holds most rows on both sides; others are one-sided or null.
    left = spark.createDataFrame(
        [("hot", i) for i in range(40)] + [("a", 1), ("b", 2), (None, 3), ("only_left", 4)],
        "k string, l int")
    right = spark.createDataFrame(
        [("hot", i) for i in range(30)] + [("a", 9), ("a", 8), (None, 7), ("only_right", 6)],
        "k string, r int")
    assert hot_keys(left, "k", 0.1) == ["hot"]
    got = salted_join(spark, left, right, "k", how, hot_share=0.1, salts=5)
    plain = left.join(right, "k", how)
    assert got.count() == plain.count()
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


@pytest.mark.parametrize("seed", [3, 4])
def test_salted_join_on_random_bags(spark, seed):
    import random

    from tessera.operators.skew import salted_join
    rnd = random.Random(seed)
    keys = [None, "h1", "h2"] + [f"k{i}" for i in range(12)]
    weights = [1, 30, 15] + [1] * 12
    left = spark.createDataFrame([(rnd.choices(keys, weights)[0], i) for i in range(300)],
                                 "k string, l int")
    right = spark.createDataFrame([(rnd.choices(keys, weights)[0], i) for i in range(200)],
                                  "k string, r int")
    for how in ("inner", "left", "right"):
        got = salted_join(spark, left, right, "k", how, hot_share=0.05, salts=4)
        plain = left.join(right, "k", how)
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0, how


@pytest.mark.parametrize("key,k", [("category", 3), ("address", 5), ("resolution", 10),
                                   ("pddistrict", 5)])
def test_sql_text_top_k_equals_dataframe_form(spark, odd, key, k):
    from tessera.plans.incidents import incidents
    df = incidents(spark, odd)
    sql_form = RL.top_k_by_count_sql(spark, df, key, k, "inccount").collect()
    assert sql_form == RL.top_k_by_count(df, key, k, "inccount").collect()
    assert len(sql_form) == k
