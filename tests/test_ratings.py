"""Rating reports, user-line loads and the current-ratings merge."""

import math

import pytest

from tessera.plans import catalog as C
from tessera.plans import ratings as R
from tessera.plans import users as U
from tessera.schemas import schema_of
from tests.oracle import assert_matches, run_sql

CASES = [
    (R.ratings_overview, R.RATINGS_OVERVIEW_SQL, False),
    (R.rating_histogram, R.RATING_HISTOGRAM_SQL, False),
    (R.ratings_per_movie_stats, R.RATINGS_PER_MOVIE_STATS_SQL, False),
    (R.rating_histogram_stats, R.RATING_HISTOGRAM_STATS_SQL, False),
    (R.top_active_users, R.TOP_ACTIVE_USERS_SQL, True),
    (R.movie_rating_summary, R.MOVIE_RATING_SUMMARY_SQL, True),
    (R.user_high_ratings, R.USER_HIGH_RATINGS_SQL, True),
    (R.ratings_with_titles, R.RATINGS_WITH_TITLES_SQL, False),
    (R.demographic_rating_summary, R.DEMOGRAPHIC_RATING_SUMMARY_SQL, False),
    (R.ratings_upsert_latest, R.RATINGS_UPSERT_LATEST_SQL, False),
    (R.rating_stream_movie_stats, R.RATING_STREAM_MOVIE_STATS_SQL, False),
    (U.user_line_fields, U.USER_LINE_FIELDS_SQL, False),
    (U.users_validated_load, U.USERS_VALIDATED_LOAD_SQL, False),
    (C.table_schema_report, C.TABLE_SCHEMA_REPORT_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql, ordered):
    base = request.getfixturevalue(which)
    assert_matches(query(spark, base), sql, base, ordered)


def test_split_counts_laws(spark, odd):
    r = R.rating_split_counts(spark, odd).collect()[0]
    n = int(run_sql("SELECT count(*) AS n FROM ratings", odd)["n"][0])
    assert r.train_rows + r.test_rows == n
    assert abs(r.test_rows - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert R.rating_split_counts(spark, odd).collect()[0] == r


def _ratings(spark, rows):
    return spark.createDataFrame(rows, schema_of("ratings"))


def test_merge_is_idempotent_and_keeps_latest(spark, scratch):
    table = f"{scratch}/current"
    first = _ratings(spark, [(1, 10, 3.0, "100"), (1, 10, 5.0, "90"), (1, 10, 2.0, None),
                             (2, 10, 4.0, "50"), (2, 10, 1.0, "50"), (3, 11, 2.0, None)])
    got = {(r.user_id, r.product): (r.rating, r.rated_at)
           for r in R.merge_ratings(spark, table, first).collect()}
    assert got == {(1, 10): (3.0, "100"), (2, 10): (4.0, "50"), (3, 11): (2.0, None)}
    again = {(r.user_id, r.product): (r.rating, r.rated_at)
             for r in R.merge_ratings(spark, table, first.limit(3)).collect()}
    assert again == got
    later = _ratings(spark, [(1, 10, 1.0, "200"), (3, 11, 5.0, "1"), (4, 12, 3.0, "7")])
    now = {(r.user_id, r.product): (r.rating, r.rated_at)
           for r in R.merge_ratings(spark, table, later).collect()}
    assert now == {(1, 10): (1.0, "200"), (2, 10): (4.0, "50"), (3, 11): (5.0, "1"),
                   (4, 12): (3.0, "7")}


def test_strict_user_load_fails_and_writes_nothing(spark, odd, scratch):
    import os
    out = f"{scratch}/users"
    with pytest.raises(U.InvalidLinesError):
        U.load_users(spark, odd, out, strict=True)
    assert not os.path.exists(out)


def test_user_load_quarantines_every_invalid_line(spark, scratch, tmp_path):
    # Made-up profile lines for the test, valid and malformed.
    lines = ["17::F::25::8::03417", " 17::F::25::8::03417\r", "18::M::x::1::12345",
             "19::M::18::2", "", "20::F::::3::55555", "21::::18::2::11111",
             "22::M::56::20::12345-6789::extra", "23::M::1::0::02139"]
    base = str(tmp_path)
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(
        f"{base}/user_lines.parquet")
    users = U.load_users(spark, base, f"{scratch}/out").collect()
    assert sorted((u.user_id, u.gender, u.age, u.occupation, u.zip) for u in users) == [
        (17, "F", 25, 8, "03417"), (23, "M", 1, 0, "02139")]
    bad = sorted(r.line for r in spark.read.parquet(f"{scratch}/out/quarantine").collect())
    assert bad == sorted(["18::M::x::1::12345", "19::M::18::2", "", "20::F::::3::55555",
                          "21::::18::2::11111", "22::M::56::20::12345-6789::extra"])


def test_line_fields_keep_empty_pieces(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame([("",), ("a::b::",), ("::",)], "line string").write.parquet(
        f"{base}/user_lines.parquet")
    got = {r.line: r.fields for r in U.user_line_fields(spark, base).collect()}
    assert got == {"": [""], "a::b::": ["a", "b", ""], "::": ["", ""]}


def test_titles_keep_rating_count(spark, odd):
    n = R.ratings(spark, odd).count()
    assert R.ratings_with_titles(spark, odd).count() == n


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    from tessera.operators.merge import current_layout
    table = f"{scratch}/current"
    rows = [(u, p, 3.0, "10") for u in range(40) for p in range(5)]
    R.merge_ratings(spark, table, _ratings(spark, rows), buckets=16)
    version, buckets, first = current_layout(spark, table)
    assert version == 1 and buckets >= 2 and len(first) > 1
    R.merge_ratings(spark, table, _ratings(spark, [(7, 2, 5.0, "20")]))
    version, _, second = current_layout(spark, table)
    changed = [b for b in second if second[b] != first.get(b)]
    assert version == 2 and len(changed) == 1
    current = {(r.user_id, r.product): r.rating
               for r in R.read_current_ratings(spark, table).collect()}
    assert len(current) == 200 and current[(7, 2)] == 5.0 and current[(7, 3)] == 3.0


def test_large_merge_after_a_tiny_one_uses_several_tasks(spark, scratch):
    table = f"{scratch}/small"
    R.merge_ratings(spark, table, _ratings(spark, [(-1, 1, 4.0, "5")]), buckets=1)
    # Small enough partitions that this merge counts as a large one.
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        many = spark.range(60_000).selectExpr("id AS user_id", "id % 50 AS product", "3.0D AS rating",
                                              "string(id) AS rated_at")
        current = R.merge_ratings(spark, table, many)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert current.count() == 60_001
    assert len(current.inputFiles()) > 1


def test_merge_of_rows_that_change_between_reads(spark, scratch):
    drawn = spark.range(500).selectExpr("CAST(rand() * 1e9 AS BIGINT) AS user_id", "id AS product",
                                        "3.0D AS rating", "'7' AS rated_at")
    assert R.merge_ratings(spark, f"{scratch}/drawn", drawn).count() == 500


def test_any_predictions_can_be_scored(spark):
    actual = _ratings(spark, [(1, 10, 3.0, None), (1, 10, 3.0, None), (2, 10, 5.0, None), (3, 11, 1.0, None)])
    guesses = spark.createDataFrame([(1, 10, 4.0, 3.0), (2, 10, 2.0, 5.0), (9, 9, 1.0, 1.0)],
                                    "user_id long, product long, mine double, `the.other` double")
    found = {r.predictor: tuple(r)[1:] for r in R.score_predictions(actual, guesses).collect()}
    assert found == {"mine": (3, 5.0, 5 / 3), "the.other": (3, 0.0, 0.0)}
    none = R.score_predictions(actual, guesses.where("user_id = 9")).collect()
    assert {tuple(r)[1:] for r in none} == {(0, None, None)}
