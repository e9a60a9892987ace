"""Movie rating reports.

The rating log has one row per rating as delivered: repeated rows and
re-ratings of a (user, movie) pair are all counted, and some products are
missing from the movie catalogue. Movie ids are unique in the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import uniform_hash
from tessera.operators.merge import merge_keep_latest, read_current
from tessera.operators.relational import count_by, group_size_stats, lookup, top_k_by_count
from tessera.session import new_work_dir
from tessera.sources.lines import valid_users
from tessera.schemas import schema_of
from tessera.sources.tables import read_table
from tessera.streaming.running import run_running_aggregate

# User whose ratings are listed when none is given.
DEFAULT_USER = 1
# Seed and share of the reproducible train/test split of ratings.
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating log with its declared schema."""
    return read_table(spark, base_dir, "ratings")


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie ids and titles from the catalogue."""
    return read_table(spark, base_dir, "movies").select("movie_id", "title")


# --- counts and spreads ---------------------------------------------------------------

def ratings_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings, distinct raters and distinct rated products (catalogued or not)."""
    return ratings(spark, base_dir).agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.countDistinct("user_id").alias("num_users"),
        F.countDistinct("product").alias("num_movies"))


RATINGS_OVERVIEW_SQL = """
SELECT count(*) AS num_ratings, count(DISTINCT user_id) AS num_users,
       count(DISTINCT product) AS num_movies FROM ratings
"""


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per (product, score)."""
    return count_by(ratings(spark, base_dir), ["product", "rating"], "count")


RATING_HISTOGRAM_SQL = """
SELECT product, rating, count(*) AS count FROM ratings GROUP BY product, rating
"""


def ratings_per_movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest, mean and largest number of ratings per product."""
    return group_size_stats(ratings(spark, base_dir), "product").select(
        "min_count", "avg_count", "max_count")


RATINGS_PER_MOVIE_STATS_SQL = """
SELECT min(n) AS min_count, avg(n) AS avg_count, max(n) AS max_count
FROM (SELECT count(*) AS n FROM ratings GROUP BY product) AS g
"""


def rating_histogram_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest, mean and largest (product, score) group."""
    return group_size_stats(ratings(spark, base_dir), ["product", "rating"]).select(
        "min_count", "avg_count", "max_count")


RATING_HISTOGRAM_STATS_SQL = """
SELECT min(n) AS min_count, avg(n) AS avg_count, max(n) AS max_count
FROM (SELECT count(*) AS n FROM ratings GROUP BY product, rating) AS g
"""


def top_active_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most ratings."""
    return top_k_by_count(ratings(spark, base_dir), "user_id", k, "ct")


TOP_ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS ct FROM ratings GROUP BY user_id
ORDER BY ct DESC, user_id ASC LIMIT 10
"""


# --- with titles -------------------------------------------------------------------------

def movie_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalogued, rated movie: title, best and worst score and distinct
    raters, most raters first.

    Ratings are aggregated per product before the join, so the join sees one
    row per product, however popular.
    """
    per_product = ratings(spark, base_dir).groupBy("product").agg(
        F.max("rating").alias("max_rating"), F.min("rating").alias("min_rating"),
        F.countDistinct("user_id").alias("num_users"))
    joined = per_product.join(movies(spark, base_dir),
                              per_product["product"] == F.col("movie_id"))
    return (joined.select("movie_id", "title", "max_rating", "min_rating", "num_users")
            .orderBy(F.desc("num_users"), "movie_id"))


MOVIE_RATING_SUMMARY_SQL = """
SELECT m.movie_id, m.title, r.max_rating, r.min_rating, r.num_users
FROM (SELECT product, max(rating) AS max_rating, min(rating) AS min_rating,
             count(DISTINCT user_id) AS num_users FROM ratings GROUP BY product) AS r
JOIN movies m ON r.product = m.movie_id
ORDER BY num_users DESC, movie_id
"""


def user_high_ratings(spark: SparkSession, base_dir: str, user_id: int = DEFAULT_USER,
                      above: float = 4.0) -> DataFrame:
    """The catalogued movies one user rated above ``above``, best first."""
    mine = ratings(spark, base_dir).where(
        (F.col("user_id") == F.lit(user_id)) & (F.col("rating") > F.lit(above)))
    joined = mine.join(movies(spark, base_dir), mine["product"] == F.col("movie_id"))
    return (joined.select("user_id", "product", "title", "rating")
            .orderBy(F.desc("rating"), "product"))


USER_HIGH_RATINGS_SQL = """
SELECT r.user_id, r.product, m.title, r.rating
FROM ratings r JOIN movies m ON r.product = m.movie_id
WHERE r.user_id = 1 AND r.rating > 4
ORDER BY r.rating DESC, r.product
"""


def ratings_with_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with its movie title (null when not catalogued).

    A left lookup on the unique movie id keeps the rating count unchanged;
    the catalogue is broadcast only when AQE measures it small enough.
    """
    joined = lookup(ratings(spark, base_dir), movies(spark, base_dir), "product", "movie_id")
    return joined.select("user_id", "product", "rating", "rated_at", "title")


RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.product, r.rating, r.rated_at, m.title
FROM ratings r LEFT JOIN movies m ON r.product = m.movie_id
"""


# --- split ---------------------------------------------------------------------------------

def on_test_side(seed: int = SPLIT_SEED, fraction: float = TEST_FRACTION):
    """True for ratings on the test side of the reproducible split.

    The side depends only on the seed and the (user, product) key, not on
    how the input is partitioned, so every rerun on any cluster splits the
    same way, and re-ratings of a pair never straddle the two sides.
    """
    return uniform_hash(seed, "user_id", "product") < F.lit(fraction)


def split_ratings(df: DataFrame, seed: int = SPLIT_SEED,
                  fraction: float = TEST_FRACTION) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows)."""
    flag = on_test_side(seed, fraction)
    return df.where(~flag), df.where(flag)


def rating_split_counts(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED,
                        fraction: float = TEST_FRACTION) -> DataFrame:
    """Rows on each side of the reproducible ~80/20 split, in one pass."""
    flag = on_test_side(seed, fraction)
    return ratings(spark, base_dir).agg(
        F.count_if(~flag).alias("train_rows"), F.count_if(flag).alias("test_rows"))


# --- raters ----------------------------------------------------------------------------------

def demographic_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raters, ratings and mean score per gender and age bracket.

    Users come from the valid lines of the profile file; ratings of users
    without one drop out of the join. Ratings are first reduced to one row
    per user (count and sum), so the join and the final aggregate see one row
    per rater however many ratings a rater has; the counts and the mean are
    the same as over the joined rating rows.
    """
    users = valid_users(read_table(spark, base_dir, "user_lines"))
    per_user = ratings(spark, base_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    joined = per_user.join(users, "user_id")
    return joined.groupBy("gender", "age").agg(
        F.countDistinct("user_id").alias("num_users"),
        F.sum("_n").cast("bigint").alias("num_ratings"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"))


DEMOGRAPHIC_RATING_SUMMARY_SQL = r"""
WITH t AS (
  SELECT string_split(regexp_replace(line, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '::') AS f
  FROM user_lines),
u AS (
  SELECT DISTINCT CAST(f[1] AS BIGINT) AS user_id, f[2] AS gender, CAST(f[3] AS INTEGER) AS age,
         CAST(f[4] AS INTEGER) AS occupation, f[5] AS zip
  FROM t
  WHERE len(f) = 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND f[2] <> ''
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)
SELECT u.gender, u.age, count(DISTINCT r.user_id) AS num_users, count(*) AS num_ratings,
       avg(r.rating) AS avg_rating
FROM ratings r JOIN u ON r.user_id = u.user_id
GROUP BY u.gender, u.age
"""


# --- simple predictors -----------------------------------------------------------------------

def score_predictions(actual: DataFrame, predictions: DataFrame) -> DataFrame:
    """Errors of predicted ratings: one row per predictor.

    ``predictions`` has one row per ``user_id`` and ``product`` and a column for
    each predictor. Compared are the rows of ``actual`` that it covers, repeated
    ones included; without any, the sums and means are null.
    """
    predictors = [c for c in predictions.columns if c not in ("user_id", "product")]
    pairs = actual.select("user_id", "product", F.col("rating").alias("_rating")).join(predictions, ["user_id", "product"])
    errors = pairs.agg(F.count("*").alias("compared"),
                       *[F.sum(F.abs(F.col("_rating") - F.col(f"`{p}`"))).alias(p) for p in predictors])
    one = F.explode(F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(f"`{p}`").alias("total"))
                              for p in predictors]))
    return errors.select("compared", one.alias("p")).select(
        "p.predictor", "compared", F.col("p.total").alias("sum_abs_error"),
        F.try_divide("p.total", "compared").alias("mean_abs_error"))


def rating_abs_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of predicting held-out ratings by three plain means.

    Every fifth (user, product) pair, by the sum of its ids, is held out. The
    predictors are the mean training rating overall, of the user and of the
    movie; compared are the held-out ratings whose user and movie both occur
    in training. One row per predictor, with nulls if nothing is compared.
    """
    rows = ratings(spark, base_dir)
    held_out = F.coalesce((F.col("user_id") + F.col("product")) % 5 == 0, F.lit(False))
    train, test = rows.where(~held_out), rows.where(held_out)
    by_user = train.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    by_movie = train.groupBy("product").agg(F.avg("rating").alias("movie_mean"))
    predictions = (test.select("user_id", "product").distinct().join(by_user, "user_id").join(by_movie, "product")
                   .withColumn("overall_mean", train.agg(F.avg("rating")).scalar())
                   .select("user_id", "product", "overall_mean", "user_mean", "movie_mean"))
    return score_predictions(test, predictions)


RATING_ABS_ERROR_REPORT_SQL = """
WITH train AS (SELECT * FROM ratings WHERE NOT coalesce((user_id + product) % 5 = 0, false)),
u AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id),
p AS (SELECT product, avg(rating) AS m FROM train GROUP BY product),
test AS (SELECT r.rating, (SELECT avg(rating) FROM train) AS o, u.m AS u, p.m AS p
         FROM ratings r JOIN u USING (user_id) JOIN p USING (product)
         WHERE (r.user_id + r.product) % 5 = 0)
SELECT 'overall_mean' AS predictor, count(*) AS compared, sum(abs(rating - o)) AS sum_abs_error,
       sum(abs(rating - o)) / count(*) AS mean_abs_error FROM test
UNION ALL SELECT 'user_mean', count(*), sum(abs(rating - u)), sum(abs(rating - u)) / count(*) FROM test
UNION ALL SELECT 'movie_mean', count(*), sum(abs(rating - p)), sum(abs(rating - p)) / count(*) FROM test
"""


# --- merge and stream ------------------------------------------------------------------------

def merge_ratings(spark: SparkSession, table_dir: str, updates: DataFrame,
                  buckets: int | None = None) -> DataFrame:
    """Upsert rating rows into the current-ratings table at ``table_dir``.

    Keeps one row per (user, product): the one with the latest ``rated_at``
    (read as whole seconds; a missing or unreadable stamp is older than any),
    ties going to the higher rating. Rerunning a merge changes nothing.
    """
    stamp = F.coalesce(F.col("rated_at").try_cast("bigint"),
                       F.lit(-(2 ** 63)).cast("bigint"))
    rows = updates.select("user_id", "product", "rating", "rated_at")
    return merge_keep_latest(spark, table_dir, rows, ["user_id", "product"],
                             [stamp, F.col("rating"), F.col("rated_at")], buckets)


def read_current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-ratings table as of its last committed merge."""
    return read_current(spark, table_dir, schema_of("ratings"))


def ratings_upsert_latest(spark: SparkSession, base_dir: str,
                          table_dir: str | None = None) -> DataFrame:
    """Merge the whole rating log into a current-ratings table (by default a
    new one in the shared work folder) and return the table."""
    folder = table_dir or new_work_dir(spark, "current-ratings")
    return merge_ratings(spark, folder, ratings(spark, base_dir))


RATINGS_UPSERT_LATEST_SQL = """
SELECT user_id, product,
       arg_max(rating, (coalesce(TRY_CAST(rated_at AS BIGINT), -9223372036854775808),
                        rating, rated_at)) AS rating,
       arg_max(rated_at, (coalesce(TRY_CAST(rated_at AS BIGINT), -9223372036854775808),
                          rating, rated_at)) AS rated_at
FROM ratings GROUP BY user_id, product
"""


def rating_stream_movie_stats(spark: SparkSession, base_dir: str, source: str | None = None,
                              work_dir: str | None = None) -> DataFrame:
    """Running rating count and mean per product over the rating log read as
    a stream. The state keeps a count and a sum; the mean is their ratio."""
    return run_running_aggregate(
        spark, base_dir, "ratings", keys=["product"],
        aggregates=[F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum")],
        finish=lambda t: t.select(
            "product", "rating_count",
            (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating")),
        source=source, work_dir=work_dir or new_work_dir(spark, "rating-stream"))


RATING_STREAM_MOVIE_STATS_SQL = """
SELECT product, count(*) AS rating_count, avg(rating) AS avg_rating FROM ratings GROUP BY product
"""
