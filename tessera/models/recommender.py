"""Movie recommendations with alternating least squares (Spark ML ALS).

Explicit-feedback matrix factorisation with rank 20, 10 iterations and
regularisation 0.01, trained on a reproducible ~80% of the ratings. ALS
partitions users and items into blocks and exchanges factor blocks between
iterations, so neither the rating matrix nor the factors pass through the
driver; with a checkpoint folder set, the factor lineage is cut every few
iterations.

Already-rated movies are not removed from recommendations and scores are not
clipped to the rating scale.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.metrics import is_false_positive, rating_false_positives
from tessera.operators.relational import materialise
from tessera.plans.ratings import DEFAULT_USER, movies, ratings, split_ratings
from tessera.session import checkpoint_root, new_work_dir

RANK = 20
ITERATIONS = 10
REGULARISATION = 0.01
ALS_SEED = 7
TOP_N = 10
# Settings that model selection compares: (rank, regularisation).
CANDIDATES = [(10, 0.1), (10, 0.01), (20, 0.1), (20, 0.01)]


def fit_als(spark: SparkSession, train: DataFrame, rank: int = RANK,
            regularisation: float = REGULARISATION) -> ALSModel:
    """Fit the factor model.

    User and item blocks follow the cluster's default parallelism (at least
    ALS's usual 10), so each iteration's stages use every core instead of a
    fixed ten tasks.
    """
    checkpoint_root(spark)
    blocks = max(10, spark.sparkContext.defaultParallelism)
    als = ALS(rank=rank, maxIter=ITERATIONS, regParam=regularisation, userCol="user_id",
              itemCol="product", ratingCol="rating", coldStartStrategy="drop", seed=ALS_SEED,
              numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=5,
              intermediateStorageLevel="MEMORY_AND_DISK", finalStorageLevel="MEMORY_AND_DISK")
    return als.fit(train)


def train_side(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training, test) ratings by the reproducible key-hash split."""
    return split_ratings(ratings(spark, base_dir).select("user_id", "product", "rating"))


def als_evaluation(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Mean absolute error on held-out ratings, gross misses, and the error of
    always predicting the training mean.

    Test pairs whose user or product never occurs in training are dropped
    (the model has no factors for them).
    """
    train, test = train_side(spark, base_dir)
    model = load_or_train(spark, base_dir, model_dir)
    mean_rating = train.agg(F.avg("rating")).scalar()
    err = F.abs(F.col("rating") - F.col("prediction"))
    return model.transform(test).agg(
        F.count(F.lit(1)).alias("test_pairs"), F.avg(err).alias("mae"),
        F.count_if(is_false_positive()).alias("false_positives"),
        F.avg(F.abs(F.col("rating") - mean_rating)).alias("baseline_mae"))


def _ranked(recs: DataFrame) -> DataFrame:
    exploded = recs.select("user_id", F.posexplode("recommendations").alias("pos", "rec"))
    return exploded.select(F.col("user_id").cast("bigint"), (F.col("pos") + 1).alias("rank"),
                           F.col("rec.product").cast("bigint").alias("product"),
                           F.col("rec.rating").cast("double").alias("score"))


def als_recommend_all_users(spark: SparkSession, base_dir: str, n: int = TOP_N,
                            model_dir: str | None = None) -> DataFrame:
    """Top n products for every user with training ratings, ranked 1..n."""
    model = load_or_train(spark, base_dir, model_dir)
    return _ranked(model.recommendForAllUsers(n))


def load_or_train(spark: SparkSession, base_dir: str, model_dir: str | None) -> ALSModel:
    """Load the model saved at ``model_dir``, or train one and save it there.

    Without a folder the model is trained for this job alone.
    """
    if model_dir is None:
        return fit_als(spark, train_side(spark, base_dir)[0])
    try:
        return ALSModel.load(model_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    train, _ = train_side(spark, base_dir)
    model = fit_als(spark, train)
    model.write().save(model_dir)
    return ALSModel.load(model_dir)


def recommend_for_user(spark: SparkSession, base_dir: str, model: ALSModel, user_id: int,
                       n: int = TOP_N) -> DataFrame:
    """The user's top n movies with titles, best first; none for an unknown user."""
    # The model holds 32-bit ids; any other id is unknown to it.
    known = [(int(user_id),)] if abs(int(user_id)) < 2 ** 31 else []
    users = spark.createDataFrame(known, "user_id INT")
    recs = _ranked(model.recommendForUserSubset(users, n))
    titled = recs.join(movies(spark, base_dir), recs["product"] == F.col("movie_id"), "left")
    return titled.select("user_id", "product", "title", "score").orderBy(
        F.desc("score"), "product")


def als_recommendations(spark: SparkSession, base_dir: str, user_id: int = DEFAULT_USER,
                        model_dir: str | None = None) -> DataFrame:
    """Load or train the model, then list a user's top ten movies with titles."""
    return recommend_for_user(spark, base_dir, load_or_train(spark, base_dir, model_dir), user_id)


def als_false_positives(spark: SparkSession, base_dir: str,
                        model_dir: str | None = None) -> DataFrame:
    """Held-out ratings of 1 or less that the model scores 4 or more, with
    titles (null when not catalogued), worst miss first."""
    _, test = train_side(spark, base_dir)
    model = load_or_train(spark, base_dir, model_dir)
    misses = rating_false_positives(model.transform(test))
    titled = misses.join(movies(spark, base_dir), misses["product"] == F.col("movie_id"), "left")
    return titled.select(F.col("user_id").cast("bigint"), F.col("product").cast("bigint"),
                         "title", "rating", F.col("prediction").cast("double")) \
        .orderBy(F.desc("prediction"), "user_id", "product")


def als_model_selection(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Compare settings of the rating model on held-out ratings and save the best.

    Every setting is fitted to the same training ratings and judged on the same
    held-out ones, those of users and movies that occur in training. The
    setting with the smallest mean error (ties to the smaller rank, then to more
    regularisation) is fitted again to all ratings and saved to ``model_dir``, by
    default a new shared folder. Returns each setting's error beside that of
    always predicting the mean.
    """
    rows = ratings(spark, base_dir).select("user_id", "product", "rating")
    train, test = (materialise(spark, side) for side in split_ratings(rows))
    known = materialise(spark, test.join(train.select("user_id").distinct(), "user_id", "left_semi")
                        .join(train.select("product").distinct(), "product", "left_semi"))
    mean_rating = train.agg(F.avg("rating")).scalar()
    plain = known.agg(F.count("*").alias("test_pairs"), F.avg(F.abs(F.col("rating") - mean_rating)).alias("baseline_mae")).first()
    errors = {}
    for rank, regularisation in CANDIDATES:
        scored = fit_als(spark, train, rank, regularisation).transform(known)
        errors[rank, regularisation] = scored.agg(F.avg(F.abs(F.col("rating") - F.col("prediction")))).first()[0]
    best = min(errors, key=lambda s: (errors[s], s[0], -s[1]))
    fit_als(spark, rows, *best).write().save(model_dir or new_work_dir(spark, "als-model"))
    return spark.createDataFrame(
        [(*s, plain.test_pairs, mae, plain.baseline_mae, s == best) for s, mae in errors.items()],
        "rank INT, regularisation DOUBLE, test_pairs BIGINT, mae DOUBLE, baseline_mae DOUBLE, chosen BOOLEAN")
