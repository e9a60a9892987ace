"""Decision trees that predict flight delays, on Spark ML.

The main classifier learns departure delay over 40 minutes from the eight
schedule features, on class-balanced rows, with a Gini tree of depth 9 and
7,000 bins; day of month, weekday, carrier, origin and destination are
declared categorical through column metadata, so the tree splits them into
sets instead of thresholds. A second, simpler pipeline predicts arrival delay
from the actual departure time with Spark ML's default tree.

Tree training is distributed: each level aggregates split statistics across
all partitions; only the tree itself lives on the driver.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import delay_label
from tessera.models.metrics import accuracy, confusion_counts
from tessera.operators.relational import saved
from tessera.plans.flights import (CALENDAR_ARITY, CATEGORY_SLOTS, FEATURE_NAMES, SAMPLE_SEED,
                                   balance_classes, code_table,
                                   feature_columns, flights, with_draws)

# Tree settings of the main classifier.
MAX_DEPTH = 9
MAX_BINS = 7000
# Share of rows held out for testing, and the seed of the split.
TEST_FRACTION = 0.3
SPLIT_SEED = 29


def labelled_vectors(spark: SparkSession, base_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Balanced rows with ``label``, ``features`` (a vector whose categorical
    slots carry their arity) and a ``_split`` draw for the train/test split."""
    rows = with_draws(flights(spark, base_dir), seed, "_keep", "_split")
    codes = code_table(spark, rows)
    # Dictionary sizes come from the small checkpointed code table, not from
    # another pass over the flights.
    sizes = {r.kind: int(r.n) for r in codes.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
             .collect()}
    arity = dict(CALENDAR_ARITY)
    arity.update({slot: sizes.get(kind, 0) for kind, slot in CATEGORY_SLOTS.items()})
    cols = balance_classes(feature_columns(rows, codes))
    slot_of = {FEATURE_NAMES[s]: s for s in list(CALENDAR_ARITY) + list(CATEGORY_SLOTS.values())}
    tagged = cols.select("label", "_split", *[
        F.col(n).alias(n, metadata={"ml_attr": {"type": "nominal", "name": n,
                                                "num_vals": max(arity[slot_of[n]], 1)}})
        if n in slot_of else F.col(n) for n in FEATURE_NAMES])
    assembler = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="features",
                                handleInvalid="keep")
    # Fitting and scoring read these rows many times.
    return saved(spark, assembler.transform(tagged).select("label", "features", "_split"),
                 "labelled-vectors")


def train_test(df: DataFrame, fraction: float = TEST_FRACTION) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) by the ``_split`` draw of each flight row."""
    test = F.col("_split") < F.lit(fraction)
    return df.where(~test), df.where(test)


def fit_delay_tree(train: DataFrame, seed: int = SPLIT_SEED) -> DecisionTreeClassificationModel:
    """The two-class Gini tree: depth 9, 7,000 bins, categorical slots from metadata."""
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", impurity="gini",
                                  maxDepth=MAX_DEPTH, maxBins=MAX_BINS, seed=seed)
    return tree.fit(train)


def load_or_fit_tree(spark: SparkSession, train: DataFrame,
                     model_dir: str | None = None) -> DecisionTreeClassificationModel:
    """The delay tree saved at ``model_dir``, or a new fit (saved there when
    a folder is given), so several reports can share one fitted tree."""
    if model_dir:
        try:
            return DecisionTreeClassificationModel.load(model_dir)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    model = fit_delay_tree(train)
    if model_dir:
        model.write().save(model_dir)
    return model


def flight_delay_tree(spark: SparkSession, base_dir: str,
                      model_dir: str | None = None) -> DataFrame:
    """Train the balanced Gini tree on ~70% of rows and count its test errors."""
    data = labelled_vectors(spark, base_dir)
    train, test = train_test(data)
    model = load_or_fit_tree(spark, train, model_dir)
    return confusion_counts(model.transform(test))


def tree_summary(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Depth, node count and split rules of the fitted delay tree."""
    data = labelled_vectors(spark, base_dir)
    train, _ = train_test(data)
    model = load_or_fit_tree(spark, train, model_dir)
    return spark.createDataFrame(
        [(model.depth, model.numNodes, model.numFeatures, model.toDebugString)],
        "depth INT, num_nodes INT, num_features INT, rules STRING")


def flight_delay_deptime_tree(spark: SparkSession, base_dir: str,
                              seed: int = SPLIT_SEED) -> DataFrame:
    """Predict arrival delay over 40 minutes from the actual departure time.

    Labels are indexed by falling frequency and the feature is treated as
    categorical only if it has at most 4 values, both fitted on all rows;
    then a default tree (depth 5, 32 bins) is fitted on ~70% and scored on
    the rest.
    """
    rows = with_draws(flights(spark, base_dir), seed, "_split").where(
        F.col("deptime").isNotNull() & F.col("arrdelay").isNotNull())
    data = VectorAssembler(inputCols=["deptime"], outputCol="features").transform(
        saved(spark, rows.select(delay_label("arrdelay").alias("delayed"), "deptime", "_split"),
              "departure-times"))
    label_index = StringIndexer(inputCol="delayed", outputCol="indexedLabel").fit(data)
    feature_index = VectorIndexer(inputCol="features", outputCol="indexedFeatures",
                                  maxCategories=4).fit(data)
    tree = DecisionTreeClassifier(labelCol="indexedLabel", featuresCol="indexedFeatures",
                                  seed=seed)
    train, test = train_test(data)
    model = Pipeline(stages=[label_index, feature_index, tree]).fit(train)
    return accuracy(model.transform(test), label="indexedLabel")


def delay_tree_predictions(spark: SparkSession, base_dir: str,
                           model_dir: str | None = None) -> DataFrame:
    """Label and prediction of every held-out row of the balanced delay tree."""
    data = labelled_vectors(spark, base_dir)
    train, test = train_test(data)
    model = load_or_fit_tree(spark, train, model_dir)
    return model.transform(test).select("label", "prediction")
