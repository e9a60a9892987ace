"""Document quality scores learned from preferences between documents.

Each pair of a good and a bad labelled document is one preference. The
Bradley-Terry model gives every document a strength, linear in its layout
figures, and the chance that one document is preferred is the logistic
function of the difference of strengths. All labelled documents take part: they
are dealt into groups, each group gives weights, and their mean is the model.
The cut between good and bad is the quantile of all labelled strengths at the
share of bad labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text_hash
from tessera.llm.labelled import clear_labels
from tessera.llm.stages import Stages, read_input
from tessera.llm.word_features import layout_statistics

# About half the labelled documents of a group, and the fewest pairs made of them.
DOCUMENTS_PER_LABEL = 10_000
PAIRS = 40_000
# Strengths this close count as equal for the cut.
STEP = 1e-3


def _features(x: np.ndarray) -> np.ndarray:
    """Layout figures with their squares and products."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([x, x[:, i] * x[:, j]])


def _quantile(values: np.ndarray, counts: np.ndarray, share: float) -> float:
    """The interpolated quantile of values that each stand for ``counts`` equal ones."""
    order = np.argsort(values)
    middle = np.cumsum(counts[order]) - counts[order] / 2
    return float(np.interp(middle[0] + share * (middle[-1] - middle[0]), middle, values[order]))


def preference_weights(x: np.ndarray, good: np.ndarray, seed: int = 1) -> np.ndarray:
    """Weights under which good documents are stronger than bad ones.

    Every document is in at least one pair; both kinds must occur.
    """
    scale = x.std(axis=0) + 1e-6
    x = (x - x.mean(axis=0)) / scale
    draw = np.random.default_rng(seed)
    pairs = max(PAIRS, good.sum(), (~good).sum())

    def dealt(members: np.ndarray) -> np.ndarray:
        return np.concatenate([draw.permutation(members) for _ in range(-(-pairs // len(members)))])[:pairs]

    difference = x[dealt(np.flatnonzero(good))] - x[dealt(np.flatnonzero(~good))]
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(400):
        missed = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        speed = 0.9 * speed + missed @ difference / pairs - 1e-4 * weights
        weights += 0.3 * speed
    return weights / scale


class QualityModel:
    """Strengths of texts and the cut between good and bad ones."""

    def __init__(self, weights: np.ndarray, cut: float = 0.0):
        self.weights, self.cut = weights, cut

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights - self.cut, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on all labelled documents; only weights and counts reach the driver."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_hash.text_slices(batch):
                x = layout_statistics(data, offsets)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(list(x), pa.list_(pa.float64()))],
                                                 ["doc_id", "x"])

    def figures(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _features(np.array(rows.column("x").to_pylist()))

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        good = rows.column("label").to_numpy() == 1
        if good.all() or not good.any():
            return pa.table({"weights": pa.array([], pa.list_(pa.float64())), "n": pa.array([], pa.int64())})
        return pa.table({"weights": [preference_weights(figures(rows), good)], "n": [len(good)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    described = docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, x array<double>")
    known = Stages(docs.sparkSession, "quality").save(
        described.join(clear_labels(labels, "quality").withColumn("label", F.col("label").cast("int")), "doc_id"))
    total, good = known.agg(F.count("*"), F.sum("label")).first()
    groups = -(-total // (2 * DOCUMENTS_PER_LABEL)) or 1
    place = F.xxhash64("doc_id", "x")
    found = (known.withColumn("place", place).groupBy(F.pmod("place", F.lit(groups)).alias("group"))
             .applyInArrow(train, "weights array<double>, n long").toPandas())
    if not len(found):
        return QualityModel(np.zeros(1))
    weights = np.average(np.array(found.weights.tolist()), axis=0, weights=found.n)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                strength = np.clip(figures(batch) @ weights / STEP, -1e15, 1e15)
                yield pa.RecordBatch.from_arrays([pa.array(np.rint(strength).astype(np.int64))], ["step"])

    steps = known.select("x").mapInArrow(measure, "step long").groupBy("step").agg(F.count("*").alias("n")).toPandas()
    cut = _quantile(steps.step.to_numpy() * STEP, steps.n.to_numpy(), (total - good) / total)
    return QualityModel(weights, cut)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every document.

    Null and empty texts are scored like any text without words. Other columns
    stay; one named ``score`` is replaced. Without labels of both kinds every
    score is 0.5.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_hash.text_slices(batch):
                known = shared.value
                scores = (known.score(_features(layout_statistics(data, offsets))) if known.weights.any()
                          else np.full(rows.num_rows, 0.5))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], [*rows.schema.names, "score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{columns}, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents never used for training, a third of all, for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its quality score, learned from the labels not held out."""
    docs = read_input(spark, base_dir, "documents", "doc_id", "text")
    labels = read_input(spark, base_dir, "labels", "doc_id", "quality").filter(~held_out())
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
