"""Toxicity severity by ordinal regression on hashed word features.

Documents get an ordered grade: 0 for harmless ones, 1 and 2 for toxic ones
with fewer or more of the words that mark toxic texts. A cumulative-link model
has one weight for each feature, shared by all thresholds, and gives the
chance of every grade; the severity is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm import text_hash
from tessera.llm.labelled import labelled_sample
from tessera.llm.stages import read_input
from tessera.llm.word_features import BITS, hashed_words

# Bound of the training sample: labelled documents of each kind.
DOCUMENTS_PER_LABEL = 4_000


def _present(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: text numbers (ascending) and features."""
    features, texts = hashed_words(data, offsets)
    keys = np.sort((texts << BITS) | features)
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys >> BITS, keys & ((1 << BITS) - 1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SeverityModel:
    """Feature weights and two ordered thresholds."""

    def __init__(self, texts: np.ndarray, features: np.ndarray, toxic: np.ndarray, counts: np.ndarray):
        """``counts``: how many labelled documents each text stands for."""
        self.weights, self.thresholds = np.zeros(1 << BITS), np.array([30.0, 30.0])
        if not toxic.any() or toxic.all():
            return
        n = len(toxic)
        inside = np.bincount(features[toxic[texts]], minlength=1 << BITS)
        outside = np.bincount(features[~toxic[texts]], minlength=1 << BITS)
        odds = np.log((inside + 0.5) / (toxic.sum() + 1)) - np.log((outside + 0.5) / ((~toxic).sum() + 1))
        # Features seen in few documents say little; the others weigh by how clearly they tell the two kinds apart.
        evidence = np.where((inside >= 4) & (odds > 2.5), odds, 0.0)
        strength = np.bincount(texts, weights=evidence[features], minlength=n)
        grade = np.where(toxic, 1 + (strength > np.median(strength[toxic])), 0)
        used = evidence[features] > 0
        texts, features = texts[used], features[used]
        scale = evidence[features] / 3
        weights, thresholds = np.full(1 << BITS, 0.5), np.array([1.0, 3.0])
        # Toxic texts are rarer; half of that imbalance is made up for.
        balance = np.where(toxic, (counts[toxic].sum() / counts.sum()) ** -0.5, 1.0)
        balance = (balance * counts / counts.sum())[:, None]
        squares = np.full(1 << BITS, 1e-8)
        for _ in range(500):
            score = np.bincount(texts, weights=weights[features] * scale, minlength=n)
            above = _logistic(score[:, None] - thresholds)
            error = (above - (grade[:, None] > np.arange(2))) * balance
            gradient = np.bincount(features, weights=error.sum(axis=1)[texts] * scale, minlength=1 << BITS)
            gradient += 1e-6 * weights
            squares += gradient ** 2
            weights = np.maximum(weights - 0.1 * gradient / np.sqrt(squares), 0)
            thresholds = np.sort(thresholds + 4 * error.sum(axis=0))
        self.weights, self.thresholds = weights * evidence / 3, thresholds

    def above(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Chance of each text's grade being over 0 and over 1."""
        texts, features = _present(data, offsets)
        score = np.bincount(texts, weights=self.weights[features], minlength=len(offsets) - 1)
        return _logistic(score[:, None] - self.thresholds)


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Train on a bounded sample of the labelled documents."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_hash.text_slices(batch):
                texts, features = _present(data, offsets)
                ends = np.searchsorted(texts, np.arange(rows.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.string()), rows.column("label").cast(pa.int32()),
                     rows.column("weight"),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(features.astype(np.int32)))],
                    ["doc_id", "label", "weight", "features"])

    sample = labelled_sample(docs, labels, "toxic", DOCUMENTS_PER_LABEL)
    rows = sample.mapInArrow(describe, "doc_id string, label int, weight double, features array<int>").toPandas()
    rows = rows.sort_values("doc_id")
    texts = np.repeat(np.arange(len(rows)), rows.features.map(len).to_numpy(dtype=np.int64))
    features = np.concatenate([np.empty(0, np.int32), *rows.features]).astype(np.int64)
    return SeverityModel(texts, features, rows.label.to_numpy() == 1, rows.weight.to_numpy())


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per document ``severity`` (expected grade, 0 to 2), ``score`` (chance of
    being toxic at all) and ``toxic`` (that chance is at least one half).

    Null and empty texts hold no toxic words and get the lowest severity.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_hash.text_slices(batch):
                above = shared.value.above(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0]),
                     pa.array(above[:, 0] >= 0.5)], ["doc_id", "severity", "score", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, severity double, score double, toxic boolean")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its toxicity severity."""
    docs = read_input(spark, base_dir, "documents", "doc_id", "text")
    return score_toxicity(docs, fit_severity(docs, read_input(spark, base_dir, "labels", "doc_id", "toxic")))
