"""Labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clear_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1), without labels that are null or contradict each other."""
    return (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id")
            .agg(F.min(label).alias("label"), F.max(label).alias("_top")).filter("label = _top").drop("_top"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int) -> DataFrame:
    """Texts with label 0 or 1: at most ``per_value`` documents of each.

    Documents are chosen by a hash of their id, so every run takes the same.
    Labels that are null or contradict each other are left out. The chosen ids
    are broadcast; their number is bounded by ``per_value``. ``weight`` is the
    number of labelled documents that a chosen one stands for.
    """
    clear = clear_labels(labels, label)
    chosen = None
    for value in (0, 1):
        part = (clear.filter(F.col("label") == value).select("doc_id", "label")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value))
        chosen = part if chosen is None else chosen.union(part)
    totals = clear.groupBy("label").agg(F.count("*").alias("total"))
    chosen = (chosen.join(F.broadcast(totals), "label")
              .select("doc_id", "label", F.greatest(F.col("total") / per_value, F.lit(1.0)).alias("weight")))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
