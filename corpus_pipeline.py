"""Clean a document table for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of the input tables, and returns a DataFrame. Between stages the
documents are written as Parquet to the folder that all executors share, so
each stage is planned from real sizes and is not computed again when executors
are lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, line_templates, near_duplicates, pieces, quality
from tessera.llm.stages import Stages, read_input


def _with_length(docs: DataFrame) -> DataFrame:
    """Keep the character count in step with the text, where the table has one."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stage with numbered names for the documents' other columns, so that
    none it adds replaces one of them, and give them their names back."""
    inner = docs.withColumnsRenamed({c: f"_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")})
    return stage(inner).select(inner.columns).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = read_input(spark, base_dir, "labels", "doc_id", "quality")
    model = quality.fit_quality(docs, labels)
    return _apart(docs, lambda rows: quality.score_quality(rows, model).filter("score >= 0.5"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines of templates that recur across documents; every document stays."""
    return _with_length(_apart(docs, line_templates.drop_boilerplate_lines))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _apart(docs, near_duplicates.keep_one_of_each_group)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of the evaluation benchmark out of the texts."""
    benchmark = read_input(spark, base_dir, "benchmark", "item_id", "text")
    return _with_length(decontamination.remove_benchmark_passages(docs, benchmark))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add each text's piece ids."""
    return pieces.encode_texts(docs, pieces.PieceCodec.load(pieces.model_path()))


STAGES = [
    ("quality", keep_good_documents),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmarks),
    ("pieces", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the whole document table."""
    stages = Stages(spark, "corpus")
    docs, saved = spark.read.parquet(f"{base_dir}/documents.parquet"), None
    for _, stage in STAGES:
        before, docs = saved, stages.save(stage(spark, docs, base_dir))
        if before is not None:
            stages.drop(before)
        saved = docs
    return docs
