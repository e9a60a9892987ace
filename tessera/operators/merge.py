"""Keyed upsert into a bucketed snapshot table, without a table format library.

Rows live in hash buckets of their key (``pmod(xxhash64(key), buckets)``).
A table folder holds immutable bucket folders and a small JSON manifest with
one line per (version, bucket) a merge wrote. The current table is, for
every bucket, the folder of the newest version that wrote it.

A merge finds the buckets its new rows fall in (at most ``buckets`` small
integers), reads only those buckets of the current table, keeps the winning
row of every key with one ``max_by`` aggregate (partial, so a key with very
many rows is reduced before they move), writes the touched buckets as new folders and only then
appends their manifest lines. Untouched buckets are neither read nor
rewritten, so a merge costs in proportion to the data it touches. A crash
before the manifest lines leaves the previous version current; nothing is
ever deleted or overwritten.

Because "keep the winner" is associative, commutative and idempotent,
merging the same rows twice, or any subset of rows already merged, leaves
the table unchanged. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.relational import saved

MANIFEST = "_manifest"
BUCKET = "part_bucket"
MANIFEST_SCHEMA = "version BIGINT, buckets INT, bucket INT, folder STRING"
# How finely later merges can leave parts of the table alone. Any number of
# tasks and files can hold one bucket, so it does not limit the table's size.
BUCKETS = 32


def _root(table_dir: str) -> str:
    return table_dir.rstrip("/")


def _manifest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(f"{_root(table_dir)}/{MANIFEST}")
    except AnalysisException:
        return None


def current_layout(spark: SparkSession, table_dir: str) -> tuple[int, int | None, dict[int, str]]:
    """(version, bucket count, bucket -> folder) of the committed table.

    The manifest has one line per bucket write, so this reads a few hundred
    small rows at most and returns one entry per bucket.
    """
    manifest = _manifest(spark, table_dir)
    if manifest is None:
        return 0, None, {}
    latest = manifest.groupBy("bucket").agg(
        F.max("version").alias("version"), F.max_by("folder", "version").alias("folder"),
        F.max_by("buckets", "version").alias("buckets")).collect()
    if not latest:
        return 0, None, {}
    return (max(int(r.version) for r in latest), int(latest[0].buckets),
            {int(r.bucket): r.folder for r in latest})


def _read_buckets(spark: SparkSession, table_dir: str, folders: Sequence[str],
                  schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{_root(table_dir)}/{f}" for f in folders])


def read_current(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The committed table, or an empty one with ``schema`` before any merge."""
    _, _, folders = current_layout(spark, table_dir)
    return _read_buckets(spark, table_dir, sorted(folders.values()), schema)


def merge_keep_latest(spark: SparkSession, table_dir: str, updates: DataFrame,
                      keys: Sequence[str], order: Sequence[Column],
                      buckets: int | None = None) -> DataFrame:
    """Upsert ``updates`` into the table at ``table_dir`` and return it.

    For each key the row with the largest ``order`` tuple wins, whether it
    was already in the table or is new. The number of buckets (``buckets`` or
    ``BUCKETS``) is fixed when the table is created; later merges keep it.
    ``updates`` is evaluated once, so rows that would differ between
    evaluations cannot get lost.
    """
    version, existing, folders = current_layout(spark, table_dir)
    n = existing or buckets or BUCKETS
    updates = saved(spark, updates, "merge-updates")
    bucket_of = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n)).cast("int")
    touched = sorted(int(r[0]) for r in updates.select(bucket_of).distinct().collect())
    if not touched:
        return read_current(spark, table_dir, updates.schema)

    values = [c for c in updates.columns if c not in keys]
    before = _read_buckets(spark, table_dir, [folders[b] for b in touched if b in folders],
                           updates.schema)
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    # Rebalancing gathers a small bucket in one file and lets several tasks
    # write a large one.
    merged = (before.unionByName(updates).withColumn(BUCKET, bucket_of)
              .groupBy(BUCKET, *keys)
              .agg(F.max_by(F.struct(*values), rank).alias("_v"))
              .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], BUCKET)
              .hint("rebalance", BUCKET))
    folder = f"v{version + 1:08d}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{_root(table_dir)}/{folder}")
    lines = [(version + 1, n, b, f"{folder}/{BUCKET}={b}") for b in touched]
    (spark.createDataFrame(lines, MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{_root(table_dir)}/{MANIFEST}"))
    return read_current(spark, table_dir, updates.schema)
