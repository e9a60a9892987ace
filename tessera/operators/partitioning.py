"""Controlling and measuring how rows are spread over partitions.

Explicit layouts matter when a result feeds a writer or a later join: a hash
layout puts every row of a key in one partition, a range layout puts ordered,
disjoint key ranges in successive partitions. Partition counts asked for with
``repartition(n, ...)`` are kept as asked: AQE only coalesces the partitions
of shuffles it inserted itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Tag each row with the 0-based partition holding it."""
    return df.withColumn(name, F.spark_partition_id())


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition, for partitions holding at least one row."""
    return (df.groupBy(F.spark_partition_id().alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("partition_id"))


def hash_layout(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Exactly ``partitions`` hash partitions; equal keys share a partition."""
    return df.repartition(partitions, *keys)


def hash_partitioned(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """:func:`hash_layout`, each row tagged with its partition id."""
    return with_partition_id(hash_layout(df, partitions, *keys))


def range_partitioned_desc(df: DataFrame, partitions: int, measure: str,
                           *tie_keys: str) -> DataFrame:
    """At most ``partitions`` range partitions of falling ``measure``.

    Partition i holds only values at least as large as partition i + 1, ties
    are split by ``tie_keys`` so no (measure, key) spans two partitions, and
    rows are sorted inside each partition. Bounds come from a sample of the
    data, so partitions are even whatever the distribution.
    """
    order = [F.desc(measure)] + [F.asc(k) for k in tie_keys]
    laid_out = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return with_partition_id(laid_out)


def join_partitioned(left: DataFrame, right: DataFrame, key: str, partitions: int,
                     how: str = "inner") -> DataFrame:
    """Join into exactly ``partitions`` partitions, all rows of a key in one.

    The layout is asked for on the join's output. Asking for it on both
    inputs instead does not hold: when both sides of a join are shuffles,
    Spark re-plans them with ``spark.sql.shuffle.partitions`` partitions.
    """
    return hash_layout(left.join(right, key, how), partitions, key)
