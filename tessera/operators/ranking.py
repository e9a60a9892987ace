"""Dense 0-based codes for the distinct values of each group, computed
without putting a whole group in one task.

The distinct (group, value) rows are range-partitioned on (group, value), so
every partition holds an ordered, disjoint slice and a large group spreads
over many partitions. Each row's position inside its slice comes from a
window over that slice only; the slice sizes form a table of at most
(partitions x groups) rows, whose running sums give each slice's offset. The
code is offset + position. The slicing is checkpointed before it is used
twice, since range bounds come from a sample and must not be drawn again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import materialise


def dense_codes(spark: SparkSession, values: DataFrame, group: str, value: str,
                code: str = "code", partitions: int | None = None) -> DataFrame:
    """``(group, value, code)`` for distinct, non-null ``values`` rows.

    ``code`` is the 0-based position of ``value`` among its group's values
    in ascending order.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = (values.select(group, value).where(F.col(value).isNotNull()).distinct()
              .repartitionByRange(n, group, value)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.row_number().over(
                  Window.partitionBy("_slice", group).orderBy(value)) - 1))
    sliced = materialise(spark, slices)
    sizes = sliced.groupBy("_slice", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", group,
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (sliced.join(offsets, ["_slice", group])
            .select(group, value, (F.col("_offset") + F.col("_pos")).cast("int").alias(code)))
