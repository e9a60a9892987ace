"""Equi-joins that spread a hot key over many tasks.

When one key holds a large share of a table, a plain shuffle join sends all
of its rows, and all of its joined pairs, to one task. Here the hot keys are
found first with one aggregate (a key can only be hot if it holds more than
``hot_share`` of the rows, so there are fewer than ``1 / hot_share`` of
them and the list is small by construction). Rows of hot keys on the salted
side get a random salt in ``[0, salts)``; the other side's rows of those keys
are copied once per salt; the join then runs on (key, salt). Every pair still
meets exactly once, so the result is the same bag of rows as the plain join,
only produced by ``salts`` tasks instead of one. Other keys join as usual.

The salted side is the one whose unmatched rows the join keeps (left for a
left join, right for a right join, left for an inner join), so copies of the
other side never produce duplicate unmatched rows. Full outer joins keep both
sides' unmatched rows and are joined without salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALT = "_salt"
# Most salts per hot key by default: each salt copies the other side's rows of
# that key once, so the count is kept small even on clusters with thousands of
# shuffle partitions.
MAX_SALTS = 32


def hot_keys(df: DataFrame, key: str, hot_share: float) -> list:
    """Keys holding more than ``hot_share`` of ``df``'s rows (never null).

    One aggregate: the total is the sum of the per-key counts, so the scalar
    subquery and the filter read the same exchange.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hot = counts.where(F.col(key).isNotNull() & (F.col("_n") > total * F.lit(hot_share)))
    return [r[0] for r in hot.select(key).collect()]


def salted_join(spark: SparkSession, left: DataFrame, right: DataFrame, key: str,
                how: str = "inner", hot_share: float = 0.01, salts: int | None = None,
                seed: int = 11) -> DataFrame:
    """``left.join(right, key, how)`` with hot keys spread over ``salts`` tasks
    (by default the shuffle partition count, at most 32)."""
    if how in ("full", "outer", "full_outer", "fullouter"):
        return left.join(right, key, how)
    n = salts or min(MAX_SALTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    salted_side, copied_side = (right, left) if how in ("right", "right_outer", "rightouter") \
        else (left, right)
    hot = hot_keys(salted_side, key, hot_share)
    if not hot or n <= 1:
        return left.join(right, key, how)
    is_hot = F.col(key).isin(hot)
    cold = left.where(~is_hot | F.col(key).isNull()).join(
        right.where(~is_hot | F.col(key).isNull()), key, how)
    spread = salted_side.where(is_hot).withColumn(
        SALT, F.floor(F.rand(seed) * F.lit(n)).cast("int"))
    copies = copied_side.where(is_hot).withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    if salted_side is left:
        hot_part = spread.join(copies, [key, SALT], how)
    else:
        hot_part = copies.join(spread, [key, SALT], how)
    return cold.unionByName(hot_part.drop(SALT))
