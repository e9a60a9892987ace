"""Generic relational building blocks shared by every workload.

All of them are plain DataFrame expressions, so Catalyst plans them: counts
become a partial (map-side) aggregate, an exchange and a final aggregate;
``orderBy(...).limit(k)`` becomes a ``TakeOrderedAndProject`` that keeps only
k rows per task; global scalars become scalar subqueries evaluated once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, new_work_dir


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of rows, repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key; a null key is a group of its own."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def order_by_count(df: DataFrame, keys: str | Sequence[str], name: str) -> DataFrame:
    """Largest count first, ties by ascending key with nulls last."""
    return df.orderBy(F.desc(name), *[F.asc_nulls_last(k) for k in _cols(keys)])


def top_k_by_count(df: DataFrame, keys: str | Sequence[str], k: int,
                   name: str = "count") -> DataFrame:
    """The k keys with the most rows, busiest first (ties by key, nulls last).

    Planned as partial aggregate, exchange, final aggregate and a bounded
    top-k, so no task ever holds more than k candidate rows for the sort.
    """
    return order_by_count(count_by(df, keys, name), keys, name).limit(k)


def top_k_by_count_sql(spark: SparkSession, df: DataFrame, key: str, k: int,
                       name: str = "count") -> DataFrame:
    """:func:`top_k_by_count` asked as Spark SQL text.

    The column name is bound with ``IDENTIFIER`` and k as a parameter, so no
    value is pasted into the SQL; Catalyst plans it exactly like the
    DataFrame form.
    """
    return spark.sql(
        "SELECT IDENTIFIER(:key), count(*) AS IDENTIFIER(:name) FROM {table} "
        "GROUP BY IDENTIFIER(:key) "
        "ORDER BY IDENTIFIER(:name) DESC, IDENTIFIER(:key) ASC NULLS LAST LIMIT :k",
        args={"key": key, "name": name, "k": int(k)}, table=df)


def group_size_stats(df: DataFrame, keys: str | Sequence[str], prefix: str = "",
                     include_avg: bool = True) -> DataFrame:
    """One row: smallest, mean and largest number of rows per key group."""
    sizes = count_by(df, keys, "_n")
    aggs = [F.min("_n").alias(f"{prefix}min_count"), F.max("_n").alias(f"{prefix}max_count")]
    if include_avg:
        aggs.append(F.avg("_n").alias(f"{prefix}avg_count"))
    return sizes.agg(*aggs)


def describe_column(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of one column.

    Numbers, not the strings ``DataFrame.describe`` returns; the standard
    deviation divides by n - 1 and is null for fewer than two rows.
    """
    p = f"{prefix if prefix is not None else column}_"
    c = F.col(column)
    return df.agg(F.count(F.lit(1)).alias(f"{p}count"), F.avg(c).alias(f"{p}mean"),
                  F.stddev_samp(c).alias(f"{p}stddev"), F.min(c).alias(f"{p}min"),
                  F.max(c).alias(f"{p}max"))


def distinct_values(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Each distinct value (or combination) once; null is a value of its own."""
    return df.select(*_cols(keys)).distinct()


def scalar(one_row: DataFrame) -> Column:
    """Use a one-row, one-column aggregate as a column of another query.

    Spark runs it once as a scalar subquery and inlines the value, so it
    neither joins nor repeats work per row.
    """
    return one_row.scalar()


def group_values(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Each key with all of its values (repeats kept), sorted ascending."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def lookup(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
           how: str = "left") -> DataFrame:
    """Attach dimension columns to ``df`` by key.

    No broadcast hint: with AQE the dimension is broadcast only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and a
    large dimension falls back to a shuffle join.
    """
    if left_key == right_key:
        return df.join(dim, left_key, how)
    return df.join(dim, df[left_key] == dim[right_key], how).drop(dim[right_key])


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def preview_rows(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """The first n rows, in a total order when one is given."""
    return (df.orderBy(*order) if order else df).limit(n)


@contextmanager
def cached(df: DataFrame,
           level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` stored while several actions reuse it, then release it.

    Memory-and-disk storage spills instead of failing when the table does not
    fit, and a lost block is recomputed from the plan.
    """
    stored = df.persist(level)
    try:
        yield stored
    finally:
        stored.unpersist()


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared work folder and read it back.

    Used for results that are read several times and joined: unlike a
    checkpoint, the written table has its real size, from which Spark decides
    whether to broadcast it, and column metadata stays.
    """
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a checkpoint in the
    shared checkpoint folder.

    Used where a result is read several times (a loop round, a dictionary)
    and must not be recomputed, or must not change between reads. An eager
    checkpoint runs a single job that computes the rows and writes them, so
    nothing is computed twice and no cache is needed.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
