"""Address lookups: the categories seen at an address and an address's
districts.

Both files are bags keyed by exact address text (case and a trailing space
count), so an address with m rows on one side and n on the other pairs into
m x n joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.partitioning import hash_layout
from tessera.operators.relational import count_by, group_values
from tessera.operators.skew import salted_join
from tessera.sources.tables import read_table

JOIN_COLUMNS = ("address", "category", "pddistrict")


def address_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The (category, address) lookup."""
    return read_table(spark, base_dir, "address_categories")


def address_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The (district, address) lookup."""
    return read_table(spark, base_dir, "address_districts")


def _address_join(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    # A hot address multiplies on both sides (m x n pairs); the salted join
    # spreads its pairs over many tasks instead of leaving them to one.
    left = address_categories(spark, base_dir)
    right = address_districts(spark, base_dir)
    return salted_join(spark, left, right, "address", how).select(*JOIN_COLUMNS)


def address_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (category row, district row) pair with equal address."""
    return _address_join(spark, base_dir, "inner")


ADDRESS_INNER_JOIN_SQL = """
SELECT c.address, c.category, d.pddistrict
FROM address_categories c JOIN address_districts d ON c.address = d.address
"""


def address_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inner pairs plus every category row with no district (district null)."""
    return _address_join(spark, base_dir, "left")


ADDRESS_LEFT_JOIN_SQL = """
SELECT c.address, c.category, d.pddistrict
FROM address_categories c LEFT JOIN address_districts d ON c.address = d.address
"""


def address_right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inner pairs plus every district row with no category (category null)."""
    return _address_join(spark, base_dir, "right")


ADDRESS_RIGHT_JOIN_SQL = """
SELECT d.address, c.category, d.pddistrict
FROM address_categories c RIGHT JOIN address_districts d ON c.address = d.address
"""


def address_join_partitioned(spark: SparkSession, base_dir: str,
                             partitions: int = 8) -> DataFrame:
    """The inner address join in exactly ``partitions`` partitions, every row
    of an address in one of them.

    The layout is asked for on the join's output: when both inputs of a join
    are shuffles, Spark re-plans them with ``spark.sql.shuffle.partitions``,
    so partitioning the inputs would not fix the count.
    """
    joined = _address_join(spark, base_dir, "inner")
    return hash_layout(joined, partitions, "address").select(*JOIN_COLUMNS)


ADDRESS_JOIN_PARTITIONED_SQL = ADDRESS_INNER_JOIN_SQL


def address_join_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the inner, left and right address joins.

    Never builds the joined rows: each side is first counted per address,
    then one full outer join of the two small count tables gives
    inner = sum(m x n), left = inner + rows whose address has no partner,
    right the same from the other side. A hot address costs one row here.
    """
    m = count_by(address_categories(spark, base_dir), "address", "m")
    n = count_by(address_districts(spark, base_dir), "address", "n")
    pairs = m.join(n, "address", "full")
    inner = F.coalesce(F.sum(F.col("m") * F.col("n")), F.lit(0))
    left_only = F.coalesce(F.sum(F.when(F.col("n").isNull(), F.col("m"))), F.lit(0))
    right_only = F.coalesce(F.sum(F.when(F.col("m").isNull(), F.col("n"))), F.lit(0))
    return pairs.agg(inner.cast("bigint").alias("inner_rows"),
                     (inner + left_only).cast("bigint").alias("left_rows"),
                     (inner + right_only).cast("bigint").alias("right_rows"))


ADDRESS_JOIN_REPORT_SQL = """
SELECT (SELECT count(*) FROM address_categories c JOIN address_districts d
          ON c.address = d.address) AS inner_rows,
       (SELECT count(*) FROM address_categories c LEFT JOIN address_districts d
          ON c.address = d.address) AS left_rows,
       (SELECT count(*) FROM address_categories c RIGHT JOIN address_districts d
          ON c.address = d.address) AS right_rows
"""


def district_address_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district with all addresses of its rows, repeats kept, sorted."""
    return group_values(address_districts(spark, base_dir), "pddistrict", "address", "addresses")


DISTRICT_ADDRESS_LISTS_SQL = """
SELECT pddistrict, list_sort(list(address)) AS addresses
FROM address_districts GROUP BY pddistrict
"""
