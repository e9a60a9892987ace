"""Input tables and intermediate tables of the text operators.

Intermediate tables are written as Parquet to the folder that all executors
share, so a lost executor never costs an earlier stage, later plans start from
known sizes, and a stage's files can go once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_input(spark: SparkSession, base_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one input table."""
    return spark.read.parquet(f"{base_dir}/{table}.parquet").select(*columns)


class Stages:
    """The intermediate tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self._paths: dict[int, str] = {}
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table.

        Spark deletes the shuffle files as soon as the table is written, rather
        than when the garbage collector finds their plans unused.
        """
        self._count += 1
        path = f"{self.root}/{self._count}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this run saved and needs no more."""
        jvm = self.spark._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(stages: Stages, links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    ``links`` has the columns ``a`` and ``b`` (any direction, repeats allowed,
    no nulls); the result has ``node`` and ``root``. Each round links the larger
    neighbours of every node, and then the smaller ones, to the smallest of
    them. Every link becomes one link, so their number never grows, and the
    number of rounds is logarithmic. A round takes two shuffles.
    """
    near = Window.partitionBy("a").orderBy("b")

    def round_of(edges: DataFrame) -> DataFrame:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        larger = (both.withColumn("least", F.least("a", F.first("b").over(near))).filter("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")))
        return (larger.withColumn("least", F.first("b").over(near)).withColumn("before", F.lag("b").over(near))
                .filter("before IS NULL OR before <> b")
                .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                        F.col("least").alias("b")))

    edges, saved, state = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None, None
    edges = edges.filter("a <> b")
    while True:
        following = stages.save(round_of(round_of(edges)))
        if saved is not None:
            stages.drop(saved)
        edges = saved = following
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    # Settled links lead from every node straight to its root.
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
