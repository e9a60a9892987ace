"""Running aggregates over a table read as an append-only stream.

A streaming ``groupBy().agg()`` keeps one running aggregate per key in the
state store, partitioned by key across ``spark.sql.shuffle.partitions``
tasks. There is no watermark: no row is ever dropped as late, whatever order
files or rows arrive in.

Each micro-batch emits only the keys it changed (update mode), with their
full running values. A ``foreachBatch`` sink appends them to a change table
partitioned by batch id; nothing is ever overwritten or deleted. A batch
replayed after a failure recomputes the same values from the checkpointed
state and appends them again under the same batch id, and since the current
result takes, for every key, its row from the newest batch, the copy changes
nothing. Together with the stream checkpoint (which files were read, and
the state) this gives exactly-once results across stops and restarts. The current result is the
latest change row of every key, found with one ``max_by`` aggregate; for a
long-running stream, :func:`compact` folds the change table into a base
snapshot so reads stop growing with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.sources.tables import read_stream_table, table_path

BATCH_COLUMN = "batch_id"


def stream_source(spark: SparkSession, base_dir: str, table: str,
                  source: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``table``: from ``source`` (an arrival folder) when given, else
    from the table's own files under ``base_dir``."""
    if source is not None:
        return read_stream_table(spark, source, table, max_files_per_trigger)
    # As a pattern the path may stand for one file or for a folder of files.
    return read_stream_table(spark, f"{table_path(base_dir, table)[:-1]}[t]", table,
                             max_files_per_trigger)


def start_running_aggregate(spark: SparkSession, base_dir: str, table: str,
                            keys: Sequence[str], aggregates: Sequence[Column], work_dir: str,
                            source: str | None = None,
                            derive: Callable[[DataFrame], DataFrame] | None = None,
                            max_files_per_trigger: int | None = None,
                            every_seconds: float | None = None) -> StreamingQuery:
    """Start the running aggregate and return its ``StreamingQuery``.

    With ``every_seconds`` the query keeps running, picking up new files at
    that interval, until it is stopped; without it, it processes the files
    available now and ends. ``work_dir`` holds the checkpoint and the change
    table; starting again with the same ``work_dir`` resumes where the last
    run stopped.
    """
    stream = stream_source(spark, base_dir, table, source, max_files_per_trigger)
    if derive is not None:
        stream = derive(stream)
    running = stream.groupBy(*keys).agg(*aggregates)
    changes = changes_dir(work_dir)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
         .write.mode("append").partitionBy(BATCH_COLUMN).parquet(changes))

    writer = (running.writeStream.outputMode("update").foreachBatch(deliver)
              .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint"))
    if every_seconds:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def changes_dir(work_dir: str) -> str:
    """The change table of a stream job's work folder."""
    return f"{work_dir.rstrip('/')}/changes"


def run_running_aggregate(spark: SparkSession, base_dir: str, table: str,
                          keys: Sequence[str], aggregates: Sequence[Column], work_dir: str,
                          source: str | None = None,
                          derive: Callable[[DataFrame], DataFrame] | None = None,
                          finish: Callable[[DataFrame], DataFrame] | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available input file, then return the current result.

    ``derive`` adds computed key columns to the stream; ``finish`` turns the
    stored aggregate columns into the reported ones (for example a sum and a
    count into a mean).
    """
    query = start_running_aggregate(spark, base_dir, table, keys, aggregates, work_dir,
                                    source, derive, max_files_per_trigger)
    query.awaitTermination()
    schema = query_schema(spark, base_dir, table, keys, aggregates, source, derive)
    current = latest_per_key(spark, changes_dir(work_dir), keys, schema)
    return finish(current) if finish is not None else current


def query_schema(spark: SparkSession, base_dir: str, table: str, keys: Sequence[str],
                 aggregates: Sequence[Column], source: str | None,
                 derive: Callable[[DataFrame], DataFrame] | None) -> StructType:
    """The schema of the running aggregate (no data is read)."""
    stream = stream_source(spark, base_dir, table, source)
    if derive is not None:
        stream = derive(stream)
    return stream.groupBy(*keys).agg(*aggregates).schema


# Marker lines of compactions: the last batch each base snapshot covers.
COMPACTIONS = "_compactions"


def _last_compaction(spark: SparkSession, work_dir: str) -> tuple[int, str] | None:
    try:
        marks = spark.read.schema("upto BIGINT, folder STRING").json(
            f"{work_dir.rstrip('/')}/{COMPACTIONS}")
    except AnalysisException:
        return None
    last = marks.orderBy(F.desc("upto")).limit(1).collect()
    return (int(last[0].upto), last[0].folder) if last else None


def latest_per_key(spark: SparkSession, changes: str, keys: Sequence[str],
                   schema: StructType) -> DataFrame:
    """The newest change row of every key (an aggregate, not a window).

    After a :func:`compact`, only the compacted base and the batches after it
    are read; older batch folders are pruned by their ``batch_id``.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    work_dir = changes.rstrip("/").rpartition("/")[0]
    try:
        table = spark.read.parquet(changes)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    mark = _last_compaction(spark, work_dir)
    if mark is not None:
        upto, folder = mark
        base = spark.read.parquet(f"{work_dir}/{folder}").withColumn(BATCH_COLUMN, F.lit(upto))
        table = base.unionByName(table.where(F.col(BATCH_COLUMN) > F.lit(upto)))
    latest = table.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, work_dir: str, keys: Sequence[str],
            schema: StructType) -> int:
    """Fold the change table into a base snapshot of the current rows.

    Writes the current rows to a new folder and records the last batch it
    covers; nothing is deleted. Safe to run while the stream is running: it
    covers only batches already written, and later reads combine the base
    with the batches after it. Returns the covered batch id (-1 if none).
    """
    changes = changes_dir(work_dir)
    try:
        upto = spark.read.parquet(changes).agg(F.max(BATCH_COLUMN)).collect()[0][0]
    except AnalysisException:
        return -1
    if upto is None:
        return -1
    # Only batches up to ``upto`` go into the base, even if more arrive meanwhile.
    values = [f.name for f in schema.fields if f.name not in keys]
    mark = _last_compaction(spark, work_dir)
    table = spark.read.parquet(changes).where(F.col(BATCH_COLUMN) <= F.lit(upto))
    if mark is not None:
        base = spark.read.parquet(f"{work_dir.rstrip('/')}/{mark[1]}").withColumn(
            BATCH_COLUMN, F.lit(mark[0]))
        table = base.unionByName(table.where(F.col(BATCH_COLUMN) > F.lit(mark[0])))
    current = (table.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
                                        .alias("_v"))
               .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))
    folder = f"base-{int(upto):010d}"
    current.write.mode("errorifexists").parquet(f"{work_dir.rstrip('/')}/{folder}")
    (spark.createDataFrame([(int(upto), folder)], "upto BIGINT, folder STRING").coalesce(1)
     .write.mode("append").json(f"{work_dir.rstrip('/')}/{COMPACTIONS}"))
    return int(upto)
