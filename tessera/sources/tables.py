"""Reading the input tables.

Tables are Parquet, one dataset per name under a base folder. Reads always use
the declared schema, so Catalyst prunes columns and pushes filters into the
Parquet scan (``ReadSchema`` and ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.schemas import TABLES, schema_of


def table_path(base_dir: str, table: str) -> str:
    """Where ``table`` lives under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def file_schema(spark: SparkSession, base_dir: str, table: str) -> StructType:
    """The schema that the files of ``table`` have themselves."""
    return spark.read.parquet(table_path(base_dir, table)).schema


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``base_dir`` with its declared schema.

    A file without a declared column, or with another type for it, is an
    error: Spark would read such a column as null.
    """
    if table not in TABLES:
        raise KeyError(f"unknown table {table!r}; known: {', '.join(TABLES)}")
    declared = schema_of(table)
    found = {f.name: f.dataType for f in file_schema(spark, base_dir, table)}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in declared if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"table {table} lacks the declared columns {', '.join(wrong)}; it has "
                         + ", ".join(f"{n} {t.simpleString()}" for n, t in found.items()))
    return spark.read.schema(declared).parquet(table_path(base_dir, table))


def read_stream_table(spark: SparkSession, path: str, table: str,
                      max_files_per_trigger: int | None = None,
                      file_pattern: str | None = None) -> DataFrame:
    """Read the Parquet files under ``path`` as an append-only stream.

    New files dropped into the folder arrive as new micro-batches; the stream
    checkpoint remembers which files were read, so a restart neither rereads
    nor skips any.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path)


def register_views(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = TABLES) -> None:
    """Register each table as a temporary view under its own name, for SQL."""
    for table in tables:
        read_table(spark, base_dir, table).createOrReplaceTempView(table)


def run_sql(spark: SparkSession, base_dir: str, text: str, args: dict | None = None,
            tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Run SQL text over the tables under ``base_dir``, each named after itself.

    ``args`` binds named parameters (``:name`` in the text), so values never
    have to be pasted into the SQL string.
    """
    register_views(spark, base_dir, tables)
    return spark.sql(text, args=args or None)
