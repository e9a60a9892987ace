"""Loading of delimited text into the typed Parquet tables that the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import OPTIONAL_COLUMNS, schema_of
from tessera.sources.lines import TEXT_SEPARATORS, route_delimited
from tessera.sources.sinks import write_parquet_new


def load_text_table(spark: SparkSession, base_dir: str, table: str, source: str) -> DataFrame:
    """Load a text file or folder as one of the tables, keeping bad lines apart.

    Valid lines become ``<base_dir>/<table>.parquet`` with the table's types,
    empty fields as null. Lines with another number of fields, a number that does
    not convert or an empty field where the table always has a value go
    unchanged to ``<base_dir>/<table>.rejected.parquet``. Neither may exist
    yet. Returns one row with the numbers of ``loaded`` and ``rejected`` lines.
    """
    valid, invalid = route_delimited(spark, source, schema_of(table), TEXT_SEPARATORS[table],
                                     OPTIONAL_COLUMNS[table])
    loaded, rejected = f"{base_dir}/{table}.parquet", f"{base_dir}/{table}.rejected.parquet"
    write_parquet_new(valid, loaded)
    write_parquet_new(invalid, rejected)
    counts = [spark.read.schema(df.schema).parquet(path).agg(F.count("*").alias(name))
              for df, path, name in ((valid, loaded, "loaded"), (invalid, rejected, "rejected"))]
    return counts[0].join(counts[1])
