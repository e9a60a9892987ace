"""Describing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.schemas import TABLES
from tessera.sources.tables import file_schema

SCHEMA_REPORT_COLUMNS = "table_name STRING, position INT, column_name STRING, data_type STRING"


def table_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per column of every input table: table, 1-based position,
    name and Spark type name, as the files have them.
    """
    rows = []
    for table in TABLES:
        schema = file_schema(spark, base_dir, table)
        rows += [(table, i + 1, f.name, f.dataType.simpleString())
                 for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_REPORT_COLUMNS)


TABLE_SCHEMA_REPORT_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('bids', 'incidents', 'address_categories', 'address_districts',
                     'flights', 'movies', 'ratings', 'user_lines')
"""
