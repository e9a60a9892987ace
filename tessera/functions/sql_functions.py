"""Functions registered for use in SQL text.

``getyear`` comes in two forms. The SQL form is a SQL function whose body
Catalyst inlines, so it runs in the JVM inside generated code and works in
SELECT, WHERE and GROUP BY alike. The Python form is an Arrow-batched UDF for
logic that cannot be written as an expression; it is the slow path and is
kept only to show how such a function plugs into SQL.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def register_year_functions(spark: SparkSession) -> None:
    """Register ``getyear`` (last two characters of a date) and
    ``getyear_after_slash`` (text after the last ``/``) as SQL functions."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION getyear(date STRING) "
              "RETURNS STRING RETURN right(date, 2)")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION getyear_after_slash(date STRING) "
              "RETURNS STRING RETURN substring_index(date, '/', -1)")


def _last_two(dates):
    return dates.str[-2:]


def register_python_year_function(spark: SparkSession, name: str = "py_getyear") -> None:
    """Register a vectorised Python ``getyear`` for SQL (Arrow batches)."""
    udf = F.pandas_udf(_last_two, "string")
    spark.udf.register(name, udf)
