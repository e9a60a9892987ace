"""Loading the raw user profile file.

Lines look like ``user_id::gender::age::occupation::zip``. The load keeps
the distinct valid records as the users table and sends every invalid line,
unchanged and once per occurrence, to a quarantine table next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import cached
from tessera.session import new_work_dir
from tessera.sources.lines import USER_FIELDS, parse_user_lines, split_fields
from tessera.sources.tables import read_table


class InvalidLinesError(ValueError):
    """A strict load met at least one invalid line."""


def user_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw lines of the user profile file."""
    return read_table(spark, base_dir, "user_lines")


def user_line_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw line with its ``::``-separated pieces, empty ones kept."""
    lines = user_lines(spark, base_dir)
    return lines.select("line", split_fields("line", "::").alias("fields"))


USER_LINE_FIELDS_SQL = """
SELECT line, string_split(line, '::') AS fields FROM user_lines
"""


def load_users(spark: SparkSession, base_dir: str, out_dir: str,
               strict: bool = False) -> DataFrame:
    """Parse, validate and write ``out_dir/users`` and ``out_dir/quarantine``.

    In strict mode any invalid line fails the load before anything is
    written. Returns the users table read back from ``out_dir/users``.
    """
    root = out_dir.rstrip("/")
    with cached(parse_user_lines(user_lines(spark, base_dir))) as parsed:
        invalid = parsed.where(~F.col("valid")).select("line")
        if strict and not invalid.isEmpty():
            raise InvalidLinesError(f"invalid user lines in {base_dir}; nothing written")
        users = parsed.where("valid").select(*USER_FIELDS).distinct()
        users.write.mode("errorifexists").parquet(f"{root}/users")
        invalid.write.mode("errorifexists").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/users")


def users_validated_load(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         strict: bool = False) -> DataFrame:
    """:func:`load_users`, by default into a new shared folder."""
    return load_users(spark, base_dir, out_dir or new_work_dir(spark, "users-load"), strict)


USERS_VALIDATED_LOAD_SQL = r"""
WITH t AS (
  SELECT string_split(regexp_replace(line, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '::') AS f
  FROM user_lines)
SELECT DISTINCT CAST(f[1] AS BIGINT) AS user_id, f[2] AS gender, CAST(f[3] AS INTEGER) AS age,
       CAST(f[4] AS INTEGER) AS occupation, f[5] AS zip
FROM t
WHERE len(f) = 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND f[2] <> ''
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
"""
