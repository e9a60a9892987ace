"""Delimited text: splitting raw lines into typed records.

Raw files have no header, no quoting and no null marker; a field is whatever
lies between two separators. Splitting happens in the JVM (``split`` with the
separator quoted as a literal), and typing uses ANSI casts, so a bad number
fails the job instead of becoming null. Lines can also be routed: valid ones
to the table, the rest unchanged to a quarantine output.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.schemas import schema_of

# Surrounding white space removed from a raw line before it is split.
_SURROUNDING_SPACE = r"^[ \t\r\n\f]+|[ \t\r\n\f]+$"
# A base-10 integer field: optional sign, then digits only.
_INTEGER = r"^[+-]?[0-9]+$"


def literal_separator(sep: str) -> str:
    """A Java regex matching ``sep`` literally."""
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


def split_fields(line: Column | str, sep: str) -> Column:
    """Split a line on a literal separator, keeping empty and trailing pieces."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, literal_separator(sep), -1)


def strip_line(line: Column | str) -> Column:
    """The line without surrounding spaces, tabs, carriage returns or newlines."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, _SURROUNDING_SPACE, "")


def is_integer_text(field: Column, cast_type: str) -> Column:
    """True when ``field`` is a base-10 integer that fits ``cast_type``."""
    return field.rlike(_INTEGER) & field.try_cast(cast_type).isNotNull()


def _record_check(fields: Column, schema: StructType, optional: Collection[str] | None) -> Column:
    """True when ``fields`` has the schema's field count and every numeric
    field converts to its type. Given ``optional`` columns, only these may be empty."""
    ok = F.size(fields) == len(schema.fields)
    for i, field in enumerate(schema.fields):
        piece = F.try_element_at(fields, F.lit(i + 1))
        type_name = field.dataType.simpleString()
        fits = F.lit(True) if type_name == "string" else piece.try_cast(type_name).isNotNull()
        if optional is not None:
            fits = fits | (piece == "") if field.name in optional else fits & (piece != "")
        ok = ok & fits
    return F.coalesce(ok, F.lit(False))


def _typed(fields: Column, schema: StructType, optional: Collection[str] | None) -> list[Column]:
    pieces = [F.try_element_at(fields, F.lit(i + 1)) for i in range(len(schema.fields))]
    return [(piece if optional is None else F.nullif(piece, F.lit(""))).cast(f.dataType).alias(f.name)
            for piece, f in zip(pieces, schema.fields)]


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str,
                   strict: bool = True) -> DataFrame:
    """Read headerless text with one record per line into ``schema``.

    A line must split into exactly as many fields as the schema has, and
    numeric fields must convert. With ``strict`` (the default) any other line
    fails the read. The check is a filter that raises, not a projection, so
    it runs even when a later ``select`` or ``count`` needs no column at all.
    Without ``strict`` bad lines are dropped; use :func:`route_delimited` to
    keep them.
    """
    if not strict:
        return route_delimited(spark, path, schema, sep)[0]
    lines = spark.read.text(path).select(split_fields("value", sep).alias("_f"), "value")
    checked = lines.where(F.when(_record_check(F.col("_f"), schema, None), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed line: "), F.col("value")))))
    return checked.select(*_typed(F.col("_f"), schema, None))


def route_delimited(spark: SparkSession, path: str, schema: StructType, sep: str,
                    optional: Collection[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split text lines into (typed valid records, unchanged invalid lines).

    A line is valid when it has the schema's field count and every numeric
    field converts; invalid lines come back in a ``line`` column, once per
    occurrence. With ``optional``, an empty field means null and is valid
    only in these columns.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"),
                                         split_fields("value", sep).alias("_f"))
    tagged = lines.withColumn("_ok", _record_check(F.col("_f"), schema, optional))
    valid = tagged.where("_ok").select(*_typed(F.col("_f"), schema, optional))
    invalid = tagged.where(~F.col("_ok")).select("line")
    return valid, invalid


# Field separators of the tables' delimited text form: comma-separated bid,
# incident, address and flight files; double-colon movie and rating files.
TEXT_SEPARATORS = {
    "bids": ",", "incidents": ",", "address_categories": ",", "address_districts": ",",
    "flights": ",", "movies": "::", "ratings": "::",
}


def read_text_table(spark: SparkSession, path: str, table: str,
                    strict: bool = True) -> DataFrame:
    """Read ``table`` from its delimited text form with the declared schema.

    The text has no quoting, so a comma inside a comma-separated field (an
    incident resolution such as ``ARREST, BOOKED``) makes the line invalid:
    it fails a strict read and is dropped otherwise (see
    :func:`route_delimited` to keep such lines).
    """
    return read_delimited(spark, path, schema_of(table), TEXT_SEPARATORS[table], strict)


# --- user profile lines --------------------------------------------------------------

USER_FIELDS = ("user_id", "gender", "age", "occupation", "zip")


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user_id::gender::age::occupation::zip`` lines.

    Returns the input ``line`` unchanged, the typed fields and ``valid``. A
    line is valid when, after removing surrounding white space, it has exactly
    five ``::``-separated fields, user id, age and occupation are base-10
    integers and gender is not empty; zip stays text so leading zeros survive.
    """
    fields = split_fields(strip_line("line"), "::")
    # try_element_at gives null past the end, so short lines never fail here.
    f = [F.try_element_at(fields, F.lit(i + 1)) for i in range(5)]
    valid = ((F.size(fields) == 5)
             & is_integer_text(f[0], "bigint")
             & (f[1] != "")
             & is_integer_text(f[2], "int")
             & is_integer_text(f[3], "int"))
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(
        "line",
        F.when(valid, f[0].try_cast("bigint")).alias("user_id"),
        F.when(valid, f[1]).alias("gender"),
        F.when(valid, f[2].try_cast("int")).alias("age"),
        F.when(valid, f[3].try_cast("int")).alias("occupation"),
        F.when(valid, f[4]).alias("zip"),
        valid.alias("valid"),
    )


def valid_users(lines: DataFrame) -> DataFrame:
    """Distinct typed user records from the valid lines."""
    return (parse_user_lines(lines).where("valid")
            .select(*USER_FIELDS).distinct())
