"""Police incident reports.

One row per offence; an incident number repeats for each offence it lists.
The report year of a row is the last two characters of its date text, so
``7/9/15`` and ``7/9/2015`` both belong to ``15``. Categories, districts,
addresses and resolutions are compared as exact text: ``burglary`` and
``BURGLARY `` are not ``BURGLARY``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import incident_day, year_after_slash, year_suffix
from tessera.functions.sql_functions import register_year_functions
from tessera.operators.partitioning import (hash_partitioned, partition_profile as profile,
                                            range_partitioned_desc)
from tessera.operators.relational import count_by, distinct_values, order_by_count, top_k_by_count
from tessera.session import new_work_dir
from tessera.sources.sinks import write_json, write_json_lines
from tessera.sources.tables import read_table
from tessera.streaming.running import run_running_aggregate

log = logging.getLogger(__name__)

# Report parameters used when none are given.
DEFAULT_YEAR = "14"
DEFAULT_EXPORT_YEAR = "15"
DEFAULT_CATEGORY = "VANDALISM"
DEFAULT_EXPORT_CATEGORY = "BURGLARY"


def incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incident reports with their declared schema."""
    return read_table(spark, base_dir, "incidents")


# --- top-k by dimension ----------------------------------------------------------------

def top_districts(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k police districts with the most incident rows."""
    return top_k_by_count(incidents(spark, base_dir), "pddistrict", k, "inccount")


TOP_DISTRICTS_SQL = """
SELECT pddistrict, count(*) AS inccount FROM incidents
GROUP BY pddistrict ORDER BY inccount DESC, pddistrict ASC NULLS LAST LIMIT 5
"""


def top_districts_sql(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The same question as :func:`top_districts`, asked in Spark SQL."""
    return spark.sql(
        "SELECT pddistrict, count(*) AS inccount FROM {incidents} GROUP BY pddistrict "
        "ORDER BY inccount DESC, pddistrict ASC NULLS LAST LIMIT {k}",
        incidents=incidents(spark, base_dir), k=int(k))


def top_addresses(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k addresses with the most incident rows."""
    return top_k_by_count(incidents(spark, base_dir), "address", k, "inccount")


TOP_ADDRESSES_SQL = """
SELECT address, count(*) AS inccount FROM incidents
GROUP BY address ORDER BY inccount DESC, address ASC NULLS LAST LIMIT 5
"""


def top_categories(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k incident categories with the most rows."""
    return top_k_by_count(incidents(spark, base_dir), "category", k, "inccount")


TOP_CATEGORIES_SQL = """
SELECT category, count(*) AS inccount FROM incidents
GROUP BY category ORDER BY inccount DESC, category ASC NULLS LAST LIMIT 3
"""


def addresses_by_incident_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every address with its number of incident rows, busiest first."""
    counts = count_by(incidents(spark, base_dir), "address", "inccount")
    return order_by_count(counts, "address", "inccount")


ADDRESSES_BY_INCIDENT_COUNT_SQL = """
SELECT address, count(*) AS inccount FROM incidents
GROUP BY address ORDER BY inccount DESC, address ASC NULLS LAST
"""


def incidents_per_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows per police district (null district is its own row)."""
    return count_by(incidents(spark, base_dir), "pddistrict", "incident_count")


INCIDENTS_PER_DISTRICT_SQL = """
SELECT pddistrict, count(*) AS incident_count FROM incidents GROUP BY pddistrict
"""


def incidents_per_weekday_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows per (day of week, district), to compare weekly patterns."""
    return count_by(incidents(spark, base_dir), ["dayofweek", "pddistrict"], "incident_count")


INCIDENTS_PER_WEEKDAY_DISTRICT_SQL = """
SELECT dayofweek, pddistrict, count(*) AS incident_count FROM incidents
GROUP BY dayofweek, pddistrict
"""


def distinct_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each police district once (null included)."""
    return distinct_values(incidents(spark, base_dir), "pddistrict")


DISTINCT_DISTRICTS_SQL = """
SELECT DISTINCT pddistrict FROM incidents
"""


def incident_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct incident numbers, categories, districts and resolutions."""
    return incidents(spark, base_dir).agg(
        F.countDistinct("incidentnum").alias("incidents"),
        F.countDistinct("category").alias("categories"),
        F.countDistinct("pddistrict").alias("districts"),
        F.countDistinct("resolution").alias("resolutions"))


INCIDENT_DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT incidentnum) AS incidents, count(DISTINCT category) AS categories,
       count(DISTINCT pddistrict) AS districts, count(DISTINCT resolution) AS resolutions
FROM incidents
"""


# --- years ---------------------------------------------------------------------------------

def incident_year_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct date text with both year forms: its last two characters
    and the text after its last slash."""
    dates = distinct_values(incidents(spark, base_dir), "date")
    return dates.select("date", year_suffix("date").alias("year_suffix"),
                        year_after_slash("date").alias("year_after_slash"))


INCIDENT_YEAR_FORMS_SQL = """
SELECT date, right(date, 2) AS year_suffix,
       string_split(date, '/')[-1] AS year_after_slash
FROM (SELECT DISTINCT date FROM incidents) AS d
"""


def incidents_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per two-character report year, largest first.

    Asked in SQL through the registered ``getyear`` function, which Catalyst
    inlines into the aggregate, so it costs the same as the column form.
    """
    register_year_functions(spark)
    return spark.sql(
        "SELECT getyear(date) AS year, count(incidentnum) AS countbyyear FROM {incidents} "
        "GROUP BY getyear(date) ORDER BY countbyyear DESC, year ASC",
        incidents=incidents(spark, base_dir))


INCIDENTS_PER_YEAR_SQL = """
SELECT right(date, 2) AS year, count(incidentnum) AS countbyyear FROM incidents
GROUP BY right(date, 2) ORDER BY countbyyear DESC, year ASC
"""


def incidents_in_year(spark: SparkSession, base_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Category, address, resolution and date of every incident row of one year."""
    return (incidents(spark, base_dir).where(year_suffix("date") == F.lit(year))
            .select("category", "address", "resolution", "date"))


INCIDENTS_IN_YEAR_SQL = """
SELECT category, address, resolution, date FROM incidents WHERE right(date, 2) = '14'
"""


def incidents_year_category(spark: SparkSession, base_dir: str, year: str = DEFAULT_EXPORT_YEAR,
                            category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The incident rows of one category in one year, each with their number.

    The number is a scalar subquery over the same filtered scan, not a
    window over the whole result, so the rows stay spread over all tasks.
    """
    rows = (incidents(spark, base_dir)
            .where((F.col("category") == F.lit(category)) & (year_suffix("date") == F.lit(year)))
            .select("category", "address", "resolution", "date"))
    matches = rows.agg(F.count(F.lit(1))).scalar()
    return rows.withColumn("match_count", matches)


INCIDENTS_YEAR_CATEGORY_SQL = """
WITH m AS (SELECT category, address, resolution, date FROM incidents
           WHERE right(date, 2) = '15' AND category = 'VANDALISM')
SELECT m.*, (SELECT count(*) FROM m) AS match_count FROM m
"""


# --- partition layout ------------------------------------------------------------------------

def incidents_hash_partitioned(spark: SparkSession, base_dir: str,
                               partitions: int = 10) -> DataFrame:
    """Incident rows per district, delivered in exactly ``partitions``
    hash partitions with each district in one.

    Counted first (partial aggregation shrinks the data to one row per
    district), then the small result is hash-partitioned.
    """
    counts = count_by(incidents(spark, base_dir), "pddistrict", "incident_count")
    return hash_partitioned(counts, partitions, "pddistrict")


def incidents_range_partitioned(spark: SparkSession, base_dir: str,
                                partitions: int = 4) -> DataFrame:
    """Rows per address laid out in descending, non-overlapping count ranges
    over at most ``partitions`` partitions, sorted within each."""
    counts = count_by(incidents(spark, base_dir), "address", "inccount")
    return range_partitioned_desc(counts, partitions, "inccount", "address")


def partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the incident rows are spread over the partitions of the scan."""
    return profile(incidents(spark, base_dir))


# --- whole jobs -----------------------------------------------------------------------------

def export_top_resolutions(spark: SparkSession, base_dir: str, out_dir: str,
                           k: int = 10) -> DataFrame:
    """Write the k commonest resolutions with their counts to ``out_dir``, one
    JSON object per line; return what was written.

    ``out_dir`` must be a new folder: earlier output is never deleted, so each
    run writes its own folder (by default a new one in the shared work folder).
    """
    top = top_k_by_count(incidents(spark, base_dir), "resolution", k, "inccount")
    write_json_lines(top, out_dir)
    written = spark.read.schema("resolution STRING, inccount BIGINT").json(out_dir)
    return order_by_count(written, "resolution", "inccount")


def top_resolutions_export(spark: SparkSession, base_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """:func:`export_top_resolutions`, by default into a new shared folder."""
    return export_top_resolutions(spark, base_dir,
                                  out_dir or new_work_dir(spark, "top-resolutions"))


TOP_RESOLUTIONS_EXPORT_SQL = """
SELECT resolution, count(*) AS inccount FROM incidents
GROUP BY resolution ORDER BY inccount DESC, resolution ASC NULLS LAST LIMIT 10
"""


def export_category_year(spark: SparkSession, base_dir: str, out_dir: str,
                         category: str = DEFAULT_EXPORT_CATEGORY,
                         year: str = DEFAULT_EXPORT_YEAR,
                         report_dir: str | None = None) -> DataFrame:
    """The incident report job.

    Reports the three commonest categories (logged, and written as JSON to
    ``report_dir`` when given), then writes address, resolution, date and time
    of every row of ``category`` in ``year`` as JSON to ``out_dir``, a new
    folder (earlier output is never deleted). Returns the rows read back from
    ``out_dir``.
    """
    table = incidents(spark, base_dir)
    top3 = top_k_by_count(table, "category", 3, "inccount")
    if report_dir:
        write_json(top3, report_dir)
        top3 = spark.read.schema("category STRING, inccount BIGINT").json(report_dir)
    # Three rows: the report itself, for the job log.
    log.info("top categories: %s", [tuple(r) for r in top3.collect()])
    rows = (table.where((F.col("category") == F.lit(category))
                        & (year_suffix("date") == F.lit(year)))
            .select("address", "resolution", "date", "time"))
    write_json(rows, out_dir)
    return spark.read.schema("address STRING, resolution STRING, date STRING, time STRING") \
        .json(out_dir)


def incident_burglary_export(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """:func:`export_category_year` for burglaries in ``15``, by default into
    a new shared folder."""
    folder = out_dir or new_work_dir(spark, "burglary-export")
    return export_category_year(spark, base_dir, folder, report_dir=f"{folder}-top-categories")


INCIDENT_BURGLARY_EXPORT_SQL = """
SELECT address, resolution, date, time FROM incidents
WHERE category = 'BURGLARY' AND right(date, 2) = '15'
"""


def incident_daily_district_stream(spark: SparkSession, base_dir: str,
                                   source: str | None = None,
                                   work_dir: str | None = None) -> DataFrame:
    """Incidents per day and district over the incident log read as a stream.

    The day is the report date read as month/day/year. Late reports are
    counted into their own day however late they arrive.
    """
    return run_running_aggregate(
        spark, base_dir, "incidents", keys=["day", "pddistrict"],
        aggregates=[F.count(F.lit(1)).alias("incident_count")],
        derive=lambda s: s.select(incident_day("date").alias("day"), "pddistrict"),
        source=source, work_dir=work_dir or new_work_dir(spark, "incident-stream"))


INCIDENT_DAILY_DISTRICT_STREAM_SQL = """
SELECT CAST(make_date(CAST(CASE WHEN length(split_part(date, '/', 3)) = 2
                               THEN '20' || split_part(date, '/', 3)
                               ELSE split_part(date, '/', 3) END AS INTEGER),
                      CAST(split_part(date, '/', 1) AS INTEGER),
                      CAST(split_part(date, '/', 2) AS INTEGER)) AS DATE) AS day,
       pddistrict, count(*) AS incident_count
FROM incidents GROUP BY 1, 2
"""
