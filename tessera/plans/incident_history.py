"""The incident log as a clean table, and the weeks in which offences surge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import incident_day
from tessera.operators.relational import materialise
from tessera.session import new_work_dir
from tessera.sources.sinks import write_parquet_new
from tessera.sources.tables import read_table

CLEAN_COLUMNS = ["pdid", "incidentnum", "category", "description", "date", "time", "pddistrict", "resolution",
                 "address", "x", "y"]
# Coordinates written for an unknown place.
UNKNOWN_X, UNKNOWN_Y = -120.5, 90.0
USUAL_WEEKS = 8
LEAST_SURGE = 5


def one_spelling(category: str) -> Column:
    """The category in capitals, without white space around it."""
    return F.upper(F.regexp_replace(category, r"^\s+|\s+$", ""))


def load_clean_incidents(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the clean incident table and the rows that have no readable date.

    ``out_dir/incidents`` has one row per offence id, real dates, one spelling
    per category and null for unknown places. It has a folder per year, so that
    :func:`read_clean_incidents` opens only the years asked for.
    ``out_dir/quarantine`` gets every row whose date isn't a calendar date, as it
    came. Neither folder may exist yet.
    """
    log = read_table(spark, base_dir, "incidents")
    day = incident_day("date")
    unknown = F.coalesce((F.col("x") == UNKNOWN_X) & (F.col("y") == UNKNOWN_Y), F.lit(False))
    place = {c: F.when(~unknown, F.col(c)) for c in ("x", "y")}
    rows = log.where(day.isNotNull()).withColumns({"date": day, "category": one_spelling("category"), **place})
    # Copies of an offence are equal; the smallest row is the same in every run anyway.
    others = [c for c in CLEAN_COLUMNS if c != "pdid"]
    clean = rows.groupBy("pdid").agg(F.min(F.struct(*others)).alias("row")).select("pdid", "row.*")
    write_parquet_new(clean.select(*CLEAN_COLUMNS, F.year("date").alias("year")), f"{out_dir}/incidents", ["year"])
    write_parquet_new(log.where(day.isNull()), f"{out_dir}/quarantine")
    return read_clean_incidents(spark, out_dir)


def read_clean_incidents(spark: SparkSession, out_dir: str, year: int | None = None) -> DataFrame:
    """The clean table, or one year of it without reading the others."""
    table = spark.read.parquet(f"{out_dir}/incidents")
    return (table if year is None else table.where(F.col("year") == year)).select(*CLEAN_COLUMNS)


def incidents_clean_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """:func:`load_clean_incidents`, by default into a new shared folder."""
    return load_clean_incidents(spark, base_dir, out_dir or new_work_dir(spark, "clean-incidents"))


_DAY = """CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})') THEN
  TRY_CAST(concat_ws('-', CASE WHEN length(split_part(date, '/', 3)) = 2 THEN '20' ELSE '' END || split_part(date, '/', 3),
                     split_part(date, '/', 1), split_part(date, '/', 2)) AS DATE) END AS DATE)"""
_CATEGORY = r"upper(regexp_replace(category, '^\s+|\s+$', '', 'g'))"
INCIDENTS_CLEAN_LOAD_SQL = f"""
WITH d AS (SELECT DISTINCT pdid, incidentnum, {_CATEGORY} AS category, description, {_DAY} AS date, time, pddistrict,
                  resolution, address, CASE WHEN x = -120.5 AND y = 90 THEN NULL ELSE x END AS x,
                  CASE WHEN x = -120.5 AND y = 90 THEN NULL ELSE y END AS y FROM incidents)
SELECT * FROM d WHERE date IS NOT NULL
"""


def incident_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offences per district, category and week, marked where they far exceed the weeks before.

    Every (district, category) that occurs has a row for each week between the first
    and the last date of the log. A week is a surge with at least 5 offences
    and more than twice the mean of the 8 weeks before. The log shrinks to weekly counts
    first; quiet weeks join them as counts of 0, without a join.
    """
    pair = ["pddistrict", "category"]
    day = incident_day("date")
    offences = (read_table(spark, base_dir, "incidents").where(day.isNotNull())
                .select("pdid", "pddistrict", one_spelling("category").alias("category"),
                        F.trunc(day, "week").alias("week")).distinct())
    counts = materialise(spark, offences.groupBy(*pair, "week").agg(F.count(F.lit(1)).alias("offences")))
    first, last = (counts.agg(f("week")).scalar() for f in (F.min, F.max))
    quiet = counts.select(*pair).distinct().select(
        *pair, F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week"), F.lit(0).alias("offences"))
    weeks = counts.unionByName(quiet).groupBy(*pair, "week").agg(F.sum("offences").alias("offences"))
    before = Window.partitionBy(*pair).orderBy("week").rowsBetween(-USUAL_WEEKS, -1)
    usual = F.when(F.count("*").over(before) == USUAL_WEEKS, F.avg("offences").over(before))
    surge = (F.col("offences") >= LEAST_SURGE) & (F.col("offences") > 2 * F.col("usual"))
    return weeks.withColumn("usual", usual).select(*pair, "week", "offences", "usual",
                                                   F.coalesce(surge, F.lit(False)).alias("surge"))


INCIDENT_SURGES_SQL = f"""
WITH o AS (SELECT DISTINCT pdid, pddistrict, {_CATEGORY} AS category, {_DAY} AS day FROM incidents),
c AS (SELECT pddistrict, category, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS n
      FROM o WHERE day IS NOT NULL GROUP BY ALL),
w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS)) AS DATE) AS week FROM c),
g AS (SELECT p.pddistrict, p.category, w.week, coalesce(c.n, 0) AS offences
      FROM (SELECT DISTINCT pddistrict, category FROM c) p CROSS JOIN w
      LEFT JOIN c ON c.pddistrict IS NOT DISTINCT FROM p.pddistrict AND c.category = p.category AND c.week = w.week),
u AS (SELECT *, CASE WHEN count(*) OVER b = 8 THEN avg(offences) OVER b END AS usual FROM g
      WINDOW b AS (PARTITION BY pddistrict, category ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT pddistrict, category, week, offences, usual, coalesce(offences >= 5 AND offences > 2 * usual, false) AS surge FROM u
"""
