"""Flight punctuality reports and the delay-classification inputs.

A flight is delayed when it left more than 40 minutes late (exactly 40 is on
time). Cancelled flights have no departure time or delay; diverted ones no
arrival. The classifier's eight features are, in order: day of month - 1,
weekday - 1, scheduled departure and arrival (``hhmm``, truncated), carrier
code, scheduled duration, origin code and destination code. Codes are dense,
0-based and alphabetical, fitted on every flight row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import clock_hour, delay_label, truncate_number, uniform_hash
from tessera.operators.ranking import dense_codes
from tessera.operators.relational import saved
from tessera.session import new_work_dir
from tessera.sources.tables import read_table
from tessera.streaming.running import run_running_aggregate

CATEGORY_KINDS = ("carrier", "origin", "dest")
# Feature slots holding categories, and the fixed sizes of the two calendar ones.
CALENDAR_ARITY = {0: 31, 1: 7}
CATEGORY_SLOTS = {"carrier": 4, "origin": 6, "dest": 7}
FEATURE_NAMES = ("day_of_month", "weekday", "crs_departure", "crs_arrival", "carrier_code",
                 "crs_elapsed", "origin_code", "dest_code")
# Share of on-time flights kept when balancing, and the seed of that draw.
ON_TIME_KEEP_FRACTION = 0.15
SAMPLE_SEED = 17


def flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flight records with their declared schema."""
    return read_table(spark, base_dir, "flights")


# --- reports ------------------------------------------------------------------------------

def flight_delay_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flight with a departure-delay and an arrival-delay label."""
    return flights(spark, base_dir).select(
        "carrier", "origin", "dest", "dofm", "crsdeptime", "depdelaymins", "arrdelay",
        delay_label("depdelaymins").alias("dep_label"), delay_label("arrdelay").alias("arr_label"))


FLIGHT_DELAY_LABELS_SQL = """
SELECT carrier, origin, dest, dofm, crsdeptime, depdelaymins, arrdelay,
       CASE WHEN depdelaymins > 40 THEN 1.0 WHEN depdelaymins IS NOT NULL THEN 0.0 END
         AS dep_label,
       CASE WHEN arrdelay > 40 THEN 1.0 WHEN arrdelay IS NOT NULL THEN 0.0 END AS arr_label
FROM flights
"""


def carrier_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier: flights, cancellations, delays over 40 minutes, the
    delayed share of flown flights and the mean departure delay."""
    delayed = F.count_if(F.col("depdelaymins") > F.lit(40.0))
    flown = F.count("depdelaymins")
    return flights(spark, base_dir).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("deptime").isNull()).alias("cancelled"),
        delayed.alias("delayed"),
        F.when(flown > 0, delayed / flown).alias("delayed_share"),
        F.avg("depdelaymins").alias("avg_depdelay"))


CARRIER_DELAY_REPORT_SQL = """
SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE deptime IS NULL) AS cancelled,
       count(*) FILTER (WHERE depdelaymins > 40) AS delayed,
       CASE WHEN count(depdelaymins) > 0
            THEN (count(*) FILTER (WHERE depdelaymins > 40)) / count(depdelaymins) END
         AS delayed_share,
       avg(depdelaymins) AS avg_depdelay
FROM flights GROUP BY carrier
"""


def route_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per directed route (origin, destination): flights, cancellations,
    delays over 40 minutes and mean departure delay, worst mean first."""
    report = flights(spark, base_dir).groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("deptime").isNull()).alias("cancelled"),
        F.count_if(F.col("depdelaymins") > F.lit(40.0)).alias("delayed"),
        F.avg("depdelaymins").alias("avg_depdelay"))
    return report.orderBy(F.desc_nulls_last("avg_depdelay"), "origin", "dest")


ROUTE_DELAY_REPORT_SQL = """
SELECT origin, dest, count(*) AS flights, count(*) FILTER (WHERE deptime IS NULL) AS cancelled,
       count(*) FILTER (WHERE depdelaymins > 40) AS delayed, avg(depdelaymins) AS avg_depdelay
FROM flights GROUP BY origin, dest ORDER BY avg_depdelay DESC NULLS LAST, origin, dest
"""


def origin_delay_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per origin airport: flights that left more than 40 minutes late and
    their share of all such flights, largest share first (ties by origin).

    The total is a scalar subquery over the same counts, so the share needs
    no window over all origins.
    """
    per_origin = flights(spark, base_dir).groupBy("origin").agg(
        F.count_if(F.col("depdelaymins") > F.lit(40.0)).alias("delayed"))
    total = per_origin.agg(F.sum("delayed")).scalar()
    share = F.when(total > 0, F.col("delayed") / total)
    return (per_origin.select("origin", "delayed", share.alias("delay_share"))
            .orderBy(F.desc_nulls_last("delay_share"), "origin"))


ORIGIN_DELAY_SHARE_SQL = """
WITH per_origin AS (
  SELECT origin, count(*) FILTER (WHERE depdelaymins > 40) AS delayed FROM flights GROUP BY origin)
SELECT origin, delayed,
       CASE WHEN (SELECT sum(delayed) FROM per_origin) > 0
            THEN delayed / (SELECT sum(delayed) FROM per_origin) END AS delay_share
FROM per_origin ORDER BY delay_share DESC NULLS LAST, origin
"""


def delay_quantiles_by_carrier_approx(spark: SparkSession, base_dir: str,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per carrier.

    ``percentile_approx`` keeps a bounded quantile summary per carrier in
    each task (rank error at most n / ``accuracy``) and merges summaries in
    the final aggregate, so a carrier with a third of all flights costs no
    more memory than a small one.
    """
    rows = flights(spark, base_dir).where(F.col("depdelaymins").isNotNull())
    q = F.percentile_approx("depdelaymins", [0.5, 0.9], accuracy)
    return rows.groupBy("carrier").agg(q.alias("q")).select(
        "carrier", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def origin_hour_delay_stream(spark: SparkSession, base_dir: str, source: str | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """Flights, delays over 40 minutes and mean departure delay per origin and
    scheduled hour, over the flight log read as a stream."""
    return run_running_aggregate(
        spark, base_dir, "flights", keys=["origin", "hour"],
        aggregates=[F.count(F.lit(1)).alias("flights"),
                    F.count_if(F.col("depdelaymins") > F.lit(40.0)).alias("delayed"),
                    F.sum("depdelaymins").alias("delay_sum"),
                    F.count("depdelaymins").alias("delay_n")],
        derive=lambda s: s.select("origin", clock_hour("crsdeptime").alias("hour"),
                                  "depdelaymins"),
        finish=lambda t: t.select(
            "origin", "hour", "flights", "delayed",
            F.when(F.col("delay_n") > 0, F.col("delay_sum") / F.col("delay_n"))
            .alias("avg_depdelay")),
        source=source, work_dir=work_dir or new_work_dir(spark, "origin-hour-stream"))


ORIGIN_HOUR_DELAY_STREAM_SQL = """
SELECT origin, CAST(floor(crsdeptime / 100) % 24 AS INTEGER) AS hour, count(*) AS flights,
       count(*) FILTER (WHERE depdelaymins > 40) AS delayed, avg(depdelaymins) AS avg_depdelay
FROM flights GROUP BY 1, 2
"""


# --- category codes and features -------------------------------------------------------

def category_codes(spark: SparkSession, flight_rows: DataFrame) -> DataFrame:
    """``(kind, value, code)``: dense 0-based alphabetical codes per kind.

    Distinct values are found by a partial aggregate over the flights; the
    ranking is spread over range partitions (see
    :func:`tessera.operators.ranking.dense_codes`), so no kind's dictionary
    has to fit in one task.
    """
    values = flight_rows.select(F.explode(F.array(
        *[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in CATEGORY_KINDS]
    )).alias("c")).select("c.*")
    return dense_codes(spark, values, "kind", "value")


def flight_category_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of every carrier, origin and destination."""
    return category_codes(spark, flights(spark, base_dir))


FLIGHT_CATEGORY_CODES_SQL = """
WITH v AS (SELECT DISTINCT 'carrier' AS kind, carrier AS value FROM flights
           UNION SELECT DISTINCT 'origin', origin FROM flights
           UNION SELECT DISTINCT 'dest', dest FROM flights)
SELECT kind, value, CAST(dense_rank() OVER (PARTITION BY kind ORDER BY value) - 1 AS INTEGER)
         AS code
FROM v WHERE value IS NOT NULL
"""


def categorical_arity(flight_rows: DataFrame) -> DataFrame:
    """``(slot, arity)`` of the five categorical feature slots."""
    counts = flight_rows.agg(*[F.countDistinct(k).alias(k) for k in CATEGORY_KINDS])
    fixed = [F.struct(F.lit(s).alias("slot"), F.lit(n).cast("bigint").alias("arity"))
             for s, n in CALENDAR_ARITY.items()]
    counted = [F.struct(F.lit(s).alias("slot"), F.col(k).cast("bigint").alias("arity"))
               for k, s in CATEGORY_SLOTS.items()]
    return counts.select(F.explode(F.array(*fixed, *counted)).alias("a")).select("a.*")


def flight_categorical_arity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which feature slots are categorical and how many values each has."""
    return categorical_arity(flights(spark, base_dir))


FLIGHT_CATEGORICAL_ARITY_SQL = """
SELECT * FROM (VALUES (0, 31::BIGINT), (1, 7::BIGINT)) AS t(slot, arity)
UNION ALL SELECT 4, count(DISTINCT carrier) FROM flights
UNION ALL SELECT 6, count(DISTINCT origin) FROM flights
UNION ALL SELECT 7, count(DISTINCT dest) FROM flights
"""


def code_table(spark: SparkSession, flight_rows: DataFrame) -> DataFrame:
    """:func:`category_codes` computed once and saved.

    The three code lookups each read this table filtered by kind; computed
    once, the flights are scanned for dictionaries a single time instead of
    once per kind.
    """
    return saved(spark, category_codes(spark, flight_rows), "category-codes")


def feature_columns(flight_rows: DataFrame, codes: DataFrame):
    """Flights with label, the eight named feature columns and their codes.

    The three code lookups are joins with the saved dictionary, whose size
    Spark knows: a small one is broadcast and the flights are not shuffled.
    """
    rows = flight_rows.where(F.col("depdelaymins").isNotNull())
    for kind in CATEGORY_KINDS:
        dictionary = codes.where(F.col("kind") == F.lit(kind)).select(
            F.col("value").alias(kind), F.col("code").alias(f"{kind}_code"))
        rows = rows.join(dictionary, kind, "left")
    named = [
        (F.col("dofm") - 1).cast("double"), (F.col("dofw") - 1).cast("double"),
        truncate_number("crsdeptime"), truncate_number("crsarrtime"),
        F.col("carrier_code").cast("double"), F.col("crselapsedtime").cast("double"),
        F.col("origin_code").cast("double"), F.col("dest_code").cast("double")]
    extra = [c for c in rows.columns if c.startswith("_")]
    return rows.select(delay_label("depdelaymins").alias("label"),
                       *[c.alias(n) for c, n in zip(named, FEATURE_NAMES)], *extra)


def delay_features(spark: SparkSession, flight_rows: DataFrame) -> DataFrame:
    """``(label, features array<double>)`` for every flight with a known delay."""
    cols = feature_columns(flight_rows, code_table(spark, flight_rows))
    return cols.select("label", F.array(*FEATURE_NAMES).alias("features"),
                       *[c for c in cols.columns if c.startswith("_")])


def flight_delay_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled eight-feature rows for delay classification."""
    return delay_features(spark, flights(spark, base_dir))


FLIGHT_DELAY_FEATURES_SQL = """
WITH codes AS (""" + FLIGHT_CATEGORY_CODES_SQL + """)
SELECT CASE WHEN f.depdelaymins > 40 THEN 1.0 ELSE 0.0 END AS label,
       [CAST(f.dofm - 1 AS DOUBLE), CAST(f.dofw - 1 AS DOUBLE), trunc(f.crsdeptime),
        trunc(f.crsarrtime), CAST(c.code AS DOUBLE), f.crselapsedtime,
        CAST(o.code AS DOUBLE), CAST(d.code AS DOUBLE)] AS features
FROM flights f
LEFT JOIN codes c ON c.kind = 'carrier' AND c.value = f.carrier
LEFT JOIN codes o ON o.kind = 'origin' AND o.value = f.origin
LEFT JOIN codes d ON d.kind = 'dest' AND d.value = f.dest
WHERE f.depdelaymins IS NOT NULL
"""


def with_draws(flight_rows: DataFrame, seed: int, *names: str) -> DataFrame:
    """Add one uniform draw in [0, 1) per name to rows read from files.

    A draw is a seeded hash of the row's file name and its position in that file,
    so it is the same on every rerun with the same seed, whatever the
    cluster size or split settings, exact repeated rows still get
    independent draws, and no shuffle is needed.
    """
    where = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    for i, name in enumerate(names):
        flight_rows = flight_rows.withColumn(name, uniform_hash(seed + i, *where))
    return flight_rows


def balance_classes(features: DataFrame, draw: str = "_keep",
                    fraction: float = ON_TIME_KEEP_FRACTION) -> DataFrame:
    """Every delayed row, and each on-time row with probability ``fraction``."""
    return features.where((F.col("label") == F.lit(1.0)) | (F.col(draw) < F.lit(fraction)))


def balanced_flight_sample(spark: SparkSession, base_dir: str,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """Every delayed flight and about 15% of the on-time ones, as features."""
    rows = with_draws(flights(spark, base_dir), seed, "_keep")
    return balance_classes(delay_features(spark, rows)).select("label", "features")
