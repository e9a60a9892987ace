"""Flights in their order of time: rebooking, journeys with changes, late aircraft.

Clock times are ``hhmm`` numbers: 955 is minute 595 of the day, 2400 is its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import DELAY_THRESHOLD_MINUTES
from tessera.operators.relational import materialise, saved
from tessera.sources.tables import read_table

ROUTE_DAY = ["dofm", "org_id", "dest_id"]
CONNECTION_MINUTES = 30


def clock_minutes(hhmm: Column | str) -> Column:
    """Minutes since midnight of an ``hhmm`` clock number."""
    time = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return F.floor(time / 100) * 60 + time % 100


def cancelled_flight_rebooking(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every cancelled flight, the next one on its route that day that left.

    Flights of a route and day are first put together by scheduled time, each
    time with its cancelled flights and the first by carrier and number of those
    that left. Going back from the day's last time, the latest flight seen is
    then the next one for the times before it. So each flight is moved and
    sorted once, and none is compared with all later ones.
    """
    flight = F.struct("carrier", "flnum")
    times = (read_table(spark, base_dir, "flights").select(*ROUTE_DAY, "carrier", "flnum", "crsdeptime", "deptime")
             .repartition(*ROUTE_DAY).groupBy(*ROUTE_DAY, "crsdeptime")
             .agg(F.collect_set(F.when(F.col("deptime").isNull(), flight)).alias("cancelled"),
                  F.min(F.when(F.col("deptime").isNotNull(), flight)).alias("left")))
    later = (Window.partitionBy(*ROUTE_DAY).orderBy(F.desc("crsdeptime"))
             .rowsBetween(Window.unboundedPreceding, -1))
    left = F.when(F.col("left").isNotNull(), F.struct("left.*", F.col("crsdeptime").alias("time")))
    following = times.withColumn("next", F.last(left, ignorenulls=True).over(later))
    wait = clock_minutes("next.time") - clock_minutes("crsdeptime")
    return (following.withColumn("flight", F.explode("cancelled"))
            .select(*ROUTE_DAY, "flight.carrier", "flight.flnum", "crsdeptime",
                    F.col("next.carrier").alias("next_carrier"), F.col("next.flnum").alias("next_flnum"),
                    F.col("next.time").alias("next_crsdeptime"), wait.cast("int").alias("wait_mins")))


CANCELLED_FLIGHT_REBOOKING_SQL = """
WITH c AS (SELECT DISTINCT dofm, org_id, dest_id, carrier, flnum, crsdeptime FROM flights WHERE deptime IS NULL),
n AS (
  SELECT c.*, f.carrier AS next_carrier, f.flnum AS next_flnum, f.crsdeptime AS next_crsdeptime,
         row_number() OVER (PARTITION BY c.dofm, c.org_id, c.dest_id, c.carrier, c.flnum, c.crsdeptime
                            ORDER BY f.crsdeptime, f.carrier, f.flnum) AS place
  FROM c LEFT JOIN flights f ON f.dofm = c.dofm AND f.org_id = c.org_id AND f.dest_id = c.dest_id
                            AND f.deptime IS NOT NULL AND f.crsdeptime > c.crsdeptime)
SELECT dofm, org_id, dest_id, carrier, flnum, crsdeptime, next_carrier, next_flnum, next_crsdeptime,
       CAST(floor(next_crsdeptime / 100) * 60 + next_crsdeptime % 100
            - floor(crsdeptime / 100) * 60 - crsdeptime % 100 AS INTEGER) AS wait_mins
FROM n WHERE place = 1
"""


def busiest_source(flights: DataFrame) -> int | None:
    """The airport with flights to the most others, ties to the smaller id."""
    reached = flights.select("org_id", "dest_id").distinct().groupBy("org_id").agg(F.count("*").alias("n"))
    first = reached.orderBy(F.desc("n"), "org_id").first()
    return first.org_id if first else None


def earliest_arrivals(spark: SparkSession, base_dir: str, source: int | None = None,
                      connection: float = CONNECTION_MINUTES) -> DataFrame:
    """Earliest scheduled landing at every airport reached from ``source``, day by day.

    Round k finds the earliest landings of journeys with at most k flights. Only
    airports that the round before improved are left again, so the round in which
    an airport got its final landing is also the fewest flights that give it. All
    days go through a round together, and the rounds end when no landing improves.
    By default journeys start at the airport with flights to the most others.
    """
    rows = read_table(spark, base_dir, "flights").select(*ROUTE_DAY, "crsdeptime", "crselapsedtime")
    if source is None:
        source = busiest_source(rows)
    leaves = clock_minutes("crsdeptime")
    timetable = rows.select("dofm", F.col("org_id").alias("id"), F.col("dest_id").alias("to"), leaves.cast("double").alias("leaves"),
                            (leaves + F.col("crselapsedtime")).cast("double").alias("lands"))
    # Only the first landing counts of flights that leave at the same time.
    timetable = saved(spark, timetable.filter(F.col("to") != F.lit(source)).groupBy("dofm", "id", "to", "leaves")
                      .agg(F.min("lands").alias("lands")), "timetable")
    offers = timetable.filter(F.col("id") == F.lit(source))
    best, flights = None, 1
    while True:
        offers = offers.groupBy("dofm", F.col("to").alias("id")).agg(F.min("lands").alias("arrival_mins"))
        if best is None:
            best = improved = materialise(spark, offers.withColumn("flights", F.lit(flights)))
        else:
            known = best.select("dofm", "id", F.col("arrival_mins").alias("known"))
            improved = materialise(spark, offers.join(known, ["dofm", "id"], "left")
                                   .filter("known IS NULL OR arrival_mins < known").drop("known")
                                   .withColumn("flights", F.lit(flights)))
            if improved.isEmpty():
                return best.select("dofm", "id", "arrival_mins", "flights")
            best = materialise(spark, best.join(improved, ["dofm", "id"], "left_anti").unionByName(improved))
        flights += 1
        offers = (timetable.join(improved.select("dofm", "id", "arrival_mins"), ["dofm", "id"])
                  .filter(F.col("leaves") >= F.col("arrival_mins") + connection))


def aircraft_delay_chains(spark: SparkSession, base_dir: str,
                          threshold: float = DELAY_THRESHOLD_MINUTES) -> DataFrame:
    """Runs of consecutive late flights of an aircraft within a day.

    Late flights of one run have the same number of punctual flights before
    them that day. One shuffle, by aircraft and day, serves the removal of
    copies, the order and the runs. Flights without a tail number or a
    departure delay neither join nor break a run.
    """
    aircraft_day = ["tailnum", "dofm"]
    order = ["crsdeptime", "flnum", "org_id", "dest_id", "depdelaymins"]
    flights = (read_table(spark, base_dir, "flights").select(*aircraft_day, *order)
               .filter("tailnum IS NOT NULL AND depdelaymins IS NOT NULL").repartition(*aircraft_day).distinct())
    so_far = Window.partitionBy(*aircraft_day).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    late = F.col("depdelaymins") > threshold
    runs = (flights.withColumn("punctual", F.count_if(~late).over(so_far)).filter(late)
            .groupBy(*aircraft_day, "punctual")
            .agg(F.count("*").alias("flights"), F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last"),
                 F.sum("depdelaymins").alias("total_delay")))
    number = F.row_number().over(Window.partitionBy(*aircraft_day).orderBy("punctual"))
    return runs.select(*aircraft_day, number.alias("run"), "flights", F.col("first.flnum").alias("first_flnum"),
                       F.col("first.org_id").alias("first_org_id"), F.col("first.depdelaymins").alias("first_delay"),
                       F.col("last.dest_id").alias("last_dest_id"), "total_delay")


AIRCRAFT_DELAY_CHAINS_SQL = """
WITH f AS (SELECT DISTINCT tailnum, dofm, crsdeptime, flnum, org_id, dest_id, depdelaymins FROM flights
           WHERE tailnum IS NOT NULL AND depdelaymins IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS place, sum(CASE WHEN depdelaymins > 40 THEN 0 ELSE 1 END) OVER w AS punctual
      FROM f WINDOW w AS (PARTITION BY tailnum, dofm ORDER BY crsdeptime, flnum, org_id, dest_id, depdelaymins
                          ROWS UNBOUNDED PRECEDING))
SELECT tailnum, dofm, CAST(row_number() OVER (PARTITION BY tailnum, dofm ORDER BY punctual) AS INTEGER) AS run,
       count(*) AS flights, arg_min(flnum, place) AS first_flnum, arg_min(org_id, place) AS first_org_id,
       arg_min(depdelaymins, place) AS first_delay, arg_max(dest_id, place) AS last_dest_id,
       sum(depdelaymins) AS total_delay
FROM o WHERE depdelaymins > 40 GROUP BY tailnum, dofm, punctual
"""
