"""Rebooking, journeys and late aircraft against SQL and small searches."""

import pytest

from tessera.plans import journeys as J
from tessera.schemas import schema_of
from tests.oracle import assert_matches


@pytest.mark.parametrize("query,sql", [(J.cancelled_flight_rebooking, J.CANCELLED_FLIGHT_REBOOKING_SQL),
                                       (J.aircraft_delay_chains, J.AIRCRAFT_DELAY_CHAINS_SQL)])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches(query(spark, base), sql, base, False)


def _write_flights(spark, folder, flights):
    """Flights made up for the test, given as dicts; other columns are null."""
    schema = schema_of("flights")
    rows = [tuple(f.get(c) for c in schema.names) for f in flights]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/flights.parquet")


def test_rebooking_ties_midnight_and_repeats(spark, scratch):
    def flight(carrier, flnum, time, left=True):
        return {"dofm": 1, "org_id": 1, "dest_id": 2, "carrier": carrier, "flnum": flnum, "crsdeptime": time,
                "deptime": time if left else None}

    _write_flights(spark, scratch, [
        flight("AA", 1, 955.0, False), flight("AA", 1, 955.0, False), flight("ZZ", 1, 955.0), flight("BB", 9, 1010.0),
        flight("BB", 2, 1010.0), flight("AA", 3, 1010.0, False), flight("CC", 5, 2400.0), flight("CC", 6, 2400.0, False)])
    rows = J.cancelled_flight_rebooking(spark, scratch)
    assert {(r.carrier, r.flnum): tuple(r[6:]) for r in rows.collect()} == {
        ("AA", 1): ("BB", 2, 1010.0, 15), ("AA", 3): ("CC", 5, 2400.0, 830), ("CC", 6): (None, None, None, None)}
    assert rows.count() == 3


def test_rebooking_moves_flights_once(spark, sf01):
    plan = J.cancelled_flight_rebooking(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def plain_arrivals(flights, source, connection):
    """Journeys by number of flights: the earliest landing at each airport, and the first number that gives it."""
    best, before, k = {}, {source: float("-inf")}, 1
    while True:
        found = dict(before)
        for f in flights:
            leaves = f.crsdeptime // 100 * 60 + f.crsdeptime % 100
            if f.org_id in before and leaves >= before[f.org_id] + connection:
                found[f.dest_id] = min(found.get(f.dest_id, float("inf")), leaves + f.crselapsedtime)
        changed = {a: (t, k) for a, t in found.items() if t != before.get(a)}
        if not changed:
            return best
        best, before, k = best | changed, found, k + 1


def test_arrivals_equal_a_plain_search(spark, sf01, scratch):
    flights = spark.read.parquet(f"{sf01}/flights.parquet").filter("dofm <= 2")
    flights.union(flights.limit(50)).write.parquet(f"{scratch}/flights.parquet")
    rows = flights.collect()
    source = J.busiest_source(flights)
    found = {(r.dofm, r.id): (r.arrival_mins, r.flights) for r in J.earliest_arrivals(spark, scratch).collect()}
    expected = {(day, airport): value for day in (1, 2)
                for airport, value in plain_arrivals([r for r in rows if r.dofm == day], source, 30).items()}
    assert found == expected and max(n for _, n in found.values()) > 1


def test_later_landing_with_fewer_flights_still_connects(spark, scratch):
    def flight(start, end, time, minutes):
        return {"dofm": 1, "org_id": start, "dest_id": end, "crsdeptime": time, "crselapsedtime": minutes}

    # Airport 3 is reached first through 2, but the connection to 4 waits for the direct flight too.
    _write_flights(spark, scratch, [flight(1, 2, 600.0, 60.0), flight(2, 3, 730.0, 30.0), flight(1, 3, 800.0, 60.0),
                                    flight(3, 4, 1000.0, 60.0), flight(3, 5, 829.0, 5.0), flight(4, 1, 1200.0, 60.0)])
    found = {r.id: (r.arrival_mins, r.flights) for r in J.earliest_arrivals(spark, scratch, source=1).collect()}
    assert found == {2: (420.0, 1), 3: (480.0, 2), 4: (660.0, 2)}
    assert J.earliest_arrivals(spark, scratch, source=99).count() == 0
