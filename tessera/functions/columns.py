"""Column expressions used across the workloads.

All are built-in Spark functions, so they compile into whole-stage codegen
and run in the JVM; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed fare formula of the route graph: a base fare plus a per-mile part.
FARE_BASE = 50.0
FARE_MILES_PER_UNIT = 20.0
# Minutes of delay above which a flight counts as delayed.
DELAY_THRESHOLD_MINUTES = 40.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_suffix(date: Column | str) -> Column:
    """The last two characters of a date string: ``7/9/2015`` gives ``15``.

    Strings shorter than two characters come back whole.
    """
    return F.right(_c(date), F.lit(2))


def year_after_slash(date: Column | str) -> Column:
    """The text after the last ``/``, or the whole string if it has none."""
    return F.substring_index(_c(date), "/", -1)


def incident_day(date: Column | str) -> Column:
    """Parse ``m/d/yy`` or ``m/d/yyyy`` into a date; ``yy`` means ``20yy``.

    Text that is not such a date gives null rather than failing the job.
    """
    parts = F.split(_c(date), "/", -1)
    month = F.try_element_at(parts, F.lit(1))
    day = F.try_element_at(parts, F.lit(2))
    year = F.try_element_at(parts, F.lit(3))
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    ok = (F.size(parts) == 3) & month.rlike("^[0-9]{1,2}$") & day.rlike("^[0-9]{1,2}$") \
        & year4.rlike("^[0-9]{4}$")
    return F.when(ok, F.try_to_date(F.concat_ws("-", year4, month, day), "y-M-d"))


def route_fare(dist: Column | str) -> Column:
    """Fare of a route: 50 + distance / 20, as a double (700 miles give 85.0)."""
    return F.lit(FARE_BASE) + _c(dist).cast("double") / F.lit(FARE_MILES_PER_UNIT)


def route_description(dist: Column | str, src_name: Column | str,
                      dst_name: Column | str) -> Column:
    """``Distance D from A to B.``"""
    return F.format_string("Distance %d from %s to %s.", _c(dist), _c(src_name), _c(dst_name))


def delay_label(delay: Column | str, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """1.0 when the delay is above the threshold, 0.0 when not, null when unknown."""
    d = _c(delay)
    return F.when(d > F.lit(threshold), F.lit(1.0)).when(d.isNotNull(), F.lit(0.0))


def clock_hour(hhmm: Column | str) -> Column:
    """Hour of an ``hhmm`` clock number (2400 is midnight, hour 0)."""
    return F.pmod(F.floor(_c(hhmm) / F.lit(100)), F.lit(24)).cast("int")


def truncate_number(x: Column | str) -> Column:
    """Drop the fractional part, keeping a double (1225.7 gives 1225.0)."""
    return _c(x).cast("bigint").cast("double")


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) that depends only on the seed and the given columns.

    Used for reproducible sampling and splitting: unlike ``rand`` it does not
    depend on how the input happens to be partitioned.
    """
    h = F.xxhash64(F.lit(seed), *[_c(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))
