"""The clean incident table, its quarantine, and weekly surges."""

import pytest

from tessera.plans import incident_history as H
from tessera.schemas import schema_of
from tests.oracle import assert_matches


@pytest.mark.parametrize("query,sql", [(H.incidents_clean_load, H.INCIDENTS_CLEAN_LOAD_SQL),
                                       (H.incident_surges, H.INCIDENT_SURGES_SQL)])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches(query(spark, base), sql, base, False)


def test_unreadable_dates_are_quarantined_unchanged(spark, scratch):
    # Made-up reports for the test; two rows have no calendar date.
    dates = ["7/9/15", "07/09/2015", "2/30/15", "9 July", "2/29/16", "7/9/15", "9 July"]
    rows = [("1", " burglary\t", "d", "Monday", date, "10:00", None, "NONE", "A ST", -120.5, 90.0, f"p{i}")
            for i, date in enumerate(dates)]
    rows += [rows[0], ("1", "X", "d", "Monday", "1/2/13", "10:00", None, "NONE", "A ST", -120.5, 1.0, "q")]
    schema = schema_of("incidents")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/incidents.parquet")
    table = H.load_clean_incidents(spark, f"{scratch}/in", f"{scratch}/out")
    found = {r.pdid: (r.category, str(r.date), r.x, r.y) for r in table.collect()}
    july = ("BURGLARY", "2015-07-09", None, None)
    assert found == {"p0": july, "p1": july, "p5": july, "p4": ("BURGLARY", "2016-02-29", None, None),
                     "q": ("X", "2013-01-02", -120.5, 1.0)}
    kept = spark.read.parquet(f"{scratch}/out/quarantine")
    assert kept.schema == schema and sorted(r.date for r in kept.collect()) == ["2/30/15", "9 July", "9 July"]
    with pytest.raises(Exception, match="(?i)exist"):
        H.load_clean_incidents(spark, f"{scratch}/in", f"{scratch}/out")


def test_one_year_is_read_alone(spark, sf01, scratch):
    H.load_clean_incidents(spark, sf01, f"{scratch}/out")
    one = H.read_clean_incidents(spark, f"{scratch}/out", 2015)
    assert {r.y for r in one.selectExpr("year(date) AS y").distinct().collect()} == {2015}
    scan, = (line for line in one._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "2015" in scan.split("PartitionFilters:")[1].split("PushedFilters")[0]
