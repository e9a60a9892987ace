"""Incident reports and address joins against DuckDB, plus layout laws."""

import json
import os

import pytest

from tessera.plans import addresses as AD
from tessera.plans import incidents as I
from tests.oracle import assert_matches, run_sql

CASES = [
    (I.top_districts, I.TOP_DISTRICTS_SQL, True),
    (I.top_districts_sql, I.TOP_DISTRICTS_SQL, True),
    (I.top_addresses, I.TOP_ADDRESSES_SQL, True),
    (I.top_categories, I.TOP_CATEGORIES_SQL, True),
    (I.addresses_by_incident_count, I.ADDRESSES_BY_INCIDENT_COUNT_SQL, True),
    (I.incidents_per_district, I.INCIDENTS_PER_DISTRICT_SQL, False),
    (I.distinct_districts, I.DISTINCT_DISTRICTS_SQL, False),
    (I.incident_distinct_counts, I.INCIDENT_DISTINCT_COUNTS_SQL, False),
    (I.incidents_per_weekday_district, I.INCIDENTS_PER_WEEKDAY_DISTRICT_SQL, False),
    (I.incident_year_forms, I.INCIDENT_YEAR_FORMS_SQL, False),
    (I.incidents_per_year, I.INCIDENTS_PER_YEAR_SQL, True),
    (I.incidents_in_year, I.INCIDENTS_IN_YEAR_SQL, False),
    (I.incidents_year_category, I.INCIDENTS_YEAR_CATEGORY_SQL, False),
    (I.top_resolutions_export, I.TOP_RESOLUTIONS_EXPORT_SQL, True),
    (I.incident_burglary_export, I.INCIDENT_BURGLARY_EXPORT_SQL, False),
    (I.incident_daily_district_stream, I.INCIDENT_DAILY_DISTRICT_STREAM_SQL, False),
    (AD.address_inner_join, AD.ADDRESS_INNER_JOIN_SQL, False),
    (AD.address_left_join, AD.ADDRESS_LEFT_JOIN_SQL, False),
    (AD.address_right_join, AD.ADDRESS_RIGHT_JOIN_SQL, False),
    (AD.address_join_partitioned, AD.ADDRESS_JOIN_PARTITIONED_SQL, False),
    (AD.address_join_report, AD.ADDRESS_JOIN_REPORT_SQL, False),
    (AD.district_address_lists, AD.DISTRICT_ADDRESS_LISTS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql, ordered):
    base = request.getfixturevalue(which)
    assert_matches(query(spark, base), sql, base, ordered)


def test_hash_layout_has_ten_partitions_one_per_key(spark, odd):
    df = I.incidents_hash_partitioned(spark, odd)
    assert df.rdd.getNumPartitions() == 10
    rows = df.collect()
    assert len({r.pddistrict for r in rows}) == len(rows)
    assert all(0 <= r.partition_id < 10 for r in rows)
    expected = run_sql(I.INCIDENTS_PER_DISTRICT_SQL, odd)
    assert sorted((r.pddistrict or "", r.incident_count) for r in rows) == sorted(
        (d or "", int(c)) for d, c in zip(expected["pddistrict"], expected["incident_count"]))


def test_range_layout_is_ordered_and_disjoint(spark, sf01):
    df = I.incidents_range_partitioned(spark, sf01, partitions=4)
    assert df.rdd.getNumPartitions() <= 4
    rows = df.collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r.partition_id, []).append(r.inccount)
    parts = sorted(by_part)
    for a, b in zip(parts, parts[1:]):
        assert min(by_part[a]) >= max(by_part[b])
    for p in parts:
        assert by_part[p] == sorted(by_part[p], reverse=True)
    assert len(rows) == int(run_sql("SELECT count(DISTINCT address) AS n FROM incidents",
                                    sf01)["n"][0])


def test_partition_profile_adds_up(spark, sf01):
    prof = I.partition_profile(spark, sf01).collect()
    assert sum(r.rows for r in prof) == int(run_sql("SELECT count(*) AS n FROM incidents",
                                                    sf01)["n"][0])


@pytest.mark.parametrize("parts", [8, 3, 11])
def test_join_partitioned_layout(spark, odd, parts):
    df = AD.address_join_partitioned(spark, odd, partitions=parts)
    assert df.rdd.getNumPartitions() == parts
    tagged = df.selectExpr("address", "spark_partition_id() AS p").distinct().collect()
    seen = {}
    for r in tagged:
        assert seen.setdefault(r.address, r.p) == r.p


def test_resolutions_written_as_json_lines(spark, odd, scratch):
    out = f"{scratch}/res"
    rows = I.export_top_resolutions(spark, odd, out).collect()
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert [set(x) for x in lines] == [{"resolution", "inccount"}] * len(lines)
    assert sorted((x["resolution"] or "", x["inccount"]) for x in lines) == sorted(
        (r.resolution or "", r.inccount) for r in rows)
    # Earlier output is never deleted: a second run into the same folder fails
    # and leaves the first output as it was.
    with pytest.raises(Exception):
        I.export_top_resolutions(spark, odd, out, k=3)
    assert spark.read.json(out).count() == len(rows)


def test_year_forms_edge_cases(spark, scratch):
    from tessera.functions.columns import incident_day, year_after_slash, year_suffix
    df = spark.createDataFrame([("7/9/15",), ("7/9/2015",), ("2015",), ("5",), (None,),
                                ("12/31/13",)], "date string")
    got = df.select("date", year_suffix("date").alias("s"), year_after_slash("date").alias("a"),
                    incident_day("date").alias("d")).collect()
    table = {r.date: (r.s, r.a, str(r.d) if r.d else None) for r in got}
    assert table["7/9/15"] == ("15", "15", "2015-07-09")
    assert table["7/9/2015"] == ("15", "2015", "2015-07-09")
    assert table["2015"] == ("15", "2015", None)
    assert table["5"] == ("5", "5", None)
    assert table[None] == (None, None, None)
    assert table["12/31/13"][2] == "2013-12-31"
