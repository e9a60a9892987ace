"""Running aggregates over streams: results equal the batch answer after
every file has arrived, in any order, across restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest

from tessera.plans import auctions as A
from tessera.plans import flights as FL
from tessera.plans import incidents as I
from tessera.plans import ratings as R
from tests.oracle import assert_matches


def _drop_files(base, table, folder, parts, order):
    """Split a table into ``parts`` files of shuffled rows; write those in ``order``."""
    rows = pq.read_table(os.path.join(base, f"{table}.parquet"))
    n = rows.num_rows
    step = (n + parts - 1) // parts
    # Reverse the row order so late rows arrive before early ones.
    rows = rows.take(list(range(n - 1, -1, -1)))
    os.makedirs(folder, exist_ok=True)
    for i in order:
        pq.write_table(rows.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


STREAMS = [
    ("bids", A.auction_stream_totals, A.AUCTION_STREAM_TOTALS_SQL),
    ("incidents", I.incident_daily_district_stream, I.INCIDENT_DAILY_DISTRICT_STREAM_SQL),
    ("flights", FL.origin_hour_delay_stream, FL.ORIGIN_HOUR_DELAY_STREAM_SQL),
    ("ratings", R.rating_stream_movie_stats, R.RATING_STREAM_MOVIE_STATS_SQL),
]


@pytest.mark.parametrize("table,job,sql", STREAMS, ids=[s[0] for s in STREAMS])
def test_restart_neither_loses_nor_double_counts(spark, odd, scratch, table, job, sql):
    source, work = f"{scratch}/in", f"{scratch}/work"
    _drop_files(odd, table, source, 4, [2, 0])
    job(spark, odd, source=source, work_dir=work)
    # Rerunning with no new files changes nothing.
    job(spark, odd, source=source, work_dir=work)
    _drop_files(odd, table, source, 4, [3, 1])
    assert_matches(job(spark, odd, source=source, work_dir=work), sql, odd)


def test_replayed_batch_is_not_counted_twice(spark, odd, scratch):
    source, work = f"{scratch}/in", f"{scratch}/work"
    _drop_files(odd, "bids", source, 3, [0, 1, 2])
    A.auction_stream_totals(spark, odd, source=source, work_dir=work)
    # Forget that the last batch was committed, as after a crash between the
    # sink write and the commit: the next run replays that batch.
    commits = f"{work}/checkpoint/commits"
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    result = A.auction_stream_totals(spark, odd, source=source, work_dir=work)
    assert_matches(result, A.AUCTION_STREAM_TOTALS_SQL, odd)


def test_long_running_query_picks_up_new_files(spark, odd, scratch):
    from pyspark.sql import functions as F

    from tessera.streaming.running import changes_dir, latest_per_key, start_running_aggregate
    source, work = f"{scratch}/in", f"{scratch}/work"
    _drop_files(odd, "bids", source, 2, [0])
    query = start_running_aggregate(
        spark, odd, "bids", ["auctionid"],
        [F.count(F.lit(1)).alias("bid_count"), F.max("bid").alias("max_bid"),
         F.max("bidtime").alias("last_bidtime")],
        work, source=source, every_seconds=1)
    try:
        query.processAllAvailable()
        _drop_files(odd, "bids", source, 2, [1])
        query.processAllAvailable()
    finally:
        query.stop()
    schema = "auctionid string, bid_count bigint, max_bid double, last_bidtime double"
    from pyspark.sql.types import StructType
    current = latest_per_key(spark, changes_dir(work), ["auctionid"],
                             StructType.fromDDL(schema))
    assert_matches(current, A.AUCTION_STREAM_TOTALS_SQL, odd)


def test_compaction_keeps_the_result_and_prunes_old_batches(spark, odd, scratch):
    from pyspark.sql.types import StructType

    from tessera.streaming.running import changes_dir, compact, latest_per_key
    source, work = f"{scratch}/in", f"{scratch}/work"
    schema = StructType.fromDDL(
        "auctionid string, bid_count bigint, max_bid double, last_bidtime double")
    _drop_files(odd, "bids", source, 4, [0, 1])
    A.auction_stream_totals(spark, odd, source=source, work_dir=work)
    assert compact(spark, work, ["auctionid"], schema) >= 0
    _drop_files(odd, "bids", source, 4, [2])
    A.auction_stream_totals(spark, odd, source=source, work_dir=work)
    assert compact(spark, work, ["auctionid"], schema) >= 1
    _drop_files(odd, "bids", source, 4, [3])
    result = A.auction_stream_totals(spark, odd, source=source, work_dir=work)
    assert_matches(result, A.AUCTION_STREAM_TOTALS_SQL, odd)
    plan = latest_per_key(spark, changes_dir(work), ["auctionid"], schema)._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "batch_id" in plan


def test_stream_reads_a_table_given_as_a_uri(spark, sf001, scratch):
    from tessera.plans import auctions
    plain = auctions.auction_stream_totals(spark, sf001, work_dir=f"{scratch}/plain")
    uri = auctions.auction_stream_totals(spark, f"file://{sf001}", work_dir=f"{scratch}/uri")
    assert sorted(map(str, uri.collect())) == sorted(map(str, plain.collect()))
