"""Delimited text loading: exact round trips and strict failures."""

import pytest
from pyspark.sql import functions as F

from tessera.schemas import schema_of
from tessera.sources.lines import read_delimited, route_delimited
from tessera.sources.tables import read_table

BIDS = schema_of("bids")


def _write_lines(spark, lines, folder):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)


def test_round_trip_of_a_table_as_text(spark, sf001, tmp_path):
    bids = read_table(spark, sf001, "bids").where(
        F.col("bidder").isNotNull() & F.col("bidderrate").isNotNull())
    folder = str(tmp_path / "bids_txt")
    bids.select(F.concat_ws(",", *[F.col(c).cast("string") for c in bids.columns])
                .alias("value")).write.text(folder)
    back = read_delimited(spark, folder, BIDS, ",")
    assert back.schema == BIDS
    assert back.exceptAll(bids).count() == 0 and bids.exceptAll(back).count() == 0


def test_movies_with_commas_and_quotes_on_double_colon(spark, tmp_path):
    # Made-up catalogue lines for the test.
    lines = ['1::Toy Story, The (1995)::Animation|Comedy', '2::"Quoted" Title (2001)::',
             '3::東京物語 (1953)::Drama']
    folder = str(tmp_path / "movies_txt")
    _write_lines(spark, lines, folder)
    got = sorted(tuple(r) for r in read_delimited(spark, folder, schema_of("movies"), "::")
                 .collect())
    assert got == [(1, "Toy Story, The (1995)", "Animation|Comedy"),
                   (2, '"Quoted" Title (2001)', ""), (3, "東京物語 (1953)", "Drama")]


@pytest.mark.parametrize("bad", ["1,2,3", "a,1.0,0.1,x,1,5.0,9.0,console,3,extra",
                                 "a,notanumber,0.1,x,1,5.0,9.0,console,3",
                                 "a,1.0,0.1,x,,5.0,9.0,console,3"])
def test_strict_read_fails_even_when_pruned(spark, tmp_path, bad):
    folder = str(tmp_path / "bad")
    _write_lines(spark, ["a1,10.0,0.5,b,3,5.0,9.0,console,3", bad], folder)
    df = read_delimited(spark, folder, BIDS, ",")
    with pytest.raises(Exception):
        df.count()
    with pytest.raises(Exception):
        df.select("auctionid").collect()


def test_routing_keeps_bad_lines(spark, tmp_path):
    folder = str(tmp_path / "mixed")
    good = "a1,10.0,0.5,b,3,5.0,9.0,console,3"
    _write_lines(spark, [good, "1,2,3", good, ""], folder)
    valid, invalid = route_delimited(spark, folder, BIDS, ",")
    assert valid.count() == 2
    assert sorted(r.line for r in invalid.collect()) == ["", "1,2,3"]


def test_empty_file_reads_empty(spark, tmp_path):
    folder = str(tmp_path / "empty")
    _write_lines(spark, [], folder)
    assert read_delimited(spark, folder, BIDS, ",").count() == 0


def test_text_tables_round_trip_with_their_separators(spark, sf001, tmp_path):
    from tessera.sources.lines import TEXT_SEPARATORS, read_text_table
    for table in ("ratings", "flights"):
        df = read_table(spark, sf001, table).na.drop()
        folder = str(tmp_path / table)
        df.select(F.concat_ws(TEXT_SEPARATORS[table], *[F.col(c).cast("string")
                                                         for c in df.columns]).alias("v")) \
            .write.text(folder)
        back = read_text_table(spark, folder, table)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_sql_text_with_bound_parameters(spark, sf001):
    from tessera.sources.tables import run_sql
    rows = run_sql(spark, sf001, "SELECT count(*) AS n FROM bids WHERE itemtype = :t",
                   {"t": "console"}, tables=("bids",)).collect()
    expected = read_table(spark, sf001, "bids").where("itemtype = 'console'").count()
    assert rows[0].n == expected


def test_renamed_column_fails_the_read_and_shows_in_its_schema(spark, sf001, scratch):
    from tessera.sources.tables import file_schema, read_table
    renamed = read_table(spark, sf001, "ratings").withColumnRenamed("product", "movie")
    renamed.write.parquet(f"{scratch}/ratings.parquet")
    assert "movie" in file_schema(spark, scratch, "ratings").names
    with pytest.raises(ValueError, match="product bigint"):
        read_table(spark, scratch, "ratings")


def test_text_loads_as_a_table_with_bad_lines_apart(spark, sf001, scratch):
    from tessera.plans.loading import load_text_table
    ratings = read_table(spark, sf001, "ratings").na.drop()
    good = ratings.select(F.concat_ws("::", *[F.col(c).cast("string") for c in ratings.columns]).alias("value"))
    # Made-up bad lines for the test, one of them twice.
    bad = ["1::2", "x::1::3.0", "x::1::3.0", ""]
    good.union(spark.createDataFrame([(x,) for x in bad], "value string")).write.text(f"{scratch}/text")
    counts = load_text_table(spark, scratch, "ratings", f"{scratch}/text").first()
    assert (counts.loaded, counts.rejected) == (ratings.count(), len(bad))
    back = read_table(spark, scratch, "ratings")
    assert back.exceptAll(ratings).count() == 0 and ratings.exceptAll(back).count() == 0
    rejected = spark.read.parquet(f"{scratch}/ratings.rejected.parquet")
    assert sorted(r.line for r in rejected.collect()) == sorted(bad)
    with pytest.raises(Exception, match="(?i)exist"):
        load_text_table(spark, scratch, "ratings", f"{scratch}/text")


def test_empty_fields_load_as_null_where_the_table_allows_them(spark, scratch):
    from tessera.plans.loading import load_text_table
    # Made-up bid lines for the test.
    good = ["a1,10.0,0.5,b,3,5.0,9.0,console,3", "a1,10.0,0.5,,,5.0,9.0, console ,3", "a1,10.0,0.5,,,5.0,9.0, console ,3"]
    bad = [",10.0,0.5,b,3,5.0,9.0,console,3", "a1,10.0,0.5,b,3,5.0,9.0,,3", "a1,,0.5,b,3,5.0,9.0,console,3",
           "a1,10.0,0.5,b,3.5,5.0,9.0,console,3", "a1,10.0,0.5,b,c,3,5.0,9.0,console,3"]
    _write_lines(spark, good + bad, f"{scratch}/text")
    load_text_table(spark, scratch, "bids", f"{scratch}/text")
    found = sorted(read_table(spark, scratch, "bids").select("bidder", "bidderrate", "itemtype").collect(), key=repr)
    assert [tuple(r) for r in found] == [("b", 3, "console"), (None, None, " console "), (None, None, " console ")]
    rejected = spark.read.parquet(f"{scratch}/bids.rejected.parquet")
    assert sorted(r.line for r in rejected.collect()) == sorted(bad)
