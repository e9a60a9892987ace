"""Similar movies against SQL over all pairs, and liked sets against direct counts."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.llm.stages import Stages
from tessera.plans import movie_links as M
from tests.oracle import assert_matches, run_sql


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("paired", [500, 20])
def test_similar_movies_match_sql(spark, request, which, paired):
    base = request.getfixturevalue(which)
    assert_matches(M.similar_movies(spark, base, paired=paired), M.SIMILAR_MOVIES_SQL, base, False)


@pytest.mark.parametrize("held", [20_000, 2_000])
def test_blocks_turns_and_popular_movies_match_sql(spark, sf01, monkeypatch, held):
    monkeypatch.setattr(M, "COPIES", 3)
    monkeypatch.setattr(M, "FEW_COPIES", 1)
    assert_matches(M.similar_movies(spark, sf01, held=held), M.SIMILAR_MOVIES_SQL, sf01, False)


def test_no_sums_of_pairs_are_moved(spark, sf01):
    """Each task returns the best of its movies and not every pair with enough raters."""
    rows = M.ratings(spark, sf01).select("user_id", F.col("product").cast("int").alias("code"))
    baskets = (rows.distinct().groupBy("user_id").agg(F.collect_list("code").alias("codes"))
               .withColumn("offs", F.transform("codes", lambda c: (F.hash("user_id", c) % 1009).cast("double"))))
    best = M.most_similar(Stages(spark, "test"), baskets, 2, 3, 500, 10 ** 7)
    most = best.groupBy("code").count().agg(F.max("count")).first()[0]
    assert best.count() > 0 and most < 50


def test_similarity_is_symmetric(spark, sf01):
    rows = M.similar_movies(spark, sf01, top=10_000).collect()
    found = {(r.movie_id, r.similar_id): (r.common_raters, r.similarity) for r in rows}
    assert found and all(found[b, a] == value for (a, b), value in found.items())


def test_pairs_of_an_active_user_are_spread(spark):
    scores = spark.range(300).selectExpr("1L AS user_id", "id AS product", "0.5D AS off", "300L AS n")
    pairs = M.product_pairs(scores, paired=50)
    assert pairs.selectExpr("least(one, two)", "greatest(one, two)").distinct().count() == pairs.count() == 300 * 299 // 2
    assert max(r["count"] for r in pairs.groupBy("i", "j").count().collect()) < 300 * 299 // 2 / 10


def plain_sets(liked, support):
    """Supports of all sets, grown one larger id at a time."""
    frequent = {p: users for p, users in liked.items() if len(users) >= support}
    found, grown = {}, [((p,), users) for p, users in frequent.items()]
    while grown:
        found |= {products: len(users) for products, users in grown}
        grown = [((*products, p), both) for products, users in grown for p, own in frequent.items()
                 if p > products[-1] and len(both := users & own) >= support]
    return found


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_liked_sets_match_direct_counts(spark, request, which):
    base = request.getfixturevalue(which)
    liked = {}
    for r in run_sql("SELECT DISTINCT user_id, product FROM ratings WHERE rating > 4", base).itertuples():
        liked.setdefault(int(r.product), set()).add(int(r.user_id))
    people = len(set().union(*liked.values()))
    supports = plain_sets(liked, max(5, math.ceil(people / 100)))
    titles = {int(r.movie_id): r.title for r in run_sql("SELECT movie_id, title FROM movies", base).itertuples()}
    rows = M.liked_movie_sets(spark, base).collect()
    assert {tuple(r.movies): r.support for r in rows} == {s: n for s, n in supports.items() if len(s) > 1}
    assert len(rows) == len({tuple(r.movies) for r in rows}) > 0
    for r in rows:
        assert r.size == len(r.movies) and r.titles == [titles.get(p) for p in r.movies]
        chance = math.prod(len(liked[p]) / people for p in r.movies)
        assert math.isclose(r.lift, r.support / people / chance, rel_tol=1e-9)
