"""Movies linked by the people who rated them: alike ratings, and sets liked together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.stages import Stages
from tessera.operators.ranking import dense_codes
from tessera.operators.relational import materialise
from tessera.plans.ratings import movies, ratings

# Ratings of one user that a task pairs with each other at most.
PAIRED_RATINGS = 500
# Ratings that a task holds to compare a block of movies with all others.
HELD_RATINGS = 8_000_000
# Copies of all ratings that are on disk at once, and copied ratings that are few in any case.
COPIES = 8
FEW_COPIES = 20_000_000
COMMON_RATERS = 10
SIMILAR_MOVIES = 10
# A deviation below this comes from rounding.
NO_DEVIATION = 1e-9
LIKED_ABOVE = 4.0
LEAST_SUPPORT = 5
LEAST_SHARE = 0.01


def deviations(rows: DataFrame) -> DataFrame:
    """How far each user's score for a product is from the mean of all their scores."""
    scores = rows.repartition("user_id").groupBy("user_id", "product").agg(F.avg("rating").alias("score"))
    own = Window.partitionBy("user_id")
    off = F.col("score") - F.avg("score").over(own)
    return scores.select("user_id", "product", F.when(F.abs(off) > NO_DEVIATION, off).otherwise(0.0).alias("off"),
                         F.count("*").over(own).alias("n"))


def product_pairs(scores: DataFrame, paired: int = PAIRED_RATINGS) -> DataFrame:
    """Each two products of each user once, with the user's deviations for both.

    The products of an active user are dealt into blocks of about ``paired``,
    and each two blocks meet in a task of their own.
    """
    dealt = (scores.withColumn("blocks", F.ceil(F.col("n") / paired))
             .withColumn("block", F.pmod(F.xxhash64("product"), "blocks")))
    first = dealt.select("user_id", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"),
                         F.col("product").alias("one"), F.col("off").alias("a"))
    second = dealt.select("user_id", F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"),
                          F.col("product").alias("two"), F.col("off").alias("b"))
    return first.join(second, ["user_id", "i", "j"]).filter("i < j OR one < two")


def pair_sums(pairs: DataFrame, common: int) -> DataFrame:
    """Raters and similarity of each two products with at least ``common`` raters, both ways round."""
    a, b = F.col("a"), F.col("b")
    sums = (pairs.groupBy(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two"))
            .agg(F.count("*").alias("common_raters"), F.sum(a * b).alias("ab"),
                 F.sum(F.when(F.col("one") < F.col("two"), a * a).otherwise(b * b)).alias("aa"),
                 F.sum(F.when(F.col("one") < F.col("two"), b * b).otherwise(a * a)).alias("bb"))
            .filter((F.col("common_raters") >= common) & (F.col("aa") * F.col("bb") > 0)))
    likeness = F.col("ab") / F.sqrt(F.col("aa") * F.col("bb"))
    return sums.select(F.inline(F.array(
        F.struct(F.col("one").alias("code"), F.col("two").alias("other"), "common_raters", likeness.alias("similarity")),
        F.struct(F.col("two").alias("code"), F.col("one").alias("other"), "common_raters", likeness.alias("similarity")))))


def _alike(blocks: int, popular: list[int], common: int, top: int):
    """Compare the products of one block with all products that their raters rated."""
    def compare(table: pa.Table) -> pa.Table:
        lists = table.column("codes").combine_chunks()
        codes = lists.flatten().to_numpy()
        offs = table.column("offs").combine_chunks().flatten().to_numpy()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        own = np.flatnonzero(codes % blocks == table.column("block")[0].as_py())
        own = own[~np.isin(codes[own], popular)]
        own = own[np.argsort(codes[own], kind="stable")]
        cuts = np.flatnonzero(np.diff(codes[own], prepend=-1, append=-1))
        place_of = np.zeros(codes.max() + 1, dtype=np.int64)
        found = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last - first < common:
                continue
            mine = own[first:last]
            user = np.searchsorted(ends, mine, "right")
            n = sizes[user]
            at = np.arange(n.sum()) + np.repeat(ends[user] - np.cumsum(n), n)
            other = codes[at]
            # All ratings of one product are summed at the place of one of them.
            place_of[other] = np.arange(len(at))
            place = place_of[other]
            raters = np.bincount(place, minlength=len(at))
            raters[place_of[codes[mine[0]]]] = 0
            kept = np.flatnonzero(raters[place] >= common)
            place, a, b = place[kept], np.repeat(offs[mine], n)[kept], offs[at[kept]]
            ab, aa, bb = (np.bincount(place, x, len(at)) for x in (a * b, a * a, b * b))
            pairs = np.flatnonzero((raters >= common) & (aa * bb > 0))
            likeness = ab[pairs] / np.sqrt(aa[pairs] * bb[pairs])
            if len(pairs) > top:
                # Those that rounding may still put among the first stay.
                best = likeness >= np.partition(likeness, -top)[-top] - 2e-6
                pairs, likeness = pairs[best], likeness[best]
            found.append((np.full(len(pairs), codes[mine[0]]), other[pairs], raters[pairs], likeness))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["code", "other", "common_raters", "similarity"])
    return compare


def most_similar(stages: Stages, baskets: DataFrame, common: int, top: int, paired: int, held: int) -> DataFrame:
    """At least the ``top`` most similar products of each one.

    Products are dealt into blocks, and a task gets all ratings of everybody who
    rated a product of its block, so no sums of pairs are moved. Blocks are as
    many as a task's ratings need and are done in turns, so that the copies on
    disk stay in proportion to the ratings. Products whose raters have more
    ratings than a task holds are summed in parts by many tasks.
    """
    n = F.size("codes").cast("long")
    loads = baskets.select(n.alias("n"), F.explode("codes").alias("code")).groupBy("code").agg(F.sum("n").alias("n"))
    popular = [r.code for r in loads.filter(F.col("n") > held).select("code").collect()]
    counts = [2 ** k for k in range(4, 24)]
    ratings, *copies = baskets.agg(F.sum(n), *(F.sum(n * F.least(n, F.lit(c))) for c in counts)).first()
    blocks, copied = next(((c, x) for c, x in zip(counts, copies) if (x or 0) <= c * held), (counts[-1], copies[-1]))
    turns = -(-(copied or 0) // max(COPIES * (ratings or 0), FEW_COPIES)) or 1
    own = F.filter("codes", lambda c: ~c.isin(popular)) if popular else F.col("codes")
    found = []
    for turn in range(turns):
        wanted = F.array_distinct(F.transform(own, lambda c: c % blocks))
        wanted = F.filter(wanted, lambda block: block % turns == turn) if turns > 1 else wanted
        found.append(stages.save(baskets.select("codes", "offs", F.explode(wanted).alias("block")).groupBy("block")
                                 .applyInArrow(_alike(blocks, popular, common, top),
                                               "code int, other int, common_raters long, similarity double")))
    if popular:
        scores = baskets.select("user_id", n.alias("n"), F.inline(F.arrays_zip(F.col("codes").alias("product"), F.col("offs").alias("off"))))
        pairs = product_pairs(scores, paired).filter(F.col("one").isin(popular) | F.col("two").isin(popular))
        found.append(stages.save(pair_sums(pairs, common).filter(F.col("code").isin(popular))))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    return best


def similar_movies(spark: SparkSession, base_dir: str, common: int = COMMON_RATERS, top: int = SIMILAR_MOVIES,
                   paired: int = PAIRED_RATINGS, held: int = HELD_RATINGS) -> DataFrame:
    """For every movie, those that the same people rated most alike.

    Similarity is the cosine of the deviations of all users who rated both: 1 if
    each liked or disliked both alike compared with their own mean. Pairs
    with fewer than ``common`` such users don't count. Repeated ratings of a movie
    count by their mean.
    """
    stages, rows = Stages(spark, "similar-movies"), ratings(spark, base_dir)
    products = stages.save(dense_codes(spark, rows.select(F.lit(0).alias("all"), "product"), "all", "product")
                           .select("product", "code"))
    # Equal deviations side by side take little room in shuffle files.
    items = F.array_sort(F.collect_list(F.struct("off", "code")))
    baskets = stages.save(deviations(rows).filter("user_id IS NOT NULL").join(products, "product")
                          .groupBy("user_id").agg(items.alias("items"))
                          .select("user_id", F.col("items.code").alias("codes"), F.col("items.off").alias("offs")))
    order = Window.partitionBy("code").orderBy(F.desc("similarity"), "other")
    best = (most_similar(stages, baskets, common, top, paired, held)
            .withColumn("similarity", F.round("similarity", 6)).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top))
    titled = products.join(movies(spark, base_dir), F.col("product") == F.col("movie_id"), "left")
    movie = titled.select("code", F.col("product").alias("movie_id"), "title")
    similar = titled.select(F.col("code").alias("other"), F.col("product").alias("similar_id"),
                            F.col("title").alias("similar_title"))
    return (best.join(movie, "code").join(similar, "other")
            .select("movie_id", "title", "rank", "similar_id", "similar_title", "common_raters", "similarity"))


SIMILAR_MOVIES_SQL = """
WITH s AS (SELECT user_id, product, avg(rating) AS score FROM ratings GROUP BY user_id, product),
d AS (SELECT user_id, product, score - avg(score) OVER (PARTITION BY user_id) AS off FROM s),
e AS (SELECT user_id, product, CASE WHEN abs(off) > 1e-9 THEN off ELSE 0 END AS off FROM d),
p AS (SELECT x.product AS movie_id, y.product AS similar_id, count(*) AS common_raters, sum(x.off * y.off) AS ab,
             sum(x.off * x.off) AS aa, sum(y.off * y.off) AS bb
      FROM e x JOIN e y ON x.user_id = y.user_id AND x.product <> y.product GROUP BY 1, 2 HAVING count(*) >= 10),
q AS (SELECT movie_id, similar_id, common_raters, round(ab / sqrt(aa * bb), 6) AS similarity FROM p WHERE aa * bb > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rank FROM q)
SELECT r.movie_id, m.title, CAST(rank AS INTEGER) AS rank, similar_id, n.title AS similar_title, common_raters, similarity
FROM r LEFT JOIN movies m ON m.movie_id = r.movie_id LEFT JOIN movies n ON n.movie_id = similar_id WHERE rank <= 10
"""


def liked_movie_sets(spark: SparkSession, base_dir: str, least_support: int = LEAST_SUPPORT,
                     least_share: float = LEAST_SHARE) -> DataFrame:
    """Sets of two or more movies that many of the same people rated above 4.

    A set's support is the number of people who like all of it; sets count from
    ``least_support`` people who are at least ``least_share`` of all that like
    anything. Spark's parallel pattern growth finds them, which groups people by the
    movies they share instead of counting every combination. ``lift`` says how much
    oftener the movies are liked together than if people chose them independently.
    """
    liked = ratings(spark, base_dir).where(F.col("rating") > LIKED_ABOVE).select("user_id", "product").distinct()
    baskets = materialise(spark, liked.groupBy("user_id").agg(F.collect_list("product").alias("items")))
    people = baskets.count()
    support = max(least_support, -(-people * least_share // 1))
    # Just under the bound, as Spark rounds the number of people up.
    found = FPGrowth(itemsCol="items", minSupport=min((support - 0.5) / max(people, 1), 1.0),
                     numPartitions=spark.sparkContext.defaultParallelism).fit(baskets).freqItemsets
    found = materialise(spark, found.filter(F.col("freq") >= support)
                        .select(F.array_sort("items").alias("movies"), F.col("freq").alias("support")))
    single = found.filter(F.size("movies") == 1).select(F.col("movies")[0].alias("movie_id"), F.col("support").alias("alone"))
    members = (found.filter(F.size("movies") > 1).select("movies", "support", F.explode("movies").alias("movie_id"))
               .join(single, "movie_id").join(movies(spark, base_dir).select("movie_id", "title"), "movie_id", "left"))
    chance = F.aggregate(F.collect_list(F.col("alone") / people), F.lit(1.0), lambda total, share: total * share)
    titled = F.array_sort(F.collect_list(F.struct("movie_id", "title")))
    return (members.groupBy("movies", "support").agg(titled.alias("titled"), chance.alias("chance"))
            .select("movies", F.col("titled.title").alias("titles"), F.size("movies").alias("size"), "support",
                    (F.col("support") / people / F.col("chance")).alias("lift")))
