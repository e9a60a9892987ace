"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles. A document keeps its smallest hashes
(its sketch). Two similar documents keep many equal values, so they also share
one of the few rarest values that each can spare: inverted lists of these bring
all similar documents together, while a passage in very many documents is
hardly ever among them. The sketch of the union of two documents estimates
their similarity, and the full shingle sets decide.

Documents with equal shingle sets form one class, and all pair work is done on
classes. Each list is first compared with one leading member, which joins most
families of edited copies. Then every list that still holds several groups is
compared in full across its groups, whatever its length: short ones by pairs of
sketches, long ones in blocks of whole shingle sets that only return links. So no
pair is left out, and the number of rows follows the documents, not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import text_hash
from tessera.llm.similar_vectors import smallest_linked
from tessera.llm.stages import Stages, connected_components, read_input

SHINGLE_WORDS = 5
SKETCH = 64
# Five standard errors of a similarity estimated from a whole sketch.
MARGIN = 0.275
SHORT_LIST = 32
# Shingles and sets of a long list that are compared at once.
BLOCK_SHINGLES = 500_000
BLOCK_SETS = 4096

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

SET_SCHEMA = "text_id long, n_shingles long, set_id long, sketch array<long>"


def shingle_sets(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray,
                 size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has all its words as one shingle.
    """
    data = text_hash.lower_ascii(data)
    start, end, text = text_hash.words(data, offsets, IN_WORD)
    words = text_hash.range_hash(text_hash.prefix_sums(data), start, end)
    runs = text_hash.run_hash(words, size)
    first = np.searchsorted(text, np.arange(rows.num_rows + 1))
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a: b - size + 1]))
        else:
            sets.append(text_hash.run_hash(words[a:b], b - a) if b > a else runs[:0])
    return sets


def _describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_hash.text_slices(batch):
            sets = shingle_sets(rows, data, offsets)
            kept = [s[:SKETCH].view(np.int64) for s in sets]
            ends = np.cumsum([0] + [len(k) for k in kept])
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("text_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([text_hash.fingerprint_union(s) for s in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.array(np.concatenate(kept) if kept else [], pa.int64())),
            ], ["doc_id", "text_id", "n_shingles", "set_id", "sketch"])


def _exactly_similar(percent: int):
    """Keep the pairs of texts whose shingle sets reach the similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_hash.text_slices(batch, "text_a"):
                left = shingle_sets(rows, data, offsets)
                right = []
                for part, own, cuts in text_hash.text_slices(rows, "text_b"):
                    right += shingle_sets(part, own, cuts)
                keep = []
                for x, y in zip(left, right):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _least_shared(size: F.Column, percent: int) -> F.Column:
    """How many sketch values a set of the similarity must share with its partner.

    The sketches of small sets and their partners are whole sets.
    """
    share = F.when(size <= SKETCH * percent // 100, percent / 100).otherwise(percent / 100 - MARGIN)
    return F.greatest(F.ceil(size * share - 1e-9), F.lit(1)).cast("int")


def _lists(members: DataFrame, percent: int) -> DataFrame:
    """The sketch values that each class is listed under, with their number as ``score``.

    Of its values ordered from rare to common a class may miss all but the least
    number to share, so partners meet within the first ones after leaving those out.
    """
    values = members.select("set_id", "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("key"))
    common = values.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = (values.join(common, "key").groupBy("set_id", "n_shingles", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("shared")))
    spare = F.size("shared") - _least_shared(F.col("size"), percent) + 1
    return (shared.withColumn("score", spare).filter("score > 0")
            .select("set_id", "n_shingles", "score", F.explode(F.slice("shared", 1, F.col("score"))).alias("value"))
            .select("set_id", "n_shingles", "score", "value.key"))


def _estimate() -> F.Column:
    """Similarity estimated from the smallest values of two sketches' union."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.array_intersect(F.array_intersect(union, F.col("sketch_a")), F.col("sketch_b"))
    return F.size(both) / F.size(union)


def _leader_pairs(lists: DataFrame) -> DataFrame:
    """Pairs of every member of a list with the one that is in most lists."""
    leaders = lists.groupBy("key").agg(F.max(F.struct("score", "set_id")).alias("top"))
    return (lists.join(leaders.select("key", F.col("top.set_id").alias("top")), "key").filter("set_id <> top")
            .select(F.least("set_id", "top").alias("a"), F.greatest("set_id", "top").alias("b")).distinct())


def _shared_sizes(sets: list[np.ndarray], asked: np.ndarray) -> np.ndarray:
    """For each asked set, the number of shingles it shares with every set."""
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # Only shingles of several sets count; they are numbered and taken in runs.
    number = np.cumsum(count > 1) - 1
    row, column = row[count[place] > 1], number[place[count[place] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(asked), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        a, b = np.searchsorted(column, [start, start + 1024])
        held = np.zeros((len(sets), 1024), dtype=np.float32)
        held[row[a:b], column[a:b] - start] = 1
        shared += held[asked] @ held.T
    return shared


def _links_in_block(percent: int):
    """Link the sets to look up with the similar sets of a block that are in other groups."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("set_id", "ascending"), ("asked", "descending")])
        ids, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
        asked = np.flatnonzero(table.column("asked").to_numpy(zero_copy_only=False)[first])
        in_block = np.zeros(len(ids), dtype=bool)
        in_block[np.searchsorted(ids, table.filter(pc.invert(table.column("asked"))).column("set_id").to_numpy())] = True
        table = table.take(pa.array(first))
        roots, sets = table.column("root").to_numpy(), []
        for batch in table.select(["text"]).to_batches():
            for rows, data, offsets in text_hash.text_slices(batch):
                sets += shingle_sets(rows, data, offsets)
        size = np.array([len(s) for s in sets])
        shared = _shared_sizes(sets, asked)
        similar = 100 * shared >= percent * (size[asked][:, None] + size - shared)
        row, other = np.nonzero(similar & in_block & (roots[asked][:, None] != roots))
        # A spanning forest of the links joins the same groups.
        nodes, place = np.unique(np.concatenate([asked[row], other]), return_inverse=True)
        linked = ids[nodes]
        return pa.table({"a": linked, "b": linked[smallest_linked(len(nodes), place[:len(row)], place[len(row):])]})
    return compare


def _mixed_lists(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """The lists whose members are in different groups, with each member's group."""
    placed = (lists.drop("score").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    mixed = (placed.groupBy("key", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
             .groupBy("key").agg(F.sum("n").alias("n"), F.sum("shingles").alias("shingles"),
                                 F.max(F.struct("n", "shingles", "root")).alias("main"))
             .filter("n > main.n"))
    return placed.drop("n_shingles").join(mixed, "key")


def _short_pairs(mixed: DataFrame) -> DataFrame:
    """All pairs of members of short lists that are in different groups."""
    whole = (mixed.filter(F.col("n") <= SHORT_LIST).groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct("set_id", "root"))).alias("ids")))
    first = whole.select("ids", F.posexplode("ids").alias("place", "a"))
    return (first.select("a", F.explode(F.expr("slice(ids, place + 2, size(ids))")).alias("b"))
            .filter("a.root <> b.root").select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct())


def _long_links(mixed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between the groups of long lists.

    Members outside a list's largest group are looked up among all its members.
    """
    def blocks(n: str, shingles: str) -> F.Column:
        return F.ceil(F.greatest(F.expr(n) / BLOCK_SETS, F.expr(shingles) / BLOCK_SHINGLES)).cast("int")

    long = (mixed.filter(F.col("n") > SHORT_LIST)
            .withColumn("rows", blocks("n - main.n", "shingles - main.shingles"))
            .withColumn("columns", blocks("n", "shingles")).join(texts, "set_id"))

    def dealt(members: DataFrame, own: str, every: str, asked: bool) -> DataFrame:
        return (members.withColumn(own, F.pmod(F.xxhash64("set_id"), own).cast("int"))
                .withColumn(every, F.explode(F.sequence(F.lit(0), F.col(every) - 1)))
                .select("key", "rows", "columns", "set_id", "root", "text", F.lit(asked).alias("asked")))

    return (dealt(long.filter("root <> main.root"), "rows", "columns", True).union(dealt(long, "columns", "rows", False))
            .groupBy("key", "rows", "columns").applyInArrow(_links_in_block(percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document with the group of near duplicates it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest document id of
    the group, by links of at least ``percent`` similarity) and ``kept`` (the
    document has that id). ``text_id``, a hash of the text, tells rows with one id
    apart, and ``group_id`` groups whose smallest ids are equal. Texts that are null or without words have no
    shingles, are linked with nothing and have no ``group_id``. Repeated rows each return a row; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    hashed = docs.withColumn("text_id", F.xxhash64("text"))
    sets = stages.save(hashed.mapInArrow(_describe_sets, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                       f"{SET_SCHEMA}"))
    filled = sets.filter("n_shingles > 0")
    members = stages.save(filled.groupBy("set_id").agg(
        F.min("text_id").alias("text_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))

    lists = stages.save(_lists(members, percent))
    texts = stages.save(_texts_of(hashed, members.join(lists.select("set_id").distinct(), "set_id", "left_semi")))
    tried = _likely(stages, members, _leader_pairs(lists), None, percent)
    found = stages.save(_verified(texts, tried.select("a", "b"), percent))
    roots = stages.save(connected_components(stages, found))

    mixed = stages.save(_mixed_lists(lists, roots))
    rest = _likely(stages, members, _short_pairs(mixed), tried, percent)
    found = stages.save(_verified(texts, rest.select("a", "b"), percent).union(_long_links(mixed, texts, percent)))
    if not found.isEmpty():
        roots = stages.save(connected_components(stages, found.union(roots.select("node", "root"))))

    named = filled.select("doc_id", "n_shingles", "text_id", "set_id")
    named = (named.join(roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
             .withColumn("root", F.coalesce("root", "set_id")))
    named = stages.save(named)
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_id",
                                                 F.lit(None).cast("long").alias("group_id"))
    return (named.join(smallest, "root")
            .select("doc_id", "n_shingles", "component_id", "text_id", F.col("root").alias("group_id")).union(alone)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of others.

    The text with the smallest id of each group stays, once; of several with that
    id, one. Texts without words all stay.
    """
    groups = near_duplicate_groups(docs)
    row = F.struct("doc_id", "text_id")
    first = groups.filter("group_id IS NOT NULL").groupBy("group_id").agg(F.min(row).alias("first"))
    rows = Stages(docs.sparkSession, "kept").save(
        groups.join(first, "group_id").groupBy("doc_id", "text_id")
        .agg(F.min(F.when(row.eqNullSafe(F.col("first")), 0).otherwise(1)).alias("copy"), F.count("*").alias("n"))
        .filter("copy = 1 OR n > 1"))
    own, text = F.col("doc_id"), F.xxhash64("text")

    def without(listed: DataFrame, how: str) -> DataFrame:
        listed = listed.select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"))
        return docs.join(listed, own.eqNullSafe(F.col("_doc_id")) & (text == F.col("_text_id")), how)

    repeated = rows.filter("copy = 0")
    kept = without(rows, "left_anti")
    return kept if repeated.isEmpty() else kept.union(without(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def _likely(stages: Stages, members: DataFrame, pairs: DataFrame, tried: DataFrame | None,
            percent: int) -> DataFrame:
    """The new pairs whose sketches allow the similarity, with their estimate.

    The estimate's standard error is at most 1/16 with 64 values; a pair is
    only ruled out when it is five standard errors too low.
    """
    if tried is not None:
        pairs = pairs.join(tried, ["a", "b"], "left_anti")
    a = members.select(F.col("set_id").alias("a"), F.col("sketch").alias("sketch_a"), F.col("n_shingles").alias("n_a"))
    b = members.select(F.col("set_id").alias("b"), F.col("sketch").alias("sketch_b"), F.col("n_shingles").alias("n_b"))
    sized = (pairs.join(a, "a").join(b, "b")
             .filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    return stages.save(sized.select("a", "b", _estimate().alias("estimate"))
                       .filter(F.col("estimate") >= percent / 100 - MARGIN))


def _texts_of(hashed: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each class of equal shingle sets."""
    texts = hashed.select("text_id", "text").dropDuplicates(["text_id"])
    return members.select("set_id", "text_id").join(texts, "text_id").select("set_id", "text")


def _verified(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    a = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(_exactly_similar(percent), "a long, b long")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicate_groups(read_input(spark, base_dir, "documents", "doc_id", "text"))
