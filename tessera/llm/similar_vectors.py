"""Near-duplicate embeddings found through small-world graphs.

Some vectors of each label serve as landmarks. They get a hierarchical navigable
small-world graph: every layer holds a sixteenth of the layer below, and each
landmark is joined to near ones in different directions. Every vector is looked
up in the graph, which leads it to its nearest landmarks, and joins the cells of
these. Similar vectors meet in a cell, so the work follows the number of vectors
and not its square. Vectors drawn at random are compared with all others routed
with them, until they have ``AUDITED_LINKS`` links; each vector joins more cells
until nearly all of these links lie within one.

The members of a cell are compared by their cosine in double precision. Large
cells are dealt into shards, and every shard is compared with every other. Two
vectors that meet in several cells are linked in the first of them.

Equal vectors are looked up once. A block of queries returns its numbers of
links and a spanning forest of them, so a dense group costs rows in proportion
to its vectors and not to its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.stages import Stages, connected_components, read_input

SHARD = 4096
LAYER_SHARE = 16
NEIGHBOURS = 16
# Vectors for each landmark, the most landmarks of a label, and vectors looked up together.
LANDMARK_SHARE = 32
LANDMARKS = 1024
ROUTED = 16384
# Cells that each vector joins at first.
CELLS = 4
AUDITED = 64
AUDITED_LINKS = 500
RECALL = 0.98


def _layer(vectors: np.ndarray) -> np.ndarray:
    """Neighbour lists (padded with the vector itself) of one graph layer."""
    n = len(vectors)
    near = min(3 * NEIGHBOURS, n - 1)
    if near < 1:
        return np.zeros((n, 1), dtype=np.int64)
    links = []
    for start in range(0, n, 512):
        block = np.arange(start, min(start + 512, n))
        likeness = vectors[block] @ vectors.T
        likeness[np.arange(len(block)), block] = -2
        found = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
        own = np.take_along_axis(likeness, found, axis=1)
        order = np.argsort(-own, axis=1)
        found, own = np.take_along_axis(found, order, axis=1), np.take_along_axis(own, order, axis=1)
        among = vectors[found] @ vectors[found].transpose(0, 2, 1)
        kept = np.zeros(found.shape, dtype=bool)
        for j in range(near):
            # A vector nearer to a chosen neighbour than to this one is reached through it.
            kept[:, j] = ~(kept[:, :j] & (among[:, j, :j] > own[:, j, None])).any(axis=1)
        kept &= np.cumsum(kept, axis=1) <= NEIGHBOURS
        kept[:, : min(4, near)] = True
        row, column = np.nonzero(kept)
        links.append(np.column_stack([block[row], found[row, column]]))
    edges = np.concatenate(links)
    edges = np.unique(np.concatenate([edges, edges[:, ::-1]]), axis=0)
    likeness = np.einsum("nd,nd->n", vectors[edges[:, 0]], vectors[edges[:, 1]])
    edges = edges[np.lexsort((-likeness, edges[:, 0]))]
    place = np.arange(len(edges)) - np.searchsorted(edges[:, 0], edges[:, 0])
    edges, place = edges[place < 3 * NEIGHBOURS], place[place < 3 * NEIGHBOURS]
    table = np.repeat(np.arange(n)[:, None], 3 * NEIGHBOURS, axis=1)
    table[edges[:, 0], place] = edges[:, 1]
    return table


def _beam(vectors: np.ndarray, table: np.ndarray, queries: np.ndarray, entries: np.ndarray,
          width: int) -> np.ndarray:
    """The ``width`` best vectors that each query reaches from its entries, best first."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors)), dtype=bool)
    seen[rows, entries] = True
    best = entries
    value = np.einsum("qd,qmd->qm", queries, vectors[entries])
    done = np.zeros(best.shape, dtype=bool)
    while not done.all():
        step = np.argsort(np.where(done, 3, -value), axis=1)[:, :4]
        fresh = ~np.take_along_axis(done, step, axis=1)
        np.put_along_axis(done, step, True, axis=1)
        found = np.where(fresh[:, :, None], table[np.take_along_axis(best, step, axis=1)], best[:, :1, None])
        found = np.sort(found.reshape(n, -1), axis=1)
        new = ~seen[rows, found]
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[rows, found] = True
        likeness = np.full(found.shape, -2, dtype=value.dtype)
        row, column = np.nonzero(new)
        likeness[row, column] = np.einsum("nd,nd->n", queries[row], vectors[found[row, column]])
        best, value = np.hstack([best, found]), np.hstack([value, likeness])
        done = np.hstack([done, ~new])
        if best.shape[1] > width:
            keep = np.argpartition(-value, width - 1, axis=1)[:, :width]
            best, value, done = (np.take_along_axis(x, keep, axis=1) for x in (best, value, done))
    order = np.argsort(-value, axis=1)
    return np.where(np.take_along_axis(value, order, axis=1) > -2, np.take_along_axis(best, order, axis=1), -1)


class SmallWorld:
    """Layers of one shard, from the widest to the narrowest."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.members, self.tables = [np.arange(len(vectors))], [_layer(vectors)]
        while len(self.members[-1]) > LAYER_SHARE:
            self.members.append(self.members[-1][::LAYER_SHARE])
            self.tables.append(_layer(vectors[self.members[-1]]))

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` near vectors of each query, padded with -1."""
        entries = np.zeros((len(queries), 1), dtype=np.int64)
        for members, table in zip(self.members[:0:-1], self.tables[:0:-1]):
            found = _beam(self.vectors[members], table, queries, entries, 8)
            # A layer holds every sixteenth member of the one below.
            entries = found[:, :1] * LAYER_SHARE
        return _beam(self.vectors, self.tables[0], queries, entries, width)


def _unit(embeddings: pa.ChunkedArray) -> np.ndarray:
    """The vectors in double precision, scaled to length one."""
    vectors = embeddings.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _drawn_links(vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All links of vectors drawn at random, until there are enough of them."""
    waiting, found, total = np.random.default_rng(7).permutation(len(vectors)), [], 0
    while len(waiting) and total < AUDITED_LINKS:
        row, other = np.nonzero(vectors[waiting[:AUDITED]] @ vectors.T >= least)
        links = np.column_stack([waiting[row], other])
        found.append(links[links[:, 0] != links[:, 1]])
        total += len(found[-1])
        waiting = waiting[AUDITED:]
    links = np.concatenate(found)
    links = links[:: len(links) // (20 * AUDITED_LINKS) + 1]
    return links[:, 0], links[:, 1]


def near_landmarks(landmarks: np.ndarray, vectors: np.ndarray, least: float) -> np.ndarray:
    """The numbers of each vector's cells, padded with -1.

    With few landmarks there is one cell. Where searches do not bring linked vectors
    together, every vector joins every cell.
    """
    if len(landmarks) <= 2 * CELLS:
        return np.zeros((len(vectors), 1), dtype=np.int32)
    graph, (a, b), width = SmallWorld(landmarks), _drawn_links(vectors, least), CELLS
    while width < len(landmarks):
        cells = np.full((len(vectors), width), -1, dtype=np.int32)
        for start in range(0, len(vectors), 1024):
            found = graph.search(vectors[start: start + 1024], 4 * width)[:, :width]
            cells[start: start + 1024, : found.shape[1]] = found
        met = np.zeros(len(a), dtype=bool)
        for own in cells.T:
            met |= ((own[a][:, None] == cells[b]) & (own[a][:, None] >= 0)).any(axis=1)
        if met.sum() >= RECALL * len(a):
            return cells
        width *= 2
    return np.tile(np.arange(len(landmarks), dtype=np.int32), (len(vectors), 1))


def _route(least: float):
    """Add the cells of a block of vectors, which comes with all landmarks of its label."""
    def route(table: pa.Table) -> pa.Table:
        table = table.sort_by("class_id")
        landmark = table.column("is_landmark").to_numpy(zero_copy_only=False)
        vectors = _unit(table.column("embedding")).astype(np.float32)
        rows = table.filter(pa.array(~landmark)).drop_columns(["is_landmark", "block"])
        cells = near_landmarks(vectors[landmark], vectors[~landmark], least)
        ends = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
        return rows.append_column("cells", pa.ListArray.from_arrays(pa.array(ends), pa.array(cells.ravel())))
    return route


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node it is linked with, directly or not."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _earlier_cells(table: pa.Table) -> np.ndarray:
    """The cells of each row before the one that the table is from, padded with -1."""
    if "cells" not in table.column_names:
        return np.empty((len(table), 0), dtype=np.int32)
    lists = table.column("cells").combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy()
    cells = np.full((len(table), sizes.max()), -1, dtype=np.int32)
    cells[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
    cells[cells >= table.column("cell")[0].as_py()] = -1
    return cells[:, (cells >= 0).any(axis=0)]


def _compare(least: float):
    """Compare a block of queries with the members of one shard.

    Rows whose ``is_query`` is null are both.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids, sizes = table.column("class_id").to_numpy(), table.column("n").to_numpy()
        queries = np.flatnonzero(pc.fill_null(table.column("is_query"), True).to_numpy())
        members = np.flatnonzero(~pc.fill_null(table.column("is_query"), False).to_numpy())
        exact, earlier = _unit(table.column("embedding")), _earlier_cells(table)
        single = exact.astype(np.float32)
        counts, roots = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for start in range(0, len(queries), 512):
            part = queries[start: start + 512]
            likeness = single[part] @ single[members].T
            q, m = np.nonzero(likeness >= least - 1e-4)
            sure = likeness[q, m] >= least + 1e-4
            q, m = part[q], members[m]
            unsure = np.flatnonzero(~sure)
            for some in np.array_split(unsure, len(unsure) // 100_000 + 1):
                sure[some] = np.einsum("nd,nd->n", exact[q[some]], exact[m[some]]) >= least
            sure &= ids[q] != ids[m]
            for own in earlier.T:
                for other in earlier.T:
                    sure &= (own[q] != other[m]) | (own[q] < 0)
            q, m = q[sure], m[sure]
            if len(q):
                counts += np.bincount(q, weights=sizes[m], minlength=len(ids)).astype(np.int64)
                roots = smallest_linked(len(ids), np.concatenate([q, np.arange(len(ids))]), np.concatenate([m, roots]))
        linked, joined = np.flatnonzero(counts), np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": np.concatenate([ids[linked], ids[joined]]),
                         "b": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(ids[roots[joined]])]),
                         "n": np.concatenate([counts[linked], np.zeros(len(joined), np.int64)])})
    return compare


def _with_cells(classes: DataFrame, least: float) -> DataFrame:
    """Add the cells of each vector."""
    key = ["label", "size"]
    counted = classes.groupBy(*key).agg(
        F.ceil(F.count("*") / ROUTED).cast("int").alias("blocks"),
        F.ceil(F.greatest(F.lit(LANDMARK_SHARE), F.count("*") / LANDMARKS)).cast("long").alias("share"))
    dealt = classes.join(counted, key)
    columns = [*classes.columns, "is_landmark", "block"]
    landmarks = (dealt.filter(F.pmod(F.xxhash64("class_id"), "share") == 0).withColumn("is_landmark", F.lit(True))
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    own = dealt.withColumn("is_landmark", F.lit(False)).withColumn("block", F.pmod("class_id", "blocks").cast("int"))
    schema = T.StructType([*classes.schema.fields, T.StructField("cells", T.ArrayType(T.IntegerType()))])
    return (own.select(columns).union(landmarks.select(columns)).groupBy(*key, "block")
            .applyInArrow(_route(least), schema))


def _in_shards(routed: DataFrame, shard: int) -> DataFrame:
    """The vectors in each of their cells, as members and queries of its shards."""
    key = ["label", "size"]
    placed = routed.withColumn("cell", F.explode("cells")).filter("cell >= 0")
    large = (placed.groupBy(*key, "cell").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"))
             .filter("shards > 1"))
    placed = placed.join(F.broadcast(large), [*key, "cell"], "left")
    columns = [*key, "cell", "cells", "class_id", "n", "embedding"]
    whole = placed.filter("shards IS NULL").select(
        *columns, F.lit(0).alias("shard"), F.lit(0).alias("block"), F.lit(None).cast("boolean").alias("is_query"))
    split = placed.filter("shards IS NOT NULL").withColumn("own", F.pmod("class_id", "shards").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    members = split.select(*columns, F.col("own").alias("shard"), every.alias("block"), F.lit(False).alias("is_query"))
    queries = split.select(*columns, every.alias("shard"), F.col("own").alias("block"), F.lit(True).alias("is_query"))
    return whole.union(members).union(queries)


def similar_vector_groups(vectors: DataFrame, least: float = 0.93, shard: int = SHARD) -> DataFrame:
    """One row per vector with its number of links and its group.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Vectors are only
    compared when their labels are equal and not null and their lengths are
    equal. Null, empty and zero vectors and those with null or non-finite
    components are linked with nothing. Returns ``vec_id``, ``n_links``,
    ``component_id`` (smallest id reachable) and ``kept``.
    """
    stages = Stages(vectors.sparkSession, "similar-vectors")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", "label", usable.alias("usable"))
    rows = rows.withColumn("class_id", F.when(F.col("usable"), F.xxhash64("label", "embedding")))
    good = rows.filter("usable")
    classes = stages.save(good.groupBy("class_id").agg(F.count("*").alias("n"), F.min("vec_id").alias("first_id"),
                                                       F.first("label").alias("label"),
                                                       F.first("embedding").alias("embedding"))
                          .withColumn("size", F.size("embedding")))
    routed = stages.save(_with_cells(classes, least))
    stages.drop(classes)
    # Half of the cells at a time take half of the disk.
    found, other = (stages.save(_in_shards(routed, shard).filter(F.pmod("cell", F.lit(2)) == half)
                                .groupBy("label", "size", "cell", "shard", "block")
                                .applyInArrow(_compare(least), "a long, b long, n long")) for half in (0, 1))
    found = found.union(other)
    roots = connected_components(stages, found.filter("b IS NOT NULL AND a <> b").select("a", "b"))
    links = found.filter("b IS NULL").groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("others"))
    known = (routed.select("class_id", "n", "first_id").join(links, "class_id", "left")
             .join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
             .withColumn("root", F.coalesce("root", "class_id")))
    first = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = known.join(first, "root").select(
        "class_id", "component_id", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    alone = rows.filter("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                             F.col("vec_id").alias("component_id"))
    return (good.select("vec_id", "class_id").join(known, "class_id").select("vec_id", "n_links", "component_id")
            .union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label."""
    return similar_vector_groups(read_input(spark, base_dir, "embeddings", "vec_id", "embedding", "label"))
