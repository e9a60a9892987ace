"""Property graphs as two DataFrames, and the iterative graph algorithms.

A graph is ``vertices(id, name)`` plus ``edges(src, dst, ...)``; parallel
edges and self-loops are allowed. Degrees, triplets and top-k queries are
single aggregates or joins. PageRank and cheapest paths are loops whose every
round is a join of the active vertices to the edges and a ``groupBy`` on the
destination, so the work of a round is spread over the cluster like any
other shuffle. The Python side only asks whether any vertex is still
active; each round's state is checkpointed to the shared checkpoint folder,
which keeps the plan one round deep and lets a lost executor be recovered
from the last round instead of from the beginning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import materialise, saved

# Name given to a vertex that appears only as an edge endpoint.
DEFAULT_VERTEX_NAME = "nowhere"
# PageRank: share of rank kept by a vertex, and the damping applied to what it receives.
RESET_PROBABILITY = 0.15
DAMPING = 1.0 - RESET_PROBABILITY


@dataclass(frozen=True)
class Graph:
    """A property graph: ``vertices(id, name)`` and ``edges(src, dst, ...)``."""

    vertices: DataFrame
    edges: DataFrame


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Every id seen as a source or a destination, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def build_graph(named: DataFrame, edges: DataFrame,
                default_name: str = DEFAULT_VERTEX_NAME) -> Graph:
    """Vertices are all edge endpoints; names come from ``named(id, name)``
    and endpoints without one get ``default_name``."""
    vertices = (vertex_ids(edges).join(named, "id", "left")
                .select("id", F.coalesce("name", F.lit(default_name)).alias("name")))
    return Graph(vertices, edges)


def triplets(graph: Graph) -> DataFrame:
    """Each edge with the names of both endpoints."""
    src = graph.vertices.select(F.col("id").alias("src"), F.col("name").alias("src_name"))
    dst = graph.vertices.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    return graph.edges.join(src, "src", "left").join(dst, "dst", "left")


def degrees(edges: DataFrame) -> DataFrame:
    """In, out and total degree of every endpoint, in one aggregate.

    Each edge contributes one in-count to its destination and one out-count
    to its source (a self-loop both); parallel edges each count.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))).alias("e"))
    counted = ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"),
        F.sum("e.o").cast("bigint").alias("out_degree"))
    return counted.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def pagerank(spark: SparkSession, edges: DataFrame, tolerance: float = 0.1,
             max_rounds: int = 1000) -> DataFrame:
    """Tolerance-driven, unnormalised PageRank as ``(id, rank)``.

    Every vertex starts with rank = delta = 0.15. In each round every vertex
    whose delta exceeds ``tolerance`` sends delta / out-degree along each
    outgoing edge; each vertex then sets delta to 0.85 times what it received
    (0 if nothing) and adds it to its rank. The loop ends when no vertex
    sends. Sinks do not redistribute and nothing is normalised, so a
    three-vertex cycle ends at 0.47799375 per vertex.
    """
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    links = (edges.select("src", "dst").join(out_degree, "src")
             .persist(StorageLevel.MEMORY_AND_DISK))
    state = materialise(spark, vertex_ids(edges).select(
        "id", F.lit(RESET_PROBABILITY).alias("rank"), F.lit(RESET_PROBABILITY).alias("delta")))
    try:
        for _ in range(max_rounds):
            active = state.where(F.col("delta") > F.lit(tolerance))
            if active.isEmpty():
                return state.select("id", "rank")
            shares = active.join(links, active["id"] == links["src"]).select(
                F.col("dst").alias("id"), (F.col("delta") / F.col("out_degree")).alias("share"))
            received = shares.groupBy("id").agg(F.sum("share").alias("received"))
            delta = F.lit(DAMPING) * F.coalesce(F.col("received"), F.lit(0.0))
            state = materialise(spark, state.join(received, "id", "left").select(
                "id", (F.col("rank") + delta).alias("rank"), delta.alias("delta")))
        raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds")
    finally:
        links.unpersist()


def shortest_paths(spark: SparkSession, edges: DataFrame, source: int,
                   weight: str = "weight", max_rounds: int | None = None) -> DataFrame:
    """Smallest total ``weight`` from ``source`` to every vertex, ``(id, cost)``.

    Weights must be positive. Each round relaxes only the edges leaving the
    vertices that improved in the previous round, keeps a candidate only if it
    is strictly cheaper, and ends when nothing improves. Unreachable vertices
    (and all vertices when ``source`` is not one) keep +Infinity. With
    positive weights the loop ends within (vertices - 1) rounds; reaching
    ``max_rounds`` raises instead of returning a partial answer.
    """
    links = (edges.select("src", "dst", F.col(weight).cast("double").alias("w"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    ids = vertex_ids(edges)
    cost = materialise(spark, ids.select(
        "id", F.when(F.col("id") == F.lit(source), F.lit(0.0))
        .otherwise(F.lit(float("inf"))).alias("cost")))
    frontier = cost.where(F.col("id") == F.lit(source))
    limit = max_rounds if max_rounds is not None else max(ids.count(), 1)
    try:
        for _ in range(limit + 1):
            if frontier.isEmpty():
                return cost
            offers = (frontier.join(links, frontier["id"] == links["src"])
                      .groupBy(F.col("dst").alias("id"))
                      .agg(F.min(F.col("cost") + F.col("w")).alias("offer")))
            improved = materialise(spark, offers.join(cost, "id")
                                    .where(F.col("offer") < F.col("cost"))
                                    .select("id", F.col("offer").alias("cost")))
            cost = materialise(spark, cost.join(
                improved.withColumnRenamed("cost", "better"), "id", "left").select(
                "id", F.coalesce("better", "cost").alias("cost")))
            frontier = improved
        raise RuntimeError(f"cheapest paths still improving after {limit} rounds")
    finally:
        links.unpersist()


def connected_components(spark: SparkSession, graph: Graph, max_rounds: int = 100) -> DataFrame:
    """The smallest vertex id that edges link each vertex to, ``(id, component)``.

    Edges count in both directions; a vertex without any is its own component.
    Every vertex points to a smaller or equal one. In each round an edge offers
    its ends, and what they point to, the smallest id known at the other end;
    then every vertex points where its target does. Pointers so double their
    reach each round, and a long chain takes a logarithmic number of rounds.
    """
    both = graph.edges.select("src", "dst").filter("src <> dst")
    links = both.union(both.select("dst", "src")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    # Written tables, as Spark would multiply the estimated sizes of checkpoints in every round.
    state = saved(spark, graph.vertices.select("id", F.col("id").alias("component")), "components")
    try:
        for _ in range(max_rounds):
            here = state.select(F.col("id").alias("src"), F.col("component").alias("here"))
            there = state.select(F.col("id").alias("dst"), F.col("component").alias("offer"))
            offers = (links.join(here, "src").join(there, "dst").filter("offer < here")
                      .select(F.explode(F.array("src", "here")).alias("id"), "offer")
                      .groupBy("id").agg(F.min("offer").alias("offer")))
            pointed = saved(spark, state.join(offers, "id", "left").select(
                "id", F.least("component", "offer").alias("to"), F.col("offer").isNotNull().alias("moved")), "components")
            targets = pointed.select(F.col("id").alias("to"), F.col("to").alias("component"))
            if pointed.filter("moved").isEmpty():
                return state
            state = saved(spark, pointed.join(targets, "to").select("id", "component"), "components")
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    finally:
        links.unpersist()
