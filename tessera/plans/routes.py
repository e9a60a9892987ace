"""The route graph built from flight records.

Vertices are airport ids seen as an origin or a destination; an airport's
name is the smallest origin code recorded for it, or ``nowhere`` when it is
only ever a destination. Edges are the distinct (origin id, destination id,
distance) triples, so a route flown at two distances is two parallel edges.
The fare of an edge is 50 + distance / 20.

Edges and names both come from one aggregate over the flights (the only
pass over the data volume), checkpointed once per job; everything after
works on the small graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import route_description, route_fare
from tessera.operators.graph import (Graph, build_graph, connected_components, degrees, pagerank, shortest_paths,
                                     triplets)
from tessera.operators.relational import materialise
from tessera.sources.tables import read_table

# Source airport used when none is given: the busiest origin in the flight data.
DEFAULT_SOURCE = 10100
# Tolerance of the PageRank loop.
PAGERANK_TOLERANCE = 0.1
# Distance above which a route counts as long.
LONG_ROUTE_MILES = 1000


def flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flight records with their declared schema."""
    return read_table(spark, base_dir, "flights")


def route_rows(flight_rows: DataFrame) -> DataFrame:
    """Distinct (src, dst, dist, origin code): the only pass over the flights
    the graph needs. Codes are part of the key, which keeps this a hash
    aggregate; a source with two codes has two rows for an edge."""
    return flight_rows.select(F.col("org_id").alias("src"), F.col("dest_id").alias("dst"),
                              "dist", F.col("origin").alias("origin_name")).distinct()


def edges_of(routes: DataFrame) -> DataFrame:
    """The graph edges ``(src, dst, dist)`` of the route rows."""
    return routes.select("src", "dst", "dist").distinct()


def direct_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The edges straight from the flights, for jobs that use them once."""
    return flights(spark, base_dir).select(F.col("org_id").alias("src"), F.col("dest_id").alias("dst"),
                                           "dist").distinct()


def origin_names(routes: DataFrame) -> DataFrame:
    """The smallest origin code of every origin id, from the route rows (the
    minimum over a source's edges is the minimum over its flights)."""
    return routes.groupBy(F.col("src").alias("id")).agg(F.min("origin_name").alias("name"))


def route_graph(spark: SparkSession, base_dir: str) -> Graph:
    """The graph of the flights under ``base_dir``.

    The route rows are checkpointed once: edges, names and vertex ids are
    each used several times per job, and without it every use would rescan
    the flights (column pruning makes the uses differ, so Spark cannot share
    one exchange between them).
    """
    routes = materialise(spark, route_rows(flights(spark, base_dir)))
    return build_graph(origin_names(routes), edges_of(routes))


# --- the graph itself --------------------------------------------------------------------

_EDGES_CTE = "edges AS (SELECT DISTINCT org_id AS src, dest_id AS dst, dist FROM flights)"
_VERTICES_CTE = """
ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
names AS (SELECT org_id AS id, min(origin) AS name FROM flights GROUP BY org_id),
vertices AS (SELECT ids.id, coalesce(names.name, 'nowhere') AS name
             FROM ids LEFT JOIN names ON ids.id = names.id)"""
_DEGREES_CTE = """
degrees AS (
  SELECT v.id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
         coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
  FROM vertices v
  LEFT JOIN (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst) i ON v.id = i.id
  LEFT JOIN (SELECT src AS id, count(*) AS n FROM edges GROUP BY src) o ON v.id = o.id)"""


def airports_from_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (origin id, origin code) pairs; destination-only ids are absent."""
    return flights(spark, base_dir).select(F.col("org_id").alias("id"),
                                           F.col("origin").alias("name")).distinct()


AIRPORTS_FROM_ORIGINS_SQL = """
SELECT DISTINCT org_id AS id, origin AS name FROM flights
"""


def route_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The graph's edges."""
    return direct_edges(spark, base_dir)


ROUTE_EDGES_SQL = f"WITH {_EDGES_CTE} SELECT src, dst, dist FROM edges"


def route_graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The graph's vertices with names, ``nowhere`` for destination-only ids."""
    return route_graph(spark, base_dir).vertices


ROUTE_GRAPH_VERTICES_SQL = f"WITH {_EDGES_CTE}, {_VERTICES_CTE} SELECT id, name FROM vertices"


def route_graph_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of vertices and of edges."""
    g = route_graph(spark, base_dir)
    edge_count = g.edges.agg(F.count(F.lit(1))).scalar()
    return g.vertices.agg(F.count(F.lit(1)).alias("num_vertices")).select(
        "num_vertices", edge_count.alias("num_edges"))


ROUTE_GRAPH_SIZE_SQL = f"""
WITH {_EDGES_CTE}, {_VERTICES_CTE}
SELECT (SELECT count(*) FROM vertices) AS num_vertices, (SELECT count(*) FROM edges) AS num_edges
"""


def route_triplets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each edge with both endpoint names."""
    return triplets(route_graph(spark, base_dir)).select(
        "src", "dst", "dist", "src_name", "dst_name")


ROUTE_TRIPLETS_SQL = f"""
WITH {_EDGES_CTE}, {_VERTICES_CTE}
SELECT e.src, e.dst, e.dist, s.name AS src_name, d.name AS dst_name
FROM edges e JOIN vertices s ON e.src = s.id JOIN vertices d ON e.dst = d.id
"""


def long_routes(spark: SparkSession, base_dir: str,
                miles: int = LONG_ROUTE_MILES) -> DataFrame:
    """Edges longer than ``miles``."""
    return direct_edges(spark, base_dir).where(F.col("dist") > F.lit(miles))


LONG_ROUTES_SQL = f"WITH {_EDGES_CTE} SELECT src, dst, dist FROM edges WHERE dist > 1000"


def longest_routes_described(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k longest edges in words, longest first (ties by src, dst).

    The top k is taken before the names are joined, so the joins see k rows.
    """
    g = route_graph(spark, base_dir)
    top = g.edges.orderBy(F.desc("dist"), "src", "dst").limit(k)
    named = triplets(Graph(g.vertices, top))
    return named.select("src", "dst", "dist",
                        route_description("dist", "src_name", "dst_name").alias("description")
                        ).orderBy(F.desc("dist"), "src", "dst")


LONGEST_ROUTES_DESCRIBED_SQL = f"""
WITH {_EDGES_CTE}, {_VERTICES_CTE}
SELECT e.src, e.dst, e.dist,
       'Distance ' || e.dist || ' from ' || s.name || ' to ' || d.name || '.' AS description
FROM edges e JOIN vertices s ON e.src = s.id JOIN vertices d ON e.dst = d.id
ORDER BY e.dist DESC, e.src, e.dst LIMIT 10
"""


# --- degrees -------------------------------------------------------------------------------

def airport_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """In, out and total degree of every airport."""
    return degrees(route_graph(spark, base_dir).edges)


AIRPORT_DEGREES_SQL = f"""
WITH {_EDGES_CTE}, {_VERTICES_CTE}, {_DEGREES_CTE}
SELECT id, in_degree, out_degree, degree FROM degrees
"""


def max_degree_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airport with the largest in, out and total degree (ties: smaller id).

    One aggregate per kind with ``max_by`` over (degree, -id): no sort and no
    window over all vertices.
    """
    g = route_graph(spark, base_dir)
    d = degrees(g.edges)
    kinds = d.select(F.explode(F.array(
        F.struct(F.lit("in").alias("kind"), F.col("id"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("kind"), F.col("id"), F.col("out_degree").alias("degree")),
        F.struct(F.lit("total").alias("kind"), F.col("id"), F.col("degree").alias("degree"))
    )).alias("k")).select("k.*")
    best = kinds.groupBy("kind").agg(
        F.max_by(F.struct("id", "degree"), F.struct(F.col("degree"), -F.col("id"))).alias("b"))
    return (best.select("kind", "b.id", "b.degree").join(g.vertices, "id")
            .select("kind", "id", "name", "degree").orderBy("kind"))


MAX_DEGREE_AIRPORTS_SQL = f"""
WITH {_EDGES_CTE}, {_VERTICES_CTE}, {_DEGREES_CTE},
kinds AS (SELECT 'in' AS kind, id, in_degree AS degree FROM degrees
          UNION ALL SELECT 'out', id, out_degree FROM degrees
          UNION ALL SELECT 'total', id, degree FROM degrees),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY degree DESC, id) AS r
           FROM kinds)
SELECT r.kind, r.id, v.name, r.degree FROM ranked r JOIN vertices v ON r.id = v.id
WHERE r.r = 1 ORDER BY r.kind
"""


def _top_by_degree(spark: SparkSession, base_dir: str, column: str, k: int) -> DataFrame:
    g = route_graph(spark, base_dir)
    top = degrees(g.edges).orderBy(F.desc(column), "id").limit(k)
    return (top.join(g.vertices, "id").select("id", "name", column)
            .orderBy(F.desc(column), "id"))


def top_incoming_airports(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k airports with the most incoming routes, named."""
    return _top_by_degree(spark, base_dir, "in_degree", k)


TOP_INCOMING_AIRPORTS_SQL = f"""
WITH {_EDGES_CTE}, {_VERTICES_CTE}, {_DEGREES_CTE}
SELECT d.id, v.name, d.in_degree FROM degrees d JOIN vertices v ON d.id = v.id
ORDER BY d.in_degree DESC, d.id LIMIT 3
"""


def top_outgoing_airports(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k airports with the most outgoing routes, named."""
    return _top_by_degree(spark, base_dir, "out_degree", k)


TOP_OUTGOING_AIRPORTS_SQL = f"""
WITH {_EDGES_CTE}, {_VERTICES_CTE}, {_DEGREES_CTE}
SELECT d.id, v.name, d.out_degree FROM degrees d JOIN vertices v ON d.id = v.id
ORDER BY d.out_degree DESC, d.id LIMIT 3
"""


# --- fares ----------------------------------------------------------------------------------

def route_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every edge with its fare."""
    return direct_edges(spark, base_dir).withColumn("fare", route_fare("dist"))


ROUTE_FARES_SQL = f"""
WITH {_EDGES_CTE} SELECT src, dst, dist, 50 + dist / 20.0 AS fare FROM edges
"""


def _fare_extreme(spark: SparkSession, base_dir: str, k: int, highest: bool) -> DataFrame:
    g = route_graph(spark, base_dir)
    order = [F.desc("fare") if highest else F.asc("fare"), "src", "dst"]
    top = g.edges.withColumn("fare", route_fare("dist")).orderBy(*order).limit(k)
    return triplets(Graph(g.vertices, top)).orderBy(*order).select("src_name", "dst_name", "fare")


def highest_fare_routes(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """The k most expensive direct routes, named."""
    return _fare_extreme(spark, base_dir, k, highest=True)


HIGHEST_FARE_ROUTES_SQL = f"""
WITH {_EDGES_CTE}, {_VERTICES_CTE}
SELECT s.name AS src_name, d.name AS dst_name, 50 + e.dist / 20.0 AS fare
FROM edges e JOIN vertices s ON e.src = s.id JOIN vertices d ON e.dst = d.id
ORDER BY fare DESC, e.src, e.dst LIMIT 4
"""


def lowest_fare_routes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k cheapest direct routes, named."""
    return _fare_extreme(spark, base_dir, k, highest=False)


LOWEST_FARE_ROUTES_SQL = f"""
WITH {_EDGES_CTE}, {_VERTICES_CTE}
SELECT s.name AS src_name, d.name AS dst_name, 50 + e.dist / 20.0 AS fare
FROM edges e JOIN vertices s ON e.src = s.id JOIN vertices d ON e.dst = d.id
ORDER BY fare ASC, e.src, e.dst LIMIT 10
"""


def cheapest_fares_from_source(spark: SparkSession, base_dir: str,
                               source: int = DEFAULT_SOURCE) -> DataFrame:
    """Cheapest total fare from ``source`` to every airport, named, cheapest
    first (ties by id); unreachable airports cost +Infinity."""
    g = route_graph(spark, base_dir)
    priced = g.edges.withColumn("fare", route_fare("dist"))
    costs = shortest_paths(spark, priced, source, weight="fare")
    return costs.join(g.vertices, "id").select("id", "name", "cost").orderBy("cost", "id")


# --- PageRank --------------------------------------------------------------------------------

def airport_pagerank(spark: SparkSession, base_dir: str,
                     tolerance: float = PAGERANK_TOLERANCE) -> DataFrame:
    """Rank of every airport by the tolerance-driven PageRank."""
    return pagerank(spark, route_graph(spark, base_dir).edges, tolerance)


def important_airports(spark: SparkSession, base_dir: str, k: int = 4,
                       tolerance: float = PAGERANK_TOLERANCE) -> DataFrame:
    """The k highest-ranked airports that appear as an origin, with names."""
    routes = materialise(spark, route_rows(flights(spark, base_dir)))
    ranks = pagerank(spark, edges_of(routes), tolerance)
    named = ranks.join(routes.select(F.col("src").alias("id"), F.col("origin_name").alias("name")).distinct(), "id")
    return named.orderBy(F.desc("rank"), "id", "name").limit(k).select("id", "name", "rank")


def route_graph_report(spark: SparkSession, base_dir: str,
                       tolerance: float = PAGERANK_TOLERANCE) -> DataFrame:
    """One row: graph size, longest distance, the ids with the largest in,
    out and total degree and the top-ranked id (ties to the smaller id)."""
    g = route_graph(spark, base_dir)
    d = degrees(g.edges)

    def best(column: str):
        return F.max_by(F.col("id"), F.struct(F.col(column), -F.col("id")))

    ranks = pagerank(spark, g.edges, tolerance)
    top_rank = ranks.agg(F.max_by(F.col("id"), F.struct(F.col("rank"), -F.col("id")))).scalar()
    max_dist = g.edges.agg(F.max("dist")).scalar()
    # Every vertex is an edge endpoint, so the degree table has one row per
    # vertex and its out-degrees add up to the number of edges.
    return d.agg(
        F.count(F.lit(1)).alias("num_vertices"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("num_edges"),
        best("in_degree").alias("max_in_id"), best("out_degree").alias("max_out_id"),
        best("degree").alias("max_degree_id"),
    ).select("num_vertices", "num_edges", max_dist.alias("max_dist"), "max_in_id",
             "max_out_id", "max_degree_id", top_rank.alias("top_rank_id"))


# --- what if the hub closes ------------------------------------------------------------------

def hub_closure_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which airports routes still link once the busiest one closes.

    The airport with the most edges (ties to the smaller id) goes with its
    edges. Each remaining one gets the smallest id in its group and the
    group's size; an airport that only the hub served is a group of its own.
    """
    graph = route_graph(spark, base_dir)
    hub = degrees(graph.edges).orderBy(F.desc("degree"), "id").limit(1).select("id").scalar()
    open_graph = Graph(materialise(spark, graph.vertices.where(F.col("id") != hub)),
                       materialise(spark, graph.edges.where((F.col("src") != hub) & (F.col("dst") != hub))))
    groups = connected_components(spark, open_graph).withColumnRenamed("component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return open_graph.vertices.join(groups, "id").join(sizes, "group_id").select("id", "name", "group_id", "group_size")
