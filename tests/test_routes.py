"""Route graph queries: DuckDB for the single-pass ones, plain-Python
recurrences and Dijkstra for the loops, and the three-airport toy graph."""

import heapq
import math

import pytest

from tessera.operators.graph import build_graph, degrees, pagerank, shortest_paths, triplets
from tessera.plans import routes as G
from tests.oracle import assert_matches, run_sql

CASES = [
    (G.airports_from_origins, G.AIRPORTS_FROM_ORIGINS_SQL, False),
    (G.route_edges, G.ROUTE_EDGES_SQL, False),
    (G.route_graph_vertices, G.ROUTE_GRAPH_VERTICES_SQL, False),
    (G.route_graph_size, G.ROUTE_GRAPH_SIZE_SQL, False),
    (G.route_triplets, G.ROUTE_TRIPLETS_SQL, False),
    (G.long_routes, G.LONG_ROUTES_SQL, False),
    (G.longest_routes_described, G.LONGEST_ROUTES_DESCRIBED_SQL, True),
    (G.airport_degrees, G.AIRPORT_DEGREES_SQL, False),
    (G.max_degree_airports, G.MAX_DEGREE_AIRPORTS_SQL, True),
    (G.top_incoming_airports, G.TOP_INCOMING_AIRPORTS_SQL, True),
    (G.top_outgoing_airports, G.TOP_OUTGOING_AIRPORTS_SQL, True),
    (G.route_fares, G.ROUTE_FARES_SQL, False),
    (G.highest_fare_routes, G.HIGHEST_FARE_ROUTES_SQL, True),
    (G.lowest_fare_routes, G.LOWEST_FARE_ROUTES_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql, ordered):
    base = request.getfixturevalue(which)
    assert_matches(query(spark, base), sql, base, ordered)


def _edges(base):
    e = run_sql("SELECT DISTINCT org_id AS src, dest_id AS dst, dist FROM flights", base)
    return [(int(a), int(b), int(c)) for a, b, c in zip(e["src"], e["dst"], e["dist"])]


def plain_pagerank(edges, tol=0.1):
    ids = {x for e in edges for x in e[:2]}
    out = {}
    for s, _, *_ in edges:
        out[s] = out.get(s, 0) + 1
    rank = {v: 0.15 for v in ids}
    delta = dict(rank)
    while any(delta[v] > tol for v in ids):
        got = {}
        for s, d, *_ in edges:
            if delta[s] > tol:
                got[d] = got.get(d, 0.0) + delta[s] / out[s]
        delta = {v: 0.85 * got.get(v, 0.0) for v in ids}
        rank = {v: rank[v] + delta[v] for v in ids}
    return rank


def dijkstra(edges, source, weight):
    ids = {x for e in edges for x in e[:2]}
    adj = {}
    for e in edges:
        adj.setdefault(e[0], []).append((e[1], weight(e)))
    best = {v: math.inf for v in ids}
    if source not in ids:
        return best
    best[source] = 0.0
    heap = [(0.0, source)]
    while heap:
        c, v = heapq.heappop(heap)
        if c > best[v]:
            continue
        for w, x in adj.get(v, []):
            if c + x < best[w]:
                best[w] = c + x
                heapq.heappush(heap, (c + x, w))
    return best


def test_pagerank_matches_plain_recurrence(spark, sf01):
    expected = plain_pagerank(_edges(sf01))
    got = {r.id: r.rank for r in G.airport_pagerank(spark, sf01).collect()}
    assert set(got) == set(expected)
    for v, r in expected.items():
        assert math.isclose(got[v], r, rel_tol=1e-9), (v, got[v], r)


def test_cheapest_fares_match_dijkstra(spark, odd):
    edges = _edges(odd)
    expected = dijkstra(edges, G.DEFAULT_SOURCE, lambda e: 50 + e[2] / 20.0)
    rows = G.cheapest_fares_from_source(spark, odd).collect()
    got = {r.id: r.cost for r in rows}
    assert set(got) == set(expected)
    for v, c in expected.items():
        assert (math.isinf(c) and math.isinf(got[v])) or math.isclose(got[v], c, rel_tol=1e-9)
    costs = [(r.cost, r.id) for r in rows]
    assert costs == sorted(costs)


def test_unknown_source_reaches_nothing(spark, sf001):
    rows = G.cheapest_fares_from_source(spark, sf001, source=-5).collect()
    assert rows and all(math.isinf(r.cost) for r in rows)


def test_report_agrees_with_parts(spark, sf01):
    r = G.route_graph_report(spark, sf01).collect()[0]
    size = G.route_graph_size(spark, sf01).collect()[0]
    assert (r.num_vertices, r.num_edges) == (size.num_vertices, size.num_edges)
    best = {x.kind: x.id for x in G.max_degree_airports(spark, sf01).collect()}
    assert (r.max_in_id, r.max_out_id, r.max_degree_id) == (best["in"], best["out"], best["total"])
    ranks = plain_pagerank(_edges(sf01))
    assert r.top_rank_id == min(ranks, key=lambda v: (-ranks[v], v))
    assert r.max_dist == max(e[2] for e in _edges(sf01))


def toy_graph(spark):
    vertices = spark.createDataFrame([(1, "SFO"), (2, "ORD"), (3, "DFW")], "id bigint, name string")
    edges = spark.createDataFrame([(1, 2, 1800), (2, 3, 800), (3, 1, 1400)],
                                  "src bigint, dst bigint, dist int")
    return build_graph(vertices, edges)


def test_toy_graph(spark):
    g = toy_graph(spark)
    assert g.vertices.count() == 3 and g.edges.count() == 3
    named = sorted((r.src_name, r.dst_name, r.dist) for r in triplets(g).collect())
    assert named == [("DFW", "SFO", 1400), ("ORD", "DFW", 800), ("SFO", "ORD", 1800)]
    ranks = pagerank(spark, g.edges, 0.1).collect()
    assert all(math.isclose(r.rank, 0.47799375, rel_tol=1e-12) for r in ranks)
    assert len(ranks) == 3


def test_degrees_count_self_loops_and_parallel_edges(spark):
    edges = spark.createDataFrame([(1, 1, 5), (1, 2, 5), (1, 2, 6), (3, 2, 1)],
                                  "src bigint, dst bigint, dist int")
    got = {r.id: (r.in_degree, r.out_degree, r.degree) for r in degrees(edges).collect()}
    assert got == {1: (1, 3, 4), 2: (3, 0, 3), 3: (0, 1, 1)}


def test_two_hops_cheaper_than_one(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (1, 3, 5.0), (4, 1, 1.0)],
                                  "src bigint, dst bigint, weight double")
    got = {r.id: r.cost for r in shortest_paths(spark, edges, 1).collect()}
    assert got[1] == 0.0 and got[2] == 1.0 and got[3] == 2.0 and math.isinf(got[4])


def test_known_fares(spark):
    # Routes whose fares and cheapest totals are known: LMT->PDX 241 miles,
    # LMT->SFO 315, PDX->EUG 106.
    from tessera.functions.columns import route_fare
    edges = spark.createDataFrame([(1, 2, 241), (1, 3, 315), (2, 4, 106)],
                                  "src bigint, dst bigint, dist int").withColumn(
        "fare", route_fare("dist"))
    got = {r.id: round(r.cost, 6) for r in shortest_paths(spark, edges, 1, "fare").collect()}
    assert got == {1: 0.0, 2: 62.05, 3: 65.75, 4: 117.35}
    fares = [round(r.f, 6) for r in spark.createDataFrame(
        [(692,), (654,), (1269,), (1670,)], "d int").select(route_fare("d").alias("f")).collect()]
    assert fares == [84.6, 82.7, 113.45, 133.5]


def _random_graph(seed, vertices, edges):
    import random
    rnd = random.Random(seed)
    out = set()
    while len(out) < edges:
        s, d = rnd.randrange(vertices), rnd.randrange(vertices)
        out.add((s, d, rnd.choice([100, 250, 400, 400, 1200])))
    # A self-loop, a parallel edge and a vertex that is only a destination.
    out |= {(0, 0, 300), (1, 2, 999), (1, 2, 1000), (vertices - 1, vertices + 5, 50)}
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_loops_on_random_graphs(spark, seed):
    edges = _random_graph(seed, 25, 60)
    df = spark.createDataFrame(edges, "src bigint, dst bigint, dist int")
    ranks = {r.id: r.rank for r in pagerank(spark, df, 0.1).collect()}
    expected = plain_pagerank(edges)
    assert set(ranks) == set(expected)
    assert all(math.isclose(ranks[v], expected[v], rel_tol=1e-9) for v in expected)
    priced = df.withColumn("weight", 50 + df["dist"] / 20.0)
    costs = {r.id: r.cost for r in shortest_paths(spark, priced, 1).collect()}
    best = dijkstra(edges, 1, lambda e: 50 + e[2] / 20.0)
    for v, c in best.items():
        assert (math.isinf(c) and math.isinf(costs[v])) or math.isclose(costs[v], c, rel_tol=1e-9)


def test_important_airports_are_the_top_ranked_origins(spark, sf01):
    ranks = plain_pagerank(_edges(sf01))
    pairs = run_sql("SELECT DISTINCT org_id AS id, origin AS name FROM flights", sf01)
    named = sorted(((-ranks[int(i)], int(i), n) for i, n in zip(pairs["id"], pairs["name"])))
    expected = [(i, n) for _, i, n in named[:4]]
    got = G.important_airports(spark, sf01).collect()
    assert [(r.id, r.name) for r in got] == expected
    assert all(math.isclose(r.rank, ranks[r.id], rel_tol=1e-9) for r in got)
