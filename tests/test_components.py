"""Connected components and the closure of the busiest airport."""

import random

from tessera.operators.graph import Graph, connected_components
from tessera.plans import routes
from tests.oracle import run_sql


def components(spark, ids, edges, **kwargs):
    graph = Graph(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long"))
    rows = connected_components(spark, graph, **kwargs).collect()
    assert len(rows) == len(ids)
    return {r.id: r.component for r in rows}


def plain_components(ids, edges):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_random_graphs_loops_and_isolated_vertices(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(5, 5), (7, 8), (7, 8), (8, 7)]
    assert components(spark, range(310), edges) == plain_components(range(310), edges)


def test_long_chains_settle_in_few_rounds(spark):
    ordered = [(i, i + 1) for i in range(3000)]
    mixed = list(range(3001))
    random.Random(4).shuffle(mixed)
    for edges in (ordered, list(zip(mixed, mixed[1:]))):
        assert set(components(spark, range(3001), edges, max_rounds=16).values()) == {0}


def test_hub_closure(spark, sf01, scratch):
    flights = spark.read.parquet(f"{sf01}/flights.parquet").filter("dofm = 3 AND (org_id = 10100 OR dest_id = 10100 OR flnum % 9 = 0)")
    flights.union(flights).write.parquet(f"{scratch}/flights.parquet/part")
    view = "(SELECT * FROM read_parquet('%s'))" % f"{scratch}/flights.parquet/part/*.parquet"
    edges = run_sql(f"SELECT DISTINCT org_id, dest_id, dist FROM {view}", sf01).itertuples(index=False)
    edges = [(int(a), int(b)) for a, b, _ in edges]
    ids = {i for e in edges for i in e}
    hub = min(ids, key=lambda i: (-sum((a == i) + (b == i) for a, b in edges), i))
    left = plain_components(ids - {hub}, [e for e in edges if hub not in e])
    names = {int(r.org_id): r.name for r in run_sql(f"SELECT org_id, min(origin) AS name FROM {view} GROUP BY 1", sf01).itertuples()}
    spark.read.parquet(f"{scratch}/flights.parquet/part").write.parquet(f"{scratch}/again/flights.parquet")
    found = {r.id: tuple(r)[1:] for r in routes.hub_closure_groups(spark, f"{scratch}/again").collect()}
    sizes = list(left.values())
    assert found == {i: (names.get(i, "nowhere"), g, sizes.count(g)) for i, g in left.items()}
    assert len(set(left.values())) > 1
