"""Vector groups against all pairs, and role repair against all ways of repairing."""

import itertools

import numpy as np
import pyarrow as pa

from tessera.llm import chat_format, similar_vectors


def test_vector_groups_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 16))
    vectors = centres[draw.integers(0, 30, 600)] + draw.normal(size=(600, 16)) * 0.25
    vectors[:40] = vectors[0]
    labels = [int(x) for x in draw.integers(0, 2, 600)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors.astype(np.float32), labels))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0),
           (904, rows[0][1], None), (905, [], 0), (906, [1.0], 0)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in similar_vectors.similar_vector_groups(table, shard=150).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    root = np.arange(600)
    for _ in range(60):
        root = np.array([root[x].min() for x in linked])
    exact = linked.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(600)])
    assert got.sum() >= 0.98 * exact.sum() and (got <= exact).all()
    assert np.mean([found[i].component_id == root[i] for i in range(600)]) >= 0.98
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _, _ in odd)


def test_rare_pairs_in_several_shards_are_found(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(3000, 64))
    vectors[1:200:2] = vectors[:200:2] + draw.normal(size=(100, 64)) * 0.2
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in similar_vectors.similar_vector_groups(table, shard=1000).collect()}
    assert exact.sum() >= 190 and [found[i] for i in range(3000)] == exact.tolist()


def test_searches_that_miss_rare_pairs_do_not_pass(monkeypatch):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(400, 64))
    vectors[[2, 4, 9]] = vectors[[1, 3, 8]] + draw.normal(size=(3, 64)) * 0.2
    table = pa.table({"class_id": [*range(400)] * 2, "n": [1] * 800, "is_query": [False] * 400 + [True] * 400,
                      "embedding": pa.array([*vectors.tolist()] * 2)})
    # A search that finds nothing but the query itself.
    monkeypatch.setattr(similar_vectors.SmallWorld, "search",
                        lambda self, queries, width: (queries @ self.vectors.T).argmax(axis=1)[:, None])
    links = similar_vectors._compare(0.93)(table).to_pylist()
    assert {r["a"]: r["n"] for r in links if r["b"] is None} == {i: 1 for i in (1, 2, 3, 4, 8, 9)}


def test_unlike_vectors_are_hardly_compared(spark):
    vectors = np.random.default_rng(5).normal(size=(4000, 32))
    table = spark.createDataFrame([(i * 7919, 1, i, 0, v.tolist(), 32) for i, v in enumerate(vectors)],
                                  "class_id long, n long, first_id long, label int, embedding array<double>, size int")
    cells = [r.cells for r in similar_vectors._with_cells(table, 0.93).collect()]
    sizes = np.bincount(np.concatenate(cells))
    assert len(cells) == 4000 and all(cells) and (sizes ** 2).sum() < 4000 ** 2 / 4


def test_searches_that_part_linked_vectors_do_not_pass(monkeypatch):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(400, 64))
    vectors[1::2] = vectors[::2] + draw.normal(size=(200, 64)) * 0.2
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    monkeypatch.setattr(similar_vectors.SmallWorld, "search",
                        lambda self, queries, width: draw.integers(0, 100, (len(queries), width)))
    cells = similar_vectors.near_landmarks(vectors[:100], vectors, 0.93)
    met = [len(set(a) & set(b)) > 0 for a, b in zip(cells[::2].tolist(), cells[1::2].tolist())]
    assert np.mean(met) >= 0.98


def lowest_cost(roles: tuple) -> int:
    """Cost of the cheapest repair, over every choice of roles."""
    best = 10 ** 9
    for chosen in itertools.product(chat_format.ROLES, repeat=len(roles)):
        for merged in itertools.product((False, True), repeat=len(roles)):
            cost, last = 0, None
            for old, new, merge in zip(roles, chosen, merged):
                cost += 0 if old == new else chat_format.RELABEL
                if merge and new == last:
                    cost += chat_format.MERGE
                elif not merge and (last, new) in chat_format.STEPS:
                    cost += chat_format.INSERT * len(chat_format.STEPS[last, new])
                else:
                    cost = 10 ** 9
                last = new
            best = min(best, cost + chat_format.INSERT * ((last != "assistant") + (last == "system")))
    return best


def test_role_repair_is_cheapest_and_legal():
    for roles in itertools.product(("system", "user", "assistant", None), repeat=4):
        repair = chat_format.RoleRepair()
        steps = [s for i, r in enumerate(roles) for s in repair.add(r, str(i))]
        steps += repair.finish()
        turns, cost, given = [], 0, list(roles)
        for role, inserted, merged, text in steps:
            cost += chat_format.INSERT * len(inserted)
            cost += (0 if role == given.pop(0) else chat_format.RELABEL) if text else chat_format.INSERT
            cost += chat_format.MERGE * merged
            turns += [*inserted, *([] if merged else [role])]
        rest = turns[turns[0] == "system":]
        assert rest == ["user", "assistant"] * (len(rest) // 2) and cost == lowest_cost(roles), roles


def test_odd_conversations(spark):
    # Made-up chats: a missing answer, a repeated row, missing values.
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, " Assistant", "yes"), (2, 0, "user", None),
            (None, 0, "user", "lost"), (3, None, None, "")]
    out = chat_format.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    chats = {}
    for r in sorted(out, key=lambda r: r.position):
        chats.setdefault(r.conv_id, []).append((r.role, r.text))
    assert chats[1] == [("user", "hi"), ("assistant", "yes")]
    assert chats[2] == [("user", ""), ("assistant", "")] and chats[None] == [("user", "lost"), ("assistant", "")]
    assert [role for role, _ in chats[3]] == ["user", "assistant"]
