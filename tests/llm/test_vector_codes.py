"""Vector codes against plain rounds of comparing every part with every entry."""

import numpy as np
import pytest

from tessera.llm import vector_codes
from tessera.llm.stages import Stages


def plain_codes(units: np.ndarray, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    books = units[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distances = ((units[:, :, None] - books) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if step < rounds:
            for part in range(units.shape[1]):
                for entry in set(codes[:, part]):
                    own = units[codes[:, part] == entry, part]
                    books[part, entry] = own.sum(axis=0) // len(own)
    return codes, distances.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("entries,rounds", [(64, 2), (20, 5), (1, 1)])
def test_codes_equal_full_comparisons(spark, entries, rounds):
    draw = np.random.default_rng(5)
    vectors = np.round(draw.normal(size=(9, 32))[draw.integers(0, 9, 700)] + draw.normal(size=(700, 32)) * 0.3, 2)
    vectors[100:140] = vectors[3]
    rows = [(i, v.tolist(), i % 7 or None) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [None] * 32, 1), (-3, [float("nan")] * 32, 1), (-4, [float("inf")] + [0.0] * 31, 1)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, units int").repartition(3)
    coded, books = vector_codes.encode_vectors(Stages(spark, "test"), table, entries=entries, rounds=rounds)
    found = sorted(coded.collect())
    codes, errors, expected = plain_codes(np.floor(vectors * 256).astype(np.int64).reshape(700, 16, 2), entries, rounds)
    assert coded.columns == ["vec_id", "units", "code", "error"]
    assert [r.units for r in found] == [r[2] for r in rows]
    assert [bytes(r.code) for r in found] == [c.astype(np.uint8).tobytes() for c in codes]
    assert [r.error for r in found] == errors.tolist()
    assert (books == expected).all()


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(6)
    x, book = draw.integers(-300, 300, (500, 4)), draw.integers(-300, 300, (40, 4))
    near, lower, outer = vector_codes.compare_all(x, book, 6)
    for listed in (6, 9, 4):
        moved = book + draw.integers(-20, 20, book.shape)
        steps = np.ceil(np.sqrt(((moved - book) ** 2).sum(axis=1)) * 8).astype(np.int64) + 1
        book = moved
        near, lower, outer, full, _ = vector_codes.reassign(x, book, steps, near, lower, outer, listed)
        distances = np.sqrt(((x[:, None] - book) ** 2).sum(axis=2)) * 8
        assert (near[:, 0] == distances.argmin(axis=1)).all() and full < 500
        assert (lower <= np.take_along_axis(distances, near, axis=1)).all()
        np.put_along_axis(distances, near, np.inf, axis=1)
        assert (outer <= distances.min(axis=1)).all()


def test_short_empty_and_missing_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 3), (1, [0.5] * 3), (2, [])], "vec_id long, embedding array<float>")
    coded, books = vector_codes.encode_vectors(Stages(spark, "test"), table)
    assert sorted((r.vec_id, r.code[0], r.error) for r in coded.collect()) == [(1, 0, 0), (1, 0, 0), (2, 2, 0)]
    assert books.shape == (16, 3, 1)
    coded, books = vector_codes.encode_vectors(Stages(spark, "test"), table.filter("vec_id > 2"))
    assert coded.collect() == [] and coded.columns == ["vec_id", "code", "error"] and books.size == 0
