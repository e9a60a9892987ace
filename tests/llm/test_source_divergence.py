"""Source distances and typical terms against a loop over terms."""

import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import source_divergence
from tessera.llm.stages import Stages


def plain_divergence(rows: list[tuple], min_documents: int, top: int) -> list[tuple]:
    rows = [tuple(x or "" for x in row) for row in rows]
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    words = [(lang, source, re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text.translate(lower))) for lang, source, text in rows]
    found = []
    for lang in {r[0] for r in rows}:
        documents = Counter(t for a, _, terms in words if a == lang for t in set(terms))
        kept = [t for t, n in documents.items() if n >= min_documents]

        def shares(source: str | None) -> dict:
            counts = Counter(t for a, b, terms in words if a == lang and source in (None, b) for t in terms if t in kept)
            return {t: (counts[t], 1 + 10 ** 9 * (counts[t] + 2) // (counts.total() + 2 * len(kept))) for t in kept}

        def figure(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        own = {source: shares(source) for a, source, _ in words if a == lang}
        whole = shares(None)
        for source, p in own.items():
            pairs = [(other, sum(figure(p[t][1], q[t][1]) for t in kept)) for other, q in own.items() if other != source]
            terms = [(t, figure(p[t][1], whole[t][1])) for t in kept if p[t][0] and p[t][1] > whole[t][1]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                found += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)]
    return sorted(found)


@pytest.fixture()
def rows():
    draw = np.random.default_rng(7)
    words = np.array([f"{w}{'é' * (i % 3)}" for i, w in enumerate(["the", "Cat", "dog", "sun", "sea", "sky", "ant", "bee", "cow", "ΣΑ"])])
    texts = [(str(draw.choice(["en", "de"])), f"s{draw.integers(0, 6)}", " ".join(words[(draw.exponential(2, 40)).astype(int) % 10]))
             for _ in range(200)]
    return [*texts, *texts[:20], (None, None, None), ("en", "quiet", None), ("en", "numbers", "12 34"), ("fr", "a", "rare"),
            ("fr", "b", "word"), ("en", "hot", "cat " * 5000)]


def test_equals_a_loop_over_terms(spark, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 3)
    monkeypatch.setattr(source_divergence, "TERMS_AT_ONCE", 2)
    monkeypatch.setattr(source_divergence, "SOURCES_AT_ONCE", 3)
    monkeypatch.setattr(source_divergence, "COUNTED_TERMS", 50)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(4)
    found = source_divergence.source_divergence(Stages(spark, "test"), docs, min_documents=5, top_terms=3)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 5, 3)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.source_divergence(Stages(spark, "test"), docs).collect() == []
