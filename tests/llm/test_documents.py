"""Text operators against brute-force versions on small made-up tables."""

import hashlib
import random

import numpy as np
import pytest

from tessera.llm import (decontamination, line_templates, near_duplicates, pieces, quality,
                         repeated_text, toxicity)

DOCS = "doc_id long, text string, score string, hits int, places string"


def made_up(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéfg") for _ in range(draw.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, a shared passage, odd rows and a long one."""
    base, passage = made_up(1, 120), made_up(2, 60)
    edited = base.split(" ")
    edited[50] = "changed"
    return [(1, base), (2, base), (3, " ".join(edited)), (4, None), (5, ""), (6, "One two"), (7, "one  TWO"),
            (8, f"{made_up(3, 80)}\n{passage}"), (9, f"{passage} {made_up(4, 90)}"), (10, "aaaa" * 100),
            (11, made_up(5, 30_000)), (12, " \n\t"), (12, " \n\t"), (None, made_up(6, 40))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The further columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in texts], DOCS)


def shingles(text):
    table = {c: c + 32 for c in range(65, 91)}
    words = [w for w in (text or "").translate(table).replace("\n", " ").replace("\t", " ").split(" ") if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)}


def test_near_duplicate_groups(docs, texts):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    sets = [(i, shingles(t)) for i, t in texts if i is not None]
    root = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    sizes = dict(sets)
    for row in rows:
        if row.doc_id is not None:
            assert (row.component_id, row.n_shingles) == (root[row.doc_id], len(sizes[row.doc_id]))
            assert row.kept == (row.component_id == row.doc_id)


def test_many_copies_edited_from_one_text(spark):
    """Copies that are like their source but not like each other are one group."""
    base = made_up(9, 150).split(" ")
    rows = [(0, " ".join(base))]
    for i in range(1, 90):
        own, draw = list(base), random.Random(i)
        for place in draw.sample(range(150), 4):
            own[place] = f"new{i}"
        rows.append((i, " ".join(own)))
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}


@pytest.fixture(scope="module")
def family(spark):
    """600 made-up edited copies of a text and 20 heavily edited ones, each like few of the others."""
    base, draw, places = made_up(10, 600).split(" "), random.Random(3), []
    for _ in range(600):
        places.append(draw.sample(range(100), 8))
    for i in range(20):
        places.append(places[20 * i + 7][:4] + draw.sample(range(100, 120), 8))
    rows = []
    for i, own in enumerate(places):
        words = list(base)
        for place in own:
            words[5 * place + 2] = f"new{i}"
        rows.append((i, " ".join(words)))
    sets = [shingles(text) for _, text in rows]
    for i in range(600, 620):
        like = [j for j in range(600) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
        assert 1 <= len(like) <= 20
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_texts_like_one_member_of_a_large_family(family):
    groups = near_duplicates.near_duplicate_groups(family)
    assert {r.component_id for r in groups.collect()} == {0}


def test_one_text_of_a_large_family_is_kept(family, monkeypatch):
    """Also when its long lists are compared in several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 250)
    assert [r.doc_id for r in near_duplicates.keep_one_of_each_group(family).collect()] == [0]


def test_repeated_text_is_removed_byte_for_byte(docs, texts):
    rows = {r.doc_id: r for r in repeated_text.repetition_report(docs).collect()}
    seen = set()
    unique = {i: t for i, t in texts}
    for doc_id in sorted(unique, key=lambda i: (i is not None, i)):
        raw = (unique[doc_id] or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - 99):
            string = raw[start: start + 100]
            if string in seen:
                gone[start: start + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, x in zip(raw, gone) if not x)
        runs = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        row = rows[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), sum(gone), runs)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("partitions", [1, 2])
def test_repeated_rows_keep_their_text(spark, partitions):
    text = made_up(7, 200)
    rows = spark.createDataFrame([(1, text), (2, text), (1, text), (2, text)], "doc_id long, text string")
    report = repeated_text.repetition_report(rows.coalesce(1) if partitions == 1 else rows.repartition(2)).collect()
    size = len(text.encode())
    assert sorted((r.doc_id, r.n_removed) for r in report) == [(1, 0), (1, 0), (2, size), (2, size)]


def test_benchmark_passages(spark, docs, texts, monkeypatch):
    items = [(1, " ".join(texts[0][1].split(" ")[20:35])), (2, "TWO"), (3, None), (4, "..."), (None, "one two")]
    items = spark.createDataFrame(items, "item_id long, text string")
    report = {r.doc_id: r for r in decontamination.contamination_report(docs, items).collect()}
    assert report[1].n_hit == 15 and report[1].n_items == 1 and report[6].n_hit == 1
    assert report[1].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert not report[4].contaminated and report[4].n_words == 0 and not report[9].contaminated
    clean = decontamination.remove_benchmark_passages(docs, items)
    assert clean.columns == docs.columns
    cut = {r.doc_id: r.text for r in clean.collect()}
    words = texts[0][1].split(" ")
    assert cut[1] == " ".join(words[:20] + words[35:]) and cut[4] is None and cut[9] == dict(texts)[9]
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)
    assert {r.doc_id: r for r in decontamination.contamination_report(docs, items).collect()} == report


def test_pieces_give_the_text_back(docs, texts):
    codec = pieces.PieceCodec.load(pieces.model_path())
    odd = ["", " ", "  two  spaces ", "▁ literal", "tab\tline\n", "\U0001f600 一龥", "x" * 5000]
    assert [codec.decode(codec.encode(t)) for t in odd] == odd
    rows = pieces.decode_pieces(pieces.encode_texts(docs, codec), codec).collect()
    assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == len(texts)


def test_best_pieces_have_the_highest_score():
    codec = pieces.PieceCodec([("a", -5.0), ("b", -5.0), ("ab", -6.0), ("abb", -20.0), (" ", -1.0)], [0] * 256)
    assert codec.encode("abb").tolist() == [4, 2, 1]


def test_boilerplate_lines(spark):
    # Made-up notices whose number and date differ from document to document.
    rows = [(i, f"{made_up(i + 50, 12)}\nNotice {i} printed on day {i} of the year\n\n{made_up(i + 90, 9)}")
            for i in range(12)] + [(20, None), (21, ""), (22, "Notice board in the hall was empty for many weeks")]
    clean = {r.doc_id: r for r in line_templates.drop_boilerplate_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        expected = "\n".join([lines[0], *lines[2:]]) if 0 < i < 12 else text
        assert clean[i].text == expected and clean[i].n_dropped == int(0 < i < 12)


def dropped_lines(spark, lines):
    """Numbers of dropped lines, for made-up documents of one line each."""
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return {r.doc_id for r in line_templates.drop_boilerplate_lines(docs).collect() if r.n_dropped}


def test_lines_with_a_common_opening_stay(spark):
    openings = [f"It was the {made_up(i, 1)}x {made_up(i + 40, 1)}y" for i in range(20)]
    figures = [f"{i} {i * 7} {i * 3} {i + 5}" for i in range(20)]
    assert dropped_lines(spark, openings + figures) == set()


def test_several_templates_share_a_leaf(spark):
    copies = [line for line in ("Read the full story on our front page", "Read the full terms before you sign up",
                                "Read the full list of all known issues") for _ in range(12)]
    names = [f"Read the full report that {made_up(i, 1)}x wrote today" for i in range(12)]
    other = [f"Read the full {' '.join(made_up(100 * i + j, 1) + 'z' for j in range(5))}" for i in range(60)]
    assert dropped_lines(spark, copies + names + other) == set(range(48)) - {0, 12, 24, 36}


def test_quality_on_held_out_documents(spark, sf01):
    rows = quality.document_quality(spark, sf01).join(
        spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality").dropna(), "doc_id")
    held = rows.filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)


def test_toxic_documents_score_higher(spark, sf01):
    rows = toxicity.document_toxicity(spark, sf01).withColumnRenamed("toxic", "found").join(
        spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic").dropna(), "doc_id").collect()
    assert sum(r.found == bool(r.toxic) for r in rows) >= 0.9 * len(rows)


def test_every_document_is_in_a_pair(monkeypatch):
    monkeypatch.setattr(quality, "PAIRS", 1)
    x, good = np.zeros((50, 1)), np.arange(50) < 5
    x[-1] = 1
    assert all(quality.preference_weights(np.roll(x, -i, axis=0), good)[0] < 0 for i in range(45))


def test_bounded_samples_keep_the_share_of_labels(spark, monkeypatch):
    # Made-up labels that say next to nothing about the texts; one in seven is bad and toxic.
    docs = spark.createDataFrame([(i, made_up(i, 30) + " marked" * (i % 42 == 0)) for i in range(700)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 > 0), int(i % 7 == 0)) for i in range(700)],
                                   "doc_id long, quality int, toxic int")
    monkeypatch.setattr(quality, "DOCUMENTS_PER_LABEL", 60)
    monkeypatch.setattr(toxicity, "DOCUMENTS_PER_LABEL", 60)
    rejected = quality.score_quality(docs, quality.fit_quality(docs, labels)).filter("score < 0.5").count()
    flagged = toxicity.score_toxicity(docs, toxicity.fit_severity(docs, labels)).filter("toxic").count()
    assert rejected < 210 and flagged < 210
