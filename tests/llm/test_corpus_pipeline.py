"""What each pipeline stage keeps and removes, on documents made up for the test."""

import random

import pytest

import corpus_pipeline

SENTENCE = "This ordinary line stands in many of the documents of this collection."


def prose(seed: int, n: int = 150) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeioubcdlmnrst") for _ in range(draw.randint(2, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[i: i + 15]).capitalize() + "." for i in range(0, n, 15))


@pytest.fixture(scope="module")
def rows():
    copy = prose(1)
    texts = [(1, copy), (2, copy), (3, prose(3)), (3, copy), (4, prose(4)), (4, prose(4)), (5, None), (5, None), (None, prose(6)),
             (7, prose(7) + "\n" + prose(99, 30)), (7, prose(8)), *((i, f"{prose(i)}\n{SENTENCE}") for i in range(20, 35))]
    # Own columns with names that the stages use for theirs.
    return [(doc_id, text, 0.1, "n", "p", len(text or "")) for doc_id, text in texts]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, score double, n_dropped string, places string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b", prose(99, 30))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def result(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    return sorted(map(tuple, kept.collect()), key=repr)


def test_without_labels_all_documents_stay(spark, tables, rows):
    assert result(spark, tables, corpus_pipeline.keep_good_documents) == sorted(rows, key=repr)


def test_only_the_common_line_goes(spark, tables, rows):
    expected = []
    for doc_id, text, *others, n in rows:
        if text and SENTENCE in text and doc_id != 20:
            text = text.removesuffix(f"\n{SENTENCE}")
            n = len(text)
        expected.append((doc_id, text, *others, n if text is not None else None))
    assert result(spark, tables, corpus_pipeline.drop_boilerplate) == sorted(expected, key=repr)


def test_one_text_of_each_group_stays_once(spark, tables, rows):
    expected = [r for i, r in enumerate(rows) if i not in (1, 3, 5)]
    assert result(spark, tables, corpus_pipeline.keep_one_of_each_group) == sorted(expected, key=repr)


def test_benchmark_passage_is_cut(spark, tables, rows):
    found = {r[:2] for r in result(spark, tables, corpus_pipeline.remove_benchmarks)}
    changed = {r[:2] for r in rows} ^ found
    assert {doc_id for doc_id, _ in changed} == {7} and len(found) == len({r[:2] for r in rows})
    assert (7, prose(7) + "\n") in found


def test_all_stages_together(spark, tables):
    texts = {(r.doc_id, r.text): list(r.pieces) for r in corpus_pipeline.run(spark, tables).collect()}
    assert {(1, prose(1)), (3, prose(3)), (4, prose(4)), (7, prose(8)), (5, None), (21, prose(21))} <= set(texts)
    assert not {2} & {doc_id for doc_id, _ in texts} and texts[5, None] == [] and len(texts[1, prose(1)]) > 100
