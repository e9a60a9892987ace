"""How far the word use of text sources lies apart, and which terms tell a source.

The divergence of two sources adds up one figure for every term of their
language. The figure depends only on how often each source has the term, so it
is enough to know how many terms occur, say, 3 times in one source and 5 times in
the other. A matrix with a row for each term and a column for each (source, count)
marks who has what; multiplied by its transpose it gives these numbers for all
pairs of sources at once. Terms are dealt out in blocks, and inside a block those
of like frequency are multiplied together, where they share few columns.
All figures are whole numbers, so results don't depend on order.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.stages import Stages, read_input

# Runs of letters A-Z and characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Distinct terms of all groups that a task counts before it passes them on.
COUNTED_TERMS = 2_000_000
# Terms of a block, and terms times sources.
BLOCK_TERMS = 4096
BLOCK_CELLS = 4_000_000
# Terms and sources multiplied at once.
TERMS_AT_ONCE = 64
SOURCES_AT_ONCE = 64


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; each group has a row without a term."""
    counts: defaultdict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in counts.items():
            terms = [None, *occurrences]
            for start in range(0, len(terms), 50_000):
                some = terms[start: start + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(some)), pa.array([source] * len(some)),
                     pa.array(some, pa.binary()).cast(pa.string()),
                     pa.array([occurrences[t] for t in some], pa.int64()),
                     pa.array([documents[t] for t in some], pa.int64())], ["lang", "source", "term", "n", "docs"])
        counts.clear()

    size = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            occurrences, documents = counts[lang, source]
            size -= len(occurrences)
            terms = TERM.findall(text.as_py().lower())
            occurrences.update(terms)
            documents.update(set(terms))
            size += len(occurrences)
            if size >= COUNTED_TERMS:
                yield from rows()
                size = 0
    yield from rows()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed share of terms with these counts in ``total``, in billionths, never 0."""
    return np.array([1 + SCALE * (int(c) + 2) // (total + 2 * terms) for c in counts], dtype=np.int64)


def _multiply(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Sum the figures of one block of terms for all pairs of sources."""
    groups = groups.sort_by("name")
    names, totals = groups.column("name").combine_chunks(), groups.column("total").to_pylist()
    kept = groups.column("kept")[0].as_py() if len(groups) else 0
    term = counts.column("term").combine_chunks().dictionary_encode()
    table = np.zeros((len(term.dictionary), len(names)), dtype=np.int64)
    table[term.indices.to_numpy(), pc.index_in(counts.column("source"), names).to_numpy()] = counts.column("n").to_numpy()
    table = table[np.argsort(table.sum(axis=1), kind="stable")]
    sections = range(0, len(names), SOURCES_AT_ONCE)
    found = []
    for left in sections:
        for right in sections[left // SOURCES_AT_ONCE:]:
            values = np.zeros((SOURCES_AT_ONCE, SOURCES_AT_ONCE), dtype=np.int64)
            for start in range(0, len(table), TERMS_AT_ONCE):
                some = table[start: start + TERMS_AT_ONCE]
                a_marks, a_source, a_share = _mark_levels(some, totals, kept, left)
                b_marks, b_source, b_share = (a_marks, a_source, a_share) if left == right else _mark_levels(some, totals, kept, right)
                joint = a_marks.T @ b_marks
                a, b = np.nonzero(joint)
                p, q = a_share[a], b_share[b]
                np.add.at(values, (a_source[a], b_source[b]), (p - q) ** 2 // (p + q) * joint[a, b].astype(np.int64))
            a, b = np.meshgrid(np.arange(left, min(left + SOURCES_AT_ONCE, len(names))),
                               np.arange(right, min(right + SOURCES_AT_ONCE, len(names))), indexing="ij")
            keep = a < b
            found.append((a[keep], b[keep], values[a[keep] - left, b[keep] - right]))
    a, b, value = (np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found) if found else ((), (), ())))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)),
                     "item": names.take(pa.array(b)), "value": pa.array(value, pa.int64())})


def _mark_levels(table: np.ndarray, totals: list[int], kept: int, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One column for each count that a source has: its terms, source and share."""
    marks, sources, own_shares = [], [], []
    for i, column in enumerate(table.T[first: first + SOURCES_AT_ONCE]):
        levels, level = np.unique(column, return_inverse=True)
        marks.append((level[:, None] == np.arange(len(levels))).astype(np.float32))
        sources.append(np.full(len(levels), i))
        own_shares.append(shares(levels, totals[first + i], kept))
    return np.hstack(marks), np.concatenate(sources), np.concatenate(own_shares)


def source_divergence(stages: Stages, docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of a language, and the terms typical of each source.

    ``docs`` has ``lang``, ``source`` and ``text``; null counts as an empty text
    in each, and other columns don't matter. Terms in fewer than ``min_documents``
    documents of their language don't count. The result has a row for each pair of
    sources (``part`` is "pair", ``item`` the other source) and for the
    ``top_terms`` terms most over-represented in a source against its language
    (``part`` is "term"). ``rank`` orders them by ``value``, largest first. Sources
    of a language without such terms lie 0 apart. Repeated rows count as often as they occur.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_term = Window.partitionBy("lang", "term")
    counted = (texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
               .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
               .select("lang", "source", "term", "n", F.sum("n").over(by_term).alias("lang_n"),
                       F.sum("docs").over(by_term).alias("docs"),
                       (F.row_number().over(by_term.orderBy("source")) == 1).cast("long").alias("first"))
               .filter(F.col("term").isNull() | (F.col("docs") >= min_documents)).drop("docs"))
    counted = stages.save(counted)
    # The row without a term has n = 0 and stands for the source itself.
    sources = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counted.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum(F.when(F.col("term").isNotNull(), F.col("first")))
                                        .alias("kept"), F.count_if(F.col("term").isNull()).alias("n_sources"))
    langs = langs.withColumn("kept", F.coalesce("kept", F.lit(0)))
    groups = stages.save(sources.join(langs, "lang").withColumn("blocks", F.ceil(F.greatest(
        F.col("kept") / BLOCK_TERMS, F.col("kept") * F.col("n_sources") / BLOCK_CELLS, F.lit(1)))))

    counts = counted.filter("term IS NOT NULL")
    blocks = (counts.join(groups.select("lang", "blocks").distinct(), "lang")
              .select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "n"))
    # Every block needs all sources, also those without any of its terms.
    members = groups.select(F.col("lang").alias("of"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
                            F.col("source").alias("name"), "total", "kept")
    sums = (blocks.groupBy("lang", "block").cogroup(members.groupBy("of", "part"))
            .applyInArrow(_multiply, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = sums.select("lang", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
                        .alias("pair"), "value").select("lang", "pair.*", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    def share(count: str, total: str) -> str:
        return f"1 + (cast({count} + 2 AS decimal(28, 0)) * {SCALE}) div ({total} + 2 * kept)"

    terms = (counts.join(groups, ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), F.expr(share("n", "total")).alias("p"),
                     F.expr(share("lang_n", "lang_total")).alias("q"))
             .filter("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
             .select("lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
             .filter(F.col("rank") <= top_terms))
    return pairs.union(terms)


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between document sources and their typical terms, language by language."""
    return source_divergence(Stages(spark, "sources"), read_input(spark, base_dir, "documents", "lang", "source", "text"))
