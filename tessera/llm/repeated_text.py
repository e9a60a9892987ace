"""Remove text that already occurs earlier in the corpus, byte for byte.

The corpus is all documents in the order of their ids. A byte goes when it lies
in a string of ``STRING_BYTES`` bytes that also starts earlier.

Prefix-free parsing keeps this linear. A rolling hash picks trigger positions:
in every string of ``STRING_BYTES`` bytes, the one whose next ``TRIGGER_BYTES``
bytes hash lowest. All neighbouring strings with the same trigger form one
phrase, so each string lies in exactly one phrase, and equal strings lie in
phrases with equal triggers at equal distances. The distinct phrases are the
dictionary and the phrases in corpus order are the parse:

* a phrase that occurs earlier as a whole is repeated text, found from the
  parse alone;
* only dictionary phrases that share a trigger with a different phrase can share
  a part of it. Their suffixes are sorted by their first ``STRING_BYTES`` bytes
  (as far as a suffix array is needed here), which puts equal strings next to
  each other in corpus order.

Phrases that repeat within one slice of a task's rows are settled there, so a
passage in very many documents sends few rows to the other tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import text_hash
from tessera.llm.stages import Stages, read_input

STRING_BYTES = 100
# Texts parsed together: repeats among them are settled without a shuffle.
PARSED_BYTES = 2_000_000
TRIGGER_BYTES = 36

# A phrase's place: 16 bits that tell apart texts with one id, 32 bits for its
# first byte and 8 bits for its number of further strings.
PLACE = "doc_id {kind}, place long"


def _triggers(data: np.ndarray, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string start, its trigger's position; and the hash at each position."""
    at = np.arange(len(data) - TRIGGER_BYTES + 1)
    hashes = text_hash.range_hash(sums, at, at + TRIGGER_BYTES)
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, covered = length - TRIGGER_BYTES + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def _phrases(length: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_hash.text_slices(batch, limit=PARSED_BYTES):
                if len(data) < length:
                    continue
                sums = text_hash.prefix_sums(data)
                trigger, hashes = _triggers(data, sums, length)
                start = np.arange(len(trigger))
                text = np.repeat(np.arange(rows.num_rows), np.diff(offsets))[: len(trigger)]
                inside = start + length <= offsets[text + 1]
                fresh = inside & np.concatenate(([True], (trigger[1:] != trigger[:-1]) | ~inside[:-1]))
                first = np.flatnonzero(fresh)
                if not len(first):
                    continue
                number = np.cumsum(fresh)[inside]
                count = np.bincount(number, minlength=len(first) + 1)[1:]
                phrase = text_hash.range_hash(sums, first, first + count - 1 + length).view(np.int64)
                anchor = hashes[trigger[first]].view(np.int64)
                text = text[first]
                docs = rows.column("doc_id").take(pa.array(text))
                place = ((rows.column("copy").to_numpy()[text] << 40)
                         | ((first - offsets[text]) << 8) | (count - 1))
                order = docs.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
                by = np.lexsort((place, order, phrase))
                fresh = np.concatenate(([True], phrase[by][1:] != phrase[by][:-1]))
                earliest = by[np.maximum.accumulate(np.where(fresh, np.arange(len(by)), 0))]
                # A row that occurs twice has its phrases twice at one place, which repeats nothing.
                known = np.zeros(len(by), dtype=bool)
                known[by] = (order[by] != order[earliest]) | (place[by] != place[earliest])
                anchor = np.where(known, text_hash.mix(place.view(np.uint64)).view(np.int64), anchor)
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(place), pa.array(anchor), pa.array(phrase, mask=known)],
                    ["doc_id", "place", "trigger", "phrase"])
    return parse


def _suffixes(length: int):
    """Hashes of the strings that start in the given phrases."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_hash.text_slices(batch, limit=PARSED_BYTES // 4):
                places = rows.column("places")
                parts = places.flatten().to_numpy()
                text = np.repeat(np.arange(rows.num_rows), places.value_lengths().to_numpy())
                count = (parts & 255) + 1
                first = (parts >> 8) & 0xFFFFFFFF
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(first, count) + step
                at = np.repeat(offsets[text], count) + start
                hashes = text_hash.range_hash(text_hash.prefix_sums(data), at, at + length)
                text = np.repeat(text, count)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(text)),
                     pa.array((rows.column("copy").to_numpy()[text] << 40) | (start << 8)),
                     pa.array(hashes.view(np.int64))], ["doc_id", "place", "string"])
    return expand


def _spans(places: list[int] | None, length: int) -> list[list[int]]:
    """Disjoint byte ranges covered by the strings at the given places."""
    spans: list[list[int]] = []
    for place in sorted(places or (), key=lambda p: (p >> 8) & 0xFFFFFFFF):
        start = (place >> 8) & 0xFFFFFFFF
        end = start + (place & 255) + length
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    return spans


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    grouped = (places.groupBy("doc_id", F.shiftright("place", 40).alias("copy"))
               .agg(F.collect_list("place").alias("places")).withColumnsRenamed({"doc_id": "_id", "copy": "_copy"}))
    return (docs.join(grouped, F.expr("doc_id <=> _id AND copy = _copy"), how)
            .select("doc_id", "copy", "text", "places"))


def _judged_phrases(docs: DataFrame, place: str, length: int) -> DataFrame:
    """Phrases that are repeated as a whole, or may be in part."""
    phrases = docs.mapInArrow(_phrases(length), f"{place}, trigger long, phrase long").repartition("trigger")
    corpus_order = Window.partitionBy("trigger", "phrase").orderBy("doc_id", "place")
    by_trigger = Window.partitionBy("trigger")
    return (phrases.withColumn("nth", F.rank().over(corpus_order))
            .withColumn("partly", F.min("phrase").over(by_trigger) != F.max("phrase").over(by_trigger))
            .withColumn("repeated", F.col("phrase").isNull() | (F.col("nth") > 1))
            .filter("repeated OR partly").select("doc_id", "place", "repeated"))


def _later_strings(docs: DataFrame, phrases: DataFrame, place: str, length: int) -> DataFrame:
    """Places of the strings in the given phrases that start earlier as well."""
    strings = _with_places(docs, phrases, "inner").mapInArrow(_suffixes(length), f"{place}, string long")
    sorted_strings = Window.partitionBy("string").orderBy("doc_id", "place")
    return (strings.withColumn("nth", F.rank().over(sorted_strings)).filter("nth > 1")
            .select("doc_id", "place"))


def repeated_spans(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """The documents with ``places``, the packed places of their repeated strings."""
    stages = Stages(docs.sparkSession, "repeated-text")
    place = PLACE.format(kind=docs.schema["doc_id"].dataType.simpleString())
    docs = docs.select("doc_id", "text", (F.xxhash64("text").bitwiseAND(0xFFFF)).alias("copy"))
    judged = stages.save(_judged_phrases(docs, place, length))
    later = stages.save(_later_strings(docs, judged.filter("NOT repeated"), place, length))
    return _with_places(docs, judged.filter("repeated").select("doc_id", "place").union(later), "left")


def repetition_report(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Per document: its bytes, how many are repeated text in how many runs, and
    a hash of the bytes that stay.

    Null texts count as empty. Rows with the same id and text are one document
    and get equal results; different texts of one id are different documents.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, places in zip(rows.column("text").to_pylist(), rows.column("places").to_pylist()):
                raw, at, digest = (text or "").encode(), 0, hashlib.sha256()
                spans = _spans(places, length)
                for start, end in spans:
                    digest.update(raw[at:start])
                    at = end
                digest.update(raw[at:])
                sizes.append(len(raw))
                removed.append(sum(end - start for start, end in spans))
                runs.append(len(spans))
                kept.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)),
                 pa.array(kept, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return repeated_spans(docs, length).mapInArrow(
        report, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_with_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the text that occurs earlier in the corpus taken out."""
    return repetition_report(read_input(spark, base_dir, "documents", "doc_id", "text"))
