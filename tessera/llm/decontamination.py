"""Find and remove passages of evaluation benchmarks in training documents.

Every run of ``WINDOW_WORDS`` words of a benchmark item is a window; an item
with fewer words is one window. The hashes of all windows are broadcast, every
word window of the training texts is looked up in them, and each hit is
confirmed by comparing the words themselves.

A benchmark is much smaller than the corpus, but its size is checked: items
are dealt into blocks of at most ``BLOCK_BYTES`` of text, only one block is
broadcast at a time, and the documents pass through one scan for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import text_hash
from tessera.llm.stages import Stages, read_input

WINDOW_WORDS = 10
BLOCK_BYTES = 16_000_000

IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = True
IN_WORD[128:] = True

HITS = "n_words long, hits array<struct<start: int, end: int>>, items array<string>"


class WindowIndex:
    """The windows of some benchmark items, by their number of words."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        windows: dict[int, dict[int, list]] = {}
        for item, text in items:
            tokens = [t for t in _word_list(text)]
            if not tokens:
                continue
            width = min(size, len(tokens))
            hashes = text_hash.run_hash(_word_hashes(text), width)
            for i, key in enumerate(hashes.tolist()):
                entry = windows.setdefault(width, {}).setdefault(key, [b" ".join(tokens[i: i + width]), []])
                if item not in entry[1]:
                    entry[1].append(item)
        self.windows = windows
        self.sorted = {width: np.array(sorted(found), dtype=np.uint64) for width, found in windows.items()}

    def find(self, hashes: np.ndarray, width: int) -> np.ndarray:
        known = self.sorted[width]
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.flatnonzero(known[place] == hashes)


def _as_column(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = text_hash.lower_ascii(np.frombuffer(text.encode(), np.uint8))
    return data, np.array([0, len(data)])


def _word_list(text: str) -> list[bytes]:
    data, offsets = _as_column(text)
    start, end, _ = text_hash.words(data, offsets, IN_WORD)
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(start, end)]


def _word_hashes(text: str) -> np.ndarray:
    data, offsets = _as_column(text)
    start, end, _ = text_hash.words(data, offsets, IN_WORD)
    return text_hash.range_hash(text_hash.prefix_sums(data), start, end)


def _scan(index, size: int):
    """The word ranges of each text that the index's windows hit."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: WindowIndex = index.value
        for batch in batches:
            for rows, data, offsets in text_hash.text_slices(batch):
                lower = text_hash.lower_ascii(data)
                start, end, text = text_hash.words(lower, offsets, IN_WORD)
                hashes = text_hash.range_hash(text_hash.prefix_sums(lower), start, end)
                counts = np.bincount(text, minlength=rows.num_rows)
                hits: dict[int, list] = {}
                items: dict[int, set] = {}
                for width in known.sorted:
                    runs = text_hash.run_hash(hashes, width)
                    for i in known.find(runs, width).tolist():
                        last, own = i + width - 1, int(text[i])
                        if text[last] != own:
                            continue
                        words, found = known.windows[width][int(runs[i])]
                        if b" ".join(lower[a:b].tobytes() for a, b in zip(start[i: last + 1], end[i: last + 1])) != words:
                            continue
                        hits.setdefault(own, []).append((i, last))
                        items.setdefault(own, set()).update(found)
                first = np.concatenate(([0], np.cumsum(counts)))
                ranges = [[{"start": int(a - first[row]), "end": int(b - first[row])}
                           for a, b in _joined(hits.get(row, []))] for row in range(rows.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in rows.schema.names), pa.array(counts, pa.int64()),
                     pa.array(ranges, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array([sorted(items.get(row, ())) for row in range(rows.num_rows)], pa.list_(pa.string()))],
                    [*rows.schema.names, "n_words", "hits", "items"])
    return scan


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or neighbouring ranges [a, b] as one."""
    joined: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if joined and a <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(b, joined[-1][1]))
        else:
            joined.append((a, b))
    return joined


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items, dealt into blocks of bounded text size."""
    block: list[tuple[str, str]] = []
    held = 0
    for row in benchmark.toLocalIterator():
        if held and held + len(row.text) > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append((row.item_id, row.text))
        held += len(row.text)
    yield block


def _find(docs: DataFrame, benchmark: DataFrame, size: int, finish: Callable, schema: str | T.StructType) -> DataFrame:
    """Scan ``docs`` for every block of the benchmark and ``finish`` the batches with all hits.

    With a single block, both happen in the same pass.
    """
    spark = docs.sparkSession
    benchmark = (benchmark.select(F.col("item_id").cast("string"), "text")
                 .filter("item_id IS NOT NULL AND text IS NOT NULL"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    blocks = _blocks(benchmark)
    block, following = next(blocks), next(blocks, None)
    scan = _scan(spark.sparkContext.broadcast(WindowIndex(block, size)), size)
    if following is None:
        return docs.mapInArrow(lambda batches: finish(scan(batches)), schema)
    found, stages = docs.mapInArrow(scan, f"{columns}, {HITS}"), Stages(spark, "decontamination")
    while following is not None:
        index = spark.sparkContext.broadcast(WindowIndex(following, size))
        found = stages.save(found.withColumnsRenamed({"hits": "_hits", "items": "_items"}).drop("n_words"))
        wider = f"{columns}, _hits array<struct<start: int, end: int>>, _items array<string>, {HITS}"
        found = (found.mapInArrow(_scan(index, size), wider)
                 .withColumn("hits", F.concat("hits", "_hits"))
                 .withColumn("items", F.array_union("items", "_items")).drop("_hits", "_items"))
        following = next(blocks, None)
    return found.mapInArrow(finish, schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            size: int = WINDOW_WORDS) -> DataFrame:
    """Add to every document its benchmark hits.

    Adds ``n_words``, ``hits`` (disjoint ranges of word numbers, both ends
    included) and ``items`` (the items, as text, with a window in the document). Documents
    keep their other columns unless they have one of these names. Null and
    empty texts have no words and no hits; an item without text or id has no
    windows.
    """
    docs = docs.drop("n_words", "hits", "items")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return _find(docs, benchmark, size, lambda batches: batches, f"{columns}, {HITS}")


def _hit_words(ranges: list) -> int:
    return sum(b - a + 1 for a, b in _joined([(r["start"], r["end"]) for r in ranges]))


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items found."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            items = rows.column("items").to_pylist()
            hit = [_hit_words(r) for r in rows.column("hits").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("n_words"), pa.array(hit, pa.int64()),
                pa.array([len(i) for i in items], pa.int64()),
                pa.array([hashlib.sha256(",".join(sorted(i)).encode()).hexdigest() for i in items]),
                pa.array([h > 0 for h in hit]),
            ], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _find(docs, benchmark, size, count, f"doc_id {kind}, n_words long, n_hit long, n_items long, "
                                   "items_sha256 string, contaminated boolean")


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                              size: int = WINDOW_WORDS) -> DataFrame:
    """The documents without the words that lie inside benchmark windows.

    Each hit range goes from the first byte of its first word to the first
    byte of the next word that stays, so nothing else changes. Documents
    without hits keep their text as it is, and no row is dropped.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = []
            for text, ranges in zip(rows.column("text").to_pylist(), rows.column("hits").to_pylist()):
                if ranges:
                    data, offsets = _as_column(text)
                    start, _, _ = text_hash.words(data, offsets, IN_WORD)
                    raw, parts, at = text.encode(), [], 0
                    for a, b in _joined([(r["start"], r["end"]) for r in ranges]):
                        parts.append(raw[at: start[a]])
                        at = int(start[b + 1]) if b + 1 < len(start) else len(raw)
                    text = b"".join([*parts, raw[at:]]).decode()
                texts.append(text)
            index = rows.schema.get_field_index("text")
            yield rows.set_column(index, "text", pa.array(texts, pa.string())).select(names)

    # Numbered names keep the documents' own columns apart from those of the hits.
    inner = docs.withColumnsRenamed({c: f"_{i}" for i, c in enumerate(docs.columns) if c != "text"})
    names = inner.columns
    return _find(inner, benchmark, size, cut, inner.schema).toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the benchmark passages found in it."""
    return contamination_report(read_input(spark, base_dir, "documents", "doc_id", "text"),
                                read_input(spark, base_dir, "benchmark", "item_id", "text"))
