"""Token ids of texts through a table of distinct words, and back.

The tokenizer must never join characters across white space, as those that drop
white space do. Its ids for a text are then the ids of the text's words in a
row, and a word costs its encoding once, however often it occurs:

1. Texts are cut into words, slice by slice of the table. A slice lists its
   distinct words, commonest first; each text keeps the places of its words in
   that list.
2. The lists are dealt out by a hash of the word, so that each distinct word of
   the table is encoded once.
3. Its ids go back to the slices that list it, and join the texts by place.

Only words, places and ids are shuffled, no texts, and all of them packed: a row
holds the places of ``TEXTS_AT_ONCE`` texts or a slice's words with the same hash.
Texts are cut into words once for the lists and once for the places, which costs
less than keeping the places. Going back, ids are joined to the
tokenizer's pieces, a table as small as its vocabulary.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from tessera.llm.stages import read_input

TOKENIZER_FILE = "word_bpe_49k.json"
# Characters of text that share one list of distinct words.
SLICE_CHARACTERS = 12_000_000
TEXTS_AT_ONCE = 500
# Four control characters end a word for Python, but not for tokenizers.
CONTROLS = re.compile("[\x1c-\x1f]")
WORD = re.compile("(?:\\S|[\x1c-\x1f])+")


def load_tokenizer(folder: str | None = None) -> Tokenizer:
    """The word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: str) -> list[str]:
    """The runs of characters between white space."""
    return WORD.findall(text) if CONTROLS.search(text) else text.split()


def pack(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers, equal bytes of all numbers together."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _list_words(row_type: pa.DataType, shares: int) -> Callable:
    """Rows with packed places instead of texts, and each slice's words in ``shares`` parts."""
    columns = ["slice", "share", "check", "words", "places", "sizes", "rows"]

    def slice_rows(number: int, known: list[str], texts: list[tuple]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate([places for _, own in texts for places in own])
        order = np.argsort(-np.bincount(found, minlength=len(known)), kind="stable")
        rank = np.empty(len(known), np.int64)
        rank[order] = np.arange(len(known))
        check = zlib.crc32(" ".join(known).encode())
        for rows, own in texts:
            sizes = np.array([len(places) for places in own])
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.nulls(1, pa.int32()), pa.array([check]), pa.nulls(1, pa.binary()), pa.array([pack(rank[np.concatenate(own)])]),
                 pa.array([pack(sizes)]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], columns)
        share = np.fromiter((zlib.crc32(word.encode()) % shares for word in known), np.int64, len(known))[order]
        for i in np.unique(share).tolist():
            places = np.flatnonzero(share == i)
            words = " ".join([known[j] for j in order[places].tolist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([i], pa.int32()), pa.array([check]), pa.array([zstandard.compress(words.encode())]),
                 pa.array([pack(np.diff(places, prepend=0))]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.list_(row_type))], columns)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__
        texts: list[tuple] = []
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows, own = batch.slice(start, TEXTS_AT_ONCE), []
                for text in rows.column("text").to_pylist():
                    words = split_words(text or "")
                    own.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                    size += len(text or "")
                texts.append((rows.column("row"), own))
                if size >= SLICE_CHARACTERS:
                    yield from slice_rows(number, list(known), texts)
                    known.clear()
                    texts.clear()
                    number, size = number + 1, 0
        if texts:
            yield from slice_rows(number, list(known), texts)

    return list_words


def _join_places(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of a slice's words where its texts have the words."""
    if len(set(texts.column("check").to_pylist()) | set(words.column("check").to_pylist())) > 1:
        raise ValueError("the texts came in another order when read again: write them to a table first")
    places = [np.cumsum(unpack(p)) for p in words.column("places").to_pylist()]
    sizes = np.zeros(sum(map(len, places)), dtype=np.int64)
    starts, flat = sizes.copy(), []
    offset = 0
    for own, packed_sizes, packed_ids in zip(places, words.column("sizes").to_pylist(), words.column("ids").to_pylist()):
        sizes[own] = unpack(packed_sizes)
        flat.append(unpack(packed_ids))
        starts[own] = offset + np.cumsum(sizes[own]) - sizes[own]
        offset += len(flat[-1])
    ids = np.concatenate([*flat, np.empty(0, np.uint32)]).astype(np.int32)
    found, ends = [], [np.zeros(1, np.int64)]
    for packed, packed_sizes in zip(texts.column("places").to_pylist(), texts.column("sizes").to_pylist()):
        own = unpack(packed)
        size = sizes[own]
        end = np.cumsum(size)
        found.append(ids[np.repeat(starts[own] - end + size, size) + np.arange(size.sum())])
        ends.append(ends[-1][-1] + np.concatenate([[0], end])[np.cumsum(unpack(packed_sizes))])
    column = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(found)))
    return pa.table({"row": pc.list_flatten(texts.column("rows")), "ids": column})


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The other columns of ``docs`` and ``ids``, the token ids of ``text``.

    Null, empty and blank texts have no ids. Repeated rows stay, and an
    own column ``ids`` is replaced. ``docs`` is read twice and must give its rows
    in the same order, as files do; results of a shuffle need writing first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known: dict[str, bytes] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                words = zstandard.decompress(batch.column("words")[i].as_py()).decode().split(" ")
                new = [word for word in words if word not in known]
                for word, found in zip(new, shared.value.encode_batch(new, add_special_tokens=False)):
                    known[word] = np.array(found.ids, "<u4").tobytes()
                ids = [known[word] for word in words]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(i, 1) for c in ("slice", "check", "places")), pa.array([pack(sizes)]),
                     pa.array([pack(np.frombuffer(b"".join(ids), "<u4"))])], ["part", "check", "places", "sizes", "ids"])

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "ids")]
    # A struct needs a field even if texts are all there is.
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), "text")
    row_type = rows.schema["row"].dataType
    listed_columns = T.StructType([
        T.StructField("slice", T.LongType()), T.StructField("share", T.IntegerType()), T.StructField("check", T.LongType()),
        T.StructField("words", T.BinaryType()), T.StructField("places", T.BinaryType()), T.StructField("sizes", T.BinaryType()), T.StructField("rows", T.ArrayType(row_type))])
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = rows.mapInArrow(_list_words(to_arrow_type(row_type), shares), listed_columns)
    words = (listed.filter("words IS NOT NULL").select("slice", "share", "check", "words", "places")
             .repartitionById(shares, "share").mapInArrow(encode, "part long, check long, places binary, sizes binary, ids binary"))
    texts = listed.filter("words IS NULL").select("slice", "check", "places", "sizes", "rows")
    joined = texts.groupBy("slice").cogroup(words.groupBy("part")).applyInArrow(
        _join_places, T.StructType([T.StructField("row", texts.schema["rows"].dataType.elementType), T.StructField("ids", T.ArrayType(T.IntegerType()))]))
    return joined.select("row.*", "ids").drop("_")


def piece_table(tokenizer: Tokenizer) -> pa.Array:
    """The tokenizer's pieces in order of their ids."""
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())


def join_pieces(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The pieces of each list of ids with spaces between them."""
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
    found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(ids.flatten()))
    return pc.if_else(ids.is_valid(), pc.binary_join(found, " "), None)


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the pieces that ``ids`` stand for with spaces between them.

    This is how tokenizers without a decoder of their own write ids. Null ids
    give null, no ids an empty text; an own column ``decoded`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(piece_table(tokenizer))
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*rows.columns, join_pieces(rows.column("ids"), shared.value)],
                                                 [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    tokenizer = load_tokenizer(tokenizer_dir)
    shared = spark.sparkContext.broadcast(piece_table(tokenizer))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                ids = rows.column("ids")
                decoded = join_pieces(ids, shared.value).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()),
                     pa.array([hashlib.sha256(i.values.to_numpy().astype("<u4")).hexdigest() for i in ids], pa.string()),
                     pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_input(spark, base_dir, "documents", "doc_id", "text")
    return (encode_texts(docs, tokenizer)
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
