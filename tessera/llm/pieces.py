"""Encode texts to subword pieces of a SentencePiece model, and back.

All pieces sit in one Aho-Corasick automaton. A text goes through it once; at
every position the pieces that end there relax the best score so far, and the
best segmentation is read back from the end. A character without any piece is
written as its bytes, so decoding always gives the text back.

Spaces only stand at the beginning of pieces, so no piece crosses from one word
into the next and each worker segments a distinct word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stages import read_input

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
WORD = re.compile(r" *[^ ]+| +")
# Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 150_000
LONGEST_REMEMBERED = 64


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCodec(dict):
    """Maps words to the bytes of their piece ids (32-bit integers)."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int]):
        super().__init__()
        self.pieces, self.byte_ids = pieces, byte_ids

    def __reduce__(self):
        return PieceCodec, (self.pieces, self.byte_ids)

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        """Read a model with byte pieces; control pieces are never produced."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids = [], [0] * 256
        for i in range(model.get_piece_size()):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(text[3:5], 16)] = i
            special = model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            pieces.append(("" if special else text.replace(SPACE, " "), model.get_score(i)))
        return cls(pieces, byte_ids)

    def _prepare(self) -> None:
        self.automaton = ahocorasick.Automaton()
        self.texts = [text.encode() for text, _ in self.pieces]
        for i, (text, score) in enumerate(self.pieces):
            if text:
                self.automaton.add_word(text, (len(text), score, i))
        self.automaton.make_automaton()
        self.lengths = [len(text) for text, _ in self.pieces]
        self.single = {text for text, _ in self.pieces if len(text) == 1}
        self.unknown = min(score for _, score in self.pieces) - 10
        self.by_word = not any(" " in text.lstrip(" ") for text, _ in self.pieces)
        for value, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([value])

    def __missing__(self, word: str) -> bytes:
        size = len(word)
        if self.single.issuperset(word):
            found = np.array(self._segment(word, size), dtype=np.int32).tobytes()
        else:
            found = np.array(self._segment_with_bytes(word, size), dtype=np.int32).tobytes()
        if size <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found

    def _segment(self, word: str, size: int) -> list[int]:
        """Best pieces of a word whose characters all are pieces themselves."""
        best, last = [0.0] + [-1e300] * size, [0] * (size + 1)
        for end, (length, score, piece) in self.automaton.iter(word):
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, piece
        ids = []
        while size:
            ids.append(last[size])
            size -= self.lengths[last[size]]
        return ids[::-1]

    def _segment_with_bytes(self, word: str, size: int) -> list[int]:
        """Best pieces of a word where single characters may become bytes."""
        best, back, at = [0.0], [(0, -1)], 0
        for end, (length, score, piece) in self.automaton.iter(word):
            while at <= end:
                best.append(best[at] + self.unknown)
                back.append((1, -1))
                at += 1
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], back[end + 1] = total, (length, piece)
        while at < size:
            best.append(best[at] + self.unknown)
            back.append((1, -1))
            at += 1
        ids: list[int] = []
        while at:
            length, piece = back[at]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; its first word counts as one after a space."""
        if not hasattr(self, "automaton"):
            self._prepare()
        if not text:
            return np.empty(0, np.int32)
        words = WORD.findall(" " + text) if self.by_word else [" " + text]
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        if not hasattr(self, "automaton"):
            self._prepare()
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode()[1:]


def _columns(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema)


def encode_texts(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``pieces``, the piece ids of each text (none for null and empty texts)."""
    docs = docs.drop("pieces")
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = [shared.value.encode(t or "") for t in rows.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(i) for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))],
                    [*rows.schema.names, "pieces"])

    return docs.mapInArrow(encode, f"{_columns(docs)}pieces array<int>")


def decode_pieces(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``decoded``, the text that each row's ``pieces`` stand for."""
    docs = docs.drop("decoded")
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [shared.value.decode(i.values.to_numpy()) if i.is_valid else None for i in rows.column("pieces")]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                                 [*rows.schema.names, "decoded"])

    return docs.mapInArrow(decode, f"{_columns(docs)}decoded string")


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids, and whether they decode to the same text."""
    codec = PieceCodec.load(model_path(tokenizer_dir))
    docs = read_input(spark, base_dir, "documents", "doc_id", "text")
    both = decode_pieces(encode_texts(docs, codec), codec)
    return both.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
