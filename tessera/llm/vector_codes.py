"""Compress vectors to short codes by product quantisation in whole numbers.

A vector is cut into equal parts, and each part becomes the number of the
nearest entry of a codebook for its place. Codebooks are learned in rounds:
assign all parts, then move each entry to the mean of its parts.

Most assignments outlive a round, and bounds tell which. With each part go its
nearest entries with lower bounds of their distances, and one bound for all
other entries. When entries move, bounds shrink by the distance moved. A part
whose entry is nearer than every bound keeps it. Otherwise the listed entries
are compared, and all entries only if the outer bound fails too. Comparisons use
whole numbers throughout, so no result depends on rounding or on bounds. The
number of listed entries follows from how many the last round had to compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.stages import Stages, read_input

PARTS = 16
ENTRIES = 64
ROUNDS = 2
UNITS = 256
# Bounds count eighths of a unit in 16 bits; larger distances count as this.
EIGHTHS = 8
LARGEST_BOUND = 65_535
# Beyond this size a distance might not fit 64 bits.
LARGEST_UNIT = 1 << 24
# List more entries if more than this share of parts had to compare all.
FULL_SHARE = 0.05


def _to_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole components of vectors that are complete and finite."""
    for batch in batches:
        vectors = batch.column("embedding").cast(pa.list_(pa.float64()))
        valid, units = [], []
        for vector in vectors:
            values = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else np.array([np.nan])
            valid.append(bool(np.isfinite(values).all()))
            if valid[-1]:
                scaled = np.floor(values * UNITS)
                if len(scaled) and np.abs(scaled).max() > LARGEST_UNIT:
                    raise ValueError(f"vector components must be within {LARGEST_UNIT // UNITS} of 0")
                units.append(scaled.astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("row").filter(pa.array(valid, pa.bool_())),
                                          pa.array(units, pa.list_(pa.int32()))], ["row", "units"])


def _bound(squared: np.ndarray) -> np.ndarray:
    """Lower bounds of distances, given their squares."""
    return np.clip(np.floor(np.sqrt(squared) * EIGHTHS) - 1, 0, LARGEST_BOUND).astype(np.int64)


def compare_all(x: np.ndarray, book: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entries of each part in order, their bounds, and the outer bound."""
    k = len(book)
    # Distance and entry in one number: ties go to the lower entry.
    keys = ((x[:, None] - book) ** 2).sum(axis=2) * k + np.arange(k)
    outer = np.full(len(x), LARGEST_BOUND)
    if k > listed:
        keys = np.partition(keys, listed, axis=1)
        outer = _bound(keys[:, listed] // k)
    keys = np.sort(keys[:, :listed], axis=1)
    return keys % k, _bound(keys // k), outer


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, lower: np.ndarray,
             outer: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, int]:
    """Bring lists and bounds up to date after entries moved.

    ``moved`` says how far each entry went, rounded up. Also returns how many
    parts were compared with all entries, and the most listed ones any other part needed.
    """
    lower = np.maximum(lower - moved[near], 0)
    outer = np.maximum(outer - moved.max(), 0)
    reach = ((x - book[near[:, 0]]) ** 2).sum(axis=1) * EIGHTHS ** 2
    rivals = reach[:, None] >= lower ** 2
    rivals[:, 0] = False
    all_needed = reach >= outer ** 2
    some = np.flatnonzero(rivals.any(axis=1) & ~all_needed)
    needed = int(np.flatnonzero(rivals[some].any(axis=0)).max(initial=0)) + 1
    if len(some):
        k = len(book)
        keys = np.sort(((x[some, None] - book[near[some]]) ** 2).sum(axis=2) * k + near[some], axis=1)
        near[some], lower[some] = keys % k, _bound(keys // k)
    if listed < near.shape[1]:
        outer = np.minimum(outer, lower[:, listed:].min(axis=1))
        near, lower = near[:, :listed], lower[:, :listed]
    elif listed > near.shape[1]:
        more = ((0, 0), (0, listed - near.shape[1]))
        near, lower = np.pad(near, more, "edge"), np.pad(lower, more, "edge")
    full = np.flatnonzero(all_needed)
    if len(full):
        near[full], lower[full], outer[full] = compare_all(x[full], book, listed)
    return near, lower, outer, len(full), needed


def _part_units(units: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """Units as [vector, part, position]; shorter vectors end in zeros."""
    sizes = pc.list_value_length(units).to_numpy()
    x = np.zeros((len(sizes), parts * width), dtype=np.int64)
    x[np.arange(parts * width) < sizes[:, None]] = units.flatten().to_numpy()
    return x.reshape(len(sizes), parts, width)


def _numbers(column: pa.Array, kind: str, n: int, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(n, parts, -1).astype(np.int64)


def _assign(books: np.ndarray, moved: np.ndarray | None, listed: int) -> Callable:
    """Assign parts to entries, from scratch or, if entries ``moved``, from their bounds."""
    parts, k, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                rows = batch.slice(start, 2000)
                n, x = len(rows), _part_units(rows.column("units"), parts, width)
                near = np.empty((n, parts, listed), np.uint8)
                lower, outer = np.empty((n, parts, listed), "<u2"), np.empty((n, parts, 1), "<u2")
                error, full, needed = np.zeros(n, np.int64), 0, 1
                if moved is not None:
                    before = [_numbers(rows.column(c), kind, n, parts)
                              for c, kind in (("near", "u1"), ("lower", "<u2"), ("outer", "<u2"))]
                for p in range(parts):
                    if moved is None:
                        found = compare_all(x[:, p], books[p], listed)
                    else:
                        *found, compared, most = reassign(x[:, p], books[p], moved[p], before[0][:, p], before[1][:, p],
                                                          before[2][:, p, 0], listed)
                        full, needed = full + compared, max(needed, most)
                    near[:, p], lower[:, p], outer[:, p, 0] = found
                    error += ((x[:, p] - books[p][found[0][:, 0]]) ** 2).sum(axis=1)
                # The counts of these rows stand in the first one.
                first = np.arange(n) == 0
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("units"), pa.array([a[:, 0].tobytes() for a in near]),
                     *(pa.array([a.tobytes() for a in b]) for b in (near, lower, outer)),
                     pa.array(error), pa.array(full * first), pa.array(needed * first)],
                    ["row", "units", "codes", "near", "lower", "outer", "error", "full", "needed"])

    return assign


def _sum_parts(parts: int, k: int, width: int) -> Callable:
    """Add up the parts of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * k, width + 1), dtype=np.int64)
        for batch in batches:
            n = batch.num_rows
            cell = _numbers(batch.column("codes"), "u1", n, parts)[:, :, 0] + np.arange(parts) * k
            x = _part_units(batch.column("units"), parts, width)
            np.add.at(total, cell.ravel(), np.concatenate([x, np.ones((n, parts, 1), np.int64)], axis=2).reshape(-1, width + 1))
        used = np.flatnonzero(total[:, -1])
        for position in range(width + 1):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), position)),
                                              pa.array(total[used, position])], ["cell", "position", "total"])

    return add


def encode_vectors(stages: Stages, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as [part, entry, position].

    ``vectors`` has ``vec_id`` and ``embedding``; its other columns are kept.
    Added are ``code`` (one byte for each part) and ``error``, the squared distance
    in units of 1/256 to what the code stands for. Vectors that are null or hold
    null or non-finite components are left out; shorter ones count as ending in zeros.
    Codebooks start from the vectors with the smallest ids, so repeated rows
    may give equal entries; the first of those is used. Components beyond
    65,536 are an error.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part: entries must be 1 to 256")
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in ("embedding", "code", "error")]
    rows = vectors.select(F.struct(*others).alias("row"), "embedding")
    schema = T.StructType([rows.schema["row"], T.StructField("units", T.ArrayType(T.IntegerType()))])
    state = stages.save(rows.mapInArrow(_to_units, schema))
    first = state.orderBy("row.vec_id", "units").select("units").limit(entries).collect()
    width = -(-(state.agg(F.max(F.size("units"))).first()[0] or 0) // parts)
    start = pa.array([r.units for r in first], pa.list_(pa.int32()))
    books = np.ascontiguousarray(_part_units(start, parts, width).transpose(1, 0, 2))
    k = len(first)
    if not k:
        return state.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books
    assigned = T.StructType([*state.schema, *(T.StructField(c, T.BinaryType()) for c in ("codes", "near", "lower", "outer")),
                             *(T.StructField(c, T.LongType()) for c in ("error", "full", "needed"))])
    listed, moved = max(2, k // 8), None
    for step in range(rounds + 1):
        following = stages.save(state.mapInArrow(_assign(books, moved, listed), assigned))
        stages.drop(state)
        state = following
        if step == rounds:
            break
        # At most one row for each entry and position.
        sums = (state.select("codes", "units").mapInArrow(_sum_parts(parts, k, width), "cell long, position long, total long")
                .groupBy("cell", "position").agg(F.sum("total").alias("total")).toPandas())
        totals = np.zeros((parts * k, width + 1), dtype=np.int64)
        totals[sums["cell"], sums["position"]] = sums["total"]
        means = (totals[:, :-1] // np.maximum(totals[:, -1:], 1)).reshape(books.shape)
        used = totals[:, -1].reshape(parts, k, 1) > 0
        means = np.where(used, means, books)
        moved = np.ceil(np.sqrt(((means - books) ** 2).sum(axis=2)) * EIGHTHS).astype(np.int64) + 1
        books = means
        if step:
            work = state.agg(F.sum("full"), F.max("needed"), F.count("*")).first()
            listed = min(2 * listed, k) if work[0] > FULL_SHARE * parts * work[2] else max(2, k // 8, work[1])
    return state.select("row.*", F.col("codes").alias("code"), "error"), books


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of its label, and a digest of the codebooks."""
    vectors = read_input(spark, base_dir, "embeddings", "vec_id", "embedding", "label")
    coded, books = encode_vectors(Stages(spark, "codes"), vectors)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
