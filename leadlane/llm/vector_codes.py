"""Compressing embeddings to a few bytes with product quantisation in exact integers.

Components become fixed-point integers. Every vector is cut into equal
parts, and each part is replaced by the index of the nearest entry in that
part's codebook. Distances come from matrix products: the integers are
broken into limbs so small that every float64 product and sum stays below
2^53, the products are put together again in 64-bit integers, and the first
smallest distance wins. So results depend neither on the order of rows nor
on the machine's linear algebra library.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlane.llm.common import free_prefix, in_slices, scratch_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Fixed-point components stay below this, so that squared distances of up to 8,192 dimensions fit 64 bits.
COMPONENT_LIMIT = 1 << 24
# Integers that a float64 holds exactly have at most so many bits.
EXACT_BITS = 53
BLOCK_ROWS = 4096


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 arrays, each within 2^bits of zero, that sum to the integers when shifted by 0, bits, 2 * bits, ..."""
    parts = []
    rest = values.astype(np.int64)
    while rest.size and max(-int(rest.min()), int(rest.max())) >= 1 << bits:
        parts.append((rest & ((1 << bits) - 1)).astype(np.float64))
        rest = rest >> bits
    return [*parts, rest.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Matrix product of two integer matrices, exact as long as the result fits 64 bits."""
    bits = (EXACT_BITS - left.shape[1].bit_length()) // 2
    total = np.zeros((left.shape[0], right.shape[1]), np.int64)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(limbs(right, bits)):
            total += (a @ b).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each vector's nearest entry, ties to the lower one, and the squared distance."""
    partial = (entries * entries).sum(1) - 2 * exact_products(vectors, entries.T)
    best = partial.argmin(1)
    return best, partial[np.arange(len(vectors)), best] + (vectors * vectors).sum(1)


@dataclass(frozen=True)
class Codebooks:
    """Integer entries by part, entry and position within the part."""

    entries: np.ndarray
    scale: int

    @property
    def digest(self) -> str:
        """SHA-256 of all components as decimal integers, comma separated."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry indexes (rows x parts) and each row's squared distances summed over its parts."""
        parts, _, width = self.entries.shape
        cut = vectors.reshape(len(vectors), parts, width)
        found = [nearest_entries(cut[:, p], self.entries[p]) for p in range(parts)]
        return np.stack([f[0] for f in found], 1), sum(f[1] for f in found)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long integer lists as one matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), -1)


def fixed_point(vectors: DataFrame, embedding: str, name: str, scale: int = SCALE) -> DataFrame:
    """Rows with a usable vector, and that vector as integers floor(scale * x) in column ``name``.

    Left out are null and empty vectors, those holding a null, NaN, infinite
    or absurdly large component (COMPONENT_LIMIT), and those of another
    length than most others have. The result is a table in the shared folder.
    """
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(
        embedding,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < COMPONENT_LIMIT / scale),
    )
    kept = vectors.where(usable & (F.size(embedding) > 0)).withColumn(name, scaled.cast("array<int>"))
    kept = scratch_table(kept, "fixed-point-vectors")
    usual = kept.agg(F.mode(F.size(name), True)).first()[0]
    return kept.where(F.size(name) == F.lit(usual))


def _first_entries(points: DataFrame, key: str, name: str, entries: int) -> np.ndarray:
    """Vectors of the smallest ids, ascending; nulls count as the largest id, a repeated id by its smallest vector."""
    ids = points.select(F.col(key).alias("_first")).distinct().orderBy(F.col("_first").asc_nulls_last()).limit(entries)
    rows = (
        points.select(F.col(key).alias("_id"), F.col(name).alias("_vector"))
        .join(F.broadcast(ids), F.col("_id").eqNullSafe(F.col("_first")))
        .groupBy("_first")
        .agg(F.min("_vector").alias("vector"))
        .orderBy(F.col("_first").asc_nulls_last())
        .collect()
    )
    return np.array([r["vector"] for r in rows], np.int64)


def _sums(codebooks: Codebooks) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: sum of the parts assigned to each entry, component by component, and their number."""
    parts, size, width = codebooks.entries.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, width + 1), np.int64)
        for batch in in_slices(batches, BLOCK_ROWS):
            vectors = _matrix(batch.column(0))
            codes, _ = codebooks.assign(vectors)
            for p in range(parts):
                order = np.argsort(codes[:, p], kind="stable")
                used, starts = np.unique(codes[order, p], return_index=True)
                mine = vectors[order, p * width : (p + 1) * width]
                total[p, used, :width] += np.add.reduceat(mine, starts, axis=0)
                total[p, used, width] += np.diff(np.r_[starts, len(order)])
        flat = total.ravel()
        filled = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(flat[filled])], names=["slot", "total"])

    return run


def fit_codebooks(
    points: DataFrame, key: str, name: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
    scale: int = SCALE,
) -> Codebooks | None:
    """Codebooks that start from the first vectors and move to the floored mean of what is assigned to them.

    Each round is one pass that returns a sum per component and entry,
    whatever the number of rows. Entries that nothing is assigned to stay.
    None if there are no vectors.
    """
    first = _first_entries(points, key, name, entries)
    if not len(first):
        return None
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    now = np.ascontiguousarray(first.reshape(len(first), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        sums = points.select(name).mapInArrow(_sums(Codebooks(now, scale)), "slot long, total long")
        total = np.zeros((parts, len(first), now.shape[2] + 1), np.int64)
        for slot, value in sums.groupBy("slot").agg(F.sum("total")).collect():
            total.flat[slot] = value
        count = total[:, :, -1:]
        now = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), now)
    return Codebooks(now, scale)


def compress_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    embedding: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, Codebooks | None]:
    """Code and squared error of every usable vector, and the codebooks behind them.

    Returns the input's columns but for the embedding, with ``code`` (array
    of entry indexes, one per part) and ``error`` (long, in fixed-point units
    squared) added or replaced. ``fixed_point`` says which rows are left out.
    Repeated rows are coded like any others, with fewer vectors than entries
    the codebooks are shorter, and an empty table gives an empty result and
    no codebooks.
    """
    own = f"{free_prefix(vectors)}point"
    points = fixed_point(vectors, embedding, own, scale)
    codebooks = fit_codebooks(points, key, own, parts, entries, rounds, scale)
    kept = [c for c in vectors.columns if c.lower() not in {"code", "error", embedding.lower()}]
    source = points.select(*[points[f"`{c}`"] for c in kept], own)
    fields = [T.StructField("code", T.ArrayType(T.IntegerType(), False)), T.StructField("error", T.LongType())]
    schema = T.StructType([source.schema[c] for c in kept] + fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, BLOCK_ROWS):
            codes, errors = codebooks.assign(_matrix(batch.column(len(kept))))
            offsets = pa.array(np.arange(0, codes.size + 1, codes.shape[1]), pa.int32())
            made = [pa.ListArray.from_arrays(offsets, pa.array(codes.ravel(), pa.int32())), pa.array(errors)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], names=[*kept, "code", "error"])

    return source.mapInArrow(run, schema), codebooks


def add_group_error(coded: DataFrame, group: str) -> DataFrame:
    """Add ``<group>_error``: the error summed over all rows of equal group, nulls together."""
    total = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(f"{group}_error"))
    return coded.join(total, coded[group].eqNullSafe(total["_group"])).drop("_group")
