"""Removing lines that many documents share, such as notices and menus.

Most lines of a corpus occur once and need not be compared with anything.
Two Bloom filters, one of lines seen once and one of lines seen again, tell
them apart: only lines in the second filter are shuffled, and counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from leadlane.llm.common import add_columns, free_prefix, in_slices, scratch_table

# Each filter has 16 bits a line, from 8 MB up to 128 MB, which bounds what is
# broadcast. Beyond that it fills up, which only lets more lines through to the
# exact count.
BITS_PER_LINE = 16
LEAST_BITS = 1 << 26
MOST_BITS = 1 << 30
SEGMENT_BITS = 1 << 20
SALTS = 32
SPACE = b" \t\n\x0b\x0c\r"
# Line hashes that a task gathers before it passes them on.
GATHERED = 1 << 20


def line_keys(text: str | None) -> list[bytes]:
    """What lines are compared by: without outer ASCII white space, A-Z lower-cased."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    return [line.strip(SPACE) for line in data.split(b"\n")]


def _long_keys(text: str | None, min_chars: int) -> set[bytes]:
    keys = {k for k in line_keys(text) if k}
    return keys if min_chars <= 1 else {k for k in keys if len(k.decode("utf-8", "surrogatepass")) >= min_chars}


def _positions(hashes: np.ndarray, filter_bits: int) -> np.ndarray:
    """The two filter bits of each hash."""
    mask = np.uint64(filter_bits - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(32)) & mask]).astype(np.int64)


def fitting_bits(docs: DataFrame, text: str, least: int = LEAST_BITS, most: int = MOST_BITS) -> int:
    """Filter size, a power of two, for the lines of all documents."""
    breaks = F.octet_length(text) - F.octet_length(F.replace(F.col(text), F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 1
    return min(most, max(least, 1 << (lines * BITS_PER_LINE - 1).bit_length()))


def repeat_filter(docs: DataFrame, text: str, min_chars: int, filter_bits: int) -> np.ndarray:
    """Bloom filter, as packed bits, of the lines that at least two documents may share.

    Tasks pass on the filter bits of their lines. For each segment of the
    filter, one streaming pass keeps the bits seen once and those seen again.
    """
    width = min(filter_bits, SEGMENT_BITS)
    segments = filter_bits // width

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(hashes: list[int]) -> pa.RecordBatch:
            values, counts = np.unique(np.array(hashes, np.uint64), return_counts=True)
            once = np.unique(_positions(values, filter_bits))
            again = np.unique(_positions(values[counts > 1], filter_bits))
            edges = np.arange(segments + 1) * width
            parts = [
                [(bits[a:b] - start).astype("<u4").tobytes() for a, b, start in zip(cuts, cuts[1:], edges)]
                for bits in (once, again)
                for cuts in [np.searchsorted(bits, edges)]
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(segments, dtype=np.int32)), *(pa.array(p, pa.binary()) for p in parts)],
                names=["segment", "once", "again"],
            )

        hashes: list[int] = []
        for batch in in_slices(batches):
            for value in batch.column(0).to_pylist():
                hashes += map(xxh3_64_intdigest, _long_keys(value, min_chars))
            if len(hashes) > GATHERED:
                yield rows(hashes)
                hashes = []
        if hashes:
            yield rows(hashes)

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(segment: int, again: np.ndarray) -> pa.RecordBatch:
            bits = pa.array([np.packbits(again, bitorder="little").tobytes()], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), bits], names=["segment", "bits"])

        current = None  # rows come sorted, so a task holds one segment at a time
        for batch in in_slices(batches):
            for segment, first, more in zip(*(c.to_pylist() for c in batch.columns)):
                if segment != current:
                    if current is not None:
                        yield packed(current, again)
                    current, once, again = segment, np.zeros(width, bool), np.zeros(width, bool)
                bits = np.frombuffer(first, "<u4")
                again[bits[once[bits]]] = True
                again[np.frombuffer(more, "<u4")] = True
                once[bits] = True
        if current is not None:
            yield packed(current, again)

    gathered = docs.select(text).mapInArrow(gather, "segment int, once binary, again binary")
    folded = gathered.repartition("segment").sortWithinPartitions("segment").mapInArrow(fold, "segment int, bits binary")
    whole = np.zeros((segments, width // 8), np.uint8)
    for segment, bits in folded.toLocalIterator():
        whole[segment] = np.frombuffer(bits, np.uint8)
    return whole.ravel()


def drop_shared_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    text: str = "text",
    filter_bits: int | None = None,
) -> DataFrame:
    """Remove every line whose key is found in at least ``min_docs`` documents.

    Keys shorter than ``min_chars`` code points always stay, so empty lines do.
    With ``keep_first`` the document with the smallest doc_id keeps the line's
    first occurrence. The other lines keep their order and text. ``filter_bits``,
    a power of two that fits the number of lines by default, only changes how
    many lines need the exact count.

    Replaces the text and adds n_lines (before) and n_dropped. A null text is
    one empty line and becomes an empty text. Each row counts as a document,
    repeated rows too. An empty table gives none.
    """
    filter_bits = filter_bits or fitting_bits(docs, text)
    seen_again = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, text, min_chars, filter_bits))
    row, gone = (free_prefix(docs) + n for n in ("row", "drops"))
    named = docs.withColumn(row, F.xxhash64("doc_id", text))

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = seen_again.value
        for batch in in_slices(batches):
            keys, owners = [], []
            for place, value in enumerate(batch.column("text").to_pylist()):
                found = _long_keys(value, min_chars)
                keys += found
                owners += [place] * len(found)
            at = _positions(np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys)), filter_bits)
            again = np.flatnonzero((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(0))
            rows = batch.select(["doc_id", "_row"]).take(pa.array(np.array(owners, np.int64)[again]))
            lines = pa.array([xxh3_128_digest(keys[i]) for i in again], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns, lines], names=["doc_id", "_row", "line"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    source = named.select("doc_id", F.col(row).alias("_row"), F.col(text).alias("text"))
    found = scratch_table(source.mapInArrow(suspects, f"doc_id {kind}, _row long, line binary"), "suspected-lines")
    shared = (
        found.groupBy("line")
        .agg(F.count("*").alias("docs"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first"))
        .where(F.col("docs") >= min_docs)
    )
    mine = F.struct("line", (F.lit(keep_first) & (F.col("_row") == F.col("first"))).alias("keep"))
    # A line that a third of all documents share is joined in SALTS parts.
    dealt = found.withColumn("_salt", F.pmod("_row", F.lit(SALTS)))
    copied = shared.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    drops = dealt.join(copied, ["line", "_salt"]).groupBy(F.col("_row").alias(row)).agg(F.collect_set(mine).alias(gone))

    def remove(texts: list[str | None], drops: list[list[dict] | None]) -> list[list]:
        out: list[tuple[str, int, int]] = []
        for value, shared_lines in zip(texts, drops):
            lines = (value or "").split("\n")
            kept = lines
            if shared_lines:
                once = {bytes(d["line"]): d["keep"] for d in shared_lines}
                kept = []
                for line, key in zip(lines, line_keys(value)):
                    digest = xxh3_128_digest(key)
                    if digest not in once:
                        kept.append(line)
                    elif once[digest]:
                        kept.append(line)
                        once[digest] = False
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return [list(c) for c in zip(*out)]

    joined = named.join(drops, row, "left")
    fields = [
        T.StructField(text, T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_dropped", T.LongType()),
    ]
    made = add_columns(joined, [text, gone], remove, fields)
    return made.select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
