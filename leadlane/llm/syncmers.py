"""Document fingerprints from closed syncmers.

A k-mer of a text's characters is a closed syncmer if the smallest hash of
its inner s-mers lies at one of its ends. That depends on the k-mer alone, so
equal passages give the same anchors wherever they stand, and any window of
k - s + 1 k-mers has one. Anchors match passages by position; the smallest
anchor hashes in a fixed number of bins make a fingerprint of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlane.llm.common import add_columns

K, S = 24, 8
BINS = 128
BLOCK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` values, a power of two, by doubling."""
    size, sums, factor = 1, codes, int(_ODD)
    while size < width:
        sums = sums[: len(sums) - size] * np.uint64(factor) + sums[size:]
        size, factor = size * 2, factor * factor & (1 << 64) - 1
    return _mix(sums)


def syncmers(text: str, k: int = K, s: int = S) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (code points) and hashes of a text's closed syncmers, block by block.

    ``s`` must be a power of two and divide ``k``.
    """
    for start in range(0, max(1, len(text) - k + 1), BLOCK):
        piece = text[start : start + BLOCK + k - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        if len(codes) < k:
            return
        inner = _windows(codes, s)
        span = k - s + 1
        size, least = 1, inner
        while size * 2 <= span:
            least = np.minimum(least[: len(least) - size], least[size:])
            size *= 2
        count = len(codes) - k + 1
        least = np.minimum(least[:count], least[span - size : span - size + count])
        at = np.flatnonzero((inner[:count] == least) | (inner[span - 1 : span - 1 + count] == least))
        whole = np.zeros(len(at), np.uint64)
        for offset in range(0, k, s):
            whole = whole * _ODD + inner[at + offset]
        yield at + start, _mix(whole)


@lru_cache(maxsize=8)
def fingerprint(text: str) -> str:
    """Two hex digits for each bin of anchor hashes: part of the bin's smallest hash.

    Empty bins take the value of the next filled one, so that fingerprints of
    short texts compare fairly. A text too short for a k-mer is one anchor;
    equal texts have equal fingerprints.
    """
    least = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    filled = np.zeros(BINS, bool)
    for _, hashes in syncmers(text):
        bins = (hashes >> np.uint64(57)).astype(np.int64)
        np.minimum.at(least, bins, hashes)
        filled[bins] = True
    if not filled.any():
        whole = np.frombuffer(text.encode("utf-32-le", "surrogatepass") + b"\1\0\0\0", "<u4").astype(np.uint64)
        value = np.uint64(len(whole))
        with np.errstate(over="ignore"):
            for code in whole:
                value = value * _ODD + code
            return ((np.arange(BINS, dtype=np.uint64) + value) * _ODD >> np.uint64(56)).astype(np.uint8).tobytes().hex()
    places = np.flatnonzero(filled)
    owner = places[np.searchsorted(places, np.arange(BINS)) % len(places)]
    return (_mix(least[owner] + np.arange(BINS, dtype=np.uint64)) & np.uint64(255)).astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of common anchors, 0 to 1: equal bins, less those equal by chance."""
    if a == b:
        return 1.0
    same = np.mean(np.frombuffer(bytes.fromhex(a), np.uint8) == np.frombuffer(bytes.fromhex(b), np.uint8))
    return float(max(0.0, (same - 1 / 256) / (1 - 1 / 256)))


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column, ``columns`` giving {text column: new column}.

    A null text counts as empty.
    """

    def compute(*texts: list[str | None]) -> list[list[str]]:
        rows = [[fingerprint(t or "") for t in row] for row in zip(*texts)]
        return [list(c) for c in zip(*rows)]

    return add_columns(docs, list(columns), compute, [T.StructField(n, T.StringType()) for n in columns.values()])


def find_anchors(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per anchor: (doc_id, position, anchor), to match passages by position.

    Two documents that share a passage of k + (k - s) characters share an
    anchor in it, at the same offset within the passage. Null, empty and very
    short texts have none.
    """

    def compute(texts: list[str | None]) -> list[list]:
        found = []
        for value in texts:
            parts = list(syncmers(value or ""))
            found.append(
                [
                    {"position": int(p), "anchor": int(h)}
                    for at, hashes in parts
                    for p, h in zip(at, hashes.view(np.int64))
                ]
            )
        return [found]

    kind = T.ArrayType(T.StructType([T.StructField("position", T.LongType()), T.StructField("anchor", T.LongType())]))
    made = add_columns(docs.select(doc_id, text), [text], compute, [T.StructField("_anchors", kind)])
    return made.select(doc_id, F.inline("_anchors"))


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprint texts and their edited versions, and say how alike they are.

    ``rows`` has doc_id, text, edited_text and next_text, the text of another
    document. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. Null texts count as empty.
    """
    base = rows.select(
        "doc_id",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited_text", "next_text")],
    )

    def compute(texts: list[str], edited: list[str], following: list[str]) -> list[list]:
        rows = [(fingerprint(a), fingerprint(b), fingerprint(c)) for a, b, c in zip(texts, edited, following)]
        return [
            [a for a, *_ in rows],
            [b for _, b, _ in rows],
            [likeness(a, b) for a, b, _ in rows],
            [likeness(a, c) for a, _, c in rows],
        ]

    text, score = T.StringType(), T.DoubleType()
    fields = [
        T.StructField("fingerprint", text),
        T.StructField("edited_fingerprint", text),
        T.StructField("near_edited", score),
        T.StructField("near_next", score),
    ]
    digests = base.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "text",
        "edited_text",
        "next_text",
    )
    made = add_columns(digests, ["text", "edited_text", "next_text"], compute, fields)
    return made.drop("text", "edited_text", "next_text")
