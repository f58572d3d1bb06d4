"""Near-duplicate documents by SimHash, found with Golay-code keys.

A fingerprint has 64 bits, cut into segments of 23, 23 and 18 bits. If two
fingerprints differ in at most two bits, then for one of the segment pairs
(1, 2), (2, 3), (3, 1) the first segments are equal and the second differ in
at most one bit. The binary Golay code puts every 23-bit word within three
bits of exactly one codeword, and two words one bit apart always share a
codeword within four bits. So each fingerprint gets, per pair, keys made of
the exact first segment and the index of each codeword near the second: 1 or
6 of them. Fingerprints under one key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadlane.llm.common import free_prefix, in_slices, local_components, scratch_table
from leadlane.llm.components import connected_components

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2

# Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b110001110101
SEGMENTS = ((0, 23), (23, 23), (46, 18))
# Shingles hashed at once, to bound the memory that a long text takes.
BLOCK = 1 << 16
# Up to this many fingerprints under one key are compared pair by pair.
PAIRWISE = 64


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle is one shingle; a text without
    words has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        part = tokens[start : start + BLOCK + words - 1]
        grams = zip(*(part[i:] for i in range(words))) if len(tokens) >= words else [part]
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, grams), repeat(HASH_SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row; fingerprint is the SimHash as a signed long."""
    source = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = np.array([simhash(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found.view(np.int64))], names=["doc_id", "text_hash", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, text_hash long, fingerprint long")


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes by byte, and per syndrome the bit patterns that lead to nearby codewords.

    The first pattern has at most three bits. If it has three, five more of
    four bits follow; else it is repeated, and the count says 1.
    """
    single = []
    for bit in range(23):
        rest = 1 << bit
        for top in range(22, 10, -1):
            if rest >> top & 1:
                rest ^= GOLAY_GENERATOR << (top - 11)
        single.append(rest)
    near: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= single[b]
            if weight < 4 or near[syndrome][0].bit_count() == 3:
                near[syndrome].append(sum(1 << b for b in bits))
    count = np.array([len(x) for x in near])
    patterns = np.array([(x * 6)[:6] for x in near], np.int64)
    by_byte = np.zeros((3, 256), np.int64)
    for place in range(3):
        for value in range(256):
            for bit in range(8):
                if value >> bit & 1 and place * 8 + bit < 23:
                    by_byte[place, value] ^= single[place * 8 + bit]
    return by_byte, patterns, count


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per 23-bit word, six codeword indices and how many of them count (1 or 6)."""
    by_byte, patterns, count = _golay()
    syndrome = by_byte[0, words & 255] ^ by_byte[1, words >> 8 & 255] ^ by_byte[2, words >> 16]
    return (words[:, None] ^ patterns[syndrome]) >> 11, count[syndrome]


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the position of the fingerprint that each belongs to."""
    unsigned = prints.view(np.uint64)
    parts = [((unsigned >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    keys, owners = [], []
    for pair, (exact, fuzzy) in enumerate(((0, 1), (1, 2), (2, 0))):
        index, count = near_codewords(parts[fuzzy])
        key = (pair << 35) | (parts[exact][:, None] << 12) | index
        used = np.arange(6)[None, :] < count[:, None]
        keys.append(key[used])
        owners.append(np.nonzero(used)[0])
    return np.concatenate(keys), np.concatenate(owners)


def close_pairs(keys: np.ndarray, prints: np.ndarray, bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints under equal keys; both arrays are sorted by key.

    Up to PAIRWISE fingerprints under a key are compared pair by pair. More
    are linked through the values one bit away: two fingerprints differ in at
    most two bits exactly if they have such a value (or each other) in
    common. Either way the work per fingerprint is bounded, and what is
    connected stays connected.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    size = np.repeat(sizes, sizes)
    left, right = [], []
    small = np.flatnonzero((size > 1) & (size <= PAIRWISE))
    for step in range(1, PAIRWISE):
        small = small[small + step < len(keys)]
        small = small[keys[small] == keys[small + step]]
        if not len(small):
            break
        a, b = prints[small], prints[small + step]
        near = np.bitwise_count(a ^ b) <= bits
        left.append(a[near])
        right.append(b[near])
    flips = np.r_[0, 1 << np.arange(64, dtype=np.uint64)].astype(np.uint64).view(np.int64)
    for start, n in zip(starts[sizes > PAIRWISE], sizes[sizes > PAIRWISE]):
        group = prints[start : start + n]
        middle = (group[:, None] ^ flips).ravel()
        order = np.argsort(middle, kind="stable")
        same = np.flatnonzero(middle[order][1:] == middle[order][:-1])
        left.append(group[order[same] // 65])
        right.append(group[order[same + 1] // 65])
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most two bits apart."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1 << 14):
            values = batch.column(0).to_numpy()
            keys, owners = segment_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[owners])], names=["key", "fingerprint"])

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            nodes, roots = local_components(*close_pairs(keys, values))
            apart = nodes != roots
            return pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(roots[apart])], names=["a", "b"])

        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield edges(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield edges(keys, values)

    keys = prints.select("fingerprint").distinct().mapInArrow(keyed, "key long, fingerprint long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, text_hash, fingerprint (signed long), component_id (the
    smallest doc_id of the group; null if all ids in it are null) and
    first_hash, the text hash of the row that represents the group. Every
    input row gives one row: repeated rows are copies like any other, null
    and empty texts share fingerprint zero, and an empty table gives none.
    """
    prints = scratch_table(add_fingerprints(docs, text, words), "fingerprints")
    member = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    texts = prints.groupBy("fingerprint").agg(F.min(member).alias("first"))
    roots = connected_components(link_fingerprints(texts))
    rooted = texts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = scratch_table(rooted, "fingerprint-groups")
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.drop("first").join(groups, "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("first_hash")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id", "first_hash"
    )


def keep_one_per_group(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays."""
    groups = near_duplicate_groups(docs, text)
    kept = groups.select(F.col("component_id").alias("_id"), F.col("first_hash").alias("_first")).distinct()
    own = f"{free_prefix(docs)}hash"
    hashed = docs.withColumn(own, F.xxhash64(text))
    chosen = hashed["doc_id"].eqNullSafe(kept["_id"]) & (hashed[own] == kept["_first"])
    return hashed.join(kept, chosen, "left_semi").dropDuplicates(["doc_id", own]).drop(own)
