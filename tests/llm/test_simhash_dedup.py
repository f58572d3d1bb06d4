"""Fingerprints against their definition, links against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from leadlane.llm import simhash_dedup as sd
from leadlane.llm.components import connected_components


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(values: list[int], bits: int = 2) -> dict[int, int]:
    root = {v: v for v in values}

    def find(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    for a in root:
        for b in root:
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in root}


def test_simhash_matches_its_definition():
    texts = [None, "", " \t\n", "One", "One two", "A b C d É f", "x " * 40, "a\x0bb\x85c d e", "Zeile eins\nzwei drei"]
    assert [sd.simhash(t) for t in texts] == [plain_simhash(t) for t in texts]
    long = " ".join(str(i % 977) for i in range(70_000))
    assert sd.simhash(long) == plain_simhash(long)


def test_words_one_bit_apart_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 500)
    index, count = sd.near_codewords(words)
    assert set(count) <= {1, 6}
    for bit in range(23):
        other, n = sd.near_codewords(words ^ (1 << bit))
        for i in range(len(words)):
            assert set(index[i, : count[i]]) & set(other[i, : n[i]])


def test_links_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(60)}
    for v in list(values)[:30]:
        values.add(v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))
    hub = draw.getrandbits(64)  # more values around it than are compared pair by pair
    values |= {hub ^ 1 << a ^ 1 << b for a in range(46, 64) for b in range(46, a + 1)}
    chain = draw.getrandbits(64)
    for bit in range(0, 40, 2):
        chain ^= 3 << bit
        values.add(chain)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {r.node: r.root for r in connected_components(sd.link_fingerprints(rows)).collect()}
    assert {v: found.get(v, v) for v in signed} == groups_by_all_pairs(signed)


def test_groups_of_odd_documents(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (3, base), (9, base.upper()), (7, "something else here"), (1, None), (2, ""), (8, "  "), (None, "alone")]
    docs = spark.createDataFrame(rows + [(7, "something else here")], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as __hash", "'x' as fingerprint")
    found = sd.near_duplicate_groups(docs)
    groups = sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect())
    assert groups == [(0, 0), (1, 1), (2, 1), (3, 3), (5, 3), (7, 7), (7, 7), (8, 1), (9, 3)]
    kept = sd.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 7]
    assert sd.keep_one_per_group(docs.limit(0)).count() == 0
