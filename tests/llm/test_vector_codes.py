"""Vector codes against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from leadlane.llm import vector_codes as vc


def plain_codes(rows, parts, entries, rounds):
    """{vec_id: (code, error)} and the codebooks' digest, for rows with distinct ids."""
    points = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    width = len(next(iter(points.values()))) // parts
    first = sorted(points)[:entries]
    books = [[points[i][p * width : (p + 1) * width] for i in first] for p in range(parts)]

    def assign(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for v in points.values():
                part = v[p * width : (p + 1) * width]
                held[assign(part, book)[0]].append(part)
            books[p] = [[sum(c) // len(h) for c in zip(*h)] if h else e for h, e in zip(held, book)]
    found = {}
    for i, v in points.items():
        each = [assign(v[p * width : (p + 1) * width], books[p]) for p in range(parts)]
        found[i] = ([e[0] for e in each], sum(e[1] for e in each))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return found, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("spread", [1.0, 9000.0])
def test_matches_plain_integers(spark, spread):
    rnd = random.Random(5)
    rows = [(i * 3, [float(np.float32(rnd.gauss(0, 0.3) * spread)) for _ in range(8)]) for i in range(120)]
    rows += [(1000 + i, rows[i][1]) for i in range(5)]  # ties between equal vectors
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    coded, books = vc.compress_vectors(df, parts=4, entries=10, rounds=3)
    expected, digest = plain_codes(rows, 4, 10, 3)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert books.digest == digest


def test_products_stay_exact_beyond_float64():
    rng = np.random.default_rng(2)
    a = rng.integers(-(1 << 24), 1 << 24, (40, 700))
    b = rng.integers(-(1 << 28), 1 << 28, (700, 30))
    assert len(vc.limbs(b, 21)) == 2
    expected = [[sum(int(x) * int(y) for x, y in zip(row, column)) for column in b.T[:3]] for row in a]
    assert vc.exact_products(a, b)[:, :3].tolist() == expected


def test_unusable_vectors_and_odd_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (5, [1.0, 2.0], None, "a"), (5, [1.0, 2.0], None, "a"), (None, [3.0, 4.0], 1, "b"), (7, None, 1, "c"),
        (8, [1.0, None], 1, "d"), (9, [nan, 1.0], 1, "e"), (10, [inf, 1.0], 1, "f"), (11, [-inf, 1.0], 1, "g"),
        (12, [], 1, "h"), (13, [1.0], 1, "i"), (14, [3e38, 1.0], 1, "j"), (15, [0.0, 0.0], None, "k"),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    coded, books = vc.compress_vectors(df.withColumnRenamed("label", "__point"), parts=2, entries=2, rounds=0)
    assert coded.columns == ["vec_id", "__point", "code", "error"]
    assert books.entries.tolist() == [[[1024], [0]], [[2048], [0]]]
    summed = vc.add_group_error(coded, "__point").collect()
    far = 2048**2 + 2048**2
    assert sorted((r.vec_id or 0, r.code, r.error, r.__getitem__("__point_error")) for r in summed) == [
        (0, [0, 0], far, far), (5, [0, 0], 0, 0), (5, [0, 0], 0, 0), (15, [1, 1], 0, 0)
    ]
    none, books = vc.compress_vectors(df.limit(0))
    assert none.count() == 0 and books is None
    with pytest.raises(ValueError, match="equal parts"):
        vc.compress_vectors(df, parts=3)
