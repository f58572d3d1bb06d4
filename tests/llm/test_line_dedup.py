"""Shared lines against counting them all."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from leadlane.llm import line_dedup as ld

SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


@pytest.mark.parametrize("bits", [None, 1 << 10, 1 << 22])
def test_equals_counting_all_lines(spark, bits):
    draw = random.Random(4)
    common = ["Shared Notice", " shared notice\t", "É", "é", "", "  ", "x", "\x85odd"]
    rows = [(i, "\n".join(draw.choices([*common, f"own {i}", f"own {i % 40}"], k=draw.randrange(1, 9)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "x"), (402, "x"), (None, "x\nShared notice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "5 as n_lines", "6 as __row")
    counts = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    wanted = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or counts[key(x)] < 10]
        wanted.append((doc_id or -1, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = ld.drop_shared_lines(docs, filter_bits=bits).collect()
    assert sorted((r.doc_id or -1, r.text, r.n_lines, r.n_dropped) for r in found) == sorted(wanted)
    assert found[0]["__row"] == 6


def test_first_occurrence_can_stay(spark):
    rows = [(i, f"a\nnotice\nnotice\n{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in ld.drop_shared_lines(docs, keep_first=True, min_chars=2).collect()}
    assert found[0] == "a\nnotice\n0" and found[5] == "a\n5"
    assert ld.drop_shared_lines(docs.limit(0)).count() == 0


def test_filter_grows_with_the_lines(spark):
    def passed(documents: int) -> float:
        """Share of lines found once that the filter can't tell from repeated ones."""
        docs = spark.range(documents).selectExpr("array_join(transform(sequence(1, 50), i -> concat(id, ' ', i)), '\n') as text")
        bits = ld.fitting_bits(docs, "text", least=1 << 10)
        full = np.unpackbits(ld.repeat_filter(docs, "text", 1, bits)).mean()
        return full**2

    # Sizes are powers of two, so 16 times the lines get exactly 16 times the bits.
    assert passed(4000) < 1.5 * passed(250) < 0.001
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert ld.fitting_bits(docs, "text") == ld.fitting_bits(docs.limit(0), "text") == ld.LEAST_BITS
