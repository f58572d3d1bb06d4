"""Targets against repeated resharing, rates and copies against their targets."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from leadlane.llm import source_mix as sm


def reshared(sources: dict[str, tuple[int, int]], total: float) -> dict[str, float]:
    """Shares by weight; what exceeds three times a source goes to the others."""
    full: dict[str, float] = {}
    while True:
        rest = {s: w for s, (_, w) in sources.items() if s not in full}
        left = total - sum(full.values())
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = {s for s, x in share.items() if x > 3 * sources[s][0]}
        if not above:
            return full | share
        full |= {s: 3.0 * sources[s][0] for s in above}


def test_targets_stop_at_three_times_the_source(spark):
    sources = {"a": (10, 1), "b": (20, 3), "c": (1000, 2), "d": (300, 1), "e": (0, 2), "f": (60, 3)}
    rows = spark.createDataFrame([(s, *v) for s, v in sources.items()], "source string, tokens long, weight int")
    found = {r.source: r.target for r in sm.capped_targets(rows, 1390).collect()}
    assert found == pytest.approx(reshared(sources, 1390))


def test_two_groupings_are_balanced_together(spark):
    cells = spark.createDataFrame(
        [("a", "x", 100.0), ("a", "y", 300.0), ("b", "x", 200.0), ("b", "y", 50.0)], "source string, lang string, tokens double"
    )
    by_source = spark.createDataFrame([("a", 300.0), ("b", 350.0)], "source string, target double")
    by_lang = spark.createDataFrame([("x", 400.0), ("y", 250.0)], "lang string, target double")
    rows = sm.balance_rates(cells, {"source": by_source, "lang": by_lang}).collect()
    for column, wanted in (("source", {"a": 300, "b": 350}), ("lang", {"x": 400, "y": 250})):
        sums: Counter = Counter()
        for r in rows:
            sums[r[column]] += r.tokens * r.rate
        assert dict(sums) == pytest.approx(wanted, rel=1e-4)
    rate = {(r.source, r.lang): r.rate for r in rows}
    # Exponential tilting: the rates have the form of a product.
    assert rate["a", "x"] * rate["b", "y"] == pytest.approx(rate["a", "y"] * rate["b", "x"])


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "word " * int(draw.paretovariate(1) * 9), draw.choice("aaaab") if i % 50 else None) for i in range(900)]
    rows += [(900, None, "a"), (901, "", "c"), (901, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as copies", "2 as size")
    weights = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 1)], "source string, weight int")
    mixed = sm.mix_sources(docs, weights)
    found = mixed.collect()
    assert len(found) == 903 and all(0 <= r.copies <= 3 for r in found)
    taken: Counter = Counter()
    for r in found:
        taken[r.source] += r.size * r.copies
    for r in found:
        assert abs(taken[r.source] - r.target) <= 20
    again = sm.mix_sources(docs.repartition(5), weights).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in found)
    copies = Counter({r.doc_id: r.copies for r in found if r.doc_id < 900})
    applied = Counter(r.doc_id for r in sm.apply_mix(docs.where("doc_id < 900"), mixed).collect())
    assert applied == +copies
    assert sm.mix_sources(docs.limit(0), weights).count() == 0


def test_far_targets_are_met_and_contradictory_ones_refused(spark):
    cells = spark.createDataFrame([("a", "x", 10.0), ("b", "x", 20.0)], "source string, lang string, tokens double")
    far = spark.createDataFrame([("a", 10000.0), ("b", 0.002)], "source string, target double")
    found = {r.source: r.tokens * r.rate for r in sm.balance_rates(cells, {"source": far}).collect()}
    assert found == pytest.approx({"a": 10000.0, "b": 0.002})
    less = spark.createDataFrame([("x", 5.0)], "lang string, target double")
    with pytest.raises(ValueError, match="no rates"):
        sm.balance_rates(cells, {"source": far, "lang": less}, steps=3)


def test_a_source_without_weight_is_an_error(spark):
    docs = spark.createDataFrame([(1, "one two", "a"), (2, "three", "b")], "doc_id long, text string, source string")
    with pytest.raises(ValueError, match="'b' has no positive weight"):
        sm.mix_sources(docs, spark.createDataFrame([("a", 1)], "source string, weight int"))
