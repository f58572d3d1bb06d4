"""Placement laws of the hash tree."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from leadlane.llm import sharding as sh


def places(spark, tree, n=6000):
    rows = spark.range(n).select("id", sh.shard_of(F.col("id").cast("string"), tree)["shard"].alias("s")).collect()
    return {r.id: r.s for r in rows}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = sh.even_tree(2, 4, 5)
    old, new = places(spark, tree), places(spark, sh.add_shard(tree))
    moved = [i for i in old if old[i] != new[i]]
    assert {new[i] for i in moved} == {40} and 80 < len(moved) < 230
    sizes = Counter(old.values())
    assert set(sizes) == set(range(40)) and 90 < min(sizes.values()) and max(sizes.values()) < 215


def test_weights_share_and_confine_movement(spark):
    tree = sh.even_tree(2, 2, 2)
    heavier = [replace(leaf, weight=3.0) if leaf.shard == 0 else leaf for leaf in tree]
    old, new = places(spark, tree), places(spark, heavier)
    assert {(old[i], new[i]) for i in old if old[i] != new[i]} == {(1, 0)}
    sizes = Counter(new.values())
    assert 2.4 < sizes[0] / sizes[1] < 3.7


def test_slots_are_gapless(spark):
    rows = [(i, f"t{i}") for i in range(500)] + [(7, "t7"), (7, None), (None, "a"), (None, "b"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' as rack", "1 as __part")
    placed = sh.assign_shards(docs, sh.even_tree(1, 2, 2))
    slots: dict[int, list[int]] = {}
    for r in (found := placed.collect()):
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 505 and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert placed.columns == ["doc_id", "text", "__part", "region", "rack", "shard", "slot"]
    assert "Python" not in placed._jdf.queryExecution().toString()
    assert sh.assign_shards(docs.limit(0), sh.even_tree(1, 2, 2)).count() == 0
