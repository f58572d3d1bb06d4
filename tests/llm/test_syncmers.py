"""Anchors against their definition; likeness of edited texts."""

from __future__ import annotations

import random

import numpy as np

from leadlane.llm import syncmers as sy


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice("abcdefgh éß\n") for _ in range(n))


def test_anchors_follow_the_definition():
    text = prose(1, 400)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    inner = sy._windows(codes, sy.S)
    span = sy.K - sy.S + 1
    wanted = [i for i in range(len(text) - sy.K + 1) if min(inner[i : i + span]) in (inner[i], inner[i + span - 1])]
    found = [int(p) for at, _ in sy.syncmers(text) for p in at]
    assert found == wanted and max(np.diff(found)) <= span


def test_blocks_do_not_change_anchors(monkeypatch):
    text = prose(2, 5000)
    whole = [(int(p), int(h)) for at, hashes in sy.syncmers(text) for p, h in zip(at, hashes)]
    monkeypatch.setattr(sy, "BLOCK", 700)
    assert whole == [(int(p), int(h)) for at, hashes in sy.syncmers(text) for p, h in zip(at, hashes)]


def test_shared_passage_gives_equal_anchors_at_equal_offsets(spark):
    passage = prose(3, 200)
    docs = spark.createDataFrame(
        [(1, prose(4, 50) + passage), (2, prose(5, 90) + passage + prose(6, 70)), (3, None), (4, "short")],
        "doc_id long, text string",
    )
    rows = sy.find_anchors(docs).collect()
    assert {r.doc_id for r in rows} == {1, 2}
    one = {r.anchor: r.position for r in rows if r.doc_id == 1}
    both = [(one[r.anchor], r.position) for r in rows if r.doc_id == 2 and r.anchor in one]
    assert len(both) > 10 and {b - a for a, b in both} == {40}


def test_likeness_of_versions(spark):
    a, b = prose(7, 3000), prose(8, 3000)
    rows = [(1, a, a[:1500] + b[:1500], b), (2, a, a, a), (3, None, None, a), (4, "é", "é!", "")]
    found = {r.doc_id: r for r in sy.compare_versions(
        spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")).collect()}
    assert 0.15 < found[1].near_edited < 0.6 and found[1].near_next < 0.1
    assert found[2].near_edited == found[2].near_next == 1 and found[2].fingerprint == found[1].fingerprint
    assert found[3].n_chars == 0 and found[3].near_edited == 1 and found[3].near_next < 0.1
    assert found[4].n_chars == 1 and found[4].near_edited < 0.1
