"""Document counts against plain Python, estimates against numpy, verdicts on planted outliers.

All texts and counts are invented for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from leadlane.llm import outlier_rules as rules


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark):
    rnd = random.Random(4)
    texts = [
        None, "", " \t\n ", "one", "a b", "a b c a b c", "a a a a", "a a a", "x\n\nx\n \nx \nx", "é😀 <b>|$\x0b\x0c\r#ü z",
        *(" ".join(rnd.choice("abcde") for _ in range(rnd.randint(3, 80))).replace(" b", "\nb") for _ in range(60)),
        "same words over and over\n" * 3000,
    ]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    counted = rules.add_statistics(docs)
    assert "Python" not in counted._jdf.queryExecution().toString()
    found = {r.doc_id: tuple(r[c] for c in rules.STATISTICS) for r in counted.collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_estimate_ignores_planted_outliers(spark):
    rng = np.random.default_rng(3)
    mix = rng.normal(size=(5, 5)) * 300
    clean = rng.normal(size=(3000, 5)) @ mix + 5000
    far = rng.normal(size=(500, 5)) * 50 + 20000
    rows = [("a", i % rules.SALTS, *map(int, x)) for i, x in enumerate(np.r_[clean, far])]
    names = ["group", "salt", *(f"x{i}" for i in range(5))]
    found = rules.compact_estimates(spark.createDataFrame(rows, names).repartition(4)).first()
    centre = np.array([found[f"m{i}"] for i in range(5)])
    inverse = np.array([[found[f"s{min(i, j)}{max(i, j)}"] for j in range(5)] for i in range(5)])
    spread = np.sqrt(np.diag(np.cov(clean.T)))
    assert (abs(centre - clean.mean(0)) < 0.15 * spread).all()
    # Distances agree with those by the clean points' own covariance, in the main.
    own = np.einsum("ni,ij,nj->n", clean - clean.mean(0), np.linalg.inv(np.cov(clean.T) + np.eye(5) * rules.UNITS**2), clean - clean.mean(0))
    got = np.einsum("ni,ij,nj->n", clean - centre, inverse, clean - centre)
    assert np.corrcoef(own, got)[0, 1] > 0.95
    assert np.einsum("ni,ij,nj->n", far - centre, inverse, far - centre).min() > got.max()


def counted_rows(n: int, lang: str | None, source: str | None, rnd: random.Random) -> list[tuple]:
    rows = []
    for _ in range(n):
        words = int(rnd.lognormvariate(6, 0.5)) + 60
        rows.append((lang, source, words, int(words * rnd.gauss(5, 0.2)), 0, 0, rnd.randint(0, 5)))
    return rows


def test_verdicts(spark):
    rnd = random.Random(8)
    rows = counted_rows(400, "en", "a", rnd) + counted_rows(60, None, "b", rnd) + counted_rows(60, None, None, rnd)
    planted = [("en", "a", 400, 2000, 300, 0, 0), (None, "b", 400, 2000, 300, 0, 0), ("xx", "q", 400, 2000, 0, 0, 0)]
    broken = [("en", "a", 49, 200, 0, 0, 0), ("en", "a", 100, 500, 0, 0, 51), ("en", "a", 0, 0, 0, 0, 0)]
    table = [(i, *r) for i, r in enumerate(rows + planted + broken)]
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in rules.STATISTICS)
    counted = spark.createDataFrame(table, schema).withColumns({"kept": F.lit("old"), "group": F.lit(1), "x0": F.lit(2)})
    judged = rules.judge_documents(counted.unionByName(counted.where("doc_id = 0")))
    assert "Python" not in judged._jdf.queryExecution().toString()
    assert judged.columns[-3:] == ["base_failed", "distance", "kept"] and len(judged.columns) == 13
    found = judged.collect()
    assert len(found) == len(table) + 1
    lost = {r.doc_id for r in found if not r.kept}
    n = len(rows)
    assert lost == {n, n + 1, n + 3, n + 4, n + 5}
    assert {r.doc_id for r in found if r.base_failed} == {n + 3, n + 4, n + 5}
    assert {(r.doc_id, r.distance) for r in rules.judge_documents(counted.repartition(7)).collect()} == {
        (r.doc_id, r.distance) for r in found
    }
    assert rules.judge_documents(counted.limit(0)).count() == 0
