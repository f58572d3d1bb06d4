"""Near words and usual forms against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from leadlane.llm import spelling_variants as sv


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_words(rnd: random.Random, n: int, letters: str = "abé") -> dict[str, int]:
    """Invented words over few letters, so that many are near each other."""
    return {"".join(rnd.choice(letters) for _ in range(rnd.randint(6, 9))): rnd.choice((5, 6, 30, 900)) for _ in range(n)}


def plain_forms(counts: dict[str, int]) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_acceptor_is_minimal_and_finds_each_pair_once():
    words = sorted(made_words(random.Random(1), 300))
    machine = sv.Acceptor(words)
    endings = {(state[0], tuple(sorted(state[1].items()))) for state in machine.states}
    assert len(endings) == len(machine.states)
    assert sorted(machine.endings(machine.root, machine.root)) == words
    found = Counter(frozenset(p) for p in machine.near_pairs())
    expected = {frozenset((a, b)) for a in words for b in words if a < b and one_edit_apart(a, b)}
    assert set(found) == expected and set(found.values()) == {1}


@pytest.mark.parametrize("group_words", [4096, 20, 1])
def test_near_words_match_brute_force_however_groups_are_cut(spark, group_words):
    words = made_words(random.Random(2), 250) | {"a" * 3000: 5, "a" * 3001: 6, "a" * 1500 + "b" + "a" * 1500: 7}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = Counter((r.word, r.near, r.near_n) for r in sv.near_words(table, group_words).collect())
    expected = {(a, b, words[b]) for a in words for b in words if one_edit_apart(a, b)}
    assert set(found) == expected and set(found.values()) == {1}


def test_forms_and_roots_match_brute_force(spark):
    counts = made_words(random.Random(3), 200) | {"abc": 50, "rare" * 2: 4}
    counts |= {"colourx": 5, "colour": 30, "colours": 160, "coloursa": 900, "lonely": 9}  # a chain of forms
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    found = sv.spelling_variants(table)
    assert {tuple(r) for r in found.collect()} == plain_forms(counts)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sv.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Été ÉTÉ x1y ÿ×a-b", None, "", "1 2", "Wort " * 40000, "Été"]
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, word string")
    expected = Counter()
    for t in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            expected["".join(c.lower() if c.isascii() else c for c in run)] += 1
    assert {r.word: r.n for r in sv.count_words(docs).collect()} == expected
