"""Counts after edits equal those of encoding the whole text."""

from __future__ import annotations

import os
import random

import pytest

from leadlane.llm import token_counts as tc


@pytest.fixture(scope="module")
def ranks(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return tc.read_ranks(spark, "file://" + os.path.join(folder, "byte_bpe_50k.tiktoken"))


def test_random_edits_keep_the_count(ranks):
    tokenizer, draw = tc.Tokenizer(ranks), random.Random(5)
    letters = ["the ", "  ", " ", "\n\n", "é", "12", "'s", "word", "!?", "\t x"]
    for _ in range(150):
        text = "".join(draw.choices(letters, k=draw.choice([0, 3, 40, 600])))
        tree = tc.CountTree.build(text, tokenizer)
        for _ in range(6):
            start, removed = draw.randrange(len(text) + 3), draw.choice([0, 1, 5, 200])
            text, _ = tree.edit(text, start, removed, "".join(draw.choices(letters, k=draw.choice([0, 1, 30]))), tokenizer)
            assert tree.tokens[1] == sum(map(tokenizer.count, tokenizer.split.findall(text)))
            assert tree.chars[1] == len(text)


def test_small_edits_encode_little(ranks):
    tokenizer = tc.Tokenizer(ranks)
    text = " ".join(f"word{i}" for i in range(20_000))
    _, encoded = tc.CountTree.build(text, tokenizer).edit(text, 50_000, 3, "new", tokenizer)
    assert encoded < 5 * tc.LEAF_PIECES


def test_documents(spark, ranks):
    rows = [(1, "some text here", [(0, 4, "other"), (99, 5, "!")]), (2, None, [(0, 0, "new")]), (3, "kept", None)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {tc.EDITS}")
    found = {r.doc_id: r for r in tc.apply_edits(tc.build_trees(docs, ranks), ranks).collect()}
    assert [found[i].text for i in (1, 2, 3)] == ["other text here!", "new", "kept"]
    assert [found[i].n_tokens for i in (1, 2, 3)] == [4, 1, 1] and found[3].n_encoded == 0
    twice = tc.apply_edits(tc.apply_edits(tc.build_trees(docs, ranks), ranks), ranks)
    assert twice.columns.count("n_encoded") == 1
    assert {r.doc_id: r.text for r in twice.collect()} == {1: "otherr text here!!", 2: "newnew", 3: "kept"}
