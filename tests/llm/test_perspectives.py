"""Rendering of dialogues that are made up for the test."""

from __future__ import annotations

from leadlane.llm import perspectives as pe


def test_every_participant_is_once_the_assistant(spark):
    rows = [
        (1, 0, "system", "Rules."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Héllo"), (1, 3, "ann", None), (1, 1, "ann", "Hi"),
        (2, 0, "system", "Only."), (3, None, None, "?"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as speaker")
    found = {(r.conv_id, r.speaker): r for r in pe.rotate_perspectives(turns).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (3, "unknown")}
    bob = found[1, "bob"]
    assert bob.text == (
        "<|im_start|>system\nRules.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHéllo<|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n"
    )
    assert [bob.text[m.start : m.end] for m in bob.mask] == ["Héllo<|im_end|>\n"]
    ann = found[1, "ann"]
    assert [ann.text[m.start : m.end] for m in ann.mask] == ["Hi<|im_end|>\n", "<|im_end|>\n"]


def test_long_dialogues_continue_in_parts(spark):
    turns = spark.range(200).selectExpr("7 as conv_id", "int(id) as turn", "if(id % 2 = 0, 'a', 'b') as role", "string(id) as text")
    rows = sorted(pe.rotate_perspectives(turns).where("speaker = 'a'").collect(), key=lambda r: r.part)
    assert [r.n_turns for r in rows] == [64, 64, 64, 8]
    assert "".join(r.text for r in rows).count("assistant") == 100
    learned = [r.text[m.start : m.end].split("<")[0] for r in rows for m in r.mask]
    assert learned == [str(i) for i in range(0, 200, 2)]
    (whole,) = pe.rotate_perspectives(turns, part_turns=None).where("speaker = 'a'").collect()
    assert whole.text == "".join(r.text for r in rows) and len(whole.mask) == 100
    assert "Python" not in pe.rotate_perspectives(turns)._jdf.queryExecution().toString()
