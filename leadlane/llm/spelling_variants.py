"""Spelling variants: words one edit apart, found by composing automata, and the usual form of each.

Two words are near if one inserted, deleted or replaced letter turns one
into the other. The edit lies in some half of the longer word, and
everything outside that half is the same in both. So words are dealt into
groups that share all letters outside a half; a group is the part of the
vocabulary's automaton that one initial state leads to. Within it, the
minimised acceptor of the letters left is composed with a transducer that
makes one edit, and with itself again. The transducer edits at the first
place where the words differ, so that every pair comes up exactly once.

A group with too many words is cut into the halves of its half, and so on
down to a single letter, where a group can't outgrow the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlane.llm.common import in_slices, scratch_table

WORD = re.compile(r"[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 6
MIN_COUNT = 5
# A near word is a word's usual form if it occurs so many times as often.
FORM_RATIO = 5
# Groups with more words are cut further.
GROUP_WORDS = 4096
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 18

GROUP = ("letters", "start", "stop", "head", "tail")


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each run of Latin letters occurs in all texts, with A-Z lower-cased."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
            )

        counts: Counter[str] = Counter()
        for batch in in_slices(batches):
            for value in batch.column(0).to_pylist():
                if value:
                    counts.update(WORD.findall(value.encode("utf-8", "replace").lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Smallest automaton that accepts exactly the given words, which are distinct and in order.

    ``states`` holds for each state whether a word may end there, and its
    transitions by letter. A state's transitions lead to states before it.
    """

    def __init__(self, words: Iterable[str]) -> None:
        known: dict[tuple, int] = {}
        path: list[list] = [[False, {}]]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                state = known.setdefault((final, tuple(arcs.items())), len(known))
                path[-1][1][last[len(path) - 1]] = state

        for word in words:
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            close(shared)
            path.extend([False, {}] for _ in word[shared:])
            path[-1][0] = True
            last = word
        close(0)
        self.root = len(known)
        self.states = [(final, dict(arcs)) for final, arcs in known] + [tuple(path[0])]

    def endings(self, left: int, right: int, without: str = "") -> Iterator[str]:
        """Strings that lead from both states to a word's end, but for those starting with the letter ``without``."""
        path: list[str] = []
        todo = [(left, right, 0, "")]
        while todo:
            left, right, depth, letter = todo.pop()
            path[max(depth - 1, 0) :] = [letter]
            (end_left, arcs), (end_right, others) = self.states[left], self.states[right]
            if end_left and end_right:
                yield "".join(path)
            for letter in arcs.keys() & others.keys():
                if depth or letter != without:
                    todo.append((arcs[letter], others[letter], depth + 1, letter))

    def edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings from a state that differ by an edit of the first letter; the longer one comes first."""
        arcs = self.states[state][1]
        found = []
        for letter, after in arcs.items():
            found += [(letter + rest, rest) for rest in self.endings(after, state, letter)]
            for other, beside in arcs.items():
                if letter < other:
                    found += [(letter + rest, other + rest) for rest in self.endings(after, beside)]
        return found

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that are one edit apart, each once."""
        edits: dict[int, list[tuple[str, str]]] = {}
        path: list[str] = []
        todo = [(self.root, 0, "")]
        while todo:
            state, depth, letter = todo.pop()
            path[max(depth - 1, 0) :] = [letter]
            if state not in edits:
                edits[state] = self.edits(state)
            if edits[state]:
                before = "".join(path)
                for left, right in edits[state]:
                    yield before + left, before + right
            todo.extend((after, depth + 1, letter) for letter, after in self.states[state][1].items())


def _dealt(words: DataFrame) -> DataFrame:
    """Each word in the groups for both halves of its range; without a range, that is the whole word.

    ``letters`` is the length of a pair's longer word: the word's own, or one more.
    """
    if "start" not in words.columns:
        words = words.select("word", "n", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)).alias("letters"))
        words = words.withColumns({"start": F.lit(0), "stop": F.col("letters")})
    middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
    halves = F.array(
        F.struct(F.col("start").alias("start"), middle.alias("stop")),
        F.struct(middle.alias("start"), F.col("stop").alias("stop")),
    )
    after = F.col("letters") - F.col("stop")
    return words.select("word", "n", "letters", F.inline(halves)).select(
        "*",
        F.substring("word", F.lit(1), F.col("start")).alias("head"),
        F.substring("word", F.char_length("word") - after + 1, after).alias("tail"),
    )


def _groups(words: DataFrame, most: int) -> DataFrame:
    """Every word with its groups, none of which has more than ``most`` words and a range that can be cut."""
    done = []
    open_groups = _dealt(words)
    while True:
        sizes = open_groups.where("stop - start > 1").groupBy(*GROUP).agg(F.count("*").alias("size"))
        crowded = scratch_table(sizes.where(F.col("size") > most).drop("size"), "crowded-groups")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, done, open_groups)
        done.append(open_groups.join(crowded, list(GROUP), "left_anti"))
        open_groups = _dealt(open_groups.join(crowded, list(GROUP), "left_semi").drop("head", "tail"))


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, near, near_n): every ordered pair of words one edit apart, once, from distinct words with counts n."""

    def pairs(key: tuple, found: dict[str, int]) -> Iterator[tuple[str, str, int]]:
        letters, start, stop, head, tail = key
        for left, right in Acceptor(found).near_pairs():
            # Pairs of two shorter words belong to the groups of their own length. A letter deleted before
            # its like could as well be a later one; such a pair belongs to the group of the last of them.
            later = len(left) > len(right) and tail[:1] == left[-1] and left.startswith(right)
            if len(left) == stop - start and not later:
                a, b = head + left + tail, head + right + tail
                yield a, b, found[right]
                yield b, a, found[left]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.string(), pa.string(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays(columns, names=["word", "near", "near_n"])

        held: tuple | None = None
        found: dict[str, int] = {}
        rows: list[tuple] = []
        for batch in in_slices(batches, 4096):
            for *key, middle, n in zip(*(c.to_pylist() for c in batch.columns)):
                if key != held:
                    if len(found) > 1:
                        rows += pairs(held, found)
                    held, found = key, {}
                found[middle] = n
            if rows:
                yield packed(rows)
                rows = []
        if len(found) > 1 and (rows := list(pairs(held, found))):
            yield packed(rows)

    open_letters = F.char_length("word") - F.char_length("head") - F.char_length("tail")
    grouped = _groups(words, group_words).select(
        *GROUP, F.substring("word", F.char_length("head") + 1, open_letters).alias("middle"), "n"
    )
    ordered = grouped.repartition(*GROUP).sortWithinPartitions(*GROUP, "middle")
    return ordered.mapInArrow(run, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of ``forms (word, form)`` lead in the end; the way halves with each step."""
    now = scratch_table(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = now.select(F.col("word").alias("via"), F.col("root").alias("next"))
        moved = now.join(onward, now["root"] == onward["via"], "left")
        now = scratch_table(moved.select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        if now.where("next IS NOT NULL").isEmpty():
            return now.drop("next")
        now = now.drop("next")


def spelling_variants(
    counts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: float = FORM_RATIO
) -> DataFrame:
    """Usual form and root of every word that is long and frequent enough.

    ``counts`` has distinct words with their number n, as from
    ``count_words``; null words are left out. A word's form is its most
    frequent near word (ties: the first by code point) if that occurs at
    least ``ratio`` times as often, else null; the root is where forms lead
    in the end, the word itself if it has none. Returns word, form, root, n,
    n_near and form_n; no words give an empty table.
    """
    words = counts.where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n")
    words = scratch_table(words, "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    likely = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(likely, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, -F.col("best.minus_n")).alias("form_n"),
    )
    formed = scratch_table(formed, "word-forms")
    roots = _last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
