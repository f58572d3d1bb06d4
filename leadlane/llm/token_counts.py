"""Token counts that follow edits without encoding whole documents again.

A byte-pair tokenizer first splits a text into pre-tokens and encodes each by
itself. A document's tree keeps the characters and tokens of runs of
pre-tokens in its leaves and their sums above. An edit splits and encodes
again only from the leaf before it to the first old leaf boundary that the
new split meets again, and updates the sums above those leaves.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leadlane.llm.common import add_columns

# Split pattern that belongs to the vocabulary files of byte-level BPE tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens in a leaf of a new tree.
LEAF_PIECES = 32
# A pre-token ends where it does because of at most so many characters after it.
CONTEXT = 2
# Pre-tokens whose token count a task remembers.
REMEMBERED = 1 << 18

TREE = T.StructType(
    [T.StructField("chars", T.ArrayType(T.LongType())), T.StructField("tokens", T.ArrayType(T.LongType()))]
)
EDITS = "array<struct<start:bigint,removed:bigint,inserted:string>>"


class Tokenizer:
    """Splits texts into pre-tokens and counts the tokens of each."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.count = lru_cache(maxsize=REMEMBERED)(lambda piece: len(encoding.encode_ordinary(piece)))


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """Content of a vocabulary file with one base64 token and its rank per line."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class CountTree:
    """Sums of characters and tokens over a text's pre-tokens; the root is entry 1, leaves are the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, text: str, tokenizer: Tokenizer) -> CountTree:
        pieces = tokenizer.split.findall(text)
        used = max(1, -(-len(pieces) // LEAF_PIECES))
        leaves = 1 << (used - 1).bit_length()
        tree = cls([0] * 2 * leaves, [0] * 2 * leaves)
        tree._fill(0, used, pieces, tokenizer)
        return tree

    def _fill(self, first: int, end: int, pieces: list[str], tokenizer: Tokenizer) -> None:
        """Spread pre-tokens over the leaves from ``first`` to before ``end`` and update the sums above."""
        leaves = len(self.chars) // 2
        for leaf in range(first, end):
            part = pieces[
                (leaf - first) * len(pieces) // (end - first) : (leaf - first + 1) * len(pieces) // (end - first)
            ]
            self.chars[leaves + leaf] = sum(map(len, part))
            self.tokens[leaves + leaf] = sum(map(tokenizer.count, part))
        low, high = (leaves + first) // 2, (leaves + end - 1) // 2
        while low:
            for node in range(low, high + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
            low, high = low // 2, high // 2

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, start, leaves = 1, 0, len(self.chars) // 2
        while node < leaves:
            node *= 2
            if position - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - leaves, start

    def edit(self, text: str, start: int, removed: int, inserted: str, tokenizer: Tokenizer) -> tuple[str, int]:
        """Replace a part of the text; returns the new text and how many pre-tokens were encoded again."""
        start = min(max(start, 0), len(text))
        stop = min(start + max(removed, 0), len(text))
        changed = text[:start] + inserted + text[stop:]
        shift = len(changed) - len(text)
        first, begin = self._leaf_at(max(0, start - CONTEXT))
        leaves = len(self.chars) // 2
        end, border = first, begin
        while end < leaves and (border < stop or end == first):
            border += self.chars[leaves + end]
            end += 1
        pieces = []
        for match in tokenizer.split.finditer(changed, begin):
            while end < leaves and border + shift < match.start():
                border += self.chars[leaves + end]
                end += 1
            if border + shift == match.start() and match.start() >= start + len(inserted) and border < len(text):
                break
            pieces.append(match[0])
        else:
            end = leaves
        self._fill(first, end, pieces, tokenizer)
        return changed, len(pieces)


def build_trees(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add each document's count tree and n_tokens; a null text counts as empty."""

    def compute(texts: list[str | None]) -> list[list]:
        trees = [CountTree.build(t or "", _tokenizer(ranks)) for t in texts]
        return [[{"chars": t.chars, "tokens": t.tokens} for t in trees], [t.tokens[1] for t in trees]]

    return add_columns(docs, [text], compute, [T.StructField("tree", TREE), T.StructField("n_tokens", T.LongType())])


def apply_edits(docs: DataFrame, ranks: bytes, edits: str = "edits", text: str = "text") -> DataFrame:
    """Apply each document's edits in turn, and bring its text, tree and n_tokens up to date.

    ``edits`` is an array of (start, removed, inserted), in code points of the
    text as the edits before left it; parts beyond its end are ignored, and
    null edits change nothing. Adds n_encoded, the pre-tokens that this
    call encoded again, so that a result can be edited further.
    """

    def compute(texts: list[str | None], trees: list[dict], edits: list[list[dict] | None]) -> list[list]:
        out = []
        for value, stored, changes in zip(texts, trees, edits):
            tree, now, encoded = CountTree(stored["chars"], stored["tokens"]), value or "", 0
            for e in changes or []:
                if e is not None:
                    now, n = tree.edit(
                        now, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", _tokenizer(ranks)
                    )
                    encoded += n
            out.append((now, {"chars": tree.chars, "tokens": tree.tokens}, tree.tokens[1], encoded))
        return [list(c) for c in zip(*out)]

    fields = [
        T.StructField(text, T.StringType()),
        T.StructField("tree", TREE),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_encoded", T.LongType()),
    ]
    kept = [c for c in docs.columns if c.lower() != "n_encoded"]
    return add_columns(docs, [text, "tree", edits], compute, fields).select(*kept, "n_encoded")
