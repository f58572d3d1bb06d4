"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed
character n-grams. It is trained with follow-the-regularised-leader steps
under an elastic-net penalty, which leaves the weights of useless n-grams at
zero, and calibrated with a temperature on rows it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlane.llm.common import add_columns, in_slices

UNKNOWN = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
GRAM_SIZES = (1, 2, 3)
# Code points of a text turned into n-grams at once.
BLOCK = 1 << 20
# Labelled rows that the classifier is fitted on, shared evenly by the languages.
SAMPLE_ROWS = 8000
CALIBRATION_SHARE = 0.15
EPOCHS = 3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's character n-grams, and how often each occurs.

    The text is lower-cased; runs of anything but letters count as one space.
    """
    counts = np.zeros(BUCKETS, np.int64)
    widest = max(GRAM_SIZES)
    lowered = f" {text.lower()} "
    for start in range(0, len(lowered), BLOCK):
        piece = lowered[start : start + BLOCK + widest - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.where(_letters()[codes], codes, np.uint32(32))
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        gram = np.zeros(len(codes), np.uint32)
        for size in range(1, widest + 1):
            gram = gram[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1 :]
            mixed = (gram + np.uint32(size)) * np.uint32(0x9E3779B1)
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77)
            counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Learned labels, inverse document frequencies, weights and temperature."""

    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and unit-length TF-IDF weights of a text; the last bucket is the intercept."""
        found, counts = gram_counts(text)
        values = (1 + np.log(counts)) * self.idf[found]
        length = np.sqrt((values**2).sum()) or 1.0
        return np.r_[found, BUCKETS], np.r_[values / length, 1.0]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if not self.labels or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found, values = self.features(text)
        chances = softmax(values @ self.weights[found] / self.temperature)
        best = int(chances.argmax())
        return self.labels[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
    epochs: int = EPOCHS,
) -> np.ndarray:
    """Weights by follow-the-regularised-leader: per coordinate step sizes, L1 and L2 penalties."""
    sums = np.zeros((BUCKETS + 1, classes))
    squares = np.zeros((BUCKETS + 1, classes))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for found, values, label in rows:
            z, n = sums[found], squares[found]
            weights = leader(z, n)
            error = softmax(values @ weights)
            error[label] -= 1
            slope = values[:, None] * error
            grown = n + slope**2
            sums[found] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / alpha * weights
            squares[found] = grown
    return leader(sums, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    options = np.exp(np.linspace(np.log(0.05), np.log(20), 241))
    costs = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(costs))])


def _document_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """In how many texts each bucket occurs; one row per bucket reaches the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in in_slices(batches):
            for value in batch.column(0).to_pylist():
                total[gram_counts(value)[0]] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "docs"])

    sums = docs.select(text).mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs"))
    result = np.zeros(BUCKETS)
    for bucket, docs_with in sums.toLocalIterator():
        result[bucket] = docs_with
    return result


def fit_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang", sample_rows: int = SAMPLE_ROWS
) -> LanguageModel:
    """Fit the model on the rows that have a text and a label.

    Document frequencies count all of them. The classifier is fitted on at
    most about ``sample_rows``, shared evenly by the languages, in one task; a
    part of them sets the temperature. They are drawn from each language's
    distinct texts by a hash. Only where those are fewer than the language's
    share do copies count, as many as fill it. Without labelled rows the
    model knows no language.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(text, label)
    texts = F.approx_count_distinct(F.xxhash64(text))
    sizes = {r[0]: r[1:] for r in known.groupBy(label).agg(F.count("*"), texts).collect()}
    labels = sorted(sizes)
    if not labels:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS + 1, 0)))
    idf = np.log((1 + sum(rows for rows, _ in sizes.values())) / (1 + _document_frequencies(known, text))) + 1
    model = LanguageModel(labels, idf, np.zeros((BUCKETS + 1, len(labels))))
    share = F.create_map(*[F.lit(x) for n in labels for x in (n, sample_rows / len(labels) / sizes[n][1])])[F.col(label)]
    draw = F.pmod(F.xxhash64(F.lit("sample"), text), F.lit(1 << 30)) / float(1 << 30)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in in_slices(batches):
            for value, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found, weights = model.features(value)
                rows.append((found.astype(np.int32), weights.astype(np.float32), labels.index(name)))
        np.random.default_rng(0).shuffle(rows)
        held = rows[: int(len(rows) * CALIBRATION_SHARE)]
        learned = train_ftrl(rows[len(held) :], len(labels)).astype(np.float32)
        scores = np.array([v @ learned[f] for f, v, _ in held]).reshape(len(held), len(labels))
        heat = fit_temperature(scores, np.array([y for *_, y in held], int))
        yield pa.RecordBatch.from_arrays([pa.array([learned.tobytes()]), pa.array([heat])], names=["weights", "heat"])

    drawn = known.where(draw < share).groupBy(text, label).agg(F.count("*").alias("_copies"))
    copies = F.least(F.col("_copies"), F.ceil(share)).cast("int")
    sample = drawn.select(text, label, F.explode(F.array_repeat(F.lit(0), copies))).repartition(1).sortWithinPartitions(F.xxhash64(text), text)
    trained = sample.mapInArrow(train, "weights binary, heat double").first()
    model.weights = np.frombuffer(trained["weights"], np.float32).reshape(BUCKETS + 1, len(labels))
    model.temperature = trained["heat"]
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row.

    A null text or one without a letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str | None]) -> list[list]:
        found = [shared.value.predict(t) for t in texts]
        return [[lang for lang, _ in found], [score for _, score in found]]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return add_columns(docs, [text], predict, fields)
