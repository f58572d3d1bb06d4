"""Minimum-norm least squares for any number of features.

Factory is a function of product, so the features are linearly dependent
and many coefficient vectors fit equally well. Conjugate gradients that
start at zero never leave the span of the rows, so they end at the fit with
the smallest norm. They need the products of features summed over all rows.
Most features are indicators, of which few pairs ever occur together, so
only those pairs are summed, in one pass, and never a whole matrix.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlane.config import LABEL
from leadlane.operators.sparse_rows import flat, sparse_rows

# Steps end once the gradient has shrunk by this factor.
TOLERANCE = 1e-11
MAX_STEPS = 20000
# Up to so many pairs of columns have a place of their own in each task's sums; of more, only those that occur.
PLACED_PAIRS = 1 << 20


def _pair_sums(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums over all rows of the products of two columns, for the pairs that occur: (first, second, sum).

    Column ``width`` is the constant 1 and column ``width`` + 1 the label.
    """
    size = width + 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placed = size * size <= PLACED_PAIRS
        keys, sums = (np.arange(size * size), np.zeros(size * size)) if placed else (np.empty(0, np.int64), np.empty(0))
        for batch in batches:
            at, row = flat(batch.column(0))
            value = batch.column(1).flatten().to_numpy()
            n = batch.num_rows
            every = np.arange(n)
            row = np.r_[row, every, every]
            at = np.r_[at, np.full(n, width), np.full(n, width + 1)].astype(np.int64)
            value = np.r_[value, np.ones(n), batch.column(2).to_numpy()]
            order = np.argsort(row, kind="stable")
            row, at, value = row[order], at[order], value[order]
            found, products = ([], []) if placed else ([keys], [sums])
            # Each entry meets itself and those after it in its row.
            left = np.arange(len(row))
            step = 0
            while len(left):
                found.append(at[left] * size + at[left + step])
                products.append(value[left] * value[left + step])
                step += 1
                left = left[left + step < len(row)]
                left = left[row[left] == row[left + step]]
            if placed:
                sums += np.bincount(np.concatenate(found), np.concatenate(products), size * size)
                continue
            keys, place = np.unique(np.concatenate(found), return_inverse=True)
            sums = np.bincount(place, np.concatenate(products), len(keys))
        keys, sums = keys[sums != 0], sums[sums != 0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], names=["pair", "total"])

    totals = rows.mapInArrow(run, "pair long, total double").groupBy("pair").agg(F.sum("total").alias("total"))
    table = totals.toArrow()
    pair = table["pair"].to_numpy()
    return pair // size, pair % size, table["total"].to_numpy()


def fit_least_squares(train: DataFrame, features_col: str = "features") -> LinearRegressionModel:
    """Intercept and coefficients with the least squared error; among equal fits, the smallest coefficients.

    The intercept is free: features and label are taken relative to their
    means, without writing those differences out. A constant label gives
    coefficients of zero.
    """
    width = len(train.select(features_col).first()[0])
    first, second, total = _pair_sums(sparse_rows(train, features_col, LABEL), width)
    first, second = np.minimum(first, second), np.maximum(first, second)

    def column(at: int) -> np.ndarray:
        """Sums of the products of every feature with the constant or the label."""
        mine = (second == at) & (first < width)
        return np.bincount(first[mine], total[mine], width)

    n = total[(first == width) & (second == width)].sum()
    mean, with_label = column(width) / n, column(width + 1)
    label_sum = total[(first == width) & (second == width + 1)].sum()
    inner = second < width
    first, second, total = first[inner], second[inner], total[inner]
    apart = first != second

    def image(way: np.ndarray) -> np.ndarray:
        """Centred products of the features applied to a direction."""
        found = np.bincount(first, total * way[second], width)
        found += np.bincount(second[apart], total[apart] * way[first[apart]], width)
        return found - n * mean * (mean @ way)

    found, gradient = np.zeros(width), with_label - label_sum * mean
    way, size = gradient, gradient @ gradient
    goal = size * TOLERANCE**2
    for _ in range(MAX_STEPS):
        if size <= goal:
            break
        moved = image(way)
        step = size / (way @ moved)
        found = found + step * way
        gradient = gradient - step * moved
        size, before = gradient @ gradient, size
        way = gradient + size / before * way
    sc = train.sparkSession.sparkContext
    made = sc._jvm.org.apache.spark.ml.regression.LinearRegressionModel(
        f"least_squares_{uuid.uuid4().hex}", _py2java(sc, Vectors.dense(found)), float(label_sum / n - mean @ found)
    )
    return LinearRegressionModel(made).setFeaturesCol(features_col).setPredictionCol("prediction")
