"""Gradient boosting of small regression trees from histograms.

Feature values are put into bins once. A tree then grows level by level: one
aggregate sums what is unexplained per node and bin, and the best split of
every node follows from a few hundred sums per node, whatever the number of
rows. Of two children only the smaller one is summed, as the other has the
rest of their parent. What is unexplained is kept with the rows and brought up to date every
few trees, so a round costs the same however many trees came before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from leadlane.operators.packed_rows import (
    Bins, Columns, Tests, add_sums, best_splits, blocks, descend, find_layout, other_side, packed, tests,
)
from leadlane.operators.sparse_rows import sparse_rows
from leadlane.session import ensure_checkpoint_dir

# The rows' unexplained rest is stored anew after so many trees.
TREES_PER_STORE = 10


@dataclass
class Tree:
    """Splits and mean rests by node; the children of node i are 2i + 1 and 2i + 2."""

    split: dict[int, tuple[int, int, float]] = field(default_factory=dict)  # feature, last bin on the left, gain
    value: dict[int, tuple[float, float]] = field(default_factory=dict)  # mean, rows

    def tests(self, levels: int, bins: Bins, columns: Columns) -> Tests:
        """What the nodes above a level ask of a row."""
        known = [self.split.get(node, (-1, 0)) for node in range(2**levels - 1)]
        return tests(*(np.array([x[i] for x in known], np.int64) for i in (0, 1)), bins, columns)

    def steps(self, depth: int) -> np.ndarray:
        """The mean rest of the leaf that a row comes to, by the place where its way down would end after all levels."""
        means = np.zeros(2 ** (depth + 1) - 1)
        for node in range(len(means)):
            up = (node - 1) // 2
            means[node] = self.value[node][0] if node in self.value else means[up]
        return means


Growth = list[tuple[Tests, np.ndarray]]


def _rest(codes: np.ndarray, rest: np.ndarray, trees: Growth, depth: int, rate: float) -> np.ndarray:
    """What the given trees leave of each row's rest."""
    for where, steps in trees:
        rest = rest - rate * steps[descend(codes, where, depth)]
    return rest


def _sums(
    stored: DataFrame, trees: Growth, where: Tests | None, nodes: np.ndarray, counted: bool, depth: int, rate: float,
    bins: Bins, columns: Columns,
) -> np.ndarray:
    """Rows, if they are to be counted, and summed rests by bin for some nodes of a level.

    A last entry of each node holds the node's own. Without ``where`` the node is the root.
    """
    shape = (1 + counted, len(nodes), int(bins.start[-1]) + 1)
    level = int(nodes[0] + 1).bit_length() - 1
    place = np.full(2 ** (level + 1) - 1, -1)
    place[nodes] = np.arange(len(nodes))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for codes, rest in blocks(batch, columns):
                rest = _rest(codes, rest, trees, depth, rate)
                at = np.zeros(len(rest), np.int64)
                if where:
                    at = place.take(descend(codes, where, level))
                    rows = np.flatnonzero(at >= 0)
                    codes, rest, at = codes.take(rows, axis=1), rest.take(rows), at.take(rows)
                add_sums(total, codes, at, (np.ones(len(rest)), rest) if counted else (rest,), columns)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    total = np.zeros(shape)
    for (part,) in stored.mapInArrow(run, "sums binary").collect():
        total += np.frombuffer(part).reshape(shape)
    return total


def boost(rows: DataFrame, width: int, rounds: int, depth: int, rate: float) -> tuple[list[Tree], Bins]:
    """Trees that each explain part of what those before, scaled by the rate, leave of the label."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    bins, columns = find_layout(rows, width)
    # Each task hands on one block of sums, so there are no more tasks than cores.
    stored = packed(rows, bins, columns).coalesce(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    trees: list[Tree] = []
    fresh: Growth = []
    for _ in range(rounds):
        if len(fresh) == TREES_PER_STORE:
            done = fresh

            def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    rests = [_rest(codes, rest, done, depth, rate).tobytes() for codes, rest in blocks(batch, columns)]
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rests, pa.binary())], names=["codes", "label"])

            newer = stored.mapInArrow(store, stored.schema).checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
            stored.unpersist()
            stored, fresh = newer, []
        tree = Tree()
        nodes = np.array([0])
        # All trees have the same rows at their root, so these are counted once.
        sums = _sums(stored, fresh, None, nodes, not trees, depth, rate, bins, columns)
        if trees:
            sums = np.concatenate([rows_by_bin, sums])
        rows_by_bin = sums[:1]
        for level in range(depth):
            if level:
                split = np.flatnonzero(found.feature >= 0)
                if not len(split):
                    break
                left = 2 * nodes[split] + 1
                right_smaller = found.sides[split, 3] < found.sides[split, 1]
                where = tree.tests(level, bins, columns)
                smaller = _sums(stored, fresh, where, left + right_smaller, True, depth, rate, bins, columns)
                nodes = np.concatenate([left + right_smaller, left + ~right_smaller])
                sums = np.concatenate([smaller, other_side(sums[:, split], smaller)], axis=1)
            found = best_splits(*sums, bins)
            for node, n, rest, feature, last, gain, sides in zip(
                nodes.tolist(), *sums[:, :, -1], found.feature, found.last, found.gain, found.sides
            ):
                tree.value.setdefault(node, (rest / n, n))
                if feature >= 0:
                    tree.split[node] = (int(feature), int(last), float(gain))
                    tree.value |= {2 * node + 1: tuple(sides[:2]), 2 * node + 2: tuple(sides[2:])}
        trees.append(tree)
        fresh.append((tree.tests(depth, bins, columns), tree.steps(depth)))
    stored.unpersist()
    return trees, bins


def as_model(
    spark: SparkSession, trees: list[Tree], bins: Bins, rate: float, features_col: str, prediction_col: str
) -> GBTRegressionModel:
    """The trees as an MLlib ensemble that can be saved and that predicts without Python."""
    sc = spark.sparkContext
    nodes = sc._jvm.org.apache.spark.ml.tree
    regression = sc._jvm.org.apache.spark.ml.regression
    variance = sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

    def node(tree: Tree, at: int):
        mean, rows = map(float, tree.value[at])
        sums = sc._gateway.new_array(sc._jvm.double, 3)
        sums[0], sums[1], sums[2] = rows, mean * rows, mean * mean * rows
        known = variance(sums, int(rows))
        if at not in tree.split:
            return nodes.LeafNode(mean, 0.0, known)
        feature, last, gain = tree.split[at]
        split = nodes.ContinuousSplit(feature, float(bins.ends[last]))
        return nodes.InternalNode(mean, 0.0, gain / rows, node(tree, 2 * at + 1), node(tree, 2 * at + 2), split, known)

    members = sc._gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weights = sc._gateway.new_array(sc._jvm.double, len(trees))
    for i, tree in enumerate(trees):
        members[i] = regression.DecisionTreeRegressionModel(f"tree_{uuid.uuid4().hex}", node(tree, 0), len(bins.zero))
        weights[i] = float(rate)
    made = regression.GBTRegressionModel(f"boosted_{uuid.uuid4().hex}", members, weights)
    return GBTRegressionModel(made).setFeaturesCol(features_col).setPredictionCol(prediction_col)


def boosted_trees(train: DataFrame, features_col: str, label: str, rounds: int, depth: int, rate: float) -> tuple[list[Tree], Bins]:
    """Boosted trees for a label that is centred already."""
    width = len(train.select(features_col).first()[0])
    return boost(sparse_rows(train, features_col, label), width, rounds, depth, rate)
