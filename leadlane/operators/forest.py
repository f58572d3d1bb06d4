"""Random forest of regression trees from histograms.

Feature values are put into bins once, and all trees grow level by level. A
pass sums rows and labels per node and bin, and the best split of each node
follows from these sums. Of two children only the smaller one is summed, as
the other has the rest of their parent. How often a row is in a tree's bootstrap sample
follows from a number drawn once for the row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlane.operators.packed_rows import (
    Bins, Columns, add_sums, best_splits, blocks, descend, find_layout, other_side, packed, tests,
)
from leadlane.operators.sparse_rows import sparse_rows
from leadlane.session import ensure_checkpoint_dir, shared_dir

# How often a row is drawn, by 16 random bits: a Poisson distribution of mean 1, as for samples of all rows' number.
_SHARES = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)]))
_TIMES = np.searchsorted(_SHARES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

SUMS_SCHEMA = "tree long, nodes binary, slots binary, n binary, label binary"
# Numbers per node: its place, mean and rows, its split's feature, last bin on the left and gain, mean and rows of both sides.
SPLIT_SIZE = 10


@dataclass
class Forest:
    """One row per tree and one column per node; the children of node i are 2i + 1 and 2i + 2.

    A node without feature (-1) is a leaf, one without rows doesn't exist. A
    row goes left up to the bin ``last``, counted over all features.
    """

    feature: np.ndarray
    last: np.ndarray
    gain: np.ndarray
    mean: np.ndarray
    rows: np.ndarray


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)


def _drawn_bits(draw: np.ndarray, group: int) -> np.ndarray:
    """For each of four trees, 16 random bits of each row."""
    x = _mixed(draw + np.uint64((group + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    return np.ascontiguousarray((x ^ (x >> np.uint64(31))).view(np.uint16).reshape(-1, 4).T)


def _sent(tree: int, nodes: np.ndarray, n: np.ndarray, label: np.ndarray) -> list[pa.Array]:
    """A tree's sums by node and bin as one row, with the bins that occur."""
    used = np.flatnonzero(n.any(axis=0))
    parts = (nodes, used.astype(np.int32), n[:, used].astype(np.int32), label[:, used])
    return [pa.array([int(tree)]), *(pa.array([x.tobytes()], pa.binary()) for x in parts)]


def _level_sums(stored: DataFrame, forest: Forest, level: int, nodes: np.ndarray, bins: Bins, columns: Columns) -> DataFrame:
    """Per task and tree: drawn rows and their summed labels by bin, for some nodes of a level.

    ``nodes`` has (tree, node) pairs in order.
    """
    base = 2**level - 1
    trees, first = np.unique(nodes[:, 0], return_index=True)
    end = np.append(first[1:], len(nodes))
    where = [tests(forest.feature[t, : max(1, base)], forest.last[t, : max(1, base)], bins, columns) for t in trees]
    place = np.full((len(trees), 2 * base + 1), -1)
    place[np.searchsorted(trees, nodes[:, 0]), nodes[:, 1]] = np.arange(len(nodes)) - np.repeat(first, end - first)
    slots = int(bins.start[-1]) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(nodes), slots))
        for batch in batches:
            for (codes, label), number in zip(blocks(batch, columns), batch.column(2).to_numpy().view(np.uint64)):
                draw = _mixed(number + np.arange(1, len(label) + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
                group = -1
                for i, tree in enumerate(trees):
                    if tree // 4 != group:
                        group = int(tree) // 4
                        bits = _drawn_bits(draw, group)
                    times = _TIMES.take(bits[tree % 4])
                    rows = np.flatnonzero(times != 0)
                    at = place[i].take(descend(codes, where[i], level, rows))
                    kept = np.flatnonzero(at >= 0)
                    rows, at = rows.take(kept), at.take(kept)
                    n = times.take(rows).astype(np.float64)
                    add_sums(total[:, first[i] : end[i]], codes.take(rows, axis=1), at, (n, n * label.take(rows)), columns)
        for i, tree in enumerate(trees):
            made = _sent(tree, nodes[first[i] : end[i], 1], *total[:, first[i] : end[i]])
            yield pa.RecordBatch.from_arrays(made, names=[c.split()[0] for c in SUMS_SCHEMA.split(", ")])

    return stored.mapInArrow(run, SUMS_SCHEMA)


def _split_level(sums: DataFrame, level: int, nodes: np.ndarray, bins: Bins, min_leaf: int, last: bool) -> DataFrame:
    """Best splits of the given nodes and their siblings, each tree in one task, and the sums of all nodes split.

    ``sums`` holds the given nodes' sums by task and those of their parents.
    The last level's own are not kept.
    """
    slots = int(bins.start[-1]) + 1
    base = 2**level - 1
    trees, first = np.unique(nodes[:, 0], return_index=True)
    of_tree = dict(zip(trees.tolist(), np.split(nodes[:, 1], first[1:])))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for tree, *sent in zip(*(c.to_pylist() for c in batch.columns)):
                if tree not in of_tree:
                    continue
                mine = of_tree[tree]
                if tree not in found:
                    found[tree] = np.zeros((2, len(mine), slots)), np.zeros((2, len(mine) if level else 0, slots))
                given, used, n, label = (np.frombuffer(x, t) for x, t in zip(sent, (np.int64, np.int32, np.int32, np.float64)))
                part = np.array([n.reshape(len(given), -1), label.reshape(len(given), -1)]) if len(used) else None
                if part is None:
                    continue
                if given[0] >= base:
                    found[tree][0][:, :, used] += part
                else:
                    _, here, there = np.intersect1d((mine - 1) // 2, given, assume_unique=True, return_indices=True)
                    found[tree][1][:, here[:, None], used] = part[:, there]
        for tree, (sums, parents) in found.items():
            node = of_tree[tree]
            if level:
                node = np.concatenate([node, node - 1 + 2 * (node % 2)])
                order = np.argsort(node)
                node, sums = node[order], np.concatenate([sums, other_side(parents, sums)], axis=1)[:, order]
            able = np.flatnonzero(sums[0, :, -1] >= (2 * min_leaf if level else 1))
            node, (n, label) = node[able], sums[:, able]
            if not len(node):
                continue
            best = best_splits(n, label, bins, min_leaf)
            splits = np.column_stack([node, label[:, -1] / n[:, -1], n[:, -1], best.feature, best.last, best.gain, best.sides])
            kept = np.flatnonzero((best.feature >= 0) & (not last))
            made = [*_sent(tree, node[kept], n[kept], label[kept]), pa.array([splits.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(made, names=[*(c.split()[0] for c in SUMS_SCHEMA.split(", ")), "splits"])

    tasks = sums.sparkSession.sparkContext.defaultParallelism
    return sums.repartition(tasks, "tree").mapInArrow(run, f"{SUMS_SCHEMA}, splits binary")


def grow(rows: DataFrame, width: int, trees: int, depth: int, min_leaf: int, seed: int, buffer_mb: int) -> tuple[Forest, Bins]:
    """Trees on bootstrap samples of ``rows (at, value, label)``, every feature tried at every split.

    A task holds at most about ``buffer_mb`` of sums per pass.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    bins, columns = find_layout(rows, width)
    # Each row's draws follow from its place in a numbered block, so the blocks are stored before the first pass.
    drawn = packed(rows, bins, columns).withColumn("number", F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)))
    # Each task hands on sums for all nodes, so there are no more tasks than cores.
    stored = drawn.checkpoint().coalesce(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    shape = (trees, 2 ** (depth + 1) - 1)
    forest = Forest(np.full(shape, -1), *(np.zeros(shape, t) for t in (np.int64, float, float, float)))
    forest.rows[:, 0] = 1
    per_pass = max(1, (buffer_mb << 20) // (16 * (int(bins.start[-1]) + 1)))
    parents: list[DataFrame] = []
    for level in range(depth):
        nodes = np.column_stack([np.arange(trees), np.zeros(trees, np.int64)])
        if level:
            above = 2 ** (level - 1) - 1
            tree, at = np.nonzero(forest.feature[:, above : 2 * above + 1] >= 0)
            left = 2 * (at + above) + 1
            left_n, right_n = forest.rows[tree, left], forest.rows[tree, left + 1]
            nodes = np.column_stack([tree, left + (right_n < left_n)])[np.maximum(left_n, right_n) >= 2 * min_leaf]
        done = []
        for start in range(0, len(nodes), per_pass):
            some = nodes[start : start + per_pass]
            sums = _level_sums(stored, forest, level, some, bins, columns)
            for held in parents:
                sums = sums.unionByName(held.drop("splits"))
            # Sums are stored, as plans that hold those of all levels above would grow with every level.
            done.append(_split_level(sums, level, some, bins, min_leaf, level == depth - 1).checkpoint())
            for number, splits in done[-1].select("tree", "splits").collect():
                node, mean, n, feature, last, gain, *sides = np.frombuffer(splits).reshape(-1, SPLIT_SIZE).T
                at = node.astype(np.int64)
                forest.mean[number, at], forest.rows[number, at] = mean, n
                split = feature >= 0
                at = at[split]
                forest.feature[number, at], forest.last[number, at], forest.gain[number, at] = feature[split], last[split], gain[split]
                for side in (0, 1):
                    child = 2 * at + 1 + side
                    forest.mean[number, child], forest.rows[number, child] = sides[2 * side][split], sides[2 * side + 1][split]
        parents = done
    stored.unpersist()
    return forest, bins


def as_model(spark: SparkSession, forest: Forest, bins: Bins, features_col: str) -> RandomForestRegressionModel:
    """The trees as an MLlib forest.

    Its nodes are written in MLlib's own file format and loaded from there, as
    a hundred thousand of them take too long to make one by one.
    """
    sc = spark.sparkContext
    regression = sc._jvm.org.apache.spark.ml.regression
    nothing = sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(sc._gateway.new_array(sc._jvm.double, 3), 0)
    leaf = sc._jvm.org.apache.spark.ml.tree.LeafNode(0.0, 0.0, nothing)
    members = sc._gateway.new_array(regression.DecisionTreeRegressionModel, len(forest.rows))
    for i in range(len(forest.rows)):
        members[i] = regression.DecisionTreeRegressionModel(f"tree_{uuid.uuid4().hex}", leaf, len(bins.zero))
    empty = regression.RandomForestRegressionModel(f"forest_{uuid.uuid4().hex}", members, len(bins.zero))
    empty.set(empty.numTrees(), len(forest.rows))
    path = f"{shared_dir(spark)}/forests/{uuid.uuid4().hex}"
    RandomForestRegressionModel(empty).setFeaturesCol(features_col).setPredictionCol("prediction").save(path)

    exists = forest.rows > 0
    number = np.cumsum(exists, axis=1) - 1
    tree, at = np.nonzero(exists)
    feature, mean, n = forest.feature[tree, at], forest.mean[tree, at], forest.rows[tree, at]
    inner = feature >= 0
    children = [np.where(inner, number[tree, np.where(inner, 2 * at + side, 0)], -1) for side in (1, 2)]
    ends = bins.ends[np.where(inner, forest.last[tree, at], 0)]
    nodes = pa.table(
        {
            "tree": tree, "id": number[tree, at], "mean": mean, "n": n, "gain": np.where(inner, forest.gain[tree, at] / n, -1.0),
            "left": children[0], "right": children[1], "feature": feature, "end": ends,
        }
    )
    schema = spark.read.parquet(f"{path}/data").schema
    made = spark.createDataFrame(nodes).selectExpr(
        "CAST(tree AS INT) AS treeID",
        """named_struct('id', id, 'prediction', mean, 'impurity', 0D, 'impurityStats', array(n, n * mean, n * mean * mean),
        'rawCount', n, 'gain', gain, 'leftChild', left, 'rightChild', right, 'split', named_struct('featureIndex', feature,
        'leftCategoriesOrThreshold', IF(feature < 0, array(), array(end)), 'numCategories', -1)) AS nodeData""",
    )
    made.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestRegressionModel.load(path)


def fit_forest(
    train: DataFrame, features_col: str, label: str, trees: int, depth: int, min_leaf: int, seed: int, buffer_mb: int
) -> RandomForestRegressionModel:
    """Fit a bootstrap forest on a vector column."""
    width = len(train.select(features_col).first()[0])
    rows = sparse_rows(train, features_col, label)
    return as_model(train.sparkSession, *grow(rows, width, trees, depth, min_leaf, seed, buffer_mb), features_col)
