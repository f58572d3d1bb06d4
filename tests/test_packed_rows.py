"""Packed rows give the same sums by node and bin as the plain values; the rows are generated for the tests."""

from __future__ import annotations

import numpy as np

from leadlane.operators import packed_rows


def test_sums_by_node_and_bin_match_plain_rows(spark):
    rng = np.random.default_rng(1)
    n = 500
    colour, size = rng.integers(0, 4, n), rng.integers(0, 3, n)
    z = rng.integers(-2, 3, n).astype(float)
    x = np.zeros((n, 8))
    x[np.arange(n), colour] = 1.0
    x[np.arange(n)[size < 2], 4 + size[size < 2]] = 1.0  # the third size has no feature
    x[:, 6] = z  # feature 7 is never stored
    label = rng.integers(0, 9, n).astype(float)
    data = [([int(i) for i in np.flatnonzero(r)], [float(v) for v in r[r != 0]], float(y)) for r, y in zip(x, label)]
    rows = spark.createDataFrame(data, "at array<int>, value array<double>, label double").repartition(3)

    bins, columns = packed_rows.find_layout(rows, 8)
    # Colours share a column, and so do the sizes.
    assert columns.of.tolist() == [0, 0, 0, 0, 1, 1, 2, 2]

    # The root asks for colour 2, its children for z > 0.
    feature = np.array([2, 6, 6])
    after_zero = bins.zero[6]
    asked = packed_rows.tests(feature, np.array([bins.zero[2], after_zero, after_zero]), bins, columns)
    total = np.zeros((2, 4, int(bins.start[-1]) + 1))
    for batch in packed_rows.packed(rows, bins, columns).toArrow().to_batches():
        for codes, labels in packed_rows.blocks(batch, columns):
            place = packed_rows.descend(codes, asked, 2) - 3
            packed_rows.add_sums(total, codes, place, (np.ones(len(labels)), labels), columns)

    place = 2 * (colour == 2) + (z > 0)
    for node in range(4):
        mine = place == node
        assert total[:, node, -1].tolist() == [mine.sum(), label[mine].sum()]
        for f in range(8):
            ends = bins.ends[bins.start[f] : bins.start[f + 1]]
            bin_of = np.searchsorted(ends, x[:, f])
            stored = mine & (x[:, f] != 0)
            for i in range(len(ends)):
                here = stored & (bin_of == i)
                assert total[:, node, bins.start[f] + i].tolist() == [here.sum(), label[here].sum()]


def test_best_splits_find_the_largest_gain():
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, 5, (3, 60)), rng.integers(0, 9, (3, 60)).astype(float)
    bins = packed_rows.Bins(np.array([0, 5]), np.array([0.5, 1.5, 2.5, 3.5, np.inf]), np.array([0]))
    n, label = np.zeros((3, 6)), np.zeros((3, 6))
    for node in range(3):
        # Zeros are not stored: only the node's own sums hold them.
        stored = x[node] > 0
        n[node, :5] = np.bincount(x[node][stored], minlength=5)
        label[node, :5] = np.bincount(x[node][stored], y[node][stored], 5)
        n[node, 5], label[node, 5] = 60, y[node].sum()
    found = packed_rows.best_splits(n, label, bins, min_rows=4)
    for node in range(3):
        left = [x[node] <= i for i in range(4)]
        errors = [sum(((y[node][s] - y[node][s].mean()) ** 2).sum() for s in (m, ~m)) for m in left]
        assert found.feature[node] == 0 and found.last[node] == int(np.argmin(errors))
        m = left[found.last[node]]
        assert np.allclose(found.sides[node], [y[node][m].mean(), m.sum(), y[node][~m].mean(), (~m).sum()])


def test_some_rows_come_to_the_same_nodes_as_all():
    rng = np.random.default_rng(3)
    # Features 0 and 1 share a column; zero is the first bin of feature 0, the middle one of feature 1.
    bins = packed_rows.Bins(np.array([0, 3, 6]), np.array([0.5, 1.5, np.inf, -0.5, 0.5, np.inf]), np.array([0, 4]))
    columns = packed_rows.Columns(np.array([0, 0]), np.array([0, 6]))
    codes = rng.integers(0, 7, (1, 50)).astype(np.uint16)
    # The root splits feature 1 below zero, its children feature 0 after its second bin.
    asked = packed_rows.tests(np.array([1, 0, 0]), np.array([3, 1, 1]), bins, columns)
    right, again = codes[0] != 4, codes[0] == 3
    expected = 3 + 2 * right + again
    assert packed_rows.descend(codes, asked, 2).tolist() == expected.tolist()
    some = np.flatnonzero(rng.random(50) < 0.5)
    assert packed_rows.descend(codes, asked, 2, some).tolist() == expected[some].tolist()


def test_other_side_has_the_rest_of_the_parent():
    whole = np.array([[[3.0, 2.0, 5.0]], [[0.3, 0.7, 1.0]]])
    side = np.array([[[3.0, 1.0, 4.0]], [[0.1 + 0.2, 0.5, 0.8]]])
    n, label = packed_rows.other_side(whole, side)
    assert n.tolist() == [[0.0, 1.0, 1.0]]
    assert label[0, 0] == 0.0 and np.allclose(label[0, 1:], 0.2)
