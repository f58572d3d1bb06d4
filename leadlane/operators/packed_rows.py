"""Training rows of tree models, packed for passes that sum labels by node and bin.

Feature values are put into bins once. Neighbouring features of which no row
stores two, such as the indicators of one category, share a column, so a row
is one small number per column. Blocks of many rows are kept column by column
and handled at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlane.operators.sparse_rows import flat

MAX_BINS = 32
BLOCK_ROWS = 1 << 16
# Entries of sums whose splits are compared at once.
COMPARED = 1 << 16


@dataclass(frozen=True)
class Bins:
    """Split points of all features in one list; feature i has bins start[i] to start[i + 1] - 1, zero lies in zero[i].

    Each bin ends at its point; a feature's last bin has no end.
    """

    start: np.ndarray
    ends: np.ndarray
    zero: np.ndarray


@dataclass(frozen=True)
class Columns:
    """Column of each feature, and the first bin of each column; in a column, bin b has code b - first + 1 and 0 is none."""

    of: np.ndarray
    first: np.ndarray


@dataclass(frozen=True)
class Tests:
    """By node: rows with a code from ``low`` on, up to ``span`` more, go right. Codes go on from zero after their type's last."""

    column: np.ndarray
    low: np.ndarray
    span: np.ndarray


def _kind(columns: Columns) -> type:
    return np.uint16 if np.diff(columns.first).max() < 1 << 16 else np.uint32


def find_layout(rows: DataFrame, width: int) -> tuple[Bins, Columns]:
    """Bins and columns of the features of ``rows (at, value, label)``.

    A feature has at most MAX_BINS bins of about equally many of its non-zero
    values, with zero among the values. Columns are as few as can be such that
    no row stores two features of one.
    """
    kinds = "at long, n long, low double, high double, following long"

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The entry after all features counts the rows.
        n, following = np.zeros(width + 1, np.int64), np.full(width + 1, width)
        low, high = np.full(width + 1, np.inf), np.full(width + 1, -np.inf)
        kind = np.uint16 if width < 1 << 16 else np.int64  # short numbers sort faster
        for batch in batches:
            at, row = flat(batch.column(0))
            n[-1] += batch.num_rows
            if not len(at):
                continue
            value = batch.column(1).flatten().to_numpy()
            after = np.append(np.where(row[1:] == row[:-1], at[1:], width), width)
            order = np.argsort(at.astype(kind), kind="stable")
            counts = np.bincount(at, minlength=width + 1)
            here = np.flatnonzero(counts)
            first = np.cumsum(counts[here]) - counts[here]
            n += counts
            low[here] = np.minimum(low[here], np.minimum.reduceat(value[order], first))
            high[here] = np.maximum(high[here], np.maximum.reduceat(value[order], first))
            following[here] = np.minimum(following[here], np.minimum.reduceat(after[order], first))
        met = np.flatnonzero(n)
        found = (met, n[met], low[met], high[met], following[met])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=[k.split()[0] for k in kinds.split(", ")])

    scanned = rows.select("at", "value").mapInArrow(scan, kinds).groupBy("at")
    stored, following = np.zeros(width + 1, np.int64), np.full(width, width)
    ends: dict[int, set[float]] = {}
    for at, n, low, high, least in scanned.agg(F.sum("n"), F.min("low"), F.max("high"), F.min("following")).collect():
        stored[at] = n
        if at < width:
            following[at], ends[at] = least, {low, high}
    varied = np.zeros(width, bool)
    varied[[at for at, values in ends.items() if len(values) > 1]] = True

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, value = batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy()
            kept = varied[at]
            yield pa.RecordBatch.from_arrays([pa.array(at[kept], pa.int32()), pa.array(value[kept])], names=["at", "value"])

    if varied.any():
        shares = [i / (MAX_BINS - 1) for i in range(MAX_BINS)]
        values = rows.select("at", "value").mapInArrow(entries, "at int, value double")
        ends |= {at: set(v) for at, v in values.groupBy("at").agg(F.percentile_approx("value", shares, 1000)).collect()}
    points: list[list[float]] = [[] for _ in range(width)]
    for at, found in ends.items():
        distinct = sorted(found | ({0.0} if stored[at] < stored[-1] else set()))
        points[at] = [(a + b) / 2 for a, b in zip(distinct, distinct[1:])]
    start = np.r_[0, np.cumsum([len(p) + 1 for p in points])]
    zero = start[:-1] + [int(np.searchsorted(p, 0.0)) for p in points]
    bins = Bins(start, np.concatenate([[*p, np.inf] for p in points]), zero)

    # A column ends before the first feature that follows one of its own in some row.
    until = np.minimum.accumulate(following[::-1])[::-1]
    first = [0]
    while (end := int(until[first[-1]])) < width:
        first.append(end)
    of = np.repeat(np.arange(len(first)), np.diff([*first, width]))
    return bins, Columns(of, np.append(start[first], start[-1]))


def _slots(at: np.ndarray, value: np.ndarray, bins: Bins) -> np.ndarray:
    """The bin of each value."""
    low, high = bins.start[at], bins.start[at + 1] - 1
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        right = value[open_] > bins.ends[middle]
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
        open_ = open_[low[open_] < high[open_]]
    return low


def packed(rows: DataFrame, bins: Bins, columns: Columns) -> DataFrame:
    """(codes, label): blocks of rows, the codes column by column, from ``rows (at, value, label)``."""
    kind = _kind(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            codes = np.concatenate([c for c, _ in held], axis=1)
            label = np.concatenate([x for _, x in held])
            held.clear()
            arrays = [pa.array([x.tobytes()], pa.binary()) for x in (codes, label)]
            return pa.RecordBatch.from_arrays(arrays, names=["codes", "label"])

        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                at, row = flat(batch.column(0))
                codes = np.zeros((len(columns.first) - 1, batch.num_rows), kind)
                column = columns.of[at]
                codes[column, row] = _slots(at, batch.column(1).flatten().to_numpy(), bins) - columns.first[column] + 1
                held.append((codes, batch.column(2).to_numpy().astype(np.float64)))
                if sum(len(x) for _, x in held) >= BLOCK_ROWS:
                    yield block()
        if held:
            yield block()

    return rows.mapInArrow(run, "codes binary, label binary")


def blocks(batch: pa.RecordBatch, columns: Columns) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes, one row per column, and labels of each block."""
    kind = _kind(columns)
    for codes, label in zip(batch.column(0), batch.column(1)):
        label = np.frombuffer(label.as_buffer(), np.float64)
        yield np.frombuffer(codes.as_buffer(), kind).reshape(-1, len(label)), label


def tests(feature: np.ndarray, last: np.ndarray, bins: Bins, columns: Columns) -> Tests:
    """What sends a row right at nodes that split ``feature`` after its bin ``last``, counted over all features.

    Nodes without feature (-1) send rows anywhere.
    """
    column = columns.of[feature]
    # Rows that don't store the feature are zero there; if zero lies on the right, all codes but those on the left go there.
    zero_right = bins.zero[feature] > last
    low = last + 1 - columns.first[column] + 1
    left = last + 1 - bins.start[feature]
    right = bins.start[feature + 1] - 1 - last
    kind = _kind(columns)
    span = np.where(zero_right, np.iinfo(kind).max - left, right - 1)
    return Tests(column, low.astype(kind), span.astype(kind))


def descend(codes: np.ndarray, where: Tests, levels: int, rows: np.ndarray | None = None) -> np.ndarray:
    """The node that each row, or each of some rows, comes to after so many levels; node i has children 2i + 1 and 2i + 2."""
    n = codes.shape[1]
    rows = np.arange(n) if rows is None else rows
    if not levels:
        return np.zeros(len(rows), np.int64)
    entries, start = codes.ravel(), where.column * n
    top = codes[where.column[0]]
    node = 1 + ((top if len(rows) == n else top.take(rows)) - where.low[0] <= where.span[0])
    for _ in range(levels - 1):
        beyond = entries.take(start.take(node) + rows)
        beyond -= where.low.take(node)
        right = beyond <= where.span.take(node)
        node += node
        node += 1
        node += right
    return node


def add_sums(total: np.ndarray, codes: np.ndarray, place: np.ndarray, weights: tuple[np.ndarray, ...], columns: Columns) -> None:
    """Add each row's weights to ``total (weight, place, bin)``; the entry after all bins holds a place's own sums."""
    places = total.shape[1]
    for sums, weight in zip(total, weights):
        sums[:, -1] += np.bincount(place, weight, places)
    for column, (first, end) in enumerate(zip(columns.first, columns.first[1:])):
        size = int(end - first) + 1
        keys = place * size + codes[column]
        for sums, weight in zip(total, weights):
            sums[:, first:end] += np.bincount(keys, weight, places * size).reshape(places, size)[:, 1:]


def other_side(whole: np.ndarray, side: np.ndarray) -> np.ndarray:
    """What is left of the nodes' sums ``(weight, node, bin)``, rows first, without those of one child."""
    rest = whole - side
    rest[1:, rest[0] == 0] = 0.0
    return rest


@dataclass(frozen=True)
class Splits:
    """The best split of each node, feature -1 if nothing is gained; ``last`` counts over all features.

    ``sides`` holds mean and rows on the left, then on the right.
    """

    feature: np.ndarray
    last: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


def best_splits(n: np.ndarray, label: np.ndarray, bins: Bins, min_rows: int = 1) -> Splits:
    """The split of each node that explains most, from its rows and summed labels by bin.

    Both sides have at least ``min_rows`` rows.
    """
    step = max(1, COMPARED // n.shape[1])
    found = [_best_splits(n[i : i + step], label[i : i + step], bins, min_rows) for i in range(0, len(n), step)]
    return Splits(*(np.concatenate(x) for x in zip(*found)))


def _best_splits(n: np.ndarray, label: np.ndarray, bins: Bins, min_rows: int) -> tuple[np.ndarray, ...]:
    feature = np.repeat(np.arange(len(bins.zero)), np.diff(bins.start))
    whole_n, whole = n[:, -1:], label[:, -1:]
    left = []
    for sums, all_ in ((n, whole_n), (label, whole)):
        sums = sums[:, :-1].copy()
        # Features that a row doesn't store are zero there.
        sums[:, bins.zero] += all_ - np.add.reduceat(sums, bins.start[:-1], axis=1)
        running = np.cumsum(sums, axis=1)
        left.append(running - np.pad(running, ((0, 0), (1, 0)))[:, bins.start[feature]])
    left_n, left = left
    right_n, right = whole_n - left_n, whole - left
    able = (left_n > min_rows - 0.5) & (right_n > min_rows - 0.5)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(able, left**2 / left_n + right**2 / right_n - whole**2 / whole_n, 0.0)
        every, at = np.arange(len(n)), gain.argmax(axis=1)
        gain = gain[every, at]
        sides = np.array([x[every, at] for x in (left / left_n, left_n, right / right_n, right_n)]).T
    gains = gain > 1e-12 * np.maximum(1.0, np.abs(whole[:, 0]))
    return np.where(gains, feature[at], -1), at, gain, sides
