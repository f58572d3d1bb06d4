"""Helpers that the corpus operators share: scratch tables, Arrow batches, components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from leadlane.session import shared_dir

# Rows that a Python task turns into objects at once; a batch from the JVM
# can hold ten thousand texts.
SLICE_ROWS = 256


def scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and return it read back.

    Later steps then neither recompute it nor depend on the executors that
    made it. Each call uses a path of its own.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_prefix(df: DataFrame) -> str:
    """Underscores that no column's name starts with, for columns of an operator's own."""
    prefix = "__"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def add_columns(
    df: DataFrame,
    inputs: list[str],
    compute: Callable[..., list[list]],
    fields: list[T.StructField],
) -> DataFrame:
    """Append columns that Python computes from the input columns, batch by batch.

    ``compute`` takes one list per input column and returns one list per new
    field. An existing column with the name of a new one is replaced; all
    other columns pass through untouched, without a shuffle.
    """
    names = [f.name for f in fields]
    kept = [c for c in df.columns if c.lower() not in {n.lower() for n in names}]
    prefix = free_prefix(df)
    wires = [f"{prefix}{i}" for i in range(len(inputs))]
    source = df.select(*[df[f"`{c}`"] for c in kept], *[df[f"`{c}`"].alias(w) for c, w in zip(inputs, wires)])
    schema = T.StructType([f for f in df.schema.fields if f.name in kept] + fields)
    kinds = [pa.array([], _arrow_type(f.dataType)).type for f in fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            values = compute(*(c.to_pylist() for c in batch.columns[len(kept) :]))
            made = [pa.array(v, k) for v, k in zip(values, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], names=kept + names)

    return source.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every value that an edge (a, b) names, with the smallest value it is connected to."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while True:
        rx, ry = root[x], root[y]
        apart = rx != ry
        if not apart.any():
            return nodes, nodes[root]
        np.minimum.at(root, np.maximum(rx, ry)[apart], np.minimum(rx, ry)[apart])
        while not np.array_equal(up := root[root], root):
            root = up
