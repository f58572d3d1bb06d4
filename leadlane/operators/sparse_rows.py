"""Feature vectors as lists of their non-zero entries, for passes that handle whole batches with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sparse_rows(rows: DataFrame, features_col: str, label: str) -> DataFrame:
    """(at, value, label): index and value of each row's stored features, from sparse and dense vectors."""
    vector = F.unwrap_udt(features_col)
    every = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    return rows.select(
        F.coalesce(vector["indices"], every).alias("at"), vector["values"].alias("value"), F.col(label).alias("label")
    )


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All items of a column of lists, and the row that each is from."""
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
