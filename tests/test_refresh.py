"""Dimension validation and the resumable scheduled refresh.

The factory and product names in the dimension cases are made up.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from leadlane.operators.dimensions import DimensionError, factory_dimensions
from tests.rows import assignments, factories


def test_dimensions_reject_duplicates_nulls_and_dangling_factories(spark):
    f = factories(spark, ["plant_a", "plant_b"])
    ok = factory_dimensions(f, assignments(spark, {"red bolt": "plant_a"})).collect()
    assert [(r.product_name, r.factory) for r in ok] == [("red bolt", "plant_a")]
    with pytest.raises(DimensionError):
        factory_dimensions(f.unionByName(f), assignments(spark, {"red bolt": "plant_a"}))
    with pytest.raises(DimensionError):
        factory_dimensions(f, assignments(spark, {"red bolt": "plant_z"}))
    dup = spark.createDataFrame([("red bolt", "plant_a"), ("red bolt", "plant_b")], "product_name string, factory string")
    with pytest.raises(DimensionError):
        factory_dimensions(f, dup)
    nulls = spark.createDataFrame([("red bolt", None)], "product_name string, factory string")
    with pytest.raises(DimensionError):
        factory_dimensions(f, nulls)
