"""Current versions of order lines that landed once, repeatedly or without a row_id."""

from __future__ import annotations

from datetime import datetime

import pytest

from leadlane.config import ORDER_LINE_SCHEMA
from leadlane.operators import current


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_only_repeated_lines_are_compared(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(current, "BROADCAST_IDS", broadcast_ids)

    def line(row_id: int | None, note: str, day: int) -> tuple:
        return (row_id, "o", *[None] * 3, 1, *[None] * 9, note, datetime(2024, 1, day))

    landed = [line(1, "once", 1), line(2, "old", 1), line(2, "new", 2), line(2, "new", 2), line(None, "x", 1), line(None, "x", 1)]
    found = current.current_order_lines(spark.createDataFrame(landed, ORDER_LINE_SCHEMA))
    assert sorted((r.row_id or 0, r.order_note) for r in found.collect()) == [(0, "x"), (1, "once"), (2, "new")]
