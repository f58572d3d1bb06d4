"""Builders for small order-line tables that tests write by hand."""

from __future__ import annotations

import datetime as dt

from leadlane.config import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA

_DEFAULTS = {
    "order_id": "SO-000-00000001",
    "order_date": "01-01-2024",
    "ship_date": "03-01-2024",
    "ship_mode": "Ground",
    "customer_id": 1,
    "site_id": 1,
    "division": "bolt",
    "region": "East",
    "product_id": "RB",
    "product_name": "red bolt",
    "sales": "10",
    "units": "2",
    "gross_profit": "4",
    "cost": "6",
    "order_note": None,
    "ingested_at": dt.datetime(2024, 6, 1),
}


def order_lines(spark, rows: list[dict]):
    """An order-line table; unspecified columns take plain, valid values."""
    full = []
    for i, r in enumerate(rows):
        rec = dict(_DEFAULTS)
        rec["row_id"] = i + 1
        rec.update(r)
        full.append(tuple(rec[c] for c in ORDER_LINE_COLUMNS))
    return spark.createDataFrame(full, ORDER_LINE_SCHEMA)


def assignments(spark, pairs: dict[str, str]):
    return spark.createDataFrame(list(pairs.items()), "product_name string, factory string")


def factories(spark, names: list[str]):
    return spark.createDataFrame([(n, 40.0 + i, -100.0 + i) for i, n in enumerate(names)],
                                 "factory string, latitude double, longitude double")
