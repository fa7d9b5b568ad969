"""Compact the data appended to the stores without changing any published metric.

Streams and backfills add files to a partition, and a migrated store may have many rows per key.
Both slow down every publish whose window includes that partition.
"""

from __future__ import annotations

from daybook.days import Day, DayRange
from daybook.functions.totals import sum_columns
from daybook.operators.funnel import STORE_KEY
from daybook.sources.warehouse import Warehouse


def compact_features(warehouse: Warehouse, start: Day, end: Day | None = None) -> None:
    """Rewrite the feature store's received days ``start..end``, summing to one row per key."""
    store = warehouse.feature_store
    received = DayRange.parse(start, end)
    store.replace_days(
        received, store.read(received).groupBy(*STORE_KEY).agg(*sum_columns("count"))
    )


def compact_devices(warehouse: Warehouse, start: Day, end: Day | None = None) -> None:
    """Rewrite the device store's received days ``start..end``, dropping duplicate rows."""
    store = warehouse.device_store
    received = DayRange.parse(start, end)
    store.replace_days(received, store.read(received).distinct())
