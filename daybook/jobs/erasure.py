"""Erase device data, for example to remove bots or fulfil user deletion requests.

Only the received-day partitions that contain a device's rows are rewritten, in one commit per
table. The replaced folders still contain the old rows; each table lists them as ``unused_folders``.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.operators.allowlist import Allowlist
from daybook.operators.calendar import distinct_days
from daybook.operators.events import DEVICE
from daybook.operators.funnel import count_feature_usage
from daybook.sources.deliveries import DeliveryReader
from daybook.sources.tables import DayPartitionedTable


class DeviceErasure:
    """Steps to erase a set of devices. Ids match exactly, and rows with a null id are always kept.

    Every step is idempotent. The feature store has no ids, so the partitions to recompute can only
    be found from the raw events. Erase those last, so that a run can restart after any failure.
    """

    def __init__(self, device_ids: Iterable[str]):
        if isinstance(device_ids, str):
            raise TypeError("expected a collection of device ids, not a single text")
        self._is_erased = col(DEVICE).isin(list(device_ids)).eqNullSafe(True)

    def days_in(self, table: DayPartitionedTable | DeliveryReader) -> set[date]:
        """Return the received days with rows for any of the devices. Only the ids are read."""
        return set(distinct_days(table.read().where(self._is_erased), "received_date"))

    def remaining(
        self, table: DayPartitionedTable | DeliveryReader, days: set[date]
    ) -> DataFrame:
        """Return the rows for ``days``, excluding those of the erased devices."""
        return table.read(days).where(~self._is_erased)

    def recount(
        self,
        store: DayPartitionedTable,
        raw: DayPartitionedTable | DeliveryReader,
        allowlist: Allowlist,
    ) -> None:
        """Recompute the affected feature store partitions without the devices' events."""
        if days := self.days_in(raw) & set(store.days()):
            store.replace_days(
                days, count_feature_usage(self.remaining(raw, days), allowlist)
            )

    def remove_from(self, table: DayPartitionedTable) -> None:
        """Delete the devices' rows from a table with a device id column."""
        if days := self.days_in(table):
            table.replace_days(days, self.remaining(table, days))
