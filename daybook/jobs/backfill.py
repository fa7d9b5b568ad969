"""Backfill jobs: re-ingest requested or stale days and count newly allowlisted keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from daybook.days import DayRange
from daybook.functions.dates import explode_date_range, is_in_days
from daybook.jobs import features, users
from daybook.operators.activity import device_days
from daybook.operators.allowlist import Allowlist
from daybook.operators.calendar import distinct_days
from daybook.operators.funnel import STAGES, Stages, count_feature_usage
from daybook.operators.reconciliation import compare_devices, reconcile_feature_store
from daybook.operators.requests import FEATURE, UPDATE, USER, validate_requests
from daybook.session import run_concurrently
from daybook.sources.deliveries import DeliveryReader
from daybook.sources.tables import DayPartitionedTable
from daybook.sources.warehouse import Warehouse

# Checkpoint key for repaired days whose event dates have not been republished yet.
UNPUBLISHED = "repaired but unpublished"


def count_requests_by_day(requests: DataFrame) -> DataFrame:
    """Count the valid update requests that cover each family and received day."""
    updates = validate_requests(requests).where(col("job_mode") == UPDATE)
    day = explode_date_range(col("range_start"), col("range_end"))
    days = updates.select("family", day.alias("received_date"))
    return days.groupBy("family", "received_date").agg(F.count("*").alias("requests"))


@dataclass(frozen=True)
class RequestedBackfill:
    """A backfill that re-ingests each requested day once, even if update requests overlap.

    Completed days are checkpointed under ``name`` in the same commit that overwrites them, so a
    rerun with that name processes only the remaining days. A new name starts from scratch.
    """

    warehouse: Warehouse
    allowlist: Allowlist
    requests: DataFrame
    name: str

    def run(self, days_per_commit: int = 31, max_commits: int | None = None) -> None:
        """Backfill pending days in both stores, up to ``max_commits`` batches per store."""

        def backfill_family(family: str) -> None:
            completed = self._progress(family)["finished"]
            pending_days = [
                day for day in self._days(family) if day.isoformat() not in completed
            ]
            for days in islice(batched(pending_days, days_per_commit), max_commits):
                self._ingest(family, days)

        run_concurrently(
            self.requests.sparkSession,
            partial(backfill_family, FEATURE),
            partial(backfill_family, USER),
        )

    def publish_funnel(self, stages: Stages = STAGES) -> None:
        """Republish the event dates that the feature store's backfilled days can affect.

        A date's funnel depends only on its store rows, so one publish covers all requests.
        """
        completed = map(date.fromisoformat, self._progress(FEATURE)["finished"])
        features.publish_days(self.warehouse, completed, stages)

    def summary(self) -> DataFrame:
        """Return request counts and before/after store row counts per family and requested day."""
        row_counts = reduce(
            DataFrame.unionByName, map(self._store_sizes, (FEATURE, USER))
        )
        return self._requested.join(
            row_counts, ["family", "received_date"], "left"
        ).fillna(0)

    @cached_property
    def _requested(self) -> DataFrame:
        return count_requests_by_day(self.requests)

    def _store(self, family: str) -> DayPartitionedTable:
        return (
            self.warehouse.feature_store
            if family == FEATURE
            else self.warehouse.device_store
        )

    def _progress(self, family: str) -> dict:
        current = self._store(family).version()
        return current.progress.get(
            self.name, {"from_version": current.number, "finished": []}
        )

    def _days(self, family: str) -> list[date]:
        """Return the requested days that have raw or stored data, or were already backfilled."""
        completed = map(date.fromisoformat, self._progress(family)["finished"])
        known_days = {
            *self.warehouse.raw.days(),
            *self._store(family).days(),
            *completed,
        }
        predicate = (col("family") == family) & is_in_days("received_date", known_days)
        return sorted(distinct_days(self._requested.where(predicate), "received_date"))

    def _ingest(self, family: str, days: Sequence[date]) -> None:
        events = self.warehouse.raw.read(days)
        rows = (
            count_feature_usage(events, self.allowlist)
            if family == FEATURE
            else device_days(events)
        )
        progress = self._progress(family)
        progress["finished"] += [day.isoformat() for day in days]
        self._store(family).replace_days(days, rows, {self.name: progress})

    def _store_sizes(self, family: str) -> DataFrame:
        store = self._store(family)
        days = set(self._days(family))
        before = store.read(days, version=self._progress(family)["from_version"])
        combined = before.withColumn("now", lit(False)).unionByName(
            store.read(days).withColumn("now", lit(True))
        )
        return combined.groupBy(lit(family).alias("family"), "received_date").agg(
            count_if(~col("now")).alias("rows_before"),
            count_if("now").alias("rows_after"),
        )


def process_user_updates(
    warehouse: Warehouse,
    requests: DataFrame,
    name: str,
    max_requests: int | None = None,
) -> None:
    """Run each valid user update request end to end, in request id order.

    Unlike funnel updates, these cannot be merged, because "new" depends on each request's window.
    The last completed id is checkpointed under ``name``, so a rerun resumes after it. An
    interrupted request runs again, which is safe.
    """
    store = warehouse.device_store
    checkpoint_key = f"{name} user updates"
    is_pending = (col("family") == USER) & (col("job_mode") == UPDATE)
    if (last_completed_id := store.version().progress.get(checkpoint_key)) is not None:
        is_pending &= col("request_id") > last_completed_id
    pending_requests = (
        validate_requests(requests).where(is_pending).orderBy("request_id")
    )
    for request in islice(pending_requests.toLocalIterator(), max_requests):
        users.update(warehouse, request.range_start, request.range_end)
        store.note({checkpoint_key: request.request_id})


def repair_stale_days(
    warehouse: Warehouse, allowlist: Allowlist, stages: Stages = STAGES
) -> list[date]:
    """Re-ingest and republish feature store partitions that no longer match their raw events.

    Partitions go stale when a nightly run is skipped, a day is redelivered or the allowlist
    changes. Returns the repaired days.
    """
    return _repair_stale_partitions(
        warehouse.raw,
        warehouse.feature_store,
        compare=lambda events, stored: reconcile_feature_store(
            events, allowlist, stored
        ),
        count=lambda events: count_feature_usage(events, allowlist),
        publish=lambda days: features.publish_days(warehouse, days, stages),
    )


def repair_stale_user_days(warehouse: Warehouse, corrected: bool = False) -> list[date]:
    """Re-ingest stale device store partitions and publish one window that spans them all."""
    publish = users.publish_corrected if corrected else users.publish
    return _repair_stale_partitions(
        warehouse.raw,
        warehouse.device_store,
        compare=compare_devices,
        count=device_days,
        publish=lambda days: publish(warehouse, days[0], days[-1]),
    )


def _repair_stale_partitions(
    raw: DeliveryReader,
    store: DayPartitionedTable,
    compare: Callable[[DataFrame, DataFrame], DataFrame],
    count: Callable[[DataFrame], DataFrame],
    publish: Callable[[list[date]], None],
) -> list[date]:
    """Reconcile every day in both the raw and store date ranges, and repair the stale ones.

    Earlier days have expired and later ones are not due yet. Repaired days stay in the checkpoint
    until their publish succeeds, so a restart publishes them even though they are no longer stale.
    """
    raw_span, store_span = (
        set(DayRange.spanning(days) if days else ())
        for days in (raw.days(), store.days())
    )
    days = raw_span & store_span
    stale = distinct_days(
        compare(raw.read(days), store.read(days)).where("stale"), "received_date"
    )
    pending = sorted(
        {
            *stale,
            *map(date.fromisoformat, store.version().progress.get(UNPUBLISHED, [])),
        }
    )
    if pending:
        store.replace_days(
            stale, count(raw.read(stale)), {UNPUBLISHED: list(map(str, pending))}
        )
        publish(pending)
        store.note({UNPUBLISHED: []})
    return pending


def backfill_keys(warehouse: Warehouse, added_keys: Sequence[str]) -> None:
    """Backfill counts of newly allowlisted map keys for every received day in the feature store.

    The counts are appended. A partition is rewritten only if it already has rows for these keys.
    """
    store = warehouse.feature_store
    counts = count_feature_usage(
        warehouse.raw.read(set(store.days())), Allowlist.of(added_keys)
    )
    store.replace_where([col("feature").isin(*added_keys)], counts)
