"""Stream raw events into the feature and device stores. The batch publish jobs can read both."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from daybook.functions.dates import is_in_days
from daybook.functions.totals import sum_columns
from daybook.operators.activity import device_days
from daybook.operators.allowlist import Allowlist
from daybook.operators.funnel import STORE_KEY, count_feature_usage
from daybook.sources.deliveries import DeliveryReader
from daybook.sources.tables import DayPartitionedTable, day_of
from daybook.streaming.batches import Batch, for_each_batch


def ingest_features(
    raw: DeliveryReader,
    allowlist: Allowlist,
    store: DayPartitionedTable,
    checkpoint: str,
    max_bytes_per_batch: int | None = None,
) -> DataStreamWriter:
    """Merge each batch's usage counts into the store. Received dates may arrive in any order.

    The stream tracks which folders it wrote. If another job has written a partition, there is no
    record of which input files were counted, so that partition is recomputed from its raw events.
    """
    owned_folders_key = f"{checkpoint} folders"

    def aggregate_usage(df: DataFrame) -> DataFrame:
        return count_feature_usage(df, allowlist)

    def merge_batch(batch: Batch) -> None:
        if batch.is_in(store):
            return
        current_version = store.version()
        owned_folders = set(current_version.progress.get(owned_folders_key, []))
        recompute_days = batch.days & set(
            map(day_of, owned_folders ^ set(current_version.folders))
        )
        incremental_days = batch.days - recompute_days

        totals = batch.rows.where(~is_in_days("received_date", recompute_days))
        if not incremental_days.isdisjoint(map(day_of, owned_folders)):
            totals = (
                store.read(incremental_days)
                .unionByName(totals)
                .groupBy(*STORE_KEY)
                .agg(*sum_columns("count"))
            )
        if recompute_days:
            totals = totals.unionByName(aggregate_usage(raw.read(recompute_days)))
        staged = store.stage_days(batch.days, totals)
        unchanged_folders = [
            folder for folder in owned_folders if day_of(folder) not in incremental_days
        ]
        new_folders = [
            folder for folder in staged.folders if day_of(folder) in incremental_days
        ]
        store.commit(
            staged,
            {
                **batch.progress,
                owned_folders_key: sorted(unchanged_folders + new_folders),
            },
        )

    events = raw.stream(max_bytes_per_batch)
    return for_each_batch(
        events, checkpoint, aggregate_usage, "received_date", merge_batch
    )


def ingest_devices(
    events: DataFrame, store: DayPartitionedTable, checkpoint: str
) -> DataStreamWriter:
    """Append each batch to the device store, skipping rows already in their partition.

    Deduplicating against the store instead of watermarked state avoids dropping late deliveries.
    """

    def append_new_rows(batch: Batch) -> None:
        batch.append_unseen_to(store)

    return for_each_batch(
        events, checkpoint, device_days, "received_date", append_new_rows
    )
