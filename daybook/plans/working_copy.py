"""Helpers that load exported tables, unchanged, into a warehouse or replay them as a stream."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from daybook.days import ALL_DAYS, DayRange
from daybook.session import new_workspace_path, run_concurrently
from daybook.sources.deliveries import DAY_PREFIX, DeliveryReader
from daybook.sources.exports import Export
from daybook.sources.folders import Folder
from daybook.sources.warehouse import Warehouse
from daybook.streaming.batches import catch_up

# Default received range, nightly run dates and run date for dry runs.
START, END = "2024-03-08", "2024-04-04"
NIGHTLY_RUN_DATES = ("2024-04-11", "2024-04-12", "2024-04-13")
RUN_DATE = "2024-06-01"


def create_working_copy(
    export: Export, *tables: str, received: DayRange = ALL_DAYS
) -> Warehouse:
    """Create a warehouse with the named tables from the export, leaving the others empty.

    Stores and published tables are copied in full. Raw events are input only and by far the largest
    table, so only the ``received`` partitions that the job reads are copied.
    """
    warehouse = Warehouse.at(export.spark, new_workspace_path(export.spark))
    events = export.events().where(received.covers("received_date"))
    loaders = {
        "app_events": lambda: warehouse.raw.lay_out(events),
        "feature_store": lambda: warehouse.feature_store.overwrite(
            export.feature_store()
        ),
        "device_store": lambda: warehouse.device_store.overwrite(export.device_store()),
        "event_count": lambda: warehouse.event_count.overwrite(export.event_count()),
        "active_users": lambda: warehouse.active_users.overwrite(export.active_users()),
    }
    run_concurrently(export.spark, *[loaders[table] for table in tables])
    return warehouse


def replay(
    df: DataFrame, job: Callable[[DeliveryReader, str], DataStreamWriter]
) -> None:
    """Replay ``df`` through a streaming job in order of received date.

    ``job`` takes the inbox reader and a checkpoint path. After each batch is delivered, the job
    starts, processes the available data and stops, so every run after the first resumes from the
    checkpoint.
    """
    spark = df.sparkSession
    workspace = new_workspace_path(df.sparkSession)
    staging = Folder(spark, f"{workspace}/waiting")
    inbox = Folder(spark, f"{workspace}/inbox")
    DeliveryReader(spark, staging.path).lay_out(df)
    partitions = [name for name in staging.names() if name.startswith(DAY_PREFIX)]
    for batch in split_into_batches(partitions):
        for partition in batch:
            staging.move_to(inbox, partition)
        catch_up(
            job(DeliveryReader(spark, inbox.path, df.schema), f"{workspace}/checkpoint")
        )


def split_into_batches(days: Sequence, num_batches: int = 3) -> Iterator[tuple]:
    """Split ``days`` into at most ``num_batches`` consecutive batches of roughly equal size."""
    return batched(days, max(ceil(len(days) / num_batches), 1))
