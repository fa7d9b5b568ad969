"""``daybook stream ...``: the streaming jobs. Each resumes from its checkpoint."""

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from daybook.cli.commands import (
    DATABASE_OPTION,
    FEATURE_KEYS_OPTION,
    RAW_OPTION,
    STAGES_OPTION,
    WAREHOUSE_OPTION,
    CommandContext,
    CommandGroup,
    option,
)
from daybook.streaming.attribution import attribute_saves, matches_table
from daybook.streaming.batches import catch_up
from daybook.streaming.funnel import publish_funnel
from daybook.streaming.ingest import ingest_devices, ingest_features
from daybook.streaming.settled import emit_settled_days
from daybook.streaming.spells import open_spells_table, track_spells
from daybook.streaming.users import publish_users

CHECKPOINT_OPTION = option(
    "--checkpoint", required=True, help="a shared folder for this job's state"
)
TRIGGER_INTERVAL_OPTION = option(
    "--every", help="keep running, with a batch every '10 minutes' or so"
)
BATCH_BYTES_OPTION = option(
    "--batch-bytes", type=int, default=64 << 30, help="raw bytes that a batch may take"
)
BATCH_DAYS_OPTION = option(
    "--batch-days", type=int, default=7, help="received days per batch when catching up"
)

stream = CommandGroup()


@stream.command(
    "feature-ingest",
    CHECKPOINT_OPTION,
    TRIGGER_INTERVAL_OPTION,
    BATCH_BYTES_OPTION,
    WAREHOUSE_OPTION,
    RAW_OPTION,
    FEATURE_KEYS_OPTION,
)
def stream_features(call: CommandContext) -> None:
    """Stream raw events into the feature store."""
    raw = call.warehouse.raw
    store = call.warehouse.feature_store
    _run_stream(
        call,
        ingest_features(raw, call.allowlist, store, call.checkpoint, call.batch_bytes),
    )


@stream.command(
    "user-ingest",
    CHECKPOINT_OPTION,
    TRIGGER_INTERVAL_OPTION,
    BATCH_BYTES_OPTION,
    WAREHOUSE_OPTION,
    RAW_OPTION,
)
def stream_devices(call: CommandContext) -> None:
    """Stream raw events into the device store."""
    _run_stream(
        call,
        ingest_devices(
            _read_event_stream(call), call.warehouse.device_store, call.checkpoint
        ),
    )


@stream.command(
    "feature-publish",
    CHECKPOINT_OPTION,
    TRIGGER_INTERVAL_OPTION,
    WAREHOUSE_OPTION,
    DATABASE_OPTION,
    STAGES_OPTION,
)
def stream_funnel(call: CommandContext) -> None:
    """Keep the published funnel in sync with the feature store."""
    _run_stream(call, publish_funnel(call.warehouse, call.checkpoint, call.stages))


@stream.command(
    "active-users",
    CHECKPOINT_OPTION,
    TRIGGER_INTERVAL_OPTION,
    BATCH_BYTES_OPTION,
    WAREHOUSE_OPTION,
    DATABASE_OPTION,
    RAW_OPTION,
)
def stream_users(call: CommandContext) -> None:
    """Keep the published active and new user counts up to date."""
    _run_stream(
        call,
        publish_users(
            _read_event_stream(call), call.warehouse.active_users, call.checkpoint
        ),
    )


@stream.command(
    "settled-days",
    CHECKPOINT_OPTION,
    TRIGGER_INTERVAL_OPTION,
    BATCH_DAYS_OPTION,
    WAREHOUSE_OPTION,
    RAW_OPTION,
)
def stream_settled_days(call: CommandContext) -> None:
    """Append each date's final event counts to <warehouse>/settled_days."""
    output_path = f"{call.folder}/settled_days"
    _run_stream_in_order(
        call, lambda events: emit_settled_days(events, output_path, call.checkpoint)
    )


@stream.command(
    "save-attribution",
    CHECKPOINT_OPTION,
    TRIGGER_INTERVAL_OPTION,
    BATCH_DAYS_OPTION,
    WAREHOUSE_OPTION,
    RAW_OPTION,
    FEATURE_KEYS_OPTION,
    STAGES_OPTION,
)
def stream_matches(call: CommandContext) -> None:
    """Attribute saves to try-outs and append the matches to <warehouse>/save_matches."""
    table = matches_table(call.spark, f"{call.folder}/save_matches")
    attribution_args = call.allowlist, table, call.checkpoint, call.stages
    _run_stream_in_order(
        call, lambda events: attribute_saves(events, *attribution_args)
    )


@stream.command(
    "activity-spells",
    CHECKPOINT_OPTION,
    TRIGGER_INTERVAL_OPTION,
    BATCH_BYTES_OPTION,
    WAREHOUSE_OPTION,
    RAW_OPTION,
)
def stream_spells(call: CommandContext) -> None:
    """Track each device's activity periods in <warehouse>/spells."""
    table = open_spells_table(call.spark, f"{call.folder}/spells")
    _run_stream(call, track_spells(_read_event_stream(call), table, call.checkpoint))


def _read_event_stream(call: CommandContext) -> DataFrame:
    return call.warehouse.raw.stream(call.batch_bytes)


def _run_stream(call: CommandContext, writer: DataStreamWriter) -> None:
    """Run until stopped if a trigger interval is set, otherwise until the backlog is processed."""
    if call.every:
        writer.trigger(processingTime=call.every).start().awaitTermination()
    else:
        catch_up(writer)


def _run_stream_in_order(
    call: CommandContext, build_writer: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Run a watermarked job, processing its backlog in batches ordered by received date.

    By default Spark batches files by modification time, which can put later dates first.
    """
    raw = call.warehouse.raw
    for days in batched(raw.days(), call.batch_days):
        catch_up(build_writer(raw.stream(days=days)))
    if call.every:
        _run_stream(call, build_writer(raw.stream()))
