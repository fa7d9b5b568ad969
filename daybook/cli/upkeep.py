"""``daybook upkeep ...``: commands that process queued requests and maintain auxiliary tables."""

from daybook.cli.commands import (
    DATABASE_OPTION,
    END,
    FEATURE_KEYS_OPTION,
    RAW_OPTION,
    STAGES_OPTION,
    START,
    WAREHOUSE_OPTION,
    CommandContext,
    CommandGroup,
    option,
)
from daybook.jobs import archive, backfill, facts, quarantine, registry
from daybook.jobs.erasure import DeviceErasure
from daybook.reports.estimates.users import ingest_sketches, open_sketch_store
from daybook.schemas import RUN_REQUESTS
from daybook.sources.deliveries import DeliveryReader

REQUESTS_ARG = option("requests", help="a Parquet table of queued requests")
NAME = option(
    "--name", required=True, help="names this backfill; the same name resumes it"
)
PUBLISH_OPTION = option(
    "--publish", action="store_true", help="afterwards republish the funnel"
)
REBUILD_OPTION = option(
    "--rebuild", action="store_true", help="also redo the dates already archived"
)
DEVICE_IDS_ARG = option(
    "device_ids", nargs="+", metavar="DEVICE", help="the ids to forget"
)
CLEAN_RAW_OPTION = option(
    "--clean-raw", required=True, help="a new folder for the raw days without them"
)

upkeep = CommandGroup()


@upkeep.command(
    "backfill",
    REQUESTS_ARG,
    NAME,
    PUBLISH_OPTION,
    WAREHOUSE_OPTION,
    DATABASE_OPTION,
    RAW_OPTION,
    FEATURE_KEYS_OPTION,
    STAGES_OPTION,
)
def backfill_requests(call: CommandContext) -> None:
    """Backfill both stores for every date covered by the queued update requests."""
    requests_df = call.spark.read.schema(RUN_REQUESTS).parquet(call.requests)
    job = backfill.RequestedBackfill(
        call.warehouse, call.allowlist, requests_df, call.name
    )
    job.run()
    if call.publish:
        job.publish_funnel(call.stages)


@upkeep.command(
    "user-updates", REQUESTS_ARG, NAME, WAREHOUSE_OPTION, DATABASE_OPTION, RAW_OPTION
)
def run_user_updates(call: CommandContext) -> None:
    """Ingest and publish the queued user updates sequentially."""
    requests_df = call.spark.read.schema(RUN_REQUESTS).parquet(call.requests)
    backfill.process_user_updates(call.warehouse, requests_df, call.name)


@upkeep.command(
    "erase",
    DEVICE_IDS_ARG,
    CLEAN_RAW_OPTION,
    WAREHOUSE_OPTION,
    RAW_OPTION,
    FEATURE_KEYS_OPTION,
)
def erase_devices(call: CommandContext) -> None:
    """Erase devices from both stores and print the old directories you must delete manually."""
    erasure = DeviceErasure(call.device_ids)
    warehouse = call.warehouse
    affected_days = erasure.days_in(warehouse.raw)
    DeliveryReader(call.spark, call.clean_raw).lay_out(
        erasure.remaining(warehouse.raw, affected_days)
    )
    erasure.recount(warehouse.feature_store, warehouse.raw, call.allowlist)
    erasure.remove_from(warehouse.device_store)
    unused_folders = [
        *warehouse.feature_store.unused_folders(),
        *warehouse.device_store.unused_folders(),
    ]
    for folder in [*warehouse.raw.folders(affected_days), *unused_folders]:
        print(folder)


@upkeep.command("quarantine", START, END, WAREHOUSE_OPTION, RAW_OPTION)
def quarantine_events(call: CommandContext) -> None:
    """Route raw events to <warehouse>/accepted or, with a reason, to <warehouse>/quarantine."""
    tables = quarantine.quarantine_tables(call.spark, call.folder)
    quarantine.quarantine_invalid_events(
        call.warehouse.raw.read(call.received), call.received, tables
    )


@upkeep.command("facts", START, END, WAREHOUSE_OPTION, RAW_OPTION, FEATURE_KEYS_OPTION)
def flatten_events(call: CommandContext) -> None:
    """Flatten raw events into one row per product use in <warehouse>/facts."""
    table = facts.facts_table(call.spark, f"{call.folder}/facts")
    facts.flatten(
        call.warehouse.raw.read(call.received), call.received, call.allowlist, table
    )


@upkeep.command("sketches", START, END, WAREHOUSE_OPTION, RAW_OPTION)
def sketch_devices(call: CommandContext) -> None:
    """Build distinct-device sketches per date and country in <warehouse>/sketches."""
    store = open_sketch_store(call.spark, f"{call.folder}/sketches")
    ingest_sketches(call.warehouse.raw.read(call.received), call.received, store)


@upkeep.command("registry", START, END, WAREHOUSE_OPTION)
def register_devices(call: CommandContext) -> None:
    """Upsert first-seen and last-seen dates from the device store into <warehouse>/registry."""
    table = registry.registry_table(call.spark, f"{call.folder}/registry")
    registry.merge_activity(table, call.warehouse.device_store.read(call.received))


@upkeep.command("archive", WAREHOUSE_OPTION, REBUILD_OPTION)
def archive_counts(call: CommandContext) -> None:
    """Archive the feature store's finalized dates in <warehouse>/archive."""
    table = archive.archive_table(call.spark, f"{call.folder}/archive")
    unarchived_df = call.warehouse.feature_store.read(
        archive.get_unarchived_range(table, call.rebuild)
    )
    archive.archive_finalized_dates(unarchived_df, table, call.rebuild)
