"""``daybook feature ...`` and ``daybook user ...``: command groups for the nightly jobs."""

from functools import partial

from daybook.cli.commands import (
    DATABASE_OPTION,
    END,
    FEATURE_KEYS_OPTION,
    RAW_OPTION,
    RUN_DATE_OPTION,
    STAGES_OPTION,
    START,
    WAREHOUSE_OPTION,
    CommandContext,
    CommandGroup,
    option,
)
from daybook.jobs import backfill, changes, compaction, features, repair, users

CORRECTED_OPTION = option(
    "--corrected",
    action="store_true",
    help="count devices once, treat new as first ever seen, and publish whole weeks",
)
ADDED_KEYS_ARG = option(
    "added_keys", nargs="+", metavar="KEY", help="a newly listed map key"
)

feature, user = CommandGroup(), CommandGroup()


@feature.command(
    "init",
    WAREHOUSE_OPTION,
    DATABASE_OPTION,
    RAW_OPTION,
    FEATURE_KEYS_OPTION,
    STAGES_OPTION,
    RUN_DATE_OPTION,
)
def init_features(call: CommandContext) -> None:
    """Ingest and publish all raw history."""
    features.init(call.warehouse, call.allowlist, call.run_date, call.stages)


@feature.command(
    "update",
    START,
    END,
    WAREHOUSE_OPTION,
    DATABASE_OPTION,
    RAW_OPTION,
    FEATURE_KEYS_OPTION,
    STAGES_OPTION,
)
def update_features(call: CommandContext) -> None:
    """Ingest the given received dates, then republish the affected event dates."""
    features.update(call.warehouse, call.allowlist, call.start, call.end, call.stages)


@feature.command(
    "ingest", START, END, WAREHOUSE_OPTION, RAW_OPTION, FEATURE_KEYS_OPTION
)
def ingest_features(call: CommandContext) -> None:
    """Overwrite the store's partitions for the given received dates, without publishing."""
    features.ingest(call.warehouse, call.allowlist, call.start, call.end)


@feature.command(
    "publish", START, END, WAREHOUSE_OPTION, DATABASE_OPTION, STAGES_OPTION
)
def publish_features(call: CommandContext) -> None:
    """Republish the event dates affected by the given received dates, without ingesting."""
    features.publish(call.warehouse, call.start, call.end, call.stages)


@feature.command("merge", START, END, WAREHOUSE_OPTION, STAGES_OPTION)
def merge_features(call: CommandContext) -> None:
    """Publish as inserts, updates and deletes, and log them in <warehouse>/funnel_changes."""
    event_dates = call.received.event_dates()
    change_log = changes.changes_table(call.spark, f"{call.folder}/funnel_changes")
    recomputed_df = features.report(call.warehouse, event_dates, call.stages)
    changes.merge(
        call.warehouse.event_count.table, recomputed_df, event_dates, change_log
    )


@feature.command("add-keys", ADDED_KEYS_ARG, WAREHOUSE_OPTION, RAW_OPTION)
def add_keys(call: CommandContext) -> None:
    """Backfill counts of newly allowlisted keys for every date in the store."""
    backfill.backfill_keys(call.warehouse, call.added_keys)


@feature.command(
    "repair",
    WAREHOUSE_OPTION,
    DATABASE_OPTION,
    RAW_OPTION,
    FEATURE_KEYS_OPTION,
    STAGES_OPTION,
)
def repair_features(call: CommandContext) -> None:
    """Re-ingest, republish and print the dates that are out of sync with the raw events."""
    for day in backfill.repair_stale_days(call.warehouse, call.allowlist, call.stages):
        print(day)


@feature.command("compact", START, END, WAREHOUSE_OPTION)
def compact_features(call: CommandContext) -> None:
    """Compact the store's appended rows and files for the given received dates."""
    compaction.compact_features(call.warehouse, call.start, call.end)


@feature.command("resume", WAREHOUSE_OPTION, DATABASE_OPTION, STAGES_OPTION)
def resume_features(call: CommandContext) -> None:
    """Resume an interrupted publish that left flagged rows."""
    build_report = partial(features.report, call.warehouse, stages=call.stages)
    repair.resume(call.warehouse.event_count, build_report)


@feature.command("rollback", WAREHOUSE_OPTION, DATABASE_OPTION)
def roll_back_features(call: CommandContext) -> None:
    """Roll back an interrupted publish that left flagged rows."""
    repair.roll_back(call.warehouse.event_count)


@user.command(
    "init",
    WAREHOUSE_OPTION,
    DATABASE_OPTION,
    RAW_OPTION,
    RUN_DATE_OPTION,
    CORRECTED_OPTION,
)
def init_users(call: CommandContext) -> None:
    """Ingest and publish all raw history."""
    users.init(call.warehouse, call.run_date, call.corrected)


@user.command(
    "update",
    START,
    END,
    WAREHOUSE_OPTION,
    DATABASE_OPTION,
    RAW_OPTION,
    CORRECTED_OPTION,
)
def update_users(call: CommandContext) -> None:
    """Ingest the given received dates, then republish the affected event dates."""
    users.update(call.warehouse, call.start, call.end, call.corrected)


@user.command("ingest", START, END, WAREHOUSE_OPTION, RAW_OPTION)
def ingest_users(call: CommandContext) -> None:
    """Overwrite the store's partitions for the given received dates, without publishing."""
    users.ingest(call.warehouse, call.start, call.end)


@user.command(
    "publish", START, END, WAREHOUSE_OPTION, DATABASE_OPTION, CORRECTED_OPTION
)
def publish_users(call: CommandContext) -> None:
    """Republish the event dates affected by the given received dates, without ingesting."""
    publish = users.publish_corrected if call.corrected else users.publish
    publish(call.warehouse, call.start, call.end)


@user.command("repair", WAREHOUSE_OPTION, DATABASE_OPTION, RAW_OPTION, CORRECTED_OPTION)
def repair_users(call: CommandContext) -> None:
    """Re-ingest, republish and print the dates that are out of sync with the raw events."""
    for day in backfill.repair_stale_user_days(call.warehouse, call.corrected):
        print(day)


@user.command("compact", START, END, WAREHOUSE_OPTION)
def compact_users(call: CommandContext) -> None:
    """Compact the store's appended rows and files for the given received dates."""
    compaction.compact_devices(call.warehouse, call.start, call.end)


@user.command("resume", WAREHOUSE_OPTION, DATABASE_OPTION)
def resume_users(call: CommandContext) -> None:
    """Resume an interrupted publish that left flagged rows."""
    repair.resume(call.warehouse.active_users, partial(users.report, call.warehouse))


@user.command("rollback", WAREHOUSE_OPTION, DATABASE_OPTION)
def roll_back_users(call: CommandContext) -> None:
    """Roll back an interrupted publish that left flagged rows."""
    repair.roll_back(call.warehouse.active_users)
