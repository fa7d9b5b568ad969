"""General-purpose commands for importing and exporting tables and running reports."""

from daybook.catalog import catalog
from daybook.cli.commands import (
    DATABASE_OPTION,
    WAREHOUSE_OPTION,
    CommandContext,
    CommandGroup,
    day_argument,
    option,
)
from daybook.days import DayRange
from daybook.sources.published import PublishedFiles
from daybook.sources.views import register_views

TABLE_ARG = option(
    "table", choices=["feature_store", "device_store", "event_count", "active_users"]
)
SOURCE_ARG = option("source", help="a Parquet file or folder, partitioned in any way")
TARGET_ARG = option("target", help="a folder that does not exist yet")
KEEP_VERSIONS_OPTION = option(
    "--keep-versions", type=int, default=2, help="how many versions must stay readable"
)
QUERY_ARG = option(
    "name", choices=sorted(catalog()), metavar="NAME", help="one that list shows"
)
TABLES_OPTION = option(
    "--tables", required=True, help="a warehouse, or a folder of <table>.parquet"
)
OUTPUT_OPTION = option(
    "--output", help="a new folder for the result; without it, show some rows"
)
DATE_OVERRIDES_OPTION = option(
    "--set",
    dest="dates",
    action="append",
    default=[],
    nargs=2,
    metavar=("ARGUMENT", "DAY"),
    help="another day for one of its date arguments, such as start, end or cutoff",
)
RECEIVED_OPTION = option(
    "--received",
    dest="received_days",
    type=day_argument,
    nargs=2,
    metavar=("START", "END"),
    help="let a report read only these received days",
)
SCHEMA_ARG = option("schema", help="an existing schema of the session's SQL catalog")

general_commands = CommandGroup()


@general_commands.command(
    "import", TABLE_ARG, SOURCE_ARG, WAREHOUSE_OPTION, DATABASE_OPTION
)
def import_table(call: CommandContext) -> None:
    """Overwrite a table with existing Parquet data."""
    table = getattr(call.warehouse, call.table)
    table.overwrite(call.spark.read.schema(table.schema).parquet(call.source))


@general_commands.command(
    "export", TABLE_ARG, TARGET_ARG, WAREHOUSE_OPTION, DATABASE_OPTION
)
def export_table(call: CommandContext) -> None:
    """Export a table's current rows as plain Parquet."""
    getattr(call.warehouse, call.table).read().write.parquet(call.target)


@general_commands.command("unused", TABLE_ARG, WAREHOUSE_OPTION, KEEP_VERSIONS_OPTION)
def list_unused(call: CommandContext) -> None:
    """Print the directories no longer referenced by a table's latest versions."""
    table = getattr(call.warehouse, call.table)
    file_table = table.table if isinstance(table, PublishedFiles) else table
    for folder in file_table.unused_folders(call.keep_versions):
        print(folder)


@general_commands.command("views", SCHEMA_ARG, WAREHOUSE_OPTION)
def create_views(call: CommandContext) -> None:
    """Register SQL views over the tables' current rows and print the view names."""
    print(*register_views(call.warehouse, call.schema), sep="\n")


@general_commands.command(
    "run",
    QUERY_ARG,
    TABLES_OPTION,
    OUTPUT_OPTION,
    DATE_OVERRIDES_OPTION,
    RECEIVED_OPTION,
)
def run_query(call: CommandContext) -> None:
    """Run a report, a model or a dry run of a job."""
    query_kwargs = dict(call.dates)
    if call.received_days:
        query_kwargs["received"] = DayRange(*call.received_days)
    result_df = catalog()[call.name](call.spark, call.tables, **query_kwargs)
    if call.output:
        result_df.write.parquet(call.output)
    else:
        result_df.show(truncate=False)


@general_commands.command("list")
def list_queries(_: CommandContext) -> None:
    """List the queries available to the run command."""
    for name, query in sorted(catalog().items()):
        print(f"{name:31} {query.__doc__.splitlines()[0]}")
