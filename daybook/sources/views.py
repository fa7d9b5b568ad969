"""Catalog views that expose the current version of warehouse tables to Spark SQL.

Views store neither data nor file lists. Each query resolves the latest manifest and filters to the
directories it references, so views reflect every commit without needing a refresh.
"""

from dataclasses import fields

from daybook.sources.published import PublishedFiles
from daybook.sources.tables import DayPartitionedTable, ParquetTable
from daybook.sources.warehouse import Warehouse


def register_views(warehouse: Warehouse, schema: str) -> list[str]:
    """Create a view for each Parquet table in an existing SQL ``schema`` and return their names."""
    view_names = []
    for field in fields(warehouse):
        source = getattr(warehouse, field.name)
        table = source.table if isinstance(source, PublishedFiles) else source
        if isinstance(table, ParquetTable):
            view_names.append(f"{schema}.{field.name}")
            create_view(table, view_names[-1])
    return view_names


def create_view(table: ParquetTable, name: str) -> None:
    """Create or replace a view of ``table``, filtering only on partition columns to allow pruning."""
    table.describe_on_disk()
    folder_expr = "concat('write=', write)"
    if isinstance(table, DayPartitionedTable):
        folder_expr = (
            f"concat('write=', write, '/{table.day_column}=', {table.day_column})"
        )
    escaped_path = table.path.replace("`", "``")
    # Manifests are listed before data files, so the latest never references an unlisted directory.
    table.spark.sql(f"""
        CREATE OR REPLACE VIEW {name} AS
        WITH newest AS (SELECT max_by(folders, number) FROM json.`{escaped_path}/versions`)
        SELECT {", ".join(table.schema.names)} FROM parquet.`{escaped_path}/data`
        WHERE array_contains((SELECT * FROM newest), {folder_expr})
        """)
