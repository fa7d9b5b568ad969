"""Update the published funnel as changes are committed to the feature store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from daybook.days import DayRange
from daybook.functions.totals import sum_columns
from daybook.jobs import features
from daybook.operators.calendar import distinct_days
from daybook.operators.funnel import CELL_KEY, STAGES, Stages
from daybook.sources.tables import DayPartitionedTable
from daybook.sources.warehouse import Warehouse


def publish_funnel(
    warehouse: Warehouse, checkpoint: str, stages: Stages = STAGES
) -> DataStreamWriter:
    """Stream the feature store's commits from all writers and republish the affected dates.

    Dates are recomputed from the store, so a cell whose third stage arrives much later is published
    with all its earlier counts, and replaying a batch is idempotent.
    """
    store = warehouse.feature_store

    def republish(commits: DataFrame, _: int) -> None:
        min_version, max_version = commits.agg(F.min("number"), F.max("number")).first()
        if min_version is not None:
            features.publish_dates(
                warehouse, _changed_dates(store, min_version - 1, max_version), stages
            )

    writer = store.commits().writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(republish)


def _changed_dates(
    store: DayPartitionedTable, from_version: int, to_version: int
) -> set[date]:
    """Return dates whose cell counts differ between two versions. Compaction changes no counts."""
    removed, added, expired_days = store.difference(from_version, to_version)
    deltas = added.unionByName(removed.withColumn("count", -col("count")))
    changed_cells = (
        deltas.groupBy(*CELL_KEY, "e_key")
        .agg(*sum_columns("count"))
        .where(col("count") != 0)
    )
    possibly_changed_dates = {
        day
        for day_range in DayRange.runs(expired_days)
        for day in day_range.event_dates()
    }
    return distinct_days(changed_cells, "date") | possibly_changed_dates
