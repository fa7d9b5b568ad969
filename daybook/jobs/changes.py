"""Publish the funnel as inserts, updates and deletes to show what late-arriving data changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from daybook.days import DayRange
from daybook.functions.dates import is_in_days
from daybook.operators.calendar import distinct_days
from daybook.operators.funnel import COUNT_COLUMNS, LABEL_COLUMNS, PUBLISHED_KEY
from daybook.schemas import DATE, LONG, TEXT, columns
from daybook.sources.published import mark_current, is_soft_deleted
from daybook.sources.tables import DayPartitionedTable, UnpartitionedTable

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

CHANGES_SCHEMA = columns(
    date=DATE,
    **dict.fromkeys(LABEL_COLUMNS, TEXT),
    sku_or_item=TEXT,
    change_type=TEXT,
    old_rows=LONG,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
)


def changes_table(spark: SparkSession, path: str) -> UnpartitionedTable:
    """Return the change log of the latest merge. Earlier table versions hold earlier merges."""
    return UnpartitionedTable(spark, path, CHANGES_SCHEMA)


def compute_change_set(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff ``old`` against ``new`` and return one row per changed key, with the new counts.

    Keys must be unique in ``new``. A key that is duplicated in ``old`` is an update even if its
    totals match, because its rows must be merged into one.
    """
    counts = struct(*COUNT_COLUMNS)
    combined = old.select(*PUBLISHED_KEY, counts.alias("old")).unionByName(
        new.select(*PUBLISHED_KEY, counts.alias("new")), allowMissingColumns=True
    )
    compared = combined.groupBy(*PUBLISHED_KEY).agg(
        count("old").alias("old_rows"),
        count("new").alias("new_rows"),
        struct(*[F.sum(f"old.{name}").alias(name) for name in COUNT_COLUMNS]).alias(
            "old"
        ),
        *[F.sum(f"new.{name}").alias(name) for name in COUNT_COLUMNS],
    )
    change_type = (
        when(col("old_rows") == 0, INSERT)
        .when(col("new_rows") == 0, DELETE)
        .when((col("old_rows") > 1) | (col("old") != counts), UPDATE)
    )
    changes = compared.withColumn("change_type", change_type).where(
        col("change_type").isNotNull()
    )
    return changes.select(*CHANGES_SCHEMA.names)


def apply_changes(
    published: DayPartitionedTable, changes: DataFrame, window: DayRange
) -> None:
    """Apply a change set and purge soft-deleted rows from ``window`` in one commit.

    Only the affected date partitions are rewritten.
    """
    dates = distinct_days(changes, "date")
    current = published.read(dates).where(~is_soft_deleted())
    unchanged = current.join(changes, list(PUBLISHED_KEY), "left_anti")
    upserts = changes.where(col("change_type") != DELETE).select(
        *PUBLISHED_KEY, *COUNT_COLUMNS
    )
    predicates = [is_in_days("date", dates), window.covers("date") & is_soft_deleted()]
    published.replace_where(predicates, unchanged.unionByName(mark_current(upserts)))


def merge(
    published: DayPartitionedTable,
    new: DataFrame,
    window: DayRange,
    change_log: UnpartitionedTable,
) -> None:
    """Sync the ``window`` of a published table with ``new``, writing the change log first."""
    change_log.overwrite(
        compute_change_set(published.read(window).where(~is_soft_deleted()), new)
    )
    apply_changes(published, change_log.read(), window)
