"""Compute try-out, capture and save funnel counts from raw events, at every rollup level."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit

from daybook.functions.labels import product_labels
from daybook.functions.totals import sum_if
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import named, explode_feature_values, filter_timely
from daybook.operators.rollups import explode_rollup_levels
from daybook.operators.subtotals import sum_by_keys


class Stages(NamedTuple):
    """The event names under which an app reports the three funnel stages."""

    tryout: str = "tryout"
    capture: str = "capture"
    save: str = "save"


STAGES = Stages()
COUNT_COLUMNS = ("tryout_count", "capture_count", "save_count")
LABEL_COLUMNS = ("country", "os", "feature", "value")
CELL_KEY = ("date", *LABEL_COLUMNS)
STORE_KEY = ("received_date", "date", "e_key", *LABEL_COLUMNS)
PUBLISHED_KEY = (*CELL_KEY, "sku_or_item")


def count_feature_usage(events: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Build feature store rows: timely event counts per received date, event name and cell."""
    usage = explode_feature_values(filter_timely(events), allowlist).withColumn(
        "count", lit(1).cast("long")
    )
    return sum_by_keys(
        usage, STORE_KEY, ["count"], together=["received_date", "feature", "value"]
    )


def aggregate_stage_counts(
    store: DataFrame, keys: Sequence[str], stages: Stages = STAGES
) -> DataFrame:
    """Sum feature store rows into three stage counts per ``keys``; 0 for a stage without rows."""
    aggregations = [
        sum_if(col("e_key") == stage, "count").alias(name)
        for stage, name in zip(stages, COUNT_COLUMNS)
    ]
    return named(store, *stages).groupBy(*keys).agg(*aggregations)


def has_all_stages(counts: Sequence[Column | str] = COUNT_COLUMNS) -> Column:
    """Return whether all three stages occurred."""
    return least(*counts) > 0


def aggregate_cell_counts(store: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Aggregate stage counts for each cell with non-null labels, without normalising the labels."""
    labelled = store.where(col("country").isNotNull() & col("os").isNotNull())
    return aggregate_stage_counts(labelled, CELL_KEY, stages)


def roll_up_cells(cells: DataFrame) -> DataFrame:
    """Roll up the cells that reached all three stages into published rows.

    Labels are normalised only after that filter, so two spellings of a product must each complete
    the funnel before their counts are summed.
    """
    complete_cells = cells.where(has_all_stages()).withColumns(product_labels())
    exploded = explode_rollup_levels(complete_cells, LABEL_COLUMNS)
    return sum_by_keys(
        exploded, PUBLISHED_KEY, COUNT_COLUMNS, together=["date", "value"]
    )


def funnel_counts(store: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Compute the published funnel from feature store rows, using two aggregations and no join."""
    return roll_up_cells(aggregate_cell_counts(store, stages))
