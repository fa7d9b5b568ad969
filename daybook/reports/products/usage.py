"""Product usage reports, computed from the feature store rather than the raw events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    try_divide,
)

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.dates import MONTHLY, WEEKLY, month_start, explode_periods
from daybook.functions.labels import product_labels
from daybook.functions.totals import sum_columns
from daybook.operators.events import named
from daybook.operators.funnel import (
    CELL_KEY,
    COUNT_COLUMNS,
    LABEL_COLUMNS,
    STAGES,
    Stages,
    aggregate_stage_counts,
)
from daybook.operators.rollups import cube_with_rollup_level
from daybook.operators.skew import skew_safe_join, top_n_per_group
from daybook.sources.exports import Export


def feature_cube_all_cells(store: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Build the daily funnel cube with all rollup levels and no cells filtered out.

    Unlike the published funnel, this keeps cells with a missing stage or label. ``rollup_level``
    distinguishes rollup rows from rows whose label is literally ``All``.
    """
    cells = aggregate_stage_counts(store, CELL_KEY, stages).withColumns(
        product_labels()
    )
    cube = cube_with_rollup_level(
        cells, ["date", "sku_or_item"], LABEL_COLUMNS, sum_columns(*COUNT_COLUMNS)
    )
    return cube.select(*CELL_KEY, "sku_or_item", "rollup_level", *COUNT_COLUMNS)


def feature_conversion_by_period(
    store: DataFrame, stages: Stages = STAGES
) -> DataFrame:
    """Compute each product's weekly and monthly capture and save rates per try-out.

    ``save_index`` is the product's save rate divided by the feature's overall save rate.
    """
    feature_cols = ["duration", "period_start", "feature", "sku_or_item"]
    period_usage = store.withColumns(product_labels()).select(
        "*", explode_periods("date", [WEEKLY, MONTHLY])
    )
    save_rate = try_divide("save_count", "tryout_count")
    feature_rates = aggregate_stage_counts(period_usage, feature_cols, stages).select(
        *feature_cols, save_rate.alias("average")
    )
    return skew_safe_join(
        aggregate_stage_counts(period_usage, [*feature_cols, "value"], stages),
        feature_rates,
        feature_cols,
    ).select(
        *feature_cols,
        "value",
        *COUNT_COLUMNS,
        try_divide("capture_count", "tryout_count").alias("capture_rate"),
        save_rate.alias("save_rate"),
        try_divide(save_rate, "average").alias("save_index"),
    )


def top_products(
    store: DataFrame, top_n: int = 10, stages: Stages = STAGES
) -> DataFrame:
    """Return the most saved products per month, country and feature, with their share of saves."""
    group_cols = ["month_start", "country", "feature", "sku_or_item"]
    product_usage = _monthly_products(store)
    saved_products = aggregate_stage_counts(
        product_usage, [*group_cols, "value"], stages
    ).where(col("save_count") > 0)
    order_by = [desc("save_count"), desc("tryout_count"), "value"]
    save_totals = (
        named(product_usage, stages.save)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("all_saves"))
    )
    return skew_safe_join(
        top_n_per_group(saved_products, group_cols, order_by, top_n),
        save_totals,
        group_cols,
    ).select(
        *group_cols,
        "place",
        "value",
        "save_count",
        "tryout_count",
        (col("save_count") / col("all_saves")).alias("save_share"),
    )


def product_concentration(
    store: DataFrame, percent: int = 80, stages: Stages = STAGES
) -> DataFrame:
    """Measure the concentration of try-outs across products, per month and feature.

    ``core_products`` is the minimum number of products that account for ``percent`` of try-outs.
    ``gini`` is 0 for a uniform distribution and approaches 1 as one product dominates. Both are
    computed from a histogram of try-outs per product to avoid sorting the full catalogue. The
    histogram has fewer than sqrt(2 * total try-outs) rows.
    """
    group_cols = ["month_start", "feature", "sku_or_item"]
    tryouts_per_product = col("each")
    product_count = col("products")
    tryouts = tryouts_per_product * product_count
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(desc("each"))
    scaled_shortfall = (
        F.sum(tryouts).over(group_window) * percent - col("tryouts_ahead") * 100
    )
    core_count = least(
        product_count,
        greatest(ceil(scaled_shortfall / (tryouts_per_product * 100)), lit(0)),
    )
    lower_ranked_count = (
        F.sum(product_count).over(group_window) - product_count - col("products_ahead")
    )
    # Summed over the histogram, this gives the total pairwise absolute difference in try-outs.
    gini_term = (lower_ranked_count - col("products_ahead")).cast("double") * tryouts
    return (
        _monthly_products(named(store, stages.tryout))
        .groupBy(*group_cols, "value")
        .agg(F.sum("count").alias("each"))
        .groupBy(*group_cols, tryouts_per_product)
        .agg(count("*").alias("products"))
        .withColumn("tryouts_ahead", F.sum(tryouts).over(cumulative_window) - tryouts)
        .withColumn(
            "products_ahead",
            F.sum(product_count).over(cumulative_window) - product_count,
        )
        .withColumns({"in_core": core_count, "lead": gini_term})
        .groupBy(*group_cols)
        .agg(
            F.sum(tryouts).alias("tryout_count"),
            F.sum(product_count).alias("products"),
            F.sum("in_core").alias("core_products"),
            (F.sum("lead") / F.sum(product_count) / F.sum(tryouts)).alias("gini"),
        )
    )


def _monthly_products(store: DataFrame) -> DataFrame:
    """Filter to rows with a product id and add the published labels and ``month_start``."""
    derived_cols = {**product_labels(), "month_start": month_start("date")}
    return store.where(col("value") != "").withColumns(derived_cols)


def run_feature_cube_all_cells(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the daily funnel cube, including incomplete and unlabelled cells."""
    return feature_cube_all_cells(Export(spark, folder, received).feature_store())


def run_feature_conversion_by_period(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report weekly and monthly capture and save rates per product."""
    return feature_conversion_by_period(Export(spark, folder, received).feature_store())


def run_top_products(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the ten most saved products per month, country and feature."""
    return top_products(Export(spark, folder, received).feature_store())


def run_product_concentration(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the concentration of each feature's monthly try-outs across products."""
    return product_concentration(Export(spark, folder, received).feature_store())
