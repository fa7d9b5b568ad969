"""Expressions that parse the keys and values of an event's map.

A key such as ``hairDye_sku_guid`` identifies a feature and whether its IDs are purchasable
products (SKUs) or shades (items). A value contains one or more IDs delimited by ``^``.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    lit,
    lower,
    rtrim,
    split,
    split_part,
    substring_index,
    upper,
    when,
)

SEPARATOR = "^"
SKU, ITEM = "sku", "item"


def feature_name(key: Column) -> Column:
    """Return the key's first ``_``-delimited token in lowercase."""
    return lower(substring_index(key, "_", 1))


def is_sku_key(key: Column) -> Column:
    """Check whether the key's second ``_``-delimited token is exactly ``sku``."""
    return split_part(key, lit("_"), lit(2)) == SKU


def product_labels() -> dict[str, Column]:
    """Return ``withColumns`` expressions that normalize raw keys and values to published labels."""
    key = col("feature")
    return {
        "sku_or_item": when(is_sku_key(key), SKU).otherwise(ITEM),
        "feature": feature_name(key),
        "value": upper("value"),
    }


def has_product(value: Column) -> Column:
    """Check whether the value contains anything other than separators."""
    return rtrim(value, lit(SEPARATOR)) != ""


def split_value(value: Column) -> Column:
    """Split the value on the separator, keeping empty and duplicate tokens."""
    return _if_multivalued(value, split(value, re.escape(SEPARATOR)))


def distinct_pieces(value: Column) -> Column:
    """Return the distinct tokens that the feature store counts, without normalizing them.

    Trailing empty tokens are dropped and others are kept: ``a^^`` gives ``[a]``, ``^a`` gives
    ``['', a]`` and ``^`` gives null. An empty string gives one empty token.
    """
    tokens = split(rtrim(value, lit(SEPARATOR)), re.escape(SEPARATOR))
    return _if_multivalued(value, when(has_product(value), array_distinct(tokens)))


def product_ids(value: Column) -> Column:
    """Extract the distinct, non-empty product IDs from a value, in uppercase."""
    return array_distinct(array_remove(split(upper(value), re.escape(SEPARATOR)), ""))


def _if_multivalued(value: Column, tokens: Column) -> Column:
    """Skip splitting for single-token values. Most values are, so this halves ingestion cost."""
    return when(~value.contains(SEPARATOR), array(value)).otherwise(tokens)
