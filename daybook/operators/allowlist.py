"""The allowlist of map keys that identify features. Other keys in an event's map are ignored."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, map_filter

# The keys are app configuration, not data, and are embedded in the query plan as literals.
MAX_KEYS = 100_000


@dataclass(frozen=True)
class Allowlist:
    """Selects feature entries from ``e_segment_map`` by exact key match."""

    keys: tuple[str, ...]

    @classmethod
    def of(cls, keys: Iterable[str]) -> Allowlist:
        """Create an allowlist from the given keys, deduplicated and sorted."""
        return cls(tuple(sorted(set(keys))))

    @classmethod
    def from_table(cls, keys_df: DataFrame) -> Allowlist:
        """Create an allowlist from a ``feature_key`` column. Raise if it exceeds ``MAX_KEYS``."""
        rows = keys_df.select("feature_key").dropna().take(MAX_KEYS + 1)
        if len(rows) > MAX_KEYS:
            raise ValueError(
                f"a table of over {MAX_KEYS} rows cannot be the list of feature keys"
            )
        return cls.of(key for (key,) in rows)

    def entries(self, events: DataFrame) -> DataFrame:
        """Explode allowlisted entries with non-null values into ``feature`` and ``value`` rows."""
        entries = events.select("*", explode("e_segment_map").alias("feature", "value"))
        is_allowed = col("feature").isin(*self.keys)
        return entries.drop("e_segment_map").where(
            col("value").isNotNull() & is_allowed
        )

    def with_feature_map(self, events: DataFrame) -> DataFrame:
        """Add ``feature_map``, each event's map filtered to the allowlisted keys."""
        feature_map = map_filter("e_segment_map", lambda key, _: key.isin(*self.keys))
        return events.withColumn("feature_map", feature_map)
