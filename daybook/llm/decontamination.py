"""Detect benchmark items in a corpus, even when their numbers, units and names were changed.

Both sides are converted to templates and joined on their window hashes. Matches with the same
offset between item and document form a passage. A passage with consistent slot substitutions (e.g.
every ``Mia`` replaced by ``Omar``) is a re-parameterised copy of the item. In any other passage,
only verbatim window matches count.

A Bloom filter drops nearly all corpus windows before the join, so little more than the true matches
is shuffled. The benchmark is never collected to the driver and may be of any size. Boilerplate
phrases shared by many items and documents do not cause a many-to-many join explosion.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    flatten,
    inline,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from daybook.llm.arrays import slices
from daybook.llm.bloom import BloomFilter
from daybook.llm.frames import (
    content,
    digest,
    document_key,
    materialize,
    share,
    unnest_columns,
    nest_columns,
)
from daybook.llm.templates import NAME, WORD, Templates
from daybook.operators.skew import skew_safe_join

WINDOW_SCHEMA = (
    "template long, start long, n_tokens long, values array<long>, kinds array<byte>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds. An item leaks if matches cover ``least_tokens`` or ``least_share`` of it.

    Items shorter than ``window`` must match in full, and those below ``shortest_item`` are ignored.
    A window that occurs more than ``stock_after`` times in the benchmark is treated as boilerplate.
    This affects the join strategy, but never the result.
    """

    window: int = 8
    shortest_item: int = 5
    least_tokens: int = 13
    least_share: float = 0.6
    stock_after: int = 8

    def needed(self, n_tokens: Column) -> Column:
        """Return the minimum number of matched tokens for an item of length ``n_tokens``."""
        # Round first, as floating-point error puts products like 0.28 * 25 just above an integer.
        required_tokens = ceil(F.round(n_tokens * self.least_share, 9))
        return least(required_tokens, lit(self.least_tokens))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``document`` (id and text digest) and leaked ``item_id``.

    ``matched_tokens`` and ``coverage`` measure how much of the item matched. ``reparameterised`` is
    true if any slot was changed. Null and empty texts never match, and duplicate rows count once.
    """
    # A window without names hashes the same in both template variants, so the join returns it twice.
    matches = find_matching_windows(docs, benchmark, config).select(
        "document",
        "item",
        "n_tokens",
        (col("found_start") - col("start")).alias("shift"),
        (col("found_values") == col("values")).alias("verbatim"),
        _token_positions(col("start")).alias("places"),
        _slot_bindings().alias("slots"),
    )
    passages = matches.groupBy("document", "item", "n_tokens", "shift").agg(
        _collect_array_union(col("slots")).alias("slots"),
        _collect_array_union(col("places")).alias("places"),
        _collect_array_union(when(col("verbatim"), col("places"))).alias(
            "verbatim_places"
        ),
    )
    is_consistent = _is_consistent(col("slots"))
    positions = when(is_consistent, col("places")).otherwise(col("verbatim_places"))
    is_changed = is_consistent & exists(
        "slots", lambda slot: slot["old"] != slot["new"]
    )
    pairs = passages.groupBy("document", "item", "n_tokens").agg(
        size(_collect_array_union(positions)).alias("matched_tokens"),
        bool_or(is_changed).alias("reparameterised"),
    )
    matched_tokens = col("matched_tokens")
    coverage = col("matched_tokens") / col("n_tokens")
    return pairs.where(matched_tokens >= config.needed(col("n_tokens"))).select(
        "document",
        "item.item_id",
        matched_tokens,
        coverage.alias("coverage"),
        "reparameterised",
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and details of the highest-coverage item to every row.

    The details are ``item_id``, ``coverage`` and ``reparameterised`` (null, 0 and false for clean
    rows). Ties are broken by the lowest item id. Null and empty texts are clean, as are all rows if
    the benchmark is empty. Long texts are not truncated, duplicate rows are each flagged, and output
    columns overwrite existing columns of the same name.
    """
    best_match = F.min(
        struct(-col("coverage"), "item_id", "coverage", "reparameterised")
    )
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy("document")
    summary = leaks_by_doc.agg(count("*").alias("n_items"), best_match.alias("best"))
    match_cols = ("item_id", "coverage", "reparameterised")
    contaminated = materialize(
        summary.select("document", "n_items", *[f"best.{name}" for name in match_cols])
    )
    flagged = (
        nest_columns(docs, document=document_key())
        .join(contaminated, "document", "left")
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
        .withColumn("contaminated", col("n_items") > 0)
    )
    return unnest_columns(flagged, "contaminated", "n_items", *match_cols)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that leak a benchmark item and return the rest unchanged."""
    contaminated = materialize(find_leaks(docs, benchmark, config).select("document"))
    return unnest_columns(
        nest_columns(docs, document=document_key()).join(
            contaminated, "document", "left_anti"
        )
    )


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each ``item`` window to its matches in every candidate ``document``.

    Rare windows are joined directly. Boilerplate windows are joined only for candidate pairs, which
    share a rare window or enough boilerplate to reach the threshold. No other pair can be a leak.
    """
    item_windows = materialize(_extract_item_windows(benchmark, config))
    widths = [
        width for (width,) in item_windows.select(size("values")).distinct().collect()
    ]
    bloom = share(docs.sparkSession, BloomFilter.of(item_windows, "template"))
    texts = docs.select(document_key().alias("owner"), content().alias("text"))
    doc_windows = materialize(
        _extract_windows(
            texts, widths, lambda hashes: bloom.value.passing(hashes)
        ).selectExpr(
            "owner AS document",
            "template",
            "start AS found_start",
            "values AS found_values",
        )
    )

    rare_matches = item_windows.where("NOT is_stock").join(doc_windows, "template")
    boilerplate = item_windows.where("is_stock")
    pairs = rare_matches.select("document", "item").union(
        _find_boilerplate_pairs(boilerplate, doc_windows, config)
    )
    boilerplate_matches = (
        pairs.distinct()
        .join(boilerplate, "item")
        .join(doc_windows, ["document", "template"])
    )
    return rare_matches.unionByName(boilerplate_matches)


def _find_boilerplate_pairs(
    boilerplate: DataFrame, doc_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``document`` and ``item`` pairs whose shared boilerplate reaches the threshold.

    An item's ``frame`` is a signature of its boilerplate windows with the gaps between them removed.
    Each signature is checked once, so a document that fails the check is never joined to its items.
    """
    by_item = Window.partitionBy("item").orderBy("start", "template")
    step = least(col("start") - lag("start").over(by_item), size("values"))
    compacted = boilerplate.withColumn("step", step).withColumn(
        "start", F.sum("step").over(by_item)
    )
    window = struct("template", _token_positions(col("start")).alias("places"))
    signatures = materialize(
        compacted.groupBy("item", config.needed(col("n_tokens")).alias("needed"))
        .agg(sort_array(collect_list(window)).alias("windows"))
        .withColumn("frame", digest(to_json(struct("needed", "windows"))))
    )
    signature_windows = signatures.select(
        "frame", "needed", inline("windows")
    ).distinct()
    matches = signature_windows.join(
        doc_windows.select("document", "template").distinct(), "template"
    )
    n_covered = size(_collect_array_union(col("places"))).alias("covered")
    candidates = (
        matches.groupBy("document", "frame", "needed")
        .agg(n_covered)
        .where("covered >= needed")
    )
    return candidates.join(signatures.select("frame", "item"), "frame").select(
        "document", "item"
    )


def _extract_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract benchmark windows, skipping slot-heavy ones that would match any numeric table."""
    item = struct("item_id", xxhash64(content()).alias("wording"))
    texts = benchmark.select(item.alias("owner"), content().alias("text")).distinct()
    widths = range(min(config.shortest_item, config.window), config.window + 1)
    windows = _extract_windows(texts, widths, lambda hashes: np.arange(len(hashes)))

    width = size("kinds")
    names_as_words = col("names_as_words")
    literals = F.filter(
        "kinds", lambda kind: (kind == WORD) | ((kind == NAME) & names_as_words)
    )
    is_selective = (width == least("n_tokens", lit(config.window))) & (
        2 * size(literals) >= width
    )
    item_windows = materialize(
        windows.where(is_selective).drop("names_as_words").distinct()
    )
    template_flags = item_windows.groupBy("template").agg(
        (count("*") > config.stock_after).alias("is_stock")
    )
    return skew_safe_join(item_windows, template_flags, ["template"]).withColumnRenamed(
        "owner", "item"
    )


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract windows from each ``owner``'s ``text``, filtered by template hash with ``select_indices``."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            templates = Templates.of(batch["text"])
            for width in widths:
                for variant, hashes in enumerate(templates.window_hashes(width)):
                    windows = templates.windows(select_indices(hashes), hashes, width)
                    with_owner = windows.set_column(
                        0, "owner", batch["owner"].take(windows["text"])
                    )
                    names_as_words = pa.array(np.full(len(windows), bool(variant)))
                    yield with_owner.append_column("names_as_words", names_as_words)

    fields = StructType.fromDDL(f"{WINDOW_SCHEMA}, names_as_words boolean").fields
    return texts.mapInArrow(
        extract_batches, StructType([texts.schema["owner"], *fields])
    )


def _token_positions(start: Column) -> Column:
    return sequence(start, start + size("values") - 1)


def _slot_bindings() -> Column:
    """Return the ``kind``, item value and document value of each slot in a matched window."""
    tokens = arrays_zip(
        col("kinds").alias("kind"),
        col("values").alias("old"),
        col("found_values").alias("new"),
    )
    return F.filter(tokens, lambda token: token["kind"] != WORD)


def _is_consistent(slots: Column) -> Column:
    """Check that each value has a single replacement and that distinct names stay distinct."""
    names = F.filter(slots, lambda slot: slot["kind"] == NAME)
    is_single_valued = size(array_distinct(slots["old"])) == size(slots)
    return is_single_valued & (size(array_distinct(names["new"])) == size(names))


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
