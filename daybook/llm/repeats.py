"""Remove every substring of a minimum length that occurs more than once in a corpus.

Implements the exact-substring deduplication of Lee et al. (2022) without a global suffix array.
Identical windows have identical anchors, so texts are split into segments and partitioned by
anchor, and each task searches the Burrows-Wheeler transform of a small bucket.

The partitioning does not miss any match. Identical texts and segments are deduplicated before the
shuffle, and segments with a unique anchor are filtered out. If an anchor is skewed by too many
distinct segments, as with boilerplate, they are re-segmented with longer anchors, up to the full
window, so bucket size does not grow with the corpus.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    first,
    octet_length,
    struct,
)

from daybook.llm import anchors
from daybook.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from daybook.llm.burrows_wheeler import find_repeat_starts
from daybook.llm.frames import (
    content,
    digest,
    materialize,
    unnest_columns,
    nest_columns,
)
from daybook.llm.texts import FrequencyEstimator, DistinctTexts
from daybook.operators.skew import skew_safe_join

# ``start`` is the offset into ``owner``, the parent text or segment, which occurs ``copies`` times.
SEGMENT_SCHEMA = "owner binary, copies long, start long, anchor long, bytes binary"
SPANS_TYPE = "array<struct<start: long, stop: long>>"
BUCKET_BYTES = 1 << 18

# Anchor length as a fraction of the window length, for each segmentation pass.
ANCHOR_SHARES = (0.45, 0.8, 0.96, 1.0)


def remove_repeats(
    docs: DataFrame, length: int = 200, anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove from ``text`` every window of ``length`` UTF-8 bytes that occurs more than once.

    Repeats are detected on the original input and all occurrences are removed, including those
    within one document. Adds ``n_bytes`` (the original size), ``n_removed``, ``spans`` (the merged
    byte ranges removed) and the exact ``kept_bytes``. Partial characters are dropped from ``text``.

    Null and short texts are unchanged. Duplicate rows count as repeats, so they are emptied unless
    they are short. Long texts are searched in full. Output columns overwrite existing columns of
    the same name, and empty input gives empty output. An anchor is split once its distinct
    segments total more than ``anchor_bytes``.
    """
    if length < 1:
        raise ValueError("a repeat is at least one byte long")
    nested_df = nest_columns(
        docs, text=col("text").cast("string"), digest=digest(content())
    )
    joined_df = skew_safe_join(
        nested_df,
        materialize(_find_repeated_spans(docs, length, anchor_bytes)),
        ["digest"],
        "left",
    )
    result_schema = f"text string, kept_bytes binary, spans {SPANS_TYPE}"
    cleaned_col = arrow_udf(_remove_spans, result_schema).asNondeterministic()(
        "text", "spans"
    )
    n_bytes = octet_length(content()).cast("long").alias("n_bytes")
    cleaned_df = joined_df.select("row", n_bytes, cleaned_col.alias("cut")).select(
        "row", "n_bytes", "cut.*"
    )
    result_df = cleaned_df.withColumn(
        "n_removed", col("n_bytes") - octet_length("kept_bytes")
    )
    return unnest_columns(
        result_df, "text", "n_bytes", "n_removed", "spans", "kept_bytes"
    )


def _find_repeated_spans(docs: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return the possibly overlapping repeated ``spans`` for each text ``digest`` that has any."""
    texts = DistinctTexts.of(docs)
    anchor_length, *next_anchor_lengths = sorted(
        {max(int(fraction * length), 1) for fraction in ANCHOR_SHARES}
    )
    segments_df = _find_shared_segments(texts, length, anchor_length)
    spans_df = _find_repeats_by_owner(
        segments_df, length, next_anchor_lengths, anchor_bytes
    )
    all_spans_df = spans_df.union(_exact_duplicate_spans(texts.table, length))
    return all_spans_df.groupBy("digest").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )


def _find_repeats_by_owner(
    segments_df: DataFrame,
    length: int,
    next_anchor_lengths: Sequence[int],
    anchor_bytes: int,
) -> DataFrame:
    """Return repeated byte ranges ``start..stop`` by ``digest``, for owners that occur once."""
    segments_df = materialize(segments_df.withColumn("digest", digest(col("bytes"))))
    distinct_df = materialize(
        segments_df.groupBy("anchor", "digest")
        .agg(first("bytes").alias("bytes"), F.sum("copies").alias("copies"))
        .withColumn("n_bytes", F.length("bytes"))
    )
    anchor_sizes_df = distinct_df.groupBy("anchor").agg(
        F.sum("n_bytes").alias("n_bytes")
    )
    hot_anchors_df = materialize(
        anchor_sizes_df.where(col("n_bytes") > anchor_bytes).select("anchor")
    )

    spans_df = _exact_duplicate_spans(distinct_df, length)
    search_df = distinct_df
    if next_anchor_lengths and not hot_anchors_df.isEmpty():
        anchor_length, *remaining_lengths = next_anchor_lengths
        subsegments_df = _resegment(
            distinct_df.join(hot_anchors_df, "anchor", "semi"), length, anchor_length
        )
        spans_df = spans_df.union(
            _find_repeats_by_owner(
                subsegments_df, length, remaining_lengths, anchor_bytes
            )
        )
        search_df = distinct_df.join(hot_anchors_df, "anchor", "anti")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_bucket(bucket, length)
            for bucket in _bucket_by_anchor(batches)
        )

    partitioned_df = search_df.repartition("anchor").sortWithinPartitions("anchor")
    spans_df = spans_df.union(
        partitioned_df.mapInArrow(
            search_partition, "digest binary, start long, stop long"
        )
    )
    locations_df = segments_df.where(col("copies") == 1).withColumnRenamed(
        "start", "base"
    )
    return skew_safe_join(locations_df, spans_df, ["digest"]).selectExpr(
        "owner AS digest", "base + start AS start", "base + stop AS stop"
    )


def _exact_duplicate_spans(distinct_df: DataFrame, length: int) -> DataFrame:
    """Return full-length spans for exact duplicates, which deduplication hides from the search."""
    duplicates_df = distinct_df.where((col("copies") > 1) & (col("n_bytes") >= length))
    return duplicates_df.selectExpr("digest", "0L AS start", "bigint(n_bytes) AS stop")


def _find_shared_segments(
    texts: DistinctTexts, length: int, anchor_length: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""

    def extract_anchor_hashes(column: pa.Array) -> np.ndarray:
        segments = anchors.segments(*flatten_bytes(column), length, anchor_length)
        return np.repeat(segments.anchors, 1 + segments.recurs)

    def select_shared_segments(
        batch: pa.RecordBatch, estimate_frequency: FrequencyEstimator
    ) -> pa.RecordBatch:
        data, offsets = flatten_bytes(batch["text"])
        segments = anchors.segments(data, offsets, length, anchor_length)
        is_shared = estimate_frequency(segments.anchors) > 0
        return _build_segment_batch(
            batch, data, offsets, segments._make(field[is_shared] for field in segments)
        )

    return texts.map_with_counts(
        extract_anchor_hashes, select_shared_segments, SEGMENT_SCHEMA
    )


def _resegment(segments_df: DataFrame, length: int, anchor_length: int) -> DataFrame:
    # Size slices for the worst case, where every window becomes its own segment.
    rows_per_slice = max(64 * BUCKET_BYTES // (anchors.MOST_WINDOWS * length), 1)

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch.slice(start, rows_per_slice)
                for start in range(0, len(batch), rows_per_slice)
            ):
                data, offsets = flatten_bytes(rows["bytes"])
                segments = anchors.segments(data, offsets, length, anchor_length)
                yield _build_segment_batch(rows, data, offsets, segments)

    return segments_df.select("digest", "copies", "bytes").mapInArrow(
        split_segments, SEGMENT_SCHEMA
    )


def _build_segment_batch(
    batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    segments: anchors.Segments,
) -> pa.RecordBatch:
    owner_indices = np.searchsorted(offsets, segments.starts, side="right") - 1
    raw = data.tobytes()
    spans = zip(segments.starts.tolist(), segments.lengths.tolist())
    return pa.record_batch(
        {
            "owner": batch["digest"].take(owner_indices),
            "copies": batch["copies"].take(owner_indices),
            "start": segments.starts - offsets[owner_indices],
            "anchor": segments.anchors.view(np.int64),
            "bytes": pa.array(
                [raw[start : start + size] for start, size in spans], pa.binary()
            ),
        }
    )


def _bucket_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into buckets, keeping each anchor in a single bucket."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchor_starts = run_offsets(buffer["anchor"].to_numpy())[:-1]
        byte_offsets = lengths_to_offsets(pc.binary_length(buffer["bytes"]).to_numpy())[
            anchor_starts
        ]
        boundaries = anchor_starts[
            run_offsets(byte_offsets // BUCKET_BYTES)[:-1]
        ].tolist()
        yield from (
            buffer[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )
        buffer = buffer[boundaries[-1] :]
    if buffer is not None:
        yield buffer


def _find_repeats_in_bucket(bucket: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the byte ranges covered by runs of repeated windows, for segments that occur once."""
    # Skip duplicated segments that share no anchor: they are fully marked and match nothing else.
    segments_per_anchor = np.diff(run_offsets(bucket["anchor"].to_numpy()))
    shares_anchor = np.repeat(segments_per_anchor > 1, segments_per_anchor)
    bucket = bucket.filter(shares_anchor | (bucket["copies"].to_numpy() == 1))

    data, offsets = flatten_bytes(bucket["bytes"])
    segment_indices = offsets_to_row_indices(offsets)
    is_repeat = (
        find_repeat_starts(data, offsets, length)
        & (bucket["copies"].to_numpy() == 1)[segment_indices]
    )
    runs = run_offsets(segment_indices, is_repeat)
    starts, stops = (bounds[is_repeat[runs[:-1]]] for bounds in (runs[:-1], runs[1:]))
    base = offsets[segment_indices[starts]]
    digests = bucket["digest"].take(segment_indices[starts])
    return pa.record_batch(
        {"digest": digests, "start": starts - base, "stop": stops - base + length - 1}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text."""
    flat_spans = spans.flatten()
    bounds = zip(
        flat_spans.field("start").to_pylist(), flat_spans.field("stop").to_pylist()
    )
    span_counts = spans.value_lengths().fill_null(0).to_pylist()
    results = []
    for raw, n_spans in zip(texts.cast(pa.large_binary()).to_pylist(), span_counts):
        merged = []
        for start, stop in sorted(next(bounds) for _ in range(n_spans)):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
            else:
                merged.append((start, stop))
        boundaries = [0, *(offset for span in merged for offset in span), None]
        kept_parts = [
            (raw or b"")[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        text = (
            "".join(part.decode(errors="ignore") for part in kept_parts)
            if merged
            else raw
        )
        results.append((text, b"".join(kept_parts), merged))
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    fields = {
        "text": pa.string(),
        "kept_bytes": pa.binary(),
        "spans": pa.list_(span_type),
    }
    return pa.array(results, pa.struct(fields))
