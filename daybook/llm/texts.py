"""Deduplicate a corpus's texts and estimate the global frequency of hashes extracted from them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    monotonically_increasing_id,
    octet_length,
)

from daybook.llm.arrays import SLICE_BYTES, SLICE_ROWS, run_offsets, slices
from daybook.llm.exchange import PACKET_SCHEMA, Hop, to_range_keys
from daybook.llm.frames import content, digest, materialize

CORPUS_BYTES_PER_RANGE = 6 << 20

# Maps 64-bit hashes to a frequency level: 0 if unique, otherwise the bit length of their count.
FrequencyEstimator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DistinctTexts:
    """Deduplicated texts materialized in the shared directory, with their row and byte counts.

    Each row has a ``text``, its ``digest``, ``n_bytes``, a unique ``text_id``, its occurrence count
    as ``copies``, and its minimum ``doc_id`` as ``first_id``.
    """

    table: DataFrame
    n_texts: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "DistinctTexts":
        """Deduplicate texts. Map-side aggregation keeps a frequent text from becoming a hot key."""
        by_digest = docs.select("doc_id", content().alias("text")).groupBy(
            digest(col("text")).alias("digest")
        )
        distinct_df = by_digest.agg(
            first("text").alias("text"),
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
        )
        derived_cols = {
            "n_bytes": octet_length("text"),
            "text_id": monotonically_increasing_id(),
        }
        texts_df = materialize(distinct_df.withColumns(derived_cols))
        n_texts, n_bytes = texts_df.agg(count("*"), F.sum("n_bytes")).first()
        return cls(texts_df, n_texts, n_bytes or 0)

    def map_with_counts(
        self,
        extract_hashes: Callable[[pa.Array], np.ndarray],
        map_batch: Callable[[pa.RecordBatch, FrequencyEstimator], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Count hashes across all texts, then call ``map_batch`` per batch with their frequencies.

        Hashes come from ``extract_hashes`` and are truncated for the shuffle. Collisions inflate
        about one estimate in 4,000, but frequencies are never underestimated, and equal hashes
        always get the same estimate.
        """
        n_ranges = self.n_bytes // CORPUS_BYTES_PER_RANGE + 1
        hop = Hop.first(n_ranges)
        # Texts are ordered by digest, so blocks with equal row counts have similar byte sizes.
        rows_per_block = min(
            SLICE_BYTES * self.n_texts // max(self.n_bytes, 1) + 1, SLICE_ROWS
        )
        block_id = expr(f"text_id div {rows_per_block}").alias("block")

        def request_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(_split_blocks(batches)):
                keys = to_range_keys(extract_hashes(batch["text"]), n_ranges)
                yield hop.ask(batch["block"][0].as_py(), keys)

        def process_block(texts: pa.Table, responses: pa.Table) -> pa.Table:
            lookup_levels = hop.levels(responses)

            def estimate_frequency(hashes: np.ndarray) -> np.ndarray:
                return lookup_levels(to_range_keys(hashes, n_ranges))

            batches = slices(texts.combine_chunks().to_batches())
            return pa.Table.from_batches(
                [map_batch(batch, estimate_frequency) for batch in batches]
            )

        responses_df = hop.answer(
            self.table.select(block_id, "text").mapInArrow(
                request_counts, PACKET_SCHEMA
            )
        )
        by_block = self.table.select(
            block_id, "text_id", "digest", "copies", "text"
        ).groupBy("block")
        return by_block.cogroup(responses_df.groupBy("sender")).applyInArrow(
            process_block, schema
        )


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = run_offsets(batch["block"].to_numpy()).tolist()
        yield from (batch[start:stop] for start, stop in zip(offsets, offsets[1:]))
