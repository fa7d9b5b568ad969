"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017). The shingle hash space is range-partitioned into fragments, and each set is split into one
segment per fragment. A pair's overlap is computed per fragment and then summed.

Four optimizations prune candidate pairs without introducing false negatives:

- Identical texts are deduplicated, and shingles unique to one text are stored only as a count.
- Matching sets must share one of their rarest shingles, with enough shingles after it to reach the
  threshold (the prefix and positional filters of Xiao et al., 2008). Boilerplate is too frequent to
  appear in a prefix.
- The Hamming distance between two parity bitmaps is a lower bound on the size of the sets'
  symmetric difference.
- When computing components, texts that share a rare shingle are first compared with two hub texts,
  and then with their best candidate in each other group. Pairs that are already connected are never
  generated, so the number of verified pairs is roughly linear in the size of a near-duplicate group.

Shingles are compared by their 51-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daybook.llm.arrays import (
    SLICE_ROWS,
    to_list_array,
    mix,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from daybook.llm.frames import (
    content,
    digest,
    document_key,
    materialize,
    unnest_columns,
    nest_columns,
)
from daybook.llm.texts import FrequencyEstimator, DistinctTexts
from daybook.llm.words import shingle_hashes, split_on_space
from daybook.operators.graphs import connected_components
from daybook.operators.skew import skew_safe_join

HASH_BITS = 63 - (SLICE_ROWS - 1).bit_length()
BITMAP_WORDS = 8
SET_SCHEMA = (
    "text_id long, n_shingles long, n_shared long, prefix array<long>, bitmap array<long>, "
    "segments array<array<long>>"
)
CELL_KEY = ["shingle", "size", "rest", "group"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``width``-word shingles is >= ``threshold``."""

    width: int = 5
    threshold: float = 0.8
    fragments: int = 8

    def __post_init__(self):
        if (
            self.width < 1
            or not 1 <= self.fragments <= 4096
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "needs width >= 1, 1 <= fragments <= 4096 and 0 < threshold <= 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, which avoids rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        numerator, denominator = self.ratio
        return overlap * denominator >= (size + other_size - overlap) * numerator


class JaccardJoin:
    """Similarity self-join over ``docs``, with shingle sets materialized once in shared storage.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the
    shingle width becomes a single shingle. A null or blank text has an empty set and matches
    nothing, including other blank texts. Long texts are not truncated, and the threshold is
    inclusive. Other columns are ignored, and empty input produces no components.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()):
        self._docs, self._similarity = docs, config
        texts = DistinctTexts.of(docs)
        self._texts = texts.table.select("text_id", "digest", "first_id", "copies")
        self._sets = materialize(
            texts.map_with_counts(
                lambda column: _rehash_shingles(
                    _build_shingle_sets(column, config.width)[1]
                ),
                lambda batch, estimator: _build_set_signatures(
                    batch, estimator, config
                ),
                SET_SCHEMA,
            )
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts as ``doc_id``, ``other_id``, ``similarity``.

        Each text is identified by the minimum id among its exact duplicates (``copy_of`` in
        :meth:`components`). Unlike computing components, the output is quadratic in the size of a
        near-duplicate group.
        """
        matches = self._verified(
            _distinct_pairs(self._all_partners(self._entries(roots=None)))
        )
        ids = self._texts.select("text_id", "first_id")
        matches = matches.join(ids.toDF("a", "a_id"), "a").join(
            ids.toDF("b", "b_id"), "b"
        )
        pair_ids = sort_array(array("a_id", "b_id"))
        return matches.select(
            pair_ids[0].alias("doc_id"), pair_ids[1].alias("other_id"), "similarity"
        )

    def components(self) -> DataFrame:
        """Assign each input row to a connected component.

        Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``copy_of``.
        ``component_id`` is the minimum id in the component, and is null only if all its ids are
        null. Duplicate rows are preserved, and each counts toward the component size.
        """
        members = materialize(self._members())
        group_stats = members.groupBy("group").agg(
            F.min("first_id").alias("least_id"), F.sum("copies").alias("rows")
        )
        doc_digests = self._docs.select("doc_id", digest(content()).alias("digest"))
        is_blank = col("n_shingles") == 0
        return skew_safe_join(
            doc_digests, skew_safe_join(members, group_stats, ["group"]), ["digest"]
        ).select(
            "doc_id",
            "n_shingles",
            when(is_blank, col("doc_id"))
            .otherwise(col("least_id"))
            .alias("component_id"),
            when(is_blank, 1).otherwise(col("rows")).alias("component_size"),
            col("first_id").alias("copy_of"),
        )

    def representatives(self) -> DataFrame:
        """Return the original row with the minimum id in each component, ordering nulls last.

        Rows with blank text are deduplicated only by id and text.
        """
        members = materialize(self._members())
        key = struct(col("first_id").alias("doc_id"), "digest")
        min_key = min_by(key, struct(col("first_id").isNull(), key)).alias("document")
        canonical_keys = (
            members.groupBy("group").agg(min_key).withColumn("is_first", lit(True))
        )
        nested = nest_columns(
            self._docs, document=document_key(), is_blank=~content().rlike(r"\S")
        )
        selected = nested.join(canonical_keys, "document", "left").where(
            col("is_first") | col("is_blank")
        )
        dedup_window = Window.partitionBy("document").orderBy(
            xxhash64(col("row").cast("string"))
        )
        return unnest_columns(
            selected.withColumn("twin", row_number().over(dedup_window)).where(
                "twin = 1"
            )
        )

    def _members(self) -> DataFrame:
        """Return each distinct text with its ``n_shingles`` and component label (``group``)."""
        texts_with_sizes = self._texts.join(
            self._sets.select("text_id", "n_shingles"), "text_id"
        )
        return _with_groups(texts_with_sizes, self._roots())

    def _roots(self) -> DataFrame | None:
        """Merge components using progressively broader searches, the last of which is exhaustive."""
        roots = None
        for find_candidates in (
            self._hub_partners,
            self._likeliest_partners,
            self._all_partners,
        ):
            candidates = materialize(
                _distinct_pairs(find_candidates(self._entries(roots)))
            )
            if not candidates.isEmpty():
                edges = self._verified(candidates).select("a", "b")
                roots = connected_components(
                    edges if roots is None else edges.union(roots)
                )
        return roots

    def _entries(self, roots: DataFrame | None) -> DataFrame:
        """Explode prefixes into one row per ``shingle``; ``rest`` is the suffix length including it."""
        sets = _with_groups(self._sets.where(F.size("prefix") > 0), roots)
        exploded = sets.select("*", posexplode("prefix").alias("place", "shingle"))
        size_cols = {"size": col("n_shingles"), "rest": col("n_shared") - col("place")}
        return exploded.withColumns(size_cols).select(
            "text_id", "n_shared", "bitmap", *CELL_KEY
        )

    def _hosts(self, entries: DataFrame) -> DataFrame:
        """Return the index side (``host``) of the candidate join, which ``guest`` entries probe.

        These entries can be the first shingle shared with a matching set of equal or greater size.
        """
        return entries.where(
            self._similarity.links(col("rest"), col("size"), col("size"))
        )

    def _hub_partners(self, entries: DataFrame) -> DataFrame:
        """Pair each ``guest`` with two hubs per shingle: the most typical host and a random one."""
        sort_keys = struct(col("rest") / col("size"), "text_id"), xxhash64("text_id")
        hub_entries = array(
            *[max_by(struct(*entries.columns), key) for key in sort_keys]
        )
        hubs = (
            self._hosts(entries)
            .groupBy("shingle")
            .agg(explode(hub_entries).alias("host"))
        )
        joined = skew_safe_join(_pack_as_struct(entries, "guest"), hubs, ["shingle"])
        return joined.where(
            self._positions_fit() & self._reaches(_overlap_upper_bound())
        )

    def _likeliest_partners(self, entries: DataFrame) -> DataFrame:
        """Pair each ``guest`` with the top ``host`` in each other group by estimated similarity."""
        sort_key = struct(
            _overlap_upper_bound() / expr("guest.size + host.size"), "host.text_id"
        )
        probe_key = struct("guest.text_id").alias("guest")
        index_key = struct("host.text_id")
        by_group = self._all_partners(entries).groupBy(probe_key, "host.group")
        return by_group.agg(max_by(index_key, sort_key).alias("host"))

    def _all_partners(self, entries: DataFrame) -> DataFrame:
        """Pair each ``guest`` with every ``host`` in another group that passes all filters.

        Joining on distinct ``CELL_KEY`` values first avoids enumerating pairs within a group.
        """
        index_entries = self._hosts(entries)
        cells = _pack_as_struct(index_entries.select(*CELL_KEY).distinct(), "host")
        joined = _pack_as_struct(entries, "guest").join(cells, "shingle")
        matched_cells = joined.where(
            self._positions_fit() & expr("host.size <= guest.size")
        )
        cell_members = index_entries.select(*CELL_KEY, struct("*").alias("host"))
        candidates = matched_cells.select("guest", "host.*").join(
            cell_members, CELL_KEY
        )
        return candidates.where(self._reaches(_overlap_upper_bound()))

    def _positions_fit(self) -> Column:
        max_overlap = least("guest.rest", "host.rest")
        return self._reaches(max_overlap) & (col("guest.group") != col("host.group"))

    def _reaches(self, overlap: Column) -> Column:
        return self._similarity.links(overlap, col("guest.size"), col("host.size"))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return candidate pairs (``a``, ``b``) whose summed fragment overlaps meet the threshold."""
        exploded = self._sets.select(
            "*", posexplode("segments").alias("fragment", "segment")
        )
        segments = exploded.where(F.size("segment") > 0).select(
            "text_id", "fragment", "n_shingles", "segment"
        )
        joined = candidates.join(
            segments.toDF("a", "fragment", "a_size", "a_segment"), "a"
        ).join(segments.toDF("b", "fragment", "b_size", "b_segment"), ["b", "fragment"])
        fragment_overlap = F.size(array_intersect("a_segment", "b_segment"))
        pair_overlaps = joined.groupBy("a", "b", "a_size", "b_size").agg(
            F.sum(fragment_overlap).alias("overlap")
        )
        overlap = col("overlap")
        a_size = col("a_size")
        b_size = col("b_size")
        matches = pair_overlaps.where(self._similarity.links(overlap, a_size, b_size))
        return matches.select(
            "a", "b", (overlap / (a_size + b_size - overlap)).alias("similarity")
        )


def _with_groups(texts: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return texts.withColumn("group", col("text_id"))
    joined = texts.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
    return joined.withColumn("group", coalesce("root", "text_id")).drop("root")


def _pack_as_struct(entries: DataFrame, name: str) -> DataFrame:
    return entries.select("shingle", struct("*").alias(name))


def _overlap_upper_bound() -> Column:
    """Compute an upper bound on the overlap of ``guest`` and ``host`` from their bitmaps."""
    bit_counts = (
        f"bit_count(guest.bitmap[{n}] ^ host.bitmap[{n}])" for n in range(BITMAP_WORDS)
    )
    return expr(f"(guest.n_shared + host.n_shared - ({' + '.join(bit_counts)})) div 2")


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    id_cols = "guest.text_id", "host.text_id"
    return candidates.select(
        least(*id_cols).alias("a"), greatest(*id_cols).alias("b")
    ).distinct()


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's distinct (row index, shingle hash) pairs, sorted, as two parallel arrays."""
    hashes, offsets = shingle_hashes(split_on_space(pc.ascii_lower(texts)), width)
    packed_keys = np.sort(
        offsets_to_row_indices(offsets) << HASH_BITS
        | (hashes >> 64 - HASH_BITS).view(np.int64)
    )
    packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
    return packed_keys >> HASH_BITS, packed_keys & (1 << HASH_BITS) - 1


def _rehash_shingles(shingles: np.ndarray) -> np.ndarray:
    return mix(shingles.view(np.uint64))


def _build_set_signatures(
    batch: pa.RecordBatch, estimator: FrequencyEstimator, config: SimilarityConfig
) -> pa.RecordBatch:
    """Compute each set's sizes, plus its prefix, bitmap and segments if it can meet the threshold."""
    row_indices, shingles = _build_shingle_sets(batch["text"], config.width)
    freq_levels = estimator(_rehash_shingles(shingles))
    n_shingles = np.bincount(row_indices, minlength=len(batch))
    n_shared = np.bincount(row_indices[freq_levels > 0], minlength=len(batch))
    numerator, denominator = config.ratio
    min_overlap = np.maximum(-(-n_shingles * numerator // denominator), 1)
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)

    mask = (freq_levels > 0) & (prefix_lengths > 0)[row_indices]
    row_indices = row_indices[mask]
    shingles = shingles[mask]
    freq_levels = freq_levels[mask]
    freq_order = stable_argsort(row_indices << 8 | freq_levels)
    prefix_indices = freq_order[
        concat_ranges(
            np.searchsorted(row_indices, np.arange(len(batch))), prefix_lengths
        )
    ]

    bitmap_offsets = lengths_to_offsets(BITMAP_WORDS * (prefix_lengths > 0))
    bitmaps = np.zeros(bitmap_offsets[-1], np.int64)
    bit_indices = shingles % (64 * BITMAP_WORDS)
    np.bitwise_xor.at(
        bitmaps, bitmap_offsets[row_indices] + bit_indices // 64, 1 << bit_indices % 64
    )

    segment_offsets = lengths_to_offsets(config.fragments * (prefix_lengths > 0))
    segment_indices = segment_offsets[row_indices] + (
        shingles * config.fragments >> HASH_BITS
    )
    segments = to_list_array(
        shingles, np.searchsorted(segment_indices, np.arange(segment_offsets[-1] + 1))
    )
    return pa.record_batch(
        {
            "text_id": batch["text_id"],
            "n_shingles": n_shingles,
            "n_shared": n_shared,
            "prefix": to_list_array(
                shingles[prefix_indices], lengths_to_offsets(prefix_lengths)
            ),
            "bitmap": to_list_array(bitmaps, bitmap_offsets),
            "segments": to_list_array(segments, segment_offsets),
        }
    )
