"""Pack documents, in order, into training sequences, preferring document and sentence boundaries.

The corpus is treated as one token stream ordered by ``doc_id``. Dynamic programming selects the cut
points that minimize total padding plus a penalty for each cut inside a document. The stream is
partitioned at document boundaries into chunks (the ``stretch`` column) of about a million tokens,
which are planned in parallel. Planning uses only lengths and boundaries, so token ids are shuffled
once.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from daybook.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    slices,
)
from daybook.llm.frames import content, materialize, share, with_prefix_sum
from daybook.llm.vocabulary import Vocabulary
from daybook.session import changed_settings

# Each batch of texts is buffered several times: in the Parquet reader, off-heap in Arrow and the
# socket buffer, and in the Python worker. Spark's default batch sizes assume small rows.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}

ENCODED_SCHEMA = "doc_id long, doc_tokens long, sentence_ends array<int>, ids binary"
PLAN_SCHEMA = (
    "stretch long, sequences long, row long, "
    "pieces array<struct<start: long, length: long, sequence: long, offset: long>>"
)
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. A penalty is the number of padding tokens a cut must save.

    A document may be cut after any sentence, and after every ``step`` tokens inside a sentence.
    """

    capacity: int = 2048
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 96
    step: int = 64
    stretch_tokens: int = 1 << 20

    def __post_init__(self):
        if not 1 <= self.step <= self.capacity <= self.stretch_tokens:
            raise ValueError("a layout needs 1 <= step <= capacity <= stretch_tokens")


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece.

    A piece contains ``length`` token ``ids`` (little-endian 32-bit integers) beginning at ``start``
    in a document of ``doc_tokens`` tokens, including the trailing ``eos_id``. It is placed at
    ``offset`` in sequence ``sequence_id``; both are zero-based, have no gaps and are independent of
    input partitioning.

    A null or empty text is encoded as just ``eos_id``, and long texts span multiple sequences. Null
    document ids sort first, ties are broken by token hash, and duplicate rows are each packed.
    Other columns are ignored, and empty input produces no pieces.
    """
    id_dtype = np.dtype("<u2" if max(vocabulary.size - 1, eos_id) < 1 << 16 else "<u4")
    with changed_settings(docs.sparkSession, SMALL_BATCH_CONF):
        encoded = materialize(_encode(docs, vocabulary, eos_id, id_dtype))

    sort_cols = ["doc_id", "ids_hash", "row"]
    doc_metadata = with_prefix_sum(
        encoded.drop("ids"), sort_cols, "doc_tokens", "position"
    )
    chunked = doc_metadata.withColumn(
        "stretch", expr(f"position div {config.stretch_tokens}")
    )
    plan = materialize(
        chunked.groupBy("stretch").applyInArrow(
            lambda chunk: _plan_pieces(chunk, config), PLAN_SCHEMA
        )
    )
    sequence_counts = plan.select("stretch", "sequences").distinct()
    chunk_offsets = with_prefix_sum(
        sequence_counts, ["stretch"], "sequences", "first_sequence"
    )

    planned_docs = encoded.join(plan.join(chunk_offsets, "stretch"), "row")
    return planned_docs.select(
        "doc_id", "doc_tokens", "ids", "pieces", "first_sequence"
    ).mapInArrow(
        lambda batches: (
            _split_into_pieces(batch, id_dtype) for batch in slices(batches, "ids")
        ),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``n_tokens`` and the ``ids`` padded to capacity."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))["ids"]
    ids = aggregate(sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, 4 * config.capacity, lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def find_optimal_cuts(
    places: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Select cuts from ``places``, including both endpoints, to minimize padding plus penalties.

    ``cost[j] = penalties[j] + min(cost[i] + capacity - (places[j] - places[i]))`` over candidates
    ``i`` at most ``capacity`` tokens earlier. Only ``cost[i] + places[i]`` depends on ``i``, so a
    monotonic queue computes its sliding window minimum in linear time.
    """
    predecessors = [0] * len(places)
    queue = deque([(places[0], places[0], 0)])
    for index in range(1, len(places)):
        position = places[index]
        while position - queue[0][1] > capacity:
            queue.popleft()
        min_value, _, predecessors[index] = queue[0]
        value = min_value + capacity + penalties[index]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))

    path = [len(places) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [places[index] for index in reversed(path)]


def _encode(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    shared_vocab = share(docs.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, offsets = shared_vocab.value.encode(batch["text"])
            end_indices = np.flatnonzero(shared_vocab.value.ends_sentence[ids])
            # Drop the boundary at the end of each document so EOS stays with the last sentence.
            end_indices = end_indices[~np.isin(end_indices + 1, offsets)]
            sentence_offsets = np.searchsorted(end_indices, offsets)
            sentence_ends = (
                end_indices + 1 - offsets[offsets_to_row_indices(sentence_offsets)]
            ).astype(np.int32)
            doc_tokens = np.diff(offsets) + 1
            ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc_tokens": doc_tokens,
                    "sentence_ends": to_list_array(sentence_ends, sentence_offsets),
                    "ids": to_binary_array(
                        ids_with_eos, lengths_to_offsets(doc_tokens)
                    ),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), content().alias("text")
    )
    key_cols = {"ids_hash": xxhash64("ids"), "row": monotonically_increasing_id()}
    return texts.mapInArrow(encode_batches, ENCODED_SCHEMA).withColumns(key_cols)


def _plan_pieces(doc_metadata: pa.Table, config: PackingConfig) -> pa.Table:
    """Plan the pieces of each document in one chunk, numbering the chunk's sequences from 0."""
    doc_metadata = doc_metadata.sort_by("position")
    doc_offsets = lengths_to_offsets(doc_metadata["doc_tokens"].to_numpy())
    relative_ends = doc_metadata["sentence_ends"].combine_chunks()
    sentence_ends = (
        relative_ends.flatten().to_numpy()
        + doc_offsets[pc.list_parent_indices(relative_ends).to_numpy()]
    )
    positions, penalties = _find_candidate_cuts(doc_offsets, sentence_ends, config)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.capacity)
    )

    boundaries = np.union1d(doc_offsets, cuts)
    piece_offsets = np.searchsorted(boundaries, doc_offsets)
    sequence_indices = np.searchsorted(cuts, boundaries[:-1], side="right") - 1
    pieces = {
        "start": boundaries[:-1] - doc_offsets[offsets_to_row_indices(piece_offsets)],
        "length": np.diff(boundaries),
        "sequence": sequence_indices,
        "offset": boundaries[:-1] - cuts[sequence_indices],
    }
    return pa.table(
        {
            "stretch": doc_metadata["stretch"],
            "sequences": np.full(len(doc_metadata), len(cuts) - 1),
            "row": doc_metadata["row"],
            "pieces": to_list_array(
                pa.record_batch(pieces).to_struct_array(), piece_offsets
            ),
        }
    )


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate cut positions and their penalties."""
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    n_steps = (np.diff(boundaries) - 1) // config.step
    mid_sentence_cuts = np.repeat(
        boundaries[:-1], n_steps
    ) + config.step * concat_ranges(1, n_steps)

    cuts_by_type = (doc_offsets, sentence_ends, mid_sentence_cuts)
    costs = (0, config.sentence_penalty, config.mid_sentence_penalty)
    positions = np.concatenate(cuts_by_type)
    penalties = np.repeat(costs, [len(cuts) for cuts in cuts_by_type])
    order = np.argsort(positions, kind="stable")
    return positions[order], penalties[order]


def _split_into_pieces(batch: pa.RecordBatch, id_dtype: np.dtype) -> pa.RecordBatch:
    """Explode documents into pieces. Pieces cover the ids in order, so only the offsets change."""
    pieces = batch["pieces"].flatten()
    parent_indices = pc.list_parent_indices(batch["pieces"])
    ids = flatten_bytes(batch["ids"])[0].view(id_dtype).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(parent_indices),
            "start": pieces.field("start"),
            "length": pieces.field("length"),
            "ids": to_binary_array(
                ids, lengths_to_offsets(pieces.field("length").to_numpy())
            ),
            "doc_tokens": batch["doc_tokens"].take(parent_indices),
            "sequence_id": pc.add(
                batch["first_sequence"].take(parent_indices), pieces.field("sequence")
            ),
            "offset": pieces.field("offset"),
        }
    )
