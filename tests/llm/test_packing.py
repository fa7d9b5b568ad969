import itertools
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import packing
from daybook.llm.arrays import SLICE_BYTES
from daybook.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from daybook.llm.queries import VOCABULARY_FILE, run_packing
from daybook.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    load_sample_rows,
)
from tests.llm.test_token_counts import load_reference_encoder


def validate_and_order_chunks(chunks, capacity):
    """Check sequences for gaps and overflow, and return chunks sorted by sequence and offset."""
    chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    sequences = itertools.groupby(chunks, lambda chunk: chunk.sequence_id)
    for expected_id, (sequence_id, sequence_chunks) in enumerate(sequences):
        n_tokens = 0
        for chunk in sequence_chunks:
            assert chunk.offset == n_tokens
            n_tokens += chunk.length
        assert sequence_id == expected_id and n_tokens <= capacity
    return chunks


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(steps):
    positions = [0, *itertools.accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        lengths = np.diff(cuts)
        return (
            (6 - lengths).sum() + sum(map(penalties.get, cuts))
            if max(lengths) <= 6
            else np.inf
        )

    interior = positions[1:-1]
    choices = (
        c
        for size in range(len(interior) + 1)
        for c in itertools.combinations(interior, size)
    )
    min_cost = min(compute_cost([0, *choice, positions[-1]]) for choice in choices)
    assert (
        compute_cost(find_optimal_cuts(positions, list(penalties.values()), 6))
        == min_cost
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    vocab = Vocabulary.named(VOCABULARY_FILE)
    encode = load_reference_encoder(VOCABULARY_FILE)
    rows = make_edge_case_rows()
    config = PackingConfig(
        128, sentence_penalty=4, mid_sentence_penalty=12, step=8, stretch_tokens=512
    )
    packed_df = pack_documents(documents(spark, rows, clashing=True), vocab, 1, config)
    chunks = validate_and_order_chunks(packed_df.collect(), 128)
    restored = []
    for chunk in chunks:
        if chunk.start == 0:
            restored.append((chunk.doc_id, []))
        assert chunk.start == len(restored[-1][1])
        restored[-1][1].extend(np.frombuffer(chunk.ids, "<u4").tolist())
    assert sort_rows(restored) == sort_rows((i, [*encode(text), 1]) for i, text in rows)
    assert [i for i, _ in restored] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]

    token_stream = []
    for sequence in (
        assemble_sequences(packed_df, 0, config).orderBy("sequence_id").collect()
    ):
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == 128 and not ids[sequence.n_tokens :].any()
        token_stream += ids[: sequence.n_tokens].tolist()
    assert token_stream == [token for _, ids in restored for token in ids]

    shuffled_df = pack_documents(
        documents(spark, rows[::-1]).repartition(5), vocab, 1, config
    )
    assert validate_and_order_chunks(shuffled_df.collect(), 128) == chunks


def test_empty_table(spark):
    assert (
        pack_documents(
            documents(spark, []), Vocabulary.named(VOCABULARY_FILE), 1
        ).collect()
        == []
    )


def test_query_limits_padding_and_splits_at_sentence_boundaries(spark, samples):
    encode = load_reference_encoder(VOCABULARY_FILE)
    ends_sentence = Vocabulary.named(VOCABULARY_FILE).ends_sentence
    tokens_by_doc = {
        i: [*encode(text), 1]
        for i, text in load_sample_rows("documents", "doc_id", "text")
    }
    chunks = validate_and_order_chunks(run_packing(spark, samples).collect(), 2048)
    sentence_boundary_flags = []
    for chunk in chunks:
        chunk_tokens = tokens_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(chunk_tokens, "<u4").tobytes())
        if chunk.start + chunk.length < chunk.doc_tokens:
            sentence_boundary_flags.append(ends_sentence[chunk_tokens[-1]])
    total_tokens = sum(chunk.length for chunk in chunks)
    assert (
        total_tokens
        == sum(map(len, tokens_by_doc.values()))
        > 0.98 * 2048 * (chunks[-1].sequence_id + 1)
    )
    assert np.mean(sentence_boundary_flags) > 0.95


def test_long_texts_are_tokenized_in_small_batches(spark, tmp_path, monkeypatch):
    def check_batch_sizes(batches, column="text"):
        for batch in batches:
            assert column != "text" or batch.nbytes < 2 * SLICE_BYTES
            yield batch

    # Synthetic data: 6 MB of one repeated word.
    rows = [(doc_id, "information " * 2_500) for doc_id in range(200)]
    documents(spark, rows).coalesce(1).write.parquet(str(tmp_path / "texts"))
    monkeypatch.setattr(packing, "slices", check_batch_sizes)
    packed_df = pack_documents(
        spark.read.parquet(str(tmp_path / "texts")),
        Vocabulary.named(VOCABULARY_FILE),
        1,
    )
    assert packed_df.groupBy().sum("length").first()[0] == 200 * 2_501
