import os
from pathlib import Path

import pyarrow as pa
import sentencepiece
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import vocabulary
from daybook.llm.queries import VOCABULARY_FILE, run_token_counts
from daybook.llm.token_counts import count_tokens
from daybook.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    load_sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    "'s",
    "<|endoftext|>",
    " ",
    "\n",
    "\x0b",
    "́",
    "\xa0",
    "Σ",
    "İ",
    "12",
    "...",
    "ab",
]


def load_reference_encoder(filename):
    """Return a function that encodes text to token IDs using the tokenizer library directly."""
    path = str(Path(os.environ["TOKENIZER_DIR"], filename))
    if filename.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_counts(rows, filename):
    encode = load_reference_encoder(filename)
    return sort_rows(
        (i, len((text or "").encode()), len(encode(text))) for i, text in rows
    )


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_IDS", 300)
    vocab = Vocabulary.named(VOCABULARY_FILE)
    encode = load_reference_encoder(VOCABULARY_FILE)
    assert vocab.ignores_spacing

    @settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            )
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = vocab.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == list(map(encode, texts))

    assert_matches_reference()


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    rows = [*make_edge_case_rows(), (20, "spaced  out\n"), (21, "spaced out")]
    docs = documents(spark, rows, clashing=True)
    for filename in (VOCABULARY_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"):
        counts_df = count_tokens(
            docs, Vocabulary.named(filename), str(tmp_path / "cache")
        )
        assert sort_rows(counts_df.collect()) == expected_counts(rows, filename)


def test_only_distinct_cache_misses_are_encoded(spark, tmp_path):
    vocab = Vocabulary.named(VOCABULARY_FILE)
    cache_path = str(tmp_path / "cache")
    assert count_tokens(documents(spark, []), vocab, cache_path).collect() == []
    rows = [(1, "a b"), (2, "a b"), (3, " a\t\tb\n"), (4, "c")]
    for new_rows, expected_cache_size in (
        ([], 2),
        ([], 2),
        ([(5, "d e f"), (6, "d e f")], 3),
    ):
        counts_df = count_tokens(documents(spark, rows + new_rows), vocab, cache_path)
        assert sort_rows(counts_df.collect()) == expected_counts(
            rows + new_rows, VOCABULARY_FILE
        )
        assert spark.read.parquet(cache_path).count() == expected_cache_size


def test_query_matches_reference_encoder(spark, samples):
    counts = expected_counts(
        load_sample_rows("documents", "doc_id", "text"), VOCABULARY_FILE
    )
    expected = [(*row, row[2] > 2048) for row in counts]
    assert sort_rows(run_token_counts(spark, samples).collect()) == sort_rows(expected)
