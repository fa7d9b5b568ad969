"""Test that plain words bypass preprocessing and still match the tokenizer library's token IDs."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer, normalizers

from daybook.llm import vocabulary
from daybook.llm.queries import VOCABULARY_FILE
from daybook.llm.vocabulary import Vocabulary
from tests.llm.test_token_counts import load_reference_encoder

ADDED_TOKENS = {
    "letters": AddedToken("zq.", normalized=False),
    "normalised": AddedToken("zq.", normalized=True),
    "single word": AddedToken("#1", normalized=False, single_word=True),
}


def ids_per_text(vocab, texts):
    ids, offsets = vocab.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def test_only_non_plain_words_use_library_preprocessing(monkeypatch):
    preprocessed = []
    original_init = vocabulary._HuggingFaceTokenizer.__init__

    class TokenizerSpy:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **kwargs):
            preprocessed.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **kwargs)

    def init_with_spy(wrapper, content):
        original_init(wrapper, content)
        wrapper._tokenizer = TokenizerSpy(wrapper._tokenizer)

    monkeypatch.setattr(vocabulary._HuggingFaceTokenizer, "__init__", init_with_spy)
    texts = ["Plain words, größer. ΟΔΟΣ слово? don't 42nd <|endoftext|>"]
    assert ids_per_text(Vocabulary.named(VOCABULARY_FILE), texts) == [
        load_reference_encoder(VOCABULARY_FILE)(texts[0])
    ]
    assert {word for word in preprocessed if len(word) > 1} == {
        "'t",
        "42nd",
        "<|endoftext|>",
    }


def test_token_ids_match_reference_for_each_character_and_position():
    templates = [
        "{0}",
        "{0}{0}!",
        "A{0}",
        "{0}b,",
        "W{0}s.",
        "a<{0}",
        "{0}'ll",
        "{0}<|endoftext|>",
    ]
    texts = [
        template.format(chr(code_point))
        for code_point in range(0x600)
        for template in templates
    ]
    expected = list(map(load_reference_encoder(VOCABULARY_FILE), texts))
    assert ids_per_text(Vocabulary.named(VOCABULARY_FILE), texts) == expected


@pytest.mark.parametrize("change", [*ADDED_TOKENS, "cased"])
def test_token_ids_match_reference_with_added_tokens_or_cased_normalizer(
    tmp_path, change
):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )
    if change == "cased":
        tokenizer.normalizer = normalizers.NFC()
    else:
        tokenizer.add_tokens([ADDED_TOKENS[change]])
    tokenizer.save(str(tmp_path / "changed.json"))
    texts = ["Plain wordzq. and ZQ.", "Words, again#1 #1"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids_per_text(Vocabulary(tmp_path / "changed.json"), texts) == expected
