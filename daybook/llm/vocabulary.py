"""Pretrained tokenizer wrapper that is read once on the driver and shipped to executors."""

import hashlib
import itertools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tokenizers

from daybook.llm.arrays import lengths_to_offsets, concat_ranges
from daybook.llm.words import split_on_space

Encoded = tuple[np.ndarray, np.ndarray]

ENCODE_BATCH_SIZE = 4096
REMEMBERED_IDS = 6_000_000

# CLIP's normalisation and pre-tokenization config: each run of letters becomes one pre-token.
# Latin, Greek and Cyrillic letters map to the same characters regardless of their position.
CLIP_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CLIP_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
CLIP_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": CLIP_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


class Vocabulary:
    """A tokenizer backed by a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model).

    Texts are encoded without truncation, padding or BOS/EOS tokens. When broadcast, each worker's
    copy reuses its loaded tokenizer and word cache across tasks.
    """

    def __init__(self, path: str | Path):
        backends = {".json": _HuggingFaceTokenizer, ".model": _SentencePieceModel}
        if Path(path).suffix not in backends:
            raise ValueError(f"a vocabulary is a .json or a .model file, not {path}")
        self._kind = backends[Path(path).suffix]
        self._file = Path(path).read_bytes()
        tokenizer = self._kind(self._file)
        tokens = tokenizer.tokens()
        self.size = len(tokens)
        self.version = hashlib.sha256(
            tokenizer.release.encode() + self._file
        ).hexdigest()[:32]
        self.ignores_spacing = tokenizer.ignores_spacing()
        self.ends_sentence = np.array(
            [token.endswith((".", "!", "?")) for token in tokens]
        )
        self._encode = None

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load the tokenizer file ``name`` from ``folder``, which defaults to $TOKENIZER_DIR."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name))

    def __getstate__(self) -> dict:
        return {**vars(self), "_encode": None}

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the flattened token ids of all texts and each text's start offset."""
        if self._encode is None:
            tokenizer = self._kind(self._file)
            encoder = (
                _WordCache(tokenizer.word_encoder())
                if self.ignores_spacing
                else tokenizer
            )
            self._encode = encoder.encode
        return self._encode(texts.fill_null(""))


class _HuggingFaceTokenizer:
    def __init__(self, file: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.release = f"tokenizers {tokenizers.__version__}"
        self._tokenizer = tokenizers.Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def tokens(self) -> list[str]:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        return [
            (self._tokenizer.id_to_token(id_) or "").removesuffix(suffix) for id_ in ids
        ]

    def ignores_spacing(self) -> bool:
        """Return whether whitespace is only a delimiter, so words can be encoded independently."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if pre_tokenizer is None or any(
            token.split() != [token] for token in added_tokens
        ):
            return False
        probe = "a b\tc\nd\ve\ff\rg  , ."
        normaliser = self._tokenizer.normalizer
        pieces = pre_tokenizer.pre_tokenize_str(
            normaliser.normalize_str(probe) if normaliser else probe
        )
        return [piece for piece, _ in pieces] == probe.split()

    def encode(self, texts: pa.Array) -> Encoded:
        return _flatten(self._ids_of(texts.to_pylist()))

    def word_encoder(self) -> Callable[[pa.Array], Encoded]:
        """Return a single-word version of :meth:`encode`, with a fast path for CLIP tokenizers.

        Normalising and pre-tokenizing a word costs several times as much as looking up its ids, so
        the stem (the leading letters, up to the end of the word or an ASCII symbol or digit) is
        passed directly to the model. Only the suffix, such as a comma, goes through the full
        pipeline, once per distinct suffix.
        """
        if not self._keeps_stems_whole():
            return self.encode
        normalise = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        probes = {
            ord(letter): pre_tokenize(normalise(f"a{letter}a")) for letter in LETTERS
        }
        char_map = {
            code: pieces[0][0][1:-1]
            for code, pieces in probes.items()
            if len(pieces) == 1
        }
        stem_suffix_pattern = re.compile(
            f"([{''.join(map(chr, char_map))}]++(?=[ -~]))?([^ ]*) "
        )

        def encode(words: pa.Array) -> Encoded:
            joined = " ".join([*words.to_numpy(zero_copy_only=False), ""])
            parts = stem_suffix_pattern.split(joined)
            stems, suffixes = parts[1::3], parts[2::3]
            distinct_suffixes = list(set(suffixes))
            ids_by_suffix = dict(
                zip(distinct_suffixes, self._ids_of(distinct_suffixes))
            )
            ids, offsets = [], [0]
            for stem, suffix in zip(stems, suffixes):
                if stem:
                    ids += [token.id for token in tokenize(stem.translate(char_map))]
                ids += ids_by_suffix[suffix]
                offsets.append(len(ids))
            return np.array(ids, np.uint32), np.array(offsets, np.int64)

        return encode

    def _keeps_stems_whole(self) -> bool:
        """Return whether preprocessing matches CLIP's and no added token depends on a word's stem."""
        config = json.loads(self._tokenizer.to_str())
        return (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": CLIP_NORMALISERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": CLIP_SPLITTERS}
            and not any(
                token["normalized"]
                or token["single_word"]
                or token["content"][:1] in LETTERS
                for token in config["added_tokens"]
            )
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        sequences = []
        for batch in itertools.batched(texts, ENCODE_BATCH_SIZE):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            sequences += [encoding.ids for encoding in encodings]
        return sequences


class _SentencePieceModel:
    def __init__(self, file: bytes):
        self.release = f"sentencepiece {sentencepiece.__version__}"
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)

    def tokens(self) -> list[str]:
        return self._model.id_to_piece(list(range(self._model.get_piece_size())))

    def ignores_spacing(self) -> bool:
        return False

    def encode(self, texts: pa.Array) -> Encoded:
        return _flatten(self._model.encode(texts.to_pylist(), num_threads=1))


class _WordCache:
    """Caches token ids by 64-bit word hash to avoid re-encoding words. Cleared when full."""

    def __init__(self, encode_words: Callable[[pa.Array], Encoded]):
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> Encoded:
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        words = split_on_space(texts)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))

        places = np.searchsorted(self._hashes, hashes)
        is_miss = places == np.searchsorted(self._hashes, hashes, side="right")
        self._learn(
            places[is_miss], hashes[is_miss], words.strings(word_indices[is_miss])
        )
        places += np.cumsum(is_miss) - is_miss

        starts = self._starts[places][codes]
        counts = self._counts[places][codes]
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.offsets],
        )

    def _learn(self, places: np.ndarray, hashes: np.ndarray, words: pa.Array) -> None:
        ids, offsets = self._encode_words(words)
        self._hashes = np.insert(self._hashes, places, hashes)
        self._starts = np.insert(self._starts, places, len(self._ids) + offsets[:-1])
        self._counts = np.insert(self._counts, places, np.diff(offsets))
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts, self._counts = np.empty(0, np.int32), np.empty(0, np.int32)


def _flatten(sequences: list[list[int]]) -> Encoded:
    ids = np.fromiter(itertools.chain.from_iterable(sequences), np.uint32)
    return ids, lengths_to_offsets(np.fromiter(map(len, sequences), np.int64))
