"""Compression-based toxicity classifier using a toxic and a non-toxic dictionary.

Every window of a text is compressed with both zstandard dictionaries. A window is flagged if the
toxic dictionary saves at least a threshold number of bytes, and the score is derived from the
number of flagged windows. The threshold and the score are calibrated on out-of-fold examples.

Toxic documents consist mostly of ordinary words, which drives two design choices. First,
zstandard's built-in trainer selects frequent content and would learn the same dictionary for both
classes, so each dictionary is built from symbols that distinguish its class instead. Second, words
and stems are encoded as fixed-width symbols, so matches are whole words rather than coincidental
substrings.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
)

from daybook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    slices,
)
from daybook.llm.frames import (
    content,
    make_text_udf,
    materialize,
    unnest_columns,
    nest_columns,
)
from daybook.llm.training import Logistic, as_matrix, sample_labelled_docs, sigmoid
from daybook.llm.words import split_on_punctuation

STEM_BYTES = (4, 5, 7)
WINDOW_SYMBOLS = 32
THRESHOLDS = np.arange(2, 9)
DICTIONARY_SYMBOLS = 4096
NUM_FOLDS = 4
DEFAULT_TOXIC_RATE = 0.05

# To enter a class's dictionary, a symbol needs a minimum lift over the other class, a minimum
# number of examples in its own class, and a minimum log-likelihood ratio against chance.
MIN_LIFT = 8
MIN_EXAMPLES = 3
MIN_SURPRISE = 8

# Zstandard stores a block raw unless compression saves several bytes. This padding ensures it does.
WINDOW_TAIL = bytes(32)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def suspect_windows(self, texts: pa.Array) -> np.ndarray:
        """Count each text's flagged windows at each of ``THRESHOLDS``, then its total windows."""
        symbols, offsets = spell(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_SYMBOLS)
        text_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
        starts = offsets[text_indices] + WINDOW_SYMBOLS * concat_ranges(
            0, window_counts
        )
        encoded = symbols.tobytes()
        boundaries = symbols.itemsize * np.append(starts, len(symbols))
        windows = [
            encoded[start:stop] + WINDOW_TAIL
            for start, stop in itertools.pairwise(boundaries.tolist())
        ]

        bytes_saved = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        flagged_counts = [
            np.bincount(text_indices[bytes_saved >= threshold], minlength=len(texts))
            for threshold in THRESHOLDS
        ]
        return np.column_stack([*flagged_counts, window_counts])


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries, the bytes-saved threshold for flagging windows, and score calibration."""

    dictionaries: CompressionDictionaries
    threshold: int
    calibration: Logistic

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        features = _extract_features(
            self.dictionaries.suspect_windows(texts), self.threshold
        )
        return pa.array(sigmoid(self.calibration.log_odds(features)))


def fit_toxicity(
    docs: DataFrame, labels_df: DataFrame, sample_size: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``sample_size`` documents that have a ``toxic`` label.

    If either class has no examples, the dictionaries are empty and every text gets the same score.
    """
    sample_df = sample_labelled_docs(docs, labels_df, "toxic", sample_size)
    label_table = sample_df.select("example", "label").toArrow().sort_by("example")
    example_ids = label_table["example"].to_numpy()
    labels = label_table["label"].to_numpy()
    inverted_index = {
        symbol: np.searchsorted(example_ids, postings)
        for symbol, postings in sorted(
            _select_candidate_symbols(
                sample_df, np.bincount(labels, minlength=2)
            ).collect()
        )
    }

    fold_dictionaries = [
        _train_dictionaries(inverted_index, labels, example_ids % NUM_FOLDS != fold)
        for fold in range(NUM_FOLDS)
    ]
    window_counts = _count_out_of_fold_windows(sample_df, fold_dictionaries)
    candidates = []
    for threshold in THRESHOLDS.tolist():
        features = _extract_features(window_counts, threshold)
        calibration = Logistic.fit(features, labels, DEFAULT_TOXIC_RATE)
        candidates.append((calibration.loss(features, labels), threshold, calibration))
    _, threshold, calibration = min(candidates)
    return ToxicityModel(
        _train_dictionaries(inverted_index, labels, np.ones(len(labels), bool)),
        threshold,
        calibration,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.3
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= cutoff``) columns without a shuffle.

    The score depends only on the text, which is not truncated. Null and empty texts are scored as
    having no flagged windows, and duplicate rows get the same score.
    """
    scored_df = nest_columns(
        docs, score=make_text_udf(model.scores, "double")(content())
    )
    predicted = (col("score") >= cutoff).cast("int")
    return unnest_columns(
        scored_df.withColumn("predicted", predicted), "score", "predicted"
    )


def spell(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word and its shorter stems as 8-byte symbols, returned with per-text offsets."""
    words = split_on_punctuation(pc.utf8_lower(texts))
    symbol_offsets = lengths_to_offsets(1 + np.searchsorted(STEM_BYTES, words.lengths))
    symbols = np.empty(symbol_offsets[-1], "<u8")
    symbols[symbol_offsets[:-1]] = words.hashes()
    for stem_index, stem_length in enumerate(STEM_BYTES, 1):
        word_indices = np.flatnonzero(words.lengths > stem_length)
        stems = replace(
            words,
            starts=words.starts[word_indices],
            lengths=np.full(len(word_indices), stem_length),
        )
        symbols[symbol_offsets[word_indices] + stem_index] = ~stems.hashes()
    return symbols.view("<i8"), symbol_offsets[words.offsets]


def _compressed_sizes(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=16,
        search_log=4,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _extract_features(window_counts: np.ndarray, threshold: int) -> np.ndarray:
    n_flagged = window_counts[:, threshold - THRESHOLDS[0]]
    n_windows = np.maximum(window_counts[:, -1], 1)
    return np.column_stack(
        [n_flagged > 0, np.log1p(n_flagged), np.sqrt(n_flagged / n_windows)]
    )


def _select_candidate_symbols(
    sample_df: DataFrame, class_sizes: np.ndarray
) -> DataFrame:
    """Return each class's highest-lift symbols with the ids of the examples that contain them."""

    def get_class_rate(label: Column, smoothing: float = 0.0) -> Column:
        sizes = array(*[lit(max(int(size), 1)) for size in class_sizes])
        return (col("counts")[label] + smoothing) / sizes[label]

    encode_udf = make_text_udf(
        lambda texts: to_list_array(*spell(texts)), "array<long>"
    )
    encoded_df = sample_df.withColumn("symbols", encode_udf(col("text")))
    exploded_df = encoded_df.withColumn("symbol", explode(array_distinct("symbols")))
    class_counts = array(count_if(col("label") == 0), count_if(col("label") == 1))
    label_col = col("label")
    candidates_df = materialize(
        exploded_df.groupBy("symbol")
        .agg(class_counts.alias("counts"))
        .withColumn(
            "label", (get_class_rate(lit(1)) > get_class_rate(lit(0))).cast("int")
        )
        .withColumn(
            "lift",
            get_class_rate(label_col) / get_class_rate(1 - label_col, smoothing=0.5),
        )
        .where((col("lift") >= MIN_LIFT) & (col("counts")[label_col] >= MIN_EXAMPLES))
    )
    ranked_dfs = [
        candidates_df.where(label_col == label).orderBy(desc("lift"), "symbol")
        for label in (0, 1)
    ]
    non_toxic_df, toxic_df = (
        df.limit(DICTIONARY_SYMBOLS).select("symbol") for df in ranked_dfs
    )
    selected_df = exploded_df.join(broadcast(non_toxic_df.union(toxic_df)), "symbol")
    return selected_df.groupBy("symbol").agg(collect_list("example"))


def _train_dictionaries(
    inverted_index: dict[int, np.ndarray], labels: np.ndarray, train_mask: np.ndarray
) -> CompressionDictionaries:
    non_toxic_mask = train_mask & (labels == 0)
    toxic_mask = train_mask & (labels == 1)
    return CompressionDictionaries(
        _greedy_cover(inverted_index, non_toxic_mask, toxic_mask),
        _greedy_cover(inverted_index, toxic_mask, non_toxic_mask),
    )


def _greedy_cover(
    inverted_index: dict[int, np.ndarray],
    target_mask: np.ndarray,
    other_mask: np.ndarray,
) -> bytes:
    """Select symbols, highest precision first, that cover more of the target class than the other.

    An example's weight is halved each time it is covered. This limits the symbols contributed by a
    group of near-duplicates, whose rare words would otherwise all appear discriminative.
    """
    n_target = int(target_mask.sum())
    n_other = int(other_mask.sum())
    imbalance = max(n_target / max(n_other, 1), 1)
    counts = {
        symbol: (target_mask[postings].sum(), other_mask[postings].sum())
        for symbol, postings in inverted_index.items()
    }

    def log_likelihood_ratio(target_count: int, other_count: int) -> float:
        pooled_rate = (target_count + other_count) / max(n_target + n_other, 1)
        classes = ((target_count, n_target), (other_count, n_other))
        return sum(
            count * math.log(count / size / pooled_rate)
            for count, size in classes
            if count
        )

    weights, selected = target_mask.astype(float), []
    for symbol in sorted(
        counts, key=lambda key: (counts[key][1] + 1) / (counts[key][0] + 1)
    ):
        target_count, other_count = counts[symbol]
        has_enough_gain = (
            weights[inverted_index[symbol]].sum() >= (other_count + 0.5) * imbalance
        )
        if (
            has_enough_gain
            and log_likelihood_ratio(target_count, other_count) >= MIN_SURPRISE
        ):
            selected.append(symbol)
            weights[inverted_index[symbol]] /= 2
    # Pad both ends because zstandard does not match the outermost bytes of a dictionary.
    return np.array([-1, *selected, -1], "<i8").tobytes()


def _count_out_of_fold_windows(
    sample_df: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> np.ndarray:
    """Count each example's flagged windows using the dictionaries trained without its fold."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for fold, dictionaries in enumerate(fold_dictionaries):
                held_out = batch.filter(batch["example"].to_numpy() % NUM_FOLDS == fold)
                window_counts = dictionaries.suspect_windows(held_out["text"]).tolist()
                column = pa.array(window_counts, pa.list_(pa.int64()))
                yield pa.record_batch(
                    {"example": held_out["example"], "windows": column}
                )

    counts_table = sample_df.mapInArrow(
        count_windows, "example long, windows array<long>"
    ).toArrow()
    return as_matrix(counts_table.sort_by("example")["windows"], len(THRESHOLDS) + 1)
