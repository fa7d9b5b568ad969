"""Score document quality by combining text features with host and path priors.

A logistic classifier on surface text features gives each document a likelihood ratio. Its prior is
the proportion of good documents with the same host and path. That proportion is an empirical Bayes
estimate: the path mean is shrunk toward the host mean, and the host mean toward the corpus mean,
with the amount of shrinkage set by the variance at each level. A site with three documents therefore
has little effect, while one with thousands of bad documents pushes borderline ones below the cutoff.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
)

from daybook.functions.totals import sum_columns
from daybook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from daybook.llm.frames import (
    content,
    make_text_udf,
    materialize,
    unnest_columns,
    nest_columns,
)
from daybook.llm.training import Logistic, as_matrix, sample_labelled_docs
from daybook.llm.words import between, shingle_hashes, split_on_space
from daybook.operators.skew import skew_safe_join

FEATURES = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "stops",
    "line_breaks",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)
DEFAULT_GOOD_RATE = 0.9

# Bounds on prior strength, as a document pseudo-count, regardless of the variance between sites.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1e6


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> Logistic:
    """Fit a classifier on up to ``sample_size`` documents with a ``quality`` label (1 is good).

    If there are no labels, the model classifies every document as good.
    """
    features_udf = make_text_udf(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    sample = sample_labelled_docs(docs, labels, "quality", sample_size)
    examples = sample.select(
        "example", "label", features_udf(col("text")).alias("features")
    )
    table = examples.toArrow().sort_by("example")
    features = as_matrix(table["features"], len(FEATURES))
    return Logistic.fit(features, table["label"].to_numpy(), DEFAULT_GOOD_RATE)


def score_quality(
    docs: DataFrame, model: Logistic, host: Column, path: Column, cutoff: float = 0.5
) -> DataFrame:
    """Add ``score``, ``kept`` (score >= cutoff), ``text_score``, ``host_prior`` and ``path_prior``.

    Priors are leave-one-out estimates. Documents are pre-aggregated per site before any shuffle, so
    heavily skewed hosts are safe. A null host or path forms its own group, duplicate rows each
    count, and blank texts score 0. Long texts are not truncated. Output columns overwrite existing
    columns of the same name, and empty input produces empty output.
    """
    log_odds_udf = make_text_udf(lambda texts: _log_odds(model, texts), "double")
    nested = nest_columns(docs, host=host, path=path, log_odds=log_odds_udf(content()))
    nested = nested.withColumn("text_score", _sigmoid(col("log_odds")))
    text_score = col("text_score")

    moments = (
        F.count("*").alias("n"),
        F.sum(text_score).alias("good"),
        F.sum(text_score * text_score).alias("squares"),
    )
    path_stats = materialize(nested.groupBy("host", "path").agg(*moments))
    host_stats = _aggregate_group_stats(path_stats, ["host"])
    n_docs, score_sum, _ = _aggregate_group_stats(path_stats, []).first()
    global_mean = ((score_sum or 0) + model.base_rate) / ((n_docs or 0) + 1)
    host_sums = host_stats.select(
        "host", col("n").alias("host_n"), col("good").alias("host_good")
    )
    site_stats = materialize(
        skew_safe_join(path_stats.drop("squares"), host_sums, ["host"])
    )

    def shrink_mean(
        sum_col: str, count_col: str, prior: Column, strength: float
    ) -> Column:
        return (col(sum_col) - text_score + strength * prior) / (
            col(count_col) - 1 + strength
        )

    host_prior = shrink_mean(
        "host_good", "host_n", lit(global_mean), estimate_prior_strength(host_stats, [])
    )
    path_prior = shrink_mean(
        "good", "n", host_prior, estimate_prior_strength(path_stats, ["host"])
    )
    log_likelihood_ratio = col("log_odds") - math.log(
        model.base_rate / (1 - model.base_rate)
    )
    score = _sigmoid(log_likelihood_ratio + _logit(path_prior))
    priors = {"host_prior": host_prior, "path_prior": path_prior}
    joined = skew_safe_join(nested, site_stats, ["host", "path"])
    scored = joined.withColumns({"score": score, "kept": score >= cutoff, **priors})
    return unnest_columns(
        scored, "score", "kept", "text_score", "host_prior", "path_prior"
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host (without ``www.``) and first directory, or nulls if it is malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def estimate_prior_strength(
    group_stats: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the weight of the parent mean as a prior for its groups, as a document pseudo-count.

    This is the ratio of within-group to between-group variance, both estimated by the method of
    moments for an unbalanced one-way ANOVA. ``group_stats`` needs ``n``, ``good`` and ``squares``.
    """
    n, score_sum = col("n"), col("good")
    parent_stats = (
        group_stats.groupBy(*parent_keys)
        .agg(
            (F.sum("squares") - F.sum(score_sum * score_sum / n)).alias("within"),
            F.sum(n - 1).alias("within_freedom"),
            (F.sum(score_sum * score_sum / n) - F.sum(score_sum) ** 2 / F.sum(n)).alias(
                "between"
            ),
            (F.count("*") - 1).alias("between_freedom"),
            (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("weight"),
        )
        .drop(*parent_keys)
    )
    totals = parent_stats.agg(*sum_columns(*parent_stats.columns)).first()
    if not totals.within_freedom or not totals.between_freedom:
        return MOST_STRENGTH
    within_variance = totals.within / totals.within_freedom
    between_variance = (
        totals.between - totals.between_freedom * within_variance
    ) / totals.weight
    if between_variance <= 0:
        return MOST_STRENGTH
    return min(max(within_variance / between_variance, LEAST_STRENGTH), MOST_STRENGTH)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of language-independent ``FEATURES`` per text."""
    words = split_on_space(texts)
    data = words.data
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    word_bytes = row_sums(words.lengths, words.offsets)

    def count_chars(chars: bytes) -> np.ndarray:
        return row_sums(np.isin(np.arange(256), list(chars))[data], byte_offsets)

    row_indices = offsets_to_row_indices(words.offsets)
    per_byte = [
        row_sums(between(data, *char_range), byte_offsets)
        for char_range in ("AZ", "09")
    ]
    per_word = [
        *map(count_chars, (b"#$%&*+<=>\\^_{|}~", b"!?", b".,;:", b"\n")),
        n_words
        - np.bincount(
            row_indices[run_offsets(row_indices, hashes)[:-1]], minlength=len(texts)
        ),
        _count_duplicates(hashes, words.offsets),
        _count_duplicates(*shingle_hashes(words, 3)),
    ]
    ratios = [count / np.maximum(word_bytes, 1) for count in per_byte]
    ratios += [np.minimum(count / np.maximum(n_words, 1), 1) for count in per_word]
    mean_word_length = word_bytes / np.maximum(n_words, 1)
    return np.column_stack([np.log1p(n_words), np.log1p(mean_word_length), *ratios])


def _count_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count duplicate hashes within each text, excluding first occurrences."""
    row_indices = offsets_to_row_indices(offsets)
    packed_keys = np.sort(row_indices << 44 | (hashes >> 20).view(np.int64))
    return np.bincount(
        row_indices[1:][packed_keys[1:] == packed_keys[:-1]], minlength=len(offsets) - 1
    )


def _log_odds(model: Logistic, texts: pa.Array) -> pa.Array:
    features = extract_text_features(texts)
    has_words = features[:, FEATURES.index("log_words")] > 0
    return pa.array(np.where(has_words, model.log_odds(features), -np.inf))


def _aggregate_group_stats(group_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    return group_stats.groupBy(*keys).agg(*sum_columns("n", "good", "squares"))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    epsilon = lit(1e-12)
    return log(greatest(probability, epsilon) / greatest(1 - probability, epsilon))
