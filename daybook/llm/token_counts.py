"""Count tokens with a cache, so that each distinct text is tokenized only once.

The cache is an append-only Parquet table of ``tokenizer``, ``digest`` and ``n_tokens``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, regexp_replace, trim

from daybook.llm.frames import content, digest, make_text_udf, materialize, share
from daybook.llm.vocabulary import Vocabulary
from daybook.operators.skew import skew_safe_join
from daybook.sources.folders import Folder

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, appending new counts to the cache.

    Changing the vocabulary file or library release changes the version digest, so stale counts are
    never read. Null and empty texts have 0 tokens, long texts are not truncated, and duplicate rows
    each get a result. Other columns are ignored, and empty input leaves the cache unchanged. Failed
    or concurrent runs at worst write the same count twice.
    """
    spark = docs.sparkSession
    text = normalised(content(), vocabulary)
    n_bytes = octet_length(content()).cast("long")
    keyed_df = materialize(
        docs.select("doc_id", n_bytes.alias("n_bytes"), digest(text).alias("digest"))
    )

    cached_counts_df = read_cached_counts(spark, vocabulary, cache_path)
    missing_keys_df = materialize(
        keyed_df.select("digest")
        .distinct()
        .join(cached_counts_df, "digest", "left_anti")
    )
    if not missing_keys_df.isEmpty():
        texts_df = docs.select(text.alias("text")).withColumn(
            "digest", digest(col("text"))
        )
        # Duplicates are dropped before the shuffle. If Spark finds few cache misses at runtime, it
        # broadcasts them and filters out cached texts at the scan.
        cache_misses_df = texts_df.dropDuplicates(["digest"]).join(
            missing_keys_df, "digest", "left_semi"
        )
        new_counts_df = _encode(cache_misses_df, vocabulary)
        new_counts_df.write.mode("append").partitionBy("tokenizer").parquet(cache_path)

    result_df = skew_safe_join(
        keyed_df, read_cached_counts(spark, vocabulary, cache_path), ["digest"]
    )
    return result_df.select("doc_id", "n_bytes", "n_tokens")


def normalised(text: Column, vocabulary: Vocabulary) -> Column:
    """Collapse and trim whitespace if doing so cannot affect tokenization."""
    if not vocabulary.ignores_spacing:
        return text
    return trim(regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "))


def read_cached_counts(
    spark: SparkSession, vocabulary: Vocabulary, cache_path: str
) -> DataFrame:
    """Read the cached ``n_tokens`` per ``digest`` for this tokenizer version."""
    paths = [cache_path] if Folder(spark, cache_path).exists() else []
    cache_df = spark.read.schema(CACHE_SCHEMA).parquet(*paths)
    current_version_df = cache_df.where(col("tokenizer") == vocabulary.version)
    return current_version_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _encode(cache_misses_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    shared_vocabulary = share(cache_misses_df.sparkSession, vocabulary)

    def get_token_counts(texts: pa.Array) -> pa.Array:
        _, offsets = shared_vocabulary.value.encode(texts)
        return pa.array(np.diff(offsets))

    return cache_misses_df.select(
        "digest",
        make_text_udf(get_token_counts, "long")(col("text")).alias("n_tokens"),
        lit(vocabulary.version).alias("tokenizer"),
    )
