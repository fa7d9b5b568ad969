"""Run each corpus operator with production parameters on a directory of ``<table>.parquet`` tables.

The results are audit tables, which contain digests instead of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from daybook.llm import packing, quality_rules, resharding
from daybook.llm.decontamination import flag_leaks
from daybook.llm.extraction import extract_text
from daybook.llm.frames import content
from daybook.llm.jaccard import JaccardJoin, SimilarityConfig
from daybook.llm.quality_classifier import fit_quality, score_quality
from daybook.llm.repeats import remove_repeats
from daybook.llm.token_counts import count_tokens
from daybook.llm.toxicity import fit_toxicity, score_toxicity
from daybook.llm.vocabulary import Vocabulary
from daybook.session import new_workspace_path

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2048
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, excluding a 25% holdout (``held_out``) from training."""
    docs = _texts(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    scored = score_toxicity(docs, model, cutoff=0.3)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's counts and ratios, and check them against the quality rules."""
    evaluated = quality_rules.apply_rules(_texts(spark, data_dir)).drop("text")
    return evaluated.withColumn("failed_rules", array_join("failed_rules", ","))


def run_resharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table into eight shards of equal byte size and return each document's location."""
    manifest = resharding.build_manifest(spark, f"{data_dir}/documents.parquet")
    output_path = new_workspace_path(spark)
    resharding.reshard(
        spark, manifest, resharding.equal_capacities(manifest, NUM_SHARDS), output_path
    )
    return resharding.read_shards(spark, output_path).select(
        "doc_id",
        resharding.row_size().alias("size"),
        crc32(content()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = pack_for_training(_texts(spark, data_dir))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` using the production vocabulary and context length."""
    config = packing.PackingConfig(capacity=CONTEXT_TOKENS)
    return packing.pack_documents(
        docs, Vocabulary.named(VOCABULARY_FILE), END_ID, config
    )


def run_token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context length. Uses a fresh cache by default."""
    vocabulary = Vocabulary.named(VOCABULARY_FILE)
    counts = count_tokens(
        _texts(spark, data_dir), vocabulary, cache_path or new_workspace_path(spark)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the matching item."""
    return flag_leaks(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.9 on three-word shingles."""
    return JaccardJoin(
        _texts(spark, data_dir), SimilarityConfig(width=3, threshold=0.9)
    ).components()


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text features and its source and language priors."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    return fit_and_score_quality(docs, read_table(spark, data_dir, "labels")).drop(
        "text", "source", "lang"
    )


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the quality classifier and score ``docs``.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    return score_quality(docs, fit_quality(docs, labels), col("source"), col("lang"))


def run_suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 200+ bytes and return removal counts and a digest of what remains."""
    return remove_repeats(_texts(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
