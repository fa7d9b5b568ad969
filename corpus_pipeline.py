"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and
``benchmark`` tables. All but the last preserve their input columns, including extra columns of any
name. IDs may be null or duplicated, texts are not truncated, and empty input gives empty output.
``run`` materializes each stage's output in the shared directory, so losing an executor only
requires recomputing part of one stage.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from daybook.llm.decontamination import drop_leaks
from daybook.llm.frames import materialize
from daybook.llm.jaccard import JaccardJoin, SimilarityConfig
from daybook.llm.queries import fit_and_score_quality, pack_for_training, read_table
from daybook.llm.repeats import remove_repeats
from daybook.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    inputs = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("original")
    )
    scored_df = fit_and_score_quality(inputs, read_table(spark, sf_dir, "labels"))
    return scored_df.where("kept").select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping each group's lowest ID."""
    return JaccardJoin(docs, SimilarityConfig(width=5, threshold=0.8)).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte passages and drop documents left with no words.

    ``n_chars`` is recomputed from the new text. Unmodified documents are kept, even if empty.
    """
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", struct("*").alias("original")), length=200
    )
    original = col("original")
    is_unchanged = col("n_removed") == 0
    updated = original.withField("text", col("text")).withField(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
    filtered_df = deduped_df.where(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(
        when(is_unchanged, original).otherwise(updated).alias("row")
    ).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token IDs into training sequences. Empty text yields only the end token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn raw documents into training sequences.")
    parser.add_argument(
        "tables", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
