"""A five-stage pipeline that turns raw documents into a training sequence.

Each stage takes a SparkSession, the previous stage's output and the folder of input tables. All but the last
preserve their input columns, including any extra ones. Empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import build_session
from cohortkit.llm.curriculum import mix_documents
from cohortkit.llm.decontamination import drop_contaminated
from cohortkit.llm.language_id import LanguageModel, filter_by_language_score
from cohortkit.llm.queries import TRAINING_MIX, read_corpus_table
from cohortkit.llm.rows import make_unique_column_name
from cohortkit.llm.secrets import redact_secrets
from cohortkit.llm.simhash import drop_near_duplicates
from cohortkit.runtime.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters or a low language score, and fill in missing `lang` values."""
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster SimHash fingerprints linked by Hamming distance <= 4 and keep the row with the smallest ID in each."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. Rows without secrets are unchanged."""
    original_col = make_unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, sorted by training `position`. Documents with no words are excluded."""
    return mix_documents(docs, TRAINING_MIX)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and mix a corpus into a training sequence."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder for the sequence, as Parquet files in training order",
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input).write.parquet(
        arguments.output
    )
