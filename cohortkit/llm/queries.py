"""Predefined queries over a folder of corpus tables, configured with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.chat import render_speaker_perspectives
from cohortkit.llm.curriculum import MixConfig, plan_curriculum
from cohortkit.llm.decontamination import flag_contaminated
from cohortkit.llm.embedding_dedup import group_similar_vectors
from cohortkit.llm.language_id import LanguageModel
from cohortkit.llm.repeats import remove_duplicate_substrings
from cohortkit.llm.secrets import PATTERN_KINDS, scan_secrets
from cohortkit.llm.simhash import group_near_duplicates
from cohortkit.llm.toxicity import ToxicityModel, score_toxicity
from cohortkit.operators.skew import fits_one_task
from cohortkit.runtime.files import join_path

# Schedules are assigned to sources round-robin. They integrate to 3, 1 and 2 and sum to 6 at every point:
# the first ramps up, the second decays, and the third peaks at the midpoint.
TRAINING_MIX = MixConfig(
    schedules=[(2.5, 2.5, 4.5), (2, 1, 0), (1.5, 2.5, 1.5)], budget=1.5, max_epochs=2
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table.

    Text processing is expensive per byte, so a table that fits in one scan task is repartitioned across all cores.
    """
    docs = read_corpus_table(spark, folder, "documents")
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if fits_one_task(docs)
        else docs
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts by kind and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, folder), with_names=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("random")).cast("long").alias("n_random"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, folder), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    docs = read_documents(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = LanguageModel.fit(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.predict(F.col("text")).alias("found"),
    )
    return predictions.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity on a scale of 0 (clean), 1 (mildly toxic) and 2 (severely toxic)."""
    docs = read_documents(spark, folder)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, folder, "labels"), "toxic", split_toxic_into=2
    )
    return score_toxicity(docs, model)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per participant, with a mask marking that participant's turns."""
    return render_speaker_perspectives(
        read_corpus_table(spark, folder, "conversations")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, and at which positions."""
    plan = plan_curriculum(read_documents(spark, folder), TRAINING_MIX)
    doc_positions = plan.sequence.groupBy("serial").agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    )
    positions = F.coalesce("positions", F.array())
    return plan.documents.join(doc_positions, "serial", "left").select(
        F.col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size(positions)).alias("taken"),
        "source",
        positions.alias("positions"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with cosine similarity >= 0.98 within each label, keeping the smallest id per group."""
    return group_similar_vectors(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.98, within="label"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes. Report removal counts and a digest of the remaining bytes."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        read_documents(spark, folder), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
