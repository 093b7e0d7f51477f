"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage consumes the previous stage's output. All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from roadreel.llm import byte_bpe, mixing, near_duplicates, quality, secret_scan
from roadreel.llm.batches import sanitize_text
from roadreel.llm.queries import MERGE_RANKS, read_table
from roadreel.runtime import scratch, repartition_if_small, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or those learned from the corpus labels."""
    docs = repartition_if_small(docs)
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (similarity threshold 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, preserving the surrounding text, and recompute ``n_chars``."""
    redacted_df = secret_scan.redact_secrets(docs, secret_scan.learn_cutoffs(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its byte count.

    Upsampled copies of a document share its ``doc_id``.
    """
    mixed_df = mixing.mix_sources(
        docs.select(struct("*").alias("doc")),
        mixing.compute_source_rates(docs),
        source_col="doc.source",
        key_cols=("doc.doc_id", "doc.text"),
    )
    return mixed_df.select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as byte-level BPE token ids and flag whether they decode back to it."""
    return byte_bpe.round_trip(docs, MERGE_RANKS).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == sanitize_text("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet tables to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *initial_steps, penultimate_step, final_step = (step for _, step in STAGES)
    with scratch(spark) as scratch_dir:
        for step in initial_steps:
            docs = stage(step(spark, docs, sf_dir), scratch_dir)
        # The result reads this table lazily, so it must outlive the scratch directory.
        docs = stage(penultimate_step(spark, docs, sf_dir))
    return final_step(spark, docs, sf_dir)
