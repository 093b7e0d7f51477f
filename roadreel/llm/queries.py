"""Queries that run each operator with production settings on a directory of Parquet tables.

Texts, ids and spans are reported as digests, which are small enough to compare between runs. Where
a query's columns can be expressed in plain SQL, a ``..._SQL`` constant gives the DuckDB equivalent.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from roadreel.llm import (
    byte_bpe,
    languages,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    secret_scan,
    token_counts,
    token_store,
)
from roadreel.runtime import new_scratch_uri, repartition_if_small

# File names relative to TOKENIZER_DIR.
COUNTING_TOKENIZER = "piece_bpe_32k.model"
STORING_TOKENIZER = "word_bpe_49k.json"
MERGE_RANKS = "byte_bpe_multi_50k.tiktoken"

CONTEXT_TOKENS = 4096
END_ID = 2

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = token_counts.count_tokens(
        _read_documents(spark, sf_dir), COUNTING_TOKENIZER
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read it back and summarize each document."""
    docs = _read_documents(spark, sf_dir)
    store_uri = new_scratch_uri(spark, "tokens")
    stored_docs = token_store.write_token_store(
        docs, store_uri, STORING_TOKENIZER, END_ID
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size in bytes."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_source_rates(docs))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.85."""
    minhash = near_duplicates.MinHash(threshold=0.85)
    return near_duplicates.find_near_duplicate_groups(
        _read_documents(spark, sf_dir), minhash
    )


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{_WORD_PATTERN}') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 3, 2))) AS i FROM worded WHERE len(w) > 0)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared s JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * s.n >= 85 * (x.n + y.n - s.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = component_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the 20% holdout set."""
    docs = _read_documents(spark, sf_dir)
    held_out = expr("crc32(binary(string(doc_id))) % 5 = 0")
    predictions = languages.identify_languages(
        docs, languages.learn_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE, and hash the token ids and decoded text."""
    return byte_bpe.round_trip(_read_documents(spark, sf_dir), MERGE_RANKS).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.build_index(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def removed_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and report removals per document."""
    return repeats.remove_repeats(_read_documents(spark, sf_dir), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and filter result, using rules learned from the labels."""
    docs = _read_documents(spark, sf_dir)
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "rejected_by"
    return quality.evaluate_quality(docs, rules).select(
        "doc_id", *count_cols, *result_cols
    )


QUALITY_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '{_WORD_PATTERN}') AS w,
           list_filter(string_split(t, chr(10)), lambda line: regexp_matches(line, '{_WORD_PATTERN}')) AS l
    FROM documents),
windows AS (
    SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, w[i], w[i + 1], w[i + 2]) AS n
    FROM (SELECT doc_id, w, unnest(range(1, len(w) - 1)) AS i FROM split)),
repeated AS (
    SELECT doc_id, count(DISTINCT j) AS n
    FROM (SELECT doc_id, unnest(range(i, i + 3)) AS j FROM windows WHERE n > 1) GROUP BY ALL)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
       len(l) - len(list_distinct(l)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)"""


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: known-pattern matches, and all spans including random strings."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    docs = _read_documents(spark, sf_dir)
    pattern_spans = F.filter(
        "secrets", lambda span: span.kind != secret_scan.RANDOM_KIND
    )
    return secret_scan.find_secrets(docs, secret_scan.learn_cutoffs(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, sf_dir, "documents"))
