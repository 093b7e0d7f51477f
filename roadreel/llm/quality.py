"""Interpretable quality filtering rules: thresholds on text statistics, learned from labels."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, expr, struct, xxhash64

from roadreel.llm import batches
from roadreel.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from roadreel.llm.words import Words
from roadreel.workers import values_of

# ASCII character classes to count, keyed by output column.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_marks": "!\"'()+,-./:;=?@[\\]^_`{}~",
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
}
_STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    *_CHARACTER_CLASSES,
)

# Features available to rules, as SQL expressions over the statistics.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "line_words": "n_words / greatest(n_lines, 1)",
    "n_words": "double(n_words)",
}

# Regardless of the labels, reject texts with fewer than 50 words or over half in repeated trigrams.
BASE_RULES = (
    Rule((Condition("n_words", above=False, threshold=49),)),
    Rule((Condition("repeat_share", above=True, threshold=0.5),)),
)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add statistics computed over the full text. All are 0 if it is null or has no words.

    - ``n_words``, ``n_distinct_words``: total and distinct words.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``word_chars``: non-whitespace characters.
    - ``n_symbols``, ``n_marks``, ``n_digits``, ``n_capitals``: characters in each class.
    """

    def compute_stats(texts: pa.Array) -> list[np.ndarray]:
        return [*_word_counts(texts), *_line_counts(texts), *_character_counts(texts)]

    ddl = ", ".join(f"{name} BIGINT" for name in _STATISTICS)
    return batches.with_batch_columns(
        docs, batches.sanitize_text(text_col), compute_stats, ddl, 128 << 10
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 30_000,
) -> list[Rule]:
    """Learn rules to reject documents that are labelled 0 but pass the base rules.

    Trains on at most ``max_examples`` labelled documents, sampled by hash. Null ids and labels are
    ignored. A document with several labels is low quality if a majority of them are 0. Rules are
    returned in the order learned; without labels the list is empty.
    """
    doc_id = col(id_col).cast("long").alias("doc_id")
    sampled_labels = (
        labels.select(
            doc_id, (col(label_col).cast("double") == 0).cast("int").alias("bad")
        )
        .dropna()
        .groupBy("doc_id")
        .agg((avg("bad") > 0.5).alias("bad"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(doc_id, col(text_col).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        with_statistics(texts)
        .where(first_matching_rule(BASE_RULES, _feature_columns()).isNull())
        # Keep one example per id, since duplicate ids could exceed max_examples.
        .groupBy("doc_id", "bad")
        .agg(F.min(array(*_feature_columns().values())).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return learn_rules(dict(zip(FEATURES, features.T)), examples["bad"].to_numpy())


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule], text_col: str = "text"
) -> DataFrame:
    """Add the statistics, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule).

    The base rules are applied before ``rules``. A null or empty text fails the first base rule.
    """
    features = _feature_columns()
    rejected_by = first_matching_rule([*BASE_RULES, *rules], features)
    return with_statistics(
        docs.drop("base_failed", "kept", "rejected_by"), text_col
    ).select(
        "*",
        first_matching_rule(BASE_RULES, features).isNotNull().alias("base_failed"),
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule], text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with only their original columns."""
    rows = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    return evaluate_quality(rows, rules).where("kept").select("row.*")


def _feature_columns() -> dict[str, Column]:
    return {name: expr(definition) for name, definition in FEATURES.items()}


def _word_counts(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    text_indices = batches.offsets_to_parent_indices(words.offsets)
    # The same word gets a different code in each text, so trigrams never match across texts.
    codes = _factorize_pairs(text_indices, words.codes)
    trigrams = _factorize_pairs(_factorize_pairs(codes[:-2], codes[1:-1]), codes[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    in_repeat = np.zeros(len(codes), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True
    first_seen = batches.find_run_starts(np.maximum.accumulate(codes))
    counts = (
        np.bincount(text_indices[subset], minlength=len(texts))
        for subset in (first_seen, in_repeat)
    )
    return [np.diff(words.offsets), *counts]


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct pair as an integer, in order of first occurrence."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _line_counts(texts: pa.Array) -> np.ndarray:
    counts = []
    for text in values_of(texts.cast(pa.binary())):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts.append((len(lines), len(lines) - len(set(lines))))
    return np.array(counts).T


def _character_counts(texts: pa.Array) -> list[np.ndarray]:
    data = batches.get_byte_view(texts)
    offsets = batches.get_offsets(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    space_or_continuation_bytes = [*b" \t\n\v\f\r", *range(0x80, 0xC0)]
    word_chars = np.diff(offsets) - byte_counts[:, space_or_continuation_bytes].sum(
        axis=1
    )
    class_counts = (
        byte_counts[:, list(chars.encode())].sum(axis=1)
        for chars in _CHARACTER_CLASSES.values()
    )
    return [word_chars, *class_counts]
