"""Detect and redact credentials using known patterns and a statistical randomness test.

A corpus contains so many long identifiers and paths that any fixed threshold yields false
positives. A first pass therefore builds a histogram of all candidates' p-values, and the
Benjamini-Hochberg procedure (1995) derives cutoffs from it. Cutoffs are stratified by encoding and
length bucket, because a short string gives weaker evidence and has more harmless look-alikes.
"""

import re
from collections.abc import Iterator, Mapping
from math import floor, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, struct

from roadreel.llm.batches import map_text_batches, sanitize_text, with_batch_columns
from roadreel.llm.randomness import infer_encoding

# Known secret formats, as (regex, capture group, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

_CANDIDATE_PATTERN = r"([A-Za-z0-9+/_-]{20,})={0,2}"
_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

# P-values are binned into levels by rounding up to 2 ** (-level / 4).
_LEVELS_PER_HALVING = 4
_MAX_LEVEL = 256

# The minimum significant level for each stratum (encoding and length bucket).
Cutoffs = Mapping[str, int]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def learn_cutoffs(
    docs: DataFrame, max_fdr: float = 0.02, text_col: str = "text"
) -> Cutoffs:
    """Compute cutoffs that limit the randomness test's false discovery rate to ``max_fdr``.

    Candidates are deduplicated, so each counts once regardless of how often it occurs.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            scores = {
                (xxhash.xxh3_64_digest(match[1].encode()), stratum, level)
                for _, match, stratum, level in _score_candidates(batch["text"])
            }
            if scores:
                yield list(zip(*scores))

    text_df = docs.select(sanitize_text(text_col).alias("text"))
    stratum_window = Window.partitionBy("stratum")
    cutoffs_df = (
        map_text_batches(
            text_df, score_batches, "token BINARY, stratum STRING, level INT"
        )
        .distinct()
        .groupBy("stratum", "level")
        .count()
        .withColumn("rank", F.sum("count").over(stratum_window.orderBy(desc("level"))))
        .withColumn("tests", F.sum("count").over(stratum_window))
        .where(
            f"pow(2, -level / {_LEVELS_PER_HALVING}) <= double({max_fdr}) * rank / tests"
        )
        .groupBy("stratum")
        .min("level")
    )
    return dict(cutoffs_df.collect())


def find_secrets(
    docs: DataFrame, cutoffs: Cutoffs, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of (``kind``, ``start``, ``end``) spans, sorted by start, then kind.

    Offsets are in code points. Matches of one pattern never overlap, but those of different
    patterns may. A ``random`` span is added unless pattern matches already cover it. Null or empty
    text produces no spans.
    """
    schema = "secrets ARRAY<STRUCT<kind STRING, start INT, end INT>>"
    return with_batch_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: [_find_secret_spans(texts, cutoffs)],
        schema,
    )


def redact_secrets(
    docs: DataFrame,
    cutoffs: Cutoffs,
    text_col: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous range flagged by ``find_secrets`` with ``marker``, preserving nulls."""

    def redact(texts: pa.Array) -> list[list[str | None]]:
        texts_with_spans = zip(texts, _find_secret_spans(texts, cutoffs))
        return [
            [
                marker.join(_split_around_spans(text.as_py(), spans)) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    nested_df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    redacted_df = with_batch_columns(
        nested_df, sanitize_text("text"), redact, "redacted STRING"
    )
    updated_row = col("row").withField(text_col, coalesce("redacted", "text"))
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def _find_secret_spans(texts: pa.Array, cutoffs: Cutoffs) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    coverage_masks = {}

    def add_span(row: int, kind: str, match: re.Match) -> None:
        if row not in coverage_masks:
            coverage_masks[row] = np.zeros(len(match.string), bool)
        if kind != RANDOM_KIND or not coverage_masks[row][slice(*match.span(1))].all():
            coverage_masks[row][slice(*match.span())] = True
            spans[row].append(Span(kind, *match.span()))

    for kind, (pattern, group, min_length) in PATTERNS.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match[group]) >= min_length:
                add_span(row, kind, match)
    for row, match, stratum, level in _score_candidates(texts):
        if stratum in cutoffs and level >= cutoffs[stratum]:
            add_span(row, RANDOM_KIND, match)
    return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]


def _score_candidates(texts: pa.Array) -> Iterator[tuple[int, re.Match, str, int]]:
    """Yield (row, match, stratum, level) for each long string that fits a known encoding."""
    for row, match in _iter_matches(texts, _CANDIDATE_PATTERN):
        token = match[1]
        if not _WORD_OR_NUMBER.fullmatch(token) and (encoding := infer_encoding(token)):
            p_value = max(
                encoding.p_value(token), 2 ** (-_MAX_LEVEL / _LEVELS_PER_HALVING)
            )
            stratum = f"{encoding.name}/{1 << floor(log2(len(token)))}"
            yield row, match, stratum, floor(-log2(p_value) * _LEVELS_PER_HALVING)


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row, match) pairs, prefiltering in Arrow so Python scans only the few matching rows."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text before, between and after the spans."""
    cursor = spans[0].start
    yield text[:cursor]
    for span in spans:
        if span.start > cursor:
            yield text[cursor : span.start]
        cursor = max(cursor, span.end)
    yield text[cursor:]
