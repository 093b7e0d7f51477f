"""Language identification using rank-order n-gram profiles.

Based on Cavnar and Trenkle (1994), "N-Gram-Based Text Categorization". A profile lists the most
frequent n-grams of a text or language. An n-gram is one to three lowercase letters of a word, with
each word boundary counting as a letter. It is packed into an integer using 21 bits per letter.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from roadreel.llm.batches import (
    map_text_batches,
    find_run_starts,
    sanitize_text,
    with_batch_columns,
)
from roadreel.workers import values_of

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_WORD_END = 1
_CHARS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in descending order of frequency."""

    by_language: dict[str, list[int]]
    size: int

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the nearest language by out-of-place distance, and 1 minus the normalized distance."""
        ngrams, counts = count_ngrams(text)
        if not (len(ngrams) and self.by_language):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        languages, vocabulary, ranks = self._table
        rows = vocabulary.searchsorted(profile).clip(max=len(vocabulary) - 1)
        language_ranks = np.where(
            (vocabulary[rows] == profile)[:, None], ranks[rows], -1
        )
        rank_diffs = np.abs(language_ranks - np.arange(len(profile))[:, None])
        distances = np.where(language_ranks < 0, self.size, rank_diffs).sum(axis=0)
        best_idx = distances.argmin()
        return languages[best_idx], 1 - distances[best_idx] / (self.size * len(profile))

    @cached_property
    def _table(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        languages = sorted(self.by_language)
        vocabulary = np.unique(np.concatenate(list(self.by_language.values())))
        ranks = np.full(
            (len(vocabulary), len(languages)), -1, np.min_scalar_type(-self.size)
        )
        for column, language in enumerate(languages):
            ngrams = self.by_language[language]
            ranks[vocabulary.searchsorted(ngrams), column] = np.arange(len(ngrams))
        return languages, vocabulary, ranks


def learn_profiles(
    docs: DataFrame,
    size: int = 400,
    lang_col: str = "lang",
    text_col: str = "text",
    max_languages: int = 500,
) -> LanguageProfiles:
    """Count n-grams in the full text of all labelled documents and keep the top ``size`` per language.

    Frequency ties are broken by shorter n-gram, then by code point order. To bound the model size,
    raises ``ValueError`` if there are more than ``max_languages`` languages.
    """

    def count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                ngrams, counts = count_ngrams(" ".join(values_of(texts)))
                yield pa.repeat(language, len(ngrams)), ngrams, counts

    labelled_df = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).where("lang IS NOT NULL")
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    profiles = (
        map_text_batches(
            labelled_df,
            count_by_language,
            "lang STRING, gram BIGINT, count BIGINT",
            8 << 20,
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        # Spark pushes this rank limit down into each task before shuffling by language.
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") <= size)
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(rank, gram))).gram"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"{lang_col} holds more than {max_languages} languages")
    return LanguageProfiles(dict(profiles), size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, where 1 is an exact profile match.

    Text that is null or has no letters gets ``und`` with score 0, as does all text when ``profiles``
    is empty. Ties are broken by language name.
    """

    def identify_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(profiles.nearest, values_of(texts))))

    return with_batch_columns(
        docs, sanitize_text(text_col), identify_batch, "lang_pred STRING, score DOUBLE"
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of ``text`` in ascending order, and their counts."""
    padded = f" {text}  "
    trigrams, counts = _count_trigrams(padded[: _CHARS_PER_CHUNK + 2])
    for start in range(_CHARS_PER_CHUNK, len(padded) - 2, _CHARS_PER_CHUNK):
        chunk_result = _count_trigrams(padded[start : start + _CHARS_PER_CHUNK + 2])
        trigrams, counts = map(np.concatenate, zip((trigrams, counts), chunk_result))
        order = np.argsort(trigrams, kind="stable")
        trigrams, counts = _sum_by_sorted_key(trigrams[order], counts[order])

    # Sorted trigrams are also sorted by prefix, so bigrams and unigrams need no extra sort.
    bigrams, bigram_counts = _sum_by_sorted_key(trigrams >> _CODE_POINT_BITS, counts)
    unigrams, unigram_counts = _sum_by_sorted_key(
        bigrams >> _CODE_POINT_BITS, bigram_counts
    )
    is_letter = unigrams != _WORD_END
    is_complete = trigrams % (1 << _CODE_POINT_BITS) != 0
    return (
        np.concatenate([unigrams[is_letter], bigrams, trigrams[is_complete]]),
        np.concatenate([unigram_counts[is_letter], bigram_counts, counts[is_complete]]),
    )


def _count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the trigrams starting at each position. The third letter is 0 past the end of a word."""
    letters = _build_letter_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    first = letters[:-2].astype(np.int64)
    second = letters[1:-1]
    in_word = second != _WORD_END
    trigrams = (first << _CODE_POINT_BITS | second) << _CODE_POINT_BITS | letters[
        2:
    ] * in_word
    trigrams = np.sort(trigrams[in_word | (first != _WORD_END)])
    starts = find_run_starts(trigrams)
    return trigrams[starts], np.diff(starts, append=len(trigrams))


def _sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(counts, starts)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and non-letters to ``_WORD_END``."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letters = np.flatnonzero(np.strings.isalpha(code_points.view("U1")))
    table = np.full(len(code_points), _WORD_END, np.int32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
