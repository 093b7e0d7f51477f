"""Tests for rank-order language profiles: reference n-gram counts and held-out accuracy."""

from collections import Counter
from functools import reduce
from zlib import crc32

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from roadreel.llm import queries
from roadreel.llm.languages import count_ngrams, identify_languages, learn_profiles
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora


def reference_ngram_counts(text: str | None) -> Counter:
    letters = "".join(char.lower()[0] if char.isalpha() else " " for char in text or "")
    counts = Counter(
        reduce(
            lambda acc, letter: acc << 21 | ord(letter), word[start : start + size], 0
        )
        for word in (f"\x01{word}\x01" for word in letters.split())
        for size in (1, 2, 3)
        for start in range(len(word) - size + 1)
    )
    del counts[1]
    return counts


def rank_ngrams(counts: Counter) -> dict[int, int]:
    top_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:400]
    return {ngram: rank for rank, ngram in enumerate(top_ngrams)}


@given(st.text())
@example(corpora.random_text(25_000, seed=4))
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
def test_ngram_counts_match_reference(text):
    assert list(zip(*count_ngrams(text))) == sorted(
        reference_ngram_counts(text).items()
    )


def test_query_minimizes_out_of_place_distance(spark, texts):
    rows = corpora.stored(texts)
    counts_by_language = {}
    for row in rows:
        doc_id = row["doc_id"]
        row["held_out"] = (
            None if doc_id is None else crc32(str(doc_id).encode()) % 5 == 0
        )
        if row["held_out"] is False and row["lang"]:
            counts_by_language.setdefault(row["lang"], Counter()).update(
                reference_ngram_counts(row["text"])
            )
    profiles = {
        language: rank_ngrams(counts) for language, counts in counts_by_language.items()
    }

    expected = []
    for row in rows:
        doc_ranks, prediction = rank_ngrams(reference_ngram_counts(row["text"])), {
            "lang_pred": "und",
            "score": 0.0,
        }
        if doc_ranks:
            distance, language = min(
                (
                    sum(
                        abs(profile[g] - r) if g in profile else 400
                        for g, r in doc_ranks.items()
                    ),
                    language,
                )
                for language, profile in profiles.items()
            )
            prediction = {
                "lang_pred": language,
                "score": 1 - distance / (400 * len(doc_ranks)),
            }
        expected.append(
            {"doc_id": row["doc_id"], "held_out": row["held_out"]} | prediction
        )
    assert_same_rows(queries.predicted_languages(spark, texts), expected)


def test_accuracy_on_held_out_documents(spark, medium_corpus):
    labels = {row["doc_id"]: row["lang"] for row in corpora.stored(medium_corpus)}
    held_out = collect_rows(
        queries.predicted_languages(spark, medium_corpus).where("held_out")
    )
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) > 0.97 * len(held_out)


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    docs = corpora.frame(
        spark, [{"text": "same", "lang": lang} for lang in ("zz", "aa", None)]
    )
    tied_profiles = learn_profiles(docs)
    empty_profiles = learn_profiles(docs.where("lang IS NULL"))
    assert {
        row.lang_pred for row in identify_languages(docs, tied_profiles).take(3)
    } == {"aa"}
    assert {
        row.lang_pred for row in identify_languages(docs, empty_profiles).take(3)
    } == {"und"}
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_profiles(docs, max_languages=1)
