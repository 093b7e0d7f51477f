"""Test that chunked token counts match the tokenizer libraries' counts on the full text."""

import base64
import random

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from roadreel.llm import queries
from roadreel.llm.token_counts import _get_encoder, count_tokens
from roadreel.llm.vocabularies import Vocabulary
from tests.compare import assert_same_rows
from tests.llm import corpora


def make_reference_token_counter(tokenizer_name: str):
    vocabulary = Vocabulary.read(tokenizer_name)
    if tokenizer_name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda text: len(model.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_token_count_query_matches_reference_tokenizer(spark, texts):
    reference_count = make_reference_token_counter(queries.COUNTING_TOKENIZER)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len((row["text"] or "").encode()),
            "n_tokens": reference_count(row["text"]),
            "over_limit": reference_count(row["text"]) > 4096,
        }
        for row in corpora.stored(texts)
    ]
    assert_same_rows(queries.document_token_counts(spark, texts), expected)


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    assert (
        len(list(_get_encoder(Vocabulary.read(name)).pieces("one two three", 1))) == 3
    )
    rows = corpora.edge_case_documents()
    reference_count = make_reference_token_counter(name)
    counts_df = count_tokens(
        corpora.frame(spark, rows), name, piece_chars=1, batch_bytes=500
    )
    expected = [
        {"text": row.get("text"), "n_tokens": reference_count(row.get("text"))}
        for row in rows
    ]
    assert_same_rows(counts_df, expected)


def test_long_texts_without_space_delimited_words_are_counted_in_small_chunks(spark):
    rng = random.Random(0)
    name = queries.COUNTING_TOKENIZER
    texts = [
        "".join(rng.choices("的一是不了人我在有他這中大來上鑫。", k=100_000)),
        base64.b64encode(rng.randbytes(75_000)).decode(),
        "\n".join(rng.choices(["alpha", "beta", "gamma"], k=20_000)),
        ", ".join(rng.choices(["alpha", "beta", "gamma"], k=20_000)),
        "\N{GRINNING FACE}" * 30_000,
    ]
    encoder = _get_encoder(Vocabulary.read(name))
    reference_count = make_reference_token_counter(name)
    assert (
        max(len(chunk) for text in texts for chunk, _ in encoder.terms(text, 512))
        < 1100
    )
    counts_df = count_tokens(corpora.frame(spark, corpora.make_documents(texts)), name)
    assert_same_rows(
        counts_df, [{"text": text, "n_tokens": reference_count(text)} for text in texts]
    )


def test_signed_chunk_counts_sum_to_full_text_token_count():
    encoder = _get_encoder(Vocabulary.read(queries.COUNTING_TOKENIZER))
    fragments = [
        *"aeht1.,=é語鑫▁ \n\t\0\N{COMBINING ACUTE ACCENT}",
        "  ",
        "<s>",
        "<0x0A>",
        "the",
        "ing",
    ]

    @given(st.lists(st.sampled_from(fragments)).map("".join), st.integers(1, 4))
    @settings(max_examples=1000, deadline=None, derandomize=True, database=None)
    def assert_counts_match(text, chunk_chars):
        terms = encoder.terms(text, chunk_chars)
        total = sum(sign * len(encoder.encode([chunk])[0]) for chunk, sign in terms)
        assert total == len(encoder.encode([text])[0])

    assert_counts_match()


def test_text_is_not_split_when_tokenizer_merges_across_spaces(spark, tmp_path):
    vocabulary = {"q": 0, " ": 1, "q ": 2, "q q": 3}
    model = tokenizers.models.BPE(vocabulary, [("q", " "), ("q ", "q")])
    tokenizers.Tokenizer(model).save(str(tmp_path / "phrases.json"))
    docs_df = corpora.frame(spark, [{"text": "q q"}])
    assert (
        count_tokens(docs_df, tmp_path / "phrases.json", piece_chars=1).first().n_tokens
        == 1
    )
