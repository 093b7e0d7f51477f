"""Tests for the BPE transducer, using tiktoken as the reference, and for decoding to text."""

import base64
import random
import struct
import sys
from hashlib import sha256

import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from roadreel.llm import byte_bpe, queries
from roadreel.llm.automata import MergeTransducer, IncrementalUtf8Decoder
from roadreel.llm.vocabularies import Vocabulary
from roadreel.llm.words import WordCache
from tests.compare import assert_same_rows
from tests.llm import corpora

VOCABULARY = Vocabulary.read(queries.MERGE_RANKS)
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, VOCABULARY.content.splitlines())
}
examples = settings(max_examples=400, deadline=None, derandomize=True, database=None)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


TIKTOKEN_ENCODING = make_tiktoken_encoding(RANKS)


def test_query_matches_tiktoken_and_round_trips(spark, texts):
    expected = []
    for row in corpora.stored(texts):
        ids = TIKTOKEN_ENCODING.encode_ordinary(text := row["text"] or "")
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append(
            {"doc_id": row["doc_id"], "n_tokens": len(ids)}
            | dict(zip(["ids_sha256", "decoded_sha256"], digests))
        )
    assert_same_rows(queries.byte_bpe_digests(spark, texts), expected)


@given(
    st.lists(
        st.text("aelstÉ語1'.! \n\t\xa0\x85\x1c\N{EM SPACE}\N{EURO SIGN}"), min_size=1
    )
)
@examples
def test_whitespace_and_symbol_splitting_matches_tiktoken(texts):
    encoded = byte_bpe._get_codec(VOCABULARY).encode(pa.array(texts)).to_pylist()
    assert encoded == [TIKTOKEN_ENCODING.encode_ordinary(text) for text in texts]


def test_new_unicode_character_classification_matches_tiktoken():
    new_characters = [
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if not character.isalnum() and regex.match(r"[\p{L}\p{N}]", character)
    ]
    # A contraction is a separate pre-token after a letter or digit, but not after a symbol.
    texts = [f"{character}'s" for character in new_characters]
    encoded = (
        byte_bpe._get_codec(VOCABULARY).encode(pa.array(texts, pa.string())).to_pylist()
    )
    assert [
        text
        for text, ids in zip(texts, encoded)
        if ids != TIKTOKEN_ENCODING.encode_ordinary(text)
    ] == []


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=40), max_size=8),
    st.sampled_from([3, 1000]),
)
@examples
def test_transducer_matches_tiktoken_for_any_ranks_despite_cache_eviction(
    tokens, pieces, max_transitions
):
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(token_bytes)}
    transducer = MergeTransducer(ranks, max_transitions)
    encoding = make_tiktoken_encoding(ranks)
    for piece in pieces:
        ids = encoding.encode_ordinary(piece)
        assert transducer.encode(piece.encode()) == struct.pack(f"<{len(ids)}i", *ids)


def test_lookahead_is_bounded_for_long_inputs():
    transducer = MergeTransducer(RANKS)
    transducer.encode(b"a" * 50_000)
    assert len(transducer._states) < 50
    transducer.encode(bytes(random.Random(0).choices(b"etaoinshr", k=50_000)))
    assert max(len(part) for state in transducer._states for part in state) <= 32


@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
@examples
def test_incremental_decoder_handles_arbitrary_bytes_and_chunking(chunks):
    decoder = IncrementalUtf8Decoder()
    chunks = list(map(bytes, chunks))
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_incremental_decoder_emits_character_on_its_last_byte():
    decoder = IncrementalUtf8Decoder()
    assert [decoder.feed(bytes([byte])) for byte in "a€".encode()] == ["a", "", "", "€"]


def test_undecodable_ids_become_replacement_characters(spark):
    texts = ["語" * 70_000, "plain"]
    encoded_df = byte_bpe.encode(
        corpora.frame(spark, corpora.make_documents(texts)), queries.MERGE_RANKS
    )
    letter_id = RANKS[b"a"]
    lead_byte_id = RANKS[b"\xe2"]
    invalid_rows = [
        (2, None),
        (3, []),
        (4, [letter_id, None, -1, 10**6, lead_byte_id, letter_id, lead_byte_id]),
    ]
    ids_df = spark.createDataFrame(invalid_rows, "doc_id BIGINT, ids ARRAY<INT>")
    ids_df = ids_df.union(encoded_df.select(ids_df.columns))
    decoded = [*texts, "", "", "a????a?".replace("?", "\N{REPLACEMENT CHARACTER}")]
    expected = [
        {"doc_id": doc_id, "decoded": text} for doc_id, text in enumerate(decoded)
    ]
    assert_same_rows(byte_bpe.decode(ids_df, queries.MERGE_RANKS), expected)


def test_full_word_cache_retains_earliest_entries():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or map(str.encode, words), capacity=4
    )
    for words in ("abcdef", "af"):
        assert cache(pa.array(list(words))).to_pylist() == [
            word.encode() for word in words
        ]
    assert misses == list("abcdeff")
