"""Byte-level BPE encoding and decoding from a merge ranks file. Requires no shuffle."""

import base64
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import Split

from roadreel.llm import batches
from roadreel.llm.automata import ID_BYTES, MergeTransducer, IncrementalUtf8Decoder
from roadreel.llm.vocabularies import Vocabulary
from roadreel.llm.words import WordCache, Words

# Pre-tokenization pattern. Contractions, letters, digits, other symbols and whitespace are encoded
# as separate pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# These limits keep per-worker state, including the transducer's transitions, to about 130 MB.
_WORD_CACHE_SIZE = 200_000
_IDS_PER_BATCH = 1 << 16

_BYTES = np.arange(256)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_OTHER_ASCII = (_BYTES < 0x80) & ~_IS_ASCII_LETTER
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(_BYTES, list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


def encode(
    docs: DataFrame, ranks_file: str | os.PathLike, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the BPE token ids of each ``SPLIT_PATTERN`` match, without special tokens.

    Each line of ``ranks_file`` holds a Base64-encoded token and its rank. Null or empty text yields
    no ids. Letters and digits are classified by the Tokenizers library's Unicode version.
    """
    vocabulary = Vocabulary.read(ranks_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_get_codec(vocabulary).encode(texts)]

    return batches.with_batch_columns(
        docs, batches.sanitize_text(text_col), encode_batch, "ids ARRAY<INT>"
    )


def decode(
    docs: DataFrame, ranks_file: str | os.PathLike, ids_col: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the token ids.

    A null list decodes to an empty string. Null ids, out-of-vocabulary ids and invalid UTF-8
    sequences each decode to U+FFFD.
    """
    vocabulary = Vocabulary.read(ranks_file)

    def decode_batch(ids: pa.Array) -> list[list[str]]:
        return [_get_codec(vocabulary).decode(ids)]

    return batches.with_batch_columns(
        docs, col(ids_col), decode_batch, "decoded STRING"
    )


def round_trip(
    docs: DataFrame, ranks_file: str | os.PathLike, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""
    vocabulary = Vocabulary.read(ranks_file)

    def round_trip_batch(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        ids = _get_codec(vocabulary).encode(texts)
        return ids, _get_codec(vocabulary).decode(ids)

    output_ddl = "ids ARRAY<INT>, decoded STRING"
    return batches.with_batch_columns(
        docs, batches.sanitize_text(text_col), round_trip_batch, output_ddl
    )


class _Codec:
    def __init__(self, vocabulary: Vocabulary):
        lines = map(bytes.split, filter(None, vocabulary.content.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._splitter = Split(tokenizers.Regex(SPLIT_PATTERN), "isolated")
        self._memo = WordCache(self._transduce, _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.Array:
        words = _split_at_piece_boundaries(texts)
        packed_ids = words.replaced(self._memo(words.distinct))
        ids = batches.get_byte_view(packed_ids).view("<i4")
        return batches.to_list_array(ids, batches.get_offsets(packed_ids) // ID_BYTES)

    def decode(self, id_lists: pa.Array) -> list[str]:
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((0 <= ids) & (ids < unknown_id), ids, unknown_id)
        )
        data = batches.get_byte_view(tokens)
        byte_offsets = batches.get_offsets(tokens)

        def decode_range(start: int, end: int) -> Iterator[str]:
            decoder = IncrementalUtf8Decoder()
            for pos in range(start, end, _IDS_PER_BATCH):
                chunk = data[
                    byte_offsets[pos] : byte_offsets[min(pos + _IDS_PER_BATCH, end)]
                ]
                yield decoder.feed(chunk.tobytes())
            yield decoder.finish()

        offsets = batches.get_offsets(id_lists).tolist()
        return ["".join(parts) for parts in map(decode_range, offsets, offsets[1:])]

    def _transduce(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            yield b"".join(
                [self._transducer.encode(piece.encode()) for piece in self._split(word)]
            )

    def _split(self, word: str) -> list[str]:
        """Return the ``SPLIT_PATTERN`` matches. ``regex`` is faster, but recognizes newer Unicode
        letters than Tokenizers does. Python also lacks those letters, so ``isprintable`` detects them.
        """
        if word.isascii() or "".join(word.split()).isprintable():
            return self._pattern.findall(word)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(word)]

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a final U+FFFD entry for unknown ids."""
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(self._ranks.values()) + 2
        )
        for token, rank in self._ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.large_binary())


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> _Codec:
    return _Codec(vocabulary)


def _split_at_piece_boundaries(texts: pa.Array) -> Words:
    """Split texts at guaranteed piece boundaries, so repeated segments are pre-tokenized only once.

    Two adjacent bytes guarantee a boundary before a space followed by non-whitespace, and between
    an ASCII letter and an ASCII non-letter.
    """
    data = batches.get_byte_view(texts)
    offsets = batches.get_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BEGIN_SPACE.take(data[1:])
    # Ignore the lookahead at each text's last byte, since the next byte belongs to another text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= _IS_ASCII_LETTER.take(data[:-1]) & _IS_OTHER_ASCII.take(
        data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.listed(
        batches.byte_strings(data, boundaries), boundaries.searchsorted(offsets)
    )
