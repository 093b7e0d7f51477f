"""Encode texts as serialized arrays of token ids using the Tokenizers library."""

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadreel.llm.batches import byte_strings, get_byte_view, get_offsets
from roadreel.llm.vocabularies import Vocabulary
from roadreel.llm.words import WordCache, Words
from roadreel.workers import values_of

_WORD_CACHE_SIZE = 700_000
_TRAILING_PUNCTUATION = ".,;:!?*#$%&"
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_PROBE_TEXT = "One TWO,\n\tit's (3.5)! Über  naïve señor?! CamelCase.\r\n語 \N{COMBINING ACUTE ACCENT}x#$"


class IdSerializer:
    """Encodes texts to little-endian ids of ``width`` bytes, without adding special tokens.

    If the tokenizer uses an end-of-word suffix and ignores case and whitespace, a word's encoding
    is independent of context, so each distinct word is encoded once and cached. Otherwise, texts
    are encoded whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = tokenizer = vocabulary.tokenizer()
        self.width = 2 if max(tokenizer.get_vocab().values()) < 1 << 16 else 4
        self._memo = WordCache(self._encode_words, _WORD_CACHE_SIZE)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = bool(
            getattr(tokenizer.model, "end_of_word_suffix", None)
            and tokenizer.normalizer is not None
            and tokenizer.pre_tokenizer is not None
            and all(
                token.split() == [token] and token[0] in "<[" for token in added_tokens
            )
        )
        if self._by_word:
            self._spelling = self._letters_as_the_model_sees_them()
            self._letters = "".join(map(chr, self._spelling))
            self._by_word = values_of(
                self.encode(pa.array([_PROBE_TEXT]))
            ) == self._encode([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(self._encode(values_of(texts)), pa.large_binary())
        words = Words.of(texts)
        parts = _split_trailing_punctuation(words.distinct, self._letters)
        return words.replaced(parts.replaced(self._memo(parts.distinct)))

    def pack(self, ids: list[int]) -> bytes:
        return array("H" if self.width == 2 else "I", ids).tobytes()

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self.pack(encoding.ids) for encoding in encodings]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, passing those with only plain letters directly to the model (3x as fast)."""
        mixed_words = [word for word in words if word.strip(self._letters)]
        encoded = dict(zip(mixed_words, self._encode(mixed_words)))
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                encoded[word]
                if word in encoded
                else self.pack(
                    [token.id for token in tokenize(word.translate(self._spelling))]
                )
            )
            for word in words
        ]

    def _letters_as_the_model_sees_them(self) -> dict[int, str]:
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        parts_by_letter = {
            letter: pre_tokenize(normalize(f"a{letter}a")) for letter in _LATIN_LETTERS
        }
        return {
            ord(letter): parts[0][0][1:-1]
            for letter, parts in parts_by_letter.items()
            if len(parts) == 1
        }


@lru_cache(maxsize=1)
def serializer_for(vocabulary: Vocabulary) -> IdSerializer:
    return IdSerializer(vocabulary)


def _split_trailing_punctuation(words: pa.Array, letters: str) -> Words:
    """Split each word into an ASCII-lowercased stem and its trailing punctuation.

    If the stem contains characters outside ``letters``, the word stays whole and its second part
    is empty.
    """
    offsets = get_offsets(words)
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_plain = pc.equal(pc.utf8_ltrim(stems, letters), "")
    stem_sizes = pc.binary_length(pc.if_else(is_plain, stems, words)).to_numpy()
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += stem_sizes
    parts = byte_strings(get_byte_view(words), part_offsets).view(pa.large_string())
    lowercased = pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)
    return Words.listed(lowercased, np.arange(0, len(part_offsets), 2))
