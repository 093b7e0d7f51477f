"""Count tokens with a public tokenizer, for token budgets and length limits.

Texts are split into chunks at token boundaries and encoded in batches of roughly equal byte size.
Only the counts are returned from the Python worker, and no shuffle is needed.
"""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from roadreel.llm.batches import (
    balanced_slices,
    sizes_to_offsets,
    get_offsets,
    sanitize_text,
    with_batch_columns,
)
from roadreel.llm.vocabularies import Vocabulary
from roadreel.workers import values_of

# Matches a single space between letters or digits, which no normaliser merges with its neighbours.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
# Matches a token that spans a space, which vocabularies represent as U+2581 or U+0120.
_CROSS_WORD_PATTERN = re.compile(r"[A-Za-z0-9][ ▁Ġ]")
_PROBE_TEXT = "One two, 3 4 5.\n  Über naïve 語 x  y\tit's 12 end "
# Maximum number of characters a normalisation rule can span.
_NORMALISER_CONTEXT_CHARS = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    text_col: str = "text",
    piece_chars: int = 512,
    batch_bytes: int = 256 << 10,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching the tokenizer library's count for the whole text.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a Tokenizers ``.json``. No BOS or EOS
    tokens are added. Both counts are 0 for null or empty text.

    Texts are split at spaces between words, into chunks of about ``piece_chars``. For SentencePiece,
    text without such spaces, such as Chinese or Base64, is split between two characters that no
    token spans. Text with no safe boundary is encoded as a single chunk.
    """
    if piece_chars < 1:
        raise ValueError(f"piece_chars must be positive, but is {piece_chars}")
    vocabulary = Vocabulary.read(tokenizer_file)

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoder = _get_encoder(vocabulary)
        terms_by_text = [
            list(encoder.terms(text, piece_chars)) for text in values_of(texts)
        ]
        chunks, signs = map(list, zip(*chain.from_iterable(terms_by_text)))
        batches = balanced_slices(
            get_offsets(pa.array(chunks, pa.large_string())), batch_bytes
        )
        token_counts = [
            len(ids) for batch in batches for ids in encoder.encode(chunks[batch])
        ]
        cumulative_counts = sizes_to_offsets(np.multiply(token_counts, signs))[
            sizes_to_offsets(list(map(len, terms_by_text)))
        ]
        return np.diff(get_offsets(texts)), np.diff(cumulative_counts)

    return with_batch_columns(
        docs, sanitize_text(text_col), count_batch, "n_bytes BIGINT, n_tokens BIGINT"
    )


class _TokenBoundaries:
    """Finds the positions in a text that no token of a SentencePiece model can span."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, tokens: list[str]):
        self._model = model
        self._joined = {
            token[pos : pos + 2] for token in tokens for pos in range(len(token) - 1)
        }

    def every(self, text: str, min_chars: int) -> Iterator[int]:
        """Yield boundaries at least ``min_chars`` from each other and from both ends of the text."""
        pos = min_chars
        while pos <= len(text) - min_chars:
            if text[pos - 1 : pos + 1] not in self._joined and self._is_read_as_written(
                text, pos
            ):
                yield pos
                pos += min_chars
            else:
                pos += 1

    def _is_read_as_written(self, text: str, pos: int) -> bool:
        """Check that the tokenizer leaves the characters around ``pos`` unchanged.

        Spaces are rewritten, unknown characters are merged, and others may be normalised.
        """
        pair = text[pos - 1 : pos + 1]
        context = text[
            max(0, pos - _NORMALISER_CONTEXT_CHARS) : pos + _NORMALISER_CONTEXT_CHARS
        ]
        return (
            {" ", "▁"}.isdisjoint(pair)
            and self._model.normalize(context).endswith(context.replace(" ", "▁"))
            and self._model.unk_id() not in self._model.encode(pair)
        )


@dataclass(frozen=True)
class _Encoder:
    """An encode function with rules for splitting text without changing its token count.

    When splitting at a space, ``skip`` is 1 to drop the space (the tokenizer adds its own prefix
    space) or 0 to keep it. None means that neither option preserves the encoding.
    """

    encode: Callable[[list[str]], list[list[int]]]
    skip: int | None
    seams: _TokenBoundaries | None = None

    @classmethod
    def probing(cls, encode: Callable, tokens: list[str]) -> "_Encoder":
        if not any(map(_CROSS_WORD_PATTERN.search, tokens)):
            for encoder in cls(encode, 0), cls(encode, 1):
                if (
                    list(chain(*encode(list(encoder.pieces(_PROBE_TEXT, 1)))))
                    == encode([_PROBE_TEXT])[0]
                ):
                    return encoder
        return cls(encode, None)

    def pieces(self, text: str, min_chars: int) -> Iterator[str]:
        start = 0
        while self.skip is not None and (
            space := _SAFE_SPLIT_PATTERN.search(text, start + min_chars)
        ):
            yield text[start : space.start()]
            start = space.start() + self.skip
        yield text[start:]

    def terms(self, text: str, min_chars: int) -> Iterator[tuple[str, int]]:
        """Yield (string, sign) pairs whose signed token counts sum to the count for the text.

        A chunk that follows a mid-word boundary must not be tokenized as the start of a text. It
        is prefixed with the preceding character, whose own token count is then subtracted.
        """
        for chunk in self.pieces(text, min_chars):
            start = 0
            for pos in self.seams.every(chunk, min_chars) if self.seams else ():
                yield chunk[start:pos], 1
                start = pos - 1
                yield chunk[start], -1
            yield chunk[start:], 1


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    if vocabulary.name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        tokens = model.id_to_piece(list(range(len(model))))
        encoder = _Encoder.probing(partial(model.encode, num_threads=1), tokens)
        return replace(encoder, seams=_TokenBoundaries(model, tokens))
    tokenizer = vocabulary.tokenizer()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return _Encoder.probing(encode, list(tokenizer.get_vocab()))
