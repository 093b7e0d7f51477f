"""Split batches of text into words on ASCII whitespace and cache per-word results."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadreel.llm.batches import (
    byte_strings,
    get_byte_view,
    sizes_to_offsets,
    get_offsets,
)
from roadreel.workers import values_of

_MAX_CACHED_WORD_LENGTH = 48


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        offsets = sizes_to_offsets(is_non_empty)[get_offsets(parts)]
        return cls.listed(
            words if is_non_empty.all() else words.filter(is_non_empty), offsets
        )

    @classmethod
    def listed(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def replaced(self, replacements: pa.Array) -> pa.Array:
        """Map each distinct word to its bytes in ``replacements`` and concatenate them per text."""
        parts = replacements.take(self.codes)
        return byte_strings(get_byte_view(parts), get_offsets(parts)[self.offsets])


class WordCache:
    """Cache the results of an expensive function for up to ``capacity`` short words."""

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]], capacity: int):
        self._compute, self._capacity = compute, capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        words = values_of(distinct_words.cast(pa.string()))
        results = list(map(self._known.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, self._compute([words[i] for i in miss_indices])
        ):
            results[i] = result
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = result
        if len(self._known) > self._capacity:
            # Frequent words tend to appear early, so evict the newest entries first.
            num_to_evict = len(self._known) - self._capacity * 3 // 4
            for word in list(islice(reversed(self._known), num_to_evict)):
                del self._known[word]
        return pa.array(results, pa.binary())
