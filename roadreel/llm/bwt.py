"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them without re-sorting suffixes.

Merging uses the interleave refinement of Holt and McMillan (2014), "Merging of multi-string BWTs
with applications". It also produces the longest common prefix (LCP) array, following Egidi and
Manzini (2017), "Lightweight BWT and LCP merging via the Gap algorithm".
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roadreel.llm.batches import sizes_to_offsets


@dataclass(frozen=True)
class Transform:
    """A multi-string BWT with one row per suffix, in sorted order with empty suffixes first.

    ``preceding`` is the value of the byte before each suffix plus 1, or 0 at the start of a string.
    ``positions`` is the start offset of each suffix.
    """

    preceding: np.ndarray
    positions: np.ndarray
    strings: int

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Transform":
        """Build the BWT of one shard, whose strings are ``data[offsets[i]:offsets[i + 1]]``."""
        start = offsets[0]
        ends = offsets[1:] - offsets[0]
        num_strings = len(offsets) - 1
        symbols = np.insert(data[start : offsets[-1]].astype(np.uint16) + 1, ends, 0)
        positions = np.insert(np.arange(start, offsets[-1]), ends, offsets[1:])
        # End each string with a unique sentinel so comparisons never cross string boundaries.
        ranks = symbols.astype(np.uint64) + np.uint64(num_strings)
        ranks[symbols == 0] = np.arange(num_strings)
        suffix_array = _build_suffix_array(ranks)
        return cls(symbols[suffix_array - 1], positions[suffix_array], num_strings)

    def longer_rows(self) -> np.ndarray:
        """Return the LF mapping: for each row, the row of the suffix starting one byte earlier."""
        lf_map = np.empty(len(self.preceding), np.intp)
        lf_map[np.argsort(self.preceding, kind="stable")] = np.arange(len(lf_map))
        return lf_map


def merge(shards: Sequence[Transform], depth: int) -> tuple[Transform, np.ndarray]:
    """Merge the shards, returning the combined BWT and each row's LCP with the previous row.

    Rows are sorted by their first ``depth`` bytes, and LCP values are capped at ``depth``.
    The *interleave* lists the shards' rows in merged order. If it is correct for the first h bytes,
    one stable sort by the k preceding bytes makes it correct for the first h + k.
    """
    bases = sizes_to_offsets([len(shard.preceding) for shard in shards])
    preceding = np.concatenate([shard.preceding for shard in shards])
    preceding = preceding.astype(np.min_scalar_type(preceding.max()))
    lf_map = np.concatenate(
        [base + shard.longer_rows() for base, shard in zip(bases, shards)]
    )

    # A word packs as many symbols as fit in a 64-bit sort key alongside the row index.
    rows = np.arange(len(preceding), dtype=np.uint64)
    row_bits = len(preceding).bit_length()
    symbol_bits = max(1, int(preceding.max()).bit_length())
    stride = (64 - row_bits) // symbol_bits
    words, lf_map = _preceding_words(preceding, lf_map, stride, symbol_bits)

    def stable_argsort(keys: np.ndarray) -> np.ndarray:
        return (np.sort(keys << row_bits | rows) & (1 << row_bits) - 1).view(np.intp)

    first_words = np.empty_like(words)
    first_words[lf_map] = words
    interleave = stable_argsort(first_words)
    last_words = first_words.take(interleave)
    # A suffix that ends within its first word is already in its final position.
    is_boundary = last_words & (1 << symbol_bits) - 1 == 0
    fixed_positions = np.flatnonzero(is_boundary)
    fixed_rows = interleave[is_boundary]
    is_boundary[1:] |= last_words[1:] != last_words[:-1]

    # ``is_boundary`` marks rows that differ from the previous row in the words compared so far.
    lcp = np.full(len(rows), depth)
    splits = np.flatnonzero(is_boundary)
    for prefix_len in range(0, depth, stride):
        word_lcp = _common_prefix_length(
            last_words[splits - 1], last_words[splits], stride, symbol_bits
        )
        lcp[splits] = np.minimum(prefix_len + word_lcp, depth)
        if prefix_len + stride >= depth or is_boundary.all():
            break
        order = stable_argsort(words.take(interleave))
        interleave = lf_map.take(interleave).take(order)
        last_words = last_words.take(order)
        interleave[fixed_positions] = fixed_rows
        interval_ids = np.cumsum(is_boundary, dtype=np.int32).take(order)
        splits = (
            np.flatnonzero((interval_ids[1:] != interval_ids[:-1]) & ~is_boundary[1:])
            + 1
        )
        is_boundary[splits] = True
    positions = np.concatenate([shard.positions for shard in shards])
    num_strings = sum(shard.strings for shard in shards)
    return Transform(preceding[interleave], positions[interleave], num_strings), lcp


def _preceding_words(
    preceding: np.ndarray, lf_map: np.ndarray, stride: int, symbol_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the LF mapping ``stride`` times per row, returning the symbols read and the final row.

    Symbols are packed in text order and zero-padded past the end of a string.
    """
    words = np.zeros(len(preceding), np.uint64)
    rows = np.arange(len(preceding))
    for step in range(stride):
        symbols = preceding.take(rows)
        words = (symbols.astype(np.uint64) << step * symbol_bits | words) * (
            symbols != 0
        )
        rows = lf_map.take(rows)
    return words, rows


def _common_prefix_length(
    one: np.ndarray, other: np.ndarray, stride: int, symbol_bits: int
) -> np.ndarray:
    """Count the leading symbols shared by two packed words, stopping at the end of a string."""
    diff_bits = one ^ other
    lcp = np.zeros(len(one), np.intp)
    for shift in range(0, stride * symbol_bits, symbol_bits):
        lcp += (diff_bits < 1 << shift) & (one & (1 << symbol_bits) - 1 << shift != 0)
    return lcp


def _build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    Each sort key packs as many ranks as fit alongside the suffix position.
    """
    size = len(ranks)
    bits = max(size, int(ranks.max())).bit_length()
    fanout = 64 // bits - 1
    positions = np.arange(size, dtype=np.uint64)
    prefix_len = 1
    if fanout < 2:
        raise ValueError(f"a shard of {size} symbols is too large")
    while True:
        keys = ranks << bits
        for offset in range(prefix_len, fanout * prefix_len, prefix_len):
            keys[: max(0, size - offset)] |= ranks[offset:]
            keys <<= bits
        keys = np.sort(keys | positions)
        order = (keys & (1 << bits) - 1).view(np.intp)
        prefixes = keys >> bits
        ranks[order] = sizes_to_offsets(prefixes[1:] != prefixes[:-1])
        if ranks[order[-1]] == size - 1:
            return order
        prefix_len *= fanout
