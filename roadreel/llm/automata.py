"""State machines for byte-level BPE encoding and incremental UTF-8 decoding."""

from itertools import pairwise
from math import inf
from os.path import commonprefix

ID_BYTES = 4

# Well-formed UTF-8 per Table 3-7 of the Unicode Standard, as (min byte, max byte, next state)
# transitions. State 0 is a character boundary; states 1 to 3 expect that many continuation bytes.
_UTF8_TRANSITION_RANGES = {
    0: [
        (0x00, 0x7F, 0),
        (0xC2, 0xDF, 1),
        (0xE0, 0xE0, 4),
        (0xE1, 0xEC, 2),
        (0xED, 0xED, 5),
        (0xEE, 0xEF, 2),
        (0xF0, 0xF0, 6),
        (0xF1, 0xF3, 3),
        (0xF4, 0xF4, 7),
    ],
    1: [(0x80, 0xBF, 0)],
    2: [(0x80, 0xBF, 1)],
    3: [(0x80, 0xBF, 2)],
    4: [(0xA0, 0xBF, 1)],
    5: [(0x80, 0x9F, 1)],
    6: [(0x90, 0xBF, 2)],
    7: [(0x80, 0x8F, 2)],
}
_UTF8_TRANSITIONS = {
    (state, byte): next_state
    for state, transitions in _UTF8_TRANSITION_RANGES.items()
    for min_byte, max_byte, next_state in transitions
    for byte in range(min_byte, max_byte + 1)
}


class MergeTransducer:
    """A lazily built deterministic transducer that encodes bytes as BPE token ids.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
    unchanged by re-encoding (Berglund, Martens and van der Merwe 2024, "Constructing a BPE
    Tokenization DFA"). A nondeterministic transducer can therefore guess where a token ends and
    validate it against the previous one. Each state here is the set of active candidates, each
    holding its pending ids and partial token bytes. Ids are emitted as soon as all candidates
    share them, so the lookahead depends on the vocabulary rather than the input.

    Transitions are computed on first use and cached. The cache is cleared once it reaches
    ``max_transitions`` entries.
    """

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 280_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._ranks = ranks
        self._max_moves = max_transitions
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._tokens = {packed_id: token for token, packed_id in self._ids.items()}
        self._open = {
            token[:size]: token[:size] for token in ranks for size in range(len(token))
        }
        self._moves: dict[int, tuple[bytes, int]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as packed little-endian ids. An in-vocabulary piece maps to its own id."""
        if piece in self._ids:
            return self._ids[piece]
        transitions = self._moves
        state = 0
        output = bytearray()
        for byte in piece:
            emitted, state = transitions.get(state | byte) or self._determinise(
                state, byte
            )
            output += emitted
        return bytes(output + self._states[state >> 8][-2])

    def _determinise(self, state: int, byte: int) -> tuple[bytes, int]:
        flat_candidates = self._states[state >> 8]
        symbol = bytes([byte])
        if len(self._moves) >= self._max_moves:
            self._forget()
            state = self._number(flat_candidates)

        candidates, completed_ids = [], None
        for ids, partial in zip(flat_candidates[::2], flat_candidates[1::2]):
            partial += symbol
            if partial in self._open:
                candidates.append((ids, self._open[partial]))
            if completed_ids is None and partial in self._ids:
                extended_ids = ids + self._ids[partial]
                # Exactly one candidate completes a token here, so the last needs no validation.
                if len(partial) == 1 or self._is_stable(extended_ids[-2 * ID_BYTES :]):
                    completed_ids = extended_ids
        candidates.append((completed_ids, b""))

        prefix_len = (
            len(commonprefix([ids for ids, _ in candidates])) // ID_BYTES * ID_BYTES
        )
        target = tuple(
            [
                item
                for ids, partial in candidates
                for item in (ids[prefix_len:], partial)
            ]
        )
        transition = self._moves[state | byte] = completed_ids[
            :prefix_len
        ], self._number(target)
        return transition

    def _number(self, candidates: tuple[bytes, ...]) -> int:
        """Get or assign a state id, reserving its low eight bits for an input byte."""
        if candidates not in self._numbers:
            self._numbers[candidates] = len(self._states) << 8
            self._states.append(candidates)
        return self._numbers[candidates]

    def _is_stable(self, ids: bytes) -> bool:
        """Check whether re-encoding the bytes of a token or token pair yields the same tokens."""
        if ids not in self._stable:
            tokens = [
                self._tokens[ids[i : i + ID_BYTES]]
                for i in range(0, len(ids), ID_BYTES)
            ]
            self._stable[ids] = self._merge(b"".join(tokens)) == tokens
        return self._stable[ids]

    def _merge(self, data: bytes) -> list[bytes]:
        tokens = [data[i : i + 1] for i in range(len(data))]
        while ranks := [
            self._ranks.get(left + right, inf) for left, right in pairwise(tokens)
        ]:
            if (min_rank := min(ranks)) == inf:
                break
            i = ranks.index(min_rank)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens

    def _forget(self) -> None:
        self._moves.clear()
        self._states: list[tuple[bytes, ...]] = []
        self._numbers: dict[tuple[bytes, ...], int] = {}
        self._stable: dict[bytes, bool] = {}
        self._number((b"", b""))


class IncrementalUtf8Decoder:
    """A streaming UTF-8 decoder that buffers only an incomplete trailing character.

    The output is independent of chunk boundaries. Each invalid sequence decodes to U+FFFD.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        data = self._held + data
        # UTF-8 is self-synchronizing, so the last three bytes determine the final state.
        state, char_start = 0, 0
        for i in range(max(0, len(data) - 3), len(data)):
            if state == 0 or (state, data[i]) not in _UTF8_TRANSITIONS:
                state, char_start = 0, i
            state = _UTF8_TRANSITIONS.get((state, data[i]), 0)
        complete_len = char_start if state else len(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        pending, self._held = self._held, b""
        return "\N{REPLACEMENT CHARACTER}" if pending else ""
