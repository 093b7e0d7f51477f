"""Detect strings that look like encoded random bytes, using a battery of classical randomness tests.

The tests are from Knuth, "The Art of Computer Programming", section 3.3.2. Each gives a
chi-squared statistic that stays small for a uniform sample from the string's alphabet, and grows
with length for human-written text.
"""

from dataclasses import dataclass
from functools import cached_property
from math import erfc, sqrt
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Names, paths and words add at least this much per character to the combined test statistic.
_STRUCTURE_PER_CHARACTER = 1.0
# Random strings of any length almost never score above this, but long encoded prose does.
_PLAINLY_ORDERED = 80


@dataclass(frozen=True)
class Encoding:
    name: str
    alphabet: str

    def battery(self, token: str) -> dict[str, tuple[float, int]]:
        """Return each test's statistic and degrees of freedom."""
        values = np.array([self.alphabet.index(character) for character in token])
        return {
            "classes": self._class_frequencies(values),
            "symbols": (self._symbol_frequencies(values) ** 2, 1),
            "runs": (self._runs(values) ** 2, 1),
            "serial": (self._serial_correlation(values) ** 2, 1),
        }

    def p_value(self, token: str) -> float:
        """Return the probability that ordinary text of the same length looks at least as random.

        For such text the summed statistic is noncentral chi-squared, approximated here with a
        cube-root transform (Abdel-Aty 1954). A short string can never get a small p-value.
        """
        statistic, dof = map(sum, zip(*self.battery(token).values()))
        if statistic > _PLAINLY_ORDERED:
            return 1.0
        noncentrality = _STRUCTURE_PER_CHARACTER * len(token)
        variance = 2 * (dof + 2 * noncentrality) / (9 * (dof + noncentrality) ** 2)
        z_score = (
            (statistic / (dof + noncentrality)) ** (1 / 3) - 1 + variance
        ) / sqrt(variance)
        return erfc(-z_score / sqrt(2)) / 2

    def _class_frequencies(self, values: np.ndarray) -> tuple[float, int]:
        """Run a chi-squared test on digit, vowel and consonant counts; works even on short strings."""
        expected = np.bincount(self._classes) * len(values) / len(self.alphabet)
        observed = np.bincount(self._classes[values], minlength=len(expected))
        return ((observed - expected) ** 2 / expected).sum(), len(expected) - 1

    def _symbol_frequencies(self, values: np.ndarray) -> float:
        """Return the z-score of the symbol frequency test. Overly even counts are also non-random."""
        alphabet_size = len(self.alphabet)
        length = len(values)
        statistic = alphabet_size / length * (np.bincount(values) ** 2).sum() - length
        return (statistic - (alphabet_size - 1)) / sqrt(
            2 * (alphabet_size - 1) * (1 - 1 / length)
        )

    def _runs(self, values: np.ndarray) -> float:
        """Return the z-score of the number of runs of digits, uppercase and lowercase letters."""
        case_probs = np.bincount(self._cases) / len(self.alphabet)
        n_pairs = len(values) - 1
        p_pair = (case_probs**2).sum()
        p_triple = (case_probs**3).sum()
        variance = n_pairs * p_pair * (1 - p_pair) + 2 * (n_pairs - 1) * (
            p_triple - p_pair**2
        )
        n_transitions = np.count_nonzero(np.diff(self._cases[values]))
        return (n_transitions - n_pairs * (1 - p_pair)) / sqrt(variance)

    def _serial_correlation(self, values: np.ndarray) -> float:
        """Return the z-score of the lag-1 serial correlation."""
        alphabet_size = len(self.alphabet)
        standardized = (values - (alphabet_size - 1) / 2) / sqrt(
            (alphabet_size**2 - 1) / 12
        )
        return standardized[1:] @ standardized[:-1] / sqrt(len(values) - 1)

    @cached_property
    def _cases(self) -> np.ndarray:
        return np.array(
            [symbol.isupper() + 2 * symbol.islower() for symbol in self.alphabet]
        )

    @cached_property
    def _classes(self) -> np.ndarray:
        is_vowel = np.array([symbol.lower() in "aeiou" for symbol in self.alphabet])
        return np.unique(2 * self._cases + is_vowel, return_inverse=True)[1]


# Ordered by alphabet size, smallest first.
ENCODINGS = (
    Encoding("hex", digits + "abcdef"),
    Encoding("hex", digits + "ABCDEF"),
    Encoding("base32", ascii_uppercase + "234567"),
    Encoding("base36", digits + ascii_lowercase),
    Encoding("base36", digits + ascii_uppercase),
    Encoding("base62", digits + ascii_letters),
    Encoding("base64", ascii_uppercase + ascii_lowercase + digits + "+/"),
    Encoding("base64url", ascii_uppercase + ascii_lowercase + digits + "-_"),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that covers the token, or None if none does."""
    return next(
        (encoding for encoding in ENCODINGS if not token.strip(encoding.alphabet)), None
    )
