"""Nearby codewords of the binary Golay code of 23 bits.

The code's 4,096 codewords differ in at least 7 bits from each other, and every word of 23 bits lies
within 3 bits of exactly one. Words that differ in up to two bits have a word between them that is
one bit at most from either; its codeword is within 4 bits of both. So all codewords within 4 bits
of a word, of which there are one or six, are keys that two such words surely share.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD = 23
CHECK = 11
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR = 0b110001110101
KEYS = 6


def _remainder(word: int) -> int:
    """The remainder of a word by the generator, as polynomials over two elements; zero for codewords."""
    for bit in range(WORD - 1, CHECK - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK)
    return word


def _near_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder the changes of up to four bits that lead to a codeword, and their number."""
    single = [_remainder(1 << bit) for bit in range(WORD)]
    found: list[list[int]] = [[] for _ in range(1 << CHECK)]
    for changed in range(5):
        for bits in combinations(range(WORD), changed):
            remainder = 0
            for bit in bits:
                remainder ^= single[bit]
            found[remainder].append(sum(1 << bit for bit in bits))
    return np.array([errors + errors[:1] * (KEYS - len(errors)) for errors in found], np.int64), np.array([len(e) for e in found])


_REMAINDERS = [np.array([_remainder(part << shift) for part in range(1 << 12)], np.int64) for shift in (0, 12)]
_ERRORS, _COUNTS = _near_errors()


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, index) of every codeword within 4 bits of the words; an index has 12 bits."""
    words = words.astype(np.int64)
    remainders = _REMAINDERS[0][words & 0xFFF] ^ _REMAINDERS[1][words >> 12]
    counts = _COUNTS[remainders]
    place = np.repeat(np.arange(len(words)), counts)
    turn = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
    return place, (words[place] ^ _ERRORS[remainders[place], turn]) >> CHECK
