"""Hashed word shingles of texts, and their exact Jaccard similarity."""

from __future__ import annotations

import numpy as np

from fxstar.llm.pretokens import BASE, piece_hashes, scramble

SIZE = 5
SIMILAR_PERCENT = 75

IS_WHITE = np.zeros(256, dtype=bool)
IS_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``text``, and where its words start and end; words are separated by ASCII white space."""
    letters = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(letters) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_WHITE[letters]
    steps = np.diff(inside)
    return letters, np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(text: bytes) -> np.ndarray:
    return piece_hashes(*word_bounds(text))


def sequence_hashes(words: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The hash of each run of ``size`` words; of all words together, if they are fewer; none without words."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, dtype=np.uint64)
    count = len(words) - size + 1
    sums = np.full(count, size, dtype=np.uint64)
    for n in range(size):
        sums = sums * np.uint64(BASE) + words[n:n + count]
    return scramble(sums)


def shingle_set(text: str | None, size: int = SIZE) -> np.ndarray:
    """The distinct shingles of a text in ascending order, the letters A-Z lower-cased."""
    found = np.sort(sequence_hashes(word_hashes((text or "").encode().lower()), size))
    fresh = np.ones(len(found), dtype=bool)
    np.not_equal(found[1:], found[:-1], out=fresh[1:])
    return found[fresh]


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers two ascending arrays share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    places = np.searchsorted(b, a)
    places[places == len(b)] = 0
    return int(np.count_nonzero(b[places] == a))


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard distance of two sets, 1 if both are empty."""
    shared = common(a, b)
    union = len(a) + len(b) - shared
    return 1 - shared / union if union else 1.0


def similar(a: np.ndarray, b: np.ndarray, percent: int = SIMILAR_PERCENT) -> bool:
    """Whether the sets share ``percent`` of their union at least, in whole numbers."""
    shared = common(a, b)
    return shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared)
