"""Splitting whole texts into the pre-tokens of byte-level BPE, many texts at a time.

The split is the one of the public 50k byte-level vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It only depends on the classes of neighbouring characters, so it is computed
on arrays of code points. Each distinct pre-token is reported once, with the
sequence of pre-token numbers of every text.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

LETTER, NUMBER, SPACE, OTHER, END = range(5)

# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
               0x205F, 0x3000]

# Odd multiplier of the polynomial word hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C13
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class PreTokens(NamedTuple):
    """``codes[bounds[i]:bounds[i + 1]]`` are the numbers in ``words`` of text ``i``'s pre-tokens.

    ``words`` are distinct and sorted by ``hashes``, so the words of one range of hashes lie together.
    """

    words: list[str]
    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


@cache
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        dtype=np.uint8, count=sys.maxunicode + 1)
    table[WHITE_SPACE] = SPACE
    return table


POWERS: dict[int, np.ndarray] = {}  # one table per base, as long as the longest text so far needed


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    if base not in POWERS or len(POWERS[base]) < count:
        table = np.full(1 << count.bit_length(), base, dtype=np.uint64)
        table[0] = 1
        POWERS[base] = np.multiply.accumulate(table, out=table)
    return POWERS[base][:count]


def scramble(values: np.ndarray) -> np.ndarray:
    """A 64-bit mix of each value (the finaliser of splitmix64)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def scrambled(count: int) -> np.ndarray:
    """The mixes of 0 .. count - 1."""
    return scramble(np.arange(count))


def piece_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every slice ``values[start:end]`` of small numbers, independent of where it lies."""
    size = len(values)
    sums = np.zeros(size + 1, dtype=np.uint64)
    table = scrambled(256 if values.dtype == np.uint8 else sys.maxunicode + 1)
    np.cumsum(table[values] * powers(BASE, size), out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * powers(BASE_INVERSE, size + 1)[starts]
                    + (ends - starts).astype(np.uint64))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where some copy of each distinct value lies, by value, and each value's number in that order."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    numbers = np.empty(len(hashes), dtype=np.int32)
    numbers[order] = np.cumsum(fresh, dtype=np.int32) - 1
    return order[fresh], numbers


def starts_of(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pre-tokens start, given code points and their classes (END follows each text)."""
    space = kinds == SPACE
    before, after = np.roll(kinds, 1), np.roll(kinds, -1)
    before[0], after[-1] = END, END
    starts = kinds != before
    # A blank before a word, number or sign belongs to it; a longer run of white space leaves its last one.
    last = space & (after != SPACE) & (after != END)
    starts[last] = True
    glued = np.flatnonzero(last & (codes == 0x20)) + 1
    starts[glued] = False
    # 's, 't, 'm, 'd, 're, 've and 'll after anything but a blank or another sign.
    quotes = np.flatnonzero((codes == 0x27) & starts & (after == LETTER))
    for at in quotes.tolist():
        pair = "".join(map(chr, codes[at + 1:at + 3].tolist())) if kinds[at + 2] == LETTER else chr(codes[at + 1])
        length = 1 if pair[0] in "stmd" else 2 if pair in ("re", "ve", "ll") else 0
        if length:
            starts[at + 1] = False
            if kinds[at + 1 + length] == LETTER:
                starts[at + 1 + length] = True
    return starts


def pretokens(texts: list[str]) -> PreTokens:
    """Split ``texts``; an empty text has no pre-tokens."""
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    kinds = character_classes()[codes]
    stops = np.cumsum(lengths + 1) - 1
    kinds[stops] = END
    starts = starts_of(codes, kinds)
    starts[stops] = True
    edges = np.flatnonzero(starts)
    real = kinds[edges] != END
    begin, end = edges[real], np.append(edges[1:], len(codes))[real]
    hashes = piece_hashes(codes, begin, end)
    first, numbers = distinct(hashes)
    words = [joined[a:b] for a, b in zip(begin[first].tolist(), end[first].tolist(), strict=True)]
    bounds = np.concatenate([[0], np.searchsorted(begin, stops)])
    return PreTokens(words, hashes[first], numbers, bounds)


def gather(flat: np.ndarray, offsets: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the pieces ``flat[offsets[n]:offsets[n + 1]]`` for each n; also where each piece starts."""
    sizes = np.diff(offsets)[numbers]
    places = np.concatenate([[0], np.cumsum(sizes)])
    picked = np.arange(places[-1]) + np.repeat(offsets[numbers] - places[:-1], sizes)
    return flat[picked], places
