"""Suffix arrays by induced sorting, and common prefixes in text order.

All steps work on whole arrays. A suffix is of type S if it is smaller than the
next one, else L. The leftmost S suffixes of each stretch are sorted first: by
the substrings between them, whose names are then sorted recursively, pair by
pair. All others follow from these in two linear passes over the buckets of
first letters.
"""

from __future__ import annotations

import numpy as np

from fxstar.llm.pretokens import piece_hashes

LETTERS = 258  # the end of the text, the end of a piece, and 256 bytes
PIECE_END = 1


def joined(pieces: list[bytes]) -> np.ndarray:
    """``pieces`` as one text of small numbers, each followed by ``PIECE_END``, the last also by a 0."""
    letters = np.frombuffer(b"".join(piece + b"\0" for piece in pieces) + b"\0", dtype=np.uint8).astype(np.uint16) + 2
    letters[np.cumsum([len(piece) + 1 for piece in pieces]) - 1] = PIECE_END
    letters[-1] = 0
    return letters


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; equal letters are decided by the next different one."""
    last = len(text) - 1
    place = np.full(len(text), last)
    place[:-1] = np.where(text[:-1] != text[1:], np.arange(last), last)
    place = np.minimum.accumulate(place[::-1])[::-1]
    return (place == last) | (text[place] < text[np.minimum(place + 1, last)])


def induced(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in order (or sorted by first letter only, as a start)."""
    counts = np.bincount(text, minlength=LETTERS)
    ends = np.cumsum(counts)
    starts = ends - counts
    array = np.full(len(text), -1, dtype=np.int32)

    def deal(found: np.ndarray, free: np.ndarray, step: int) -> None:
        """Put suffixes, in the order given, on the next free places of their buckets."""
        letters = text[found]
        order = np.argsort(letters, kind="stable")
        letters = letters[order]
        dealt = np.bincount(letters, minlength=LETTERS)
        within = np.arange(len(found)) - (np.cumsum(dealt) - dealt)[letters]
        array[free[letters] + step * within] = found[order]
        free += step * dealt

    def before(suffixes: np.ndarray, kind: bool) -> np.ndarray:
        found = suffixes[suffixes > 0] - 1
        return found[small[found] == kind]

    given = np.bincount(text[leftmost], minlength=LETTERS)
    grouped = leftmost[np.argsort(text[leftmost], kind="stable")]
    first = np.cumsum(given) - given
    free = starts.copy()
    for letter in np.flatnonzero(counts).tolist():
        at = starts[letter]
        while at < free[letter]:
            part, at = array[at:free[letter]], free[letter]
            deal(before(part, False), free, 1)
        if given[letter]:
            deal(before(grouped[first[letter]:first[letter] + given[letter]], False), free, 1)
    large_ends, free = free, ends - 1
    array[0] = len(text) - 1
    free[0] = -1
    for letter in np.flatnonzero(counts)[::-1].tolist():
        at = ends[letter] - 1
        while letter and at > free[letter]:
            part, at = array[free[letter] + 1:at + 1][::-1], free[letter]
            deal(before(part, True), free, -1)
        deal(before(array[starts[letter]:large_ends[letter] if letter else 1][::-1], True), free, -1)
    return array


def ranked(names: np.ndarray) -> np.ndarray:
    """The places of all suffixes of ``names`` in order: pairs of names get names, then pairs of pairs."""
    ranks, reach = names.astype(np.int64), 1
    while True:
        order = np.argsort(ranks)
        steps = np.diff(ranks[order]) != 0
        if steps.all():
            return order
        ranks[order] = np.concatenate([[0], np.cumsum(steps)]) + 1
        following = np.zeros(len(ranks), dtype=np.int64)
        following[:-reach] = ranks[reach:]
        ranks, reach = ranks * (len(ranks) + 2) + following, reach * 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text``, which ends with its only 0, in order."""
    small = smaller_than_next(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    rough = induced(text, small, leftmost)
    is_leftmost = np.zeros(len(text), dtype=bool)
    is_leftmost[leftmost] = True
    by_substring = rough[is_leftmost[rough]]
    stops = np.append(leftmost[1:] + 1, len(text))
    number = np.zeros(len(text), dtype=np.int64)
    number[leftmost] = np.arange(len(leftmost))
    hashes = piece_hashes(text, leftmost, stops)[number[by_substring]]
    names = np.empty(len(leftmost), dtype=np.int64)
    names[number[by_substring]] = np.concatenate([[0], np.cumsum(hashes[1:] != hashes[:-1])]) + 1
    return induced(text, small, leftmost[ranked(names)])


def common_prefixes(text: np.ndarray, array: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in text order: how many letters, ``most`` at most, it shares with the one before it in ``array``.

    Where the letters before the two are equal too, the number is one less than
    that of the suffix before; only the others, and the ``starts`` of pieces, are compared.
    """
    size = len(text)
    previous = np.empty(size, dtype=np.int64)
    previous[array[1:]] = array[:-1]
    previous[array[0]] = array[0]
    compared = np.ones(size, dtype=bool)
    compared[1:] = (text[:-1] != text[previous[1:] - 1]) | (previous[1:] == 0)
    compared[starts] = True
    compared[array[0]] = True
    padded = np.concatenate([text, np.zeros(most + 8, dtype=np.uint16)])
    fours = np.ndarray(shape=(size + most + 4,), dtype="<u8", buffer=padded, strides=(2,))
    places = np.flatnonzero(compared)
    shared = np.zeros(len(places), dtype=np.int64)
    open_ = np.flatnonzero(places != array[0])
    for done in range(0, most, 4):
        if not len(open_):
            break
        differ = fours[places[open_] + done] ^ fours[previous[places[open_]] + done]
        equal = differ == 0
        part = differ[~equal]
        shared[open_] = done + 4
        shared[open_[~equal]] = done + sum(((part & np.uint64((1 << bits) - 1)) == 0).astype(np.int64) for bits in (16, 32, 48))
        open_ = open_[equal]
    last = np.maximum.accumulate(np.where(compared, np.arange(size), 0))
    values = np.zeros(size, dtype=np.int64)
    values[places] = np.minimum(shared, most)
    return np.maximum(values[last] - (np.arange(size) - last), 0)
