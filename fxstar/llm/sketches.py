"""Small sketches of shingle sets, which bound how similar two sets can be.

A sketch counts the shingles of a set in ``BUCKETS`` classes. Two sets share at
most the smaller count of each class. Large sets fill all classes, so that unlike
ones look similar; a finer sketch has about twice as many classes as shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BUCKETS = 512


def sketch_bytes(own: np.ndarray, finer: bool = False) -> bytes:
    """The counts of a set compressed, after a byte that tells how many bytes each takes, and one for how often ``BUCKETS`` was doubled."""
    doubled = max(0, int(len(own)).bit_length() - BUCKETS.bit_length() + 1) if finer else 0
    classes = BUCKETS << doubled
    counts = np.bincount((own % np.uint64(classes)).astype(np.int64), minlength=classes)
    kind = np.uint8 if counts.max() < 256 else np.uint32
    return bytes([np.dtype(kind).itemsize, doubled]) + pa.compress(counts.astype(kind).tobytes(), codec="zstd", asbytes=True)


def sketch_counts(data: bytes) -> np.ndarray:
    kind = np.uint8 if data[0] == 1 else np.uint32
    return np.frombuffer(pa.decompress(data[2:], (BUCKETS << data[1]) * data[0], codec="zstd", asbytes=True), dtype=kind).astype(np.int32)


def least_distance(one: bytes, two: bytes) -> float:
    """A lower bound of the Jaccard distance between two sets, whose sketches may differ in their number of classes."""
    a, b = sketch_counts(one), sketch_counts(two)
    classes = min(len(a), len(b))
    return float(least_distances(a.reshape(-1, classes).sum(axis=0), b.reshape(-1, classes).sum(axis=0)))


def least_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Lower bounds of the Jaccard distance between each row of ``others`` and one sketch, or the one in the same row of ``sketch``."""
    shared = np.minimum(sketch, others).sum(axis=-1)
    union = sketch.sum(axis=-1) + others.sum(axis=-1) - shared
    return 1 - shared / np.maximum(union, 1)


def sketch_columns(sets: list[np.ndarray]) -> Iterator[tuple[str, pa.Array]]:
    """For each set its size, a digest that equal sets share, and its sketch."""
    yield "n_shingles", pa.array([len(s) for s in sets], pa.int64())
    yield "digest", pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())
    yield "sketch", pa.array([sketch_bytes(s) for s in sets], pa.binary())
