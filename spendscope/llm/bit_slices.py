"""Bit-sliced Bloom filter signatures of documents (Goodwin et al., 2017).

A *slice* stores one bit position of 64 documents' signatures in a single machine word. A key is
looked up in all 64 at once by ANDing the slices it hashes to. Lookups can return false positives
but never false negatives. The number of slices in each group of 64 documents is set by its largest
document, so documents should be sorted by size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# These settings give a false positive rate of about 0.5%.
BITS_PER_KEY = 16
N_PROBES = 3

_GROUP = 64


class BitSlices(NamedTuple):
    """Bit-sliced index: all groups' concatenated ``slices`` and their slice counts (``heights``)."""

    slices: np.ndarray
    heights: np.ndarray

    @classmethod
    def of(cls, doc_indices: np.ndarray, keys: np.ndarray, n_docs: int) -> BitSlices:
        """Build signatures from parallel arrays of document indices and 64-bit key hashes."""
        n_keys = np.bincount(doc_indices, minlength=n_docs)
        heights = 1 + BITS_PER_KEY * np.maximum.reduceat(
            n_keys, np.arange(0, n_docs, _GROUP)
        )
        group, bit = np.divmod(doc_indices, _GROUP)
        offsets = (np.cumsum(heights) - heights)[group]
        bits = np.zeros((heights.sum(), _GROUP), bool)
        for probe in _probe_positions(keys, heights[group]):
            bits[offsets + probe, bit] = True
        return cls(np.packbits(bits).view(np.int64), heights)

    def bitmaps(self, keys: np.ndarray) -> np.ndarray:
        """Return a bitmap per key of documents that may contain it, in `numpy.packbits` format."""
        offsets = np.cumsum(self.heights) - self.heights
        matches = np.full((len(keys), len(offsets)), -1, np.int64)
        for probe in _probe_positions(keys[:, None], self.heights):
            matches &= self.slices[offsets + probe]
        return matches.view(np.uint8)


def _probe_positions(keys: np.ndarray, heights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield slice indices by double hashing with each key's halves (Kirsch and Mitzenmacher, 2006)."""
    low = keys.astype(np.uint32)
    high = (keys >> 32).astype(np.uint32)
    for i in range(N_PROBES):
        yield (low + i * high) * heights >> 32
