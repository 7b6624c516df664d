"""Hashed words of texts, for tasks that compare documents by their words."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def hashed(words: Collection[bytes]) -> np.ndarray:
    """The 64-bit hash of each word, in order."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
