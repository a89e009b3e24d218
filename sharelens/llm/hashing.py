"""Vectorised features of words, shared by the models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def word_hashes(words: pa.Array) -> np.ndarray:
    """The 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums over the rows of each segment; zero for an empty one."""
    padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
    sums = np.add.reduceat(padded, starts[:-1], axis=0) if len(starts) > 1 else np.zeros((0, *values.shape[1:]), values.dtype)
    sums[starts[1:] == starts[:-1]] = 0
    return sums


def bare_words(words: pa.Array) -> pa.Array:
    """Lower-cased words without the punctuation around them."""
    return pc.utf8_trim(pc.utf8_lower(words), characters=".,;:!?\"'()[]{}<>|*%&$#-_/\\")
