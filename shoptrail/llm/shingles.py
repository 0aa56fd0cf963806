"""Word shingle sets and the overlap bounds implied by a Jaccard similarity threshold."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.batches import lengths_to_offsets

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudorandom permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    )
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return (
        hashes[encoded.indices.to_numpy()],
        pc.list_value_length(words).fill_null(0).to_numpy(),
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over shingles of ``words`` words. Two texts match if they score at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as ``(numerator, denominator)`` to avoid rounding errors for pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def min_overlaps(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the minimum number of shingles shared with any matching set."""
        numerator, denominator = self.ratio()
        return -(-sizes * numerator // denominator)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than the shingle size produces one shingle. A text with no words produces none.
        """
        hashes, word_counts = _hash_words(texts)
        word_offsets = lengths_to_offsets(word_counts)
        # Pad short texts to one full shingle with a sentinel hash.
        padding = np.where(word_counts > 0, np.maximum(self.words - word_counts, 0), 0)
        hashes = np.insert(hashes, np.repeat(word_offsets[1:], padding), 0)
        shingles = hashes.copy()
        for shift in range(1, self.words):
            shingles = mix64(shingles[:-1]) + hashes[shift:]
        bounds = pairwise(lengths_to_offsets(word_counts + padding).tolist())
        return [
            _sorted_unique(shingles[begin : max(begin, end - self.words + 1)])
            for begin, end in bounds
        ]
