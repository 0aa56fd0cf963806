"""Document fingerprints: bottom-k sketches of word shingles, implemented as column expressions.

A sketch holds the ``k`` smallest distinct shingle hashes of a text, in ascending order. Merging sketches gives
the sketch of their union, and comparing two estimates resemblance and containment (Broder, 1997). A single sketch
estimates the number of distinct shingles (Beyer et al., SIGMOD 2007). With fewer than ``k`` shingles the sketch
holds them all, and the estimates are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.documents import WORD_PATTERN
from shoptrail.llm.expressions import let
from shoptrail.operators.ordering import top_k

_MAX_HASH = 2**63 - 1


def _empty_hash_array() -> Column:
    return F.array().cast("array<bigint>")


@dataclass(frozen=True)
class BottomK:
    """Builds and compares sketches of ``k`` hashes over shingles of ``words`` lowercased words."""

    k: int = 128
    words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.words < 1:
            raise ValueError(
                "a sketch needs k of at least 2 and at least one word per shingle"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a full text of any length.

        A text shorter than the shingle size forms a single shingle. A null text or one without words has an empty
        sketch. The result depends only on the text, so equal texts and duplicate rows get equal sketches regardless
        of other columns. Empty input produces no sketches.
        """

        def shingle_hashes(word_hashes: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(word_hashes) - self.words, F.lit(0))
            )
            shingles = F.transform(
                starts,
                lambda start: F.xxhash64(
                    *(F.get(word_hashes, start + i) for i in range(self.words))
                ),
            )
            return F.when(F.size(word_hashes) > 0, shingles).otherwise(
                _empty_hash_array()
            )

        words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
        return self._smallest(
            let(F.transform(words, lambda word: F.xxhash64(word)), shingle_hashes)
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)

    def merge(self, *sketches: Column) -> Column:
        """Return the sketch of the union. Chunks that overlap by ``words - 1`` words give the full text's sketch."""
        return self._smallest(F.concat(*sketches))

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch: Column
    ) -> DataFrame:
        """Group by ``keys`` and return them with each group's merged ``sketch``. Null keys form their own group.

        Each partition sends at most ``k`` hashes per group to the final merge, so groups may have any size.
        """
        hashes = df.select(
            F.struct(*keys).alias("group"), F.explode_outer(sketch).alias("hash")
        ).distinct()
        smallest = top_k(hashes, ["group"], [F.asc_nulls_last("hash")], self.k)
        merged = smallest.groupBy("group").agg(
            F.sort_array(F.collect_list("hash")).alias("sketch")
        )
        return merged.select("group.*", "sketch")

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which the sketch contains every shingle hash of its text."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(_MAX_HASH))

    def _comparable(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in ``sketch`` at or below the threshold of ``other``, where membership can be tested."""
        return let(
            self._horizon(other),
            lambda threshold: F.size(
                F.filter(sketch, lambda value: value <= threshold)
            ),
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts, from 0 to 1. Returns 1 if neither text has any words."""
        n_comparable = self._comparable(left, right) + self._comparable(right, left)
        jaccard = let(
            F.size(F.array_intersect(left, right)),
            lambda n_shared: F.try_divide(n_shared, n_comparable - n_shared),
        )
        return F.coalesce(jaccard, F.lit(1.0))

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of the shingles in ``part`` that also occur in ``whole``; 1 if ``part`` is empty.

        Returns null if ``whole`` is so much larger that every hash in ``part`` is above its sketch's threshold.
        """
        fraction = F.try_divide(
            F.size(F.array_intersect(part, whole)), self._comparable(part, whole)
        )
        return F.when(F.size(part) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        hash_space_fraction = self._horizon(sketch).cast("double") / 2.0**64 + 0.5
        return F.when(F.size(sketch) < self.k, F.size(sketch).cast("double")).otherwise(
            (self.k - 1) / hash_space_fraction
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Deserialize a sketch produced by :func:`sketch_to_hex`."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("long"))
