"""Column expressions that assign values to range buckets without a join."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array that adds a single literal to the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def range_bucket_index(value: Column, starts: Sequence[int]) -> Column:
    """Count the ascending ``starts`` that are at most ``value``, using binary search. Returns 0 for null."""
    bounds = long_array(starts)
    steps = [1 << bit for bit in range(len(starts).bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(bounds, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return F.aggregate(F.lit(steps), F.lit(0), advance)
