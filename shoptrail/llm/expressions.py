"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def concat_in_order(text: Column | str, position: Column | str) -> Column:
    """Return an aggregate that concatenates a group's texts in ascending ``position`` order."""
    segments = F.collect_list(
        F.named_struct(F.lit("position"), position, F.lit("text"), text)
    )
    return F.array_join(F.sort_array(segments)["text"], "")
