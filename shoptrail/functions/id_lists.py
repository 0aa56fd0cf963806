"""Column expressions for lists of item ids, which submissions store as space-delimited strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is a whole token of ASCII digits, limited to 18 digits so that it always fits in 64 bits.
_ID_TOKEN = r"(?<![^ ])[0-9]{1,18}(?![^ ])"


def count_tokens(text: Column) -> Column:
    """Count the non-empty space-delimited tokens. Returns 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^ ]+"))


def parse_ids(text: Column) -> Column:
    """Parse the valid id tokens into an array, preserving order and duplicates. Returns an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_ID_TOKEN), 0).cast(
        "array<bigint>"
    )


def format_ids(ids: Column) -> Column:
    """Format the ids as a space-delimited string of decimal numbers."""
    return F.array_join(ids.cast("array<string>"), " ")


def or_empty(ids: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def first_k_distinct(k: int, *id_lists: Column) -> Column:
    """Concatenate the lists and return the first ``k`` distinct ids. Null lists are treated as empty."""
    return F.slice(F.array_distinct(F.concat(*map(or_empty, id_lists))), 1, k)


def collect_ranked(value_col: str = "aid", rank_col: str = "rank") -> Column:
    """Aggregate the values of a top-k group into an array ordered by ascending rank."""
    return F.sort_array(F.collect_list(F.struct(rank_col, value_col))).getField(
        value_col
    )
