"""Expressions over the columns of an event table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three objectives, and how strongly an event of each type signals interest in its item.
TYPE_WEIGHTS = {"clicks": 1, "carts": 3, "orders": 6}
OBJECTIVES = tuple(TYPE_WEIGHTS)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
WEEK_S = 7 * 24 * 3600


def is_objective(column: str = "type") -> Column:
    """True if the column names an objective exactly; false for any other spelling and for null."""
    return F.col(column).isNotNull() & F.col(column).isin(*OBJECTIVES)


def is_type(name: str) -> Column:
    """True for events of exactly this type; never null."""
    return F.col("type").eqNullSafe(name)


def explode_objectives() -> Column:
    """A generator that repeats its row once per objective."""
    return F.explode(F.lit(list(OBJECTIVES)))


def count_by_type(prefix: str) -> list[Column]:
    """One aggregate per objective, named ``<prefix><objective>``, that counts its events."""
    return [F.count_if(is_type(name)).alias(f"{prefix}{name}") for name in OBJECTIVES]


def type_weight() -> Column:
    """The weight of the event's type; null if the type is no objective."""
    return F.coalesce(
        *(F.when(is_type(name), weight) for name, weight in TYPE_WEIGHTS.items())
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division that goes down, exact for all 64-bit values."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def ms_to_seconds(milliseconds: Column) -> Column:
    """A span of milliseconds as seconds with fractions."""
    return milliseconds / 1000


def utc_day() -> Column:
    """The event's UTC calendar day, whatever the session's time zone."""
    return F.date_from_unix_date(floor_div(F.col("ts"), DAY_MS).cast("int"))


def decay_weight(age_ms: Column, half_life_s: float | None) -> Column:
    """What an event of this age still weighs; without a half-life, every event weighs 1."""
    return (
        F.pow(F.lit(0.5), age_ms / (half_life_s * 1000.0))
        if half_life_s
        else F.lit(1.0)
    )


def session_hash(seed: int) -> Column:
    """A uniform 64-bit number per session and seed, the same under any row order and after any task retry.

    For one seed the hash is a permutation of the 64-bit values, so no two sessions draw the same number.
    """
    return F.xxhash64(F.lit(seed), F.col("session").cast("long"))
