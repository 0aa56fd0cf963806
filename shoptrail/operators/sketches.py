"""Approximate profiling with mergeable, fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_objective, utc_day
from shoptrail.operators.ordering import with_session_window

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1/accuracy.
_QUANTILE_ACCURACY = 10_000

# A frequent-items sketch with m counters has an error of at most 3.5/m of the rows. This leaves a 2x safety margin.
_COUNTERS_PER_INVERSE_ERROR = 8


def estimate_daily_reach(events: DataFrame) -> DataFrame:
    """Return exact event counts per UTC day, and approximate session and item counts for the day and trailing week.

    The log is scanned once. Weekly estimates come from the union of the daily HyperLogLog sketches.
    """
    daily_sketches = events.groupBy(utc_day().alias("seen")).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("session", _HLL_PRECISION).alias("sessions"),
        F.hll_sketch_agg("aid", _HLL_PRECISION).alias("items"),
    )
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < n_days, F.col(sketch)))
        ).alias(f"{sketch}_{n_days}d")
        for n_days in (1, 7)
        for sketch in ("sessions", "items")
    ]
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("seen", "age").alias("day"))
        .agg(F.sum(F.when(age == 0, F.col("n_events"))).alias("n_events"), *estimates)
        .filter(F.col("n_events").isNotNull())
    )


def estimate_session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return ``metric, percent, n, estimate`` for session length, session duration and the gap between events."""
    fractions = [percent / 100 for percent in percentiles]

    def compute_quantiles(metrics: DataFrame) -> DataFrame:
        rows = [
            F.struct(
                F.lit(metric).alias("metric"),
                F.lit(percent).alias("percent"),
                F.count(metric).alias("n"),
                F.percentile_approx(metric, fractions, _QUANTILE_ACCURACY)[index].alias(
                    "estimate"
                ),
            )
            for metric in metrics.columns
            for index, percent in enumerate(percentiles)
        ]
        return metrics.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

    sessions = events.groupBy("session").agg(
        F.count("*").alias("length"), (F.max("ts") - F.min("ts")).alias("duration_ms")
    )
    gaps = with_session_window(
        events.select("session", "ts"),
        lambda window: {"gap_ms": F.col("ts") - F.lag("ts").over(window)},
    )
    return compute_quantiles(sessions.drop("session")).unionByName(
        compute_quantiles(gaps.select("gap_ms"))
    )


def find_heavy_hitters(
    events: DataFrame, support: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return ``type, aid, estimate`` for the items that account for at least ``support`` of an objective's events.

    No item below ``support - error`` is reported, and estimates are off by at most ``error`` times the event count.
    Each input partition shuffles one sketch per objective, regardless of catalogue size.
    """
    threshold = support - error / 2
    max_items = math.ceil(1 / (support - error))
    n_counters = math.ceil(_COUNTERS_PER_INVERSE_ERROR / error)
    frequent_items = F.call_function(
        "approx_top_k", F.col("aid"), F.lit(max_items), F.lit(n_counters)
    )
    return (
        events.filter(is_objective())
        .groupBy("type")
        .agg(F.count("*").alias("n_events"), frequent_items.alias("frequent"))
        .select("type", "n_events", F.inline("frequent").alias("aid", "estimate"))
        .filter(F.col("estimate") >= threshold * F.col("n_events"))
        .drop("n_events")
    )
