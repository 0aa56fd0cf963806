"""Item popularity per objective, as raw counts or with recency decay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    DAY_MS,
    WEEK_S,
    decay_weight,
    is_objective,
    utc_day,
)
from shoptrail.operators.ordering import ranking_order, top_k, with_ordinal
from shoptrail.operators.skew import aggregate_by_key
from shoptrail.operators.splits import get_latest_ts

# Decayed totals are compared at this precision so that summation order cannot change a ranking.
_DECIMALS = 6


def item_counts(events: DataFrame) -> DataFrame:
    """Return ``aid, n_events``, counting events of every type."""
    return events.groupBy("aid").agg(F.count("*").alias("n_events"))


def objective_counts(events: DataFrame) -> DataFrame:
    """Return ``type, aid, n_events`` for the three objectives."""
    return (
        events.filter(is_objective())
        .groupBy("type", "aid")
        .agg(F.count("*").alias("n_events"))
    )


def ranked_popularity(events: DataFrame) -> DataFrame:
    """Return :func:`objective_counts` with each item's ``rank`` within its objective, computed across many tasks."""
    ranked = with_ordinal(objective_counts(events), ["type"], ranking_order("n_events"))
    return ranked.select("type", "aid", "n_events", F.col("position").alias("rank"))


def decayed_popularity(events: DataFrame, half_life_s: float = WEEK_S) -> DataFrame:
    """Return ``type, aid, score, n_events``, with event weights decaying exponentially from the latest timestamp."""
    weight = decay_weight(F.lit(get_latest_ts(events)) - F.col("ts"), half_life_s)
    return (
        events.filter(is_objective())
        .groupBy("type", "aid")
        .agg(F.sum(weight).alias("score"), F.count("*").alias("n_events"))
    )


def top_items(
    events: DataFrame, k: int = 20, half_life_s: float | None = None
) -> DataFrame:
    """Return ``objective, aid, score, rank`` for the ``k`` most popular items per objective."""
    if half_life_s is None:
        scores = objective_counts(events).withColumn(
            "score", F.col("n_events").cast("double")
        )
    else:
        scores = decayed_popularity(events, half_life_s)
    scores = scores.select(F.col("type").alias("objective"), "aid", "score")
    return top_k(scores, ["objective"], ranking_order(decimals=_DECIMALS), k)


def overall_top_items(events: DataFrame, k: int = 20) -> DataFrame:
    """Return ``aid, score, rank`` for the ``k`` items with the most events of any type."""
    top_counts = item_counts(events).orderBy(*ranking_order("n_events")).limit(k)
    sorted_items = F.sort_array(
        F.collect_list(F.struct((-F.col("n_events")).alias("negated"), "aid"))
    )
    return (
        top_counts.agg(sorted_items.alias("items"))
        .select(F.posexplode("items").alias("index", "item"))
        .selectExpr("item.aid", "-item.negated AS score", "index + 1L AS rank")
    )


def top_items_by_half_life(
    events: DataFrame, half_life_days: Sequence[int], k: int = 20
) -> DataFrame:
    """Compute :func:`top_items` for several ``half_life_days`` in one aggregation; 0 disables decay."""
    age = F.lit(get_latest_ts(events)) - F.col("ts")
    totals = [
        F.struct(
            F.lit(days).alias("half_life_days"),
            F.sum(decay_weight(age, days * DAY_MS / 1000)).alias("score"),
        )
        for days in half_life_days
    ]
    scores = (
        events.filter(is_objective())
        .groupBy(F.col("type").alias("objective"), "aid")
        .agg(F.array(*totals).alias("totals"))
        .select("objective", "aid", F.inline("totals"))
    )
    return top_k(
        scores, ["half_life_days", "objective"], ranking_order(decimals=_DECIMALS), k
    )


def top_items_by_day(
    events: DataFrame, training_days: int = 7, k: int = 20
) -> DataFrame:
    """Compute :func:`top_items` for each ``day`` from the preceding ``training_days`` calendar days."""

    def compute_trailing_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("seen", "objective", "aid")
            .agg(F.count("*").alias("n_events"))
            .withColumn("age", F.explode(F.lit(list(range(1, training_days + 1)))))
            .groupBy(F.date_add("seen", "age").alias("day"), "objective", "aid")
            .agg(F.sum("n_events").alias("score"))
        )

    dated_events = events.filter(is_objective()).select(
        utc_day().alias("seen"), F.col("type").alias("objective"), "aid"
    )
    scores = aggregate_by_key(dated_events, ["aid"], compute_trailing_counts)
    return top_k(scores, ["day", "objective"], ranking_order(), k)
