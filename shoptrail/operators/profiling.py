"""Exact profiling and data quality checks for an event log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    DAY_MS,
    OBJECTIVES,
    count_by_type,
    is_objective,
    utc_day,
)
from shoptrail.functions.vectors import is_usable
from shoptrail.operators.ordering import with_ordered_window, top_k
from shoptrail.operators.skew import find_hot_keys


def summarize_events(events: DataFrame) -> DataFrame:
    """Return one row with the event, session and item counts and the time span."""
    return events.agg(
        F.count("*").alias("n_events"),
        F.countDistinct("session").alias("n_sessions"),
        F.countDistinct("aid").alias("n_items"),
        F.min("ts").alias("ts_min"),
        F.max("ts").alias("ts_max"),
        ((F.max("ts") - F.min("ts")) / DAY_MS).alias("span_days"),
    )


def type_counts(events: DataFrame) -> DataFrame:
    """Return ``type, n_events, share, rank`` for every distinct raw type value. Ties share a rank.

    Dirty data can contain any number of type values, but N events yield at most sqrt(2N) distinct counts.
    Only a histogram of those counts is collected, into one array against which each type is ranked.
    """
    counts = events.groupBy("type").agg(F.count("*").alias("n_events"))
    histogram = (
        counts.groupBy("n_events")
        .count()
        .agg(F.collect_list(F.struct("n_events", "count")))
    )
    n_events = F.col("n_events")
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        "levels", zero, lambda acc, bucket: acc + bucket["n_events"] * bucket["count"]
    )
    higher_buckets = F.filter("levels", lambda bucket: bucket["n_events"] > n_events)
    rank = F.aggregate(
        higher_buckets, zero + 1, lambda acc, bucket: acc + bucket["count"]
    )
    return counts.withColumn("levels", histogram.scalar()).select(
        "type", n_events, (n_events / total).alias("share"), rank.alias("rank")
    )


def locale_counts(events: DataFrame) -> DataFrame:
    """Events and distinct sessions per locale. A missing locale is a group of its own."""
    return events.groupBy("locale").agg(
        F.count("*").alias("n_events"), F.countDistinct("session").alias("n_sessions")
    )


def session_lengths(events: DataFrame) -> DataFrame:
    """Return the event count per session as ``session, n_events``."""
    return events.groupBy("session").agg(F.count("*").alias("n_events"))


def session_length_stats(events: DataFrame) -> DataFrame:
    """Return one row with the count, mean, stddev, min, max and exact interpolated percentiles of session length.

    ``percentile`` keeps one counter per distinct length, and N events yield at most sqrt(2N) distinct lengths.
    """
    percentiles = F.percentile("n_events", [0.5, 0.9, 0.99])
    return session_lengths(events).agg(
        F.count("*").alias("n_sessions"),
        F.avg("n_events").alias("mean_length"),
        F.stddev_samp("n_events").alias("std_length"),
        F.min("n_events").alias("min_length"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ),
        F.max("n_events").alias("max_length"),
    )


def preview_session(
    events: DataFrame, session: int | None = None, n_events: int = 10
) -> DataFrame:
    """Return the earliest events of one session, by default the session with the smallest id.

    The id is resolved first, so that the filter is pushed down to the scan as a literal and skips row groups.
    """
    if session is None:
        session = events.agg(F.min("session")).first()[0]
    earliest = top_k(
        events.filter(F.col("session") == session), ["session"], ["ts", "seq"], n_events
    )
    return earliest.select(
        F.col("rank").alias("position"), "session", "aid", "ts", "type"
    )


def _daily_distinct_counts(
    events: DataFrame, key: str, suffix: str, count_cols: list[Column]
) -> DataFrame:
    """Count the distinct and first-seen values of ``key`` per day, and sum ``count_cols``."""
    key_days = events.groupBy(key, utc_day().alias("day")).agg(
        F.count("*").alias("n_events"), *count_cols
    )
    is_new = F.col("day") == F.min("day").over(Window.partitionBy(key))
    return (
        key_days.withColumn("is_new", is_new)
        .groupBy("day")
        .agg(
            *(F.sum(name).alias(name) for name in key_days.columns[2:]),
            F.count("*").alias(f"n_{suffix}"),
            F.count_if("is_new").alias(f"new_{suffix}"),
        )
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Count events by type, and active and first-seen sessions and items, per UTC day."""
    sessions = _daily_distinct_counts(events, "session", "sessions", []).drop(
        "n_events"
    )
    items = _daily_distinct_counts(events, "aid", "items", count_by_type("n_"))
    count_cols = ["n_events", "n_clicks", "n_carts", "n_orders"]
    return items.join(sessions, "day").select(
        "day", *count_cols, "n_sessions", "n_items", "new_sessions", "new_items"
    )


def audit_data_quality(events: DataFrame) -> DataFrame:
    """Return ``issue, n_rows, n_sessions`` for six data quality checks. Duplicates count only as ``repeated_row``."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_seq": F.lag("seq").over(window),
            "previous_ts": F.lag("ts").over(window),
        }

    flags = events.select(
        "session",
        "seq",
        "ts",
        F.col("type").isNull().alias("null_type"),
        (F.col("type").isNotNull() & ~is_objective()).alias("unknown_type"),
        F.col("locale").isNull().alias("null_locale"),
    )
    is_duplicate = F.col("seq").eqNullSafe(F.col("previous_seq"))
    issues = {
        "repeated_row": is_duplicate,
        "null_type": ~is_duplicate & F.col("null_type"),
        "unknown_type": ~is_duplicate & F.col("unknown_type"),
        "null_locale": ~is_duplicate & F.col("null_locale"),
        "tied_ts": ~is_duplicate & (F.col("ts") == F.col("previous_ts")),
        "backward_ts": ~is_duplicate & (F.col("ts") < F.col("previous_ts")),
    }
    totals = [
        F.struct(
            F.lit(issue).alias("issue"),
            F.coalesce(F.sum(issue), F.lit(0)).alias("n_rows"),
            F.count_if(F.col(issue) > 0).alias("n_sessions"),
        )
        for issue in issues
    ]
    return (
        with_ordered_window(
            flags,
            ["session"],
            ["seq"],
            build_lag_columns,
            1,
            find_hot_keys(events, ["session"]),
        )
        .groupBy("session")
        .agg(
            *(F.count_if(condition).alias(issue) for issue, condition in issues.items())
        )
        .agg(F.array(*totals).alias("totals"))
        .select(F.inline("totals"))
    )


def shard_manifest(events: DataFrame, shard_col: str = "shard") -> DataFrame:
    """Return event counts, session counts and time range per shard, plus a grand total row with a null shard."""
    shard_sessions = events.groupBy(shard_col, "session").agg(
        F.count("*").alias("n_events"),
        F.min("ts").alias("ts_min"),
        F.max("ts").alias("ts_max"),
    )
    agg_exprs = [
        F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events"),
        F.min("ts_min").alias("ts_min"),
        F.max("ts_max").alias("ts_max"),
    ]
    shards = shard_sessions.groupBy(shard_col).agg(
        *agg_exprs, F.count("*").alias("n_sessions"), F.lit(1).alias("n_files")
    )
    total = shard_sessions.agg(
        *agg_exprs,
        F.countDistinct("session").alias("n_sessions"),
        F.countDistinct(shard_col).alias("n_files"),
    )
    manifest = shards.unionByName(total, allowMissingColumns=True)
    return manifest.select(
        shard_col, "n_events", "n_sessions", "n_files", "ts_min", "ts_max"
    )


def find_cross_shard_sessions(events: DataFrame, shard_col: str = "shard") -> DataFrame:
    """Return the sessions whose events span more than one shard."""
    return (
        events.groupBy("session", shard_col)
        .agg(F.count("*").alias("n_events"))
        .groupBy("session")
        .agg(
            F.count("*").alias("n_shards"),
            F.min(shard_col).alias("first_shard"),
            F.max(shard_col).alias("last_shard"),
            F.sum("n_events").alias("n_events"),
        )
        .filter(F.col("n_shards") > 1)
    )


def cold_start_shares(
    datasets: Mapping[str, DataFrame], event_log: DataFrame, item_vectors: DataFrame
) -> DataFrame:
    """Count events per dataset and ``event_type`` whose item is missing from the log or has no usable embedding.

    Candidate sources that rely on the log or on embeddings, respectively, cannot retrieve these items. The event
    types are the objectives, ``other`` and ``all``, and each gets a row even if it has no events. Events are
    pre-aggregated per item before any join.
    """
    event_type = F.when(is_objective(), F.col("type")).otherwise("other").alias("kind")
    labeled_dfs = (
        events.select(F.lit(name).alias("side"), event_type, "aid")
        for name, events in datasets.items()
    )
    seen_items = event_log.select("aid", F.lit(True).alias("logged")).distinct()
    embedded_items = item_vectors.filter(is_usable(F.col("embedding"))).select(
        "aid", F.lit(True).alias("encoded")
    )
    unseen = F.isnull("logged")
    no_vector = F.isnull("encoded")
    conditions = {
        "unseen": unseen,
        "no_vector": no_vector,
        "either": unseen | no_vector,
        "both": unseen & no_vector,
    }
    sums = [
        F.sum(F.when(condition, F.col("count"))).alias(f"n_{name}")
        for name, condition in conditions.items()
    ]
    counts = (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("side", "kind", "aid")
        .count()
        .join(seen_items, "aid", "left")
        .join(embedded_items, "aid", "left")
        .withColumn("event_type", F.explode(F.array("kind", F.lit("all"))))
        .groupBy("side", "event_type")
        .agg(F.sum("count").alias("n_events"), *sums)
    )
    spine = event_log.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(datasets))).alias("side")
    )
    return (
        spine.withColumn("event_type", F.explode(F.lit([*OBJECTIVES, "other", "all"])))
        .join(counts, ["side", "event_type"], "left")
        .fillna(0)
        .withColumns(
            {
                f"{name}_share": F.try_divide(f"n_{name}", "n_events")
                for name in conditions
            }
        )
    )
