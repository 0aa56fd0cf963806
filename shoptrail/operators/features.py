"""Features of events, sessions, items and session-item pairs.

All rows are counted, including duplicates and events of any type. The ``isin_0_`` prefix marks
features of an item within the session's own history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    DAY_MS,
    count_by_type,
    is_objective,
    is_type,
    ms_to_seconds,
    type_weight,
)
from shoptrail.functions.id_lists import collect_ranked, format_ids
from shoptrail.operators.ordering import (
    with_ordered_window,
    with_session_window,
    latest_first_order,
    top_k,
    with_running_totals,
)
from shoptrail.operators.skew import find_hot_keys, estimate_task_count

# Singular form of each event type, used in feature column names.
_SINGULAR_TYPE_NAMES = {"clicks": "click", "carts": "cart", "orders": "order"}

POPULARITY_SPANS = {"events_1d": DAY_MS, "events_7d": 7 * DAY_MS}


def session_aggregates(length: Column, distinct_items: Column) -> list[Column]:
    """Build the session feature aggregates from the given event count and distinct item count expressions."""
    type_counts = {
        singular: F.count_if(is_type(event_type))
        for event_type, singular in _SINGULAR_TYPE_NAMES.items()
    }
    return [
        length.alias("session_length"),
        distinct_items.alias("unique_aid"),
        (1 - distinct_items / length).alias("repeat_ratio"),
        ms_to_seconds(F.max("ts") - F.min("ts")).alias("duration"),
        *(count.alias(f"{singular}_count") for singular, count in type_counts.items()),
        *(
            (count / length).alias(f"{singular}_ratio")
            for singular, count in type_counts.items()
        ),
    ]


def session_features(
    events: DataFrame, keys: Sequence[str] = ("session",)
) -> DataFrame:
    """Compute each session's length, repeat ratio, duration and event type distribution."""
    return events.groupBy(*keys).agg(
        *session_aggregates(F.count("*"), F.countDistinct("aid"))
    )


def _with_item_gaps(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add 1-based ``place``, ``reverse_position`` and ``gap_ms`` since the item's previous event (0 for its first).

    With no hot sessions, both windows share one shuffle, because partitioning by session also co-locates each
    session-item pair. Within a hot session, only the items that are themselves hot are split.
    """

    def gap_columns(window: WindowSpec) -> dict[str, Column]:
        return {"gap_ms": F.coalesce(F.col("ts") - F.lag("ts").over(window), F.lit(0))}

    hot_sessions = find_hot_keys(events, keys)
    with_positions = with_session_window(
        events.select(*keys, "aid", "ts", "seq", "type"), keys=keys, hot=hot_sessions
    )
    with_positions = with_positions.selectExpr(
        *keys,
        "aid",
        "ts",
        "type",
        "position AS place",
        "length - position AS reverse_position",
    )
    hot_items = hot_sessions and find_hot_keys(
        events.filter(hot_sessions.is_hot()), [*keys, "aid"]
    )
    n_tasks = estimate_task_count(events) if hot_sessions else 1
    return with_ordered_window(
        with_positions, [*keys, "aid"], ["place"], gap_columns, 1, hot_items, n_tasks
    ).drop("position", "length")


def session_item_features(
    events: DataFrame, keys: Sequence[str] = ("session",)
) -> DataFrame:
    """Compute event counts, positions from the session's end, and time gaps between repeats per session and item.

    An item's first event has a gap of 0, so the minimum gap is always 0 and the mean includes that 0.
    """
    return (
        _with_item_gaps(events, keys)
        .groupBy(*keys, "aid")
        .agg(
            F.count("*").alias("isin_0_count"),
            *count_by_type("isin_0_"),
            F.max("reverse_position").alias("isin_0_first_rank"),
            F.min("reverse_position").alias("isin_0_last_rank"),
            ms_to_seconds(F.sum("gap_ms") / F.count("*")).alias("isin_0_aid_gap_mean"),
            ms_to_seconds(F.min("gap_ms")).alias("isin_0_aid_gap_min"),
            ms_to_seconds(F.max("gap_ms")).alias("isin_0_aid_gap_max"),
        )
    )


def session_item_counts(events: DataFrame) -> DataFrame:
    """Compute only the counts and ``isin_0_last_rank`` of :func:`session_item_features`, skipping the gap window."""
    return (
        with_session_window(events.select("session", "aid", "ts", "seq", "type"))
        .groupBy("session", "aid")
        .agg(
            F.count("*").alias("isin_0_count"),
            *count_by_type("isin_0_"),
            F.min(F.col("length") - F.col("position")).alias("isin_0_last_rank"),
        )
    )


def event_features(events: DataFrame) -> DataFrame:
    """Compute each event's position in its session, type flags, type weight and seconds since the item's previous event."""
    return _with_item_gaps(events, ["session"]).select(
        "session",
        F.col("place").alias("position"),
        "aid",
        "ts",
        "reverse_position",
        *(
            is_type(event_type).cast("short").alias(f"is_{singular}")
            for event_type, singular in _SINGULAR_TYPE_NAMES.items()
        ),
        type_weight().alias("weight"),
        ms_to_seconds(F.col("gap_ms")).alias("same_item_gap"),
    )


def adjacent_gap_features(events: DataFrame) -> DataFrame:
    """Compute, per session and item, the mean seconds since the previous event and until the next, on any item."""

    def gap_columns(window: WindowSpec) -> dict[str, Column]:
        ts = F.col("ts")
        return {
            "before": ts - F.lag(ts).over(window),
            "after": F.lead(ts).over(window) - ts,
        }

    return (
        with_session_window(events.select("session", "aid", "ts", "seq"), gap_columns)
        .groupBy("session", "aid")
        .agg(
            ms_to_seconds(F.avg("before")).alias("isin_0_ts_diff_pre"),
            ms_to_seconds(F.avg("after")).alias("isin_0_ts_diff_post"),
        )
    )


def session_item_times(events: DataFrame) -> DataFrame:
    """Return the first and last event timestamps per session and item."""
    return events.groupBy("session", "aid").agg(
        F.min("ts").alias("isin_0_first_ts"), F.max("ts").alias("isin_0_last_ts")
    )


def session_gap_features(events: DataFrame) -> DataFrame:
    """Compute each session's mean and last gap between events, in seconds. Both are null for single-event sessions."""

    def gap_columns(window: WindowSpec) -> dict[str, Column]:
        return {"gap_ms": F.col("ts") - F.lag("ts").over(window)}

    last_gap = F.when(F.col("position") == F.col("length"), F.col("gap_ms"))
    return (
        with_session_window(events.select("session", "ts"), gap_columns)
        .groupBy("session")
        .agg(
            ms_to_seconds(F.avg("gap_ms")).alias("mean_gap"),
            ms_to_seconds(F.max(last_gap)).alias("last_gap"),
        )
    )


def type_sequences(events: DataFrame, n_events: int = 5) -> DataFrame:
    """Concatenate the types of each session's last ``n_events`` events, oldest first. Unknown types become ``other``."""
    normalized_type = F.when(is_objective(), F.col("type")).otherwise("other")
    latest_events = top_k(
        events.withColumn("word", normalized_type),
        ["session"],
        latest_first_order(),
        n_events,
    )
    return latest_events.groupBy("session").agg(
        F.array_join(F.reverse(collect_ranked("word")), " ").alias("type_sequence")
    )


def build_training_samples(events: DataFrame, max_history: int = 20) -> DataFrame:
    """Build one sample per event after a session's first, with the preceding items as history and the event as target."""

    def history_columns(window: WindowSpec) -> dict[str, Column]:
        previous_items = [
            F.lag("aid", offset).over(window) for offset in range(max_history, 0, -1)
        ]
        return {"history": format_ids(F.array(*previous_items))}

    return (
        with_session_window(
            events.select("session", "aid", "ts", "seq", "type"),
            history_columns,
            max_history,
        )
        .filter(F.col("position") > 1)
        .selectExpr(
            "session", "position", "history", "aid AS target_aid", "type AS target_type"
        )
    )


def item_features(events: DataFrame) -> DataFrame:
    """Compute each item's event and session counts, first and last timestamps, and click-to-cart and click-to-order rates."""
    sort_key = F.struct("ts", "seq")
    first_click = F.min(F.when(is_type("clicks"), sort_key))

    def conversion_flag(event_type: str) -> Column:
        follows_click = F.coalesce(
            F.max(F.when(is_type(event_type), sort_key)) > first_click, F.lit(False)
        )
        return F.when(first_click.isNotNull(), follows_click.cast("int"))

    session_item_stats = events.groupBy("session", "aid").agg(
        F.count("*").alias("n_events"),
        *count_by_type("n_"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        conversion_flag("carts").alias("carted"),
        conversion_flag("orders").alias("ordered"),
    )
    return session_item_stats.groupBy("aid").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_events", "n_clicks", "n_carts", "n_orders")
        ),
        F.count("*").alias("n_sessions"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.avg("carted").alias("cart_rate"),
        F.avg("ordered").alias("order_rate"),
    )


def _trailing_counts_by_window(
    events: DataFrame, spans: Mapping[str, int]
) -> DataFrame:
    """Compute trailing counts as differences of cumulative sums, which is linear where a sliding frame is quadratic."""
    item_window = Window.partitionBy("aid").orderBy("ts")

    def count_older_than(age_ms: int) -> Column:
        frame = item_window.rangeBetween(Window.unboundedPreceding, -age_ms - 1)
        return F.coalesce(F.sum("copies").over(frame), F.lit(0))

    return events.withColumns(
        {
            name: count_older_than(0) - count_older_than(span)
            for name, span in spans.items()
        }
    )


def _trailing_counts_by_sweep(events: DataFrame, spans: Mapping[str, int]) -> DataFrame:
    """Compute trailing counts as a running total: add each event 1 ms after its timestamp and subtract it one span later."""

    def build_delta(delay_ms: int, signs: Mapping[str, int]) -> Column:
        amounts = [(F.col("copies") * signs.get(name, 0)).alias(name) for name in spans]
        return F.struct((F.col("ts") + delay_ms + 1).alias("ts"), *amounts)

    deltas = [
        build_delta(0, dict.fromkeys(spans, 1)),
        *(build_delta(span, {name: -1}) for name, span in spans.items()),
    ]
    counts_by_ts = events.groupBy("aid", "ts").agg(F.sum("copies").alias("copies"))
    event_rows = events.withColumns(dict.fromkeys(spans, F.lit(0)))
    timeline = event_rows.unionByName(
        counts_by_ts.select("aid", F.inline(F.array(*deltas))), allowMissingColumns=True
    )
    # Delta rows have a null session, so they sort before event rows with the same timestamp.
    totals = with_running_totals(
        timeline, ["aid"], ["ts", "session", "seq"], list(spans)
    )
    return totals.filter(F.col("session").isNotNull()).withColumns(
        {n: F.col(f"{n}_so_far") for n in spans}
    )


def point_in_time_popularity(
    events: DataFrame, spans: Mapping[str, int] = POPULARITY_SPANS
) -> DataFrame:
    """For each distinct event, count its item's strictly earlier rows within each lookback span (in milliseconds)."""
    keys = ["session", "seq", "aid", "ts"]
    deduplicated = events.groupBy(*keys).agg(F.count("*").alias("copies"))
    hot_items = find_hot_keys(events, ["aid"])
    counts = _trailing_counts_by_window(
        deduplicated.filter(~hot_items.is_hot()), spans
    ).select(*keys, *spans)
    if not hot_items:
        return counts
    return counts.unionByName(
        _trailing_counts_by_sweep(
            deduplicated.filter(hot_items.is_hot()), spans
        ).select(*keys, *spans)
    )
