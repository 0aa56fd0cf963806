"""Feature tables computed from the full event log and from the labelled histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import features
from shoptrail.plans import preparation
from shoptrail.queries import sql_fragments as sql
from shoptrail.runtime import create_scratch_dir
from shoptrail.sources.tables import read_table


def _event_positions_cte(table: str, keys: str) -> str:
    return f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts, seq) AS position,
        count(*) OVER (PARTITION BY {keys}) AS n
    FROM {table}),
placed AS (
    SELECT *, n - position AS reverse_position,
        coalesce(ts - lag(ts) OVER (PARTITION BY {keys}, aid ORDER BY position), 0) / 1000 AS same_item_gap,
        (ts - lag(ts) OVER (PARTITION BY {keys} ORDER BY position)) / 1000 AS gap_before,
        (lead(ts) OVER (PARTITION BY {keys} ORDER BY position) - ts) / 1000 AS gap_after
    FROM numbered)"""


_EVENT_POSITIONS_CTE = _event_positions_cte("session_events", "session")

_SESSION_ITEM_AGGREGATES = """
    count(*) AS isin_0_count, count(*) FILTER (type = 'clicks') AS isin_0_clicks,
    count(*) FILTER (type = 'carts') AS isin_0_carts, count(*) FILTER (type = 'orders') AS isin_0_orders,
    max(reverse_position) AS isin_0_first_rank, min(reverse_position) AS isin_0_last_rank,
    avg(same_item_gap) AS isin_0_aid_gap_mean, min(same_item_gap) AS isin_0_aid_gap_min,
    max(same_item_gap) AS isin_0_aid_gap_max"""


def session_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts, positions and time gaps between repeat events for each session-item pair."""
    return features.session_item_features(read_table(spark, data_dir, "session_events"))


SESSION_ITEM_FEATURES_SQL = f"""
WITH {_EVENT_POSITIONS_CTE}
SELECT session, aid, {_SESSION_ITEM_AGGREGATES} FROM placed GROUP BY session, aid
"""


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's length, item repetition, duration and event type distribution."""
    return features.session_features(read_table(spark, data_dir, "session_events"))


SESSION_FEATURES_SQL = (
    f"SELECT session, {sql.SESSION_AGGREGATES} FROM session_events GROUP BY session"
)


def write_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the session-item and session features of each fold's histories, and return them joined."""
    history = read_table(spark, data_dir, "history_events")
    return preparation.write_feature_tables(
        history, output_dir or create_scratch_dir(spark, "features")
    )


WRITE_FEATURE_TABLES_SQL = f"""
WITH {_event_positions_cte("history_events", "fold, session")}
SELECT * FROM (SELECT fold, session, aid, {_SESSION_ITEM_AGGREGATES} FROM placed GROUP BY fold, session, aid)
JOIN (SELECT fold, session, {sql.SESSION_AGGREGATES} FROM history_events GROUP BY fold, session)
    USING (fold, session)
"""


def event_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's session position, type flags, weight and time since the last event on the same item."""
    return features.event_features(read_table(spark, data_dir, "session_events"))


EVENT_SEQUENCE_FEATURES_SQL = f"""
WITH {_EVENT_POSITIONS_CTE}
SELECT session, position, aid, ts, reverse_position,
    coalesce(type = 'clicks', false)::SMALLINT AS is_click, coalesce(type = 'carts', false)::SMALLINT AS is_cart,
    coalesce(type = 'orders', false)::SMALLINT AS is_order, {sql.TYPE_WEIGHT} AS weight, same_item_gap
FROM placed
"""


def adjacent_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time gap to the previous and next event for each session-item pair."""
    return features.adjacent_gap_features(read_table(spark, data_dir, "session_events"))


ADJACENT_GAP_FEATURES_SQL = f"""
WITH {_EVENT_POSITIONS_CTE}
SELECT session, aid, avg(gap_before) AS isin_0_ts_diff_pre, avg(gap_after) AS isin_0_ts_diff_post
FROM placed GROUP BY session, aid
"""


def session_item_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last event timestamps for each session-item pair."""
    return features.session_item_times(read_table(spark, data_dir, "session_events"))


SESSION_ITEM_TIMES_SQL = """
SELECT session, aid, min(ts) AS isin_0_first_ts, max(ts) AS isin_0_last_ts
FROM session_events GROUP BY session, aid
"""


def session_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and last time gap between consecutive events in each session."""
    return features.session_gap_features(read_table(spark, data_dir, "session_events"))


SESSION_GAP_FEATURES_SQL = f"""
WITH {_EVENT_POSITIONS_CTE}
SELECT session, avg(gap_before) AS mean_gap, max(gap_before) FILTER (reverse_position = 0) AS last_gap
FROM placed GROUP BY session
"""


def type_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the types of each session's last five events, in chronological order."""
    return features.type_sequences(read_table(spark, data_dir, "session_events"))


TYPE_SEQUENCE_FEATURES_SQL = f"""
WITH {_EVENT_POSITIONS_CTE}
SELECT session,
    string_agg(CASE WHEN type IN {sql.OBJECTIVE_NAMES} THEN type ELSE 'other' END, ' ' ORDER BY position)
        AS type_sequence
FROM placed WHERE reverse_position < 5 GROUP BY session
"""


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's event counts, distinct sessions, and click-to-cart and click-to-order conversion rates."""
    return features.item_features(read_table(spark, data_dir, "session_events"))


ITEM_FEATURES_SQL = """
SELECT aid, count(*) AS n_events, count(*) FILTER (type = 'clicks') AS n_clicks,
    count(*) FILTER (type = 'carts') AS n_carts, count(*) FILTER (type = 'orders') AS n_orders,
    count(DISTINCT session) AS n_sessions, min(ts) AS first_ts, max(ts) AS last_ts,
    count(DISTINCT session) FILTER (type = 'carts' AND clicks_so_far > 0)
        / nullif(count(DISTINCT session) FILTER (type = 'clicks'), 0) AS cart_rate,
    count(DISTINCT session) FILTER (type = 'orders' AND clicks_so_far > 0)
        / nullif(count(DISTINCT session) FILTER (type = 'clicks'), 0) AS order_rate
FROM (
    SELECT *,
        count(*) FILTER (type = 'clicks') OVER (PARTITION BY session, aid ORDER BY ts, seq) AS clicks_so_far
    FROM session_events)
GROUP BY aid
"""


def point_in_time_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, count its item's events in the day and the week strictly before it, to avoid leakage."""
    return features.point_in_time_popularity(
        read_table(spark, data_dir, "session_events")
    )


POINT_IN_TIME_POPULARITY_SQL = """
SELECT DISTINCT session, seq, aid, ts,
    count(*) OVER (PARTITION BY aid ORDER BY ts RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING) AS events_1d,
    count(*) OVER (PARTITION BY aid ORDER BY ts RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING) AS events_7d
FROM session_events
"""


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (recent history, next event) pairs for training a sequence model."""
    return features.build_training_samples(
        read_table(spark, data_dir, "session_events")
    )


TRAINING_SAMPLES_SQL = f"""
WITH {_EVENT_POSITIONS_CTE}
SELECT session, position,
    string_agg(aid, ' ') OVER (PARTITION BY session ORDER BY position ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
        AS history,
    aid AS target_aid, type AS target_type
FROM numbered QUALIFY position > 1
"""
