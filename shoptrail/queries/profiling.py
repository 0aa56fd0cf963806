"""Profiling and data quality queries for the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import profiling, sketches
from shoptrail.queries import sql_fragments as sql
from shoptrail.sources.tables import read_table


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event, session and item counts and the time span of the event log."""
    return profiling.summarize_events(read_table(spark, data_dir, "session_events"))


DATASET_OVERVIEW_SQL = """
SELECT count(*) AS n_events, count(DISTINCT session) AS n_sessions, count(DISTINCT aid) AS n_items,
    min(ts) AS ts_min, max(ts) AS ts_max, (max(ts) - min(ts)) / 86400000 AS span_days
FROM session_events
"""


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type and rank the types, including invalid and null ones."""
    return profiling.type_counts(read_table(spark, data_dir, "session_events"))


TYPE_COUNTS_SQL = """
SELECT type, count(*) AS n_events, count(*) / sum(count(*)) OVER () AS share,
    rank() OVER (ORDER BY count(*) DESC) AS rank
FROM session_events GROUP BY type
"""


def locale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and sessions per locale."""
    return profiling.locale_counts(read_table(spark, data_dir, "session_events"))


LOCALE_COUNTS_SQL = """
SELECT locale, count(*) AS n_events, count(DISTINCT session) AS n_sessions FROM session_events GROUP BY locale
"""


def session_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the long-tailed session length distribution with exact percentiles."""
    return profiling.session_length_stats(read_table(spark, data_dir, "session_events"))


SESSION_LENGTH_STATS_SQL = """
SELECT count(*) AS n_sessions, avg(n) AS mean_length, stddev_samp(n) AS std_length, min(n) AS min_length,
    quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.9) AS p90, quantile_cont(n, 0.99) AS p99,
    max(n) AS max_length
FROM (SELECT count(*) AS n FROM session_events GROUP BY session)
"""


def session_preview(
    spark: SparkSession, data_dir: str, session: int | None = None
) -> DataFrame:
    """Return the first ten events of a session, defaulting to the lowest session id."""
    return profiling.preview_session(
        read_table(spark, data_dir, "session_events"), session
    )


SESSION_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY ts, seq) AS position, session, aid, ts, type
FROM session_events WHERE session = (SELECT min(session) FROM session_events) QUALIFY position <= 10
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, event counts by type, new sessions and new items per day."""
    return profiling.daily_activity(read_table(spark, data_dir, "session_events"))


DAILY_ACTIVITY_SQL = f"""
SELECT {sql.UTC_DAY} AS day, count(*) AS n_events, count(*) FILTER (type = 'clicks') AS n_clicks,
    count(*) FILTER (type = 'carts') AS n_carts, count(*) FILTER (type = 'orders') AS n_orders,
    count(DISTINCT session) AS n_sessions, count(DISTINCT aid) AS n_items,
    count(DISTINCT session) FILTER (ts = session_start) AS new_sessions,
    count(DISTINCT aid) FILTER (ts = item_start) AS new_items
FROM (
    SELECT *, min(ts) OVER (PARTITION BY session) AS session_start,
        min(ts) OVER (PARTITION BY aid) AS item_start
    FROM session_events)
GROUP BY day
"""


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues that distort features.

    Covers duplicate rows, null or unknown types, null locales, and tied or out-of-order timestamps.
    """
    return profiling.audit_data_quality(read_table(spark, data_dir, "session_events"))


EVENT_QUALITY_AUDIT_SQL = f"""
WITH once AS (
    SELECT *, lag(ts) OVER (PARTITION BY session ORDER BY seq) AS previous_ts
    FROM (SELECT session, seq, ts, type, locale, count(*) AS copies FROM session_events GROUP BY ALL))
SELECT 'repeated_row' AS issue, coalesce(sum(copies - 1), 0)::BIGINT AS n_rows,
    count(DISTINCT session) AS n_sessions FROM once WHERE copies > 1
UNION ALL SELECT 'null_type', count(*), count(DISTINCT session) FROM once WHERE type IS NULL
UNION ALL SELECT 'unknown_type', count(*), count(DISTINCT session) FROM once
    WHERE type NOT IN {sql.OBJECTIVE_NAMES}
UNION ALL SELECT 'null_locale', count(*), count(DISTINCT session) FROM once WHERE locale IS NULL
UNION ALL SELECT 'tied_ts', count(*), count(DISTINCT session) FROM once WHERE ts = previous_ts
UNION ALL SELECT 'backward_ts', count(*), count(DISTINCT session) FROM once WHERE ts < previous_ts
"""


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, session count and time range of each shard, plus a grand total row."""
    return profiling.shard_manifest(read_table(spark, data_dir, "session_events"))


SHARD_MANIFEST_SQL = """
SELECT shard, count(*) AS n_events, count(DISTINCT session) AS n_sessions, count(DISTINCT shard) AS n_files,
    min(ts) AS ts_min, max(ts) AS ts_max
FROM session_events GROUP BY ROLLUP (shard)
"""


def split_session_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that span multiple shards, which per-file processing would handle incorrectly."""
    return profiling.find_cross_shard_sessions(
        read_table(spark, data_dir, "session_events")
    )


SPLIT_SESSION_CHECK_SQL = """
SELECT session, count(DISTINCT shard) AS n_shards, min(shard) AS first_shard, max(shard) AS last_shard,
    count(*) AS n_events
FROM session_events GROUP BY session HAVING n_shards > 1
"""


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct session and item counts in a single scan."""
    return sketches.estimate_daily_reach(read_table(spark, data_dir, "session_events"))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session length, duration and time between events."""
    return sketches.estimate_session_quantiles(
        read_table(spark, data_dir, "session_events")
    )


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (items with at least 0.2% of an objective's events) without counting every item."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "session_events"))
