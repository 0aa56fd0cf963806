"""Streaming jobs over the event feed. Each processes all available input and then stops.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.covisitation import CovisitationModel
from shoptrail.queries import sql_fragments as sql
from shoptrail.runtime import create_scratch_dir
from shoptrail.sources.tables import read_table, table_path
from shoptrail.streaming.events import EventDeduplication
from shoptrail.streaming.job import stream_feed
from shoptrail.streaming.popularity import DecayedPopularity, TrendingItems
from shoptrail.streaming.sessions import (
    LiveCovisitation,
    LiveRecommendations,
    LiveSessionFeatures,
)

_DISTINCT_EVENTS_CTE = f"{sql.DELIVERIES_CTE}, once AS (SELECT DISTINCT session, seq, aid, ts, type FROM deliveries)"


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, table_path(data_dir, "event_feed"))


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed so that redelivered events do not affect downstream features and counts."""
    job = EventDeduplication(
        spark, output_dir or create_scratch_dir(spark, "distinct-events")
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_DEDUP_EVENTS_SQL = f"WITH {_DISTINCT_EVENTS_CTE} SELECT * FROM once"


def stream_trending_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top 20 items by event count per objective over a one-day window sliding every six hours."""
    job = TrendingItems(spark, output_dir or create_scratch_dir(spark, "trending"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_TRENDING_ITEMS_SQL = f"""
WITH {sql.DELIVERIES_CTE}
SELECT *, row_number() OVER (PARTITION BY window_start, type ORDER BY n_events DESC, aid) AS rank
FROM (
    SELECT (floor(ts / 21600000)::BIGINT - back) * 21600000 AS window_start, type, aid, count(*) AS n_events
    FROM deliveries, range(4) slides(back) WHERE type IN {sql.OBJECTIVE_NAMES} GROUP BY ALL)
QUALIFY rank <= 20
"""


def stream_decayed_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the time-decayed popularity model as events arrive."""
    job = DecayedPopularity(
        spark, output_dir or create_scratch_dir(spark, "live-popularity")
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_DECAYED_POPULARITY_SQL = f"""
WITH {sql.DELIVERIES_CTE}
SELECT type, aid, sum(pow(0.5, (newest - ts) / 604800000)) AS score, count(*) AS n_events, max(ts) AS last_ts
FROM (SELECT *, max(ts) OVER () AS newest FROM deliveries WHERE type IN {sql.OBJECTIVE_NAMES})
GROUP BY type, aid
"""


def stream_session_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each active session's features as events arrive."""
    job = LiveSessionFeatures(
        spark, output_dir or create_scratch_dir(spark, "live-features")
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_SESSION_FEATURES_SQL = f"""
WITH {_DISTINCT_EVENTS_CTE}
SELECT session, {sql.SESSION_AGGREGATES} FROM once GROUP BY session
"""


def stream_covis_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the co-visitation matrix as events arrive."""
    job = LiveCovisitation(
        spark, output_dir or create_scratch_dir(spark, "live-covisitation")
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_COVIS_MATRIX_SQL = (
    f"WITH {_DISTINCT_EVENTS_CTE}, {sql.matrix('once')} SELECT * FROM matrix"
)


def stream_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top 20 recommendations per active session, using a co-visitation model fit on the event log."""
    model = CovisitationModel.fit(read_table(spark, data_dir, "session_events"))
    job = LiveRecommendations(
        spark, output_dir or create_scratch_dir(spark, "live-recommendations"), model
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_RECOMMENDATIONS_SQL = f"""
WITH {sql.DELIVERIES_CTE}, {sql.matrix()}, {sql.covisited("deliveries")}
SELECT * FROM covisited WHERE rank <= 20
"""
