"""Incremental updates to stored tables, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.events import WEEK_S
from shoptrail.operators import splits
from shoptrail.plans.maintenance import (
    CovisitationStore,
    EventStore,
    SessionFeatureStore,
)
from shoptrail.queries import sql_fragments as sql
from shoptrail.runtime import create_scratch_dir
from shoptrail.sources.tables import (
    compute_file_metadata_digest,
    read_table,
    read_tables,
    table_path,
)

_MERGED_EVENTS_CTE = f"""{sql.DELIVERIES_CTE},
winners AS (
    SELECT session, seq, aid, ts, type, locale, feed_id FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY session, seq ORDER BY arrived_at DESC, feed_id DESC) = 1),
merged AS (
    SELECT * FROM winners
    UNION SELECT session, seq, aid, ts, type, locale, NULL FROM session_events
    ANTI JOIN winners USING (session, seq))"""


def _load_and_merge(
    spark: SparkSession, data_dir: str, store: EventStore | SessionFeatureStore
) -> DataFrame:
    """Load the event log into ``store``, merge the feed, and return the resulting table.

    Update IDs are derived from input file metadata, so a rerun applies only the inputs that have changed.
    """
    events, feed = read_tables(spark, data_dir, "session_events", "event_feed")
    store.load(
        events,
        f"log-{compute_file_metadata_digest(spark, [table_path(data_dir, 'session_events')])}",
    )
    store.merge(
        f"feed-{compute_file_metadata_digest(spark, [table_path(data_dir, 'event_feed')])}",
        feed,
    )
    return store.read()


def merge_event_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event log, then upsert the feed's new, replayed and corrected records into it."""
    return _load_and_merge(
        spark,
        data_dir,
        EventStore(spark, output_dir or create_scratch_dir(spark, "event-store")),
    )


MERGE_EVENT_FEED_SQL = f"WITH {_MERGED_EVENTS_CTE} SELECT * FROM merged"


def session_features_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event log's session features, then recompute them only for sessions affected by the feed."""
    store = SessionFeatureStore(
        spark, output_dir or create_scratch_dir(spark, "feature-store")
    )
    return _load_and_merge(spark, data_dir, store)


SESSION_FEATURES_UPSERT_SQL = f"""
WITH {_MERGED_EVENTS_CTE}
SELECT session, {sql.SESSION_AGGREGATES}, count(feed_id) > 0 AS refreshed FROM merged GROUP BY session
"""


def covis_matrix_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored co-visitation matrix incrementally, first excluding and then adding the last week of events.

    Returns the item pairs whose score increased in the last update.
    """
    events = read_table(spark, data_dir, "session_events")
    store = CovisitationStore(
        spark, output_dir or create_scratch_dir(spark, "covisitation-store")
    )
    max_ts = splits.get_latest_ts(events) or 0
    for end_ts in (max_ts - WEEK_S * 1000, max_ts + 1):
        store.extend(events, end_ts)
    return store.growth(store.matrix.update_ids()[-1])


COVIS_MATRIX_UPDATE_SQL = f"""
WITH earlier AS (SELECT * FROM session_events WHERE ts < {sql.HOLDOUT_CUTOFF_TS}),
{sql.matrix()}, {sql.matrix("earlier", "old")}
SELECT aid_x, aid_y, coalesce(old.score, 0) AS score_before, matrix.score
FROM matrix LEFT JOIN old USING (aid_x, aid_y) WHERE matrix.score > coalesce(old.score, 0)
"""
