"""Validation, deduplication and upsert selection for records from the live event feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ordering import top_k

EVENT_KEY = ["session", "seq"]
EVENT_COLUMNS = [*EVENT_KEY, "aid", "ts", "type"]


def _is_complete() -> Column:
    return F.col("aid").isNotNull() & F.col("ts").isNotNull()


def filter_valid_records(feed: DataFrame) -> DataFrame:
    """Return the records whose ``aid`` and ``ts`` are both non-null."""
    return feed.filter(_is_complete())


def filter_invalid_records(feed: DataFrame) -> DataFrame:
    """Return the records with a null ``aid`` or ``ts``."""
    return feed.filter(~_is_complete())


def distinct_events(feed: DataFrame) -> DataFrame:
    """Deduplicate the valid records. Corrections differ in at least one event column, so they are kept.

    No watermark is set on streams, because duplicates must be detected no matter how late they arrive.
    """
    return filter_valid_records(feed).select(EVENT_COLUMNS).dropDuplicates()


def get_records_to_upsert(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest valid record per event, unless ``stored`` already has the same or a newer version.

    The version check makes upserts idempotent and lets batches be applied in any order.
    """
    version = F.struct("arrived_at", "feed_id")
    latest_records = top_k(
        filter_valid_records(feed),
        EVENT_KEY,
        [F.desc("arrived_at"), F.desc("feed_id")],
        1,
    )
    stored_versions = stored.filter(F.col("feed_id").isNotNull()).select(
        *EVENT_KEY, version.alias("held")
    )
    is_newer = F.col("held").isNull() | (version > F.col("held"))
    return (
        latest_records.join(stored_versions, EVENT_KEY, "left")
        .filter(is_newer)
        .select(feed.columns)
    )
