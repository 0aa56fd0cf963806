"""Queries that build train/validation splits and audit them for data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import splits
from shoptrail.plans import preparation
from shoptrail.queries import sql_fragments as sql
from shoptrail.runtime import create_scratch_dir
from shoptrail.sources.tables import read_table, read_tables


def holdout_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff timestamp of a seven-day holdout, with event and session counts on each side."""
    events = read_table(spark, data_dir, "session_events")
    return splits.describe_split(events, splits.get_holdout_cutoff(events))


HOLDOUT_CUTOFF_SQL = f"""
WITH base AS (SELECT session FROM session_events WHERE ts < {sql.HOLDOUT_CUTOFF_TS}),
future AS (SELECT session FROM session_events WHERE ts >= {sql.HOLDOUT_CUTOFF_TS})
SELECT {sql.HOLDOUT_CUTOFF_TS} AS cutoff,
    (SELECT count(*) FROM base) AS base_events, (SELECT count(*) FROM future) AS future_events,
    (SELECT count(DISTINCT session) FROM base) AS base_sessions,
    (SELECT count(DISTINCT session) FROM future) AS future_sessions,
    (SELECT count(DISTINCT session) FROM base SEMI JOIN future USING (session)) AS straddling_sessions
"""


def time_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out the last seven days of the event log and write the training and holdout sets separately."""
    events = read_table(spark, data_dir, "session_events").select(
        "session", "aid", "ts", "type", "seq", "locale"
    )
    return preparation.write_time_split(
        events, output_dir or create_scratch_dir(spark, "time-split")
    )


TIME_SPLIT_SQL = f"""
SELECT session, aid, ts, type, seq, locale,
    CASE WHEN ts < {sql.HOLDOUT_CUTOFF_TS} THEN 'base_train' ELSE 'pseudo_future' END AS period
FROM session_events
"""


def validation_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign the last week's sessions to 80/20 folds and split each session into history and ground truth."""
    events = read_table(spark, data_dir, "session_events").drop("locale", "shard")
    _, holdout_events = splits.split_by_time(events, splits.get_holdout_cutoff(events))
    labelled = preparation.write_validation_sets(
        holdout_events, output_dir or create_scratch_dir(spark, "validation")
    )
    return labelled.select("session", "position", "aid", "ts", "type", "fold", "side")


def holdout_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled sessions with data leakage or an invalid history/ground truth split."""
    return splits.audit_leakage(
        *read_tables(
            spark, data_dir, "history_events", "followup_events", "session_events"
        )
    )


HOLDOUT_LEAKAGE_AUDIT_SQL = """
SELECT session, 'no_truth' AS problem FROM history_events ANTI JOIN followup_events USING (session)
UNION SELECT session, 'no_history' FROM followup_events ANTI JOIN history_events USING (session)
UNION SELECT session, 'several_folds' FROM history_events GROUP BY session HAVING count(DISTINCT fold) > 1
UNION SELECT session, 'shared_event' FROM history_events SEMI JOIN followup_events USING (session, seq)
UNION SELECT session, 'truth_too_early' FROM followup_events f
    WHERE ts < (SELECT max(ts) FROM history_events h WHERE h.session = f.session)
UNION SELECT session, 'truth_in_log' FROM followup_events SEMI JOIN session_events USING (session, aid, ts)
"""
