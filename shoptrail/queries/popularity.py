"""Queries for item popularity and the popularity baseline recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import evaluation, popularity
from shoptrail.plans import baselines
from shoptrail.queries import sql_fragments as sql
from shoptrail.runtime import create_scratch_dir
from shoptrail.sources.tables import read_table, read_tables


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by event count for each objective."""
    return popularity.ranked_popularity(read_table(spark, data_dir, "session_events"))


ITEM_POPULARITY_SQL = f"WITH {sql.POPULAR_ITEMS_CTE} SELECT objective AS type, aid, n_events, rank FROM popular"


def decayed_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every item per objective, using exponential time decay with a one-week half-life."""
    return popularity.decayed_popularity(read_table(spark, data_dir, "session_events"))


DECAYED_POPULARITY_SQL = f"""
SELECT type, aid, sum(pow(0.5, ((SELECT max(ts) FROM session_events) - ts) / 604800000)) AS score,
    count(*) AS n_events
FROM session_events WHERE type IN {sql.OBJECTIVE_NAMES} GROUP BY type, aid
"""


def popularity_baseline_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a submission of each objective's 20 most frequent items for every test session."""
    events, sessions = read_tables(spark, data_dir, "session_events", "test_sessions")
    return baselines.popularity_submission(
        events, sessions, output_dir or create_scratch_dir(spark, "popularity")
    )


POPULARITY_BASELINE_SUBMISSION_SQL = f"""
WITH {sql.POPULAR_ITEMS_CTE}, {sql.OBJECTIVES_CTE}
SELECT objective AS session_type, session,
    (SELECT coalesce(string_agg(aid, ' ' ORDER BY rank), '') FROM popular p
     WHERE p.objective = o.objective AND rank <= 20) AS candidates
FROM objectives o, (SELECT DISTINCT session FROM test_sessions)
"""


def half_life_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's Recall@20 across half-lives to tune the time decay."""
    events, truth = read_tables(spark, data_dir, "session_events", "followup_events")
    return evaluation.half_life_sweep(events, evaluation.ground_truth_labels(truth))


HALF_LIFE_SWEEP_SQL = f"""
WITH {sql.LABELS_CTE},
runs(half_life_days) AS (VALUES (0), (1), (3), (7), (14)),
aged AS (SELECT type, aid, (max(ts) OVER () - ts) / 86400000 AS age_days FROM session_events),
listed AS (
    SELECT half_life_days, type AS objective, aid,
        sum(CASE WHEN half_life_days = 0 THEN 1 ELSE pow(0.5, age_days / half_life_days) END) AS score
    FROM aged, runs GROUP BY half_life_days, type, aid
    QUALIFY row_number() OVER (PARTITION BY half_life_days, type ORDER BY round(score, 6) DESC, aid) <= 20),
found AS (SELECT * FROM labels JOIN listed USING (objective, aid)),
{sql.recall_report_cte("half_life_days")}
SELECT * FROM report
"""


def popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each day, training on a rolling window of the previous seven days."""
    return evaluation.popularity_backtest(read_table(spark, data_dir, "session_events"))


POPULARITY_BACKTEST_SQL = f"""
WITH dated AS (
    SELECT {sql.UTC_DAY} AS day, type AS objective, session, aid, ts, seq
    FROM session_events WHERE type IN {sql.OBJECTIVE_NAMES}),
labels AS (
    SELECT DISTINCT day, objective, session, aid FROM dated
    QUALIFY objective <> 'clicks' OR row_number() OVER (PARTITION BY day, objective, session ORDER BY ts, seq) = 1),
listed AS (
    SELECT d.day, objective, aid, true AS is_listed
    FROM (SELECT DISTINCT day FROM dated) d JOIN dated e ON d.day - e.day BETWEEN 1 AND 7
    GROUP BY d.day, objective, aid
    QUALIFY row_number() OVER (PARTITION BY d.day, objective ORDER BY count(*) DESC, aid) <= 20)
SELECT day, objective, sum(found)::BIGINT AS hits, sum(room)::BIGINT AS possible, sum(found) / sum(room) AS recall
FROM (
    SELECT day, objective, session, count(is_listed) AS found, least(20, count(*)) AS room
    FROM labels LEFT JOIN listed USING (day, objective, aid) GROUP BY ALL)
GROUP BY day, objective
"""
