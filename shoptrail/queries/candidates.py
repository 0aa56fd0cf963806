"""Queries that generate, merge and compare candidates from multiple sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import candidates, evaluation
from shoptrail.operators.covisitation import CovisitationModel
from shoptrail.queries import sql_fragments as sql
from shoptrail.sources.tables import read_tables

_SUCCESSORS_CTE = f"""
last_items AS (
    SELECT session, aid FROM history_events
    QUALIFY row_number() OVER (PARTITION BY session ORDER BY ts DESC, seq DESC) = 1),
moves AS (
    SELECT aid, target, count(*) AS score
    FROM (SELECT aid, lead(aid) OVER {sql.SESSION_WINDOW} AS target FROM session_events)
    WHERE target IS NOT NULL GROUP BY ALL),
successors AS (
    SELECT session, target AS aid, score,
        row_number() OVER (PARTITION BY session ORDER BY score DESC, target) AS rank
    FROM last_items JOIN moves USING (aid))"""

_CANDIDATE_SOURCES_CTE = f"""{sql.matrix()}, {sql.covisited()}, {_SUCCESSORS_CTE},
frequent AS (
    SELECT aid, count(*) AS score, row_number() OVER (ORDER BY count(*) DESC, aid) AS rank
    FROM session_events GROUP BY aid QUALIFY rank <= 50),
offers AS (
    SELECT 'covis' AS source, * FROM covisited WHERE rank <= 50
    UNION ALL SELECT 'transition', * FROM successors WHERE rank <= 50
    UNION ALL SELECT 'popular', session, frequent.* FROM last_items, frequent)"""


def _build_candidate_sources(
    events: DataFrame, history: DataFrame, n_popular: int
) -> dict[str, DataFrame]:
    return {
        "covis": CovisitationModel.fit(events).recommend(history, 50),
        "transition": candidates.transition_candidates(events, history, 50),
        "popular": candidates.popular_candidates(events, history, n_popular),
    }


def transition_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the 50 items that most often directly follow each history's last item."""
    return candidates.transition_candidates(
        *read_tables(spark, data_dir, "session_events", "history_events")
    )


TRANSITION_RECALL_SQL = (
    f"WITH {_SUCCESSORS_CTE} SELECT * FROM successors WHERE rank <= 50"
)


def candidate_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge co-visitation, transition and popular candidates into one pool for all three objectives."""
    events, history = read_tables(spark, data_dir, "session_events", "history_events")
    return candidates.build_candidate_pool(
        _build_candidate_sources(events, history, n_popular=20)
    )


CANDIDATE_POOL_SQL = f"""
WITH {_CANDIDATE_SOURCES_CTE}
SELECT * FROM (SELECT session, aid, score AS covis_score, rank AS covis_rank FROM offers WHERE source = 'covis')
FULL JOIN (
    SELECT session, aid, score AS transition_score, rank AS transition_rank FROM offers
    WHERE source = 'transition') USING (session, aid)
FULL JOIN (
    SELECT session, aid, score AS popular_score, rank AS popular_rank FROM offers
    WHERE source = 'popular' AND rank <= 20) USING (session, aid)
"""


def covis_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-visitation scores for transition and popular candidates, so that a ranker can compare them."""
    events, history = read_tables(spark, data_dir, "session_events", "history_events")
    candidates_df = candidates.transition_candidates(events, history).union(
        candidates.popular_candidates(events, history)
    )
    return CovisitationModel.fit(events).score(
        history, candidates_df.select("session", "aid").distinct()
    )


COVIS_SCORES_SQL = f"""
WITH {_CANDIDATE_SOURCES_CTE}
SELECT session, aid, coalesce(score, 0) AS score
FROM (SELECT DISTINCT session, aid FROM offers WHERE source = 'transition' OR (source = 'popular' AND rank <= 20))
LEFT JOIN covisited USING (session, aid)
"""


def candidate_recall_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of each candidate source and of the combined pool at depths 10, 20 and 50."""
    events, history, truth = read_tables(
        spark, data_dir, "session_events", "history_events", "followup_events"
    )
    return evaluation.hit_rate_by_depth(
        _build_candidate_sources(events, history, n_popular=50), truth, (10, 20, 50)
    )


CANDIDATE_RECALL_BY_DEPTH_SQL = f"""
WITH {_CANDIDATE_SOURCES_CTE},
wanted AS (SELECT DISTINCT session, aid FROM followup_events),
found AS (SELECT * FROM offers JOIN wanted USING (session, aid)),
counts AS (
    SELECT s.source, k, (SELECT count(*) FROM wanted) AS targets,
        (SELECT count(DISTINCT (session, aid)) FROM found f WHERE rank <= k AND s.source IN (f.source, 'pool'))
            AS hits
    FROM (VALUES ('covis'), ('transition'), ('popular'), ('pool')) s(source), (VALUES (10), (20), (50)) d(k))
SELECT *, hits / nullif(targets, 0) AS hit_rate FROM counts
"""
