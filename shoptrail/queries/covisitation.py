"""Queries that build the co-visitation matrix and generate recommendations from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import covisitation, evaluation, predictions, records, splits
from shoptrail.operators.covisitation import CovisitationModel
from shoptrail.plans import baselines
from shoptrail.queries import sql_fragments as sql
from shoptrail.runtime import run_concurrently, create_scratch_dir
from shoptrail.sources.tables import read_table, read_tables, write_output


def covis_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-visitation score of each item pair across all sessions, weighted by event type."""
    events = read_table(spark, data_dir, "session_events")
    covisitation.log_unweighted_events(events)
    return covisitation.covisitation_matrix(events)


COVIS_MATRIX_SQL = f"WITH {sql.matrix()} SELECT * FROM matrix"


def covis_top_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each item's top 20 co-visited neighbors, excluding itself, as a table small enough for serving."""
    neighbors = CovisitationModel.fit(
        read_table(spark, data_dir, "session_events")
    ).neighbors(20)
    return write_output(
        neighbors, output_dir or create_scratch_dir(spark, "neighbors"), "neighbors"
    )


COVIS_TOP_NEIGHBORS_SQL = f"WITH {sql.NEIGHBORS_CTE} SELECT * FROM neighbors"


def covis_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 50 co-visitation candidates for each labelled history."""
    events, history = read_tables(spark, data_dir, "session_events", "history_events")
    return CovisitationModel.fit(events).recommend(history, 50)


COVIS_RECALL_SQL = (
    f"WITH {sql.matrix()}, {sql.covisited()} SELECT * FROM covisited WHERE rank <= 50"
)


def approx_covis_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the approximate top 50 candidates using only the highest-scoring entries of each matrix row.

    The candidates reach at least 90% of the exact top-50 total score in every session, and 98% on average.
    """
    events, history = read_tables(spark, data_dir, "session_events", "history_events")
    return CovisitationModel.fit(events).recommend(history, 50, error=0.1).drop("score")


def serve_saved_covis_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the model once, then retrieve 50 items per labelled and test session using only the saved matrix."""
    events, history, sessions = read_tables(
        spark, data_dir, "session_events", "history_events", "test_sessions"
    )
    model_dir = output_dir or create_scratch_dir(spark, "covisitation-model")
    CovisitationModel.fit(events).save(model_dir)
    requests = {
        "labelled": history,
        "test": records.flatten(sessions).filter("aid IS NOT NULL"),
    }

    def serve_request(name: str) -> DataFrame:
        return baselines.serve_covisitation(model_dir, requests[name]).select(
            F.lit(name).alias("request"), "*"
        )

    return DataFrame.union(*run_concurrently(spark, serve_request, requests))


SERVE_SAVED_COVIS_MODEL_SQL = f"""
WITH seen AS (SELECT session, unnest(t.events).aid AS aid FROM test_sessions t), {sql.matrix()}
(WITH {sql.covisited()} SELECT 'labelled' AS request, * FROM covisited WHERE rank <= 50)
UNION ALL (WITH {sql.covisited("seen")} SELECT 'test', * FROM covisited WHERE rank <= 50)
"""


def recent_session_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 items for each session in the last week, using a co-visitation model fit on earlier events."""
    events = read_table(spark, data_dir, "session_events")
    train_events, holdout_events = splits.split_by_time(
        events, splits.get_holdout_cutoff(events)
    )
    return CovisitationModel.fit(train_events).recommend(holdout_events, 20)


RECENT_SESSION_RECOMMENDATIONS_SQL = f"""
WITH earlier AS (SELECT * FROM session_events WHERE ts < {sql.HOLDOUT_CUTOFF_TS}),
last_week AS (SELECT * FROM session_events WHERE ts >= {sql.HOLDOUT_CUTOFF_TS}),
{sql.matrix("earlier")}, {sql.covisited("last_week")}
SELECT * FROM covisited WHERE rank <= 20
"""


def covis_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a submission of co-visited items for every test session, padded with each objective's popular items."""
    events, sessions = read_tables(spark, data_dir, "session_events", "test_sessions")
    return baselines.covisitation_submission(
        events, sessions, output_dir or create_scratch_dir(spark, "covisitation")
    )


COVIS_SUBMISSION_SQL = f"""
WITH seen AS (SELECT session, unnest(t.events).aid AS aid FROM test_sessions t),
{sql.matrix()}, {sql.covisited("seen")}, {sql.POPULAR_ITEMS_CTE}, {sql.OBJECTIVES_CTE},
required AS (SELECT DISTINCT objective, session FROM objectives, test_sessions),
offers AS (
    SELECT objective, session, aid, rank FROM required JOIN covisited USING (session) WHERE rank <= 20
    UNION ALL SELECT objective, session, aid, 20 + rank FROM required JOIN popular USING (objective)
    WHERE rank <= 40),
chosen AS (
    SELECT objective, session, aid, row_number() OVER (PARTITION BY objective, session ORDER BY min(rank)) AS place
    FROM offers GROUP BY objective, session, aid QUALIFY place <= 20)
SELECT objective AS session_type, session, coalesce(string_agg(aid, ' ' ORDER BY place), '') AS candidates
FROM required LEFT JOIN chosen USING (objective, session) GROUP BY objective, session
"""


def covis_offline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the co-visitation baseline by Recall@20 on the labelled sessions."""
    events, history, truth = read_tables(
        spark, data_dir, "session_events", "history_events", "followup_events"
    )
    lists = predictions.to_shared_lists(
        CovisitationModel.fit(events).recommend(history, 20)
    )
    return evaluation.recall_at_k(lists, evaluation.ground_truth_labels(truth))


COVIS_OFFLINE_EVALUATION_SQL = f"""
WITH {sql.matrix()}, {sql.covisited()}, {sql.LABELS_CTE},
runs(model) AS (VALUES ('covisitation')),
found AS (SELECT model, objective FROM labels JOIN covisited USING (session, aid), runs WHERE rank <= 20),
{sql.recall_report_cte("model")}
SELECT * EXCLUDE (model) FROM report
"""
