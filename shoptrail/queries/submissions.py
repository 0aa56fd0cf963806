"""Queries that validate, repair, blend and compare submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import evaluation, popularity, predictions
from shoptrail.plans import ensemble
from shoptrail.queries import sql_fragments as sql
from shoptrail.runtime import create_scratch_dir
from shoptrail.sources.tables import read_table, read_tables


def ground_truth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth labels: each session's next click and its carted and ordered items."""
    return evaluation.ground_truth_labels(
        read_table(spark, data_dir, "followup_events")
    )


GROUND_TRUTH_LABELS_SQL = f"WITH {sql.LABELS_CTE} SELECT * FROM labels"


def validate_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count format violations and missing (session, objective) keys per submission."""
    return predictions.count_format_issues(
        *read_tables(spark, data_dir, "submission_rows", "history_events")
    )


VALIDATE_SUBMISSION_SQL = f"""
WITH known AS (SELECT DISTINCT session FROM history_events),
tokenized AS (
    SELECT *, coalesce(session_type IN {sql.OBJECTIVE_NAMES}, false) AS is_typed,
        coalesce(session IN (SELECT session FROM known), false) AS is_known,
        list_filter(string_split(coalesce(candidates, ''), ' '), lambda t: t <> '') AS tokens
    FROM submission_rows),
checked AS (
    SELECT *, [t::BIGINT FOR t IN tokens IF regexp_full_match(t, '[0-9]{{1,18}}')] AS ids FROM tokenized),
counts AS (
    SELECT run_name, count(*) FILTER (NOT is_typed) AS bad_type, count(*) FILTER (NOT is_known) AS unknown_session,
        count(*) FILTER (is_typed AND is_known)
            - count(DISTINCT (session_type, session)) FILTER (is_typed AND is_known) AS repeated_key,
        3 * (SELECT count(*) FROM known)
            - count(DISTINCT (session_type, session)) FILTER (is_typed AND is_known) AS missing_key,
        count(*) FILTER (len(tokens) > 20) AS too_long, count(*) FILTER (len(ids) < len(tokens)) AS bad_token,
        count(*) FILTER (len(list_distinct(ids)) < len(ids)) AS repeated_id
    FROM checked GROUP BY run_name)
UNPIVOT counts ON COLUMNS(* EXCLUDE (run_name)) INTO NAME issue VALUE n
"""


def popularity_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad each submission's short or missing recommendation lists to 20 items using popular items."""
    submissions, history, events = read_tables(
        spark, data_dir, "submission_rows", "history_events", "session_events"
    )
    required_keys = predictions.cross_join_runs(
        predictions.required_submission_keys(history),
        predictions.distinct_run_names(submissions),
    )
    filled = predictions.fill_with_popular(
        required_keys,
        predictions.parse_submission_lists(submissions),
        popularity.top_items(events),
    )
    source = (
        F.when(F.col("rank") <= F.col("n_own"), "model")
        .otherwise("popular")
        .alias("source")
    )
    session_type = F.col("objective").alias("session_type")
    return predictions.to_ranking(filled).select(
        "run_name", session_type, "session", "rank", "aid", source
    )


POPULARITY_FALLBACK_SQL = f"""
WITH {sql.SUBMITTED_ITEMS_CTE}, {sql.POPULAR_ITEMS_CTE},
sessions AS (SELECT DISTINCT session FROM history_events),
fillers AS (
    SELECT run_name, objective, session, aid, rank
    FROM (SELECT DISTINCT run_name FROM submission_rows), sessions, popular WHERE rank <= 40),
offers AS (
    SELECT * RENAME (rank AS place), 'model' AS source FROM submitted SEMI JOIN sessions USING (session)
    UNION ALL SELECT *, 'popular' FROM fillers ANTI JOIN submitted USING (run_name, objective, session, aid))
SELECT run_name, objective AS session_type, session,
    row_number() OVER (PARTITION BY run_name, objective, session ORDER BY source, place) AS rank, aid, source
FROM offers QUALIFY rank <= 20
"""


def blend_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all submissions into one ranking by reciprocal rank fusion."""
    ranked_lists = predictions.parse_submission_lists(
        read_table(spark, data_dir, "submission_rows")
    )
    return predictions.reciprocal_rank_fusion(ranked_lists).withColumnRenamed(
        "objective", "session_type"
    )


BLEND_RANKINGS_SQL = f"""
WITH {sql.SUBMITTED_ITEMS_CTE}
SELECT *, row_number() OVER (PARTITION BY session_type, session ORDER BY round(score, 9) DESC, aid) AS rank
FROM (
    SELECT objective AS session_type, session, aid, sum(1 / (60 + rank)) AS score, count(*) AS n_runs
    FROM submitted GROUP BY ALL)
QUALIFY rank <= 20
"""


def ensemble_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the ensemble with the most training-fold hits per objective and write its blended submission."""
    tables = read_tables(
        spark,
        data_dir,
        "submission_rows",
        "session_events",
        "history_events",
        "followup_events",
    )
    return ensemble.blend_best_runs(
        *tables, output_dir or create_scratch_dir(spark, "ensemble")
    )


ENSEMBLE_SUBMISSION_SQL = f"""
WITH {sql.SUBMITTED_ITEMS_CTE}, {sql.POPULAR_ITEMS_CTE}, {sql.LABELS_CTE}, {sql.OBJECTIVES_CTE},
runs AS (SELECT DISTINCT run_name FROM submission_rows),
everyone AS (SELECT coalesce(list(run_name ORDER BY run_name), []) AS names FROM runs),
line_ups AS (
    SELECT names FROM everyone UNION SELECT [run_name] FROM runs
    UNION SELECT list_filter(names, lambda name: name <> run_name) FROM everyone, runs WHERE len(names) > 1),
sessions AS (SELECT session, min(fold) AS fold FROM history_events GROUP BY session),
required AS (SELECT * FROM line_ups, objectives, sessions),
offers AS (
    SELECT names, objective, session, aid,
        row_number() OVER (PARTITION BY names, objective, session ORDER BY round(sum(1 / (60 + rank)), 9) DESC, aid)
            AS place
    FROM submitted JOIN line_ups ON list_contains(names, run_name) GROUP BY names, objective, session, aid
    QUALIFY place <= 20
    UNION ALL
    SELECT names, objective, session, aid, 20 + rank FROM required JOIN popular USING (objective) WHERE rank <= 40),
listed AS (
    SELECT names, objective, session, aid,
        row_number() OVER (PARTITION BY names, objective, session ORDER BY min(place)) AS rank
    FROM offers GROUP BY names, objective, session, aid QUALIFY rank <= 20),
lists AS (
    SELECT names, objective, session, coalesce(string_agg(aid, ' ' ORDER BY rank), '') AS candidates,
        count(is_label) FILTER (fold = 'ranker_train') AS hits
    FROM required LEFT JOIN listed USING (names, objective, session)
    LEFT JOIN (SELECT *, true AS is_label FROM labels) USING (objective, session, aid)
    GROUP BY names, objective, session),
chosen AS (
    SELECT names, objective, sum(hits)::BIGINT AS chosen_hits,
        first(sum(hits)::BIGINT) OVER (PARTITION BY objective ORDER BY len(names) DESC) AS all_runs_hits
    FROM lists GROUP BY names, objective
    QUALIFY row_number() OVER (PARTITION BY objective ORDER BY sum(hits) DESC, len(names), names) = 1)
SELECT objective AS session_type, session, candidates, array_to_string(names, ',') AS members,
    chosen_hits, all_runs_hits
FROM lists JOIN chosen USING (names, objective)
"""


def submission_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise overlap between submissions to help select diverse ensemble members."""
    ranked_lists = predictions.parse_submission_lists(
        read_table(spark, data_dir, "submission_rows")
    )
    return predictions.compute_run_overlap(ranked_lists).withColumnRenamed(
        "objective", "session_type"
    )


SUBMISSION_OVERLAP_SQL = f"""
WITH {sql.SUBMITTED_ITEMS_CTE},
lists AS (SELECT run_name, objective, session, list(aid) AS aids FROM submitted GROUP BY ALL)
SELECT a.run_name AS run_a, b.run_name AS run_b, objective AS session_type, count(*) AS n_sessions,
    sum(len(list_intersect(a.aids, b.aids)))::BIGINT AS shared_ids,
    avg(len(list_intersect(a.aids, b.aids)) / len(list_distinct(a.aids || b.aids))) AS mean_jaccard
FROM lists a JOIN lists b USING (objective, session) WHERE a.run_name < b.run_name GROUP BY ALL
"""


def recall_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's Recall@20 by history length bucket to show which sessions need a fallback."""
    submissions, history, ground_truth = read_tables(
        spark, data_dir, "submission_rows", "history_events", "followup_events"
    )
    ranked_lists = predictions.parse_submission_lists(submissions)
    runs = predictions.distinct_run_names(submissions)
    return evaluation.recall_by_history_length(
        ranked_lists, runs, history, evaluation.ground_truth_labels(ground_truth)
    )


RECALL_BY_HISTORY_LENGTH_SQL = f"""
WITH {sql.SUBMITTED_ITEMS_CTE}, {sql.LABELS_CTE},
bands AS (SELECT session, pow(2, floor(log2(count(*))))::BIGINT AS band FROM history_events GROUP BY session),
found AS (
    SELECT run_name, objective, session, count(*) AS n
    FROM submitted JOIN labels USING (objective, session, aid) GROUP BY ALL)
SELECT run_name, objective, coalesce(band, 0) AS length_band, coalesce(sum(n), 0)::BIGINT AS hits,
    sum(possible)::BIGINT AS possible, coalesce(sum(n), 0) / sum(possible) AS recall
FROM (SELECT * FROM (SELECT DISTINCT run_name FROM submission_rows), label_counts)
LEFT JOIN bands USING (session) LEFT JOIN found USING (run_name, objective, session)
GROUP BY ALL
"""
