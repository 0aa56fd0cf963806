"""Submission jobs for the two baseline models, and evaluation of any submission."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators import evaluation, popularity, predictions, records
from shoptrail.operators.covisitation import CovisitationModel
from shoptrail.runtime import materialize
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.submissions import write_submission
from shoptrail.sources.tables import log_metrics, write_output, write_report

POPULARITY_MODEL = "popularity_model"


def _fill_and_write_submission(
    prediction_lists: DataFrame | None,
    events: DataFrame,
    sessions: DataFrame,
    output_dir: str,
    settings: Settings,
) -> DataFrame:
    popular_items = popularity.top_items(events, settings.top_k, settings.half_life_s)
    model = write_output(popular_items, output_dir, POPULARITY_MODEL)
    padded_lists = predictions.fill_with_popular(
        predictions.required_submission_keys(sessions),
        prediction_lists,
        model,
        settings.top_k,
    )
    return write_submission(
        predictions.to_submission(padded_lists), output_dir, settings.top_k
    )


def popularity_submission(
    events: DataFrame,
    sessions: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save each objective's most popular items as the model, and submit them for every session."""
    return _fill_and_write_submission(None, events, sessions, output_dir, settings)


def covisitation_submission(
    events: DataFrame,
    session_records: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Submit each session's co-visitation recommendations, padded with each objective's popular items."""
    history = records.flatten(session_records).filter(F.col("aid").isNotNull())
    prediction_lists = predictions.to_shared_lists(
        CovisitationModel.fit(events).recommend(history, settings.top_k)
    )
    return _fill_and_write_submission(
        prediction_lists, events, session_records, output_dir, settings
    )


def serve_covisitation(model_dir: str, history: DataFrame, k: int = 50) -> DataFrame:
    """Return ``session, aid, score, rank`` recommendations from a saved matrix, without reading the event log."""
    return CovisitationModel.load(history.sparkSession, model_dir).recommend(history, k)


def evaluate_submissions(
    submissions: DataFrame, truth: DataFrame, output_dir: str, k: int = 20
) -> DataFrame:
    """Compute Recall@k for every run in a submission log, and append the results to the metrics log."""
    write_report(
        submissions.sparkSession,
        output_dir,
        "evaluation",
        {"unusable_rows": predictions.count_invalid_rows(submissions)},
    )
    prediction_lists = predictions.parse_submission_lists(submissions, k)
    labels = evaluation.ground_truth_labels(truth)
    metrics = materialize(
        evaluation.recall_at_k(
            prediction_lists, labels, k, predictions.distinct_run_names(submissions)
        )
    )
    log_metrics(metrics, output_dir)
    return metrics
