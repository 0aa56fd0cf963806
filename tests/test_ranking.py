"""Tests for the rankers, ranking experiments and end-to-end recommender pipeline."""

import random
import time

import pytest

from shoptrail import schemas
from shoptrail.operators import evaluation, popularity, predictions
from shoptrail.plans import ranking, recommender
from shoptrail.queries import ranking as queries
from shoptrail.sources.submissions import read_submission_as_log, read_submission
from shoptrail.sources.tables import read_tables
from tests.support import (
    assert_valid_ranking,
    get_data_dir_or_skip,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def planted(spark):
    """Return a synthetic ranker dataset with ten candidates per session, and its validation labels.

    The first candidate is clicked next, and the candidate already in the cart is ordered.
    """
    rng, rows = random.Random(10), []
    for session in range(150):
        fold = "local_valid" if session % 5 == 0 else "ranker_train"
        carted_aid = rng.randrange(10)
        for aid in range(10):
            is_carted = int(aid == carted_aid)
            history_features = (
                3,
                2,
                60.0,
                is_carted,
                0,
                is_carted,
                0,
                0 if is_carted else None,
            )
            rows.append(
                (
                    session,
                    aid,
                    100 - aid,
                    aid + 1,
                    fold,
                    *history_features,
                    50,
                    int(aid == 0),
                    is_carted,
                    is_carted,
                )
            )
    dataset = table(spark, rows, schemas.RANKER_DATASET)
    label_flags = ranking.filter_by_fold(dataset, "local_valid").unpivot(
        ["session", "aid"], dataset.columns[-3:], "name", "flag"
    )
    return dataset, label_flags.filter("flag = 1").selectExpr(
        "session", "substring(name, 7) AS objective", "aid"
    )


def overall(metrics):
    return metrics.filter("objective = 'overall'").first().recall


@pytest.mark.parametrize(("folder", "share"), [("sf0.01", 0.9), ("sf0.1", 0.95)])
@pytest.mark.parametrize("query", [queries.rerank_boosted_trees, queries.rerank_neural])
def test_reranking_recall_is_comparable_to_retrieval_baseline(
    spark, tmp_path, query, folder, share
):
    sample_dir = get_data_dir_or_skip(folder)
    ranked = query(spark, sample_dir, str(tmp_path))
    retrieved = spark.read.parquet(f"{tmp_path}/ranker_dataset").filter(
        "fold = 'local_valid' AND rank <= 20"
    )
    assert (
        sum(
            map(
                len, assert_valid_ranking(ranked, ["objective", "session"], 20).values()
            )
        )
        == 3 * retrieved.count()
    )
    labels = ranking.get_validation_labels(
        *read_tables(spark, sample_dir, "history_events", "followup_events")
    )
    baseline_recall = overall(
        evaluation.recall_at_k(predictions.to_shared_lists(retrieved), labels)
    )
    assert overall(spark.read.parquet(f"{tmp_path}/metrics")) >= share * baseline_recall


def test_recommender_beats_popularity_baseline_and_reuses_stages_on_restart(
    spark, sample_dir, tmp_path, monkeypatch
):
    events, history, ground_truth = read_tables(
        spark, sample_dir, "session_events", "history_events", "followup_events"
    )
    submitted = collect_sorted_rows(
        queries.train_and_submit(spark, sample_dir, str(tmp_path))
    )
    submission_log = read_submission_as_log(
        spark, f"{tmp_path}/submission", "recommender"
    )
    assert (
        predictions.count_format_issues(submission_log, history)
        .filter("n > 0")
        .isEmpty()
    )

    labels = evaluation.ground_truth_labels(ground_truth)
    baseline = predictions.fill_with_popular(
        predictions.required_submission_keys(history),
        None,
        popularity.top_items(events),
    )
    model_metrics, baseline_metrics = (
        evaluation.recall_at_k(lists, labels)
        for lists in (predictions.parse_submission_lists(submission_log), baseline)
    )
    assert overall(model_metrics) > 1.5 * overall(baseline_metrics)

    monkeypatch.setattr(
        recommender,
        "retrieve",
        lambda *_: pytest.fail("a finished stage was run again"),
    )
    assert (
        collect_sorted_rows(queries.train_and_submit(spark, sample_dir, str(tmp_path)))
        == submitted
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_recommender_returns_20_distinct_items_per_session_and_objective(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    (history,) = read_tables(spark, data_dir, "history_events")
    submitted = collect_sorted_rows(
        queries.train_and_submit(spark, data_dir),
        "session",
        "session_type",
        "candidates",
    )
    assert [row[:2] for row in submitted] == collect_sorted_rows(
        predictions.required_submission_keys(history)
    )
    assert all(len(set(candidates.split(" "))) == 20 for _, _, candidates in submitted)
