"""Ranker jobs: dataset creation, training, hyperparameter tuning and feature ablation.

Models are trained only on labels from the ``ranker_train`` fold and evaluated on the ``local_valid`` fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import OBJECTIVES
from shoptrail.models.rankers import (
    BoostedTrees,
    Learner,
    Ranker,
    Scorer,
    fit_scorers,
    rank_with_each,
)
from shoptrail.operators import candidates, evaluation, predictions
from shoptrail.operators.covisitation import CovisitationModel
from shoptrail.operators.ordering import top_k
from shoptrail.operators.splits import TRAIN_FOLD, VALID_FOLD, filter_by_sessions
from shoptrail.runtime import materialize
from shoptrail.sources.tables import log_metrics, write_by_fold

DATASET, MODELS = "ranker_dataset", "models"

SEARCH_SPACE = (
    BoostedTrees(trees=4, depth=3),
    BoostedTrees(trees=4, depth=5),
    BoostedTrees(trees=8, depth=3),
    BoostedTrees(trees=8, depth=5),
)

_NO_GROUP = "none"


def write_ranker_dataset(
    events: DataFrame,
    history: DataFrame,
    truth: DataFrame,
    output_dir: str,
    k: int = 50,
) -> DataFrame:
    """Write each history's top ``k`` co-visitation candidates with features and labels, partitioned by fold."""
    candidates_df = CovisitationModel.fit(events, for_history=history).recommend(
        history, k
    )
    features_df = candidates.with_features(candidates_df, history, events)
    return write_by_fold(
        candidates.with_labels(features_df, evaluation.ground_truth_labels(truth)),
        output_dir,
        DATASET,
    )


def get_validation_labels(history: DataFrame, truth: DataFrame) -> DataFrame:
    """Return the labels of all sessions in the validation fold, including those without candidates."""
    return evaluation.ground_truth_labels(
        filter_by_sessions(truth, filter_by_fold(history, VALID_FOLD))
    )


def filter_by_fold(df: DataFrame, fold: str) -> DataFrame:
    """Return the rows in the given fold."""
    return df.filter(F.col("fold") == fold)


def train_ranker(dataset: DataFrame, learner: Learner, output_dir: str) -> None:
    """Train one model per objective on the training fold, and save them."""
    Ranker.fit(filter_by_fold(dataset, TRAIN_FOLD), learner).save(
        dataset.sparkSession, f"{output_dir}/{MODELS}"
    )


def validate_ranker(
    dataset: DataFrame, labels: DataFrame, output_dir: str, k: int = 20
) -> DataFrame:
    """Rerank the validation fold with the saved models, log its Recall@k, and return the ranking."""
    ranker = Ranker.load(dataset.sparkSession, f"{output_dir}/{MODELS}")
    ranking = materialize(ranker.rank(filter_by_fold(dataset, VALID_FOLD), k))
    log_metrics(
        evaluation.recall_at_k(predictions.to_lists(ranking), labels, k), output_dir
    )
    return ranking


def _run_trials(
    dataset: DataFrame, labels: DataFrame, learners: Mapping[str, Learner], k: int
) -> tuple[dict[tuple[str, str], Scorer], DataFrame]:
    """Train each named learner for each objective, and return the models and their recall by ``trial``."""
    model_keys = list(product(learners, OBJECTIVES))
    scorers = fit_scorers(
        filter_by_fold(dataset, TRAIN_FOLD),
        [(learners[trial], objective) for trial, objective in model_keys],
    )
    key_col = F.get(F.lit([list(key) for key in model_keys]), F.col("model"))
    lists = predictions.to_lists(
        rank_with_each(scorers, filter_by_fold(dataset, VALID_FOLD), k),
        ["model", "session"],
    )
    lists = lists.withColumns({"trial": key_col[0], "objective": key_col[1]})
    trials = dataset.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(learners))).alias("trial")
    )
    return dict(zip(model_keys, scorers)), materialize(
        evaluation.recall_at_k(lists, labels, k, trials)
    )


def tune_ranker(
    dataset: DataFrame,
    labels: DataFrame,
    output_dir: str,
    space: Sequence[BoostedTrees] = SEARCH_SPACE,
    k: int = 20,
) -> DataFrame:
    """Run a grid search, save the model with the best Recall@k per objective, and return all trial scores."""
    learners = {
        f"trees={config.trees:02d} depth={config.depth} step={config.step_size}": config
        for config in space
    }
    scorers, scores = _run_trials(dataset, labels, learners, k)
    best_scores = top_k(
        scores.filter(F.col("objective").isin(*OBJECTIVES)),
        ["objective"],
        [F.desc("hits"), "trial"],
        1,
    )
    best_trials = best_scores.select("trial", "objective").take(len(OBJECTIVES))
    best_ranker = Ranker(
        {objective: scorers[trial, objective] for trial, objective in best_trials}
    )
    best_ranker.save(dataset.sparkSession, f"{output_dir}/{MODELS}")
    log_metrics(scores, output_dir)
    return scores.withColumn(
        "selected",
        F.array("trial", "objective").isin([F.lit(list(row)) for row in best_trials]),
    )


def ablate_features(
    dataset: DataFrame,
    labels: DataFrame,
    output_dir: str,
    learner: Learner = BoostedTrees(),
    k: int = 20,
) -> DataFrame:
    """Retrain with each feature group removed, and report the drop in Recall@k as ``recall_lost``."""
    learners = {_NO_GROUP: learner}
    for group in learner.feature_groups:
        learners[group] = replace(
            learner,
            feature_groups=tuple(g for g in learner.feature_groups if g != group),
        )
    _, scores = _run_trials(dataset, labels, learners, k)
    log_metrics(scores, output_dir)
    baseline = scores.filter(F.col("trial") == _NO_GROUP).selectExpr(
        "objective", "recall AS with_all"
    )
    return scores.join(F.broadcast(baseline), "objective").selectExpr(
        "trial AS removed_group",
        "objective",
        "hits",
        "possible",
        "recall",
        "with_all - recall AS recall_lost",
    )
