"""Ensemble selection: choose which runs to blend into the final submission for each objective."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators import evaluation, popularity, predictions
from shoptrail.operators.ordering import top_k
from shoptrail.operators.splits import TRAIN_FOLD, VALID_FOLD, filter_by_sessions
from shoptrail.plans.ranking import filter_by_fold
from shoptrail.runtime import materialize
from shoptrail.sources.submissions import write_submission
from shoptrail.sources.tables import log_metrics

# Run names are collected and the candidate ensembles broadcast. Evaluating them blends every list once per run.
MAX_RUNS = 100


def line_ups(run_names: Sequence[str]) -> list[tuple[str, ...]]:
    """Return candidate ensembles (single runs, leave-one-out, all runs) in order of preference: by size, then name."""
    sizes = sorted({1, max(1, len(run_names) - 1), len(run_names)})
    return [
        members for size in sizes for members in combinations(sorted(run_names), size)
    ]


def blend_best_runs(
    submissions: DataFrame,
    events: DataFrame,
    history: DataFrame,
    truth: DataFrame,
    output_dir: str,
    k: int = 20,
) -> DataFrame:
    """For each objective, submit the ensemble from :func:`line_ups` with the most hits on the training fold.

    Short lists are padded with popular items. Each ensemble's Recall@k on both folds is written to the metrics log.
    Returns the submission as read back, with the selected ``members``, their hits, and the all-runs ensemble's hits.
    """
    spark = submissions.sparkSession
    run_names = [
        name
        for (name,) in predictions.distinct_run_names(submissions).take(MAX_RUNS + 1)
    ]
    if len(run_names) > MAX_RUNS:
        raise ValueError(f"an ensemble is chosen from at most {MAX_RUNS} runs")
    ensembles = list(enumerate(line_ups(run_names)))
    ensembles_df = spark.createDataFrame(ensembles, "line_up int, names array<string>")
    ensemble_names = ensembles_df.select(
        "line_up", F.array_join("names", ",").alias("members")
    )
    memberships = F.broadcast(
        ensembles_df.select("line_up", F.explode("names").alias("run_name"))
    )

    blended = predictions.reciprocal_rank_fusion(
        predictions.parse_submission_lists(submissions, k).join(
            memberships, "run_name"
        ),
        k,
        ["line_up"],
    )
    required_keys = predictions.required_submission_keys(history).withColumn(
        "line_up", F.explode(F.lit(list(range(len(ensembles)))))
    )
    blended_lists = predictions.to_lists(blended, required_keys.columns)
    padded_lists = materialize(
        predictions.fill_with_popular(
            required_keys, blended_lists, popularity.top_items(events, k), k
        )
    )

    folds = history.groupBy("session").agg(F.min("fold").alias("fold"))

    def evaluate_fold(fold: str) -> DataFrame:
        labels = evaluation.ground_truth_labels(
            filter_by_sessions(truth, filter_by_fold(folds, fold))
        )
        return evaluation.recall_at_k(
            padded_lists, labels, k, ensemble_names.select("line_up")
        ).withColumn("fold", F.lit(fold))

    metrics = materialize(
        evaluate_fold(TRAIN_FOLD)
        .union(evaluate_fold(VALID_FOLD))
        .join(ensemble_names, "line_up")
    )
    log_metrics(metrics, output_dir)
    train_metrics = filter_by_fold(metrics, TRAIN_FOLD)
    all_runs_hits = train_metrics.filter(
        F.col("line_up") == len(ensembles) - 1
    ).selectExpr("objective", "hits AS all_runs_hits")
    best_ensembles = F.broadcast(
        top_k(train_metrics, ["objective"], [F.desc("hits"), "line_up"], 1).join(
            all_runs_hits, "objective"
        )
    )
    final_submission = write_submission(
        predictions.to_submission(
            padded_lists.join(best_ensembles, ["objective", "line_up"])
        ),
        output_dir,
        k,
    )
    selection_summary = best_ensembles.selectExpr(
        "objective AS session_type", "members", "hits AS chosen_hits", "all_runs_hits"
    )
    return final_submission.join(selection_summary, "session_type")
