"""The end-to-end recommender pipeline as one resumable job: split, retrieve, rank, evaluate and submit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions.events import explode_objectives
from shoptrail.models.rankers import Ranker
from shoptrail.operators import candidates, evaluation, popularity, predictions
from shoptrail.operators.splits import BASE_PERIOD, HISTORY, TRUTH
from shoptrail.plans import pooling, preparation, ranking
from shoptrail.plans.stages import StageRunner
from shoptrail.runtime import shuffle_cleanup
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.submissions import SUBMISSION, read_submission, write_submission
from shoptrail.sources.tables import read_events, read_output, write_by_fold


def retrieve(
    events: DataFrame, history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each history's pool of revisit, count-based, graph and item2vec candidates, with ranker features."""
    return pooling.describe_pool(
        pooling.fit_sources(events, settings=settings), events, history
    )


def predict(
    ranker: Ranker, events: DataFrame, history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each history's ranked candidates, padded with popular items for the objective and then overall."""
    k = settings.top_k
    required_keys = predictions.required_submission_keys(history)
    lists = predictions.to_lists(ranker.rank(retrieve(events, history, settings), k))
    popular_by_objective = popularity.top_items(events, k, settings.half_life_s).select(
        "objective", "aid", "rank"
    )
    popular_overall = popularity.overall_top_items(events, k).select(
        explode_objectives(), "aid", F.col("rank") + k
    )
    return predictions.fill_with_popular(
        required_keys, lists, popular_by_objective.union(popular_overall), k
    )


def train_and_submit(
    spark: SparkSession,
    log_path: str,
    history_path: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on the events at ``log_path`` and write a submission for the sessions at ``history_path``.

    To prevent leakage in training, candidates and popularity come from events before the cutoff, features from
    the holdout histories and labels from their ground truth. For the submission, candidates come from the
    full event log. A restart skips completed stages, and new histories reuse the trained models.
    Returns the submission, read back from storage.
    """

    def read_holdout(side: str) -> DataFrame:
        return preparation.read_validation_sets(spark, output_dir, side)

    def read_dataset() -> DataFrame:
        return read_output(spark, output_dir, ranking.DATASET, schemas.POOL_DATASET)

    def write_dataset() -> None:
        features_df = retrieve(
            read_events(spark, f"{output_dir}/{BASE_PERIOD}"),
            read_holdout(HISTORY),
            settings,
        )
        labelled_df = candidates.with_labels(
            features_df, evaluation.ground_truth_labels(read_holdout(TRUTH))
        )
        write_by_fold(labelled_df, output_dir, ranking.DATASET)

    def train() -> None:
        ranking.train_ranker(
            read_dataset(), pooling.pool_learner(read_dataset(), settings), output_dir
        )

    def validate() -> None:
        labels = ranking.get_validation_labels(
            read_holdout(HISTORY), read_holdout(TRUTH)
        )
        ranking.validate_ranker(read_dataset(), labels, output_dir, settings.top_k)

    def submit() -> None:
        ranker = Ranker.load(spark, f"{output_dir}/{ranking.MODELS}")
        lists = predict(ranker, events, read_events(spark, history_path), settings)
        write_submission(predictions.to_submission(lists), output_dir, settings.top_k)

    events = read_events(spark, log_path)
    with shuffle_cleanup(spark):
        stages = StageRunner(spark, output_dir, [log_path], settings)
        preparation.run_split_stages(stages, events, output_dir, settings)
        stages.run("dataset", write_dataset, uses=["candidates", "top_k"])
        stages.run("train", train, uses=["trees", "tree_depth"])
        stages.run("evaluate", validate)
        stages.add_input(history_path)
        stages.run("submit", submit, uses=["half_life_s"])
    return read_submission(spark, f"{output_dir}/{SUBMISSION}")
