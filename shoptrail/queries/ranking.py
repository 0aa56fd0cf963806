"""Learning-to-rank queries, from the training dataset to the end-to-end recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models.rankers import BoostedTrees, Learner, NeuralNetwork
from shoptrail.plans import ranking, recommender
from shoptrail.queries import sql_fragments as sql
from shoptrail.runtime import create_scratch_dir
from shoptrail.sources.tables import read_tables, table_path


def _build_dataset_and_labels(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    events, history, ground_truth = read_tables(
        spark, data_dir, "session_events", "history_events", "followup_events"
    )
    dataset = ranking.write_ranker_dataset(events, history, ground_truth, output_dir)
    return dataset, ranking.get_validation_labels(history, ground_truth)


def _rerank(
    spark: SparkSession, data_dir: str, output_dir: str, learner: Learner
) -> DataFrame:
    dataset, labels = _build_dataset_and_labels(spark, data_dir, output_dir)
    ranking.train_ranker(dataset, learner, output_dir)
    return ranking.validate_ranker(dataset, labels, output_dir)


def ranker_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranker's training dataset: candidates with features and one label per objective."""
    tables = read_tables(
        spark, data_dir, "session_events", "history_events", "followup_events"
    )
    return ranking.write_ranker_dataset(
        *tables, output_dir or create_scratch_dir(spark, "ranker")
    )


RANKER_DATASET_SQL = f"""
WITH {sql.matrix()}, {sql.covisited()}, {sql.LABELS_CTE},
sessions AS (SELECT session, min(fold) AS fold, {sql.SESSION_AGGREGATES} FROM history_events GROUP BY session),
items AS (SELECT aid, count(*) AS item_count FROM session_events GROUP BY aid),
seen AS (
    SELECT session, aid, type, row_number() OVER (PARTITION BY session ORDER BY ts DESC, seq DESC) - 1 AS later
    FROM history_events),
wanted AS (SELECT session, aid, list(objective) AS objectives FROM labels GROUP BY ALL)
SELECT session, aid, score, rank, fold, session_length, unique_aid, duration,
    count(later) AS isin_0_count, count(*) FILTER (type = 'clicks') AS isin_0_clicks,
    count(*) FILTER (type = 'carts') AS isin_0_carts, count(*) FILTER (type = 'orders') AS isin_0_orders,
    min(later) AS isin_0_last_rank, item_count,
    coalesce(list_contains(objectives, 'clicks'), false)::INTEGER AS label_clicks,
    coalesce(list_contains(objectives, 'carts'), false)::INTEGER AS label_carts,
    coalesce(list_contains(objectives, 'orders'), false)::INTEGER AS label_orders
FROM covisited JOIN sessions USING (session) JOIN items USING (aid)
LEFT JOIN seen USING (session, aid) LEFT JOIN wanted USING (session, aid)
WHERE rank <= 50 GROUP BY ALL
"""


def rerank_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a boosted tree model per objective, then rerank the validation candidates."""
    return _rerank(
        spark,
        data_dir,
        output_dir or create_scratch_dir(spark, "boosted-trees"),
        BoostedTrees(),
    )


def rerank_neural(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a neural network per objective, then rerank the validation candidates."""
    return _rerank(
        spark,
        data_dir,
        output_dir or create_scratch_dir(spark, "neural-ranker"),
        NeuralNetwork(),
    )


def ranker_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune tree hyperparameters on validation Recall@20 and save the best model per objective."""
    output_dir = output_dir or create_scratch_dir(spark, "tuning")
    return ranking.tune_ranker(
        *_build_dataset_and_labels(spark, data_dir, output_dir), output_dir
    )


def ranker_feature_ablation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the drop in validation Recall@20 when each feature group is removed."""
    output_dir = output_dir or create_scratch_dir(spark, "ablation")
    return ranking.ablate_features(
        *_build_dataset_and_labels(spark, data_dir, output_dir), output_dir
    )


def train_and_submit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and validate the recommender on the event log only, then write a submission for the history sessions."""
    log_path = table_path(data_dir, "session_events")
    history_path = table_path(data_dir, "history_events")
    return recommender.train_and_submit(
        spark,
        log_path,
        history_path,
        output_dir or create_scratch_dir(spark, "recommender"),
    )
