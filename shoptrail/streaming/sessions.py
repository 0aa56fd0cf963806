"""Streaming jobs that maintain features, co-visitation and recommendations for live sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import schemas
from shoptrail.operators import covisitation, features, feed
from shoptrail.operators.covisitation import CovisitationModel
from shoptrail.plans.maintenance import CovisitationStore
from shoptrail.sources.incremental import SumTable, UpsertTable
from shoptrail.streaming.job import StreamingJob, commit_batch


class LiveSessionFeatures(StreamingJob):
    """Upserts the features of the sessions that each micro-batch changes.

    Streaming aggregations do not support distinct counts, so each event also emits an item marker row with a
    null timestamp. Deduplication leaves one marker per distinct item, so a session's state is a few counters.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._features = UpsertTable(
            spark,
            f"{output_dir}/session_feature",
            schemas.SESSION_FEATURES,
            ["session"],
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        event_and_marker_expr = (
            "stack(2, seq, ts, type, NULL, NULL, NULL) AS (seq, ts, type)"
        )
        features_df = (
            feed.filter_valid_records(source_df)
            .selectExpr("session", "aid", event_and_marker_expr)
            .dropDuplicates()
            .groupBy("session")
            .agg(
                *features.session_aggregates(
                    F.count("ts"), F.count_if(F.col("ts").isNull())
                )
            )
        )
        return features_df.writeStream.outputMode("update").foreachBatch(self._update)

    def _update(self, features_df: DataFrame, batch_id: int) -> None:
        commit_batch(self._features, features_df, batch_id)

    def read(self) -> DataFrame:
        return self._features.read()


class LiveCovisitation(StreamingJob):
    """Updates a stored co-visitation matrix, pairing each distinct event with the other events in its session."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._store = CovisitationStore(spark, output_dir)

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return feed.distinct_events(source_df).writeStream.foreachBatch(self._update)

    def _update(self, events_df: DataFrame, batch_id: int) -> None:
        commit_batch(
            self._store.weights, covisitation.session_item_weights(events_df), batch_id
        )
        self._store.catch_up()

    def read(self) -> DataFrame:
        return self._store.matrix.read()


class LiveRecommendations(StreamingJob):
    """Recomputes and upserts recommendations for each session in a micro-batch, using all its records so far."""

    _HISTORIES = "session bigint, aid bigint, n_events bigint"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: CovisitationModel,
        k: int = 20,
    ) -> None:
        super().__init__(spark, output_dir)
        self._model, self._k = model, k
        self._histories = SumTable(
            spark, f"{output_dir}/histories", self._HISTORIES, ["session", "aid"]
        )
        self._lists = UpsertTable(
            spark, f"{output_dir}/recommendations", schemas.RECOMMENDATIONS, ["session"]
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return (
            feed.filter_valid_records(source_df)
            .select("session", "aid")
            .writeStream.foreachBatch(self._update)
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        update_id = commit_batch(
            self._histories, covisitation.history_counts(batch_df), batch_id
        )
        updated_histories_df = self._histories.read(
            self._histories.read_update(update_id)
        )
        self._lists.commit(
            update_id, self._model.recommend_from_counts(updated_histories_df, self._k)
        )

    def read(self) -> DataFrame:
        return self._lists.read()
