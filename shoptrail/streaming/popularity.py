"""Streaming jobs that maintain item popularity. Duplicate and late records are counted too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.events import (
    DAY_MS,
    HOUR_MS,
    WEEK_S,
    decay_weight,
    floor_div,
    is_objective,
)
from shoptrail.operators import feed
from shoptrail.operators.ordering import ranking_order, top_k
from shoptrail.sources.incremental import UpsertTable
from shoptrail.streaming.job import StreamingJob, commit_batch

# An event's weight relative to its landmark is at most 2**64, well below the overflow limit of a double.
_HALF_LIVES_PER_LANDMARK = 64


class TrendingItems(StreamingJob):
    """Maintains the ``k`` most frequent items per objective in every sliding event-time window.

    Counts only increase, so a window's new top k comes from its previous top k and the items that just changed.
    A micro-batch never has to rank the whole catalogue.
    """

    _COUNTS = "window_start bigint, type string, aid bigint, n_events bigint"
    _LIST = ("window_start", "type")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        k: int = 20,
        window_ms: int = DAY_MS,
        slide_ms: int = 6 * HOUR_MS,
    ) -> None:
        super().__init__(spark, output_dir)
        if window_ms % slide_ms:
            raise ValueError("the window must be a multiple of the slide")
        self._k = k
        self._window_ms = window_ms
        self._slide_ms = slide_ms
        self._counts = UpsertTable(
            spark, f"{output_dir}/counts", self._COUNTS, [*self._LIST, "aid"]
        )
        self._leaders = UpsertTable(
            spark, f"{output_dir}/trending", f"{self._COUNTS}, rank bigint", self._LIST
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        latest_start = floor_div(F.col("ts"), self._slide_ms) * self._slide_ms
        window_starts = F.array(
            *(
                latest_start - offset_ms
                for offset_ms in range(0, self._window_ms, self._slide_ms)
            )
        )
        counts_df = (
            feed.filter_valid_records(source_df)
            .filter(is_objective())
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(*self._LIST, "aid")
            .agg(F.count("*").alias("n_events"))
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._update)

    def _update(self, counts_df: DataFrame, batch_id: int) -> None:
        update_id = commit_batch(self._counts, counts_df, batch_id)
        changed_df = self._counts.read_update(update_id)
        previous_top_df = self._leaders.read().join(
            changed_df.select(*self._LIST).distinct(), list(self._LIST), "left_semi"
        )
        grouped_candidates = changed_df.unionByName(
            previous_top_df.drop("rank")
        ).groupBy(*self._LIST, "aid")
        latest_counts_df = grouped_candidates.agg(F.max("n_events").alias("n_events"))
        self._leaders.commit(
            update_id,
            top_k(latest_counts_df, self._LIST, ranking_order("n_events"), self._k),
        )

    def read(self) -> DataFrame:
        return self._leaders.read()


class DecayedPopularity(StreamingJob):
    """Maintains the time-decayed popularity of every item per objective.

    Uses forward decay (Cormode et al., ICDE 2009) from widely spaced landmarks (``era_start``), so the state is
    a plain sum. Rows are not rewritten as time passes; scores are rescaled to the latest event at read time.
    """

    _SUMS = "type string, aid bigint, era_start bigint, weight double, n_events bigint, last_ts bigint"
    _KEY = ("type", "aid", "era_start")

    def __init__(
        self, spark: SparkSession, output_dir: str, half_life_s: int = WEEK_S
    ) -> None:
        super().__init__(spark, output_dir)
        self._half_life_s = half_life_s
        self._sums = UpsertTable(
            spark, f"{output_dir}/popularity", self._SUMS, self._KEY
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        landmark_interval_ms = _HALF_LIVES_PER_LANDMARK * self._half_life_s * 1000
        sums_df = (
            feed.filter_valid_records(source_df)
            .filter(is_objective())
            .withColumn(
                "era_start",
                floor_div(F.col("ts"), landmark_interval_ms) * landmark_interval_ms,
            )
            .groupBy(*self._KEY)
            .agg(
                F.sum(
                    decay_weight(F.col("era_start") - F.col("ts"), self._half_life_s)
                ).alias("weight"),
                F.count("*").alias("n_events"),
                F.max("ts").alias("last_ts"),
            )
        )
        return sums_df.writeStream.outputMode("update").foreachBatch(self._update)

    def _update(self, sums_df: DataFrame, batch_id: int) -> None:
        commit_batch(self._sums, sums_df, batch_id)

    def read(self) -> DataFrame:
        sums_df = self._sums.read()
        max_ts = F.lit(sums_df.agg(F.max("last_ts")).first()[0])
        return sums_df.groupBy("type", "aid").agg(
            F.sum(
                F.col("weight")
                * decay_weight(max_ts - F.col("era_start"), self._half_life_s)
            ).alias("score"),
            F.sum("n_events").alias("n_events"),
            F.max("last_ts").alias("last_ts"),
        )
