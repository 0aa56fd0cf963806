"""Shared streaming job components: source, checkpointing, triggers and exactly-once table updates."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail import schemas
from shoptrail.runtime import defaulting, get_target_partition_count
from shoptrail.sources import files
from shoptrail.sources.incremental import IncrementalTable

MAX_BYTES_PER_BATCH = 16 * 1024**3

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_feed(
    spark: SparkSession, path: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream event feed records from the Parquet files that arrive in a folder, or from a single file."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so turn a single file into a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schemas.EVENT_FEED)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(path)
    )


def commit_batch(table: IncrementalTable, batch_df: DataFrame, batch_id: int) -> str:
    """Commit a micro-batch exactly once, even if Spark replays it after a restart, and return its update id."""
    update_id = f"batch-{batch_id}"
    if not table.commit(update_id, batch_df):
        # Spark commits a batch's state only when its rows are consumed, so a replayed batch must still be evaluated.
        batch_df.write.format("noop").mode("append").save()
    return update_id


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``output_dir``.

    No job uses a watermark: arbitrarily late events are still processed, so state never expires. State is
    therefore kept in RocksDB rather than on the executor heap, unless the session configures another store.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark, self.output_dir = spark, output_dir

    @abstractmethod
    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. With an ``interval`` such as ``"1 minute"``, keep polling for new files."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self._writer(source_df)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
        )
        defaults = {
            _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
            "spark.sql.shuffle.partitions": str(get_target_partition_count(self.spark)),
        }
        with defaulting(source_df.sparkSession, defaults):
            return writer.start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(source_df).awaitTermination()
        return self.read()
