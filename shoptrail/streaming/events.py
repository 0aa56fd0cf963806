"""Streaming jobs that produce clean event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import schemas
from shoptrail.operators import feed, records
from shoptrail.sources.tables import read_output_or_empty, write_output
from shoptrail.streaming.job import StreamingJob


class SessionIngest(StreamingJob):
    """Parses incoming raw session lines into ``events`` and routes malformed lines to ``quarantine``.

    Each micro-batch is parsed once and written to its own partition of both tables, which a replay overwrites.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, ts_unit: str = "ms"
    ) -> None:
        super().__init__(spark, output_dir)
        self._ts_unit = ts_unit

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self._convert)

    def _convert(self, lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = records.parse_lines(lines_df, self._ts_unit).persist()
        try:
            events_df = records.flatten(records.good_records(parsed_df), "locale")
            write_output(events_df, self.output_dir, f"events/batch={batch_id}")
            write_output(
                records.bad_lines(parsed_df, "file"),
                self.output_dir,
                f"quarantine/batch={batch_id}",
            )
        finally:
            parsed_df.unpersist()

    def read(self) -> DataFrame:
        return read_output_or_empty(
            self.spark, self.output_dir, "events", schemas.LOCALE_EVENTS
        ).drop("batch")


class EventDeduplication(StreamingJob):
    """Deduplicates the event feed and appends it to ``events`` through Spark's transactional file sink."""

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return (
            feed.distinct_events(source_df)
            .writeStream.format("parquet")
            .option("path", f"{self.output_dir}/events")
        )

    def read(self) -> DataFrame:
        return read_output_or_empty(
            self.spark, self.output_dir, "events", schemas.EVENTS
        )
