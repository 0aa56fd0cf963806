"""Incrementally updated stores for events, session features and co-visitation.

Every update has an id and is idempotent, so it is safe to rerun after an interruption or by mistake.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.operators import covisitation, features, feed
from shoptrail.operators.skew import aggregate_by_key
from shoptrail.runtime import working_tables
from shoptrail.sources.incremental import SumTable, UpsertTable
from shoptrail.sources.tables import write_output

INITIAL_LOAD_ID = "initial"

_RANGE_COLUMN = "until"

# Memory footprint of a matrix cell relative to an event row.
_ROWS_PER_CELL = 0.4


class EventStore:
    """An event table keyed by ``session`` and ``seq``, into which feed records are upserted."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._output_dir = output_dir
        self.table = UpsertTable(
            spark, f"{output_dir}/events", schemas.EVENT_FEED, feed.EVENT_KEY
        )

    def load(self, events: DataFrame, update_id: str = INITIAL_LOAD_ID) -> None:
        """Deduplicate the events and insert those that are not already in the store."""
        deduplicated = aggregate_by_key(
            events.select(*feed.EVENT_COLUMNS, "locale"),
            feed.EVENT_KEY,
            lambda df: df.distinct(),
        )
        self.table.commit(
            update_id,
            deduplicated.join(self.table.read(), list(feed.EVENT_KEY), "left_anti"),
        )

    def merge(self, update_id: str, feed_records: DataFrame) -> None:
        """Upsert new and corrected events. Incomplete records are written to ``quarantine``."""
        if update_id not in self.table.update_ids():
            write_output(
                feed.filter_invalid_records(feed_records),
                self._output_dir,
                f"quarantine/update={quote(update_id, safe='')}",
            )
            self.table.commit(
                update_id,
                feed.get_records_to_upsert(feed_records, self.table.read(feed_records)),
            )

    def read(self) -> DataFrame:
        """Return the events, each with the ``feed_id`` of the feed record that last changed it, if any."""
        return self.table.read().select(*feed.EVENT_COLUMNS, "locale", "feed_id")


class SessionFeatureStore:
    """Session features over an :class:`EventStore`, recomputed only for the sessions that an update affects."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.events = EventStore(spark, output_dir)
        schema = f"{schemas.SESSION_FEATURES}, refreshed boolean"
        self.table = UpsertTable(
            spark, f"{output_dir}/session_feature", schema, ["session"]
        )

    def _refresh(self, update_id: str) -> None:
        def compute_features(events: DataFrame) -> DataFrame:
            agg_exprs = features.session_aggregates(
                F.count("*"), F.countDistinct("aid")
            )
            return events.groupBy("session").agg(
                *agg_exprs, (F.count("feed_id") > 0).alias("refreshed")
            )

        if update_id not in self.table.update_ids():
            affected_events = self.events.table.read(
                self.events.table.read_update(update_id)
            )
            with working_tables(affected_events.sparkSession) as store:
                affected_events = store(
                    affected_events.select("session", "aid", "ts", "type", "feed_id")
                )
                self.table.commit(
                    update_id,
                    aggregate_by_key(affected_events, ["session"], compute_features),
                )

    def load(self, events: DataFrame, update_id: str = INITIAL_LOAD_ID) -> None:
        """Insert new events and compute the features of their sessions."""
        self.events.load(events, update_id)
        self._refresh(update_id)

    def merge(self, update_id: str, feed_records: DataFrame) -> None:
        """Merge feed records into the event store, and refresh the sessions in which a record was upserted."""
        self.events.merge(update_id, feed_records)
        self._refresh(update_id)

    def read(self) -> DataFrame:
        """Return the features, with ``refreshed`` true for sessions updated by a merge."""
        return self.table.read()


class CovisitationStore:
    """The co-visitation matrix, and the per-session item weights needed to pair later events with earlier ones."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.weights = SumTable(
            spark,
            f"{output_dir}/weights",
            schemas.SESSION_ITEM_WEIGHTS,
            ["session", "aid"],
        )
        self.matrix = SumTable(
            spark,
            f"{output_dir}/matrix",
            schemas.COVISITATION,
            ["aid_x", "aid_y"],
            is_grouped=True,
        )

    def add(self, update_id: str, events: DataFrame) -> None:
        """Add events from new or existing sessions. The resulting matrix matches a full rebuild."""
        self.weights.commit(update_id, covisitation.session_item_weights(events))
        self.catch_up()

    def extend(self, event_log: DataFrame, end_ts: int) -> None:
        """Add the events of a growing log from the current high-water mark up to ``end_ts`` (exclusive).

        The update id records ``end_ts`` and the number of rows before it. If the row count before the
        high-water mark has since changed, this raises an error rather than silently missing late data.
        """
        checkpoints = [
            update_id.split(":")[1:]
            for update_id in self.weights.update_ids()
            if update_id.startswith(f"{_RANGE_COLUMN}:")
        ]
        watermark, n_processed = map(
            int, checkpoints[-1] if checkpoints else (-(2**63), 0)
        )
        ts = F.col("ts")
        n_before_watermark, n_before_end = event_log.agg(
            F.count_if(ts < watermark), F.count_if(ts < end_ts)
        ).first()
        if n_before_watermark != n_processed:
            raise ValueError(
                f"the matrix holds {n_processed} rows before {watermark}, but the log now has {n_before_watermark}"
            )
        if end_ts > watermark:
            self.add(
                f"{_RANGE_COLUMN}:{end_ts}:{n_before_end}",
                event_log.filter((ts >= watermark) & (ts < end_ts)),
            )
        self.catch_up()

    def catch_up(self) -> None:
        """Apply all pending weight updates to the matrix."""
        applied_ids = set(self.matrix.update_ids())
        for update_id in self.weights.update_ids():
            if update_id not in applied_ids:
                added_weights = self.weights.read_update(update_id)
                previous_weights = self.weights.read_before(update_id, added_weights)
                self.matrix.commit(
                    update_id,
                    covisitation.matrix_increments(previous_weights, added_weights),
                )

    def growth(self, update_id: str) -> DataFrame:
        """Return ``aid_x, aid_y, score_before, score`` for the cells whose score the given update increased."""

        def find_increased_cells(cells: DataFrame) -> DataFrame:
            totals = [F.sum(name).alias(name) for name in ("score_before", "score")]
            return (
                cells.groupBy("aid_x", "aid_y")
                .agg(*totals)
                .filter(F.col("score") > F.col("score_before"))
            )

        increments = self.matrix.read_update(update_id)
        previous_cells = self.matrix.read_before(update_id, increments).withColumn(
            "score_before", F.col("score")
        )
        cells = previous_cells.unionByName(
            increments.withColumn("score_before", F.lit(0))
        )
        return aggregate_by_key(cells, ["aid_x"], find_increased_cells, _ROWS_PER_CELL)
