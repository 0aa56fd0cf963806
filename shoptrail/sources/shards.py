"""Event tables stored as Parquet shards of bounded size that never split a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import floor_div
from shoptrail.operators.ordering import with_running_totals
from shoptrail.operators.profiling import session_lengths, find_cross_shard_sessions
from shoptrail.runtime import get_target_partition_count
from shoptrail.sources.tables import write_output

# A session that exceeds this fraction of a shard's capacity gets a dedicated shard.
_LARGE_SESSION_SHARE = 0.05


class ShardingError(ValueError):
    """Raised when a session does not fit in one shard or is split across files."""


def assign_shards(events_df: DataFrame, max_events: int) -> DataFrame:
    """Return ``session, n_events, shard``, with shards numbered consecutively from 0.

    Greedy bin packing is sequential, so this uses a running total of session sizes and assigns each session
    to the fixed-width bin containing its start offset. The bin width is the shard capacity minus the maximum
    overflow of one session, so shards are about 95% full. Large sessions come first and take a whole bin each.
    """
    max_shared_events = max(1, int(max_events * _LARGE_SESSION_SHARE))
    bin_width = max_events - max_shared_events + 1
    is_shared = F.col("n_events") <= max_shared_events
    sessions_df = session_lengths(events_df).withColumns(
        {
            "is_shared": is_shared,
            "room": F.when(is_shared, F.col("n_events")).otherwise(bin_width),
        }
    )
    cumulative_df = with_running_totals(
        sessions_df, [], ["is_shared", "session"], ["room"]
    )
    shard = floor_div(F.col("room_so_far") - F.col("room"), bin_width)
    return cumulative_df.select("session", "n_events", shard.alias("shard"))


def write_event_shards(
    events_df: DataFrame, output_dir: str, name: str, max_events: int
) -> DataFrame:
    """Write one file per shard, sorted by session and time, and return the rows with their ``shard``.

    Raises:
        ShardingError: A session has more than ``max_events`` events. Raised before anything is written.
    """
    shards_df = assign_shards(events_df, max_events)
    oversized_row = (
        shards_df.filter(F.col("n_events") > max_events)
        .select("session", "n_events")
        .first()
    )
    if oversized_row:
        raise ShardingError(
            f"session {oversized_row.session} has {oversized_row.n_events} events, but a shard holds {max_events}"
        )
    sharded_df = (
        events_df.join(shards_df.drop("n_events"), "session")
        .repartitionById(
            get_target_partition_count(events_df.sparkSession),
            F.col("shard").cast("int"),
        )
        .sortWithinPartitions("shard", "session", "ts", "seq")
    )
    return write_output(sharded_df, output_dir, name, ["shard"])


def check_no_split_sessions(scan_df: DataFrame) -> None:
    """Raise :class:`ShardingError` if any session in a Parquet scan spans more than one file."""
    session_files_df = scan_df.select(
        "session", F.xxhash64(F.input_file_name()).alias("file")
    )
    split_session = find_cross_shard_sessions(session_files_df, "file").first()
    if split_session:
        raise ShardingError(
            f"session {split_session.session} is spread over {split_session.n_shards} files"
        )
