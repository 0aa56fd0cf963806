"""Hot key detection, and joins and aggregations that handle data skew.

A single bot session or best-selling item can account for a large share of a log. Operators that cannot
pre-aggregate detect hot keys first and salt only those, so unskewed data keeps the regular plan. Which keys
are classified as hot affects a job's performance, never its result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.runtime import materialize, get_target_partition_count

log = logging.getLogger(__name__)

MAX_GROUP_ROWS_SETTING = "spark.shoptrail.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Sorting or aggregating this many narrow rows takes a few hundred MB.
MAX_TASK_ROWS_SETTING = "spark.shoptrail.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 1_000_000

# Track only the largest keys to bound the list size. Any other key holds under 1/4096 of the rows.
MAX_HOT_KEYS = 4096

# Each salt bucket holds a tenth of the group row limit, so buckets distribute evenly across tasks.
PIECES_PER_LIMIT = 10

# Maximum salt buckets per task for one key. More would only add replicas of the other side of the join.
_PIECES_PER_TASK = 4

# By default, lookup tables of up to a million narrow rows are broadcast.
_BROADCAST_ROWS_PER_GROUP_ROW = 10

# Maximum number of 64-bit words in the prefilter bitmap, which bounds its broadcast size.
_SIEVE_WORDS = 1 << 20

# Expected sample size for a key at the row limit, which estimates its row count to within about 10%.
_SAMPLED_ROWS_AT_LIMIT = 100


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that a single task should hold in memory."""
    return int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS)))


def rows_per_salt_bucket(spark: SparkSession) -> int:
    """Return the target number of rows in each salt bucket of a hot key."""
    return math.ceil(max_group_rows(spark) / PIECES_PER_LIMIT)


def estimate_task_count(df: DataFrame, fan_out: float = 1) -> int:
    """Estimate the tasks needed to fit ``fan_out`` times the rows of ``df`` in memory; 1 for a small table.

    Spark sizes tasks by compressed bytes and never exceeds the shuffle partition count, so task size grows with
    the data. This triggers a count, so ``df`` should be cheap to read.
    """
    spark = df.sparkSession
    required_tasks = df.count() * fan_out / max_task_rows(spark)
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(required_tasks / cores) if required_tasks > 1 else 1


def repartition_if_large(df: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    """Repartition by ``keys`` into ``n_tasks`` partitions (see :func:`estimate_task_count`); a no-op if it is 1."""
    return df.repartition(n_tasks, *keys) if n_tasks > 1 else df


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, as a mapping from key hash to salt bucket count. Falsy if there are none."""

    columns: Sequence[str]
    pieces_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def on(self, *columns: str) -> HotKeys:
        """Return the same hot keys for a table with different key column names."""
        return HotKeys(columns, self.pieces_by_hash)

    def split_off(self, n_keys: int) -> tuple[HotKeys, HotKeys]:
        """Split into the ``n_keys`` largest keys and the remaining keys."""
        entries = list(self.pieces_by_hash.items())
        return HotKeys(self.columns, dict(entries[:n_keys])), HotKeys(
            self.columns, dict(entries[n_keys:])
        )

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return F.xxhash64(*self.columns).isin(list(self.pieces_by_hash))

    def _n_pieces(self) -> Column:
        if not self:
            return F.lit(1)
        hashes, bucket_counts = zip(*self.pieces_by_hash.items())
        lookup = F.map_from_arrays(
            F.lit(list(hashes)).cast("array<bigint>"), F.lit(list(bucket_counts))
        )
        return F.when(self.is_hot(), lookup[F.xxhash64(*self.columns)]).otherwise(1)

    def piece(self, spread_by: str) -> Column:
        """Return each row's salt bucket, derived from ``spread_by``; always 0 for non-hot keys."""
        return F.pmod(F.hash(spread_by), self._n_pieces())

    def each_piece(self) -> Column:
        """Return an explode expression that replicates a row once per salt bucket of its key."""
        return F.explode(F.sequence(F.lit(0), self._n_pieces() - 1))


def find_hot_keys(df: DataFrame, columns: Sequence[str], fan_out: int = 1) -> HotKeys:
    """Find keys with more than :func:`max_group_rows` rows, counting each row ``fan_out`` times.

    Counts are estimated from a sample, so this scans the key columns and shuffles very little data.
    """
    spark = df.sparkSession
    row_limit = max_group_rows(spark) / fan_out
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / row_limit)
    top_keys = (
        df.sample(fraction, seed=0)
        .groupBy(F.xxhash64(*columns).alias("key"))
        .agg((F.count("*") / fraction).alias("rows"))
        .filter(F.col("rows") > row_limit)
        .orderBy(F.desc("rows"))
        .take(MAX_HOT_KEYS)
    )
    if len(top_keys) == MAX_HOT_KEYS:
        log.warning(
            "keys of %s with up to %d rows are too many to split and stay whole",
            columns,
            top_keys[-1].rows,
        )
    bucket_size = max(1.0, row_limit / PIECES_PER_LIMIT)
    max_buckets = _PIECES_PER_TASK * get_target_partition_count(spark)
    return HotKeys(
        columns,
        {
            row.key: min(math.ceil(row.rows / bucket_size), max_buckets)
            for row in top_keys
        },
    )


def aggregate_with_hot_keys(
    df: DataFrame, hot: HotKeys, n_tasks: int, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, which must group by at least ``hot.columns``, after :func:`repartition_if_large`.

    The ``hot`` keys are aggregated separately, so Spark can partially aggregate them before the shuffle.
    """
    non_hot_df = agg_fn(
        repartition_if_large(df.filter(~hot.is_hot()), hot.columns, n_tasks)
    )
    return (
        non_hot_df.unionByName(agg_fn(df.filter(hot.is_hot()))) if hot else non_hot_df
    )


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    fan_out: float = 1,
) -> DataFrame:
    """Run :func:`aggregate_with_hot_keys` with the task count and hot keys of ``df``, which should be cheap to read."""
    n_tasks = estimate_task_count(df, fan_out)
    if n_tasks == 1:
        return agg_fn(df)
    return aggregate_with_hot_keys(df, find_hot_keys(df, keys), n_tasks, agg_fn)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    hot: HotKeys,
    min_tasks: int = 1,
) -> DataFrame:
    """Inner join two tables, salting the ``hot`` keys of ``left`` by the ``spread_by`` column.

    The partition count is fixed because adaptive query execution (AQE) sizes tasks by their input and would
    use too few of them for a join with high fan-out.
    """
    keys = list(on)
    if hot:
        keys.append("_piece")
        left = left.withColumn("_piece", hot.piece(spread_by))
        right = right.withColumn("_piece", hot.each_piece())
    return (
        left.repartition(
            max(min_tasks, get_target_partition_count(left.sparkSession)), *keys
        )
        .join(right, keys)
        .drop("_piece")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner, left or semi join to a table with few rows per key, salting the hot keys of ``left`` by ``spread_by``.

    If ``hot`` is omitted, detecting the hot keys takes an extra scan of ``left``. AQE can still
    broadcast a side that turns out to be small.
    """
    hot = find_hot_keys(left, on) if hot is None else hot
    if not hot:
        return left.join(right, list(on), how)
    salted_left = left.withColumn("_piece", hot.piece(spread_by))
    replicated_right = right.withColumn("_piece", hot.each_piece())
    return salted_left.join(replicated_right, [*on, "_piece"], how).drop("_piece")


def lookup_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left or semi join to a narrow lookup table with one row per key, tolerating any skew in ``left``.

    ``right`` is counted and broadcast if it is small. Otherwise non-hot keys use a shuffle join and only the few
    rows matching the hot keys of ``left`` are broadcast; ``left`` is then scanned more than once.
    """
    keys, right = list(on), materialize(right)
    if right.count() <= _BROADCAST_ROWS_PER_GROUP_ROW * max_group_rows(
        right.sparkSession
    ):
        return left.join(F.broadcast(right), keys, how)
    hot = find_hot_keys(left, keys)
    # Repartition the right side and let the left match it: a semi join would be pushed below a left-side repartition.
    non_hot_df = left.filter(~hot.is_hot()).join(
        repartition_if_large(right, keys, estimate_task_count(left)), keys, how
    )
    return non_hot_df.union(
        left.filter(hot.is_hot()).join(
            F.broadcast(right.filter(hot.is_hot())), keys, how
        )
    )


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop most rows of ``df`` whose key is not in ``keys_df``, before a join shuffles them.

    The keys are hashed into a bitmap of bounded size. As with a Bloom filter, there are no false negatives,
    but the false positive rate rises as the bitmap fills.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(*on), 6), F.lit(_SIEVE_WORDS)).alias(
        "_word"
    )
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(F.xxhash64(*on), F.lit(64)).cast("int"),
    )
    bitmap = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap), "_word")
    return joined_df.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).select(df.columns)


def with_group_totals(df: DataFrame, hot: HotKeys, **aggregates: Column) -> DataFrame:
    """Add per-key aggregates, grouped by ``hot.columns``, to every row.

    Non-hot keys use a window. Hot keys are pre-aggregated and their totals, which are bounded in size, are broadcast.
    """
    keys = list(hot.columns)
    window_columns = {
        name: agg_expr.over(Window.partitionBy(*keys))
        for name, agg_expr in aggregates.items()
    }
    if not hot:
        return df.withColumns(window_columns)
    hot_df = df.filter(hot.is_hot())
    totals = hot_df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return (
        df.filter(~hot.is_hot())
        .withColumns(window_columns)
        .unionByName(hot_df.join(F.broadcast(totals), keys))
    )
