"""Skew-safe ranks, running totals and window functions that never shuffle a large group into a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.events import floor_div
from shoptrail.operators.skew import (
    MAX_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    repartition_if_large,
    rows_per_salt_bucket,
    estimate_task_count,
)
from shoptrail.runtime import materialize, get_target_partition_count

SortOrder = Sequence[Column | str]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

# Floating-point sums depend on summation order, so summed scores are compared at this precision.
SCORE_DECIMALS = 9


def ranking_order(
    score_col: str = "score", item: str = "aid", decimals: int | None = None
) -> list[Column]:
    """Return the sort order for a ranking: score descending, with ties broken by ascending item id."""
    score = F.col(score_col) if decimals is None else F.round(score_col, decimals)
    return [score.desc(), F.col(item).asc()]


def latest_first_order() -> list[Column]:
    """Return the reverse chronological sort order for a session's events."""
    return [F.desc("ts"), F.desc("seq"), F.desc("aid")]


def top_k(df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies a ``row_number`` limit before the shuffle, so a hot group is first reduced to ``k`` rows
    in each input partition.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows evenly by key and sort order, and add the partition id as ``_range``."""
    partitioned = df.repartitionByRange(
        get_target_partition_count(df.sparkSession), *keys, *order_by
    )
    return partitioned.withColumn("_range", F.spark_partition_id())


def _range_offsets(
    sums: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return a broadcast table of ``<column>_before``, the sum over a group's earlier ranges, and ``<column>_total``.

    ``sums`` has one row per group and range. Ranges are contiguous, so its size is at most the number of ranges
    plus the number of groups, regardless of data volume. Raises ``ValueError`` if that size implies more than
    ``MAX_HOT_KEYS`` groups.
    """
    max_rows = get_target_partition_count(sums.sparkSession) + MAX_HOT_KEYS
    sums_pdf = sums.limit(max_rows + 1).toArrow().to_pandas().sort_values("_range")
    if len(sums_pdf) > max_rows:
        raise ValueError(
            f"over {MAX_HOT_KEYS} groups of {list(keys)}: use a window for all but the largest"
        )
    groups = sums_pdf.groupby(list(keys) or (lambda _: "all"), dropna=False)
    for name in columns:
        sums_pdf[f"{name}_before"] = groups[name].cumsum() - sums_pdf[name]
        sums_pdf[f"{name}_total"] = groups[name].transform("sum")
    offsets = pa.Table.from_pandas(sums_pdf, preserve_index=False).drop_columns(
        list(columns)
    )
    return F.broadcast(sums.sparkSession.createDataFrame(offsets))


def with_ordinal(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add a 1-based ``position`` and the group's ``length``, for a whole table or a bounded number of large groups.

    Rows are numbered within each range partition, then offset by the row count of the preceding ranges.
    """
    partitioned = _partition_by_range(df, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned = materialize(
        partitioned.withColumn("_row", F.monotonically_increasing_id())
    )
    sizes = partitioned.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    position = F.col("_rows_before") + F.col("_row") - F.col("_first") + 1
    return partitioned.join(
        _range_offsets(sizes, keys, ["_rows"]), [*keys, "_range"]
    ).select(
        *df.columns, position.alias("position"), F.col("_rows_total").alias("length")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and ``<column>_total`` for the given integer columns.

    Like :func:`with_ordinal`, this is intended for a whole table or a bounded number of large groups.
    """
    partitioned = materialize(_partition_by_range(df, keys, order_by))
    sums = partitioned.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.repartitionById(
            get_target_partition_count(df.sparkSession), "_range"
        )
        .join(_range_offsets(sums, keys, columns), [*keys, "_range"])
        .withColumns(
            {
                f"{name}_so_far": F.col(f"{name}_before") + F.sum(name).over(window)
                for name in columns
            }
        )
        .drop("_range", *(f"{name}_before" for name in columns))
    )


def _apply_group_window(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, columns: WindowColumns
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(window).cast("long")
    length = F.count("*").over(unbounded_window)
    return df.withColumns({"position": position, "length": length, **columns(window)})


def _apply_blocked_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: WindowColumns,
    reach: int,
) -> DataFrame:
    """Evaluate the window in blocks of consecutive positions that overlap by ``reach`` rows.

    Range partitioning cannot split identical rows, so duplicates are collapsed into one row with a count and
    expanded again within each block.
    """
    block_size = rows_per_salt_bucket(df.sparkSession)
    deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    last = F.col("_copies_so_far")
    block = F.col("_block")
    first = last - F.col("_copies") + 1
    blocks = F.sequence(
        floor_div(first - 1 - reach, block_size),
        floor_div(last - 1 + reach, block_size),
    )
    positions = F.sequence(
        F.greatest(first, block * block_size + 1 - reach),
        F.least(last, (block + 1) * block_size + reach),
    )
    return (
        with_running_totals(deduplicated, keys, order_by, ["_copies"])
        .withColumn("_block", F.explode(blocks))
        .repartition(get_target_partition_count(df.sparkSession), *keys, "_block")
        .withColumn("position", F.explode(positions))
        .select(
            *df.columns, "_block", "position", F.col("_copies_total").alias("length")
        )
        .withColumns(
            dict(columns(Window.partitionBy(*keys, "_block").orderBy("position")))
        )
        .where(floor_div(F.col("position") - 1, block_size) == block)
        .drop("_block")
    )


def with_ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: WindowColumns,
    reach: int,
    hot: HotKeys,
    n_tasks: int = 1,
) -> DataFrame:
    """Add a 1-based ``position``, the group's ``length`` and window columns over neighbouring rows.

    ``columns`` receives the ordered window and may read at most ``reach`` preceding or following rows. Non-hot
    groups need one shuffle, into ``n_tasks`` if given, and one window; ``hot`` groups are split across many tasks.
    """
    if not hot:
        return _apply_group_window(
            repartition_if_large(df, keys, n_tasks), keys, order_by, columns
        )
    non_hot = _apply_group_window(
        repartition_if_large(df.where(~hot.is_hot()), keys, n_tasks),
        keys,
        order_by,
        columns,
    )
    return non_hot.unionByName(
        _apply_blocked_window(df.where(hot.is_hot()), keys, order_by, columns, reach)
    )


def with_session_window(
    events: DataFrame,
    columns: WindowColumns = lambda window: {},
    reach: int = 1,
    *,
    keys: Sequence[str] = ("session",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply :func:`with_ordered_window` to each session's events, ordered by ``ts``, then ``seq``.

    Two source records in one session can tie on both, so item and type are used as tiebreakers.
    """
    order_by = [name for name in ("ts", "seq", "aid", "type") if name in events.columns]
    hot = find_hot_keys(events, keys) if hot is None else hot
    return with_ordered_window(
        events, keys, order_by, columns, reach, hot, estimate_task_count(events)
    )
