"""Sparse integer matrices whose rows are sums of weighted vectors.

Processing one table row costs Spark about as much as copying a hundred array elements, so a matrix is stored as
array chunks, called *strips*, rather than one table row per cell. Each matrix row is sorted by score descending,
then id ascending, and split into strips of bounded length::

    row       the key of the matrix row
    strip     the zero-based index of the strip within that row
    aids      the column ids of the strip's cells
    scores    the cell values
    is_last   whether this is the row's last strip
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import floor_div
from shoptrail.functions.id_lists import collect_ranked
from shoptrail.functions.kernels import (
    Batches,
    argsort_descending,
    iter_value_runs,
    scale_lists,
    sum_by_id,
    flatten_lists,
)
from shoptrail.operators.blocks import hash_to_block, map_records
from shoptrail.operators.ordering import ranking_order, with_ordinal
from shoptrail.operators.skew import HotKeys, rows_per_salt_bucket
from shoptrail.runtime import materialize, get_target_partition_count

STRIPS = "row bigint, strip bigint, aids array<bigint>, scores array<bigint>, is_last boolean"

_STRIPS_PER_PIECE = 10


def max_strip_length(spark: SparkSession) -> int:
    """Return the maximum number of cells per strip; 1,000 by default."""
    return math.ceil(rows_per_salt_bucket(spark) / _STRIPS_PER_PIECE)


def to_cells(strips: DataFrame, *keep: str) -> DataFrame:
    """Explode strips into one ``row, aid, score`` record per cell, retaining the ``keep`` columns."""
    return strips.select(
        "row", *keep, F.inline(F.arrays_zip("aids", "scores")).alias("aid", "score")
    )


def pack_long_rows(cells: DataFrame) -> DataFrame:
    """Pack the ``row, aid, score`` cells of a bounded number of matrix rows into strips, using a distributed sort."""
    length = max_strip_length(cells.sparkSession)
    return (
        with_ordinal(cells, ["row"], ranking_order())
        .groupBy("row", floor_div(F.col("position") - 1, length).alias("strip"))
        .agg(
            collect_ranked("aid", "position").alias("aids"),
            collect_ranked("score", "position").alias("scores"),
            (F.max("position") == F.max("length")).alias("is_last"),
        )
    )


def _weighted_vectors(batches: Batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the row key, column ids and weighted values for each matrix row in each batch of terms."""
    for batch in batches:
        (aids, offsets), (values, _) = flatten_lists(batch["aids"]), flatten_lists(
            batch["values"]
        )
        rows, diagonal = (
            np.repeat(batch[name].to_numpy(), np.diff(offsets))
            for name in ("row", "diagonal")
        )
        weighted_values = scale_lists(values, offsets, batch["weight"]) + diagonal * (
            aids == rows
        )
        for row, start, end in iter_value_runs(batch["row"]):
            if offsets[start] < offsets[end]:
                yield row, aids[offsets[start] : offsets[end]], weighted_values[
                    offsets[start] : offsets[end]
                ]


def _sum_sorted_terms(batches: Batches, length: int) -> Iterator[tuple]:
    for row, vectors in groupby(_weighted_vectors(batches), itemgetter(0)):
        pending, n_unmerged = [], 0
        for _, aids, weighted_values in vectors:
            pending.append((aids, weighted_values))
            n_unmerged += len(aids)
            # Merge only once there are as many unmerged as merged entries, to keep memory use and sorting work linear.
            if len(pending) > 1 and n_unmerged >= len(pending[0][0]):
                pending, n_unmerged = [sum_by_id(pending)], 0
        aids, scores = sum_by_id(pending)
        order = argsort_descending(scores)[: np.count_nonzero(scores)]
        for start in range(0, len(order), length):
            indices = order[start : start + length]
            yield row, start // length, aids[indices], scores[
                indices
            ], start + length >= len(order)


def _sum_by_partition(terms: DataFrame, min_tasks: int, *pieces: Column) -> DataFrame:
    """Partition terms by row and the ``pieces`` salt columns, then sum each row into strips within each partition."""
    spark = terms.sparkSession
    length = max_strip_length(spark)
    n_tasks = get_target_partition_count(spark) * math.ceil(
        min_tasks / get_target_partition_count(spark)
    )
    return map_records(
        terms.repartitionById(
            n_tasks, hash_to_block(n_tasks, "row", *pieces)
        ).sortWithinPartitions("row"),
        lambda batches: _sum_sorted_terms(batches, length),
        STRIPS,
    )


def sum_rows(terms: DataFrame, hot: HotKeys, min_tasks: int = 1) -> DataFrame:
    """Sum terms into the strips of a non-negative matrix.

    Each term adds ``weight`` times ``values`` to the ``aids`` columns of its ``row``, and ``diagonal`` to that
    row's diagonal cell. Terms are shuffled as whole arrays, and each task sums one row at a time. The ``hot``
    rows would overload a task, so they are exploded into cells and summed with partial aggregation instead.

    The task count is a multiple of the shuffle partition count, so a task's rows share one bucket of a stored table.
    """
    strips = _sum_by_partition(terms.filter(~hot.is_hot()), min_tasks)
    if not hot:
        return strips
    weighted_value = F.col("weight") * F.col("value") + F.when(
        F.col("aid") == F.col("row"), F.col("diagonal")
    ).otherwise(0)
    hot_cells = (
        terms.filter(hot.is_hot())
        .select(
            "row",
            "weight",
            "diagonal",
            F.inline(F.arrays_zip("aids", "values")).alias("aid", "value"),
        )
        .groupBy("row", "aid")
        .agg(F.sum(weighted_value).alias("score"))
    )
    return strips.unionByName(pack_long_rows(hot_cells.filter(F.col("score") > 0)))


def materialize_row_sums(
    terms: DataFrame, hot: HotKeys, min_tasks: int = 1, *, spread_by: str
) -> DataFrame:
    """Materialize the equivalent of :func:`sum_rows` in a single pass. Terms must not add negative values.

    The ``hot`` rows are salted by ``spread_by`` and summed along with the other rows. Only their materialized
    partial sums are then aggregated cell by cell.
    """
    strips = materialize(_sum_by_partition(terms, min_tasks, hot.piece(spread_by)))
    if not hot:
        return strips
    hot_cells = (
        to_cells(strips.filter(hot.is_hot()))
        .groupBy("row", "aid")
        .agg(F.sum("score").alias("score"))
    )
    return strips.filter(~hot.is_hot()).unionByName(
        materialize(pack_long_rows(hot_cells))
    )
