"""Run NumPy kernels on blocks of rows partitioned and shuffled by Spark."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.functions.kernels import Batches

_RECORDS_PER_BATCH = 1000


def block_count(spark: SparkSession, n_rows: int, rows_per_block: int) -> int:
    """Return a block count that uses every core and limits each block to roughly ``rows_per_block`` rows."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_rows / rows_per_block / n_cores))


def hash_to_block(n_blocks: int, *keys: Column | str) -> Column:
    """Hash the key columns to a block ID in ``[0, n_blocks)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_blocks)).cast("int")


def _group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group by the ``block`` column with exactly one block per task, which hash partitioning does not guarantee."""
    return df.toDF(*df.columns).repartitionById(n_blocks, "block").groupBy("block")


def map_blocks(
    df: DataFrame, n_blocks: int, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run a kernel on the rows of each ``block``."""
    return _group_by_block(df, n_blocks).applyInArrow(
        lambda table: kernel(table), schema
    )


def map_cogrouped_blocks(
    left_df: DataFrame,
    right_df: DataFrame,
    n_blocks: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and run a kernel on each pair of groups."""
    cogrouped = _group_by_block(left_df, n_blocks).cogroup(
        _group_by_block(right_df, n_blocks)
    )
    return cogrouped.applyInArrow(
        lambda left_table, right_table: kernel(left_table, right_table), schema
    )


def map_records(
    df: DataFrame, kernel: Callable[[Batches], Iterator[tuple]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields one tuple, typically of arrays, per output row."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        records = kernel(batches)
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, spark_schema)
