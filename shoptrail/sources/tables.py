"""Read and write Parquet tables: data folder inputs, job outputs and the metrics log."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.sources import files

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data folder, using its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from a data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def compute_file_metadata_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of the files under ``paths``, without reading their content."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return (
        files_df.agg(
            F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "empty"
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events from a Parquet file or folder, regardless of how they are sharded."""
    return (
        spark.read.schema(schemas.EVENTS)
        .parquet(path)
        .select("session", "seq", "aid", "ts", "type")
    )


def read_output(
    spark: SparkSession, output_dir: str, name: str, schema: str | StructType
) -> DataFrame:
    """Read a job's output table. The schema is explicit, so empty tables need no special handling."""
    return spark.read.schema(schema).parquet(f"{output_dir}/{name}")


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    )


def read_output_or_empty(
    spark: SparkSession, output_dir: str, name: str, schema: str
) -> DataFrame:
    """Like :func:`read_output`, but return an empty DataFrame if the table does not exist yet."""
    if files.exists(spark, f"{output_dir}/{name}"):
        return read_output(spark, output_dir, name, schema)
    return create_empty_table(spark, StructType.fromDDL(schema))


def write_output(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the output table ``name`` as Snappy Parquet and return a DataFrame that reads it back.

    A rerun overwrites only that table, so it never duplicates rows. The rest of ``output_dir`` is untouched.
    """
    (
        df.write.mode("overwrite")
        .options(
            compression="snappy", partitionOverwriteMode="static", maxRecordsPerFile=0
        )
        .parquet(
            files.claim_output_path(df.sparkSession, output_dir, name),
            partitionBy=list(partition_by) or None,
        )
    )
    return read_output(df.sparkSession, output_dir, name, df.schema).select(df.columns)


def write_by_fold(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Like :func:`write_output`, but partitioned by ``fold``. Any fold name round-trips, even an empty one."""
    written_df = write_output(
        df.withColumn("fold", F.url_encode("fold")), output_dir, name, ["fold"]
    )
    return written_df.withColumn("fold", F.url_decode(F.coalesce("fold", F.lit(""))))


def log_metrics(metrics_df: DataFrame, output_dir: str) -> None:
    """Append timestamped evaluation results to the job's ``metrics`` table."""
    metrics_df.withColumn("logged_at", F.current_timestamp()).write.mode(
        "append"
    ).parquet(f"{output_dir}/metrics")


def write_report(
    spark: SparkSession, output_dir: str, name: str, stats: Mapping[str, Any]
) -> None:
    """Log a job's summary statistics and write them to ``<name>.json`` next to its tables."""
    report_json = json.dumps(stats)
    log.info("%s: %s", name, report_json)
    files.write_text(spark, f"{output_dir}/{name}.json", report_json + "\n")
