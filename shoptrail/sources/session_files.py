"""Readers for raw session files in JSON Lines format, with one session record per line."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.json_lines import BLANK, OK
from shoptrail.operators.ordering import with_ordinal
from shoptrail.operators.records import good_records, parse_lines

# A carriage return is whitespace in JSON, so only a line feed ends a line.
_LINE_END = "\n"

# Initial estimate of the line size, and the factor by which the read size grows when too few records are found.
_BYTES_PER_RECORD, _GROWTH = 2048, 8


def _with_file_names(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def file_order_columns() -> list[Column]:
    """Return sort columns that order a text or CSV scan by file name and then by position in the file."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
    ]


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to a text or CSV scan, continuing across files in name order."""
    numbered_df = with_ordinal(
        scan_df.select("*", *file_order_columns()), [], ["_file", "_split", "_place"]
    )
    return numbered_df.select(F.col("position").alias("line_no"), *scan_df.columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a file or a folder of files as ``file, line``."""
    return _with_file_names(spark.read.text(path, lineSep=_LINE_END))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``line_no, line``, for jobs that depend on line order."""
    return with_line_numbers(
        spark.read.text(path, lineSep=_LINE_END)
    ).withColumnRenamed("value", "line")


def read_leading_lines(spark: SparkSession, path: str, n_records: int) -> DataFrame:
    """Read a prefix of :func:`read_numbered_lines` with at least ``n_records`` valid records, if that many exist.

    Only the leading splits are numbered and parsed, and files entirely beyond them are not opened.
    """
    scan_df = spark.read.text(path, lineSep=_LINE_END)
    file_path = F.col("_metadata.file_path")
    file_sizes = sorted(
        spark.read.load(path, "binaryFile").select(file_path, "length").collect()
    )
    end_offsets = list(accumulate(length for _, length in file_sizes))
    n_bytes = max(1, n_records) * _BYTES_PER_RECORD
    while file_sizes and n_bytes < end_offsets[-1]:
        index = bisect_left(end_offsets, n_bytes)
        last_path, length = file_sizes[index]
        is_leading_split = (
            F.col("_metadata.file_block_start") < n_bytes - end_offsets[index] + length
        )
        leading_df = scan_df.filter(file_path <= last_path).filter(
            (file_path < last_path) | is_leading_split
        )
        lines_df = with_line_numbers(leading_df).withColumnRenamed("value", "line")
        if good_records(parse_lines(lines_df)).count() >= n_records:
            return lines_df
        n_bytes *= _GROWTH
    return read_numbered_lines(spark, path)


def stream_lines(spark: SparkSession, path: str, max_bytes_per_batch: int) -> DataFrame:
    """Stream the files that arrive in a folder, with the same columns as :func:`read_lines`."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
    return _with_file_names(reader.text(path, lineSep=_LINE_END))


def read_sessions(spark: SparkSession, path: str, ts_unit: str = "ms") -> DataFrame:
    """Read ``session, locale, events`` in fail-fast mode: a malformed line fails the job that reads it."""
    error_message = F.format_string("%s in %s: %.200s", "status", "file", "line")
    status = F.col("status")
    is_valid = F.when(status.isin(OK, BLANK), status == OK).otherwise(
        F.raise_error(error_message)
    )
    return (
        parse_lines(read_lines(spark, path), ts_unit)
        .filter(is_valid)
        .select("session", "locale", "events")
    )
