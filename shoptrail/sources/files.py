"""Helpers for marker files and directories on any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that it resolves the same way on every node."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, raising ``FileNotFoundError`` if it does not exist."""
    text = read_text(spark, path)
    if text is None:
        raise FileNotFoundError(path)
    return json.loads(text)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories as needed."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file by renaming a temporary file, so that readers never see a partial write."""
    write_text(spark, f"{path}.draft", text)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.rename(hadoop_path.suffix(".draft"), hadoop_path):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Callers must only pass directories they created in the current run."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.delete(hadoop_path, True)


def claim_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return an output path that is safe to overwrite on a rerun.

    The first run writes an ownership marker. An existing directory without a marker raises
    ``FileExistsError``, so a misconfigured ``output_dir`` cannot overwrite unrelated data.
    """
    top_level_name = name.partition("/")[0]
    marker_path = f"{output_dir}/_outputs/{top_level_name}"
    if not exists(spark, marker_path):
        if exists(spark, f"{output_dir}/{top_level_name}"):
            raise FileExistsError(
                f"{output_dir}/{top_level_name} exists and was not written by this job"
            )
        write_text(spark, marker_path, "")
    return f"{output_dir}/{name}"


def create_temp_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{name}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Create a directory under ``parent`` that is deleted when the context exits."""
    path = create_temp_folder(spark, parent, name)
    try:
        yield path
    finally:
        remove_folder(spark, path)
