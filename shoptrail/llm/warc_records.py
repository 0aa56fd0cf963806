"""Locate and hash records in WARC files, either uncompressed or with one gzip member per record.

Record starts are detected from local bytes alone, so each input split can be scanned by an independent task and
a corrupt record does not hide the next one. Nested records, such as those in a downloaded archive, are treated as
payload of the enclosing record.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise, takewhile
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.kernels import Batches
from shoptrail.llm.storage import open_for_reading
from shoptrail.operators.blocks import map_records
from shoptrail.runtime import materialize_as_table, get_target_partition_count
from shoptrail.sources import files

SPLIT_BYTES = 128 << 20

_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_BLANK_LINE = b"\r\n\r\n"

_BLOCK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 16
_PROBE_BYTES = 1 << 10

_SCHEMA = "file string, offset bigint, length bigint, hash binary, readable boolean, record_id string, uri string"

# ``first`` is the start offset that identifies a split. ``reach`` is the next record start at or after a row's end.
_SCAN_SCHEMA = f"first bigint, reach bigint, has_inner_starts boolean, {_SCHEMA}"


def _read_blocks(file: pa.NativeFile, begin: int, end: int) -> Iterator[bytes]:
    return (
        file.read_at(min(_BLOCK_BYTES, end - offset), offset)
        for offset in range(begin, end, _BLOCK_BYTES)
    )


def _is_gzip_record_start(data: bytes) -> bool:
    try:
        return bool(
            _VERSION_LINE.match(
                zlib.decompressobj(wbits=31).decompress(data, _VERSION_BYTES)
            )
        )
    except zlib.error:
        return False


def _find_record_starts(
    file: pa.NativeFile, begin: int, is_gzip: bool
) -> Iterator[int]:
    for offset in range(begin, file.size(), _BLOCK_BYTES):
        block = file.read_at(_BLOCK_BYTES + _PROBE_BYTES, offset)
        for match in (_GZIP_MAGIC if is_gzip else _VERSION_LINE).finditer(block):
            if match.start() >= _BLOCK_BYTES:
                break
            if not is_gzip or _is_gzip_record_start(
                block[match.start() : match.start() + _PROBE_BYTES]
            ):
                yield offset + match.start()


def _parse_header_fields(record: bytes) -> dict[str, str]:
    lines = record.partition(_BLANK_LINE)[0].decode(errors="replace").split("\r\n")
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _read_gzip_record(
    file: pa.NativeFile, begin: int, next_start: int
) -> tuple[int, dict[str, str]] | None:
    """Return a gzip record's end offset and header fields, or ``None`` if decompression or the checksum fails."""
    decompressor = zlib.decompressobj(wbits=31)
    header = b""
    end = begin
    try:
        for pending in chain(
            _read_blocks(file, begin, next_start),
            _read_blocks(file, next_start, file.size()),
        ):
            end += len(pending)
            while pending and not decompressor.eof:
                header = (header + decompressor.decompress(pending, _BLOCK_BYTES))[
                    :_MAX_HEADER_BYTES
                ]
                pending = decompressor.unconsumed_tail
            if decompressor.eof:
                return end - len(decompressor.unused_data), _parse_header_fields(header)
    except zlib.error:
        return None
    return None


def _read_plain_record(
    file: pa.NativeFile, begin: int, next_start: int
) -> tuple[int, dict[str, str]] | None:
    """Return an uncompressed record's end offset and header fields, or ``None`` if its header or length is invalid."""
    header = file.read_at(min(_MAX_HEADER_BYTES, next_start - begin), begin).partition(
        _BLANK_LINE
    )[0]
    fields = _parse_header_fields(header)
    if not _VERSION_LINE.match(header) or not re.fullmatch(
        r"[0-9]{1,18}", fields.get("content-length", "")
    ):
        return None
    end = begin + len(header) + int(fields["content-length"]) + 2 * len(_BLANK_LINE)
    is_terminated = (
        end <= file.size()
        and file.read_at(len(_BLANK_LINE), end - len(_BLANK_LINE)) == _BLANK_LINE
    )
    return (end, fields) if is_terminated else None


def _hash_range(file: pa.NativeFile, begin: int, end: int) -> bytes:
    hasher = hashlib.sha256()
    for block in _read_blocks(file, begin, end):
        hasher.update(block)
    return hasher.digest()


def _scan_split(
    file: pa.NativeFile, filename: str, split_start: int, split_bytes: int
) -> Iterator[tuple]:
    is_gzip = filename.endswith(".gz")
    starts = chain(
        [0] if split_start == 0 else [],
        _find_record_starts(file, max(split_start, 1), is_gzip),
        [file.size()],
    )
    scanned_until = 0
    for begin, next_start in takewhile(
        lambda bounds: bounds[0] < split_start + split_bytes, pairwise(starts)
    ):
        end, fields = (_read_gzip_record if is_gzip else _read_plain_record)(
            file, begin, next_start
        ) or (begin, {})
        next_boundary = (
            next_start
            if end <= next_start
            else next(_find_record_starts(file, end, is_gzip), file.size())
        )
        if next_boundary <= scanned_until:
            continue
        scanned_until = next_boundary
        row_prefix = (split_start, next_boundary, end > next_start, filename)
        if end > begin:
            identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
            yield *row_prefix, begin, end - begin, _hash_range(
                file, begin, end
            ), True, *identifiers
        if next_boundary > end:
            yield *row_prefix, end, next_boundary - end, _hash_range(
                file, end, next_boundary
            ), False, None, None


def _scan_splits(
    batches: Batches, folder_uri: str, split_bytes: int
) -> Iterator[tuple]:
    for batch in batches:
        for split in batch.to_pylist():
            with open_for_reading(folder_uri, split["file"]) as file:
                yield from _scan_split(file, split["file"], split["first"], split_bytes)


def _drop_nested_records(scanned_df: DataFrame, split_bytes: int) -> DataFrame:
    """Drop rows nested inside a record that starts in an earlier split."""
    enclosing_df = scanned_df.filter(
        F.col("has_inner_starts") & (F.col("reach") > F.col("first") + split_bytes)
    )
    if enclosing_df.isEmpty():
        return scanned_df
    spanned_splits = F.explode(
        F.sequence(F.col("first") + split_bytes, F.col("reach") - 1, F.lit(split_bytes))
    )
    coverage_df = (
        enclosing_df.withColumn("first", spanned_splits)
        .groupBy("file", "first")
        .agg(F.max("reach").alias("covered"))
    )
    return materialize_as_table(
        scanned_df.join(coverage_df, ["file", "first"], "left").filter(
            "reach > coalesce(covered, 0)"
        )
    )


def hash_records(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Hash every record in a folder's ``.warc`` and ``.warc.gz`` files.

    Returns ``file, offset, length, hash, readable, record_id, uri``. ``file`` is relative to the folder, and
    ``hash`` is the SHA-256 of the stored bytes. Unparseable byte ranges get a row with ``readable`` set to false,
    so every byte belongs to exactly one row. Records of any size are streamed, and missing header fields are null.
    Empty files and folders produce no rows. The archive is scanned once, and the result is materialized as a table.
    """
    folder_uri = files.to_uri(spark, folder).rstrip("/")
    files_df = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    path = F.regexp_replace("path", r"^[^/]*(//[^/]*)?", "")
    relative_path = F.substr(
        path, F.lit(len(unquote(urlsplit(folder_uri).path)) + 2)
    ).alias("file")
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("first")
    splits_df = (
        files_df.filter("length > 0")
        .select(relative_path, split_starts)
        .repartition(get_target_partition_count(spark), "file", "first")
    )
    scanned_df = map_records(
        splits_df,
        partial(_scan_splits, folder_uri=folder_uri, split_bytes=split_bytes),
        _SCAN_SCHEMA,
    )
    return _drop_nested_records(materialize_as_table(scanned_df), split_bytes).drop(
        "first", "reach", "has_inner_starts"
    )
