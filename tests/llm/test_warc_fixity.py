"""Tests for WARC fixity audits on small archives. All records and corruption are synthetic."""

import gzip
import hashlib
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.warc_fixity import (
    ROOT_LEVEL,
    audit_replica,
    build_merkle_tree,
    compare_trees,
)
from shoptrail.llm.warc_records import hash_records
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows


def build_warc_record(record_num, body, compressed=True):
    id_headers = (
        ""
        if record_num is None
        else f"WARC-Record-ID: <urn:{record_num}>\r\nWARC-Target-URI: http://a.test/{record_num}\r\n"
    )
    raw_record = f"WARC/1.1\r\n{id_headers}Content-Length: {len(body.encode())}\r\n\r\n{body}\r\n\r\n".encode()
    return gzip.compress(raw_record, mtime=0) if compressed else raw_record


def records(count, compressed=True):
    return [
        build_warc_record(record_num, generate_text(record_num, 300), compressed)
        for record_num in range(count)
    ]


def write(archive_dir, chunks_by_file):
    archive_dir.mkdir()
    for name, chunks in chunks_by_file.items():
        (archive_dir / name).parent.mkdir(exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(chunks))
    return str(archive_dir)


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def compute_offsets(chunks):
    return list(accumulate(map(len, chunks), initial=0))


@pytest.mark.parametrize("name", ["crawl one/a%20é.warc", "a.warc.gz"])
def test_hash_records_is_independent_of_split_size(spark, tmp_path, name):
    record_specs = [
        (1, ""),
        (None, "no names"),
        (2, "twice é"),
        (2, "twice é"),
        (3, generate_text(1, 400_000)),
        (4, "last"),
    ]
    chunks = [
        b"junk",
        *(build_warc_record(*spec, name.endswith(".gz")) for spec in record_specs),
        b"\0\0",
    ]
    archive_dir = write(
        tmp_path / "the archive",
        {name: chunks, "empty.warc": [], "notes.txt": [b"other"]},
    )
    record_ids = [
        None,
        *(record_num and f"<urn:{record_num}>" for record_num, _ in record_specs),
        None,
    ]
    expected = [
        (
            name,
            offset,
            len(chunk),
            hashlib.sha256(chunk).digest(),
            len(chunk) > 4,
            record_id,
        )
        for offset, chunk, record_id in zip(compute_offsets(chunks), chunks, record_ids)
    ]
    for split_bytes in (1 << 30, 100_000, compute_offsets(chunks)[-3]):
        assert (
            collect_sorted_rows(
                hash_records(spark, archive_dir, split_bytes).drop("uri")
            )
            == expected
        )


def build_nested_archive_record(archive, compressed):
    """Build a record whose payload is an archive, stored verbatim as gzip does with incompressible data."""
    raw_record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        len(archive),
        archive,
    )
    return (
        gzip.compress(raw_record, compresslevel=0, mtime=0)
        if compressed
        else raw_record
    )


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_nested_archive_is_treated_as_payload(spark, tmp_path, name):
    inner_records = records(6, name.endswith(".gz"))
    outer_record = build_nested_archive_record(
        b"".join(inner_records), name.endswith(".gz")
    )
    chunks = [
        inner_records[0],
        outer_record,
        inner_records[1],
        outer_record,
        b"junk",
        outer_record,
    ]
    archive_dir = write(tmp_path / "archive", {name: chunks})
    expected = [
        (offset, len(chunk), len(chunk) > 4)
        for offset, chunk in zip(compute_offsets(chunks), chunks)
    ]
    for split_bytes in (1 << 30, 5000, 700):
        assert (
            collect_sorted_rows(
                hash_records(spark, archive_dir, split_bytes),
                "offset",
                "length",
                "readable",
            )
            == expected
        )


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_audit_locates_every_corruption_type(spark, tmp_path, suffix):
    all_records = records(150, suffix.endswith("gz"))
    first_records = all_records[:3]
    offsets = compute_offsets(all_records)
    original = {
        "same": all_records,
        "flips": all_records,
        "cut": first_records,
        "gap": first_records,
        "longer": first_records[:2],
        "lost": first_records[:1],
    }
    corrupted_records = [
        *all_records[:7],
        flip_bit(all_records[7], 0),
        *all_records[8:140],
        flip_bit(all_records[140], 500),
        *all_records[141:],
    ]
    replica = {
        "same": all_records,
        "flips": corrupted_records,
        "cut": [first_records[0], first_records[1][:99]],
        "gap": first_records[::2],
    }
    replica |= {"longer": first_records, "new": first_records[:1]}
    archive_dirs = [
        write(
            tmp_path / side,
            {f"{name}.{suffix}": chunks for name, chunks in chunks_by_file.items()},
        )
        for side, chunks_by_file in [("original", original), ("replica", replica)]
    ]
    audit_df = audit_replica(spark, *archive_dirs).withColumn(
        "file", F.substring_index("file", ".", 1)
    )
    assert collect_sorted_rows(audit_df, "file", "offset", "status", "record_id") == [
        ("cut", offsets[1], "changed", "<urn:1>"),
        ("cut", offsets[2], "missing", "<urn:2>"),
        ("flips", offsets[7], "changed", "<urn:7>"),
        ("flips", offsets[140], "changed", "<urn:140>"),
        ("gap", offsets[1], "missing", "<urn:1>"),
        ("gap", offsets[2], "moved", "<urn:2>"),
        ("longer", offsets[2], "unexpected", "<urn:2>"),
        ("lost", 0, "missing", "<urn:0>"),
        ("new", 0, "unexpected", "<urn:0>"),
        ("same", 0, "intact", None),
    ]


def test_compare_trees_skips_matching_subtrees(spark, tmp_path):
    chunks = records(150)
    build_merkle_tree(
        spark, write(tmp_path / "original", {"a.warc.gz": chunks})
    ).write.parquet(str(tmp_path / "tree"))
    replica_tree = build_merkle_tree(
        spark,
        write(
            tmp_path / "replica",
            {"a.warc.gz": [*chunks[:-1], flip_bit(chunks[-1], 400)]},
        ),
    )
    # Corrupt the first leaf's hash but not its ancestors', so it is reported only if a matching subtree is traversed.
    is_first_leaf = F.expr("level = 0 AND position = 0")
    stored_tree = spark.read.parquet(str(tmp_path / "tree")).withColumns(
        {
            "hash": F.when(is_first_leaf, F.lit(b"wrong")).otherwise(F.col("hash")),
            "side": F.lit(1),
            "parent": F.lit(2),
        }
    )
    assert collect_sorted_rows(
        stored_tree.filter(F.col("level") == ROOT_LEVEL), "length", "records"
    ) == [(compute_offsets(chunks)[-1], 150)]
    mismatches = collect_sorted_rows(
        compare_trees(stored_tree, replica_tree),
        "offset",
        "status",
        "expected_readable",
        "actual_readable",
    )
    assert mismatches == [(compute_offsets(chunks)[-2], "changed", True, False)]


def test_empty_archives(spark, tmp_path):
    assert (
        collect_sorted_rows(
            audit_replica(
                spark,
                write(tmp_path / "a", {}),
                write(tmp_path / "b", {"empty.warc": []}),
            )
        )
        == []
    )
