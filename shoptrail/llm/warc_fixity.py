"""Fixity audits of WARC collections using Merkle trees.

The leaves of a file's tree are its record hashes. Each internal node covers a fixed offset range and hashes its
children in order, so the trees of two replicas stay aligned even if either is corrupted. The audit compares the
roots and descends only into mismatched nodes. A tree is a regular table, so it can be persisted and used in later
audits without a second copy of the archive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.expressions import concat_in_order
from shoptrail.llm.warc_records import SPLIT_BYTES, hash_records
from shoptrail.runtime import materialize_as_table

# Right shift from a node's position to its parent's, per level. Records roll up into 64 KiB ranges, then into
# 4 MiB and 256 MiB ranges, and finally into the whole file.
_BITS_TO_PARENT = (16, 6, 6, 63)
ROOT_LEVEL = len(_BITS_TO_PARENT)


def _parent_position(level: int) -> Column:
    return F.shiftright("position", _BITS_TO_PARENT[level])


def build_merkle_tree(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Build a Merkle tree per WARC file in a folder, with ``file, level, position, hash, length, records`` per node.

    Level 0 holds the rows of :func:`~shoptrail.llm.warc_records.hash_records`, with their offset as position.
    """
    records_df = hash_records(spark, folder, split_bytes).withColumnRenamed(
        "offset", "position"
    )
    level_dfs = [
        records_df.withColumns(
            {"level": F.lit(0), "records": F.col("readable").cast("long")}
        )
    ]
    serialized_child = F.concat_ws(":", "level", "position", F.hex("hash"), F.lit(""))
    for level in range(ROOT_LEVEL):
        children_df = level_dfs[level].withColumn("parent", _parent_position(level))
        parents_df = children_df.groupBy("file", "parent").agg(
            F.unhex(F.sha2(concat_in_order(serialized_child, "position"), 256)).alias(
                "hash"
            ),
            F.sum("length").alias("length"),
            F.sum("records").alias("records"),
        )
        level_dfs.append(
            parents_df.withColumnRenamed("parent", "position").withColumn(
                "level", F.lit(level + 1)
            )
        )
    internal_nodes_df = materialize_as_table(reduce(DataFrame.union, level_dfs[1:]))
    return level_dfs[0].unionByName(internal_nodes_df, allowMissingColumns=True)


def _join_expected_and_actual(nodes_df: DataFrame) -> DataFrame:
    node_struct = F.struct("hash", "length", "records", "readable", "record_id", "uri")
    side_aggs = [
        F.max(F.when(F.col("side") == side, node_struct)).alias(side)
        for side in ("expected", "actual")
    ]
    paired_df = nodes_df.groupBy("file", "position").agg(*side_aggs)
    return paired_df.withColumn(
        "differs", ~F.col("expected.hash").eqNullSafe(F.col("actual.hash"))
    )


def _classify_mismatches(leaves_df: DataFrame) -> DataFrame:
    """Assign a ``status`` to mismatched leaves. A moved record is reported once, at its expected offset."""
    for side, other_side, flag in (
        ("expected", "actual", "has_moved"),
        ("actual", "expected", "is_known"),
    ):
        hashes_df = leaves_df.select(
            "file", F.col(f"{other_side}.hash").alias("hash"), F.lit(True).alias(flag)
        ).distinct()
        # Replace null hashes with distinct non-matching keys so that a missing file does not skew the join.
        join_key = F.coalesce(
            f"{side}.hash", F.col("position").cast("string").cast("binary")
        )
        leaves_df = leaves_df.withColumn("hash", join_key).join(
            hashes_df, ["file", "hash"], "left"
        )
    status = (
        F.when(F.isnull("expected"), F.when(F.isnull("is_known"), "unexpected"))
        .when(F.col("has_moved"), "moved")
        .when(F.isnull("actual") | F.isnotnull("is_known"), "missing")
        .otherwise("changed")
    )
    return leaves_df.withColumn("status", status).filter("status IS NOT NULL")


def compare_trees(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Compare two Merkle trees and report intact files and mismatched records.

    Returns ``file, offset, length, records, status, record_id, uri, expected_readable, actual_readable``.
    A file with matching root hashes gets a single ``intact`` row. Other files get a row for each record that is
    ``changed``, ``missing`` or ``moved`` (shifted by an earlier insertion or deletion), and for each ``unexpected``
    byte range. The last two columns show whether each side still parses as a record.

    A file that is empty or absent on one side has only missing or unexpected rows. Duplicate records are
    distinguished by offset. Two empty trees return no rows, and other columns are ignored.
    """
    columns = (
        "file",
        "level",
        "position",
        "hash",
        "length",
        "records",
        "readable",
        "record_id",
        "uri",
    )
    nodes_df = expected_df.select(*columns, F.lit("expected").alias("side")).union(
        actual_df.select(*columns, F.lit("actual"))
    )
    roots_df = materialize_as_table(
        _join_expected_and_actual(nodes_df.filter(F.col("level") == ROOT_LEVEL))
    )
    mismatched_df = roots_df.filter("differs")
    for level in reversed(range(ROOT_LEVEL)):
        if mismatched_df.isEmpty():
            break
        parents_df = mismatched_df.select("file", F.col("position").alias("parent"))
        children_df = nodes_df.filter(F.col("level") == level).withColumn(
            "parent", _parent_position(level)
        )
        candidates_df = children_df.join(parents_df, ["file", "parent"], "left_semi")
        mismatched_df = materialize_as_table(
            _join_expected_and_actual(candidates_df).filter("differs")
        )

    classified_df = _classify_mismatches(mismatched_df)
    intact_df = roots_df.filter("NOT differs").withColumn("status", F.lit("intact"))
    coalesced_cols = {
        name: F.coalesce(f"expected.{name}", f"actual.{name}").alias(name)
        for name in columns[4:]
    }
    return intact_df.union(classified_df.select(intact_df.columns)).select(
        "file",
        F.col("position").alias("offset"),
        coalesced_cols["length"],
        coalesced_cols["records"],
        "status",
        coalesced_cols["record_id"],
        coalesced_cols["uri"],
        F.col("expected.readable").alias("expected_readable"),
        F.col("actual.readable").alias("actual_readable"),
    )


def audit_replica(
    spark: SparkSession, source_folder: str, replica_folder: str
) -> DataFrame:
    """Build Merkle trees for two folders of WARC files and compare them with :func:`compare_trees`."""
    return compare_trees(
        build_merkle_tree(spark, source_folder),
        build_merkle_tree(spark, replica_folder),
    )
