"""Incremental Parquet tables with idempotent updates.

Each update is written to its own folder and is committed only once its marker file exists. As a result, write
cost scales with the update size, an interrupted update is invisible and can be retried, and an already committed
id is skipped. Rows are bucketed by their first key. Readers merge the updates of the buckets they need, and
a periodic snapshot compacts the buckets that have changed::

    updates/00000007/_bucket=3/     one bucket of the eighth update
    _updates/00000007-<id>          its commit marker
    snapshots/00000016/_bucket=3/   that bucket after sixteen updates
    _snapshots/00000016             its commit marker, which lists the current folder of every bucket

A table supports one writer at a time. History is retained back to the second most recent snapshot. The writer
deletes older folders that it wrote itself; folders from earlier runs are only listed, by
:meth:`IncrementalTable.expired_folders`.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.operators.skew import (
    repartition_if_large,
    lookup_join,
    estimate_task_count,
)
from shoptrail.runtime import get_target_partition_count
from shoptrail.sources import files
from shoptrail.sources.tables import create_empty_table, write_output

UPDATES_PER_SNAPSHOT = 16

# By default, updates of up to 100,000 keys count as small.
_ROWS_PER_CHANGED_KEY = 10


class IncrementalTable(ABC):
    """A table at ``path`` whose updates are merged on the non-null columns ``keys``.

    Set ``is_grouped`` when each task of an update holds only a few buckets, so the write can skip the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        is_grouped: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._is_grouped = is_grouped
        self._schema = StructType.fromDDL(schema)
        self._written: set[str] = set()

    @abstractmethod
    def _fold(self, base: DataFrame, updates: Sequence[DataFrame]) -> DataFrame:
        """Merge one or more updates, oldest first, into the base."""

    def update_ids(self) -> list[str]:
        """Return the ids of the committed updates, oldest first."""
        markers = files.list_names(self._spark, f"{self._path}/_updates")
        return [unquote(marker.partition("-")[2]) for marker in markers]

    def commit(self, update_id: str, df: DataFrame) -> bool:
        """Apply an update unless its id is already committed. Return whether it was applied."""
        committed_ids = self.update_ids()
        if update_id in committed_ids:
            return False
        if len(committed_ids) - self._snapshots()[-1] >= UPDATES_PER_SNAPSHOT:
            self.snapshot()
        self._write(df, f"updates/{len(committed_ids):08d}", self._is_grouped)
        files.write_text(
            self._spark,
            f"{self._path}/_updates/{len(committed_ids):08d}-{quote(update_id, safe='')}",
            "",
        )
        return True

    def snapshot(self) -> None:
        """Compact the updated buckets into a new snapshot, which later reads use as their base."""
        snapshot_version = self._snapshots()[-1]
        n_updates = len(self.update_ids())
        if n_updates > snapshot_version:
            base, *updates = self._layers(n_updates)
            compacted = self._write(
                self._read_first(n_updates, set().union(*updates)),
                f"snapshots/{n_updates:08d}",
            )
            files.write_text_atomically(
                self._spark,
                f"{self._path}/_snapshots/{n_updates:08d}",
                json.dumps(base | compacted),
            )
            for folder in self._written.intersection(self.expired_folders()):
                files.remove_folder(self._spark, f"{self._path}/{folder}")

    def expired_folders(self) -> list[str]:
        """Return the folders that no retained version references, relative to the table path."""
        old_versions = self._snapshots()[:-1] or [0]
        parents = [
            *(f"updates/{n:08d}" for n in range(old_versions[-1])),
            *(f"snapshots/{n:08d}" for n in old_versions),
        ]
        folders = {
            folder for parent in parents for folder in self._buckets_in(parent).values()
        }
        return sorted(folders.difference(self._layers(old_versions[-1])[0].values()))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the latest version of the table, optionally filtered to rows whose first key is in ``keys_df``."""
        return self._read_matching(len(self.update_ids()), keys_df)

    def read_before(
        self, update_id: str, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return the version just before the given committed update."""
        return self._read_matching(self.update_ids().index(update_id), keys_df)

    def read_update(self, update_id: str) -> DataFrame:
        """Read the rows of a single committed update."""
        update_index = self.update_ids().index(update_id)
        self._check_not_expired(update_index)
        return self._scan(self._buckets_in(f"updates/{update_index:08d}").values())

    @cached_property
    def _bucket(self) -> Column:
        """The bucket id expression. The bucket count is fixed to the creating session's shuffle partition count."""
        path = f"{self._path}/_buckets"
        if not files.exists(self._spark, path):
            files.write_text_atomically(
                self._spark, path, str(get_target_partition_count(self._spark))
            )
        key = F.col(self._keys[0]).cast(self._schema[self._keys[0]].dataType)
        return F.pmod(F.xxhash64(key), F.lit(files.read_json(self._spark, path)))

    def _write(
        self, df: DataFrame, parent: str, is_grouped: bool = False
    ) -> dict[str, str]:
        bucketed_df = df.to(self._schema).withColumn("_bucket", self._bucket)
        write_output(
            bucketed_df if is_grouped else bucketed_df.hint("rebalance", "_bucket"),
            self._path,
            parent,
            ["_bucket"],
        )
        folders = self._buckets_in(parent)
        self._written.update(folders.values())
        return folders

    def _buckets_in(self, parent: str) -> dict[str, str]:
        names = files.list_names(self._spark, f"{self._path}/{parent}")
        return {
            name.partition("=")[2]: f"{parent}/{name}"
            for name in names
            if name.startswith("_bucket=")
        }

    def _snapshots(self) -> list[int]:
        """Return each snapshot's version (the number of updates it covers), starting with 0 for the empty table."""
        return [
            0,
            *(
                int(name)
                for name in files.list_names(self._spark, f"{self._path}/_snapshots")
                if name.isdigit()
            ),
        ]

    def _check_not_expired(self, n_updates: int) -> None:
        if n_updates < self._snapshots()[-2:][0]:
            raise LookupError(f"{self._path} as of {n_updates} updates has expired")

    def _layers(self, n_updates: int) -> list[Mapping[str, str]]:
        """Return bucket-to-folder mappings for the latest snapshot as of ``n_updates`` and each update after it."""
        self._check_not_expired(n_updates)
        snapshot_version = max(
            version for version in self._snapshots() if version <= n_updates
        )
        base = (
            files.read_json(
                self._spark, f"{self._path}/_snapshots/{snapshot_version:08d}"
            )
            if snapshot_version
            else {}
        )
        return [
            base,
            *(
                self._buckets_in(f"updates/{index:08d}")
                for index in range(snapshot_version, n_updates)
            ),
        ]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{folder}" for folder in folders)
        )

    def _read_first(
        self, n_updates: int, buckets: Collection[str] | None = None
    ) -> DataFrame:
        layers = [
            [layer[b] for b in layer if buckets is None or b in buckets]
            for layer in self._layers(n_updates)
        ]
        base, *updates = [self._scan(folders) for folders in layers if folders] or [
            self._scan([])
        ]
        return self._fold(base, updates).select(self._schema.names) if updates else base

    def _read_matching(self, n_updates: int, keys_df: DataFrame | None) -> DataFrame:
        if keys_df is None:
            return self._read_first(n_updates)
        buckets = {
            str(bucket)
            for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        }
        distinct_keys_df = keys_df.select(self._keys[0]).distinct()
        matched_df = lookup_join(
            self._read_first(n_updates, buckets),
            distinct_keys_df,
            self._keys[:1],
            "left_semi",
        )
        return matched_df.select(self._schema.names)


class UpsertTable(IncrementalTable):
    """A table where each update replaces all stored rows for the keys it contains."""

    def _fold(self, base: DataFrame, updates: Sequence[DataFrame]) -> DataFrame:
        versioned_df = reduce(
            DataFrame.union,
            (df.withColumn("_age", F.lit(-n)) for n, df in enumerate(updates)),
        )
        is_latest = F.col("_age") == F.min("_age").over(Window.partitionBy(*self._keys))
        latest_df = (
            versioned_df.withColumn("_is_latest", is_latest)
            .filter("_is_latest")
            .select(base.columns)
        )
        # Small sets of changed keys are broadcast. Large ones use a sort-merge join sized for the larger side.
        n_tasks = (
            estimate_task_count(base.union(versioned_df.drop("_age")))
            if estimate_task_count(versioned_df, _ROWS_PER_CHANGED_KEY) > 1
            else 1
        )
        changed_df = repartition_if_large(versioned_df, self._keys, n_tasks)
        return base.join(changed_df, self._keys, "left_anti").unionByName(
            latest_df if updates[1:] else updates[0]
        )


class SumTable(IncrementalTable):
    """A table where each update has one row per key and its non-key columns are added to the stored values."""

    def _fold(self, base: DataFrame, updates: Sequence[DataFrame]) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in base.columns if name not in self._keys
        ]
        return (
            reduce(DataFrame.union, updates, base).groupBy(*self._keys).agg(*sum_exprs)
        )
