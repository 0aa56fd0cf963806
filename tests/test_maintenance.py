"""Tests for incremental tables under replayed, out-of-order and interrupted updates."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.events import DAY_MS
from shoptrail.plans.maintenance import CovisitationStore, SessionFeatureStore
from shoptrail.queries import maintenance
from shoptrail.queries.maintenance import (
    MERGE_EVENT_FEED_SQL,
    SESSION_FEATURES_UPSERT_SQL,
)
from shoptrail.sources import files, incremental
from shoptrail.sources.tables import read_tables
from tests.support import (
    WORKED_EXAMPLE,
    assert_matches_sql,
    matrix_to_dict,
    brute_force_covis_matrix,
    collect_sorted_rows,
    table,
)

KEY_VALUE_SCHEMA = "key bigint, value bigint"


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("updates_per_snapshot", [16, 2])
def test_upsert_replaces_all_rows_for_matching_keys(
    spark, tmp_path, monkeypatch, updates_per_snapshot
):
    monkeypatch.setattr(incremental, "UPDATES_PER_SNAPSHOT", updates_per_snapshot)
    upsert_table = incremental.UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]
    )
    assert collect_sorted_rows(upsert_table.read()) == []
    updates = {
        "a": [(1, 1), (1, 2), (2, 1), (4, 1)],
        "b/-ü": [(1, 3), (3, 1)],
        "c": [],
        "d": [(1, 4), (1, 5)],
        "e": [(2, 2)],
    }
    for update_id, rows in updates.items():
        assert upsert_table.commit(update_id, table(spark, rows, KEY_VALUE_SCHEMA))
    assert not upsert_table.commit("b/-ü", table(spark, [(9, 9)], KEY_VALUE_SCHEMA))
    assert upsert_table.update_ids() == list(updates)
    assert collect_sorted_rows(upsert_table.read()) == [
        (1, 4),
        (1, 5),
        (2, 2),
        (3, 1),
        (4, 1),
    ]
    assert collect_sorted_rows(upsert_table.read_before("d")) == [
        (1, 3),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert (tmp_path / "snapshots").exists() == (updates_per_snapshot == 2)


def test_commit_is_atomic_and_idempotent_on_retry(spark, tmp_path, monkeypatch):
    sum_table = incremental.SumTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    update_df = table(spark, [(1, 10)], KEY_VALUE_SCHEMA)
    sum_table.commit("first", update_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", stop)
        sum_table.commit("second", update_df)
    assert collect_sorted_rows(sum_table.read()) == [(1, 10)]
    sum_table.commit("second", update_df)
    sum_table.snapshot()
    sum_table.commit("second", update_df)
    assert collect_sorted_rows(sum_table.read()) == [(1, 20)]


def test_out_of_order_and_replayed_batches_match_single_merge(
    spark, awkward_dir, tmp_path
):
    events_df, feed_df = read_tables(spark, awkward_dir, "session_events", "event_feed")
    store = SessionFeatureStore(spark, str(tmp_path))
    store.load(events_df)
    for batch_id in (2, 0, 1, 0):
        store.merge(
            f"piece-{batch_id}", feed_df.filter(F.col("feed_id") % 3 == batch_id)
        )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantined_df, "feed_id") == collect_sorted_rows(
        feed_df.filter("aid IS NULL OR ts IS NULL"), "feed_id"
    )

    store.merge("replay", feed_df)
    assert store.table.read_update("replay").isEmpty()
    assert_matches_sql(store.events.read(), MERGE_EVENT_FEED_SQL, awkward_dir)
    assert_matches_sql(store.read(), SESSION_FEATURES_UPSERT_SQL, awkward_dir)


def test_matrix_recovers_from_failure_between_table_commits(
    spark, tmp_path, monkeypatch
):
    store = CovisitationStore(spark, str(tmp_path))
    first_batch, second_batch, third_batch = (
        table(spark, WORKED_EXAMPLE[start::3]) for start in range(3)
    )
    store.add("first", first_batch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.matrix, "commit", stop)
        store.add("second", second_batch)
    store.add("third", third_batch)
    store.add("second", second_batch)
    assert matrix_to_dict(store.matrix.read()) == brute_force_covis_matrix(
        WORKED_EXAMPLE
    )


def test_weekly_incremental_updates_match_full_rebuild(spark, tmp_path):
    events = [
        (day % 3, day, day % 5, day * DAY_MS, "carts" if day % 4 else "clicks")
        for day in range(30)
    ]

    def append_and_update(rows):
        table(spark, rows).write.mode("append").parquet(
            f"{tmp_path}/session_events.parquet"
        )
        return maintenance.covis_matrix_update(
            spark, str(tmp_path), f"{tmp_path}/store"
        )

    append_and_update(events[:16])
    append_and_update(events[16:23])
    score_deltas = Counter(
        {
            (x, y): score - previous_score
            for x, y, previous_score, score in append_and_update(events[23:]).collect()
        }
    )
    assert score_deltas == brute_force_covis_matrix(events) - brute_force_covis_matrix(
        events[:23]
    )
    assert append_and_update([]).count() == len(score_deltas)
    assert matrix_to_dict(
        CovisitationStore(spark, f"{tmp_path}/store").matrix.read()
    ) == brute_force_covis_matrix(events)
    with pytest.raises(ValueError, match="holds 30 rows"):
        append_and_update(events[:1])


def test_reloading_appended_log_ingests_only_new_events(spark, tmp_path):
    store = SessionFeatureStore(spark, str(tmp_path))
    for n_events in (6, 10):
        store.load(
            table(spark, WORKED_EXAMPLE[:n_events]).withColumn("locale", F.lit("NL")),
            f"log-{n_events}",
        )
    assert collect_sorted_rows(store.read(), "session", "session_length") == [
        (1, 5),
        (2, 2),
        (3, 1),
        (4, 2),
    ]
    assert collect_sorted_rows(store.table.read_update("log-10"), "session") == [
        (2,),
        (3,),
        (4,),
    ]


def test_single_key_read_and_compaction_use_one_bucket_and_old_versions_expire(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "UPDATES_PER_SNAPSHOT", 1)
    all_keys_df = table(spark, [(key, 1) for key in range(100)], KEY_VALUE_SCHEMA)
    single_key_df = table(spark, [(7, 1)], KEY_VALUE_SCHEMA)
    incremental.SumTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).commit(
        "earlier run", all_keys_df
    )
    sum_table = incremental.SumTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for batch_id in range(5):
        sum_table.commit(f"batch-{batch_id}", single_key_df)
    assert collect_sorted_rows(sum_table.read()) == [
        (key, 6 if key == 7 else 1) for key in range(100)
    ]
    assert collect_sorted_rows(sum_table.read(single_key_df)) == [(7, 6)]
    assert (
        len(
            {
                re.search(r"_bucket=\d+", path)[0]
                for path in sum_table.read(single_key_df).inputFiles()
            }
        )
        == 1
    )

    for subdir, expected_bucket_counts in {
        "updates": {0: 8, 4: 1, 5: 1},
        "snapshots": {1: 7, 4: 1, 5: 1},
    }.items():
        assert (
            Counter(
                int(path.parent.name) for path in tmp_path.glob(f"{subdir}/*/_bucket=*")
            )
            == expected_bucket_counts
        )
    assert sum_table.expired_folders() == [
        f"updates/00000000/_bucket={bucket}" for bucket in range(8)
    ]
    with pytest.raises(LookupError, match="expired"):
        sum_table.read_before("batch-1")
