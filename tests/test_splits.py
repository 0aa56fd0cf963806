"""Tests for validation splits and the resumable preparation job."""

import json
import logging
import random
from collections import Counter

import pytest

from shoptrail.functions.events import DAY_MS
from shoptrail.operators import splits
from shoptrail.plans import preparation
from shoptrail.plans.stages import StageRunner
from shoptrail.queries.splits import validation_sets
from shoptrail.sources.tables import read_table
from tests.support import assert_matches_sql, clicks, collect_sorted_rows, table


def test_cutoff_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    _, holdout_events = splits.split_by_time(
        read_table(spark, sample_dir, "session_events"), 1_711_000_000_000
    )
    holdout_events.select("aid").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts,1711000000000)" in plan
    assert "ReadSchema: struct<aid:bigint,ts:bigint>" in plan


@pytest.mark.parametrize(
    ("n_sessions", "share", "n_training"),
    [(1, 0.8, 0), (4, 0.8, 3), (5, 0.8, 4), (100, 0.29, 29), (7, 1, 7)],
)
def test_fold_sizes_are_exact(spark, n_sessions, share, n_training):
    folds = splits.assign_folds(
        clicks(spark, dict.fromkeys(range(n_sessions), [1, 2])), share
    )
    assert folds.filter("fold = 'ranker_train'").count() == 2 * n_training


def test_random_splits_are_uniform_independent_and_invariant_to_partitioning(spark):
    def collect_split_points(events, seed=42):
        labelled = splits.split_history_and_truth(
            splits.assign_folds(events, seed=seed)
        )
        return collect_sorted_rows(
            labelled.filter("side = 'hist'").groupBy("session", "fold").count()
        )

    events = clicks(spark, dict.fromkeys(range(4000), range(5)))
    split_points = collect_split_points(events)
    assert len(split_points) == 4000
    assert (
        collect_split_points(events.repartition(3, "aid"))
        == split_points
        != collect_split_points(events, seed=43)
    )
    validation_counts = Counter(
        (session < 2000, split_point)
        for session, fold, split_point in split_points
        if fold == "local_valid"
    )
    assert {split_point for _, split_point in validation_counts} == {1, 2, 3, 4}
    assert all(65 <= count <= 135 for count in validation_counts.values())


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_validation_sets_split_each_holdout_session_once(
    spark, request, limit_groups, tmp_path, folder
):
    limit_groups(100)
    data_dir = request.getfixturevalue(folder)
    result = validation_sets(spark, data_dir, str(tmp_path))
    holdout_sql = """
        SELECT session, row_number() OVER (PARTITION BY session ORDER BY ts, seq) AS position, aid, ts, type
        FROM session_events WHERE ts >= (SELECT max(ts) - 604800000 FROM session_events)"""
    assert_matches_sql(result.drop("fold", "side"), holdout_sql, data_dir)

    sides_by_session = {}
    for session, _, fold, side in collect_sorted_rows(
        result, "session", "position", "fold", "side"
    ):
        sides_by_session.setdefault((session, fold), []).append(side)
    assert len(dict(sides_by_session.keys())) == len(sides_by_session)
    assert (
        sum(fold == "ranker_train" for _, fold in sides_by_session)
        == len(sides_by_session) * 4 // 5
    )
    for sides in sides_by_session.values():
        assert sides == ["dropped"] or (
            set(sides) == {"hist", "gt"} and sides == sorted(sides, reverse=True)
        )
    n_stored = preparation.read_validation_sets(spark, str(tmp_path)).count()
    assert n_stored == sum(
        len(sides) for sides in sides_by_session.values() if len(sides) > 1
    )


def test_interrupted_preparation_resumes_with_identical_outputs(
    spark, tmp_path, monkeypatch, caplog
):
    rng = random.Random(2)
    with (tmp_path / "raw.jsonl").open("w") as raw_file:
        for session in range(60):
            events = [
                {
                    "aid": rng.randrange(9),
                    "ts": rng.randrange(14) * DAY_MS,
                    "type": "clicks",
                }
                for _ in range(5)
            ]
            print(
                json.dumps({"session": session % 50, "events": events}), file=raw_file
            )
    baseline_dir = str(tmp_path / "unbroken")
    resumed_dir = str(tmp_path / "resumed")
    expected_summary = collect_sorted_rows(
        preparation.prepare(spark, raw_file.name, baseline_dir)
    )

    write_validation_sets = preparation.write_validation_sets

    def fail_after_partial_write(holdout_events, *args):
        write_validation_sets(holdout_events.filter("session < 9"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(preparation, "write_validation_sets", fail_after_partial_write)
        preparation.prepare(spark, raw_file.name, resumed_dir)
    with caplog.at_level(logging.INFO, "shoptrail"):
        assert (
            collect_sorted_rows(preparation.prepare(spark, raw_file.name, resumed_dir))
            == expected_summary
        )
    assert "stage time_split is already finished" in caplog.text
    for name in ("validation", "session_history", "session_feature"):
        assert collect_sorted_rows(
            spark.read.parquet(f"{resumed_dir}/{name}")
        ) == collect_sorted_rows(spark.read.parquet(f"{baseline_dir}/{name}"))
