"""Tests that partitioning large inputs bounds task memory and disk usage without changing the results."""

import time
import tracemalloc
from contextlib import ExitStack
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail import runtime, schemas
from shoptrail.operators import (
    candidates,
    evaluation,
    features,
    skew,
    sparse,
    top_products,
)
from shoptrail.operators.covisitation import CovisitationModel
from shoptrail.plans import maintenance, ranking, recommender
from shoptrail.sources import incremental
from tests.support import (
    spy_on_calls,
    matrix_to_dict,
    clicks,
    brute_force_covis_matrix,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def log(spark):
    """Return an event log of 200 sessions, each with 10 clicks sampled from 150 items."""
    return clicks(
        spark,
        dict(
            enumerate(np.random.default_rng(1).integers(150, size=(200, 10)).tolist())
        ),
    )


@pytest.fixture
def limit_tasks(spark):
    """Yield a function that sets the maximum number of rows per task."""
    yield lambda max_rows: spark.conf.set(skew.MAX_TASK_ROWS_SETTING, str(max_rows))
    spark.conf.unset(skew.MAX_TASK_ROWS_SETTING)


def max_rows_per_partition(df):
    partition_counts = runtime.materialize(df).groupBy(F.spark_partition_id()).count()
    return max(n_rows for _, n_rows in partition_counts.collect())


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def measure_remaining_shuffle_bytes(spark, job):
    """Run ``job`` and return the size of its remaining shuffle files, after briefly waiting for Spark's cleanup."""
    existing_files = list_shuffle_files(spark)
    job()
    time.sleep(1)
    return sum(
        path.stat().st_size for path in list_shuffle_files(spark) - existing_files
    )


def make_slow_job_stub(call_log, result):
    """Return a slow job stub that records its start and end in ``call_log``."""

    def job(*args, **kwargs):
        call_log.append("start")
        time.sleep(0.2)
        call_log.append("end")
        return result

    return job


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with runtime.shuffle_cleanup(spark):
            stack.enter_context(runtime.shuffle_cleanup(spark))
        assert spark.conf.get(runtime.SHUFFLE_CLEANUP_SETTING, None) == "true"
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP_SETTING, None) is None


def test_every_recommender_stage_cleans_up_shuffle_files(
    spark, empty_dir, tmp_path, monkeypatch
):
    shuffled_dfs = []

    def run_stage_stub(*args, **kwargs):
        shuffled_dfs.append(spark.range(100).repartition(2))
        shuffled_dfs[-1].collect()

    monkeypatch.setattr(recommender.StageRunner, "run", run_stage_stub)
    monkeypatch.setattr(recommender, "read_submission", lambda *_: None)
    path = f"{empty_dir}/session_events.parquet"
    assert (
        measure_remaining_shuffle_bytes(
            spark,
            lambda: recommender.train_and_submit(spark, path, path, str(tmp_path)),
        )
        == 0
    )
    assert len(shuffled_dfs) >= 4


def test_candidate_pool_is_built_and_evaluated_in_bounded_partitions(
    spark, limit_tasks
):
    limit_tasks(100)
    candidates_df = spark.range(2000).selectExpr(
        "id div 10 session", "id % 10 aid", "1 score", "id % 10 + 1 rank"
    )
    sources = {"all": candidates_df, "even": candidates_df.filter("aid % 2 = 0")}
    ground_truth = clicks(spark, {1: [0, 0, 1, 8, 77]})
    assert max_rows_per_partition(candidates.build_candidate_pool(sources)) <= 100
    hit_rates = evaluation.hit_rate_by_depth(sources, ground_truth, [5])
    assert collect_sorted_rows(hit_rates) == [
        ("all", 5, 4, 2, 0.5),
        ("even", 5, 4, 1, 0.25),
        ("pool", 5, 4, 2, 0.5),
    ]
    assert "Join" not in get_physical_plan(hit_rates)


def test_feature_store_computes_features_in_bounded_partitions(
    spark, log, limit_tasks, tmp_path, monkeypatch
):
    limit_tasks(100)
    store = maintenance.SessionFeatureStore(spark, str(tmp_path))
    event_commits, session_commits = (
        spy_on_calls(monkeypatch, target, "commit")
        for target in (store.events.table, store.table)
    )
    store.load(log.union(log).withColumn("locale", F.lit("NL")))
    assert collect_sorted_rows(store.read().drop("refreshed")) == collect_sorted_rows(
        features.session_features(log)
    )
    assert max_rows_per_partition(event_commits[0][1]) <= 100
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(session_commits[0][1])
    store.table.commit(
        "again",
        store.read().filter("session < 50").withColumn("refreshed", F.lit(True)),
    )
    assert collect_sorted_rows(store.read(), "session", "refreshed") == [
        (session, session < 50) for session in range(200)
    ]


@pytest.mark.parametrize(
    "describe", [features.session_item_features, features.event_features]
)
def test_session_windows_run_in_bounded_partitions(log, limit_tasks, describe):
    expected = collect_sorted_rows(describe(log))
    limit_tasks(100)
    assert collect_sorted_rows(describe(log)) == expected
    assert max_rows_per_partition(describe(log)) <= 200
    assert get_physical_plan(describe(log)).count("Exchange") == 1


def test_backtest_computes_counts_and_labels_in_bounded_partitions(
    spark, log, limit_tasks, limit_groups, monkeypatch
):
    events = log.withColumn("ts", F.col("seq") * 40_000_000).union(
        clicks(spark, {999: [7] * 80})
    )
    expected = collect_sorted_rows(evaluation.popularity_backtest(events))
    limit_tasks(100)
    limit_groups(50)
    possible_hits_calls = spy_on_calls(monkeypatch, evaluation, "_possible_hits")
    top_k_calls = spy_on_calls(monkeypatch, evaluation.popularity, "top_k")
    assert collect_sorted_rows(evaluation.popularity_backtest(events)) == expected
    assert (
        max(
            max_rows_per_partition(possible_hits_calls[0][0]),
            max_rows_per_partition(top_k_calls[0][0]),
        )
        <= 200
    )


def test_transitions_are_counted_in_bounded_partitions(
    spark, log, limit_tasks, limit_groups
):
    events = log.union(
        clicks(spark, {session: [7, 7, 8] for session in range(200, 260)})
    )
    expected = collect_sorted_rows(candidates.count_transitions(events))
    limit_tasks(100)
    limit_groups(50)
    assert collect_sorted_rows(candidates.count_transitions(events)) == expected
    assert max_rows_per_partition(candidates.count_transitions(events)) <= 200


def test_matrix_cells_are_written_without_extra_shuffle(
    spark, log, limit_tasks, tmp_path, monkeypatch
):
    limit_tasks(400)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    store = maintenance.CovisitationStore(spark, str(tmp_path))
    write_calls = spy_on_calls(monkeypatch, incremental, "write_output")
    store.add("all", log)
    assert "REBALANCE" not in get_physical_plan(write_calls[-1][0])
    assert len(
        list(tmp_path.glob("matrix/updates/*/*/*.parquet"))
    ) == 3 * runtime.get_target_partition_count(spark)
    assert matrix_to_dict(store.growth("all")) == brute_force_covis_matrix(
        collect_sorted_rows(log)
    )


def test_recommend_looks_up_matrix_rows_in_bounded_partitions(
    log, limit_tasks, monkeypatch
):
    model = CovisitationModel.fit(log)
    expected = collect_sorted_rows(model.recommend(log, 5))
    limit_tasks(1000)
    candidate_search_calls = spy_on_calls(monkeypatch, top_products, "_find_contenders")
    assert collect_sorted_rows(model.recommend(log, 5)) == expected
    assert max_rows_per_partition(candidate_search_calls[0][0]) <= 150


def test_unreferenced_matrix_cells_are_not_shuffled(spark, monkeypatch):
    # The two rows rank the same items in opposite order, so each row's top item must be looked up in the other row.
    cells = [
        (row, aid, 10**6 // rank)
        for aid in range(1, 900)
        for row, rank in enumerate([aid, 900 - aid])
    ]
    model = CovisitationModel.from_matrix(table(spark, cells, schemas.COVISITATION))
    join_calls = spy_on_calls(monkeypatch, top_products, "salted_join")
    top_score = 10**6 + 10**6 // 899
    assert collect_sorted_rows(model.recommend(clicks(spark, {5: [0, 1]}), 2)) == [
        (5, 1, top_score, 1),
        (5, 899, top_score, 2),
    ]
    ((lookups_df, cells_df, _),) = join_calls
    assert cells_df.count() == lookups_df.count() == 2


def write_and_collect_candidates(events, history, output_dir):
    dataset = ranking.write_ranker_dataset(
        events, history.withColumn("fold", F.lit("a")), history, str(output_dir)
    )
    return collect_sorted_rows(dataset, "session", "aid", "score", "rank")


def test_ranker_dataset_aggregates_only_matrix_rows_referenced_by_history(
    spark, log, tmp_path, monkeypatch
):
    history = clicks(spark, {1: [3, 4, 3], 2: [9], 3: [1000]})
    expected = collect_sorted_rows(CovisitationModel.fit(log).recommend(history))
    join_calls = spy_on_calls(monkeypatch, top_products, "lookup_join")
    assert (
        write_and_collect_candidates(
            log, history.withColumn("aid", F.col("aid").cast("int")), tmp_path
        )
        == expected
    )
    ((aggregated_rows, *_),) = join_calls
    assert collect_sorted_rows(aggregated_rows, "row") == [(3,), (4,), (9,)]


def test_ranker_dataset_handles_hot_item_without_second_pass(
    spark, log, limit_groups, tmp_path, monkeypatch
):
    events = log.union(clicks(spark, {session: [7] for session in range(300)}))
    history = clicks(spark, {1: [7], 2: [7, 8], 3: [9]})
    expected = collect_sorted_rows(CovisitationModel.fit(events).recommend(history))
    limit_groups(100)
    pack_calls = spy_on_calls(monkeypatch, sparse, "pack_long_rows")
    assert write_and_collect_candidates(events, history, tmp_path) == expected
    (cells,) = pack_calls[0]
    assert collect_sorted_rows(cells.select("row").distinct()) == [(7,)]
    assert "collect_list" not in get_physical_plan(cells)


def test_large_cell_lookup_is_aggregated_and_ranked_in_one_shuffle(spark, limit_tasks):
    cells = [
        (row, aid, 10**6 // rank)
        for aid in range(1, 900)
        for row, rank in enumerate([aid, 900 - aid])
    ]
    model = CovisitationModel.from_matrix(table(spark, cells, schemas.COVISITATION))
    history = clicks(spark, {session: [0, 1] for session in range(20)})
    under_limit_df = model.recommend(history, 2)
    limit_tasks(20)
    over_limit_df = model.recommend(history, 2)
    assert (
        get_physical_plan(over_limit_df).count("Exchange")
        == get_physical_plan(under_limit_df).count("Exchange") - 1
    )
    assert collect_sorted_rows(over_limit_df) == collect_sorted_rows(under_limit_df)
