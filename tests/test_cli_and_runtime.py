"""Tests for the CLI, configuration and scratch storage."""

import json
from types import SimpleNamespace

import pytest

from shoptrail import runtime
from shoptrail.cli import main
from shoptrail.sources import files
from tests.support import WORKED_EXAMPLE, clicks, collect_sorted_rows, table


@pytest.mark.parametrize(
    "override",
    [
        "topk=5",
        "top_k=0",
        "top_k=many",
        "ts_unit=ns",
        "train_share=2",
        "train_share=most",
    ],
)
def test_invalid_setting_fails_fast_and_reports_key(override, capsys):
    with pytest.raises(SystemExit):
        main(["prepare", "in", "out", "--set", override])
    assert override.partition("=")[0] in capsys.readouterr().err


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Count events and sessions per locale." in capsys.readouterr().out


def test_convert_baseline_evaluate_end_to_end(spark, tmp_path):
    raw_path = tmp_path / "raw.jsonl"
    output_dir = str(tmp_path)
    with raw_path.open("w") as raw_file:
        for session, aid in enumerate([5, 5, 6, 7, 7, 7]):
            print(
                json.dumps(
                    {
                        "session": session,
                        "events": [{"aid": aid, "ts": 1, "type": "orders"}],
                    }
                ),
                file=raw_file,
            )
    main(["convert", str(raw_path), output_dir, "--limit", "4", "--set", "ts_unit=s"])
    main(
        [
            "baseline",
            f"{output_dir}/events",
            str(raw_path),
            output_dir,
            "--set",
            "top_k=1",
        ]
    )
    main(["evaluate", f"{output_dir}/events", output_dir, f"{output_dir}/submission"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/events").select("ts").distinct()
    ) == [(1000,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/metrics").filter("objective = 'overall'"),
        "recall",
    ) == [(0.5,)]


def test_retrieves_candidates_from_saved_matrix(spark, tmp_path):
    table(spark, WORKED_EXAMPLE).write.parquet(f"{tmp_path}/log")
    clicks(spark, {9: [200]}).write.parquet(f"{tmp_path}/histories")
    main(["save-matrix", f"{tmp_path}/log", f"{tmp_path}/model"])
    main(["retrieve", f"{tmp_path}/model", f"{tmp_path}/histories", str(tmp_path)])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/candidates")) == [
        (9, 100, 30, 1),
        (9, 300, 4, 2),
    ]


def test_query_writes_tables_or_result_to_output_dir(spark, awkward_dir, tmp_path):
    for name in ("dataset_overview", "time_split"):
        main(["query", name, awkward_dir, "--output-dir", str(tmp_path)])
    assert {"dataset_overview", "base_train", "pseudo_future"} <= {
        path.name for path in tmp_path.iterdir()
    }


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = runtime.create_scratch_dir(spark, "job")
    second_dir = runtime.create_scratch_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())


def test_working_tables_are_deleted_on_context_exit(spark):
    with runtime.working_tables(spark) as write_table:
        (path,) = write_table(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_materialize_as_table_prevents_compounding_size_estimates(spark):
    df = spark.range(10)
    for _ in range(4):
        df = runtime.materialize_as_table(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
