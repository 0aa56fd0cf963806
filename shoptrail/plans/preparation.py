"""Data preparation: the time split, the validation sets and their feature tables.

The output directory contains the following tables::

    events/shard=N/                         all events, in session-aligned files
    base_train/, pseudo_future/             events before the cutoff, and at or after it
    validation/fold=F/side=S/               history and ground truth of the holdout sessions, per fold
    session_history/fold=F/                 session-item features of each history
    session_feature/fold=F/                 session-level features of each history
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions.events import DAY_MS
from shoptrail.operators import features, splits
from shoptrail.operators.splits import BASE_PERIOD, DROPPED, FUTURE_PERIOD, HISTORY
from shoptrail.plans import conversion
from shoptrail.plans.stages import StageRunner
from shoptrail.runtime import run_concurrently
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.tables import (
    read_events,
    read_output,
    write_by_fold,
    write_output,
    write_report,
)

VALIDATION = "validation"
SESSION_HISTORY = "session_history"
SESSION_FEATURE = "session_feature"


def write_time_split(
    events: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split events at the holdout cutoff, write both tables, and return their union with a ``period`` column."""
    spark = events.sparkSession
    cutoff = splits.get_holdout_cutoff(events, settings.holdout_days)
    max_ts = None if cutoff is None else cutoff + settings.holdout_days * DAY_MS
    write_report(spark, output_dir, "time_split", {"ts_max": max_ts, "cutoff": cutoff})
    periods = dict(
        zip((BASE_PERIOD, FUTURE_PERIOD), splits.split_by_time(events, cutoff))
    )

    def write_period(period: str) -> DataFrame:
        return write_output(periods[period], output_dir, period).withColumn(
            "period", F.lit(period)
        )

    return reduce(DataFrame.union, run_concurrently(spark, write_period, periods))


def write_validation_sets(
    future: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign holdout sessions to folds, split each into history and ground truth, and write the four partitions.

    Returns every event with its ``position``, ``fold`` and ``side``. Single-event sessions are included in
    fold assignment but are not written.
    """
    with_folds = splits.assign_folds(future, settings.train_share, settings.seed)
    split_df = splits.split_history_and_truth(with_folds, settings.cut_seed).filter(
        F.col("side") != DROPPED
    )
    return write_output(split_df, output_dir, VALIDATION, ["fold", "side"]).unionByName(
        splits.find_dropped_sessions(with_folds)
    )


def read_validation_sets(
    spark: SparkSession, output_dir: str, side: str | None = None
) -> DataFrame:
    """Read the validation events of both folds, optionally filtered to the history or ground truth side."""
    df = read_output(
        spark, output_dir, VALIDATION, f"{schemas.EVENTS}, fold string, side string"
    )
    return df if side is None else df.filter(F.col("side") == side).drop("side")


def write_feature_tables(history: DataFrame, output_dir: str) -> DataFrame:
    """Write the session-item and session features partitioned by fold, and return the two tables joined."""
    keys = ["fold", "session"]
    builders = {
        SESSION_HISTORY: features.session_item_features,
        SESSION_FEATURE: features.session_features,
    }
    session_item_df, session_df = run_concurrently(
        history.sparkSession,
        lambda name: write_by_fold(builders[name](history, keys), output_dir, name),
        builders,
    )
    return session_item_df.join(session_df, keys)


def run_split_stages(
    stages: StageRunner, events: DataFrame, output_dir: str, settings: Settings
) -> None:
    """Run the time split and the validation split as two stages of a resumable job."""

    def write_validation() -> None:
        write_validation_sets(
            read_events(events.sparkSession, f"{output_dir}/{FUTURE_PERIOD}"),
            output_dir,
            settings,
        )

    stages.run(
        "time_split",
        lambda: write_time_split(events, output_dir, settings),
        uses=["holdout_days"],
    )
    stages.run("validation", write_validation, uses=["train_share", "seed", "cut_seed"])


def prepare(
    spark: SparkSession, input_path: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all data preparation stages on JSON Lines files, resuming where an earlier run stopped.

    Returns ``stage, n_rows, n_sessions``, counted from the output tables.
    """

    def read_event_table(name: str) -> DataFrame:
        return read_events(spark, f"{output_dir}/{name}")

    def write_features() -> None:
        write_feature_tables(
            read_validation_sets(spark, output_dir, HISTORY), output_dir
        )

    stages = StageRunner(spark, output_dir, [input_path], settings)
    convert = partial(
        conversion.convert_to_event_shards, spark, input_path, output_dir, settings
    )
    stages.run("convert", convert, uses=["shard_events", "ts_unit"])
    run_split_stages(stages, read_event_table(conversion.EVENTS), output_dir, settings)
    stages.run("features", write_features)

    tables = {
        **{
            name: read_event_table(name)
            for name in (conversion.EVENTS, BASE_PERIOD, FUTURE_PERIOD)
        },
        "validation_sets": read_validation_sets(spark, output_dir),
        SESSION_FEATURE: read_output(
            spark, output_dir, SESSION_FEATURE, schemas.SESSION_FEATURES
        ),
    }
    counts = [
        F.count("*").alias("n_rows"),
        F.countDistinct("session").alias("n_sessions"),
    ]
    return reduce(
        DataFrame.union,
        (
            table.agg(F.lit(name).alias("stage"), *counts)
            for name, table in tables.items()
        ),
    )
