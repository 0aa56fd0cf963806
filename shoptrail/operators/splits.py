"""Reproducible validation splits: by time, by session, and within a session."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import DAY_MS, session_hash
from shoptrail.operators.ordering import with_session_window, with_ordinal
from shoptrail.operators.skew import lookup_join

BASE_PERIOD = "base_train"
FUTURE_PERIOD = "pseudo_future"
TRAIN_FOLD = "ranker_train"
VALID_FOLD = "local_valid"
HISTORY, TRUTH, DROPPED = "hist", "gt", "dropped"


def get_latest_ts(events: DataFrame) -> int | None:
    """Return the latest event timestamp, or ``None`` for an empty table."""
    return events.agg(F.max("ts")).first()[0]


def get_holdout_cutoff(events: DataFrame, days: int = 7) -> int | None:
    """Return the timestamp ``days`` days before the latest event, or ``None`` for an empty table."""
    latest_ts = get_latest_ts(events)
    return None if latest_ts is None else latest_ts - days * DAY_MS


def split_by_time(events: DataFrame, cutoff: int | None) -> tuple[DataFrame, DataFrame]:
    """Split events into those before the cutoff and those at or after it. A session may appear in both.

    The cutoff is a literal, so both filters are pushed down to the scan and can skip row groups.
    """
    return events.filter(F.col("ts") < cutoff), events.filter(F.col("ts") >= cutoff)


def describe_split(events: DataFrame, cutoff: int | None) -> DataFrame:
    """Summarize :func:`split_by_time` in one row: event and session counts per side, and sessions spanning both."""
    session_counts = events.groupBy("session").agg(
        F.count_if(F.col("ts") < cutoff).alias("before"),
        F.count_if(F.col("ts") >= cutoff).alias("after"),
    )
    return session_counts.agg(
        F.lit(cutoff).cast("long").alias("cutoff"),
        F.coalesce(F.sum("before"), F.lit(0)).alias("base_events"),
        F.coalesce(F.sum("after"), F.lit(0)).alias("future_events"),
        F.count_if(F.col("before") > 0).alias("base_sessions"),
        F.count_if(F.col("after") > 0).alias("future_sessions"),
        F.count_if((F.col("before") > 0) & (F.col("after") > 0)).alias(
            "straddling_sessions"
        ),
    )


def distinct_sessions(events: DataFrame) -> DataFrame:
    """Return the distinct session ids."""
    return events.select("session").distinct()


def filter_by_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the rows whose session appears in ``sessions``."""
    return lookup_join(events, distinct_sessions(sessions), ["session"], "left_semi")


def assign_folds(
    events: DataFrame, train_fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Add ``fold``, sampling exactly ``floor(train_fraction * sessions)`` sessions uniformly for training.

    Sessions are ordered by a seeded hash, and only the last training session in that order is collected.
    Its hash is the threshold that determines each row's fold, which avoids a join on the events.
    """
    sort_key = session_hash(seed)
    ranked_sessions = with_ordinal(
        distinct_sessions(events).select(sort_key.alias("draw")), [], ["draw"]
    )
    last_train_row = ranked_sessions.filter(
        F.col("position") == F.floor(F.col("length") * Decimal(str(train_fraction)))
    ).first()
    is_training = (
        F.lit(False) if last_train_row is None else sort_key <= last_train_row.draw
    )
    return events.withColumn(
        "fold", F.when(is_training, TRAIN_FOLD).otherwise(VALID_FOLD)
    )


def split_history_and_truth(events: DataFrame, seed: int = 189) -> DataFrame:
    """Add ``position`` and ``side``, splitting each session into history and ground truth at a uniform random point.

    Neither side is ever empty. Single-event sessions cannot be split and are marked as dropped.
    """
    length = F.col("length")
    side = (
        F.when(length < 2, DROPPED)
        .when(
            F.col("position")
            <= 1 + F.pmod(session_hash(seed), F.greatest(length - 1, F.lit(1))),
            HISTORY,
        )
        .otherwise(TRUTH)
    )
    return with_session_window(events).withColumn("side", side).drop("length")


def find_dropped_sessions(events: DataFrame) -> DataFrame:
    """Return the rows that :func:`split_history_and_truth` marks as dropped, without sorting any session."""
    non_key_columns = [name for name in events.columns if name != "session"]
    sessions = events.groupBy("session").agg(
        F.count("*").alias("position"), *(F.first(c).alias(c) for c in non_key_columns)
    )
    return sessions.filter("position = 1").select(
        *events.columns, "position", F.lit(DROPPED).alias("side")
    )


def audit_leakage(
    history: DataFrame, truth: DataFrame, training_log: DataFrame
) -> DataFrame:
    """Return a ``session, problem`` row for each leakage or split integrity check that a labelled session fails."""
    history_events = history.select(
        "session", "seq", "fold", F.col("ts").alias("history_ts")
    )
    truth_events = truth.select("session", "seq", F.col("ts").alias("truth_ts"))
    by_event = (
        history_events.unionByName(truth_events, allowMissingColumns=True)
        .groupBy("session", "seq")
        .agg(
            F.min("fold").alias("least_fold"),
            F.max("fold").alias("greatest_fold"),
            F.max("history_ts").alias("history_ts"),
            F.min("truth_ts").alias("truth_ts"),
        )
    )
    checks = {
        "no_truth": F.count("truth_ts") == 0,
        "no_history": F.count("history_ts") == 0,
        "several_folds": F.min("least_fold") != F.max("greatest_fold"),
        "shared_event": F.bool_or(
            F.col("history_ts").isNotNull() & F.col("truth_ts").isNotNull()
        ),
        "truth_too_early": F.min("truth_ts") < F.max("history_ts"),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    session_failures = by_event.groupBy("session").agg(failed_checks.alias("failed"))

    join_keys = ["session", "aid", "ts"]
    leaked_events = lookup_join(
        training_log, truth.select(join_keys).distinct(), join_keys, "left_semi"
    )
    leaked_sessions = distinct_sessions(leaked_events).withColumn(
        "problem", F.lit("truth_in_log")
    )
    return session_failures.select(
        "session", F.explode("failed").alias("problem")
    ).unionByName(leaked_sessions)
