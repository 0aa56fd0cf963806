"""Candidate generation, candidate pooling, and the ranker's training table.

Each source returns ``session, aid, score, rank``. All sources except revisits return at most k rows per session.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import OBJECTIVES
from shoptrail.operators import features, popularity
from shoptrail.operators.ordering import (
    ranking_order,
    with_session_window,
    latest_first_order,
    top_k,
)
from shoptrail.operators.skew import (
    aggregate_with_hot_keys,
    find_hot_keys,
    repartition_if_large,
    lookup_join,
    salted_join,
    skew_join,
    estimate_task_count,
)
from shoptrail.operators.splits import distinct_sessions
from shoptrail.runtime import shuffle_cleanup, materialize, materialize_as_table

ITEM_HISTORY_COUNTS = [
    "isin_0_count",
    *(f"isin_0_{objective}" for objective in OBJECTIVES),
]


def count_transitions(events: DataFrame) -> DataFrame:
    """Count how often item y directly follows item x within a session, as ``aid_x, aid_y, score``."""
    with_next_item = with_session_window(
        events.select("session", "aid", "ts", "seq"),
        lambda window: {"aid_y": F.lead("aid").over(window)},
    )
    transitions = with_next_item.filter(F.col("aid_y").isNotNull()).selectExpr(
        "aid AS aid_x", "aid_y"
    )
    n_tasks = estimate_task_count(events)

    def count_pairs(df: DataFrame) -> DataFrame:
        return df.groupBy("aid_x", "aid_y").agg(F.count("*").alias("score"))

    if n_tasks == 1:
        return count_pairs(transitions)
    return aggregate_with_hot_keys(
        transitions, find_hot_keys(events, ["aid"]).on("aid_x"), n_tasks, count_pairs
    )


def transition_candidates(
    events: DataFrame, history: DataFrame, k: int = 50
) -> DataFrame:
    """Return the ``k`` items that most often directly follow the last item in each session's history."""
    successors = top_k(
        count_transitions(events), ["aid_x"], ranking_order(item="aid_y"), k
    )
    last_items = materialize(
        top_k(history, ["session"], latest_first_order(), 1).selectExpr(
            "session", "aid AS aid_x"
        )
    )
    hot_keys = find_hot_keys(last_items, ["aid_x"], fan_out=k)
    joined = skew_join(
        last_items, successors, ["aid_x"], spread_by="session", hot=hot_keys
    )
    return joined.selectExpr("session", "aid_y AS aid", "score", "rank")


def popular_candidates(events: DataFrame, history: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent items overall for every session, passed to tasks as a scalar subquery array."""
    top_items = popularity.overall_top_items(events, k).agg(
        F.collect_list(F.struct("aid", "score", "rank"))
    )
    return (
        distinct_sessions(history)
        .withColumn("best", top_items.scalar())
        .select("session", F.inline("best"))
    )


def revisit_candidates(history: DataFrame) -> DataFrame:
    """Return every item in each session's history, with its last event's timestamp as score and position from the end as rank."""
    recency_rank = F.col("length") - F.col("position") + 1
    by_session_item = with_session_window(
        history.select("session", "aid", "ts", "seq")
    ).groupBy("session", "aid")
    return by_session_item.agg(
        F.max("ts").alias("score"), F.min(recency_rank).alias("rank")
    )


def build_candidate_pool(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the sources into one row per session and item, with nullable ``<source>_score`` and ``<source>_rank``.

    Sources are materialized sequentially, so only one source's shuffle files are on disk at a time.
    """
    prefixed_sources = [
        source.selectExpr(
            "session", "aid", f"score AS {name}_score", f"rank AS {name}_rank"
        )
        for name, source in sources.items()
    ]
    with shuffle_cleanup(prefixed_sources[0].sparkSession):
        materialized_sources = [
            materialize_as_table(source) for source in prefixed_sources
        ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        materialized_sources,
    )
    candidates = repartition_if_large(
        unioned, ["session", "aid"], estimate_task_count(unioned)
    )
    return candidates.groupBy("session", "aid").agg(
        *(F.max(name).alias(name) for name in unioned.columns[2:])
    )


def with_features(
    candidates: DataFrame, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Add session history and item popularity features to each candidate.

    If ``history`` has a ``fold`` column, each session's minimum fold is included.
    """
    aggregates = features.session_aggregates(F.count("*"), F.countDistinct("aid"))
    fold_columns = ["fold"] if "fold" in history.columns else []
    session_stats = history.groupBy("session").agg(
        *aggregates, *(F.min(name).alias(name) for name in fold_columns)
    )
    session_columns = [*fold_columns, "session_length", "unique_aid", "duration"]
    item_counts = popularity.item_counts(events).withColumnRenamed(
        "n_events", "item_count"
    )
    candidates = materialize(candidates)
    with_item_counts = lookup_join(candidates, item_counts, ["aid"], "left")
    return (
        salted_join(
            with_item_counts,
            session_stats,
            ["session"],
            spread_by="aid",
            hot=find_hot_keys(candidates, ["session"]),
        )
        .join(features.session_item_counts(history), ["session", "aid"], "left")
        .fillna(0, [*ITEM_HISTORY_COUNTS, "item_count"])
        .select(
            *candidates.columns,
            *session_columns,
            *ITEM_HISTORY_COUNTS,
            "isin_0_last_rank",
            "item_count",
        )
    )


def with_sequence_features(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Add the session's time gaps and latest event types, and the time gaps around the item, to each candidate."""
    session_stats = features.session_gap_features(history).join(
        features.type_sequences(history), "session"
    )
    enriched = salted_join(
        candidates,
        session_stats,
        ["session"],
        spread_by="aid",
        hot=find_hot_keys(history, ["session"]),
    )
    return enriched.join(
        features.adjacent_gap_features(history), ["session", "aid"], "left"
    )


def with_labels(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a binary ``label_<objective>`` column per objective. No other column depends on the ground truth."""
    flags = {
        f"label_{name}": F.max((F.col("objective") == name).cast("int"))
        for name in OBJECTIVES
    }
    pivoted_labels = labels.groupBy("session", "aid").agg(
        *(flag.alias(name) for name, flag in flags.items())
    )
    return candidates.join(pivoted_labels, ["session", "aid"], "left").fillna(
        0, list(flags)
    )
