"""Ground-truth labels and Recall@k evaluation.

For each objective, Recall@k is the number of labels found in their session's predictions, divided by the
number of possible hits (at most k per session). A labelled session without predictions scores no hits. The
``overall`` metric is the mean over the objectives that have labels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    OBJECTIVES,
    explode_objectives,
    is_objective,
    is_type,
    utc_day,
)
from shoptrail.operators import popularity
from shoptrail.operators.candidates import build_candidate_pool
from shoptrail.operators.profiling import session_lengths
from shoptrail.operators.skew import lookup_join, aggregate_by_key
from shoptrail.runtime import materialize

OVERALL = "overall"
EQUAL_WEIGHTS = dict.fromkeys(OBJECTIVES, 1.0)


def ground_truth_labels(
    truth: DataFrame, group_by: Sequence[str] = (), all_clicks: bool = False
) -> DataFrame:
    """Return each session's next click and its distinct carted and ordered items, as ``session, objective, aid``.

    With ``all_clicks``, every clicked item is a label. With ``group_by``, labels are computed separately per group.
    """
    keys = [*group_by, "session"]
    if all_clicks:
        return (
            truth.filter(is_objective())
            .select(*keys, F.col("type").alias("objective"), "aid")
            .distinct()
        )
    next_click = F.min(F.struct("ts", "seq", "aid"))["aid"].alias("aid")
    click_labels = (
        truth.filter(is_type("clicks")).groupBy(*keys, "type").agg(next_click)
    )
    cart_order_labels = (
        truth.filter(F.col("type").isin("carts", "orders"))
        .select(*keys, "type", "aid")
        .distinct()
    )
    return click_labels.unionByName(cart_order_labels).withColumnRenamed(
        "type", "objective"
    )


def _possible_hits(
    labels: DataFrame, k: int, group_by: Sequence[str] = ()
) -> DataFrame:
    per_session = labels.groupBy(*group_by, "objective", "session").count()
    return per_session.groupBy(*group_by, "objective").agg(
        F.sum(F.least("count", F.lit(k))).alias("possible")
    )


def _count_session_list_hits(
    predictions: DataFrame, labels: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Count hits for per-session prediction lists."""
    hit_count = F.count_if(F.array_contains("aids", F.col("aid")))
    return (
        labels.join(predictions, ["session", "objective"])
        .groupBy(*group_by, "objective")
        .agg(hit_count.alias("hits"))
    )


def _count_shared_list_hits(
    top_items: DataFrame,
    labels: DataFrame,
    join_keys: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Count hits for lists shared by all sessions. Labels are pre-aggregated per item to avoid join skew."""
    label_counts = labels.groupBy(*join_keys).count()
    return (
        label_counts.join(top_items, list(join_keys))
        .groupBy(*group_by, "objective")
        .agg(F.sum("count").alias("hits"))
    )


def _compute_recall(possible_hits: DataFrame, hits: DataFrame) -> DataFrame:
    keys = [name for name in possible_hits.columns if name != "possible"]
    counts = possible_hits.join(hits, keys, "left").fillna(0, ["hits", "possible"])
    return counts.select(
        *keys, "hits", "possible", F.try_divide("hits", "possible").alias("recall")
    )


def _build_recall_report(
    runs: DataFrame,
    hits: DataFrame,
    labels: DataFrame,
    k: int,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
) -> DataFrame:
    """Return four rows per run, one per objective plus ``overall``, even if there are no hits or labels."""
    grid = runs.withColumn("objective", explode_objectives())
    possible_hits = grid.join(
        F.broadcast(_possible_hits(labels, k)), "objective", "left"
    )
    objective = F.col("objective")
    recall = F.col("recall")
    objective_weight = F.coalesce(
        *(F.when(objective == name, float(weights[name])) for name in OBJECTIVES)
    )
    weight = (
        F.when(recall.isNull(), 0)
        .when(F.col("line") == OVERALL, objective_weight)
        .otherwise(1)
    )
    return (
        _compute_recall(possible_hits, hits)
        .withColumn("line", F.explode(F.array(objective, F.lit(OVERALL))))
        .groupBy(*runs.columns, "line")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("possible").alias("possible"),
            F.try_divide(F.sum(weight * recall), F.sum(weight)).alias("recall"),
        )
        .withColumnRenamed("line", "objective")
    )


def recall_at_k(
    predictions: DataFrame,
    labels: DataFrame,
    k: int = 20,
    runs: DataFrame | None = None,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
) -> DataFrame:
    """Compute ``objective, hits, possible, recall`` for prediction lists; ``weights`` apply to the overall mean.

    If given, ``runs`` holds the distinct values of some columns of ``predictions``, and each run is scored separately.
    """
    if runs is None:
        runs = predictions.sparkSession.range(1, numPartitions=1).drop("id")
    top_predictions = predictions.withColumn("aids", F.slice("aids", 1, k))
    return _build_recall_report(
        runs,
        _count_session_list_hits(top_predictions, labels, runs.columns),
        labels,
        k,
        weights,
    )


def recall_by_history_length(
    predictions: DataFrame,
    runs: DataFrame,
    history: DataFrame,
    labels: DataFrame,
    k: int = 20,
) -> DataFrame:
    """Compute recall per run, objective and ``length_band`` (history length rounded down to a power of two, or 0)."""
    length_band = F.expr("shiftleft(1L, length(bin(n_events)) - 1)")
    session_bands = session_lengths(history).select(
        "session", length_band.alias("length_band")
    )
    banded_labels = materialize(
        lookup_join(labels, session_bands, ["session"], "left").fillna(
            0, ["length_band"]
        )
    )
    # Safe to broadcast: there are at most 64 bands per objective.
    possible_hits = F.broadcast(_possible_hits(banded_labels, k, ["length_band"]))
    grid = runs.withColumn("objective", explode_objectives()).join(
        possible_hits, "objective"
    )
    hits = _count_session_list_hits(
        predictions, banded_labels, [*runs.columns, "length_band"]
    )
    return _compute_recall(
        grid.select(*runs.columns, "objective", "length_band", "possible"), hits
    )


def half_life_sweep(
    events: DataFrame,
    labels: DataFrame,
    half_life_days: Sequence[int] = (0, 1, 3, 7, 14),
    k: int = 20,
) -> DataFrame:
    """Compute the popularity baseline's recall for each half-life. A half-life of 0 disables time decay."""
    half_lives = F.explode(F.lit(list(half_life_days))).alias("half_life_days")
    top_items = popularity.top_items_by_half_life(events, half_life_days, k)
    hits = _count_shared_list_hits(
        top_items, labels, ["objective", "aid"], ["half_life_days"]
    )
    return _build_recall_report(
        events.sparkSession.range(1, numPartitions=1).select(half_lives),
        hits,
        labels,
        k,
    )


def popularity_backtest(
    events: DataFrame, training_days: int = 7, k: int = 20
) -> DataFrame:
    """Compute the popularity baseline's recall for each day, training on the preceding ``training_days`` days."""
    events_with_day = events.withColumn("day", utc_day())
    labels = materialize(
        aggregate_by_key(
            events_with_day,
            ["day", "session"],
            lambda df: ground_truth_labels(df, ["day"]),
        )
    )
    top_items = popularity.top_items_by_day(events, training_days, k)
    hits = _count_shared_list_hits(
        top_items, labels, ["day", "objective", "aid"], ["day"]
    )
    return _compute_recall(_possible_hits(labels, k, ["day"]), hits)


def hit_rate_by_depth(
    sources: Mapping[str, DataFrame], truth: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Compute ``source, k, targets, hits, hit_rate`` for each candidate source and for their union, ``pool``.

    Targets are the distinct session-item pairs in ``truth``, of any event type. They are pooled with the
    candidates as an extra source, which avoids sorting the candidates for a join.
    """
    valid_sources = {
        name: source.dropna(subset=["session", "aid"])
        for name, source in sources.items()
    }
    targets = truth.selectExpr("session", "aid", "0 AS score", "0 AS rank")
    target_ranks = build_candidate_pool({**valid_sources, "_target": targets}).filter(
        "_target_rank IS NOT NULL"
    )
    rank_by_source = {source: F.col(f"{source}_rank") for source in sources}
    rank_by_source["pool"] = F.array_min(F.array(*rank_by_source.values()))
    metric_structs = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(depth).alias("k"),
            F.count("*").alias("targets"),
            F.count_if(rank <= depth).alias("hits"),
        )
        for source, rank in rank_by_source.items()
        for depth in depths
    ]
    counts = target_ranks.agg(F.array(*metric_structs).alias("rows")).select(
        F.inline("rows")
    )
    return counts.withColumn("hit_rate", F.try_divide("hits", "targets"))
