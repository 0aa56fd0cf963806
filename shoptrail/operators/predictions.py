"""Parse prediction lists from submissions, and validate, pad, blend and compare them.

A *lists* DataFrame has one row per ``objective`` and ``session`` (and ``run_name``, if there are several
submissions) with the array ``aids`` in rank order. A list never contains more than k ids.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import OBJECTIVES, explode_objectives, is_objective
from shoptrail.functions.id_lists import (
    collect_ranked,
    count_tokens,
    first_k_distinct,
    format_ids,
    or_empty,
    parse_ids,
)
from shoptrail.operators.ordering import SCORE_DECIMALS, ranking_order, top_k
from shoptrail.operators.splits import distinct_sessions
from shoptrail.runtime import (
    materialize,
    get_target_partition_count,
    repartition_small_scan,
)

# The standard constant for reciprocal rank fusion (Cormack, Clarke and Buettcher, SIGIR 2009).
RRF_RANK_OFFSET = 60

_RUNS_PER_BUCKET = 1000


def distinct_run_names(submissions: DataFrame) -> DataFrame:
    """Return the distinct run names, including runs with no valid rows."""
    return submissions.select("run_name").distinct()


def count_invalid_rows(submissions: DataFrame) -> int:
    """Count the submission rows with a null session or an invalid objective."""
    return submissions.filter(
        F.col("session").isNull() | ~is_objective("session_type")
    ).count()


def parse_submission_lists(submissions: DataFrame, k: int = 20) -> DataFrame:
    """Parse submission rows into lists, keeping the first ``k`` distinct ids from the last line for each key."""
    valid_rows = submissions.filter(
        F.col("session").isNotNull() & is_objective("session_type")
    )
    latest = top_k(
        valid_rows, ["session", "session_type", "run_name"], [F.desc("line_no")], 1
    )
    aids = first_k_distinct(k, parse_ids(F.col("candidates")))
    return latest.select(
        "run_name",
        F.col("session_type").alias("objective"),
        "session",
        aids.alias("aids"),
    )


def to_lists(
    ranking: DataFrame, keys: Sequence[str] = ("objective", "session")
) -> DataFrame:
    """Aggregate the rows of a top-k ranking into one list per key."""
    return ranking.groupBy(*keys).agg(collect_ranked().alias("aids"))


def to_shared_lists(ranking: DataFrame) -> DataFrame:
    """Aggregate each session's ranking into one list and replicate it for every objective."""
    return to_lists(ranking, ["session"]).withColumn("objective", explode_objectives())


def to_ranking(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per entry, with ``aid`` and a 1-based ``rank``."""
    keys = [name for name in lists.columns if name != "aids"]
    entries = lists.select(*keys, F.posexplode("aids").alias("index", "aid"))
    return entries.selectExpr(*keys, "aid", "index + 1L AS rank")


def to_submission(lists: DataFrame) -> DataFrame:
    """Format lists as the rows of a submission file."""
    return lists.select(
        F.col("objective").alias("session_type"),
        "session",
        format_ids(F.col("aids")).alias("candidates"),
    )


def required_submission_keys(sessions: DataFrame) -> DataFrame:
    """Return the keys that a submission must cover: every combination of ``session`` and ``objective``."""
    partitioned = distinct_sessions(sessions).repartition(
        get_target_partition_count(sessions.sparkSession), "session"
    )
    return partitioned.withColumn("objective", explode_objectives())


def cross_join_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``runs``, broadcasting the runs if there are few and joining on hash buckets otherwise."""
    n_buckets = max(1, math.ceil(runs.count() / _RUNS_PER_BUCKET))
    bucketed_runs = runs.withColumn(
        "slot", F.pmod(F.hash("run_name"), F.lit(n_buckets))
    )
    replicated = df.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return replicated.join(
        F.broadcast(bucketed_runs) if n_buckets == 1 else bucketed_runs, "slot"
    ).drop("slot")


def fill_with_popular(
    required_keys: DataFrame, lists: DataFrame | None, popular: DataFrame, k: int = 20
) -> DataFrame:
    """Return one list per required key: its predicted ids, if any, padded with popular items up to ``k``.

    ``popular`` is a top-k ranking per objective, so it is small enough to broadcast. The result also includes
    ``n_own``, the number of leading ids that came from ``lists``.
    """
    if lists is None:
        predictions = required_keys.withColumn(
            "aids", F.lit(None).cast("array<bigint>")
        )
    else:
        predictions = required_keys.join(lists, required_keys.columns, "left")
    fallback_lists = to_lists(popular, ["objective"]).withColumnRenamed(
        "aids", "filler"
    )
    return predictions.join(F.broadcast(fallback_lists), "objective", "left").select(
        *required_keys.columns,
        first_k_distinct(k, F.col("aids"), F.col("filler")).alias("aids"),
        F.size(or_empty(F.col("aids"))).alias("n_own"),
    )


def reciprocal_rank_fusion(
    lists: DataFrame, k: int = 20, group_by: Sequence[str] = ()
) -> DataFrame:
    """Blend the runs' lists with reciprocal rank fusion, returning ``objective, session, aid, score, n_runs, rank``.

    Lists are shuffled before they are exploded; each key has one short list per run. If ``group_by`` is given,
    they are fused separately for each value of those columns.
    """
    keys = [*group_by, "objective", "session"]
    scores = (
        to_ranking(
            lists.repartition(get_target_partition_count(lists.sparkSession), *keys)
        )
        .groupBy(*keys, "aid")
        .agg(
            F.sum(1 / (RRF_RANK_OFFSET + F.col("rank"))).alias("score"),
            F.count("*").alias("n_runs"),
        )
    )
    return top_k(scores, keys, ranking_order(decimals=SCORE_DECIMALS), k)


def compute_run_overlap(lists: DataFrame) -> DataFrame:
    """Compute the pairwise overlap between runs per objective, over sessions where both lists are non-empty."""
    non_empty = materialize(lists).filter(F.size("aids") > 0)
    left = non_empty.selectExpr(
        "objective", "session", "run_name AS run_a", "aids AS aids_a"
    )
    right = non_empty.selectExpr(
        "objective", "session", "run_name AS run_b", "aids AS aids_b"
    )
    n_shared = F.col("shared")
    return (
        left.join(right, ["objective", "session"])
        .filter(F.col("run_a") < F.col("run_b"))
        .withColumn("shared", F.size(F.array_intersect("aids_a", "aids_b")))
        .groupBy("run_a", "run_b", "objective")
        .agg(
            F.count("*").alias("n_sessions"),
            F.sum(n_shared).alias("shared_ids"),
            F.avg(n_shared / (F.size("aids_a") + F.size("aids_b") - n_shared)).alias(
                "mean_jaccard"
            ),
        )
    )


def count_format_issues(
    submissions: DataFrame, sessions: DataFrame, k: int = 20
) -> DataFrame:
    """Return ``run_name, issue, n``, counting each run's format violations and missing keys for ``sessions``."""
    known_sessions = distinct_sessions(sessions)
    n_tokens, ids = F.col("n_tokens"), F.col("ids")
    list_issues = {
        "too_long": n_tokens > k,
        "bad_token": n_tokens > F.size(ids),
        "repeated_id": F.size(ids) > F.size(F.array_distinct(ids)),
    }
    objective = F.when(is_objective("session_type"), F.col("session_type"))
    key_counts = (
        repartition_small_scan(submissions)
        .withColumns(
            {
                "n_tokens": count_tokens(F.col("candidates")),
                "ids": parse_ids(F.col("candidates")),
            }
        )
        .groupBy("run_name", objective.alias("objective"), "session")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(c).alias(name) for name, c in list_issues.items()),
        )
        .join(known_sessions.withColumn("known", F.lit(True)), "session", "left")
    )
    n_rows = F.col("n_rows")
    is_required = F.col("objective").isNotNull() & F.col("known").isNotNull()
    totals = {
        "bad_type": F.sum(F.when(F.col("objective").isNull(), n_rows).otherwise(0)),
        "unknown_session": F.sum(F.when(F.col("known").isNull(), n_rows).otherwise(0)),
        "repeated_key": F.sum(F.when(is_required, n_rows - 1).otherwise(0)),
        "missing_key": len(OBJECTIVES) * known_sessions.count()
        - F.count_if(is_required),
        **{name: F.sum(name) for name in list_issues},
    }
    run_totals = key_counts.groupBy("run_name").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return run_totals.unpivot("run_name", list(totals), "issue", "n")
