"""Top-``k`` columns per row of a sparse matrix product, without computing the full product.

A query is a weighted set of matrix rows, and an item's score is the weighted sum of its cells in those rows.
A best seller's row spans the whole catalogue and many queries contain one, so summing everything
would cost queries x catalogue. The threshold algorithm avoids that (Fagin, Lotem and Naor, PODS 2001):

1. Each query sums only the leading cells of its rows. No unread cell exceeds the last one read, so
   every item gets a partial score and an upper bound.
2. If the upper bound for unseen items is below the k-th partial score, they are all pruned. Unread cells
   are then looked up for the few candidates that could still reach the top k.
3. Otherwise, which requires unusually flat score distributions, the query is retried with whole strips. If
   it would need too many strips for one task, it falls back to a full distributed aggregation.

In approximate mode, a query stops after step 1 if its top partial scores are close enough to the top upper bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kernels import (
    Batches,
    lookup_indices,
    scale_lists,
    sum_by_id,
    flatten_lists,
)
from shoptrail.operators.blocks import map_records
from shoptrail.operators.ordering import ranking_order, top_k
from shoptrail.operators.skew import (
    HotKeys,
    find_hot_keys,
    repartition_if_large,
    lookup_join,
    max_group_rows,
    salted_join,
    bitmap_prefilter,
    skew_join,
    estimate_task_count,
)
from shoptrail.operators.sparse import to_cells
from shoptrail.runtime import run_concurrently, materialize, get_target_partition_count

# Approximate cost of reading one strip, in table rows.
_ROWS_PER_STRIP = 20

# Factor by which the number of strips read per row grows on each retry.
_DEEPENING = 8

# Cells read from each row on the first pass: the number per returned item, and the minimum.
_HEAD_CELLS_PER_ITEM, _LEAST_HEAD_CELLS = 5, 250

# Approximate number of terms summed per returned item, for a query that needs lookups.
_TERMS_PER_ITEM = 2


class _QueryStrip(NamedTuple):
    """A strip weighted for one query. On a row's last strip read, ``slack`` bounds any unread cell's contribution."""

    query: int
    row: int | str
    weight: int
    slack: int
    aids: np.ndarray
    terms: np.ndarray


def _iter_query_strips(batches: Batches) -> Iterator[_QueryStrip]:
    for batch in batches:
        (aids, offsets), (scores, _) = flatten_lists(batch["aids"]), flatten_lists(
            batch["scores"]
        )
        terms = scale_lists(scores, offsets, batch["weight"])
        scalars = (
            batch[name].to_pylist() for name in ("query", "row", "weight", "slack")
        )
        for *fields, start, end in zip(
            *scalars, offsets.tolist(), offsets[1:].tolist()
        ):
            yield _QueryStrip(*fields, aids[start:end], terms[start:end])


def _bound_scores(query_strips: list[_QueryStrip], k: int, error: float) -> tuple:
    """Return whether a query's unseen items are pruned, its error bound, candidates, partial scores and lookups.

    Candidates are sorted by descending score, so they are the final result if no lookups are needed.
    """
    aids, partial_scores = sum_by_id(
        (strip.aids, strip.terms) for strip in query_strips
    )
    threshold = np.partition(partial_scores, -k)[-k] if len(partial_scores) >= k else 0
    slack = sum(strip.slack for strip in query_strips)
    if error and threshold > 0:
        _, excess_scores = sum_by_id(
            (strip.aids, strip.terms - strip.slack) for strip in query_strips
        )
        top_indices = np.argsort(-partial_scores, kind="stable")[:k]
        error_bound = 1 - partial_scores[top_indices].sum(dtype=float) / (
            np.sort(excess_scores)[-k:].clip(0).sum(dtype=float) + k * slack
        )
        if error_bound <= error:
            return True, error_bound, aids[top_indices], partial_scores[top_indices], []
    threshold = max(1, threshold)
    if slack >= threshold:
        return False, 0.0, [], [], []

    can_reach_threshold = partial_scores + slack >= threshold
    aids, partial_scores = (
        aids[can_reach_threshold],
        partial_scores[can_reach_threshold],
    )
    unread_masks = [
        (strip, lookup_indices(np.sort(strip.aids), aids) < 0)
        for strip in query_strips
        if strip.slack
    ]
    upper_bounds = partial_scores + sum(
        strip.slack * is_unread for strip, is_unread in unread_masks
    )
    needs_lookup = (upper_bounds > partial_scores) & (upper_bounds >= threshold)
    order = np.argsort(-partial_scores, kind="stable")
    candidate_indices = order[(np.arange(len(order)) < k) | needs_lookup[order]]
    lookups = [
        (strip.row, strip.weight, aids[needs_lookup & is_unread])
        for strip, is_unread in unread_masks
    ]
    return (
        True,
        0.0,
        aids[candidate_indices],
        partial_scores[candidate_indices],
        lookups if needs_lookup.any() else [],
    )


def _split_leading_cells(strips: DataFrame, n_cells: int) -> DataFrame:
    """Split the first ``n_cells`` cells of each row into a separate strip."""

    def slice_strips(start: Column, length: Column, **overrides: Column) -> DataFrame:
        return strips.withColumns(
            {
                **{name: F.slice(name, start, length) for name in ("aids", "scores")},
                **overrides,
            }
        )

    strip, size = F.col("strip"), F.size("aids")
    leading_strips = slice_strips(
        F.lit(1), F.lit(n_cells), is_last=F.col("is_last") & (size <= n_cells)
    ).filter(strip == 0)
    return leading_strips.union(
        slice_strips(
            F.when(strip == 0, n_cells + 1).otherwise(1), size, strip=strip + 1
        ).filter(size > 0)
    )


def _read_leading_strips(
    queries: DataFrame, strips: DataFrame, depth: int, popular: HotKeys
) -> DataFrame:
    """Return the first ``depth`` strips of each query's rows, sorted by query within partitions that fit in memory."""
    is_truncated = (F.col("strip") == depth - 1) & ~F.col("is_last")
    slack = F.when(
        is_truncated, F.col("weight") * F.element_at("scores", -1)
    ).otherwise(0)
    leading_strips = strips.filter(F.col("strip") < depth).hint("merge")
    n_tasks = max(
        get_target_partition_count(queries.sparkSession),
        estimate_task_count(queries, _ROWS_PER_STRIP),
    )
    return (
        skew_join(
            queries,
            leading_strips,
            ["row"],
            spread_by="query",
            hot=popular,
            min_tasks=n_tasks,
        )
        .select("query", "row", "weight", slack.alias("slack"), "aids", "scores")
        .repartition(n_tasks, "query")
        .sortWithinPartitions("query")
    )


def _find_contenders(leading_strips: DataFrame, k: int, error: float) -> DataFrame:
    """Apply :func:`_bound_scores` to each query and record the number of strips it read."""

    def compute_query_bounds(batches: Batches) -> Iterator[tuple]:
        for query, group in groupby(_iter_query_strips(batches), attrgetter("query")):
            query_strips = list(group)
            yield query, len(query_strips), *_bound_scores(query_strips, k, error)

    schema = (
        "query bigint, n_strips bigint, is_bounded boolean, error double, aids array<bigint>, known array<bigint>, "
        f"lookups array<struct<row:{dict(leading_strips.dtypes)['row']},weight:bigint,wanted:array<bigint>>>"
    )
    return materialize(map_records(leading_strips, compute_query_bounds, schema))


def _read_until_bounded(
    queries: DataFrame, strips: DataFrame, popular: HotKeys, k: int, error: float
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the candidates with the ``depth`` that bounded them, and DataFrames of queries too large for one task."""
    can_retry = F.col("n_strips") * _DEEPENING * _ROWS_PER_STRIP <= max_group_rows(
        queries.sparkSession
    )
    candidate_dfs = []
    fallback_dfs = []
    pending_queries = queries
    depth = 1
    while True:
        candidates = _find_contenders(
            _read_leading_strips(pending_queries, strips, depth, popular), k, error
        )
        candidate_dfs.append(candidates.withColumn("depth", F.lit(depth)))
        unbounded = candidates.filter(~F.col("is_bounded"))
        n_retryable, n_fallback = unbounded.agg(
            F.count_if(can_retry), F.count_if(~can_retry)
        ).first()
        if n_fallback:
            fallback_dfs.append(
                queries.join(unbounded.filter(~can_retry), "query", "left_semi")
            )
        if not n_retryable:
            return reduce(DataFrame.union, candidate_dfs), fallback_dfs
        pending_queries = queries.join(
            unbounded.filter(can_retry), "query", "left_semi"
        )
        depth = depth * _DEEPENING


def _explode_known_scores(candidates: DataFrame) -> DataFrame:
    entries = candidates.select(
        "query", F.posexplode(F.arrays_zip("aids", "known")).alias("index", "entry")
    )
    return entries.selectExpr(
        "query", "entry.aids AS aid", "entry.known AS score", "index + 1L AS rank"
    )


def _looked_up_terms(candidates: DataFrame, strips: DataFrame) -> DataFrame:
    """Look up the unread cells that candidates need. These are few, so most others are filtered before the shuffle."""
    lookups = candidates.select("query", "depth", F.inline("lookups")).withColumn(
        "aid", F.explode("wanted")
    )
    cells = bitmap_prefilter(
        to_cells(strips.filter("strip > 0"), "strip"), lookups, ["row", "aid"]
    ).hint("merge")
    matched_cells = salted_join(lookups, cells, ["row", "aid"], spread_by="query")
    return matched_cells.filter("strip >= depth").selectExpr(
        "query", "aid", "weight * score AS score"
    )


def _all_terms(queries: DataFrame, strips: DataFrame, popular: HotKeys) -> DataFrame:
    query_strips = skew_join(
        queries, strips.hint("merge"), ["row"], spread_by="query", hot=popular
    )
    return to_cells(query_strips, "query", "weight").selectExpr(
        "query", "aid", "weight * score AS score"
    )


def _top_k_by_sum(terms: DataFrame, k: int) -> DataFrame:
    scores = (
        terms.groupBy("query", "aid")
        .agg(F.sum("score").alias("score"))
        .filter("score > 0")
    )
    return top_k(scores, ["query"], ranking_order(), k)


def top_k_inner_products(
    queries: DataFrame,
    strips: DataFrame,
    k: int,
    error: float = 0.0,
    mean_error: float = 0.02,
) -> DataFrame:
    """Return each query's top ``k`` items with a positive score, as ``query, aid, score, rank``.

    Args:
        queries: ``query, row, weight`` with positive integer weights, unique on ``query`` and ``row``.
        strips: The materialized matrix. A row with a negative cell must fit in one strip.
        k: Number of items to return per query.
        error: Per-query tolerance; 0 is exact. Otherwise the first pass reads half as much, scores may be partial,
            and every query's returned items total at least ``1 - error`` of the best possible total score.
        mean_error: Tolerance for the mean error over queries. If that cannot be guaranteed, it is enforced per query.
    """
    spark, queries = queries.sparkSession, materialize(queries)
    hot_queries, popular = run_concurrently(
        spark,
        lambda key: find_hot_keys(queries, [key], _ROWS_PER_STRIP),
        ["query", "row"],
    )
    strips = lookup_join(strips, queries.select("row").distinct(), ["row"], "left_semi")
    strips = _split_leading_cells(
        strips, max(_LEAST_HEAD_CELLS, _HEAD_CELLS_PER_ITEM * k) // (2 if error else 1)
    )

    find_candidates = partial(
        _read_until_bounded, queries.filter(~hot_queries.is_hot()), strips, popular, k
    )
    (candidates, fallback_dfs), is_resolved = (
        find_candidates(error),
        F.size("lookups") == 0,
    )
    if error:
        mean_error_bound, n_unresolved = (
            candidates.filter(F.size("aids") > 0)
            .agg(F.avg("error"), F.count_if(~is_resolved))
            .first()
        )
        if mean_error_bound and mean_error_bound > mean_error:
            candidates, fallback_dfs = find_candidates(mean_error)
        elif not (n_unresolved or fallback_dfs or hot_queries):
            return _explode_known_scores(candidates)
    full_scan_dfs = (
        [*fallback_dfs, queries.filter(hot_queries.is_hot())]
        if hot_queries
        else fallback_dfs
    )

    terms = (
        _explode_known_scores(candidates.filter(~is_resolved))
        .drop("rank")
        .union(_looked_up_terms(candidates, strips))
    )
    # A query's candidates came from a single task, so one shuffle by query serves both the aggregation and the ranking.
    terms = repartition_if_large(
        terms,
        ["query"],
        estimate_task_count(candidates.filter(~is_resolved), _TERMS_PER_ITEM * k),
    )
    top_items = _explode_known_scores(candidates.filter(is_resolved)).union(
        _top_k_by_sum(terms, k)
    )
    if not full_scan_dfs:
        return top_items
    return top_items.union(
        _top_k_by_sum(
            _all_terms(reduce(DataFrame.union, full_scan_dfs), strips, popular), k
        )
    )
