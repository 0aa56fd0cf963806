"""Type-weighted item co-visitation: matrix construction, incremental updates and retrieval.

Each pair of events in a session, on items x and y, adds the product of their type weights to ``M[x, y]`` and
``M[y, x]``. The pairs are never generated explicitly. If ``weight`` is the sum of a session's event weights for an
item and ``squares`` is the sum of their squares, the session's contribution to row x is::

    weight(x) * (the session's item weight vector),  minus squares(x) on the diagonal

Each item in a session therefore emits that vector, and the vectors are summed per row (the "stripes"
pattern of Lin and Dyer, 2010). Events whose type has no weight are excluded.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.functions.events import is_objective, type_weight
from shoptrail.operators import sparse
from shoptrail.operators.ordering import top_k
from shoptrail.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    max_group_rows,
    salted_join,
    bitmap_prefilter,
    skew_join,
    estimate_task_count,
)
from shoptrail.operators.top_products import top_k_inner_products
from shoptrail.runtime import (
    run_concurrently,
    materialize,
    materialize_as_table,
    get_target_partition_count,
)
from shoptrail.sources.tables import create_empty_table, read_output, write_output

log = logging.getLogger(__name__)

# Each factored session adds a matrix row to most queries. Wide sessions beyond this limit are expanded in tiles.
MAX_FACTORED_SESSIONS = 16

# A session's cost is quadratic in its item count, so it counts as wide at 1/100 of the usual hot key threshold.
_WIDE_SESSION_FACTOR = 100

# An item with its session's arrays attached uses about as much memory as this many table rows.
_ROWS_PER_TERM = 4


def session_item_weights(events: DataFrame) -> DataFrame:
    """Aggregate the events whose type is an objective into ``session, aid, weight, squares``."""
    weight = type_weight()
    return (
        events.filter(is_objective())
        .groupBy("session", "aid")
        .agg(F.sum(weight).alias("weight"), F.sum(weight * weight).alias("squares"))
    )


def log_unweighted_events(events: DataFrame) -> int:
    """Count and log the events excluded from co-visitation because their type has no weight."""
    n_excluded = events.filter(~is_objective()).count()
    log.log(
        logging.WARNING if n_excluded else logging.INFO,
        "%d events are left out for their type",
        n_excluded,
    )
    return n_excluded


def history_counts(history: DataFrame) -> DataFrame:
    """Count events of any type per session and item, as ``session, aid, n_events``."""
    return history.groupBy("session", "aid").agg(F.count("*").alias("n_events"))


def _find_skewed_keys(items: DataFrame) -> list[HotKeys]:
    """Find wide sessions (those with very many items) and hot items (those in very many sessions)."""
    fan_outs = {"session": _WIDE_SESSION_FACTOR, "aid": 1}
    return run_concurrently(
        items.sparkSession,
        lambda key: find_hot_keys(items, [key], fan_outs[key]),
        fan_outs,
    )


def _split_into_tiles(items: DataFrame, list_aggs: Mapping[str, Column]) -> DataFrame:
    """Partition each session's item-item matrix into ``n_tiles`` by ``n_tiles`` tiles distributed across tasks."""
    n_tiles = F.col("n_tiles")
    tile_key = ["session", "row_tile", "column_tile"]
    item_tile = F.pmod(F.xxhash64("aid"), n_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    column_tiles = items.groupBy("session", "n_tiles", item_tile.alias("column_tile"))
    column_tiles = column_tiles.agg(
        *(agg.alias(name) for name, agg in list_aggs.items())
    ).withColumn("row_tile", all_tiles)
    row_tiles = items.withColumn("row_tile", item_tile).withColumn(
        "column_tile", all_tiles
    )
    return row_tiles.repartition(
        get_target_partition_count(items.sparkSession), *tile_key
    ).join(column_tiles.hint("merge"), tile_key)


def _with_session_lists(
    items: DataFrame, has_wide_sessions: bool, min_tasks: int, **columns: Column
) -> DataFrame:
    """Add parallel arrays of ``columns``, collected over the whole session, to each item. Nulls are skipped.

    For wide sessions, the arrays are split across several rows to bound their length.
    """
    spark = items.sparkSession
    list_aggs = {name: F.collect_list(column) for name, column in columns.items()}

    def collect_over_session(df: DataFrame) -> DataFrame:
        window_columns = {
            name: agg.over(Window.partitionBy("session"))
            for name, agg in list_aggs.items()
        }
        return df.repartition(
            max(min_tasks, get_target_partition_count(spark)), "session"
        ).withColumns(window_columns)

    if not has_wide_sessions:
        return collect_over_session(items)
    n_tiles = F.ceil(
        F.count("*") / math.ceil(max_group_rows(spark) / _WIDE_SESSION_FACTOR)
    )
    wide_sessions = (
        items.groupBy("session").agg(n_tiles.alias("n_tiles")).filter("n_tiles > 1")
    )
    with_tile_counts = lookup_join(items, wide_sessions, ["session"], "left")
    tiled = _split_into_tiles(
        with_tile_counts.filter("n_tiles IS NOT NULL"), list_aggs
    ).select(*items.columns, *list_aggs)
    return collect_over_session(
        with_tile_counts.filter("n_tiles IS NULL").drop("n_tiles")
    ).unionByName(tiled)


def _build_matrix_terms(
    items: DataFrame, wide_sessions: HotKeys, n_tasks: int
) -> DataFrame:
    terms = _with_session_lists(
        items, bool(wide_sessions), n_tasks, aids=F.col("aid"), values=F.col("weight")
    )
    return terms.selectExpr(
        "session", "aid AS row", "weight", "-squares AS diagonal", "aids", "values"
    )


def _build_strips(
    items: DataFrame, wide_sessions: HotKeys, hot_items: HotKeys
) -> DataFrame:
    n_tasks = estimate_task_count(items, _ROWS_PER_TERM)
    return sparse.sum_rows(
        _build_matrix_terms(items, wide_sessions, n_tasks).drop("session"),
        hot_items.on("row"),
        n_tasks,
    )


def _materialize_strips(
    items: DataFrame, wide_sessions: HotKeys, hot_items: HotKeys, history: DataFrame
) -> DataFrame:
    """Materialize the full matrix rows of the items in ``history``, plus a few prefilter false positives."""
    n_tasks = estimate_task_count(items, _ROWS_PER_TERM)
    required_rows = history.select(
        F.col("aid").try_cast(items.schema["aid"].dataType).alias("row")
    )
    terms = bitmap_prefilter(
        _build_matrix_terms(items, wide_sessions, n_tasks), required_rows, ["row"]
    )
    return sparse.materialize_row_sums(
        terms, hot_items.on("row"), n_tasks, spread_by="session"
    )


def _strips_to_matrix(strips: DataFrame) -> DataFrame:
    return sparse.to_cells(strips).toDF("aid_x", "aid_y", "score")


def covisitation_matrix(events: DataFrame) -> DataFrame:
    """Return ``aid_x, aid_y, score`` for every non-zero cell, with no time window or session length limit."""
    items = materialize(session_item_weights(events))
    return _strips_to_matrix(_build_strips(items, *_find_skewed_keys(items)))


def matrix_increments(existing_weights: DataFrame, new_weights: DataFrame) -> DataFrame:
    """Compute the matrix delta for new events, including their pairs with earlier events in the same session.

    Both arguments come from :func:`session_item_weights`; ``existing_weights`` need only cover sessions with new events.
    Row x increases by ``added(x) * all + before(x) * added``, so pairs of earlier events are not recomputed.
    """
    items = materialize(
        new_weights.selectExpr(
            "session", "aid", "0 AS before", "weight AS added", "squares"
        )
        .union(existing_weights.selectExpr("session", "aid", "weight", "0", "0"))
        .groupBy("session", "aid")
        .agg(*(F.sum(name).alias(name) for name in ("before", "added", "squares")))
    )
    wide_sessions, hot_items = _find_skewed_keys(items)
    is_new = F.col("added") > 0
    n_tasks = estimate_task_count(items, _ROWS_PER_TERM)
    items_with_lists = _with_session_lists(
        items,
        bool(wide_sessions),
        n_tasks,
        all_aids=F.col("aid"),
        all_values=F.col("before") + F.col("added"),
        new_aids=F.when(is_new, F.col("aid")),
        new_values=F.when(is_new, F.col("added")),
    )
    stack_expr = "stack(2, added, -squares, all_aids, all_values, before, 0L, new_aids, new_values)"
    terms = items_with_lists.selectExpr(
        "aid AS row", f"{stack_expr} AS (weight, diagonal, aids, values)"
    ).filter("weight > 0")
    return _strips_to_matrix(sparse.sum_rows(terms, hot_items.on("row"), n_tasks))


def _union_with_key_prefix(**tables: DataFrame) -> DataFrame:
    """Union tables, prefixing each ``row`` key with its table's name to avoid key collisions."""
    prefixed = (
        df.withColumn("row", F.format_string(f"{prefix}:%d", "row"))
        for prefix, df in tables.items()
    )
    return reduce(DataFrame.unionByName, prefixed)


@dataclass(frozen=True)
class CovisitationModel:
    """A co-visitation matrix laid out for exact retrieval.

    A bot session with d items contributes to d * d cells. That contribution is the outer product of its
    item weights, so the widest sessions are stored in factored form as those weights and never expanded.

    Attributes:
        strips: The matrix over all non-factored sessions; see :mod:`shoptrail.operators.sparse`.
        factors: :func:`session_item_weights` of the widest sessions; ``None`` if no session is wide.
        is_stored: Whether the strips are already materialized, so retrieval need not write them again.
    """

    strips: DataFrame
    factors: DataFrame | None = None
    is_stored: bool = False

    @classmethod
    def fit(
        cls, events: DataFrame, for_history: DataFrame | None = None
    ) -> CovisitationModel:
        """Fit a co-visitation model on an event log.

        A history only reads the matrix rows of its own items. With ``for_history``, those rows are computed over the
        full log and most others are skipped, so the model is exact for those histories but not valid for any others.
        """
        items = materialize_as_table(session_item_weights(events))
        wide_sessions, hot_items = _find_skewed_keys(items)
        factored_sessions, wide_sessions = wide_sessions.split_off(
            MAX_FACTORED_SESSIONS
        )
        unfactored_items = items.filter(~factored_sessions.is_hot())
        factors = (
            items.filter(factored_sessions.is_hot()) if factored_sessions else None
        )
        if for_history is None:
            return cls(
                _build_strips(unfactored_items, wide_sessions, hot_items), factors
            )
        return cls(
            _materialize_strips(
                unfactored_items, wide_sessions, hot_items, for_history
            ),
            factors,
            is_stored=True,
        )

    @classmethod
    def from_matrix(cls, matrix: DataFrame) -> CovisitationModel:
        """Build a model from a stored matrix of ``aid_x, aid_y, score``."""
        terms = matrix.selectExpr(
            "aid_x AS row",
            "1L AS weight",
            "0L AS diagonal",
            "array(aid_y) AS aids",
            "array(score) AS values",
        )
        return cls(sparse.sum_rows(terms, find_hot_keys(terms, ["row"])))

    def materialized(self) -> CovisitationModel:
        """Return an equivalent model with its strips materialized for reuse."""
        return (
            self
            if self.is_stored
            else CovisitationModel(
                materialize(self.strips), self.factors, is_stored=True
            )
        )

    def save(self, model_dir: str) -> None:
        """Write the model as two Parquet tables, which are enough to serve it without the event log."""
        empty_factors = create_empty_table(
            self.strips.sparkSession, StructType.fromDDL(schemas.SESSION_ITEM_WEIGHTS)
        )
        write_output(self.strips, model_dir, "strips")
        write_output(
            empty_factors if self.factors is None else self.factors,
            model_dir,
            "factors",
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> CovisitationModel:
        """Load a saved model."""
        factors = read_output(spark, model_dir, "factors", schemas.SESSION_ITEM_WEIGHTS)
        strips = read_output(spark, model_dir, "strips", sparse.STRIPS)
        return cls(strips, None if factors.isEmpty() else factors, is_stored=True)

    @cached_property
    def _rows(self) -> DataFrame:
        """The matrix rows that queries read, computed on first access.

        Each factored session adds one row. Its outer product would pair events with themselves, so each of its
        items also gets a correction row with a single negative cell that cancels those self-pairs.
        """
        if self.factors is None:
            return self.materialized().strips
        session_rows = sparse.pack_long_rows(
            self.factors.selectExpr("session AS row", "aid", "weight AS score")
        )
        corrections = self.factors.groupBy("aid").agg(F.sum("squares").alias("squares"))
        corrections = corrections.selectExpr(
            "aid AS row",
            "0L AS strip",
            "array(aid) AS aids",
            "array(-squares) AS scores",
            "true AS is_last",
        )
        return materialize(
            _union_with_key_prefix(
                item=self.strips, session=session_rows, squares=corrections
            )
        )

    def _queries(self, counts: DataFrame) -> DataFrame:
        """Build each history's query vector: its items' rows, plus each factored session weighted by its overlap."""
        items = counts.selectExpr(
            "session AS query", "aid AS row", "n_events AS weight"
        )
        if self.factors is None:
            return items
        factors = self.factors.selectExpr("session", "aid AS row", "weight AS factor")
        shared_items = salted_join(items, factors, ["row"], spread_by="query")
        by_query_session = shared_items.groupBy("query", F.col("session").alias("row"))
        overlaps = by_query_session.agg(
            F.sum(F.col("weight") * F.col("factor")).alias("weight")
        )
        return _union_with_key_prefix(item=items, session=overlaps, squares=items)

    def recommend(
        self, history: DataFrame, k: int = 50, error: float = 0.0
    ) -> DataFrame:
        """Return the ``k`` items most co-visited with each session's events, as ``session, aid, score, rank``.

        An item's score is the sum of its cells with the item of every history event. Items already in the history
        remain eligible. The result is exact unless an ``error`` tolerance is set; see :func:`top_k_inner_products`.
        """
        return self.recommend_from_counts(history_counts(history), k, error)

    def recommend_from_counts(
        self, counts: DataFrame, k: int = 50, error: float = 0.0
    ) -> DataFrame:
        """Like :meth:`recommend`, but for histories already aggregated by :func:`history_counts`."""
        return top_k_inner_products(
            self._queries(counts), self._rows, k, error
        ).withColumnRenamed("query", "session")

    def score(self, history: DataFrame, candidates: DataFrame) -> DataFrame:
        """Score candidates from another source as :meth:`recommend` would, returning ``session, aid, score``.

        Expects a bounded number of distinct candidates per session. Candidates with no co-visitation score 0.
        """
        queries = materialize(self._queries(history_counts(history)))
        candidates = materialize(candidates)
        query_candidates = candidates.selectExpr("session AS query", "aid")
        long_queries = find_hot_keys(queries, ["query"], _WIDE_SESSION_FACTOR)
        required_cells = skew_join(
            queries, query_candidates, ["query"], spread_by="row", hot=long_queries
        )
        # Salt the join: every history containing a popular item looks up the same few cells of its row.
        matched_cells = salted_join(
            required_cells,
            sparse.to_cells(self._rows).hint("merge"),
            ["row", "aid"],
            spread_by="query",
        )
        terms = matched_cells.selectExpr("query", "aid", "weight * score AS score")
        scores = (
            terms.union(query_candidates.withColumn("score", F.lit(0)))
            .groupBy("query", "aid")
            .sum("score")
        )
        return scores.toDF("session", "aid", "score")

    def neighbors(self, k: int = 20) -> DataFrame:
        """Return each item's top ``k`` neighbors, excluding itself, as ``aid_x, aid_y, score, rank``."""
        if self.factors is None and k < sparse.max_strip_length(
            self.strips.sparkSession
        ):
            # Fast path: the top neighbors are at the start of each row's first strip.
            top_cells = F.arrays_zip(
                *(F.slice(name, 1, k + 1).alias(name) for name in ("aids", "scores"))
            )
            off_diagonal = F.slice(
                F.filter(top_cells, lambda cell: cell["aids"] != F.col("row")), 1, k
            )
            cells = self.strips.filter("strip = 0").select(
                "row", F.posexplode(off_diagonal).alias("index", "cell")
            )
            return cells.selectExpr(
                "row AS aid_x",
                "cell.aids AS aid_y",
                "cell.scores AS score",
                "index + 1L AS rank",
            )
        model = self.materialized()
        items = model.strips.select("row")
        if self.factors is not None:
            items = items.union(self.factors.select("aid"))
        single_item_histories = items.distinct().selectExpr(
            "row AS session", "row AS aid", "1L AS n_events"
        )
        off_diagonal = model.recommend_from_counts(single_item_histories, k + 1).filter(
            "session != aid"
        )
        return top_k(off_diagonal, ["session"], ["rank"], k).toDF(
            "aid_x", "aid_y", "score", "rank"
        )
