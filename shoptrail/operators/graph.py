"""Graph algorithms over items: PageRank and connected components."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.blocks import hash_to_block, map_blocks
from shoptrail.operators.skew import (
    find_hot_keys,
    max_group_rows,
    salted_join,
    with_group_totals,
)
from shoptrail.runtime import (
    materialize,
    materialize_as_table,
    get_target_partition_count,
)

_STEPS_PER_CHECKPOINT = 2
_NODE_KEY = ("is_hub", "aid")


def _build_edges_with_hub(
    nodes: DataFrame, edges: DataFrame, n_nodes: int
) -> tuple[DataFrame, float]:
    """Return edges with transition probabilities (``share``), including hub edges, and the dangling node fraction.

    Any score sent to a dangling node is also sent to a virtual hub, so the hub always holds the total dangling
    mass and redistributes it uniformly. This avoids a global aggregation in each iteration.
    """
    weighted = with_group_totals(
        edges, find_hot_keys(edges, ["aid_x"]), total=F.sum("score")
    )
    direct = weighted.selectExpr(
        "false AS is_hub", "aid_x AS aid", "aid_y AS target", "score / total AS share"
    )
    from_hub = nodes.select(F.lit(True), F.lit(0), "aid", F.lit(1 / n_nodes))
    links = direct.union(from_hub).withColumn("to_hub", F.lit(False))
    dangling_nodes = materialize(
        nodes.join(edges.selectExpr("aid_x AS aid").distinct(), "aid", "left_anti")
    )
    hot_targets = find_hot_keys(edges, ["aid_y"]).on("target")
    to_hub = (
        salted_join(
            links,
            dangling_nodes.toDF("target"),
            ["target"],
            spread_by="aid",
            hot=hot_targets,
        )
        .groupBy(*_NODE_KEY)
        .agg(
            F.sum("share").alias("share"),
            F.lit(0).alias("target"),
            F.lit(True).alias("to_hub"),
        )
    )
    return materialize(links.unionByName(to_hub)), dangling_nodes.count() / n_nodes


def pagerank(
    nodes: DataFrame, edges: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank as ``aid, score`` after a fixed number of synchronous iterations. Scores sum to 1.

    ``nodes`` has one row per ``aid``, and ``edges`` has ``aid_x, aid_y, score``. A node distributes its score in
    proportion to its edge weights, or uniformly to all nodes if it has no outgoing edge. Edges are partitioned
    once, with hot nodes salted, and cached, so each iteration shuffles only the scores.
    """
    spark = nodes.sparkSession
    nodes = materialize(nodes)
    n_nodes = max(1, nodes.count())
    links, dangling_fraction = _build_edges_with_hub(nodes, materialize(edges), n_nodes)
    hot = find_hot_keys(links, _NODE_KEY)
    join_keys = [*_NODE_KEY, "piece"]
    links = (
        links.withColumn("piece", hot.piece("target"))
        .repartition(get_target_partition_count(spark), *join_keys)
        .persist()
    )
    uniform_score = F.when(F.col("is_hub"), dangling_fraction).otherwise(1 / n_nodes)
    target_key = [F.col("to_hub").alias("is_hub"), F.col("target").alias("aid")]
    new_score = (1 - damping) * uniform_score + damping * F.col("received")

    hub = spark.range(1, numPartitions=1).select(F.lit(True), "id")
    scores = (
        nodes.selectExpr("false AS is_hub", "aid")
        .union(hub)
        .withColumn("score", uniform_score)
    )
    try:
        for iteration in range(1, n_iterations + 1):
            contributions = links.join(
                scores.withColumn("piece", hot.each_piece()).hint("shuffle_hash"),
                join_keys,
            )
            received = contributions.groupBy(*target_key).agg(
                F.expr("sum(score * share) AS received")
            )
            scores = received.select(*_NODE_KEY, new_score.alias("score"))
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == n_iterations:
                scores = materialize(scores)
    finally:
        links.unpersist()
    return scores.filter(~F.col("is_hub")).drop("is_hub")


def _normalize_edge(src_col: str, dst_col: str) -> list[Column]:
    return [
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    ]


def _find_block_components(edges: pa.Table) -> pa.Table:
    """Map each node in a block of edges to the node with the lowest hash (``draw``) in its local component."""
    endpoints = np.concatenate([edges["low"].to_numpy(), edges["high"].to_numpy()])
    hashes = np.concatenate(
        [edges["low_draw"].to_numpy(), edges["high_draw"].to_numpy()]
    )
    hashes, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    left, right = np.split(node_indices, 2)
    parents = np.arange(len(hashes))
    while not np.array_equal(parents[left], parents[right]):
        roots = parents[left], parents[right]
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
    nodes = endpoints[first_indices]
    return pa.table({"node": nodes, "leader": nodes[parents], "draw": hashes[parents]})


def _choose_representatives(edges: DataFrame, n_blocks: int, seed: int) -> DataFrame:
    """Return ``node, leader``, choosing each node's lowest-hash representative across all blocks."""
    # For a fixed seed, xxhash64 of a single 64-bit value is a permutation, so node hashes never collide.
    hash_cols = {
        f"{endpoint}_draw": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("low", "high")
    }
    blocks = edges.withColumns(
        {**hash_cols, "block": hash_to_block(n_blocks, "low", "high")}
    )
    candidates = map_blocks(
        blocks,
        n_blocks,
        _find_block_components,
        "node bigint, leader bigint, draw bigint",
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "draw").alias("leader"))


def _relabel_nodes(
    df: DataFrame, representatives: DataFrame, **salt_cols: str
) -> DataFrame:
    """Replace node ids with their representatives, if any. ``salt_cols`` maps each node column to its salt column."""
    relabeled = df
    for node_col, salt_col in salt_cols.items():
        hot = find_hot_keys(df, [node_col])
        lookup = representatives.toDF(node_col, "_leader")
        relabeled = salted_join(
            relabeled, lookup, [node_col], "left", spread_by=salt_col, hot=hot
        )
        relabeled = relabeled.withColumn(
            node_col, F.coalesce("_leader", node_col)
        ).select(df.columns)
    return relabeled


def find_component_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, leader``, mapping distinct ``node`` values to one representative node per component.

    The undirected ``edges`` (``low, high``) are contracted until none remain. In each round every node merges
    into a randomly ranked representative, which shrinks the graph by a constant factor regardless of topology
    (Boegeholz, Brand and Todor, ICDE 2020). Edge blocks are bounded, so high-degree nodes cannot overload a task.
    """
    edges = materialize(edges)
    mappings = [nodes.selectExpr("node", "node AS leader")]
    for seed in itertools.count():
        n_blocks = math.ceil(edges.count() / max_group_rows(edges.sparkSession))
        if n_blocks == 0:
            break
        mappings.append(materialize(_choose_representatives(edges, n_blocks, seed)))
        contracted = _relabel_nodes(edges, mappings[-1], low="high", high="low").filter(
            "low != high"
        )
        edges = materialize_as_table(
            contracted.select(_normalize_edge("low", "high")).distinct()
        )

    # Compose the mappings in reverse order, because later rounds are smaller.
    members = mappings.pop()
    while mappings:
        members = materialize_as_table(
            _relabel_nodes(mappings.pop(), members, leader="node")
        )
    return members


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``aid, component, component_size`` for ``low, high`` edges. A component's id is its minimum ``aid``."""
    members = find_component_representatives(nodes.selectExpr("aid AS node"), edges)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    labeled = salted_join(
        members, materialize_as_table(components), ["leader"], spread_by="node"
    )
    return labeled.select(F.col("node").alias("aid"), "component", "component_size")


def mutual_neighbor_edges(neighbors: DataFrame) -> DataFrame:
    """Return ``low, high`` edges between items that are mutual neighbours."""
    return (
        neighbors.groupBy(_normalize_edge("aid_x", "aid_y"))
        .count()
        .filter("count = 2")
        .drop("count")
    )
