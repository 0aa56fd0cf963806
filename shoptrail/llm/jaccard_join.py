"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings (Rong et al., TKDE 2013).

Under any global ordering of shingles, two similar sets share a shingle in their *prefixes* (their first few
shingles). A pair is therefore verified only if it passes the prefix filter under each of these orderings:

1. Hash order, which needs no statistics. It prunes most documents before any pair is generated.
2. Ascending document frequency, computed over the remaining documents. Candidate pairs are generated from these
   prefixes, which rarely contain common passages.
3. Additional independent hash orders, under which the prefixes of each candidate pair must also overlap.

The output is connected components, so pairs that are already connected need no verification. Each prefix shingle
first links its documents to one pivot, which clusters a large group of near-duplicates in linear time. Only
candidates from different components are then enumerated, in bounded tiles. Identical sets collapse into one node.
"""

from __future__ import annotations

import itertools
import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.kernels import Batches
from shoptrail.llm.batches import SMALL_BATCH_CONF, split_text_batches
from shoptrail.llm.documents import (
    KEY_TYPE,
    document_key,
    join_documents,
    text_or_empty,
)
from shoptrail.llm.shingles import JaccardSimilarity, mix64
from shoptrail.operators.graph import find_component_representatives
from shoptrail.operators.skew import (
    HotKeys,
    find_hot_keys,
    max_group_rows,
    salted_join,
    bitmap_prefilter,
)
from shoptrail.runtime import (
    Materializer,
    defaulting,
    materialize_as_table,
    working_tables,
)

FURTHER_ORDERS = 2

# Extend the hash-order prefix by one shingle per this many, and raise the required overlap to match (Wang et al., 2012).
_EXTENSION = 12

_BITMAP_WORDS = 16

# Up to this many pairs per posting, enumerating the pairs is cheaper than another pivot round.
_FEW_PAIRS_PER_POSTING = 16

# Side length of a tile, as a fraction of the maximum number of rows a task may hold for one key.
_TILE_SHARE = 0.01


def _summarize_shingle_sets(batches: Batches, similarity: JaccardSimilarity) -> Batches:
    """Compute each set's size, digest, hash-order prefix (``head``) and allowed unmatched prefix shingles (``spare``)."""
    for batch in split_text_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlaps = similarity.min_overlaps(sizes)
        prefix_lengths = np.minimum(
            sizes - min_overlaps + 1 + sizes // _EXTENSION, sizes
        )
        columns = {
            "key": batch["key"],
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "spare": prefix_lengths - 1 - min_overlaps // _EXTENSION,
            "head": [
                shingles[:length].view(np.int64)
                for shingles, length in zip(sets, prefix_lengths)
            ],
        }
        yield pa.record_batch(columns)


def _extra_prefixes(shingles: np.ndarray, length: int) -> list[np.ndarray]:
    """Return the prefix under each additional hash order. Truncating to 32 bits can only add false positives."""
    return [
        np.sort(mix64(shingles + order))[:length].astype(np.int32)
        for order in range(FURTHER_ORDERS)
    ]


def _build_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap. The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference."""
    n_bits = 64 * _BITMAP_WORDS
    return np.packbits(
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits) % 2
    ).view(np.int64)


def _build_set_features(batches: Batches, similarity: JaccardSimilarity) -> Batches:
    for batch in split_text_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        columns = {
            "node": batch["node"],
            "size": sizes,
            "shingles": [shingles.view(np.int64) for shingles in sets],
            "prefixes": list(
                map(_extra_prefixes, sets, sizes - similarity.min_overlaps(sizes) + 1)
            ),
            "bitmap": list(map(_build_bitmap, sets)),
        }
        yield pa.record_batch(columns)


def _prefilter_sets(distinct_sets: DataFrame) -> DataFrame:
    """Return ``node, key`` for sets whose prefix shares enough shingles with other prefixes to allow a match."""
    by_shingle = distinct_sets.select(
        "node", F.explode("head").alias("shingle")
    ).groupBy("shingle")
    singleton_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    unshared_counts = singleton_shingles.groupBy("node").agg(
        F.count("*").alias("unshared")
    )
    return (
        distinct_sets.join(unshared_counts, "node", "left")
        .filter("coalesce(unshared, 0) <= spare")
        .select("node", "first.key")
    )


def _prefix_postings(
    sets: DataFrame, similarity: JaccardSimilarity, materialize: Materializer
) -> DataFrame:
    """Return ``shingle, node, size, reach`` postings for the rarest-first prefixes, excluding shingles unique to one set.

    ``reach`` is the maximum size of a similar set, assuming this is the first shingle the two sets share.
    """
    numerator, denominator = similarity.ratio()
    shingles = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    most_frequent_first = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    return (
        salted_join(shingles, shared_shingles, ["shingle"], spread_by="node")
        .withColumn("rest", F.row_number().over(most_frequent_first).cast("long"))
        .filter(f"rest * {denominator} >= size * {numerator}")
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"rest * {numerator + denominator} DIV {numerator} - size AS reach",
        )
    )


def _candidate_pair_condition() -> Column:
    return F.expr(
        "one.size <= other.reach AND other.size <= one.reach AND one.group != other.group"
    )


def _posting_struct(side: str, *extra_columns: str) -> Column:
    return F.struct("node", "size", "reach", "group", *extra_columns).alias(side)


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    endpoints = ("one.node", "other.node")
    return joined.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    ).distinct()


def _pivot_candidates(
    postings: DataFrame, pivot_score: Column, hot: HotKeys, materialize: Materializer
) -> DataFrame:
    """Pair the sets of each prefix shingle with its pivot, the set with the highest ``pivot_score``."""
    pivots = postings.groupBy("shingle").agg(
        F.max_by(_posting_struct("other"), F.struct(pivot_score, "node")).alias("other")
    )
    joined = salted_join(
        postings.select("shingle", _posting_struct("one")),
        materialize(pivots),
        ["shingle"],
        spread_by="one",
        hot=hot,
    )
    return _distinct_pairs(joined.filter(_candidate_pair_condition()))


def _unresolved_postings(
    postings: DataFrame, hot: HotKeys, materialize: Materializer
) -> DataFrame:
    """Return postings that may still link two groups. ``is_outsider`` flags those outside their shingle's largest group."""
    bound_aggs = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    shingle_stats = (
        postings.groupBy("shingle", "group")
        .agg(F.count("*").alias("members"), *bound_aggs)
        .groupBy("shingle")
        .agg(
            F.sum("members").alias("members"),
            F.max(F.struct("members", "group")).alias("largest"),
            *bound_aggs,
        )
        .filter("largest.members < members")
        .withColumnsRenamed({"size": "least_size", "reach": "best_reach"})
    )
    return (
        salted_join(
            postings, materialize(shingle_stats), ["shingle"], spread_by="node", hot=hot
        )
        .filter("size <= best_reach AND least_size <= reach")
        .select(
            *postings.columns,
            "members",
            F.expr("`group` != largest.group AS is_outsider"),
        )
    )


def _remaining_candidates(
    postings: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
    hot: HotKeys,
    materialize: Materializer,
) -> DataFrame:
    """Return all cross-group pairs of unresolved postings that pass the positional and bitmap filters."""
    tile_size = max(1.0, _TILE_SHARE * max_group_rows(postings.sparkSession))
    grids = (
        postings.filter("is_outsider")
        .groupBy("shingle")
        .agg(F.ceil(F.count("*") / tile_size).alias("n_rows"))
    )
    grid_postings = (
        salted_join(
            postings, materialize(grids), ["shingle"], spread_by="node", hot=hot
        )
        .join(sets.select("node", "bitmap"), "node")
        .withColumn("n_columns", F.ceil(F.col("members") / tile_size))
    )

    def assign_tiles(
        df: DataFrame, side: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        replicas = F.explode(
            F.sequence(F.lit(0), F.col(f"n_{replica_axis}s") - 1)
        ).alias(replica_axis)
        return df.select(
            "shingle",
            F.pmod(F.xxhash64("node"), f"n_{hash_axis}s").alias(hash_axis),
            replicas,
            _posting_struct(side, "bitmap"),
        )

    numerator, denominator = similarity.ratio()
    hamming_distance = sum(
        F.expr(f"bit_count(one.bitmap[{i}] ^ other.bitmap[{i}])")
        for i in range(_BITMAP_WORDS)
    )
    max_distance = F.expr(
        f"(one.size + other.size) * {denominator - numerator} DIV {denominator + numerator}"
    )
    outsider_tiles = assign_tiles(
        grid_postings.filter("is_outsider"), "one", "row", "column"
    )
    joined = outsider_tiles.join(
        assign_tiles(grid_postings, "other", "column", "row"),
        ["shingle", "row", "column"],
    )
    return _distinct_pairs(
        joined.filter(_candidate_pair_condition() & (hamming_distance <= max_distance))
    )


def _links(
    candidates: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the candidate pairs that pass every additional prefix filter and then meet the Jaccard threshold."""
    hot_keys = {
        endpoint: find_hot_keys(candidates, [endpoint]) for endpoint in ("low", "high")
    }

    def filter_pairs(pairs: DataFrame, column: str, condition: Column) -> DataFrame:
        for endpoint, other_endpoint in (("low", "high"), ("high", "low")):
            features = sets.select(
                F.col("node").alias(endpoint), F.col(column).alias(f"of_{endpoint}")
            )
            pairs = salted_join(
                pairs,
                features,
                [endpoint],
                spread_by=other_endpoint,
                hot=hot_keys[endpoint],
            )
        return pairs.filter(condition).select("low", "high")

    numerator, denominator = similarity.ratio()
    prefixes_overlap = ~F.array_contains(
        F.zip_with("of_low", "of_high", F.arrays_overlap), False
    )
    overlap = F.size(F.array_intersect("of_low", "of_high")).cast("long")
    is_similar = (
        overlap * (numerator + denominator)
        >= (F.size("of_low").cast("long") + F.size("of_high")) * numerator
    )
    return filter_pairs(
        filter_pairs(candidates, "prefixes", prefixes_overlap), "shingles", is_similar
    )


def _cluster_similar_sets(
    sets: DataFrame, similarity: JaccardSimilarity, materialize: Materializer
) -> DataFrame:
    """Return ``node, group`` for every set. Pivot rounds continue while each one halves the remaining pairs."""
    postings = materialize(_prefix_postings(sets, similarity, materialize))
    hot_keys = find_hot_keys(postings, ["shingle"])
    unresolved = postings.withColumn("group", F.col("node"))
    edges = []
    pair_threshold = _FEW_PAIRS_PER_POSTING * postings.count()
    n_pairs = math.inf

    def update_groups(candidates: DataFrame) -> DataFrame:
        edges.append(materialize(_links(materialize(candidates), sets, similarity)))
        return find_component_representatives(
            sets, reduce(DataFrame.union, edges)
        ).withColumnRenamed("leader", "group")

    for attempt in itertools.count():
        pivot_score = (
            F.xxhash64("node", F.lit(attempt))
            if attempt
            else F.col("reach") / F.col("size")
        )
        groups = update_groups(
            _pivot_candidates(unresolved, pivot_score, hot_keys, materialize)
        )
        unresolved = materialize(
            _unresolved_postings(postings.join(groups, "node"), hot_keys, materialize)
        )
        prev_n_pairs = n_pairs
        n_pairs = unresolved.filter("is_outsider").agg(F.sum("members")).first()[0]
        if not n_pairs:
            return groups
        if n_pairs <= pair_threshold or 2 * n_pairs > prev_n_pairs:
            return update_groups(
                _remaining_candidates(
                    unresolved, sets, similarity, hot_keys, materialize
                )
            )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``key, size, first, group_size`` for every row, where ``first`` is the key of its group's first document."""
    texts = docs.select(document_key(), text_or_empty())
    with defaulting(docs.sparkSession, SMALL_BATCH_CONF), working_tables(
        docs.sparkSession
    ) as materialize:
        schema = f"key {KEY_TYPE}, size bigint, digest binary, spare bigint, head array<bigint>"
        # Empty sets never match anything, so derive their digest from the document key.
        digest = F.when(F.col("size") > 0, F.col("digest")).otherwise(
            F.to_json("key").cast("binary")
        )
        summaries = materialize(
            texts.mapInArrow(
                partial(_summarize_shingle_sets, similarity=similarity), schema
            ).withColumn("digest", digest)
        )
        first_key = F.min(F.struct(F.isnull("key.doc_id").alias("no_id"), "key")).alias(
            "first"
        )
        distinct_sets = summaries.groupBy("digest").agg(
            first_key,
            F.count("*").alias("copies"),
            F.first("spare").alias("spare"),
            F.first("head").alias("head"),
        )
        distinct_sets = materialize(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )

        candidate_keys = materialize(_prefilter_sets(distinct_sets))
        candidate_texts = (
            bitmap_prefilter(texts, candidate_keys, ["key"])
            .dropDuplicates(["key"])
            .join(candidate_keys, "key")
            .select("node", "text")
        )
        schema = "node bigint, size bigint, shingles array<bigint>, prefixes array<array<int>>, bitmap array<bigint>"
        sets = materialize(
            candidate_texts.mapInArrow(
                partial(_build_set_features, similarity=similarity), schema
            )
        )

        clustered = distinct_sets.join(
            _cluster_similar_sets(sets, similarity, materialize), "node", "left"
        )
        clustered = materialize(
            clustered.select(
                "digest", "first", "copies", F.coalesce("group", "node").alias("group")
            )
        )
        group_stats = clustered.groupBy("group").agg(
            F.min("first")["key"].alias("first"), F.sum("copies").alias("group_size")
        )
        digest_groups = salted_join(
            clustered.select("digest", "group"),
            materialize(group_stats),
            ["group"],
            spread_by="digest",
        )
        result = salted_join(summaries, digest_groups, ["digest"], spread_by="key")
        return materialize_as_table(result.select("key", "size", "first", "group_size"))


def find_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size`` for every row.

    Similar documents form connected components, and ``component_id`` is the smallest id in the row's component.
    No similar pair is missed. Shingles are compared by their 64-bit hashes, and texts are never truncated.

    A text that is null or has no words has no shingles and no matches. ``component_id`` is null only if every id
    in the component is null. Rows that share an id are compared by their own texts, and identical rows are
    duplicates of each other. Empty input returns no rows, and other columns are ignored.
    """
    return _assign_duplicate_groups(docs, similarity).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "group_size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` component, preserving all columns."""
    representative_keys = (
        _assign_duplicate_groups(docs, similarity)
        .filter("key = first")
        .select("key")
        .distinct()
    )
    return join_documents(docs, representative_keys, document_key()).select(
        "document.*"
    )
