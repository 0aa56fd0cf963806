"""Mix sources to target weights using balanced sampling.

The expected number of copies of each document is its source's target divided by the source's size. The integer
part is always taken. The fractional part is sampled with the cube method, which keeps each source's word and
document counts at their expected totals. Sources are split into bounded blocks that run the flight phase
independently. Undecided documents are merged into fewer blocks each round, until one small landing phase per
source remains.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import cube
from shoptrail.llm.documents import (
    WORD_PATTERN,
    document_key,
    join_documents,
    text_or_empty,
)
from shoptrail.operators.ordering import with_ordinal
from shoptrail.operators.skew import max_group_rows, salted_join
from shoptrail.runtime import materialize_as_table, get_target_partition_count

# Maximum number of undecided documents per block after the flight phase, and so per source in the landing phase.
_LANDING_DOCUMENTS = 64


@dataclass(frozen=True)
class MixConfig:
    """Configuration for sampling a source mix from a corpus.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled
    over the sources in code point order, nulls last. A total of ``budget`` times the corpus word count is
    allocated to the sources by weight. No source or document is sampled more than ``max_copies`` times; the
    excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0
    block_documents: int = 2048

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_copies) < 0:
            raise ValueError(
                "a mix needs weights, and no weight, budget or number of copies may be negative"
            )
        if self.block_documents < 2 * _LANDING_DOCUMENTS:
            raise ValueError(
                f"block_documents must be at least {2 * _LANDING_DOCUMENTS}"
            )


def _source_join_key() -> Column:
    """Return a non-null join key for ``source`` that sorts the null source last."""
    return F.struct(
        F.isnull("source").alias("is_null"),
        F.col("source").cast("string").alias("name"),
    ).alias("source")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        lookup = F.map_from_arrays(
            F.lit(list(weights_by_name)), F.lit(list(weights_by_name.values()))
        ).cast("map<string, double>")
        weight = F.when(F.col("source.is_null"), float(weights.get(None, 0))).otherwise(
            lookup[F.col("source.name")]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("position") - 1) % len(weights)).cast("int")
    ]
    return with_ordinal(sources, [], ["source"]).select(
        *sources.columns, weight.alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    sources = materialize_as_table(_with_weights(sources, config.weights))
    max_words = F.col("source_size") * float(config.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (config.budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_words)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "ascending"), ("draw", "ascending")])
    sizes = block["size"].to_numpy()
    n_blocks = block["n_blocks"][0].as_py()
    rng = np.random.default_rng([n_blocks, block["draw"][0].as_py() % 2**64])
    inclusion_probs, base_copies = np.modf(block["copies"].to_numpy())
    inclusion_probs = cube.run_flight_phase(
        inclusion_probs, sizes, _LANDING_DOCUMENTS, rng
    )
    if n_blocks == 1:
        inclusion_probs = cube.run_landing_phase(inclusion_probs, sizes, rng)
    return block.set_column(
        block.schema.get_field_index("copies"),
        "copies",
        pa.array(base_copies + inclusion_probs),
    )


def _sample_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct document, with its input row count (``rows``) and total sampled ``copies``."""
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select(
        document_key(_source_join_key()), _source_join_key(), word_count
    )
    distinct_docs = materialize_as_table(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    sources = distinct_docs.groupBy("source").agg(
        F.expr("sum(size * rows) AS source_size"),
        F.ceil(F.count("*") / config.block_documents).alias("n_blocks"),
    )
    sources = _with_targets(sources, config)
    expected_copies = F.coalesce(
        F.try_divide("target", "source_size"), F.lit(0.0)
    ) * F.col("rows")
    undecided = salted_join(
        distinct_docs, sources, ["source"], spread_by="key"
    ).withColumns(
        {"copies": expected_copies, "draw": F.xxhash64(F.lit(config.seed), "key")}
    )

    decided = []
    fan_in = config.block_documents // _LANDING_DOCUMENTS
    max_blocks = sources.agg(F.max("n_blocks")).first()[0] or 1
    while True:
        blocks = undecided.withColumn("block", F.pmod("draw", "n_blocks"))
        sampled = materialize_as_table(
            blocks.groupBy("source", "block").applyInArrow(_sample_block, blocks.schema)
        )
        decided.append(sampled.filter("copies = floor(copies)"))
        if max_blocks == 1:
            return reduce(DataFrame.union, decided).withColumn(
                "copies", F.col("copies").cast("long")
            )
        undecided = sampled.filter("copies != floor(copies)").withColumn(
            "n_blocks", F.ceil(F.col("n_blocks") / fan_in)
        )
        max_blocks = math.ceil(max_blocks / fan_in)


def _explode_salts(count_column: str, n_salts: int) -> Column:
    """Explode a row into the salts (``lane``) across which the indices 1 to ``count_column`` are assigned round-robin.

    A row may be repeated billions of times, so its salts are distributed across tasks before being expanded.
    """
    return F.explode(F.sequence(F.lit(1), F.least(count_column, F.lit(n_salts)))).alias(
        "lane"
    )


def _explode_salt_indices(count_column: str, n_salts: int) -> Column:
    """Explode a row into the indices assigned to its salt (``lane``)."""
    return F.explode(F.sequence("lane", count_column, F.lit(n_salts)))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source`` for every row, with sizes in words.

    The words ``taken`` from a source differ from its ``target`` by at most half a document. The sample depends
    on the seed and the documents, not on row order or partitioning. A null source is treated as its own source,
    a null text has size 0, and a source with no words contributes nothing. Ids may be null or non-unique.
    Duplicate rows are all counted, and their copies are split evenly among them. Empty input returns no rows,
    and other columns are ignored.
    """
    n_salts = max_group_rows(docs.sparkSession)
    salted = _sample_copy_counts(docs, config).select(
        "*", _explode_salts("rows", n_salts)
    )
    is_hot = F.col("rows") > n_salts
    repartitioned_hot = salted.filter(is_hot).repartition(
        get_target_partition_count(docs.sparkSession), "draw", "lane"
    )
    expanded = (
        salted.filter(~is_hot)
        .union(repartitioned_hot)
        .withColumn("row", _explode_salt_indices("rows", n_salts))
    )
    return expanded.withColumn(
        "copies", F.expr("(copies + row - 1) DIV rows")
    ).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source.name AS source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each document as many times as :func:`plan_mix` samples it, with all columns, in a seeded random order."""
    sampled = (
        _sample_copy_counts(docs, config)
        .filter("copies > 0")
        .select("key", "draw", "copies")
    )
    n_salts = max_group_rows(docs.sparkSession)
    return (
        join_documents(docs, sampled, document_key(_source_join_key()))
        .select("document", "draw", "copies", _explode_salts("copies", n_salts))
        .repartition(F.xxhash64("draw", "lane"))
        .withColumn("copy", _explode_salt_indices("copies", n_salts))
        .sortWithinPartitions(F.xxhash64("draw", "copy"))
        .select("document.*")
    )
