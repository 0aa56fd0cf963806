"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output without truncating any
text. All stages but the last preserve the schema of ``docs``, including extra columns of any name, and empty
input produces empty output. This module is part of :mod:`shoptrail.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.exact_dedup import drop_exact_duplicates
from shoptrail.llm.jaccard_join import drop_near_duplicates
from shoptrail.llm.language_id import fit_language_model, filter_by_language_score
from shoptrail.llm.mixing import mix_sources
from shoptrail.llm.packing import pack_sequences
from shoptrail.llm.queries import TRAINING_MIX, load_packing_vocabulary, read_documents
from shoptrail.llm.shingles import JaccardSimilarity
from shoptrail.runtime import create_scratch_dir
from shoptrail.sources.tables import write_output


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in one of the corpus's labelled languages.

    ``lang`` is only used as a training label, so it may be null or wrong. If no row is labelled, every text that
    contains a letter is kept. Ids and sources are ignored, and duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, null ids rank last, and only one of several identical rows is kept.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster.

    Null texts and texts without words never match and are kept. Null ids rank last, and only one of several
    identical rows is kept.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that every source meets its target word count, then shuffle the order.

    Null is treated as a separate source, null text has zero words, ids may be null, and duplicate rows each count.
    """
    return mix_sources(docs, TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2048 token ids, recording the document boundaries.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only the end token.
    """
    return pack_sequences(docs, load_packing_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet under the stage name."""
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_output(stage(spark, docs, sf_dir), output_dir, name)
    return docs
