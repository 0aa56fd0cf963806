"""Shared helpers for document tables: text and id columns, word tokenization and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def doc_id() -> Column:
    """Return ``doc_id`` cast to long, regardless of its integer type in the input."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key(*extra_cols: Column) -> Column:
    """Build a composite key from the document id and a hash of the text and ``extra_cols``.

    The key is never null, and it distinguishes different documents with duplicate or null ids. Its type is the
    same before and after being written; otherwise a join would cast one side and trigger an extra shuffle.
    """
    return (
        F.struct(doc_id(), F.xxhash64(text_or_empty(), *extra_cols))
        .cast(KEY_TYPE)
        .alias("key")
    )


def join_documents(docs: DataFrame, decisions: DataFrame, key: Column) -> DataFrame:
    """Join ``decisions`` to ``docs`` on ``key``, adding the matching row as a ``document`` struct.

    Rows of ``docs`` that share a key are deduplicated deterministically.
    """
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    rows = docs.select(
        key,
        F.struct("*").alias("document"),
        F.struct(F.isnull("text"), metadata_json).alias("tie_break"),
    )
    return (
        rows.groupBy("key")
        .agg(F.min_by("document", "tie_break").alias("document"))
        .join(decisions, "key")
    )
