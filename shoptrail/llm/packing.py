"""Pack documents into training sequences by concatenating their token ids and splitting at a fixed length.

The first pass tokenizes each partition into materialized blocks of token ids. Prefix sums over the partition totals
give each block its offset in the global token stream, and the second pass splits the blocks into sequences. Only
sequences that cross a block boundary are shuffled, and only the final sequence needs padding.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kernels import Batches
from shoptrail.llm.batches import (
    SMALL_BATCH_CONF,
    bounded_ranges,
    from_byte_buffer,
    to_byte_buffer,
    release_memory,
    split_text_batches,
)
from shoptrail.llm.documents import doc_id, text_or_empty
from shoptrail.llm.tokenizing import (
    ID_TYPE,
    TEXT_BYTES_PER_CALL,
    Encoder,
    Vocabulary,
    encoding_task_count,
)
from shoptrail.runtime import defaulting, materialize_as_table

_SEQUENCES_PER_BLOCK = 64

# Keep Parquet row groups small, because these rows are large and Spark reads a whole row group at once.
_BLOCK_TABLE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
}

_BLOCK_SCHEMA = "before bigint, n_tokens bigint, doc_ids array<bigint>, doc_offsets array<bigint>, ids binary"
_PIECE_TYPE = "struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>"
_SEQUENCE_SCHEMA = (
    f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<{_PIECE_TYPE}>"
)


def _tokenize_partition(
    batches: Batches, vocabulary: Vocabulary, block_tokens: int
) -> Batches:
    """Tokenize a partition into blocks of whole documents. ``before`` is a block's token offset within the partition."""
    encoder, token_offset = Encoder(vocabulary), 0
    for batch in split_text_batches(batches, TEXT_BYTES_PER_CALL):
        ids, offsets = encoder.encode(batch["text"])
        ranges = list(bounded_ranges(offsets, block_tokens))
        block_bounds = [*(begin for begin, _ in ranges), len(batch)]
        columns = {
            "before": token_offset + offsets[block_bounds[:-1]],
            "n_tokens": np.diff(offsets[block_bounds]),
            "doc_ids": pa.ListArray.from_arrays(block_bounds, batch["doc_id"]),
            "doc_offsets": [
                offsets[begin : end + 1] - offsets[begin] for begin, end in ranges
            ],
            "ids": from_byte_buffer(ids, offsets[block_bounds]).cast(pa.binary()),
        }
        yield pa.record_batch(columns)
        token_offset += len(ids)
    del encoder
    release_memory()


def _with_global_offsets(blocks: DataFrame) -> DataFrame:
    """Convert ``before`` to a global token offset, using a lookup table with one base offset per partition.

    The table is passed to Spark as Arrow, because a list of rows would make every executor start a second set of
    Python workers.
    """
    totals = (
        blocks.groupBy("partition")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("partition")
    )
    sizes = totals["size"].to_numpy()
    base_offsets = {
        "partition": totals["partition"].to_numpy(),
        "base": sizes.cumsum() - sizes,
    }
    offsets_df = blocks.sparkSession.createDataFrame(pa.table(base_offsets))
    return blocks.join(F.broadcast(offsets_df), "partition").withColumn(
        "before", F.col("base") + F.col("before")
    )


def _split_block(
    block: pa.RecordBatch, length: int, storage_type: np.dtype
) -> pa.RecordBatch:
    """Split a block at sequence boundaries, returning one row for each sequence it overlaps."""
    block_start = block["before"][0].as_py()
    doc_bounds = block_start + block["doc_offsets"][0].values.to_numpy()
    inner_bounds = np.arange(
        block_start - block_start % length + length, doc_bounds[-1], length
    )
    sequence_bounds = np.concatenate([[block_start], inner_bounds, doc_bounds[-1:]])
    piece_bounds = np.union1d(doc_bounds, sequence_bounds)
    doc_indices = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
    pieces = {
        "doc_id": block["doc_ids"][0].values.take(doc_indices),
        "start": piece_bounds[:-1] - doc_bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(doc_bounds)[doc_indices],
        "offset": piece_bounds[:-1] % length,
    }
    ids = to_byte_buffer(block["ids"])[0].view(storage_type).astype(ID_TYPE)
    sequences = {
        "sequence_id": sequence_bounds[:-1] // length,
        "n_tokens": np.diff(sequence_bounds),
        "ids": from_byte_buffer(ids, sequence_bounds - block_start).cast(pa.binary()),
        "pieces": pa.ListArray.from_arrays(
            piece_bounds.searchsorted(sequence_bounds),
            pa.record_batch(pieces).to_struct_array(),
        ),
    }
    return pa.record_batch(sequences)


def _split_blocks(
    batches: Batches, length: int, storage_type: np.dtype, whole: bool
) -> Batches:
    for batch in batches:
        for row_index in range(len(batch)):
            sequences = _split_block(batch.slice(row_index, 1), length, storage_type)
            yield sequences.filter(
                (sequences["n_tokens"].to_numpy() == length) == whole
            )
        release_memory()


def _merge_fragments(fragments: DataFrame, length: int, pad_id: int) -> DataFrame:
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(F.col("pieces")[0]["offset"], "ids", "pieces"))
    )
    merged = fragments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"), sorted_parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(length)
        .cast("int")
    )
    padded_ids = F.rpad(
        ids,
        padded_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return merged.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        F.flatten("parts.pieces").alias("pieces"),
    )


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, length: int = 2048
) -> DataFrame:
    """Pack documents in partition order into fixed-length sequences, returning ``sequence_id, n_tokens, ids, pieces``.

    Each document is tokenized in full and followed by the EOS token. ``ids`` holds little-endian unsigned 32-bit
    integers. ``pieces`` records document boundaries: each piece is ``length`` tokens of ``doc_id`` (which has
    ``doc_tokens`` in total), located at ``offset`` in the sequence and at ``start`` in the document. Every sequence
    is full except the last, which is padded with the EOS token unless its length is a power of two.

    A null or empty text produces only the EOS token, and a long text spans multiple sequences. Document ids may be
    null, and duplicate rows are all packed. Empty input returns no sequences, and other columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = docs.select(doc_id(), text_or_empty())
    tokenize = partial(
        _tokenize_partition,
        vocabulary=vocabulary,
        block_tokens=_SEQUENCES_PER_BLOCK * length,
    )
    tokenized = texts.coalesce(encoding_task_count(texts)).mapInArrow(
        tokenize, _BLOCK_SCHEMA
    )
    with defaulting(docs.sparkSession, SMALL_BATCH_CONF):
        materialized = materialize_as_table(
            tokenized.withColumn("partition", F.spark_partition_id()),
            _BLOCK_TABLE_OPTIONS,
        )
    blocks = _with_global_offsets(materialized)
    split = partial(_split_blocks, length=length, storage_type=vocabulary.storage_type)
    full_sequences, fragments = (
        blocks.mapInArrow(partial(split, whole=is_full), _SEQUENCE_SCHEMA)
        for is_full in (True, False)
    )
    return full_sequences.union(_merge_fragments(fragments, length, vocabulary.end_id))
