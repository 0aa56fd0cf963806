"""Substring deduplication using content-defined chunking.

A gear rolling hash (Xia et al., USENIX ATC 2016) is computed over each text, and chunk boundaries are placed at
its local minima (Bjørner, Blass and Gurevich, 2010). Each boundary depends only on the surrounding few dozen
bytes, so an insertion changes nearby chunks without shifting the others. Chunks are deduplicated by digest across
the corpus, and long runs of duplicate chunks are removed.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kernels import Batches
from shoptrail.llm.batches import to_byte_buffer, split_text_batches
from shoptrail.llm.documents import KEY_TYPE, document_key, text_or_empty
from shoptrail.operators.skew import salted_join
from shoptrail.runtime import Materializer, materialize_as_table, working_tables

# The hash shifts by one bit per byte, so its window size in bytes equals its width in bits.
GEAR_WINDOW = 16
GEAR_TABLE = np.array(
    [xxhash.xxh3_64_intdigest(bytes([value])) % 2**GEAR_WINDOW for value in range(256)],
    np.uint16,
)

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64())])
_RESULT_SCHEMA = "doc_id bigint, removed_chars bigint, spans array<struct<start: bigint, length: bigint>>, text string"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte, doubling the window on each pass."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the chunk start offsets in concatenated texts, plus the final end offset.

    Chunks average ``2 * radius`` bytes. Word starts take priority over other positions and also win ties, so a
    repeated word splits into identical chunks. Cuts never fall inside a UTF-8 character, or close enough to the
    edge of a text to depend on the adjacent text.
    """
    # scores[i] is the score of a cut after byte i; the minimum within the radius is selected.
    is_word_start = (data[:-1] <= 0x20) & (data[1:] > 0x20)
    is_continuation = (data[1:] & 0xC0) == 0x80
    scores = (gear_hashes(data)[:-1] >> 1) | ((~is_word_start).astype(np.uint16) << 15)
    scores[is_continuation] = 0xFFFF
    window_min = _sliding_minimum(scores, radius)
    center_scores = scores[radius:-radius]
    is_left_min = (
        center_scores
        < window_min[: len(center_scores)].astype(np.int32)
        + is_word_start[radius:-radius]
    )
    cuts = (
        np.flatnonzero(is_left_min & (center_scores <= window_min[radius + 1 :]))
        + radius
        + 1
    )
    text_idx = np.searchsorted(offsets, cuts, "right") - 1
    is_interior = (cuts - offsets[text_idx] >= radius + GEAR_WINDOW) & (
        offsets[text_idx + 1] - cuts > radius
    )
    return np.union1d(cuts[is_interior], offsets)


def _chunk_texts(batches: Batches, radius: int) -> Batches:
    for batch in split_text_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        bounds, content = find_chunk_boundaries(data, offsets, radius), data.tobytes()
        digests = [
            xxhash.xxh3_64_intdigest(content[begin:end])
            for begin, end in pairwise(bounds.tolist())
        ]
        list_offsets = np.searchsorted(bounds, offsets)
        chunks = {
            "digest": np.array(digests, np.uint64).view(np.int64),
            "start": (
                bounds[:-1] - np.repeat(offsets[:-1], np.diff(list_offsets))
            ).astype(np.int32),
            "length": np.diff(bounds).astype(np.int32),
        }
        chunk_lists = pa.ListArray.from_arrays(
            list_offsets, pa.record_batch(chunks).to_struct_array()
        )
        yield pa.record_batch({"key": batch["key"], "chunks": chunk_lists})


def _find_duplicate_chunks(
    chunked_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return ``key, repeats``: the sorted byte ranges of each document's chunks that have an earlier occurrence."""
    chunks_df = chunked_df.select("key", F.inline("chunks")).select(
        "digest",
        "length",
        F.struct("key.doc_id", "key.content", "start").alias("place"),
    )
    stats_df = chunks_df.groupBy("digest", "length").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    duplicates_df = materialize(stats_df.filter("copies > 1").drop("copies"))
    return (
        salted_join(chunks_df, duplicates_df, ["digest", "length"], spread_by="place")
        .filter("place > first")
        .groupBy(F.struct("place.doc_id", "place.content").alias("key"))
        .agg(
            F.sort_array(F.collect_set(F.struct("place.start", "length"))).alias(
                "repeats"
            )
        )
    )


def _remove_spans(
    text: bytes, repeats: pa.StructArray, min_span_bytes: int
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove long runs of duplicate chunks, returning the text and each run's ``(start, length)`` in code points."""
    starts, lengths = (column.to_numpy() for column in repeats.flatten())
    # Merge adjacent chunks into runs: a shared boundary is both an end and a start, so the XOR drops it.
    runs = np.setxor1d(starts, starts + lengths, assume_unique=True).reshape(-1, 2)
    bounds = [
        0,
        *runs[runs[:, 1] - runs[:, 0] >= min_span_bytes].ravel().tolist(),
        len(text),
    ]
    segments = [text[begin:end] for begin, end in pairwise(bounds)]
    char_counts = [len(segment.decode(errors="replace")) for segment in segments]
    return b"".join(segments[::2]), list(
        zip(np.cumsum(char_counts)[::2].tolist(), char_counts[1::2])
    )


def _remove_spans_in_batches(batches: Batches, min_span_bytes: int) -> Batches:
    for batch in split_text_batches(batches):
        rows = zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["repeats"])
        results = [
            (
                _remove_spans(text, dups.values, min_span_bytes)
                if dups.is_valid
                else (text, [])
            )
            for text, dups in rows
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "removed_chars": [
                sum(length for _, length in spans) for _, spans in results
            ],
            "spans": pa.array([spans for _, spans in results], pa.list_(_SPAN_TYPE)),
            "text": pa.array([text for text, _ in results], pa.binary()).view(
                pa.string()
            ),
        }
        yield pa.record_batch(columns)


def remove_repeated_passages(
    docs_df: DataFrame, min_span_bytes: int = 100, radius: int = 20
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id, removed_chars, spans, text`` for every input row.

    A passage is removed if it is at least ``min_span_bytes`` long and all its chunks occur earlier, either in a
    document with a smaller ID or in the same document. The first occurrence of every chunk is kept, as are the
    parts of a passage before its first chunk boundary and after its last. With the defaults, most of a repeated
    50-word passage is almost always removed. ``spans`` holds the zero-based ``start`` and the ``length`` of each
    removed span, in code points of the original text.

    Null text is treated as empty, and texts may have any length. Null IDs sort first, and different texts that
    share an ID are ordered by hash. Rows with the same ID and text count as one document and all get the same
    result. Empty input returns no rows, and other columns are ignored.
    """
    if radius < 1:
        raise ValueError("radius must be positive")
    texts_df = docs_df.select(document_key(), text_or_empty())
    schema = (
        f"key {KEY_TYPE}, chunks array<struct<digest: bigint, start: int, length: int>>"
    )
    with working_tables(docs_df.sparkSession) as materialize:
        chunked_df = materialize(
            texts_df.mapInArrow(partial(_chunk_texts, radius=radius), schema)
        )
        duplicates_df = materialize_as_table(
            _find_duplicate_chunks(chunked_df, materialize)
        )
    joined_df = texts_df.join(duplicates_df, "key", "left").select(
        "key.doc_id", "text", "repeats"
    )
    return joined_df.mapInArrow(
        partial(_remove_spans_in_batches, min_span_bytes=min_span_bytes), _RESULT_SCHEMA
    )
