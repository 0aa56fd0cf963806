"""Read and write token IDs as flat binary files that a training data loader can memory-map.

A folder contains shards of consecutive documents, each stored as three headerless little-endian arrays:

- ``<shard>.bin``: token IDs as uint16, or uint32 if the vocabulary requires it;
- ``<shard>.idx``: the uint64 start offset of each document in the token array, plus the final end offset;
- ``<shard>.doc``: the int64 ``doc_id`` of each document. Documents with a null ID come last and have no entry.

``manifest.json`` lists the shards in order, each with its ``base``: the total token count of all preceding shards.
It is written last and references only files from successful task attempts, so partial output from a lost executor
never becomes part of the dataset.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.kernels import Batches
from shoptrail.llm.batches import (
    SMALL_BATCH_CONF,
    bounded_ranges,
    from_byte_buffer,
    split_text_batches,
)
from shoptrail.llm.documents import doc_id, text_or_empty
from shoptrail.llm.storage import open_for_reading, open_for_writing
from shoptrail.llm.tokenizing import (
    ID_TYPE,
    TEXT_BYTES_PER_CALL,
    TEXT_BYTES_PER_TASK,
    Encoder,
    Vocabulary,
    encoding_task_count,
)
from shoptrail.runtime import defaulting
from shoptrail.sources import files

MANIFEST_FILE = "manifest.json"
OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")

_DOCUMENTS_PER_READ = 100_000
_IDS_PER_BATCH = 1 << 20


def _write_shard(batches: Batches, folder_uri: str, vocabulary: Vocabulary) -> Batches:
    text_batches = split_text_batches(batches, TEXT_BYTES_PER_CALL)
    if (first_batch := next(text_batches, None)) is None:
        return
    shard_name = f"shard-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}"
    encoder = Encoder(vocabulary)
    n_docs = 0
    n_tokens = 0
    with (
        open_for_writing(folder_uri, f"{shard_name}.bin") as token_file,
        open_for_writing(folder_uri, f"{shard_name}.idx") as offset_file,
        open_for_writing(folder_uri, f"{shard_name}.doc") as doc_file,
    ):
        offset_file.write(bytes(OFFSET_TYPE.itemsize))
        for batch in chain([first_batch], text_batches):
            token_ids, offsets = encoder.encode(batch["text"])
            token_file.write(token_ids)
            offset_file.write((offsets[1:] + n_tokens).astype(OFFSET_TYPE))
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype(DOC_ID_TYPE))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
    yield pa.record_batch(
        {"name": [shard_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
    )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_text_bytes: int = TEXT_BYTES_PER_TASK,
) -> None:
    """Tokenize each text without truncation, append the EOS token, and write the token IDs in ``doc_id`` order.

    A null or empty text produces only the EOS token. Null IDs sort last, rows that share an ID are ordered by text
    hash, and duplicate rows are all written. Empty input produces a manifest with no shards. Other columns are
    ignored. Raises ``FileExistsError`` if the folder already contains a manifest.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(doc_id(), text_or_empty())
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds token files")
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(
        encoding_task_count(texts_df, shard_text_bytes), *order
    ).sortWithinPartitions(order)
    write_shard = partial(
        _write_shard, folder_uri=files.to_uri(spark, folder), vocabulary=vocabulary
    )
    with defaulting(spark, SMALL_BATCH_CONF):
        shard_stats = sorted(
            sorted_df.mapInArrow(
                write_shard, "name string, n_docs bigint, n_tokens bigint"
            ).collect()
        )
    base_offsets = accumulate((shard.n_tokens for shard in shard_stats), initial=0)
    shards = [
        {**shard.asDict(), "base": base}
        for shard, base in zip(shard_stats, base_offsets)
    ]
    manifest = {
        "dtype": vocabulary.storage_type.str,
        "end_id": vocabulary.end_id,
        "shards": shards,
    }
    files.write_text(spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest))


def _read_values(
    file: pa.NativeFile, dtype: np.dtype, begin: int, end: int
) -> np.ndarray:
    """Read elements ``[begin, end)`` of a flat file, stopping at EOF. Zero-copy for memory-mapped files."""
    file.seek(min(begin * dtype.itemsize, file.size()))
    return np.frombuffer(file.read_buffer((end - begin) * dtype.itemsize), dtype)


def _read_shard(
    folder_uri: str, dtype: np.dtype, shard: dict
) -> Iterator[pa.RecordBatch]:
    with (
        open_for_reading(folder_uri, f"{shard['name']}.bin") as token_file,
        open_for_reading(folder_uri, f"{shard['name']}.idx") as offset_file,
        open_for_reading(folder_uri, f"{shard['name']}.doc") as doc_file,
    ):
        expected_sizes = (
            shard["n_tokens"] * dtype.itemsize,
            (shard["n_docs"] + 1) * OFFSET_TYPE.itemsize,
        )
        if (token_file.size(), offset_file.size()) != expected_sizes:
            raise OSError(
                f"the files of {shard['name']} do not have the sizes that the manifest states"
            )
        for doc_idx in range(0, shard["n_docs"], _DOCUMENTS_PER_READ):
            offsets = _read_values(
                offset_file, OFFSET_TYPE, doc_idx, doc_idx + _DOCUMENTS_PER_READ + 1
            ).astype(np.int64)
            non_null_ids = pa.array(
                _read_values(
                    doc_file, DOC_ID_TYPE, doc_idx, doc_idx + _DOCUMENTS_PER_READ
                )
            )
            doc_ids = pa.concat_arrays(
                [
                    non_null_ids,
                    pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64()),
                ]
            )
            for begin, end in bounded_ranges(offsets, _IDS_PER_BATCH):
                bounds = offsets[begin : end + 1]
                token_ids = _read_values(
                    token_file, dtype, bounds[0], bounds[-1]
                ).astype(ID_TYPE)
                columns = {
                    "doc_id": doc_ids[begin:end],
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": from_byte_buffer(token_ids, bounds - bounds[0]).cast(
                        pa.binary()
                    ),
                }
                yield pa.record_batch(columns)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each document, where ``start`` is its global token offset.

    ``ids`` holds packed little-endian uint32 values. The job fails if a shard's size does not match the manifest.
    """
    manifest = files.read_json(spark, f"{folder}/{MANIFEST_FILE}")
    read_shard = partial(
        _read_shard, files.to_uri(spark, folder), np.dtype(manifest["dtype"])
    )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(shard)

    shard_rows = [
        {**shard, "number": index} for index, shard in enumerate(manifest["shards"])
    ]
    shards_df = spark.createDataFrame(
        shard_rows,
        "number int, name string, n_docs bigint, n_tokens bigint, base bigint",
    )
    partitioned_df = shards_df.repartitionById(max(1, len(shard_rows)), "number")
    return partitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
