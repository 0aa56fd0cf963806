"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In every shuffle round, groups of ``fan_in`` runs exchange slices and
each merges the slices for one digest range, so a run covers ``fan_in`` times more partitions and a ``fan_in``
times narrower digest range than before. Each range is thus reduced along its own binomial tree, and runs never
grow. A merge keeps one entry per text, so even a text with billions of duplicates causes no skew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kernels import Batches
from shoptrail.llm.batches import from_byte_buffer, to_byte_buffer, split_text_batches
from shoptrail.llm.documents import (
    KEY_TYPE,
    document_key,
    join_documents,
    text_or_empty,
)
from shoptrail.operators.blocks import block_count, map_blocks
from shoptrail.operators.skew import max_group_rows, salted_join
from shoptrail.runtime import materialize_as_table

KeepPolicy = Literal["smallest", "largest"]

# ``identity`` is a text's SHA-256 digest, followed by its length and an independent checksum to guard against collisions.
ENTRY_DTYPE = np.dtype(
    [
        ("identity", "S48"),
        ("no_id", "?"),
        ("doc_id", "i8"),
        ("row", "i8"),
        ("copies", "i8"),
    ]
)

_DIGEST_BYTES = 32
_RUN_SCHEMA = "block int, entries binary"


def _text_fingerprint(text: bytes) -> bytes:
    return (
        hashlib.sha256(text).digest()
        + len(text).to_bytes(8, "big")
        + xxhash.xxh3_64_digest(text)
    )


def _fingerprint_batches(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        texts = pc.ascii_lower(batch["text"]).cast(pa.large_binary()).to_pylist()
        yield pa.record_batch(
            {
                "key": batch["key"],
                "identity": pa.array(map(_text_fingerprint, texts), pa.binary()),
            }
        )


def merge_runs(runs: Iterable[np.ndarray], keep: KeepPolicy) -> np.ndarray:
    """Merge :data:`ENTRY_DTYPE` runs into one sorted run with the canonical row and total row count of each text.

    Entries with the same digest are merged only if their lengths and checksums also match. NumPy's stable sort
    detects the presorted runs in its input and merges them.
    """
    entries = np.concatenate(list(runs))
    entries = entries[np.argsort(entries["identity"], kind="stable")]
    is_group_start = np.concatenate(
        [[True], entries["identity"][1:] != entries["identity"][:-1]]
    )
    rank = entries["doc_id"] if keep == "smallest" else ~entries["doc_id"]
    canonical = entries[
        np.lexsort((entries["row"], rank, entries["no_id"], np.cumsum(is_group_start)))[
            is_group_start
        ]
    ]
    canonical["copies"] = np.add.reduceat(
        entries["copies"], np.flatnonzero(is_group_start)
    )
    return canonical


def _partition_run(
    run: np.ndarray, source_block: int, bits: int, settled: int
) -> pa.Table:
    """Split a run by target block id: the first ``settled`` digest bits, then the low bits of ``source_block``."""
    suffix_bits = bits - settled
    prefixes = run["identity"].astype("S4").view(">u4").astype(np.int64) >> (
        32 - settled
    )
    target_blocks, starts = np.unique(
        (prefixes << suffix_bits) | (source_block % (1 << suffix_bits)),
        return_index=True,
    )
    slices = [part.tobytes() for part in np.split(run, starts[1:])]
    return pa.table({"block": target_blocks.astype(np.int32), "entries": slices})


def _build_initial_runs(
    batches: Batches, keep: KeepPolicy, bits: int, settled: int
) -> Batches:
    for batch in filter(len, batches):
        entries = np.ones(len(batch), ENTRY_DTYPE)
        entries["identity"] = to_byte_buffer(batch["identity"])[0].view(
            ENTRY_DTYPE["identity"]
        )
        entries["no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        entries["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        entries["row"] = batch["row"].to_numpy()
        source_block = xxhash.xxh3_64_intdigest(entries["row"][:1].tobytes())
        yield from _partition_run(
            merge_runs([entries], keep), source_block, bits, settled
        ).to_batches()


def _merge_run_slices(slices: pa.Table, keep: KeepPolicy) -> np.ndarray:
    return merge_runs(
        (
            np.frombuffer(entries, ENTRY_DTYPE)
            for entries in slices["entries"].to_pylist()
        ),
        keep,
    )


def _merge_and_repartition(
    slices: pa.Table, keep: KeepPolicy, bits: int, settled: int
) -> pa.Table:
    return _partition_run(
        _merge_run_slices(slices, keep), slices["block"][0].as_py(), bits, settled
    )


def _select_canonical_rows(slices: pa.Table, keep: KeepPolicy) -> pa.Table:
    run = _merge_run_slices(slices, keep)
    fingerprints = from_byte_buffer(
        np.ascontiguousarray(run["identity"]), np.arange(len(run) + 1)
    ).cast(pa.binary())
    ids = pa.array(run["doc_id"].copy(), mask=run["no_id"].copy())
    return pa.table(
        {
            "identity": fingerprints,
            "keep_id": ids,
            "keep_row": run["row"].copy(),
            "group_size": run["copies"].copy(),
        }
    )


def _flag_kept_rows(docs: DataFrame, keep: KeepPolicy, fan_in: int) -> DataFrame:
    if keep not in ("smallest", "largest") or fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and fan_in a power of two from 2"
        )
    fingerprints = docs.select(document_key(), text_or_empty()).mapInArrow(
        _fingerprint_batches, f"key {KEY_TYPE}, identity binary"
    )
    rows = materialize_as_table(
        fingerprints.select(
            "*", "key.doc_id", F.monotonically_increasing_id().alias("row")
        )
    )

    n_runs = block_count(
        docs.sparkSession, rows.count(), max_group_rows(docs.sparkSession)
    )
    bits = max(1, (n_runs - 1).bit_length())
    bits_per_round = fan_in.bit_length() - 1
    first_prefix_bits, *later_prefix_bits = [
        *range(bits_per_round, bits, bits_per_round),
        bits,
    ]
    runs = rows.drop("key").mapInArrow(
        partial(_build_initial_runs, keep=keep, bits=bits, settled=first_prefix_bits),
        _RUN_SCHEMA,
    )
    for prefix_bits in later_prefix_bits:
        runs = map_blocks(
            runs,
            1 << bits,
            partial(_merge_and_repartition, keep=keep, bits=bits, settled=prefix_bits),
            _RUN_SCHEMA,
        )
    schema = "identity binary, keep_id bigint, keep_row bigint, group_size bigint"
    canonical_rows = map_blocks(
        runs, 1 << bits, partial(_select_canonical_rows, keep=keep), schema
    )
    return salted_join(rows, canonical_rows, ["identity"], spread_by="row").withColumn(
        "kept", F.expr("row = keep_row")
    )


def find_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", fan_in: int = 4
) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts of any length are compared in full after ASCII lowercasing, and null is treated as empty. Each group
    keeps the row with the smallest or largest id, according to ``keep``. Null ids rank last, and exactly one of
    several identical rows is kept. Empty input produces empty output, and other columns are ignored.
    """
    digest = F.lower(F.hex(F.substring("identity", 1, _DIGEST_BYTES))).alias(
        "text_sha256"
    )
    return _flag_kept_rows(docs, keep, fan_in).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", fan_in: int = 4
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their original columns."""
    kept_keys = _flag_kept_rows(docs, keep, fan_in).filter("kept").select("key")
    return join_documents(docs, kept_keys, document_key()).select("document.*")
