"""Test that encoding, token files and sequence packing reproduce the tokenizer's token IDs exactly."""

import json
import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail.llm import queries, tokenizing
from shoptrail.llm.packing import pack_sequences
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.llm.tokenizing import ID_TYPE, Encoder, Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, collect_sql_rows
from tests.support import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,'<=_1aAsΣİé\u0301\u0338漢🙂"]
FRAGMENTS += ["'ll", "the", "\n\n", "<|endoftext|>"]


@cache
def vocabulary(name="byte_bpe_50k.json"):
    return Vocabulary.load(name, end_id=1)


@cache
def encoder(words):
    return Encoder(words)


@cache
def tokenizer(words):
    hf_tokenizer = Tokenizer.from_str(words.definition)
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def get_expected_token_ids(text, words):
    return (
        *tokenizer(words).encode(text or "", add_special_tokens=False).ids,
        words.end_id,
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, ID_TYPE))


def assert_matches_tokenizer(texts, words):
    ids, offsets = encoder(words).encode(pa.array(texts))
    assert [tuple(text_ids) for text_ids in np.split(ids, offsets[1:-1])] == [
        get_expected_token_ids(text, words) for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert vocabulary(name).word_by_word
    assert_matches_tokenizer(texts, vocabulary(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_tokenizer_for_all_latin1_character_pairs(name):
    latin1_chars = list(map(chr, range(0x100)))
    assert_matches_tokenizer(
        [" ".join(first + second for second in latin1_chars) for first in latin1_chars],
        vocabulary(name),
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 3000)
    for seed in [1, 1, 2, 3, 1]:
        assert_matches_tokenizer([generate_text(seed, 80)], vocabulary())


def test_cache_miss_does_not_copy_cached_words():
    warm_encoder = Encoder(vocabulary())
    warm_encoder.encode(
        pa.array([" ".join(f"{number:0100d}" for number in range(5000))])
    )
    cached_arrays = (warm_encoder._words, warm_encoder._word_ids)
    bytes_before = pa.total_allocated_bytes()
    ids, _ = warm_encoder.encode(pa.array([text := f"new {7:0100d}"]))
    assert tuple(ids) == get_expected_token_ids(text, vocabulary())
    assert (
        pa.total_allocated_bytes() - bytes_before
        < sum(array.nbytes for array in cached_arrays) / 10
    )


def test_packing_plan_has_no_python_rdd_scan(spark):
    sequences_df = pack_sequences(documents(spark, [(1, "some words")]), vocabulary())
    assert "ExistingRDD" not in get_physical_plan(sequences_df)


def test_unrecognized_tokenizer_uses_full_text_encoding_and_wide_dtype(tmp_path):
    custom_tokenizer = Tokenizer.from_str(vocabulary().definition)
    custom_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    custom_tokenizer.save(str(tmp_path / "changed.json"))
    vocab = Vocabulary.load("changed.json", end_id=70_000, folder=str(tmp_path))
    assert (vocab.word_by_word, vocab.storage_type) == (False, ID_TYPE)
    assert_matches_tokenizer(["", "one, two.\nThree", "", "", "four"], vocab)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_files_contain_all_documents_in_order(spark, tmp_path, rows):
    vocab = vocabulary("word_bpe_49k.json")
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows), str(output_dir), vocab, shard_text_bytes=50_000
    )
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    stored_docs = [
        (row.doc_id, tuple(np.frombuffer(row.ids, ID_TYPE))) for row in actual
    ]
    assert Counter(stored_docs) == Counter(
        (doc_id, get_expected_token_ids(text, vocab)) for doc_id, text, *_ in rows
    )
    assert stored_docs == sorted(
        stored_docs, key=lambda row: (row[0] is None, row[0] or 0)
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(ids) for _, ids in stored_docs)
    )

    manifest = json.loads((output_dir / "manifest.json").read_text())
    token_stream = []
    for shard in manifest["shards"]:
        ids = np.memmap(output_dir / f"{shard['name']}.bin", manifest["dtype"], "r")
        offsets = np.memmap(output_dir / f"{shard['name']}.idx", "<u8", "r")
        assert (shard["base"], offsets[0], offsets[-1]) == (
            len(token_stream),
            0,
            len(ids),
        )
        token_stream += ids.tolist()
    assert token_stream == [token_id for _, ids in stored_docs for token_id in ids]


def test_token_files_reject_overwrite_and_detect_truncation(spark, tmp_path):
    docs_df = documents(spark, [(1, "some words")])
    write_token_files(docs_df, str(tmp_path), vocabulary())
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), vocabulary())
    # Simulate a truncated shard.
    next(tmp_path.glob("*.bin")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="sizes that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("length", [7, 2048])
def test_packed_sequences_cover_all_documents_without_gaps(spark, length):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_text(i, i % 30), None, None) for i in range(100, 300)),
    ]
    sequences = sorted(
        pack_sequences(documents(spark, rows), vocabulary(), length).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {length}
    unpacked = []
    for row in sequences:
        assert list(accumulate((piece.length for piece in row.pieces), initial=0)) == [
            *(piece.offset for piece in row.pieces),
            row.n_tokens,
        ]
        for piece in row.pieces:
            if piece.start == 0:
                unpacked.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.doc_id, piece.start) == (
                unpacked[-1][0],
                len(unpacked[-1][2]),
            )
            unpacked[-1][2].extend(
                np.frombuffer(row.ids, ID_TYPE)[
                    piece.offset : piece.offset + piece.length
                ]
            )
    assert all(n_tokens == len(ids) for _, n_tokens, ids in unpacked)
    expected = Counter(
        (doc_id, get_expected_token_ids(text, vocabulary()))
        for doc_id, text, *_ in rows
    )
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in unpacked) == expected


@pytest.mark.parametrize(
    ("n_docs", "sizes"), [(0, []), (11, [8, 8]), (12, [8, 4]), (16, [8, 8])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, n_docs, sizes):
    sequences_df = pack_sequences(
        documents(spark, [(doc_id, None) for doc_id in range(n_docs)]), vocabulary(), 8
    )
    assert [
        np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in sorted(sequences_df.collect())
    ] == [[1] * n for n in sizes]


def test_query_checksums_match_tokenizer_output(spark, sample_dir):
    texts = dict(collect_sql_rows("SELECT doc_id, text FROM documents", sample_dir))
    vocab = Vocabulary.load("word_bpe_49k.json", end_id=2)
    ids = [get_expected_token_ids(text, vocab) for text in texts.values()]
    expected = list(
        zip(
            texts,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(checksum, ids),
        )
    )
    assert collect_sorted_rows(queries.stored_token_ids(spark, sample_dir)) == expected

    ids, lengths = {
        doc_id: get_expected_token_ids(text, vocabulary())
        for doc_id, text in texts.items()
    }, Counter()
    for piece in queries.packed_pieces(spark, sample_dir).collect():
        assert piece.ids_crc32 == checksum(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        lengths[piece.doc_id] += piece.length
    assert lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
