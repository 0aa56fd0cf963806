"""Test content-defined chunking, and compare substring deduplication with a sequential reference implementation."""

from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.batches import to_byte_buffer
from shoptrail.llm.substring_dedup import (
    GEAR_TABLE,
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, collect_sql_rows
from tests.support import sort_nulls_first, collect_sorted_rows


def split_into_chunks(*texts, radius=20):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    return [
        data[start:end].tobytes().decode()
        for start, end in pairwise(find_chunk_boundaries(data, offsets, radius))
    ]


def sequential_substring_dedup(rows, min_span_bytes=100):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        flagged_chunks = [
            (chunk in seen or bool(seen.add(chunk)), chunk)
            for chunk in split_into_chunks(text)
        ]
        runs = [
            (is_duplicate, "".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, itemgetter(0))
        ]
        deduped_text = "".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run.encode()) < min_span_bytes
        )
        results.append((doc_id, len(text) - len(deduped_text), deduped_text))
    return results


@given(st.binary(max_size=100))
def test_gear_hashes_match_rolling_hash_formula(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text(max_size=150), min_size=1, max_size=4), st.integers(1, 20))
def test_chunks_respect_character_boundaries_and_are_independent_of_batching(
    texts, radius
):
    batch_chunks = split_into_chunks(*texts, radius=radius)
    assert "".join(batch_chunks) == "".join(texts)
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text, radius=radius)
    ]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:5000]}something new{text[5000:]}")
    assert len(set(before) - set(after)) <= 3 < 200 < len(before)


def test_removes_duplicate_passages_from_all_but_first_document(spark, limit_groups):
    limit_groups(40)
    passages = [
        (
            generate_text(1000, 51)
            if doc_id % 3 == 0
            else generate_text(1000 + doc_id % 150, 51)
        )
        for doc_id in range(300)
    ]
    rows = [
        (i, f"{generate_text(i, i % 37)} {passage} {generate_text(2000 + i, 30)}")
        for i, passage in enumerate(passages)
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 200)} {generate_text(0, 8)}")
        for doc_id in range(300, 400)
    ]
    result_df = remove_repeated_passages(documents(spark, rows))
    actual = collect_sorted_rows(result_df, "doc_id", "removed_chars", "text")
    assert actual == sequential_substring_dedup(rows)
    duplicate_ids = [
        doc_id
        for doc_id, passage in enumerate(passages)
        if passage in passages[:doc_id]
    ]
    assert [
        doc_id for doc_id, removed_chars, _ in actual if removed_chars
    ] == duplicate_ids


def test_removes_duplicate_passage_of_single_repeated_word(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {'again ' * 51}{generate_text(9 + doc_id, 30)}",
        )
        for doc_id in (1, 2)
    ]
    _, row = sorted(remove_repeated_passages(documents(spark, rows)).collect())
    assert row.text.count("again") < 12 and row.text.replace("again ", "") == rows[1][
        1
    ].replace("again ", "")


def test_spans_use_code_point_offsets_in_text_without_spaces(spark):
    passage, filler_a, filler_b = (
        generate_text(seed, 60, "漢字かなカナ語文書🙂").replace(" ", "")
        for seed in range(3)
    )
    text = filler_b + passage + filler_a[::-1] + passage
    _, row = sorted(
        remove_repeated_passages(
            documents(spark, [(1, filler_a + passage), (2, text)])
        ).collect()
    )
    (first_start, first_length), (second_start, second_length) = row.spans
    assert (
        row.text
        == text[:first_start]
        + text[first_start + first_length : second_start]
        + text[second_start + second_length :]
    )
    assert text[first_start : first_start + first_length] in passage


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (11, generate_text(2, 60), "en", "web"),
        (12, generate_text(5, 60_000), "en", "web"),
    ]
    duplicate_ids = {11, 12}
    expected = [
        (doc_id, len(text), "") if doc_id in duplicate_ids else (doc_id, 0, text or "")
        for doc_id, text, *_ in rows
    ]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "removed_chars", "text"
    ) == sort_nulls_first(expected)


def test_empty_input(spark):
    assert collect_sorted_rows(remove_repeated_passages(documents(spark, []))) == []


def test_query_matches_sequential_reference(spark, sample_dir):
    expected = sequential_substring_dedup(
        collect_sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    )
    assert (
        collect_sorted_rows(
            queries.repeated_passages(spark, sample_dir),
            "doc_id",
            "removed_chars",
            "text",
        )
        == expected
    )
