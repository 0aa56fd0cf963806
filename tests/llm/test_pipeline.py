"""End-to-end tests for the corpus pipeline."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    check_and_collect_rows,
    generate_text,
    split_words,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def run_pipeline_on_rows(spark, tmp_path, rows):
    """Run the pipeline and return the rows from each of the first four stages and the packed document count per ID."""
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/stages"
    ).collect()
    stage_outputs = [
        check_and_collect_rows(spark.read.parquet(f"{tmp_path}/stages/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    return *stage_outputs, Counter(
        piece.doc_id for row in sequences for piece in row.pieces if piece.start == 0
    )


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    alphabets = {"aa": "abcdefgh", "bb": "stuvwxyz"}
    clean_rows = [
        (i, generate_text(i, 100, alphabets[lang]), lang, f"s{i % 3}")
        for i, lang in enumerate([*alphabets] * 30)
    ]
    injected_rows = [
        (100, "1 2 3", "aa", "s0"),
        (-1, clean_rows[5][1], "bb", "s1"),
        (101, replace_random_words(clean_rows[8][1], 1, 1), None, "s2"),
    ]
    lang_filtered, exact_deduped, near_deduped, mixed, packed_counts = (
        run_pipeline_on_rows(spark, tmp_path, clean_rows + injected_rows)
    )
    assert [row[0] for row in lang_filtered] == [-1, *range(60), 101]
    assert exact_deduped == lang_filtered[1:]
    assert near_deduped == clean_rows
    assert sum(len(split_words(text)) for _, text, _, _ in mixed) == pytest.approx(
        1.5 * 6000, abs=150
    )
    assert Counter(source for *_, source in mixed) == {"s0": 40, "s1": 17, "s2": 33}
    assert packed_counts == Counter(doc_id for doc_id, *_ in mixed)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    lang_filtered, exact_deduped, near_deduped, mixed, packed_counts = (
        run_pipeline_on_rows(spark, tmp_path, rows)
    )
    assert (
        set(rows)
        >= set(lang_filtered)
        >= set(exact_deduped)
        >= set(near_deduped)
        >= set(mixed)
    )
    assert [len(lang_filtered), len(exact_deduped), len(near_deduped)] == (
        [12, 9, 9] if rows else [0, 0, 0]
    )
    assert packed_counts == Counter(doc_id for doc_id, *_ in mixed)
