"""Test exact deduplication against plain Python and SQL reference implementations."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.documents import document_key, join_documents
from shoptrail.llm.exact_dedup import (
    ENTRY_DTYPE,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from shoptrail.runtime import materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    check_and_collect_rows,
    collect_sql_rows,
)
from tests.support import sort_nulls_first, get_physical_plan, collect_sorted_rows


def brute_force_dedup(rows, choose):
    groups, expected = defaultdict(list), []
    for doc_id, text, *_ in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        keep_id, digest = (
            choose(set(ids) - {None}, default=None),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        expected += [
            (member_id, keep_id, len(ids), i == ids.index(keep_id), digest)
            for i, member_id in enumerate(ids)
        ]
    return sort_nulls_first(expected)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_edge_case_rows(spark, keep, choose):
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS), keep)
    ) == brute_force_dedup(EDGE_CASE_ROWS, choose)


@pytest.mark.parametrize("fan_in", [2, 8])
def test_skewed_input_with_multiple_shuffle_rounds(spark, limit_groups, fan_in):
    limit_groups(60)
    rng = random.Random(1)
    rows = [
        (doc_id, "Hot" if doc_id % 3 == 0 else f"text {rng.randrange(300)}")
        for doc_id in range(900)
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows, 7), fan_in=fan_in)
    ) == brute_force_dedup(rows, min)


def test_entries_with_same_digest_and_different_checksums_are_not_merged():
    identity_a = b"d" * 32 + b"a" * 16
    identity_b = b"d" * 32 + b"a" * 15 + b"\0"
    runs = [
        np.array([(identity, False, doc_id, 0, 1)], ENTRY_DTYPE)
        for identity, doc_id in [(identity_a, 7), (identity_b, 8), (identity_a, 3)]
    ]
    assert merge_runs(runs, "smallest")[["doc_id", "copies"]].tolist() == [
        (8, 1),
        (3, 2),
    ]


def test_drop_duplicates_keeps_one_complete_row_per_text(spark):
    deduped_rows = check_and_collect_rows(
        drop_exact_duplicates(documents(spark, EDGE_CASE_ROWS), "largest")
    )
    assert set(deduped_rows) <= set(EDGE_CASE_ROWS)
    assert sorted(ascii_lower(row[1]) for row in deduped_rows) == sorted(
        {ascii_lower(row[1]) for row in EDGE_CASE_ROWS}
    )
    assert [row[0] for row in deduped_rows] == [
        row[0] for row in brute_force_dedup(EDGE_CASE_ROWS, max) if row[3]
    ]


def test_join_documents_shuffles_text_once(spark):
    docs_df = materialize_as_table(documents(spark, EDGE_CASE_ROWS))
    keys_df = materialize_as_table(docs_df.select(document_key())).hint("merge")
    assert (
        get_physical_plan(join_documents(docs_df, keys_df, document_key())).count(
            "Exchange"
        )
        == 2
    )


def test_empty_input(spark):
    assert collect_sorted_rows(find_exact_duplicates(documents(spark, []))) == []


def test_rejects_non_power_of_two_fan_in(spark):
    with pytest.raises(ValueError, match="power of two"):
        find_exact_duplicates(documents(spark, []), fan_in=3)


def test_query_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(
        queries.exact_duplicates(spark, sample_dir)
    ) == collect_sql_rows(queries.EXACT_COPIES_SQL, sample_dir)
