"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import jaccard_join, queries
from shoptrail.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from shoptrail.llm.shingles import JaccardSimilarity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    ascii_lower,
    check_and_collect_rows,
    generate_text,
    collect_sql_rows,
    split_words,
)
from tests.support import sort_nulls_first, collect_sorted_rows


def get_shingles(text, width):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def brute_force_jaccard_join(rows, similarity):
    shingle_sets = [get_shingles(row[1], similarity.words) for row in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        union_size = len(shingle_sets[i] | shingle_sets[j])
        if (
            union_size
            and len(shingle_sets[i] & shingle_sets[j])
            >= Fraction(str(similarity.threshold)) * union_size
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    component_members = [
        [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in labels
    ]
    return sort_nulls_first(
        (row[0], len(shingles), min(set(ids) - {None}, default=None), len(ids))
        for row, shingles, ids in zip(rows, shingle_sets, component_members)
    )


def assert_equals_brute_force(spark, rows, similarity):
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), similarity)
    )
    assert actual == brute_force_jaccard_join(rows, similarity)
    return actual


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉé \n\t\x1f\u00a0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hash_sets = [
        set(hashes.tolist())
        for hashes in JaccardSimilarity(width).shingle_sets(pa.array(texts))
    ]
    shingle_sets = [get_shingles(text, width) for text in texts]
    assert [len(left & right) for left in hash_sets for right in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_edge_case_rows(spark):
    assert_equals_brute_force(
        spark,
        [
            *EDGE_CASE_ROWS,
            (11, replace_random_words(generate_text(5, 60_000), 1, 300), None, None),
        ],
        JaccardSimilarity(),
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{number}" for number in range(400)]
    spans = [
        (0, 20),
        (0, 17),
        (100, 120),
        (100, 116),
        *((200 + shift, 240 + shift) for shift in range(0, 90, 3)),
    ]
    rows = [
        (doc_id, " ".join(words[start:end]))
        for doc_id, (start, end) in enumerate(spans)
    ]
    actual = assert_equals_brute_force(spark, rows, JaccardSimilarity(1, 0.85))
    assert [row[2] for row in actual] == [0, 0, 2, 3, *[4] * 30]


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(1, 0.7), JaccardSimilarity(2, 0.4)],
    ids=["words", "pairs"],
)
def test_finds_edges_missed_by_pivots_in_dense_corpus(spark, limit_groups, similarity):
    limit_groups(300)
    rng = random.Random(2)
    vocabulary = "abcdefghijklmnopqr"[: 18 // similarity.words - 2]
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12))))
        for doc_id in range(250)
    ]
    actual = assert_equals_brute_force(spark, rows, similarity)
    assert 20 < len({row[2] for row in actual}) < 230


def test_large_cluster_and_common_passage_produce_few_candidate_pairs(
    spark, limit_groups, monkeypatch
):
    limit_groups(50)
    pair_counts = []
    original_links = jaccard_join._links

    def links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    near_duplicates = [
        replace_random_words(generate_text(1, 120), seed, seed % 4)
        for seed in range(300)
    ]
    texts_with_passage = [
        f"{generate_text(2, 80)} {generate_text(seed, 25)}" for seed in range(10, 210)
    ]
    assert_equals_brute_force(
        spark,
        list(enumerate(near_duplicates + texts_with_passage)),
        JaccardSimilarity(4, 0.85),
    )
    assert sum(pair_counts) < 1000


def test_drop_near_duplicates_keeps_first_row_per_component(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (11, replace_random_words(generate_text(3, 70), 1, 1), "en", "web"),
    ]
    deduped_rows = check_and_collect_rows(drop_near_duplicates(documents(spark, rows)))
    assert set(deduped_rows) <= set(rows)
    assert [row[0] for row in deduped_rows] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        7,
        8,
        9,
        10,
    ]


def test_empty_input(spark):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == collect_sql_rows(queries.NEAR_DUPLICATES_SQL, sample_dir)
