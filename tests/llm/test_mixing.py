"""Test that cube sampling is balanced and unbiased, and that source mixes meet targets computed in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import cube, queries
from shoptrail.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_and_collect_rows,
    collect_sql_rows,
    split_words,
)
from tests.support import sort_nulls_first, collect_sorted_rows


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    capped_sources = set()
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(
            2 * sizes[name] for name in capped_sources
        )
        budget_per_weight = remaining_budget / sum(
            weights[name] for name in sizes.keys() - capped_sources
        )
        targets = {
            name: (
                2 * size
                if name in capped_sources
                else budget_per_weight * weights[name]
            )
            for name, size in sizes.items()
        }
        sources_over_cap = {
            name for name, size in sizes.items() if targets[name] > 2 * size
        }
        if not sources_over_cap:
            return {
                name: (sizes[name], pytest.approx(target))
                for name, target in targets.items()
            }
        capped_sources |= sources_over_cap


def assert_meets_targets(plan, rows):
    assert sort_nulls_first((row.doc_id, row.size) for row in plan) == sort_nulls_first(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    assert {
        row.source: (row.source_size, row.target) for row in plan
    } == compute_expected_targets(rows)
    rows_by_source = defaultdict(list)
    for row in plan:
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        abs_error = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-3
        sampling_rate = source_rows[0].target / max(1, source_rows[0].source_size)
        assert sum(row.copies for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=2
        )


def test_samples_are_balanced_and_preserve_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.integers(0, 500, 40))
    probs = rng.uniform(size=40)
    samples = np.array(
        [
            cube.run_landing_phase(
                cube.run_flight_phase(probs, sizes, 8, rng), sizes, rng
            )
            for _ in range(1000)
        ]
    )
    assert set(samples.ravel()) == {0, 1}
    assert np.abs((samples - probs) @ sizes).max() <= sizes.max() / 2
    assert np.abs((samples - probs).sum(axis=1)).max() < 2
    np.testing.assert_allclose(samples.mean(axis=0), probs, atol=0.06)


@pytest.mark.parametrize("sizes", [[0] * 9, [7] * 9, [1] * 8 + [10**9], range(9)])
def test_flight_phase_preserves_expected_count_and_size(sizes):
    sizes, probs = np.array(sizes), np.full(9, 0.3)
    updated_probs = cube.run_flight_phase(probs, sizes, 2, np.random.default_rng(2))
    assert (updated_probs.sum(), updated_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )
    assert np.count_nonzero(updated_probs % 1) <= 2
    assert set(cube.run_landing_phase(probs, sizes, np.random.default_rng(2))) == {0, 1}


def test_landing_phase_stays_balanced_with_size_outlier():
    sizes = np.array([*range(100, 590, 10), 5000])
    probs = np.full(50, 0.3)
    rng = np.random.default_rng(4)
    assert (
        max(
            abs((cube.run_landing_phase(probs, sizes, rng) - probs) @ sizes)
            for _ in range(50)
        )
        <= np.median(sizes) / 2
    )


def test_skewed_source_is_sampled_in_blocks_deterministically(spark, limit_groups):
    limit_groups(200)
    rng = random.Random(3)
    config = MixConfig((3, 1, 2), budget=1.5, block_documents=128)
    rows = [
        (
            doc_id,
            "w " * rng.randint(0, 90),
            None,
            rng.choice(["a", "b", "b", "b", "c", None]),
        )
        for doc_id in range(1500)
    ]
    plan = plan_mix(documents(spark, rows), config).collect()
    assert_meets_targets(plan, rows)
    assert collect_sorted_rows(
        plan_mix(documents(spark, rows[::-1], 7), config)
    ) == sort_nulls_first(plan)


def test_heavily_duplicated_row_is_spread_across_partitions(spark, limit_groups):
    limit_groups(70)
    duplicate_row = (None, "same old words", None, "web")
    docs_df = documents(
        spark,
        [duplicate_row] * 1000
        + [(doc_id, f"text number {doc_id}", None, "web") for doc_id in range(20)],
    )
    config = MixConfig([1], budget=1.5)
    plan = (
        plan_mix(docs_df, config)
        .withColumn("task", F.spark_partition_id())
        .filter("doc_id IS NULL")
        .collect()
    )
    assert Counter(row.copies for row in plan) == {1: 500, 2: 500}
    assert max(Counter(row.task for row in plan).values()) < 1000 / 3
    assert (
        Counter(check_and_collect_rows(mix_sources(docs_df, config)))[duplicate_row]
        == 1500
    )


def test_edge_case_rows_are_sampled_as_planned(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    plan = plan_mix(docs_df, queries.TRAINING_MIX).collect()
    mixed_rows = check_and_collect_rows(mix_sources(docs_df, queries.TRAINING_MIX))
    assert_meets_targets(plan, EDGE_CASE_ROWS)
    assert set(mixed_rows) <= set(EDGE_CASE_ROWS)
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert sort_nulls_first(
        (doc_id, source) for doc_id, _, _, source in mixed_rows
    ) == sort_nulls_first(expected)


def test_named_weights_exclude_unlisted_sources_and_respect_copy_limit(spark):
    rows = [
        (doc_id, "one two", None, source)
        for doc_id, source in enumerate(["a", "b", None] * 10)
    ]
    for budget, expected in [
        (0.5, [(None, 10), ("a", 20), ("b", 0)]),
        (9, [(None, 40), ("a", 40), ("b", 0)]),
    ]:
        plan_df = plan_mix(documents(spark, rows), MixConfig({"a": 2, None: 1}, budget))
        assert collect_sorted_rows(plan_df.groupBy("source").sum("taken")) == expected


def test_empty_input(spark):
    assert (
        collect_sorted_rows(plan_mix(documents(spark, []), queries.TRAINING_MIX)) == []
    )


def test_query_meets_targets(spark, sample_dir):
    rows = collect_sql_rows(
        "SELECT doc_id, text, lang, source FROM documents", sample_dir
    )
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)
