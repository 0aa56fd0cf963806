"""Tests for ordering and skew handling. Splitting a hot key must spread its rows across partitions without changing results."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import ordering, skew
from tests.support import (
    sort_nulls_first,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

HOT_KEY = 1


@pytest.fixture
def skewed(spark, limit_groups):
    """Return skewed rows and their DataFrame. Key 1 has 600 of the 700 rows, half of which are identical."""
    limit_groups(100)
    rng = random.Random(1)
    rows = [(HOT_KEY, 500, 0)] * 300 + [
        (HOT_KEY, rng.randrange(1000), n + 1) for n in range(300)
    ]
    rows += [(2 + n % 30, rng.randrange(5), n) for n in range(100)]
    return rows, table(
        spark, rng.sample(rows, len(rows)), "key bigint, at bigint, value bigint"
    )


def max_partition_share(df):
    partition_sizes = Counter(
        row.task for row in df.select(F.spark_partition_id().alias("task")).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_oversized_keys_are_hot(skewed):
    _, df = skewed
    assert collect_sorted_rows(
        df.filter(skew.find_hot_keys(df, ["key"]).is_hot()).select("key").distinct()
    ) == [(HOT_KEY,)]
    assert len(skew.find_hot_keys(df, ["key"], fan_out=50).pieces_by_hash) == 31


def test_sampling_detects_key_with_one_third_of_rows(spark):
    df = spark.range(900_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("key")
    )
    assert df.filter(skew.find_hot_keys(df, ["key"]).is_hot()).count() == 300_000
    assert not skew.find_hot_keys(df.filter("key >= 0"), ["key"])


@pytest.mark.parametrize("reach", [1, 25])
def test_lag_and_lead_cross_hot_key_block_boundaries(skewed, reach):
    rows, df = skewed
    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(row for row in rows if row[0] == key)
        padded_values = [None] * reach + [row[2] for row in group] + [None] * reach
        expected += [
            (*row, n + 1, len(group), padded_values[n], padded_values[n + 2 * reach])
            for n, row in enumerate(group)
        ]

    def build_lag_lead_columns(window):
        return {
            "back": F.lag("value", reach).over(window),
            "ahead": F.lead("value", reach).over(window),
        }

    result_df = ordering.with_ordered_window(
        df,
        ["key"],
        ["at", "value"],
        build_lag_lead_columns,
        reach,
        skew.find_hot_keys(df, ["key"]),
    )
    assert collect_sorted_rows(result_df) == sort_nulls_first(expected)
    assert max_partition_share(result_df) < 0.3


def test_ordinals_and_running_totals_continue_across_range_partitions(spark):
    rows = [(n % 2, n, n % 7) for n in range(200)]
    df = table(spark, rows[::-1], "key bigint, at bigint, value bigint")
    assert collect_sorted_rows(
        ordering.with_ordinal(df, ["key"], [F.desc("at")]), "at", "position", "length"
    ) == [(n, 100 - n // 2, 100) for n in range(200)]
    cumulative_sums = list(accumulate(value for _, _, value in rows))
    totals_df = ordering.with_running_totals(df, [], ["at"], ["value"])
    assert collect_sorted_rows(totals_df, "at", "value_so_far", "value_total") == [
        (n, cumulative_sums[n], cumulative_sums[-1]) for n in range(200)
    ]


def test_top_k_limits_groups_before_shuffle(skewed):
    _, df = skewed
    top_k_df = ordering.top_k(df, ["key"], [F.desc("value")], 2)
    assert collect_sorted_rows(
        top_k_df.filter(F.col("key") == HOT_KEY), "rank", "value"
    ) == [(1, 300), (2, 299)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)


def test_skew_join_matches_plain_join(spark, skewed):
    _, df = skewed
    left_df = df.distinct()
    right_df = table(
        spark, [(HOT_KEY, "a"), (HOT_KEY, "b"), (2, "c")], "key bigint, name string"
    )
    joined_df = skew.skew_join(
        left_df,
        right_df,
        ["key"],
        spread_by="value",
        hot=skew.find_hot_keys(left_df, ["key"]),
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max_partition_share(joined_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("n_keys", [10, 1500], ids=["broadcast", "shuffled"])
def test_lookup_join_matches_plain_join(spark, skewed, how, n_keys):
    _, df = skewed
    right_df = spark.range(1, 2 * n_keys, 2).selectExpr("id AS key", "-id AS negated")
    assert collect_sorted_rows(
        skew.lookup_join(df, right_df, ["key"], how)
    ) == collect_sorted_rows(df.join(right_df, "key", how))


def test_group_totals_are_added_for_hot_and_non_hot_keys(skewed):
    rows, df = skewed
    group_sizes = Counter(row[0] for row in rows)
    totals_df = skew.with_group_totals(
        df, skew.find_hot_keys(df, ["key"]), size=F.count("*")
    )
    assert collect_sorted_rows(totals_df) == sort_nulls_first(
        (*row, group_sizes[row[0]]) for row in rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    _, df = skewed
    right_df = table(
        spark, [(HOT_KEY, "a"), (HOT_KEY, "b"), (2, "c")], "key bigint, name string"
    )
    joined_df = skew.salted_join(df, right_df, ["key"], how, spread_by="value")
    assert "_piece" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(right_df, "key", how)
    )


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    retained_rows = set(
        collect_sorted_rows(
            skew.bitmap_prefilter(
                spark.range(-50_000, 50_000), spark.range(-3000, 3000, 3), ["id"]
            )
        )
    )
    matching_rows = {(key,) for key in range(-3000, 3000, 3)}
    assert retained_rows >= matching_rows and len(retained_rows - matching_rows) < 20


def test_exceeding_max_hot_keys_is_logged(skewed, monkeypatch, caplog):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    skew.find_hot_keys(skewed[1], ["key"], fan_out=50)
    assert "stay whole" in caplog.text


def test_with_ordinal_rejects_too_many_groups(spark):
    with pytest.raises(ValueError, match="groups of"):
        ordering.with_ordinal(spark.range(2 * skew.MAX_HOT_KEYS), ["id"], ["id"])
