"""Tests for features and profiling on small event logs with hand-computed expected values."""

import math

import pytest

from shoptrail.functions.events import DAY_MS
from shoptrail.operators import features, ordering, popularity, profiling
from shoptrail.sources.tables import read_events
from tests.support import (
    WORKED_EXAMPLE,
    clicks,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def events(spark):
    return table(spark, WORKED_EXAMPLE)


def test_session_item_features(events):
    assert collect_sorted_rows(features.session_item_features(events)) == [
        (1, 100, 3, 1, 1, 1, 4, 0, pytest.approx(400 / 3), 0, 270),
        (1, 200, 1, 0, 1, 0, 3, 3, 0, 0, 0),
        (1, 300, 1, 1, 0, 0, 1, 1, 0, 0, 0),
        (2, 200, 1, 1, 0, 0, 1, 1, 0, 0, 0),
        (2, 300, 1, 1, 0, 0, 0, 0, 0, 0, 0),
        (3, 400, 1, 1, 0, 0, 0, 0, 0, 0, 0),
        (4, 300, 1, 0, 0, 1, 1, 1, 0, 0, 0),
        (4, 500, 1, 0, 0, 1, 0, 0, 0, 0, 0),
    ]


def test_read_events_accepts_missing_seq_and_int32_ids(spark, events, tmp_path):
    events.selectExpr("session", "int(aid) AS aid", "ts", "type").write.parquet(
        f"{tmp_path}/events"
    )
    external_df = read_events(spark, f"{tmp_path}/events")
    assert collect_sorted_rows(
        features.session_item_features(external_df)
    ) == collect_sorted_rows(features.session_item_features(events))


def test_session_item_features_use_single_shuffle(events):
    assert (
        get_physical_plan(features.session_item_features(events)).count("Exchange") == 1
    )


def test_session_features(events):
    assert collect_sorted_rows(features.session_features(events)) == [
        (1, 5, 3, 0.4, 400, 2, 2, 1, 0.4, 0.4, 0.2),
        (2, 2, 2, 0, 1.5, 2, 0, 0, 1, 0, 0),
        (3, 1, 1, 0, 0, 1, 0, 0, 1, 0, 0),
        (4, 2, 2, 0, 0, 0, 0, 2, 0, 0, 1),
    ]


def test_unknown_event_types_only_count_toward_session_length(spark):
    events = table(
        spark,
        [
            (1, 0, 5, 0, "views"),
            (1, 1, 5, 0, None),
            (1, 2, 5, 0, "Clicks"),
            (1, 3, 5, 0, "carts"),
        ],
    )
    assert collect_sorted_rows(
        features.session_features(events), "session_length", "click_count", "cart_ratio"
    ) == [(4, 0, 0.25)]
    assert collect_sorted_rows(features.type_sequences(events, 3)) == [
        (1, "other other carts")
    ]
    assert collect_sorted_rows(
        features.event_features(events), "position", "is_click", "weight"
    ) == [
        (1, 0, None),
        (2, 0, None),
        (3, 0, None),
        (4, 0, 3),
    ]


def test_gap_features_skip_session_boundaries(events):
    assert collect_sorted_rows(features.session_gap_features(events)) == [
        (1, 100, 240),
        (2, 1.5, 1.5),
        (3, None, None),
        (4, 0, 0),
    ]
    assert collect_sorted_rows(
        features.adjacent_gap_features(events).filter("session <= 2")
    ) == [
        (1, 100, 135, 65),
        (1, 200, 100, 30),
        (1, 300, 30, 240),
        (2, 200, None, 1.5),
        (2, 300, 1.5, None),
    ]


def test_training_samples_keep_item_zero_and_do_not_pad(spark):
    samples_df = features.build_training_samples(
        clicks(spark, {1: [0, 4, 0, 9], 2: [3]}), max_history=2
    )
    assert collect_sorted_rows(samples_df, "position", "history", "target_aid") == [
        (2, "0", 4),
        (3, "0 4", 0),
        (4, "4 0", 9),
    ]


def test_cart_counts_as_conversion_only_after_first_click(spark):
    rows = [
        (1, 0, 5, 10, "carts"),
        (1, 1, 5, 10, "clicks"),
        (2, 0, 5, 10, "clicks"),
        (2, 1, 5, 10, "carts"),
    ]
    result_df = features.item_features(table(spark, [*rows, (3, 0, 6, 10, "orders")]))
    assert collect_sorted_rows(result_df, "aid", "cart_rate", "order_rate") == [
        (5, 0.5, 0),
        (6, None, None),
    ]


@pytest.mark.parametrize("limit", [100_000, 2], ids=["ordinary item", "hot item"])
def test_point_in_time_popularity_includes_window_start_and_excludes_current_ts(
    spark, limit_groups, limit
):
    limit_groups(limit)
    rows = [
        (n, 0, 7, ts, "clicks")
        for n, ts in enumerate([0, 0, 1, DAY_MS, DAY_MS + 1, 7 * DAY_MS + 1])
    ]
    result_df = features.point_in_time_popularity(table(spark, [*rows, rows[0]]))
    assert collect_sorted_rows(result_df, "session", "events_1d", "events_7d") == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 3, 3),
        (3, 4, 4),
        (4, 2, 5),
        (5, 0, 3),
    ]


def test_session_length_stats(events):
    stats = profiling.session_length_stats(events).first()
    assert tuple(stats) == pytest.approx((4, 2.5, math.sqrt(3), 1, 2, 4.1, 4.91, 5))


def test_preview_returns_requested_session(events):
    assert collect_sorted_rows(
        profiling.preview_session(events, session=4, n_events=1)
    ) == [(1, 4, 300, 9000, "orders")]


def test_decay_halves_with_each_half_life(spark):
    rows = [
        (1, 0, 5, 20_000, "carts"),
        (1, 1, 5, 10_000, "carts"),
        (1, 2, 5, 0, "carts"),
    ]
    events = table(spark, rows + [(2, seq, 6, 20_000, "carts") for seq in (0, 1)])
    assert collect_sorted_rows(popularity.decayed_popularity(events, 10)) == [
        ("carts", 5, 1.75, 3),
        ("carts", 6, 2, 2),
    ]
    assert collect_sorted_rows(popularity.top_items(events, 1), "aid") == [(5,)]
    assert collect_sorted_rows(
        popularity.top_items(events, 1, half_life_s=10), "aid"
    ) == [(6,)]


def test_bot_session_items_are_not_collected_to_driver(spark, monkeypatch):
    collected_row_counts = []
    original_range_offsets = ordering._range_offsets

    def spy_range_offsets(sums_df, *args):
        collected_row_counts.append(sums_df.count())
        return original_range_offsets(sums_df, *args)

    monkeypatch.setattr(ordering, "_range_offsets", spy_range_offsets)
    bot_events_df = spark.range(600_000).selectExpr(
        "1L AS session",
        "id AS seq",
        "if(id % 3 = 0, 0, id) AS aid",
        "1000 * id AS ts",
        "'clicks' AS type",
    )
    result_df = (
        features.session_item_features(bot_events_df)
        .groupBy("isin_0_count", "isin_0_aid_gap_max")
        .count()
    )
    assert collect_sorted_rows(result_df) == [(1, 0, 400_000), (200_000, 3, 1)]
    assert collected_row_counts == [8, 8]
