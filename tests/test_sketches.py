"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from shoptrail.queries import profiling
from shoptrail.queries.sql_fragments import OBJECTIVE_NAMES, UTC_DAY
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_daily_reach(spark, data_dir):
    exact_sql = f"""
        WITH dated AS (SELECT {UTC_DAY} AS seen, session, aid FROM session_events)
        SELECT day, count(*) FILTER (seen = day), count(DISTINCT session) FILTER (seen = day),
            count(DISTINCT aid) FILTER (seen = day), count(DISTINCT session), count(DISTINCT aid)
        FROM (SELECT DISTINCT seen AS day FROM dated) JOIN dated ON day - seen BETWEEN 0 AND 6
        GROUP BY day ORDER BY day"""
    estimates = collect_sorted_rows(profiling.approx_daily_reach(spark, data_dir))
    for estimated, expected in zip(
        estimates, connect_duckdb(data_dir).execute(exact_sql).fetchall(), strict=True
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_session_quantiles(spark, data_dir):
    sql_by_metric = {
        "length": "SELECT count(*) AS v FROM session_events GROUP BY session",
        "duration_ms": "SELECT max(ts) - min(ts) AS v FROM session_events GROUP BY session",
        "gap_ms": "SELECT ts - lag(ts) OVER (PARTITION BY session ORDER BY ts) AS v FROM session_events QUALIFY v >= 0",
    }
    rows = collect_sorted_rows(profiling.approx_session_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (metric, percentile)
        for metric in sorted(sql_by_metric)
        for percentile in (50, 90, 99)
    ]
    for metric, percentile, n, estimate in rows:
        values = sorted(
            value
            for (value,) in connect_duckdb(data_dir)
            .execute(sql_by_metric[metric])
            .fetchall()
        )
        assert n == len(values)
        if not values:
            assert estimate is None
            continue
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * n + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_heavy_hitters(spark, data_dir):
    exact_sql = f"""
        SELECT type, aid, count(*), sum(count(*)) OVER (PARTITION BY type)
        FROM session_events WHERE type IN {OBJECTIVE_NAMES} GROUP BY type, aid"""
    estimates = {
        (event_type, aid): n
        for event_type, aid, n in profiling.approx_popular_items(
            spark, data_dir
        ).collect()
    }
    for event_type, aid, count, total in (
        connect_duckdb(data_dir).execute(exact_sql).fetchall()
    ):
        if (event_type, aid) in estimates:
            assert (
                count >= 0.001 * total >= abs(estimates.pop((event_type, aid)) - count)
            )
        else:
            assert count < 0.002 * total
    assert estimates == {}
