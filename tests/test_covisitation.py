"""Tests for co-visitation against hand-computed values and a brute-force reference."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shoptrail import schemas
from shoptrail.operators import covisitation, top_products
from shoptrail.operators.covisitation import CovisitationModel
from tests.support import (
    WORKED_EXAMPLE,
    matrix_to_dict,
    clicks,
    brute_force_covis_matrix,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

# With this group size limit, a matrix row strip holds 15 cells and sessions with 16 or more items count as wide.
SMALL_STRIP_SIZE = 1500


def generate_skewed_events(n_robots=0):
    """Generate sessions over 80 items with Zipf-distributed popularity, plus ``n_robots`` long bot sessions."""
    rng, items = random.Random(3), range(80)
    session_lengths = [rng.randint(1, 12) for _ in range(250)] + [90] * n_robots
    return [
        (
            session,
            seq,
            aid,
            seq,
            rng.choice(
                ["clicks", "clicks", "clicks", "carts", "orders", "views", None]
            ),
        )
        for session, length in enumerate(session_lengths)
        for seq, aid in enumerate(
            rng.choices(items, [1 / (1 + item) for item in items], k=length)
        )
    ]


def generate_histories():
    rng = random.Random(4)
    return {
        session: rng.choices([0, 0, *range(90)], k=rng.randint(1, 8))
        for session in range(120)
    }


def compute_exact_scores(matrix, history):
    scores = Counter()
    for (x, y), score in matrix.items():
        scores[y] += history.count(x) * score
    return +scores


def rank_top_k(scores, k):
    sorted_scores = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))
    return [
        (aid, score, rank) for rank, (aid, score) in enumerate(sorted_scores[:k], 1)
    ]


def test_matrix_matches_worked_example(spark):
    upper_triangle = {(100, 200): 30, (100, 300): 10, (200, 300): 4, (300, 500): 36}
    expected = {
        (100, 100): 54,
        **upper_triangle,
        **{(y, x): score for (x, y), score in upper_triangle.items()},
    }
    assert (
        matrix_to_dict(covisitation.covisitation_matrix(table(spark, WORKED_EXAMPLE)))
        == expected
    )


def test_recommendations_from_matrix_match_worked_example(spark):
    model = CovisitationModel.from_matrix(
        covisitation.covisitation_matrix(table(spark, WORKED_EXAMPLE))
    )
    recommendations_df = model.recommend(
        clicks(spark, {1: [100, 100, 300], 2: [200], 3: [400]})
    )
    assert collect_sorted_rows(
        recommendations_df, "session", "rank", "aid", "score"
    ) == [
        (1, 1, 100, 118),
        (1, 2, 200, 64),
        (1, 3, 500, 36),
        (1, 4, 300, 20),
        (2, 1, 100, 30),
        (2, 2, 300, 4),
    ]


def test_unweighted_events_are_logged(spark, caplog):
    events_df = table(
        spark, [*WORKED_EXAMPLE, (1, 5, 100, 0, "views"), (1, 6, 100, 0, None)]
    )
    assert covisitation.log_unweighted_events(events_df) == 2
    assert "2 events are left out" in caplog.text


@pytest.mark.parametrize("n_robots", [0, 2, covisitation.MAX_FACTORED_SESSIONS + 2])
@pytest.mark.parametrize("k", [4, 20], ids=["within a strip", "beyond a strip"])
def test_retrieval_is_exact_with_truncated_rows(spark, limit_groups, n_robots, k):
    limit_groups(SMALL_STRIP_SIZE)
    events = generate_skewed_events(n_robots)
    histories = generate_histories()
    matrix = brute_force_covis_matrix(events)
    model = CovisitationModel.fit(table(spark, events))
    assert (model.factors is not None) == (n_robots > 0)

    top_k_by_session = {
        session: rank_top_k(compute_exact_scores(matrix, aids), k)
        for session, aids in histories.items()
    }
    expected = [
        (session, *entry)
        for session, entries in top_k_by_session.items()
        for entry in entries
    ]
    assert collect_sorted_rows(model.recommend(clicks(spark, histories), k)) == sorted(
        expected
    )

    candidates = [
        (session, aid)
        for session, aids in histories.items()
        for aid in {aids[0], 79, 500}
    ]
    scores_df = model.score(
        clicks(spark, histories), table(spark, candidates, "session bigint, aid bigint")
    )
    assert collect_sorted_rows(scores_df) == sorted(
        (*pair, compute_exact_scores(matrix, histories[pair[0]])[pair[1]])
        for pair in candidates
    )

    neighbor_scores = defaultdict(dict)
    for (x, y), score in matrix.items():
        if x != y:
            neighbor_scores[x][y] = score
    assert collect_sorted_rows(model.neighbors(k)) == sorted(
        (x, *entry)
        for x, row in neighbor_scores.items()
        for entry in rank_top_k(row, k)
    )


def test_fast_decaying_scores_avoid_full_row_scan(spark, limit_groups, monkeypatch):
    limit_groups(SMALL_STRIP_SIZE)
    monkeypatch.setattr(
        top_products, "_all_terms", lambda *_: pytest.fail("the whole row was read")
    )
    sessions = {
        1000 * aid + copy_index: [0, aid]
        for aid in range(1, 61)
        for copy_index in range(60 // aid)
    }
    recommendations_df = CovisitationModel.fit(clicks(spark, sessions)).recommend(
        clicks(spark, {1: [0]}), 3
    )
    assert collect_sorted_rows(recommendations_df, "aid", "score") == [
        (1, 60),
        (2, 30),
        (3, 20),
    ]


@pytest.mark.parametrize("n_items", [60, 1200], ids=["read deeper", "summed in full"])
def test_score_ties_are_broken_by_ascending_id(spark, limit_groups, n_items):
    limit_groups(SMALL_STRIP_SIZE)
    model = CovisitationModel.fit(
        clicks(spark, {aid: [0, aid] for aid in range(1, n_items + 1)})
    )
    assert collect_sorted_rows(
        model.recommend(clicks(spark, {1: [0]}), 3), "aid", "rank"
    ) == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("error", [0.02, 0.3])
def test_approximate_retrieval_meets_error_bound_per_session(
    spark, limit_groups, error
):
    limit_groups(SMALL_STRIP_SIZE)
    events = generate_skewed_events()
    histories = generate_histories()
    matrix = brute_force_covis_matrix(events)
    recommendations = (
        CovisitationModel.fit(table(spark, events))
        .recommend(clicks(spark, histories), 5, error)
        .collect()
    )
    for session, history in histories.items():
        scores = compute_exact_scores(matrix, history)
        recommended_scores = [
            scores[row.aid] for row in recommendations if row.session == session
        ]
        assert all(recommended_scores) and len(recommended_scores) == min(
            5, len(scores)
        )
        assert sum(recommended_scores) >= (1 - error) * sum(
            score for _, score in scores.most_common(5)
        )


def test_approximate_retrieval_skips_cell_lookups_for_long_rows(spark, monkeypatch):
    cells = [
        (x, (y * (x + 1)) % 1009, 10**6 // (y + 1))
        for x in range(3)
        for y in range(1009)
    ]
    model = CovisitationModel.from_matrix(table(spark, cells, schemas.COVISITATION))
    history_df = clicks(spark, {1: [0, 1, 2]})
    scores = compute_exact_scores({(x, y): score for x, y, score in cells}, [0, 1, 2])
    assert collect_sorted_rows(
        model.recommend(history_df, 20), "aid", "score", "rank"
    ) == sorted(rank_top_k(scores, 20))
    monkeypatch.setattr(
        top_products, "_looked_up_terms", lambda *_: pytest.fail("cells were looked up")
    )
    assert collect_sorted_rows(
        model.recommend(history_df, 2, error=0.1), "aid"
    ) == sorted((aid,) for aid, _ in scores.most_common(2))


@pytest.mark.parametrize("n_robots", [0, 2])
def test_saved_model_gives_same_recommendations_with_different_group_limit(
    spark, limit_groups, tmp_path, n_robots
):
    limit_groups(SMALL_STRIP_SIZE)
    model = CovisitationModel.fit(table(spark, generate_skewed_events(n_robots)))
    history_df = clicks(spark, generate_histories())
    model.save(str(tmp_path))
    expected = collect_sorted_rows(model.recommend(history_df, 5))
    limit_groups(100_000)
    assert (
        collect_sorted_rows(
            CovisitationModel.load(spark, str(tmp_path)).recommend(history_df, 5)
        )
        == expected
    )


def test_score_salts_join_on_hot_matrix_cell(spark, limit_groups):
    model = CovisitationModel.fit(table(spark, WORKED_EXAMPLE))
    limit_groups(100)
    candidates_df = table(
        spark, [(session, 200) for session in range(500)], "session bigint, aid bigint"
    )
    scores_df = model.score(
        clicks(spark, {session: [100] for session in range(500)}), candidates_df
    )
    assert re.search(
        r"SortMergeJoin \[row#\w+, aid#\w+, _piece", get_physical_plan(scores_df)
    )
    assert collect_sorted_rows(scores_df) == [
        (session, 200, 30) for session in range(500)
    ]


@pytest.mark.parametrize(
    "limit", [100_000, 100], ids=["ordinary", "wide sessions and hot items"]
)
def test_matrix_increments_pair_new_events_with_existing_events(
    spark, limit_groups, limit
):
    limit_groups(limit)
    events = generate_skewed_events(n_robots=1)
    existing_events = events[::3] + events[1::3]
    new_events = events[2::3]
    weight_dfs = (
        covisitation.session_item_weights(table(spark, batch))
        for batch in (existing_events, new_events)
    )
    assert matrix_to_dict(
        covisitation.matrix_increments(*weight_dfs)
    ) == brute_force_covis_matrix(events) - brute_force_covis_matrix(existing_events)
