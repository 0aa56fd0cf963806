"""Properties of the array helpers that run inside tasks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.functions import kernels

IDS = st.integers(-3, 3) | st.sampled_from([-(2**63), 2**63 - 1])
deterministic_settings = settings(derandomize=True, database=None, deadline=None)


def int64_array(values):
    return np.array(values, np.int64)


@deterministic_settings
@given(
    st.lists(
        st.lists(st.tuples(IDS, st.integers(-(2**55), 2**55)), min_size=1, max_size=9),
        min_size=1,
        max_size=9,
    )
)
def test_sums_by_id_are_exact_beyond_float_precision(parts):
    expected = Counter()
    for part in parts:
        for key, amount in part:
            expected[key] += amount
    ids, sums = kernels.sum_by_id(tuple(int64_array(part).T) for part in parts)
    assert list(zip(ids.tolist(), sums.tolist())) == sorted(expected.items())


@deterministic_settings
@given(st.sets(IDS), st.lists(IDS))
def test_look_up_finds_the_index_or_says_that_there_is_none(known, wanted):
    ordered = sorted(known)
    expected = [ordered.index(key) if key in known else -1 for key in wanted]
    assert (
        kernels.lookup_indices(int64_array(ordered), int64_array(wanted)).tolist()
        == expected
    )


@deterministic_settings
@given(st.lists(IDS | st.sampled_from([255, 256, 2**16 - 1, 2**16, 2**32])))
def test_descending_order_keeps_ties_in_place_however_far_apart_the_scores_lie(scores):
    expected = sorted(range(len(scores)), key=lambda index: -scores[index])
    assert kernels.argsort_descending(int64_array(scores)).tolist() == expected


@deterministic_settings
@given(st.lists(st.tuples(IDS, IDS)))
def test_groups_hold_each_row_once_in_key_order(keys):
    groups = kernels.group_row_indices(*int64_array(keys).reshape(-1, 2).T)
    expected = [
        [row for row, other in enumerate(keys) if other == key]
        for key in sorted(set(keys))
    ]
    assert [group.tolist() for group in groups] == expected


def test_a_slice_of_a_list_column_is_scaled_list_by_list():
    values, offsets = kernels.flatten_lists(pa.array([[9], [1, 2], [], [3]])[1:])
    assert kernels.scale_lists(values, offsets, pa.array([10, 20, 30])).tolist() == [
        10,
        20,
        90,
    ]


def test_a_score_beyond_64_bits_fails_and_does_not_wrap_around():
    assert kernels.sum_by_id([(int64_array([1, 2]), int64_array([2**62, 2**62]))])[
        1
    ].tolist() == [2**62, 2**62]
    with pytest.raises(OverflowError):
        kernels.sum_by_id([(int64_array([1, 1]), int64_array([2**62, 2**62]))])
    with pytest.raises(OverflowError):
        kernels.scale_lists(
            int64_array([2**32]), int64_array([0, 1]), pa.array([2**31])
        )
