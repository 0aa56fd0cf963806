"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import os
import sys
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import schemas

# (session, seq, aid, ts, type). Covers a repeated item, a fractional duration, a single-event session and a timestamp tie.
WORKED_EXAMPLE = [
    (1, 0, 100, 0, "clicks"),
    (1, 1, 200, 100_000, "carts"),
    (1, 2, 100, 130_000, "carts"),
    (1, 3, 300, 160_000, "clicks"),
    (1, 4, 100, 400_000, "orders"),
    (2, 0, 200, 0, "clicks"),
    (2, 1, 300, 1_500, "clicks"),
    (3, 0, 400, 5_000, "clicks"),
    (4, 0, 300, 9_000, "orders"),
    (4, 1, 500, 9_000, "orders"),
]


def get_data_dir_or_skip(name):
    """Return a data directory under ``TEST_DATA_DIR``, or skip the test if that variable is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(spark, rows, schema=schemas.EVENTS):
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def clicks(spark, items_by_session):
    """Create an events DataFrame in which each session clicks the given items one second apart."""
    rows = [
        (session, seq, aid, 1000 * seq, "clicks")
        for session, aids in items_by_session.items()
        for seq, aid in enumerate(aids)
    ]
    return table(spark, rows)


def sort_nulls_first(rows):
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_nulls_first((df.select(*columns) if columns else df).collect())


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def spy_on_calls(monkeypatch, module, name):
    """Patch a module's function and return a list that records the positional arguments of each call."""
    calls, original_func = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: calls.append(args) or original_func(*args, **kwargs),
    )
    return calls


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def get_reference_sql(query):
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        actual, expected = df.toArrow(), connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, column in zip(actual.column_names, actual.columns):
        if pa.types.is_floating(column.type):
            np.testing.assert_allclose(
                column.to_numpy(), expected[name].to_numpy(), 1e-9, 1e-12, err_msg=name
            )
        else:
            assert column.equals(expected[name]), f"column {name} differs"


def assert_valid_ranking(df, keys, k):
    """Assert that each group has at most ``k`` distinct items, ranked from 1 by descending finite score, then by ID."""
    groups = defaultdict(list)
    for row in df.collect():
        groups[tuple(row[key] for key in keys)].append(row)
    for rows in groups.values():
        assert len({row.aid for row in rows}) == len(rows) <= k
        assert all(np.isfinite(row.score) for row in rows)
        sorted_rows = sorted(rows, key=lambda row: (-row.score, row.aid))
        assert [row.rank for row in sorted_rows] == list(range(1, len(rows) + 1))
    return groups


def brute_force_covis_matrix(events):
    """Compute the co-visitation matrix from event tuples by enumerating every ordered event pair in each session."""
    weights = {"clicks": 1, "carts": 3, "orders": 6}
    events_by_session = defaultdict(list)
    matrix = Counter()
    for session, _, aid, _, event_type in events:
        if event_type in weights:
            events_by_session[session].append((aid, weights[event_type]))
    for session_events in events_by_session.values():
        for (x, x_weight), (y, y_weight) in permutations(session_events, 2):
            matrix[x, y] += x_weight * y_weight
    return matrix


def matrix_to_dict(matrix_df):
    """Collect a matrix DataFrame into a ``{(aid_x, aid_y): score}`` dict, failing on duplicate cells."""
    rows = matrix_df.collect()
    cells = {(row.aid_x, row.aid_y): row.score for row in rows}
    assert len(cells) == len(rows)
    return cells
