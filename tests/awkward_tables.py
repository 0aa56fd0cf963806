"""Small input tables that cover the edge cases their schemas allow.

All data is synthetic, including the malformed lines and candidate lists.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

DAY_MS = 86_400_000
START_TS = 1_709_510_400_000
END_TS = START_TS + 12 * DAY_MS

ROBOT, BEST_SELLER = 77, 7
ITEM_IDS = [-5, 2**40, 2**62, *range(57)]
EVENT_TYPES = (
    ["clicks"] * 8
    + ["carts"] * 3
    + ["orders"] * 2
    + [None, "", "Clicks", "carts ", "wünsche"]
)
LOCALES = ["DE", "DE", "FR", None, "", "de", "SÜD"]

_LONG, _TEXT = pa.int64(), pa.string()
_EVENT_COLUMNS = {
    "session": _LONG,
    "seq": _LONG,
    "aid": _LONG,
    "ts": _LONG,
    "type": _TEXT,
}
TABLE_COLUMNS = {
    "session_events": {**_EVENT_COLUMNS, "locale": _TEXT, "shard": _LONG},
    "session_lines": {"line_no": _LONG, "line": _TEXT},
    "test_sessions": {
        "session": _LONG,
        "locale": _TEXT,
        "events": pa.list_(pa.struct({"aid": _LONG, "ts": _LONG, "type": _TEXT})),
    },
    "history_events": {**_EVENT_COLUMNS, "fold": _TEXT},
    "followup_events": _EVENT_COLUMNS,
    "submission_rows": {
        "line_no": _LONG,
        "run_name": _TEXT,
        "session_type": _TEXT,
        "session": _LONG,
        "candidates": _TEXT,
    },
    "item_vectors": {"aid": _LONG, "embedding": pa.list_(pa.float32())},
    "event_feed": {
        "feed_id": _LONG,
        "arrived_at": pa.timestamp("us", "UTC"),
        **_EVENT_COLUMNS,
        "locale": _TEXT,
    },
}


def _generate_session(rng, session, length, first_seq=0):
    """Generate events with tied and out-of-order timestamps, gaps of exactly one day, and non-contiguous ``seq``."""
    ts = START_TS + rng.randrange(44) * DAY_MS // 4
    locale = rng.choice(LOCALES)
    events = []
    for seq in range(first_seq, first_seq + 2 * length, 2):
        ts = min(
            END_TS, ts + rng.choices([0, 1, 1500, -700, DAY_MS], [8, 3, 12, 2, 1])[0]
        )
        aid = BEST_SELLER if rng.random() < 0.3 else rng.choice(ITEM_IDS)
        event = {
            "session": session,
            "seq": seq,
            "aid": aid,
            "ts": ts,
            "type": rng.choice(EVENT_TYPES),
        }
        events.append({**event, "locale": locale, "shard": session % 3 + (seq > 12)})
    return events


def _add_duplicates(rng, rows, hot_copies):
    rows = rows + rng.sample(rows, 10) + [rows[3]] * hot_copies
    return rng.sample(rows, len(rows))


def _generate_event_log(rng):
    sessions = [-3, 0, 2**35, *range(1, 30)]
    events = [
        event
        for session in sessions
        for event in _generate_session(rng, session, rng.randint(1, 12))
    ]
    edge_case = {
        "session": 50,
        "aid": BEST_SELLER,
        "type": "clicks",
        "locale": None,
        "shard": 0,
    }
    events += [
        {**edge_case, "seq": seq, "ts": ts}
        for seq, ts in enumerate(
            [-1, END_TS - 7 * DAY_MS - 1, END_TS - 7 * DAY_MS, END_TS]
        )
    ]
    events.append(
        {
            **edge_case,
            "session": 51,
            "seq": 0,
            "aid": 999,
            "ts": START_TS,
            "type": "views",
        }
    )
    events.append({**edge_case, "session": 52, "seq": 0, "aid": 998, "ts": END_TS})
    return _add_duplicates(
        rng, events + _generate_session(rng, ROBOT, 200), hot_copies=130
    )


def _generate_history_and_truth(rng, event_log):
    history, truth = [], []
    for session in range(100, 124):
        fold = "local_valid" if session % 4 == 0 else "ranker_train"
        history += [
            {**event, "fold": fold}
            for event in _generate_session(rng, session, rng.randint(1, 6))
        ]
        truth += _generate_session(
            rng, session + 1, rng.randint(1, 6), first_seq=rng.choice([0, 20, 20])
        )
    history += [
        {**event, "fold": "ranker_train"} for event in _generate_session(rng, 130, 140)
    ]
    history += [
        {**history[0], "seq": 900 + n, "fold": fold}
        for n, fold in enumerate(["", "01", "a b/ü=%"])
    ]
    history += [
        {**history[0], "session": 131, "aid": 12345},
        {**history[0], "session": 132, "type": None},
    ]
    truth += [
        {**truth[0], "session": 130, "seq": 500 + aid, "aid": aid, "type": "orders"}
        for aid in range(25)
    ]
    return _add_duplicates(rng, history, hot_copies=5), _add_duplicates(
        rng, [*truth, event_log[0]], hot_copies=5
    )


def _generate_session_record(rng, session):
    events = _generate_session(rng, session, rng.randint(0, 6))
    nested_events = [
        {name: event[name] for name in ("aid", "ts", "type")} for event in events
    ]
    return {"session": session, "locale": rng.choice(LOCALES), "events": nested_events}


def _generate_session_lines(rng):
    lines = [
        json.dumps(_generate_session_record(rng, session), ensure_ascii=session % 2)
        for session in [*range(40), 5, -1, 2**63 - 1]
    ]
    lines += [
        '{"session":8,"events":[{"aid":0,"ts":1680120000,"type":"clicks"}],"locale":5}'
    ] * 110
    lines += [
        "",
        " \t\r",
        "null",
        "[1]",
        "retry",
        lines[0][:-9],
        lines[1] + " x",
        lines[2] + lines[2],
        "{}",
    ]
    lines += [
        '{"session":"1","events":[]}',
        '{"session":1.0,"events":[]}',
        '{"session":1,"events":{}}',
    ]
    lines += [
        '{"session":1,"events":[null]}',
        '{"session":1,"events":[{"aid":1,"ts":2,"type":3}]}',
    ]
    lines += [
        '{"session":9223372036854775808,"events":[]}',
        '{"events":[],\r"session":3,"x":{"session":"y"}}',
    ]
    return [
        {"line_no": 3 * index - 20, "line": line}
        for index, line in enumerate(rng.sample(lines, len(lines)))
    ]


def _generate_test_sessions(rng):
    records = [
        _generate_session_record(rng, session) for session in [*range(200, 212), 200]
    ]
    events_with_nulls = [
        None,
        {"aid": None, "ts": 5, "type": "clicks"},
        {"aid": BEST_SELLER, "ts": None, "type": None},
    ]
    return [
        *records,
        records[1],
        {"session": 220, "events": None},
        {"session": 221, "events": events_with_nulls},
    ]


def _generate_submissions(rng):
    edge_case_tokens = [
        "nan",
        "-1",
        "12.0",
        "１２",
        "9" * 19,
        "007",
        "",
        "3\t4",
        "5\n",
        '"6"',
        "1,2",
        "\\",
    ]
    rows = []
    for run_name in ["amber", "", 'Zé, "the" run ']:
        for _ in range(90):
            length = rng.randrange(35)
            tokens = [
                (
                    str(rng.randrange(40))
                    if rng.random() < 0.9
                    else rng.choice(edge_case_tokens)
                )
                for _ in range(length)
            ]
            rows.append(
                {
                    "run_name": run_name,
                    "session_type": rng.choice(
                        ["clicks", "carts", "orders"] * 6 + [None, "click", " carts"]
                    ),
                    "session": rng.choice([*range(100, 126), 130, 130, None]),
                    "candidates": rng.choice([" ".join(tokens)] * 12 + [None, ""]),
                }
            )
    rows.append(
        {
            "run_name": "unusable",
            "session_type": None,
            "session": 100,
            "candidates": "1",
        }
    )
    return [
        {**row, "line_no": 2 * index}
        for index, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _generate_embeddings(rng):
    vectors = {
        aid: [rng.gauss(0, 1 + aid % 3) for _ in range(300)]
        for aid in [*ITEM_IDS, *range(1000, 1050)]
    }
    valid_vector = vectors[BEST_SELLER]
    vectors |= dict.fromkeys(range(2000, 2070), valid_vector)
    vectors |= {
        1: None,
        2: [0.0] * 300,
        3: valid_vector[:64],
        4: [None, *valid_vector[1:]],
        5: [math.nan, *valid_vector[1:]],
        6: [],
    }
    vectors |= {
        8: [*valid_vector[1:], math.inf],
        9: [-math.inf, *valid_vector[1:]],
        10: [-value for value in valid_vector],
    }
    return [{"aid": aid, "embedding": vector} for aid, vector in vectors.items()]


def _generate_event_feed(rng, event_log):
    events = [
        event
        for session in [1, 2, *range(300, 310)]
        for event in _generate_session(rng, session, 8, first_seq=6)
    ]
    events += _generate_session(rng, ROBOT, 120, first_seq=380) + rng.sample(
        event_log, 10
    )
    overrides = [
        {"aid": None},
        {"ts": None},
        {"type": None},
        {"aid": 11},
        {"ts": START_TS},
        {"type": "orders"},
        {"ts": -5},
    ]
    events += [{**event, **rng.choice(overrides)} for event in rng.sample(events, 30)]
    start_time = datetime(2024, 4, 1, tzinfo=UTC)
    return [
        {
            **event,
            "feed_id": index,
            "arrived_at": start_time + timedelta(minutes=rng.randrange(5)),
        }
        for index, event in enumerate(_add_duplicates(rng, events, hot_copies=20))
    ]


def build_tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    event_log = _generate_event_log(rng)
    history, truth = _generate_history_and_truth(rng, event_log)
    # The embeddings of these two items sum to zero.
    history += [
        {**history[0], "session": 133, "seq": aid, "aid": aid, "type": "clicks"}
        for aid in (BEST_SELLER, 10)
    ]
    return {
        "session_events": event_log,
        "session_lines": _generate_session_lines(rng),
        "test_sessions": _generate_test_sessions(rng),
        "history_events": history,
        "followup_events": truth,
        "submission_rows": _generate_submissions(rng),
        "item_vectors": _generate_embeddings(rng),
        "event_feed": _generate_event_feed(rng, event_log),
    }


def write(data_dir, rows_by_table):
    """Write every input table to ``data_dir``. Tables missing from ``rows_by_table`` are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
