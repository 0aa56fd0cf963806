"""DDL schemas for the input and output tables.

``aid`` is an item id, ``ts`` is epoch milliseconds in UTC, and ``seq`` is an event's position in its
session's source record. Events are ordered by ``ts``, then ``seq``.
"""

EVENTS = "session bigint, seq bigint, aid bigint, ts bigint, type string"
LOCALE_EVENTS = f"{EVENTS}, locale string"
EVENT_FEED = f"feed_id bigint, arrived_at timestamp, {LOCALE_EVENTS}"

SUBMISSION = "session_type string, session bigint, candidates string"
SUBMISSION_LOG = f"line_no bigint, run_name string, {SUBMISSION}"

SESSION_FEATURES = (
    "session bigint, session_length bigint, unique_aid bigint, repeat_ratio double, duration double, "
    "click_count bigint, cart_count bigint, order_count bigint, "
    "click_ratio double, cart_ratio double, order_ratio double"
)
RANKER_DATASET = (
    "session bigint, aid bigint, score bigint, rank bigint, fold string, "
    "session_length bigint, unique_aid bigint, duration double, "
    "isin_0_count bigint, isin_0_clicks bigint, isin_0_carts bigint, isin_0_orders bigint, "
    "isin_0_last_rank bigint, item_count bigint, label_clicks int, label_carts int, label_orders int"
)
POOL_DATASET = (
    f"{RANKER_DATASET}, transition_score bigint, transition_rank bigint, graph_rank bigint, "
    "item2vec_score double, item2vec_rank bigint, mean_gap double, last_gap double, "
    "isin_0_ts_diff_pre double, isin_0_ts_diff_post double, type_sequence string"
)

SESSION_ITEM_WEIGHTS = "session bigint, aid bigint, weight bigint, squares bigint"
COVISITATION = "aid_x bigint, aid_y bigint, score bigint"
RECOMMENDATIONS = "session bigint, aid bigint, score bigint, rank bigint"

# Input tables in the data directory, each stored as ``<name>.parquet`` (a single file or a directory).
INPUT_TABLES = {
    "session_events": f"{LOCALE_EVENTS}, shard bigint",
    "session_lines": "line_no bigint, line string",
    "test_sessions": "session bigint, locale string, events array<struct<aid:bigint,ts:bigint,type:string>>",
    "history_events": f"{EVENTS}, fold string",
    "followup_events": EVENTS,
    "submission_rows": SUBMISSION_LOG,
    "item_vectors": "aid bigint, embedding array<float>",
    "event_feed": EVENT_FEED,
}
