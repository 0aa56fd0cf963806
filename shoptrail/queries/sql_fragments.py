"""Common table expressions (CTEs) shared by the queries' SQL statements. They are intentionally brute force."""

OBJECTIVE_NAMES = "('clicks', 'carts', 'orders')"
TYPE_WEIGHT = (
    "CASE type WHEN 'clicks' THEN 1 WHEN 'carts' THEN 3 WHEN 'orders' THEN 6 END"
)
UTC_DAY = "DATE '1970-01-01' + floor(ts / 86400000)::INTEGER"
HOLDOUT_CUTOFF_TS = "(SELECT max(ts) - 604800000 FROM session_events)"
SESSION_WINDOW = "(PARTITION BY session ORDER BY ts, seq)"

OBJECTIVES_CTE = "objectives(objective) AS (VALUES ('clicks'), ('carts'), ('orders'))"

SESSION_AGGREGATES = """
    count(*) AS session_length, count(DISTINCT aid) AS unique_aid,
    1 - count(DISTINCT aid) / count(*) AS repeat_ratio, (max(ts) - min(ts)) / 1000 AS duration,
    count(*) FILTER (type = 'clicks') AS click_count, count(*) FILTER (type = 'carts') AS cart_count,
    count(*) FILTER (type = 'orders') AS order_count,
    count(*) FILTER (type = 'clicks') / count(*) AS click_ratio,
    count(*) FILTER (type = 'carts') / count(*) AS cart_ratio,
    count(*) FILTER (type = 'orders') / count(*) AS order_ratio"""

PARSED_LINES_CTE = r"""
documents AS (SELECT line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM session_lines),
verdicts AS (
    SELECT line_no, doc, CASE
        WHEN regexp_full_match(line, '[ \t\n\v\f\r]*') THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(doc, '$.session') NOT LIKE '%BIGINT'
            OR try_cast(doc ->> '$.session' AS BIGINT) IS NULL THEN 'bad_session'
        WHEN json_type(doc, '$.events') IS DISTINCT FROM 'ARRAY' THEN 'bad_events'
        WHEN list_bool_or(list_transform(json_extract(doc, '$.events[*]'), lambda e:
            json_type(e, '$.aid') NOT LIKE '%BIGINT' OR try_cast(e ->> '$.aid' AS BIGINT) IS NULL
            OR json_type(e, '$.ts') NOT LIKE '%BIGINT' OR try_cast(e ->> '$.ts' AS BIGINT) IS NULL
            OR json_type(e, '$.type') IS DISTINCT FROM 'VARCHAR')) THEN 'bad_event'
        ELSE 'ok' END AS status
    FROM documents),
records AS (
    SELECT line_no, try_cast(doc ->> '$.session' AS BIGINT) AS session,
        CASE WHEN json_type(doc, '$.locale') = 'VARCHAR' THEN doc ->> '$.locale' END AS locale,
        json_extract(doc, '$.events[*]') AS elements, row_number() OVER (ORDER BY line_no) AS ordinal
    FROM verdicts WHERE status = 'ok'),
line_events AS (
    SELECT line_no, ordinal, seq, session, (e ->> '$.aid')::BIGINT AS aid, (e ->> '$.ts')::BIGINT AS ts,
        e ->> '$.type' AS type, locale
    FROM (SELECT *, unnest(elements) AS e, unnest(range(len(elements))) AS seq FROM records))"""

POPULAR_ITEMS_CTE = f"""
popular AS (
    SELECT type AS objective, aid, count(*) AS n_events,
        row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, aid) AS rank
    FROM session_events WHERE type IN {OBJECTIVE_NAMES} GROUP BY type, aid)"""

LABELS_CTE = f"""
labels AS (
    (SELECT session, type AS objective, aid FROM followup_events WHERE type = 'clicks'
     QUALIFY row_number() OVER {SESSION_WINDOW} = 1)
    UNION SELECT session, type, aid FROM followup_events WHERE type IN ('carts', 'orders')),
label_counts AS (SELECT session, objective, least(20, count(*)) AS possible FROM labels GROUP BY ALL)"""

SUBMITTED_ITEMS_CTE = f"""
latest_rows AS (
    SELECT run_name, session_type AS objective, session, string_split(candidates, ' ') AS tokens
    FROM submission_rows WHERE session IS NOT NULL AND session_type IN {OBJECTIVE_NAMES}
    QUALIFY row_number() OVER (PARTITION BY run_name, session_type, session ORDER BY line_no DESC) = 1),
submitted AS (
    SELECT run_name, objective, session, try_cast(token AS BIGINT) AS aid,
        row_number() OVER (PARTITION BY run_name, objective, session ORDER BY min(place)) AS rank
    FROM (SELECT *, unnest(tokens) AS token, unnest(range(len(tokens))) AS place FROM latest_rows)
    WHERE regexp_full_match(token, '[0-9]{{1,18}}')
    GROUP BY run_name, objective, session, aid QUALIFY rank <= 20)"""

DELIVERIES_CTE = (
    "deliveries AS (SELECT * FROM event_feed WHERE aid IS NOT NULL AND ts IS NOT NULL)"
)


def matrix(events: str = "session_events", name: str = "matrix") -> str:
    """Return CTEs that build the co-visitation matrix by self-joining ``events`` on session."""
    return f"""
{name}_events AS MATERIALIZED (
    SELECT row_number() OVER () AS id, session, aid, {TYPE_WEIGHT} AS weight
    FROM {events} WHERE type IN {OBJECTIVE_NAMES}),
{name} AS (
    SELECT a.aid AS aid_x, b.aid AS aid_y, sum(a.weight * b.weight)::BIGINT AS score
    FROM {name}_events a JOIN {name}_events b ON a.session = b.session AND a.id <> b.id GROUP BY ALL)"""


def covisited(history: str = "history_events") -> str:
    """Return a CTE that ranks all candidates from ``matrix`` for each session in ``history``."""
    return f"""
covisited AS (
    SELECT session, aid_y AS aid, sum(score)::BIGINT AS score,
        row_number() OVER (PARTITION BY session ORDER BY sum(score) DESC, aid_y) AS rank
    FROM {history} h JOIN matrix ON h.aid = aid_x GROUP BY session, aid_y)"""


NEIGHBORS_CTE = f"""{matrix()},
neighbors AS (
    SELECT *, row_number() OVER (PARTITION BY aid_x ORDER BY score DESC, aid_y) AS rank
    FROM matrix WHERE aid_x <> aid_y QUALIFY rank <= 20)"""


def recall_report_cte(run_col: str) -> str:
    """Return the ``report`` CTE: Recall@20 per ``run_col`` value in ``runs``, computed from the hits in ``found``."""
    return f"""
{OBJECTIVES_CTE},
by_objective AS (
    SELECT r.{run_col}, o.objective,
        (SELECT count(*) FROM found f WHERE f.{run_col} = r.{run_col} AND f.objective = o.objective) AS hits,
        (SELECT coalesce(sum(possible), 0)::BIGINT FROM label_counts c WHERE c.objective = o.objective)
            AS possible
    FROM runs r, objectives o),
report AS (
    SELECT *, hits / nullif(possible, 0) AS recall FROM by_objective
    UNION ALL
    SELECT {run_col}, 'overall', sum(hits)::BIGINT, sum(possible)::BIGINT, avg(hits / nullif(possible, 0))
    FROM by_objective GROUP BY {run_col})"""
