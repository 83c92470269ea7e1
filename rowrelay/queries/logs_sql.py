"""DuckDB SQL equivalents of the queries in ``logs``."""

from rowrelay.queries.common_sql import (
    CHANGES_CTE,
    MESSAGES_CTE,
    ORDER_COLUMNS,
    render_value_columns,
    build_replay_ctes,
    build_change_columns,
)
from rowrelay.sales import ORDERS

_POSITIONS_CTE = """
positions AS (
  SELECT publisher_id, subscriber_id, max(acked_seq) AS acked_seq FROM subscriptions GROUP BY ALL
)"""

CHANGELOG_PUBLISH = f"""
SELECT DISTINCT publisher_id, seq, commit_ts, received_at, 1 AS version,
       'Order' || word AS message_type, word || 'Contract' AS contract_name, op, mask,
       {ORDER_COLUMNS}
FROM order_changes
LEFT JOIN (VALUES ('Insert'), ('Update'), ('Delete')) AS words(word) ON word[1] = op"""

ENVELOPE_STAMP = f"""
SELECT publisher_id, seq, order_id, op, version, message_type, contract_name
FROM ({CHANGELOG_PUBLISH})"""

CHANGELOG_FANOUT = f"""
WITH {MESSAGES_CTE}, {_POSITIONS_CTE}
SELECT subscriber_id, publisher_id, seq, commit_ts, contract_name, message_type, payload
FROM messages JOIN positions USING (publisher_id)"""

INDEPENDENT_APPLY_GROUPS = """
WITH RECURSIVE touches AS (
  SELECT DISTINCT commit_ts::DATE AS commit_date, publisher_id, seq, order_id FROM order_changes
),
links AS (
  SELECT DISTINCT commit_date, a.order_id AS order_id, b.order_id AS linked
  FROM touches a JOIN touches b USING (commit_date, publisher_id, seq)
),
reach AS (
  SELECT commit_date, order_id AS origin, order_id FROM links
  GROUP BY ALL HAVING min(linked) = order_id
  UNION
  SELECT commit_date, origin, linked FROM reach JOIN links USING (commit_date, order_id)
  WHERE linked > origin
)
SELECT DISTINCT commit_date, publisher_id, seq, group_key,
       count(DISTINCT (publisher_id, seq)) OVER same_group AS group_statements,
       count(DISTINCT order_id) OVER same_group AS group_keys
FROM touches
JOIN (SELECT commit_date, order_id, min(origin) AS group_key FROM reach GROUP BY ALL)
  USING (commit_date, order_id)
WINDOW same_group AS (PARTITION BY commit_date, group_key)"""

SUBSCRIBER_BACKLOG = f"""
WITH {_POSITIONS_CTE}
SELECT p.*, count(seq) AS pending_changes, count(DISTINCT seq) AS pending_statements,
       count(DISTINCT order_id) AS pending_keys, min(commit_ts) AS oldest_commit_ts
FROM positions p LEFT JOIN (SELECT DISTINCT * FROM order_changes) c
  ON c.publisher_id = p.publisher_id AND (acked_seq IS NULL OR seq > acked_seq)
GROUP BY ALL"""

SUBSCRIBER_CATCH_UP = f"""
WITH {CHANGES_CTE}, {_POSITIONS_CTE},
views AS (SELECT DISTINCT subscriber_id, unnest([false, true]) AS is_full FROM positions),
seen AS (
  FROM changes JOIN positions USING (publisher_id) JOIN views USING (subscriber_id)
  WHERE is_full OR seq <= acked_seq
),
{build_replay_ctes(ORDERS.per("subscriber_id", "is_full"), "(FROM sales_orders, views)", "seen")}
SELECT subscriber_id, {build_change_columns(ORDERS, "assigned_columns")}
FROM (FROM final WHERE NOT is_full) s
FULL JOIN (FROM final WHERE is_full) p USING (subscriber_id, order_id)
WHERE s.order_id IS NULL OR p.order_id IS NULL
   OR {render_value_columns(ORDERS, "p.{c} IS DISTINCT FROM s.{c}", " OR ")}"""

LOG_RETENTION = f"""
WITH {_POSITIONS_CTE}
SELECT publisher_id, commit_ts::DATE AS commit_date, count(*) FILTER (purged) AS purged_changes,
       count(*) FILTER (NOT purged) AS kept_changes, min(seq) FILTER (NOT purged) AS first_kept_seq
FROM (
  SELECT publisher_id, seq, order_id, commit_ts,
         bool_and(coalesce(acked_seq >= seq, false)) AS purged
  FROM order_changes LEFT JOIN positions USING (publisher_id) GROUP BY ALL
)
GROUP BY ALL"""
