"""DuckDB SQL for the expected final state of the queries in ``streaming``."""

from rowrelay.queries.applying_sql import APPLY_CHANGES
from rowrelay.queries.common_sql import (
    CHANGES_CTE,
    IS_COLUMN_SENT,
    LAYOUT_CTE,
    MESSAGES_CTE,
    ORDER_COLUMNS,
    build_capture_ctes,
    render_value_columns,
    join_effective_layout,
    encode_mask_sql,
    build_replay_ctes,
)
from rowrelay.sales import ORDERS

STREAM_RECEIVE = f"WITH {MESSAGES_CTE} SELECT * EXCLUDE (lag_ms) FROM messages"

STREAM_PUBLISH = f"""
WITH {LAYOUT_CTE}, {build_capture_ctes(ORDERS, "order_transitions")},
ids AS (
  SELECT statement_id, list(column_id) AS all_ids,
         coalesce(list(column_id) FILTER (list_contains(set_columns, column_name)), []) AS set_ids
  FROM classified s JOIN layout l ON {join_effective_layout("s", "s.table_name")}
  GROUP BY statement_id
)
SELECT statement_id, publisher_id, seq, commit_ts, op,
       CASE WHEN op <> 'D' THEN {encode_mask_sql("if(op = 'I', all_ids, set_ids)", "list_max(all_ids)")}
       END AS mask,
       order_id, {render_value_columns(ORDERS, f"CASE WHEN {IS_COLUMN_SENT} THEN {{c}} END AS {{c}}")}
FROM sent JOIN ids USING (statement_id)"""

STREAM_APPLY_CHANGES = APPLY_CHANGES

STREAM_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) AS order_count,
       count(*) FILTER (picking_completed_when IS NULL) AS unpicked_count,
       min(expected_delivery_date) FILTER (picking_completed_when IS NULL) AS next_due_date
FROM ({APPLY_CHANGES}) WHERE customer_id IS NOT NULL GROUP BY ALL"""

STREAM_RELEASE_IN_ORDER = """
SELECT conversation_id, message_number, min(queue_id) AS queue_id,
       row_number() OVER so_far - 1 = message_number AS is_released,
       CASE WHEN is_released THEN max(arg_min(enqueued_at, queue_id)) OVER so_far END
         AS released_at
FROM queue_messages WHERE message_number >= 0
GROUP BY conversation_id, message_number
WINDOW so_far AS (PARTITION BY conversation_id ORDER BY message_number)"""

STREAM_THROUGHPUT = f"""
WITH {MESSAGES_CTE}
SELECT publisher_id, message_type, date_trunc('hour', commit_ts) AS hour_start,
       count(*) AS message_count, sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
       max(lag_ms) AS max_lag_ms
FROM messages GROUP BY ALL"""

STREAM_PUBLISHER_SILENCES = """
SELECT publisher_id, enqueued_at AS silent_from,
       lead(enqueued_at) OVER (PARTITION BY publisher_id ORDER BY enqueued_at) AS silent_until
FROM queue_messages
QUALIFY coalesce(silent_until, max(enqueued_at) OVER ()) > silent_from + INTERVAL 1 HOUR"""

RESYNC_WHILE_LIVE = f"""
WITH {CHANGES_CTE},
last_reads AS (
  SELECT order_id, max(read_at) AS read_at
  FROM (SELECT order_id FROM damaged_orders UNION SELECT order_id FROM order_changes
        UNION SELECT order_id FROM range_read_rows)
  JOIN range_reads ON order_id BETWEEN first_key AND last_key
  GROUP BY order_id
),
reloaded AS (
  FROM damaged_orders ANTI JOIN last_reads USING (order_id)
  UNION
  SELECT {ORDER_COLUMNS}
  FROM range_read_rows JOIN range_reads USING (read_id) JOIN last_reads USING (order_id, read_at)
  WHERE order_id BETWEEN first_key AND last_key
),
later AS (
  FROM changes LEFT JOIN last_reads USING (order_id) WHERE read_at IS NULL OR commit_ts > read_at
),
{build_replay_ctes(start="reloaded", changes="later")}
FROM final"""
