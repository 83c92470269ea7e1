"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``monitoring``."""

from rowrelay.queries.common_sql import MESSAGES_CTE

CONVERSATION_GAPS = """
SELECT conversation_id,
       lag(message_number, 1, -1) OVER (PARTITION BY conversation_id ORDER BY message_number) + 1
         AS first_missing,
       message_number - 1 AS last_missing, message_number - first_missing AS missing_count,
       min(queue_id) AS next_queue_id, arg_min(publisher_id, queue_id) AS publisher_id
FROM queue_messages WHERE message_number >= 0
GROUP BY conversation_id, message_number
QUALIFY missing_count > 0"""

MESSAGES_IN_FLIGHT = f"""
WITH {MESSAGES_CTE}
SELECT publisher_id, at_time, count(*) AS in_flight, min(commit_ts) AS oldest_commit_ts
FROM (
  SELECT *, unnest(range(date_trunc('hour', commit_ts), enqueued_at, INTERVAL 1 HOUR)) AS at_time
  FROM messages
)
WHERE commit_ts <= at_time
GROUP BY ALL"""
