"""DuckDB SQL for the expected results of the ``applying`` queries."""

from rowrelay.queries.common_sql import (
    ANY_COLUMN_ASSIGNED,
    CHANGES_CTE,
    LAST_ASSIGNED_VALUE,
    LOG_ORDER,
    ORDER_COLUMNS,
    build_compaction_sql,
    render_value_columns,
    column_names_where,
    build_replay_ctes,
)
from rowrelay.sales import ORDERS

_ROW_STRUCT = f"struct_pack({ORDER_COLUMNS})"
_CAST_TO_TEXT = (
    "CASE WHEN typeof({c}) = 'TIMESTAMP'"
    " THEN strftime(try_cast({c}::VARCHAR AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')"
    " ELSE {c}::VARCHAR END"
)
_UNPIVOTED_COLUMNS = f"""unnest([{render_value_columns(ORDERS, "'{name}'")}]) AS column_name,
             unnest([{render_value_columns(ORDERS, _CAST_TO_TEXT)}]) AS new_value"""

APPLY_CHANGES = f"WITH {CHANGES_CTE}, {build_replay_ctes()} FROM final"

APPLY_INSERT = f"""
FROM sales_orders
UNION ALL
SELECT {ORDER_COLUMNS} FROM order_changes ANTI JOIN sales_orders USING (order_id)
WHERE op = 'I'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LOG_ORDER}) = 1"""

APPLY_UPDATE = f"""
WITH {CHANGES_CTE}
SELECT order_id, {render_value_columns(ORDERS, "coalesce(u.{c}, [o.{c}])[1] AS {c}")}
FROM sales_orders o LEFT JOIN (
  SELECT order_id, {render_value_columns(ORDERS, LAST_ASSIGNED_VALUE + " AS {c}")}
  FROM changes WHERE op = 'U' GROUP BY order_id
) u USING (order_id)"""

APPLY_DELETE = """
FROM sales_orders WHERE order_id NOT IN (SELECT order_id FROM order_changes WHERE op = 'D')"""

APPLY_INCREMENTAL = f"""
WITH {CHANGES_CTE},
weekly AS (
  SELECT *, date_trunc('week', received_at)::DATE AS week_start,
         dense_rank() OVER (ORDER BY date_trunc('week', received_at)) AS first_run
  FROM changes
),
runs AS (SELECT first_run AS run, week_start, count(*) AS new_changes FROM weekly GROUP BY ALL),
starts AS (SELECT *, unnest(range(1 + (SELECT count(*) FROM runs))) AS run FROM sales_orders),
received AS (SELECT weekly.*, run FROM weekly JOIN runs ON first_run <= run),
{build_replay_ctes(ORDERS.per("run"), "starts", "received")},
replicas AS (SELECT run, order_id, {_ROW_STRUCT} AS content FROM final)
SELECT week_start, new_changes, count(now) AS row_count,
       count(now) FILTER (earlier IS NULL) AS rows_added,
       count(earlier) FILTER (now IS NULL) AS rows_removed,
       count(now) FILTER (earlier IS NOT NULL AND now IS DISTINCT FROM earlier) AS rows_changed
FROM (SELECT run, order_id, content AS now FROM replicas)
FULL JOIN (SELECT run + 1 AS run, order_id, content AS earlier FROM replicas) USING (run, order_id)
RIGHT JOIN runs USING (run)
GROUP BY ALL"""

APPLY_OUTCOMES = f"""
WITH {CHANGES_CTE}, {build_replay_ctes()}
SELECT publisher_id, seq, order_id, op,
       CASE op
         WHEN 'I' THEN if(existed, 'key_exists', 'inserted')
         WHEN 'D' THEN if(existed, 'deleted', 'key_missing')
         WHEN 'U' THEN CASE WHEN NOT has_layout THEN 'no_schema'
                            WHEN NOT existed THEN 'key_missing'
                            WHEN {ANY_COLUMN_ASSIGNED} THEN 'updated'
                            ELSE 'nothing_assigned' END
         ELSE 'unknown_operation'
       END AS outcome
FROM steps WHERE is_change"""

REPLICA_AS_OF = f"""
WITH {CHANGES_CTE}, {build_replay_ctes(changes="(FROM changes WHERE commit_ts < '2025-03-17')")} FROM final"""

REPLICA_HISTORY = f"""
WITH {CHANGES_CTE}, {build_replay_ctes()},
events AS (
  FROM states
  QUALIFY op <> 'U'
       OR {_ROW_STRUCT} IS DISTINCT FROM lag({_ROW_STRUCT}) OVER (PARTITION BY order_id ORDER BY step)
)
SELECT count(*) FILTER (op <> 'D') OVER so_far AS version_number, commit_ts AS valid_from,
       lead(commit_ts) OVER so_far AS valid_to, lead(op) OVER so_far AS ended_by, {ORDER_COLUMNS}
FROM events
WINDOW so_far AS (PARTITION BY order_id ORDER BY step)
QUALIFY op <> 'D'"""

COLUMN_AUDIT_TRAIL = f"""
WITH {CHANGES_CTE}, {build_replay_ctes()}
SELECT publisher_id, seq, order_id, column_name, commit_ts,
       lag(new_value) OVER (PARTITION BY order_id, column_name ORDER BY step) AS old_value,
       new_value
FROM (SELECT *, {_UNPIVOTED_COLUMNS} FROM states)
QUALIFY op = 'U' AND old_value IS DISTINCT FROM new_value"""

CHANGELOG_COMPACT = f"WITH {CHANGES_CTE}, {build_compaction_sql(ORDERS, 'changes')}"

WRITE_CONFLICTS = f"""
WITH {CHANGES_CTE}
SELECT order_id, column_name, publisher_id, seq, commit_ts,
       lag(publisher_id) OVER writes AS overwritten_publisher_id,
       lag(seq) OVER writes AS overwritten_seq,
       lag(commit_ts) OVER writes AS overwritten_commit_ts
FROM (SELECT *, {_UNPIVOTED_COLUMNS} FROM changes WHERE op = 'U')
WHERE list_contains(names, column_name)
WINDOW writes AS (PARTITION BY order_id, column_name ORDER BY {LOG_ORDER})
QUALIFY overwritten_publisher_id <> publisher_id
    AND commit_ts <= overwritten_commit_ts + INTERVAL 60 SECOND
    AND new_value IS DISTINCT FROM lag(new_value) OVER writes"""

_COLUMN_DIFFERS = "a.order_id = r.order_id AND a.{c} IS DISTINCT FROM r.{c}"

REORDER_DAMAGE = f"""
WITH {CHANGES_CTE}
SELECT coalesce(r.order_id, a.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'missing' WHEN r.order_id IS NULL THEN 'extra'
            ELSE 'differs' END AS verdict,
       {column_names_where(ORDERS, _COLUMN_DIFFERS)} AS differing_columns
FROM (WITH {build_replay_ctes()} FROM final) r
FULL JOIN (WITH {build_replay_ctes(order=f"received_at, {LOG_ORDER}")} FROM final) a
  ON a.order_id = r.order_id
WHERE verdict <> 'differs' OR len(differing_columns) > 0"""
