"""DuckDB SQL equivalents of the queries in ``masks``."""

from rowrelay.queries.common_sql import (
    CHANGES_CTE,
    LAYOUT_CTE,
    bit_is_set,
    join_effective_layout,
    encode_mask_sql,
)
from rowrelay.sales import ORDERS

_SOURCE_COLUMN_NAMES = [ORDERS.source_name(column) for column in ORDERS.columns]
_FLAG_COLUMNS = ", ".join(
    f"list_contains(names, '{ORDERS.source_name(c)}')::INT AS set_{c}"
    for c in ORDERS.columns
)

MASK_ENCODE = f"""
WITH {LAYOUT_CTE}
SELECT statement_id, {encode_mask_sql("ids", "greatest_id")} AS mask,
       CASE WHEN greatest_id IS NOT NULL THEN list_sort(list_distinct(ids)) END AS column_ids
FROM (
  SELECT statement_id, max(column_id) AS greatest_id,
         coalesce(list(column_id) FILTER (list_contains(set_columns, column_name)), []) AS ids
  FROM dml_statements s LEFT JOIN layout l ON {join_effective_layout("s", "s.table_name")}
  WHERE set_columns IS NOT NULL
  GROUP BY statement_id
)"""

MASK_DECODE = f"""
WITH {LAYOUT_CTE}
SELECT DISTINCT c.publisher_id, seq, order_id, column_name, column_id
FROM order_changes c JOIN layout l ON {join_effective_layout("c", "'Sales.Orders'")}
WHERE op = 'U' AND {bit_is_set("mask", "column_id")}"""

MASK_PIVOT = f"""
WITH {CHANGES_CTE}
SELECT publisher_id, seq, order_id, has_layout, {_FLAG_COLUMNS} FROM changes WHERE op = 'U'"""

MASK_TRANSLATE = f"""
WITH {CHANGES_CTE}
SELECT publisher_id, seq, order_id,
       CASE WHEN has_layout THEN {encode_mask_sql("ids", "16")} END AS replica_mask
FROM (
  SELECT *, [i FOR i IN range(2, 17) IF list_contains(names, {_SOURCE_COLUMN_NAMES}[i])] AS ids
  FROM changes WHERE op = 'U'
)"""

UNMAPPED_MASK_BITS = f"""
WITH {CHANGES_CTE},
bits AS (
  SELECT c.publisher_id, seq, order_id, id::INT AS column_id,
         CASE WHEN NOT has_layout THEN 'no_layout'
              WHEN count(l.column_id) = 0 THEN 'unregistered'
              WHEN NOT bool_or(list_contains({_SOURCE_COLUMN_NAMES}, column_name)) THEN 'not_in_replica'
         END AS cause
  FROM (SELECT *, unnest(range(1, 8 * octet_length(mask) + 1)) AS id FROM changes) c
  LEFT JOIN layout l ON {join_effective_layout("c", "'Sales.Orders'")} AND l.column_id = id
  WHERE op = 'U' AND {bit_is_set("mask", "id")}
  GROUP BY c.publisher_id, seq, order_id, id, has_layout
)
SELECT publisher_id, column_id, cause, count(*) AS change_count,
       count(DISTINCT order_id) AS key_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM bits WHERE cause IS NOT NULL GROUP BY ALL"""
