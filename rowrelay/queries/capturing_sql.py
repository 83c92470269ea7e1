"""DuckDB SQL for the expected results of the ``capturing`` queries."""

from rowrelay.queries.common_sql import (
    MATCHED_COLUMN_DIFFERS,
    INVOICE_COLUMNS,
    INVOICES_DIFFER,
    IS_COLUMN_SENT,
    LOG_ORDER,
    build_capture_ctes,
    render_value_columns,
    column_names_where,
    build_change_columns,
)
from rowrelay.sales import INVOICES, ORDERS

_TRANSITION_TABLES = ((INVOICES, "invoice_transitions"), (ORDERS, "order_transitions"))
_UNION_ALL = "\nUNION ALL\n"

CAPTURE_CLASSIFY = _UNION_ALL.join(
    f"""(
WITH {build_capture_ctes(spec, transition_table)}
SELECT statement_id, publisher_id, table_name, kind AS op, deleted_rows, inserted_rows,
       key_assigned, 1 AS version, '{spec.row_tag}' || word AS message_type,
       word || 'Contract' AS contract_name
FROM classified
JOIN (VALUES ('Insert'), ('Update'), ('Delete')) AS words(word) ON word[1] = kind)"""
    for spec, transition_table in _TRANSITION_TABLES
)

CAPTURE_INSERT = f"""
WITH {build_capture_ctes(INVOICES, "invoice_transitions")}
SELECT statement_id, publisher_id, seq, commit_ts, op, {INVOICE_COLUMNS}
FROM sent WHERE kind = 'I'"""

CAPTURE_UPDATE = f"""
WITH {build_capture_ctes(INVOICES, "invoice_transitions")}
SELECT statement_id, op, {column_names_where(INVOICES, IS_COLUMN_SENT)} AS assigned_columns, invoice_id,
       {render_value_columns(INVOICES, f"CASE WHEN {IS_COLUMN_SENT} THEN {{c}} END AS {{c}}")}
FROM sent WHERE kind = 'U'"""

CAPTURE_DELETE = _UNION_ALL.join(f"""(
WITH {build_capture_ctes(spec, transition_table)}
SELECT statement_id, publisher_id, seq, commit_ts, table_name, op, {spec.sole_key} AS row_key
FROM sent WHERE kind = 'D')""" for spec, transition_table in _TRANSITION_TABLES)

CAPTURE_DIFF = f"""
SELECT {build_change_columns(INVOICES, "changed_columns")}
FROM invoices s
FULL JOIN (FROM site_invoices WHERE site = 'publisher') p ON p.invoice_id = s.invoice_id
WHERE {INVOICES_DIFFER}"""

UNDO_STATEMENTS = f"""
SELECT if(side = 'deleted', 'restore', 'remove') AS undo_action,
       statement_id AS first_statement_id,
       count(DISTINCT statement_id) OVER (PARTITION BY invoice_id) AS statement_count,
       invoice_id, {render_value_columns(INVOICES, "CASE WHEN side = 'deleted' THEN {c} END AS {c}")}
FROM dml_statements JOIN invoice_transitions USING (statement_id)
WHERE table_name = 'Sales.Invoices' AND commit_ts >= '2025-03-24'
  AND side IN ('deleted', 'inserted')
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY {LOG_ORDER}, statement_id, side) = 1"""

CAPTURE_CONTINUITY = f"""
WITH touches AS (
  SELECT invoice_id, statement_id,
         lag(statement_id) OVER (PARTITION BY invoice_id ORDER BY {LOG_ORDER}, statement_id)
           AS previous_statement_id
  FROM dml_statements JOIN (
    SELECT DISTINCT statement_id, invoice_id FROM invoice_transitions
    WHERE side IN ('deleted', 'inserted')
  ) USING (statement_id)
  WHERE table_name = 'Sales.Invoices'
)
SELECT t.*,
       CASE WHEN NOT ({INVOICES_DIFFER}) THEN 'match' WHEN s.invoice_id IS NULL THEN 'missing'
            WHEN p.invoice_id IS NULL THEN 'extra' ELSE 'differs' END AS verdict,
       {column_names_where(INVOICES, MATCHED_COLUMN_DIFFERS)} AS differing_columns
FROM touches t
LEFT JOIN (FROM invoice_transitions WHERE side = 'inserted' UNION ALL BY NAME FROM invoices) p
  ON p.invoice_id = t.invoice_id AND p.statement_id IS NOT DISTINCT FROM previous_statement_id
LEFT JOIN invoice_transitions s
  ON s.invoice_id = t.invoice_id AND s.statement_id = t.statement_id AND s.side = 'deleted'"""

ASSIGNED_VERSUS_CHANGED = _UNION_ALL.join(f"""
SELECT table_name, column_name, count(*) AS assigned_rows,
       count(*) FILTER (changed) AS changed_rows, count(*) FILTER (cleared) AS cleared_rows,
       1 - changed_rows / assigned_rows AS unchanged_share
FROM (
  SELECT table_name, set_columns, unnest([{render_value_columns(spec, "'{name}'")}]) AS column_name,
         unnest([{render_value_columns(spec, "o.{c} IS DISTINCT FROM n.{c}")}]) AS changed,
         unnest([{render_value_columns(spec, "o.{c} IS NOT NULL AND n.{c} IS NULL")}]) AS cleared
  FROM {transition_table} o JOIN {transition_table} n USING (statement_id, {spec.sole_key})
  JOIN dml_statements USING (statement_id)
  WHERE table_name = '{spec.name}' AND o.side = 'deleted' AND n.side = 'inserted'
)
WHERE list_contains(set_columns, column_name)
  AND NOT list_contains(set_columns, '{spec.source_name(spec.sole_key)}')
GROUP BY table_name, column_name""" for spec, transition_table in _TRANSITION_TABLES)

_KEY_CHANGES = _UNION_ALL.join(
    f"""
  SELECT statement_id, table_name, struct_pack({LOG_ORDER}, statement_id) AS place,
         min({spec.sole_key}) FILTER (side = 'deleted') AS old_key,
         min({spec.sole_key}) FILTER (side = 'inserted') AS new_key
  FROM dml_statements JOIN {transition_table} USING (statement_id)
  WHERE table_name = '{spec.name}' AND side IN ('deleted', 'inserted')
  GROUP BY ALL HAVING count(*) = 2 AND old_key <> new_key"""
    for spec, transition_table in _TRANSITION_TABLES
)

KEY_CHANGE_LINEAGE = f"""
WITH RECURSIVE moves AS ({_KEY_CHANGES}),
links AS (
  SELECT m.statement_id AS last_move, arg_min(n.statement_id, n.place) AS next_move,
         arg_min(n.new_key, n.place) AS next_key
  FROM moves m
  JOIN moves n ON n.table_name = m.table_name AND n.old_key = m.new_key AND n.place > m.place
  GROUP BY ALL
),
walks AS (
  SELECT statement_id, statement_id AS last_move, new_key AS final_key, 0 AS later_moves FROM moves
  UNION ALL
  SELECT statement_id, next_move, next_key, later_moves + 1 FROM walks JOIN links USING (last_move)
)
SELECT statement_id, table_name, old_key, new_key, final_key, later_moves
FROM moves JOIN walks USING (statement_id) ANTI JOIN links USING (last_move)"""
