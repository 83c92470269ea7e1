"""DuckDB SQL for the expected results of the ``foreign_keys`` queries."""

_LINKS_CTE = """
links(child_table, child_key, parent_table, parent_key) AS (
  SELECT 'sales_orders', order_id, 'sales_orders', backorder_order_id FROM sales_orders
  UNION ALL SELECT 'invoices', invoice_id, 'sales_orders', order_id FROM invoices
  UNION ALL SELECT 'invoice_lines', invoice_line_id, 'invoices', invoice_id FROM invoice_lines
  UNION ALL SELECT 'ledger_entries', entry_id, 'invoices', invoice_id FROM ledger_entries
)"""

ORPHAN_AUDIT = f"""
WITH {_LINKS_CTE}
SELECT c.child_table, c.child_key, c.parent_table, c.parent_key AS missing_key
FROM links c ANTI JOIN links p ON p.child_table = c.parent_table AND p.child_key = c.parent_key
WHERE c.parent_key IS NOT NULL"""

BACKORDER_LOAD_ORDER = """
WITH RECURSIVE waves AS (
  SELECT o.order_id, if(o.backorder_order_id IS NULL, 'loadable', 'dangling') AS status,
         o.order_id AS last_order_id, 0 AS wave
  FROM sales_orders o ANTI JOIN sales_orders p ON p.order_id = o.backorder_order_id
  UNION ALL
  SELECT o.order_id, status, last_order_id, wave + 1
  FROM waves w JOIN sales_orders o ON o.backorder_order_id = w.order_id
)
SELECT order_id, coalesce(status, 'cyclic') AS status, last_order_id, wave
FROM sales_orders LEFT JOIN waves USING (order_id)"""

CASCADE_DELETE_RECURSIVE = f"""
WITH RECURSIVE {_LINKS_CTE},
unpicked AS (SELECT order_id FROM sales_orders WHERE picking_completed_when IS NULL),
doomed AS (
  SELECT 'sales_orders' AS table_name, order_id AS row_key, 0 AS depth FROM unpicked
  UNION ALL
  SELECT child_table, child_key, depth + 1
  FROM doomed JOIN links ON parent_table = table_name AND parent_key = row_key
  WHERE child_table <> 'sales_orders' OR child_key NOT IN (FROM unpicked)
)
FROM doomed"""
