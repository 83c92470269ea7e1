"""DuckDB SQL equivalents of the queries in ``topologies``."""

from rowrelay.queries.common_sql import (
    LAYOUT_CTE,
    LOG_ORDER,
    build_capture_ctes,
    join_effective_layout,
    build_replay_ctes,
)
from rowrelay.sales import INVOICES, ORDERS

_SITES = "unnest(['publisher', 'subscriber1', 'subscriber2']) AS site"
_SUBSCRIBERS = (
    "unnest((SELECT list(DISTINCT subscriber_id) FROM subscriptions)) AS subscriber_id"
)
_ROUTES = "(SELECT DISTINCT publisher_id, subscriber_id FROM subscriptions)"

SNAPSHOT_SEED = (
    "SELECT unnest(['subscriber1', 'subscriber2']) AS subscriber_id, * FROM orders"
)

INSTALL_REPLICATION = f"""
WITH copies AS (
  SELECT 'Sales.Invoices' AS table_name, count(*) AS row_count, min(invoice_id) AS min_key,
         max(invoice_id) AS max_key
  FROM invoices
  UNION ALL
  SELECT 'Sales.Orders', count(*), min(order_id), max(order_id) FROM sales_orders
),
latest AS (
  FROM column_catalog
  QUALIFY from_seq = max(from_seq) OVER (PARTITION BY publisher_id) AND is_published
)
SELECT subscriber_id, table_name, row_count, min_key, max_key,
       count(DISTINCT publisher_id) AS publishers, count(column_id) AS registered_columns
FROM (SELECT {_SUBSCRIBERS}, * FROM copies)
LEFT JOIN (FROM latest JOIN {_ROUTES} USING (publisher_id)) USING (subscriber_id, table_name)
GROUP BY ALL"""


def _build_replication_sql(received_filter: str) -> str:
    return "\nUNION ALL BY NAME\n".join(
        f"""(
WITH {LAYOUT_CTE}, {build_capture_ctes(spec, transitions_table)},
masked AS (
  SELECT statement_id, list(column_name) FILTER (list_contains(set_columns, column_name)) AS names
  FROM classified s JOIN layout l ON {join_effective_layout("s", "s.table_name")}
  GROUP BY statement_id
),
received AS (
  FROM sent JOIN masked USING (statement_id) JOIN {_ROUTES} USING (publisher_id)
  WHERE {received_filter}
),
starts AS (SELECT {_SUBSCRIBERS}, * FROM {snapshot_table}),
{build_replay_ctes(spec.per("subscriber_id"), "starts", "received", f"{LOG_ORDER}, statement_id, op")}
SELECT k.*, f.{spec.sole_key} IS NOT NULL AS is_present, f.* EXCLUDE (subscriber_id)
FROM (SELECT DISTINCT subscriber_id, table_name, {spec.sole_key} AS row_key FROM received) k
LEFT JOIN final f ON f.subscriber_id = k.subscriber_id AND f.{spec.sole_key} = k.row_key)"""
        for spec, snapshot_table, transitions_table in (
            (INVOICES, "invoices", "invoice_transitions"),
            (ORDERS, "sales_orders", "order_transitions"),
        )
    )


REPLICATE_END_TO_END = _build_replication_sql("true")

_PRE_LINK_FILTER = """
commit_ts < TIMESTAMP '2025-03-17' AND subscriber_id <> 'subscriber2'
AND (subscriber_id <> 'subscriber1' OR publisher_id IN (
  SELECT publisher_id FROM subscriptions WHERE subscriber_id = 'subscriber2'
))"""

# link_subscriber_live output without the computed columns, as DuckDB parses their JSON leniently.
LINKED_ROWS = f"""
SELECT 'before' AS stage, * FROM ({_build_replication_sql(_PRE_LINK_FILTER)})
UNION ALL
SELECT 'after' AS stage, * FROM ({REPLICATE_END_TO_END})"""

PUBLISH_FURTHER_TABLES = f"""
SELECT {_SITES}, 'invoice_lines' AS table_name, invoice_line_id::VARCHAR AS row_key,
       * REPLACE (if(quantity >= 10, unit_price / 2, unit_price) AS unit_price)
FROM invoice_lines WHERE unit_price IS NOT NULL
UNION ALL BY NAME
SELECT {_SITES}, 'ledger_entries' AS table_name, ledger || ':' || entry_id AS row_key, *
FROM (
  FROM ledger_entries WHERE ledger <> 'customer' OR invoice_id IS NOT NULL
  UNION ALL
  SELECT entry_id, 'review', NULL, entry_date, amount FROM ledger_entries WHERE ledger = 'customer'
)"""

REPLICATE_KEY_CHANGE = f"""
SELECT {_SITES}, invoice_id, moved.invoice_id IS NOT NULL AS is_present,
       moved.* EXCLUDE (invoice_id), true AS equals_publisher
FROM (SELECT invoice_id FROM invoices)
FULL JOIN (SELECT * REPLACE (invoice_id + 10 AS invoice_id) FROM invoices) moved
  USING (invoice_id)"""

REPLICATE_ANY_TABLE = "FROM documents"

REPLICATE_UPDATE_WHERE = f"""
SELECT {_SITES}, invoice_id, i.invoice_date AS old_invoice_date,
       i.invoice_date + 1 AS invoice_date, true AS equals_publisher
FROM invoices i WHERE total_chiller_items > 0"""

REPLICATE_CASCADE_DELETE = "\nUNION ALL\n".join(f"""
SELECT site, '{table}' AS table_name, total AS rows_before,
       total - if(site = 'publisher' OR table_name = 'invoices', doomed, 0) AS rows_after,
       dangling + if(site = 'publisher' OR table_name = 'invoices', 0, doomed) AS orphans_after
FROM (
  SELECT {_SITES}, count(*) AS total, count(*) FILTER (p.is_credit_note) AS doomed,
         count(c.invoice_id) FILTER (p.invoice_id IS NULL) AS dangling
  FROM {table} c LEFT JOIN invoices p ON p.invoice_id = c.invoice_id
)""" for table in ("invoices", "invoice_lines", "ledger_entries"))
