"""DuckDB SQL equivalents of the queries in ``reconciling``."""

from rowrelay.queries.common_sql import (
    MATCHED_COLUMN_DIFFERS,
    CHANGES_CTE,
    INVOICES_DIFFER,
    ORDER_COLUMNS,
    SITE_PAIRS,
    render_value_columns,
    column_names_where,
    build_replay_ctes,
    build_change_columns,
)
from rowrelay.sales import INVOICES, ORDERS

RECONCILE_VALUES = f"""
SELECT k.site, k.invoice_id,
       CASE WHEN s.invoice_id IS NULL THEN 'missing' WHEN p.invoice_id IS NULL THEN 'extra'
            WHEN {INVOICES_DIFFER} THEN 'differs' ELSE 'match' END AS verdict,
       {column_names_where(INVOICES, MATCHED_COLUMN_DIFFERS)} AS differing_columns
FROM {SITE_PAIRS}"""

RECONCILE_COUNTS = """
WITH months AS (
  SELECT site, coalesce(strftime(invoice_date, '%Y-%m'), 'none') AS invoice_month
  FROM site_invoices
)
SELECT sites.site, invoice_month, count(*) FILTER (m.site = 'publisher') AS publisher_rows,
       count(*) FILTER (m.site <> 'publisher') AS site_rows,
       CASE sign(site_rows - publisher_rows) WHEN 0 THEN 'match' WHEN 1 THEN 'extra'
            ELSE 'missing' END AS verdict
FROM (SELECT DISTINCT site FROM months WHERE site <> 'publisher') sites
JOIN months m ON m.site IN (sites.site, 'publisher')
GROUP BY sites.site, invoice_month"""

RECONCILE_DRILLDOWN = f"""
SELECT site, range_width,
       invoice_id - (invoice_id % range_width + range_width) % range_width AS range_start,
       count(at_publisher) AS publisher_rows, count(at_site) AS site_rows
FROM (
  SELECT k.*, p.invoice_id AS at_publisher, s.invoice_id AS at_site, {INVOICES_DIFFER} AS differs,
         unnest([1000000, 10000, 100, 1]::BIGINT[]) AS range_width
  FROM {SITE_PAIRS}
)
GROUP BY ALL HAVING bool_or(differs)"""

DRIFT_BY_COLUMN = f"""
SELECT site, column_name, count(shared_key) AS compared_rows,
       count(*) FILTER (differs) AS differing_rows,
       count(*) FILTER (differs AND null_here) AS null_at_site,
       count(*) FILTER (differs AND null_there) AS null_at_publisher,
       min(shared_key) FILTER (differs) AS first_key
FROM (
  SELECT k.site, p.invoice_id AS shared_key,
         unnest([{render_value_columns(INVOICES, "'{name}'")}]) AS column_name,
         unnest([{render_value_columns(INVOICES, MATCHED_COLUMN_DIFFERS)}]) AS differs,
         unnest([{render_value_columns(INVOICES, "s.{c} IS NULL")}]) AS null_here,
         unnest([{render_value_columns(INVOICES, "p.{c} IS NULL")}]) AS null_there
  FROM {SITE_PAIRS}
  WHERE s.invoice_id IS NOT NULL
)
GROUP BY ALL"""

REPAIR_REPLICAS = f"""
SELECT k.site, {build_change_columns(INVOICES, "assigned_columns")}
FROM {SITE_PAIRS} WHERE {INVOICES_DIFFER}"""

_ROW_STRUCT = f"struct_pack({ORDER_COLUMNS})"
_IN_RANGE = "order_id BETWEEN first_key AND last_key"
_COLUMN_DRIFTED = "verdict = 'differs' AND due.{c} IS DISTINCT FROM published.{c}"

RECONCILE_WHILE_LIVE = f"""
WITH {CHANGES_CTE},
views AS (SELECT *, unnest(['held', 'due']) AS state FROM range_reads),
seen AS (
  FROM changes JOIN views ON {_IN_RANGE}
  WHERE if(state = 'held', received_at, commit_ts) <= read_at
),
starts AS (FROM damaged_orders JOIN views ON {_IN_RANGE}),
{build_replay_ctes(ORDERS.per("read_id", "state"), "starts", "seen")},
compared AS (
  SELECT read_id, order_id, any_value({_ROW_STRUCT}) FILTER (state = 'held') AS held,
         any_value({_ROW_STRUCT}) FILTER (state = 'due') AS due,
         any_value({_ROW_STRUCT}) FILTER (state IS NULL) AS published
  FROM (FROM final
        UNION ALL BY NAME FROM range_read_rows JOIN range_reads USING (read_id) WHERE {_IN_RANGE})
  GROUP BY ALL
)
SELECT read_id, order_id,
       CASE WHEN due IS NOT DISTINCT FROM published
            THEN if(held IS NOT DISTINCT FROM published, 'match', 'in_flight')
            WHEN due IS NULL THEN 'missing' WHEN published IS NULL THEN 'extra' ELSE 'differs'
       END AS verdict,
       {column_names_where(ORDERS, _COLUMN_DRIFTED)} AS differing_columns
FROM compared"""
