"""DuckDB SQL equivalent of the only query in ``messages`` that needs no XML parsing."""

MESSAGES_ROUTE = """
SELECT queue_id, message_type,
       CASE WHEN message_type = 'SchemaSync' THEN 'schema'
            WHEN parts.entity <> '' THEN 'Sales.' || parts.entity || 's'
            ELSE 'unknown' END AS handler,
       CASE WHEN message_type = 'SchemaSync' THEN 'SchemaSync'
            WHEN parts.entity <> '' THEN parts.word || 'Contract' END AS expected_contract,
       coalesce(contract_name = expected_contract, false) AS contract_ok
FROM (
  SELECT *, regexp_extract(
    message_type, '^(Invoice|Order)(Insert|Update|Delete)$', ['entity', 'word']
  ) AS parts
  FROM queue_messages
)"""
