"""Schemas and readers for the sales replication input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from rowrelay.functions.types import (
    BIGINT,
    BINARY,
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    schema_of,
)
from rowrelay.sales import INVOICE_LINES, INVOICES, LEDGER_ENTRIES, ORDERS
from rowrelay.spec import TableSpec

STATEMENTS_SCHEMA = schema_of(
    statement_id=BIGINT,
    publisher_id=STRING,
    seq=BIGINT,
    commit_ts=TIMESTAMP_NTZ,
    table_name=STRING,
    set_columns=ArrayType(STRING),
)

QUEUE_SCHEMA = schema_of(
    queue_id=BIGINT,
    enqueued_at=TIMESTAMP_NTZ,
    conversation_id=STRING,
    message_number=BIGINT,
    publisher_id=STRING,
    seq=BIGINT,
    commit_ts=TIMESTAMP_NTZ,
    contract_name=STRING,
    message_type=STRING,
    payload=STRING,
)

CATALOG_SCHEMA = schema_of(
    publisher_id=STRING,
    from_seq=BIGINT,
    table_name=STRING,
    column_name=STRING,
    column_id=INT,
    type_name=STRING,
    is_computed=BOOLEAN,
    is_published=BOOLEAN,
)

SUBSCRIPTIONS_SCHEMA = schema_of(
    publisher_id=STRING, subscriber_id=STRING, acked_seq=BIGINT
)

RANGE_READS_SCHEMA = schema_of(
    read_id=BIGINT, first_key=BIGINT, last_key=BIGINT, read_at=TIMESTAMP_NTZ
)

# File names of each sales table's initial snapshot and transition rows.
# Other tables default to ``<name>`` and ``<name>_transitions``.
SNAPSHOT_FILES = {
    INVOICES.name: "invoices",
    ORDERS.name: "sales_orders",
    INVOICE_LINES.name: "invoice_lines",
    LEDGER_ENTRIES.name: "ledger_entries",
}
TRANSITION_FILES = {
    INVOICES.name: "invoice_transitions",
    ORDERS.name: "order_transitions",
}


def change_log_schema(spec: TableSpec) -> StructType:
    """Return the table's flat change log schema, with one row per changed key and statement."""
    metadata_schema = schema_of(
        publisher_id=STRING,
        seq=BIGINT,
        commit_ts=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        op=STRING,
        mask=BINARY,
    )
    return StructType([*metadata_schema, *spec.schema])


def transitions_schema(spec: TableSpec) -> StructType:
    """Return the schema of each statement's before (``deleted``) and after (``inserted``) images."""
    return StructType([*schema_of(statement_id=BIGINT, side=STRING), *spec.schema])


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder with one ``<name>.parquet`` file or subfolder per input table."""

    spark: SparkSession
    folder: str

    def starting_copy(self, spec: TableSpec) -> DataFrame:
        if spec.aliases:
            return spec.aliased(self.table(spec.name)).select(*spec.columns)
        return self.table(SNAPSHOT_FILES.get(spec.name, spec.name), spec.schema)

    def transitions(self, spec: TableSpec) -> DataFrame:
        """Read transition rows. A table's own ``statement_id`` or ``side`` must be stored aliased."""
        snapshot_file = SNAPSHOT_FILES.get(spec.name, spec.name)
        transitions_file = TRANSITION_FILES.get(
            spec.name, f"{snapshot_file}_transitions"
        )
        if spec.aliases:
            return spec.aliased(self.table(transitions_file))
        return self.table(transitions_file, transitions_schema(spec))

    def statements(self) -> DataFrame:
        return self.table("dml_statements", STATEMENTS_SCHEMA)

    def order_changes(self) -> DataFrame:
        return self.table("order_changes", change_log_schema(ORDERS))

    def queue(self) -> DataFrame:
        return self.table("queue_messages", QUEUE_SCHEMA)

    def migration_queue(self) -> DataFrame:
        return self.table("migration_messages", QUEUE_SCHEMA)

    def damaged_orders(self) -> DataFrame:
        return self.table("damaged_orders", ORDERS.schema)

    def range_reads(self) -> DataFrame:
        return self.table("range_reads", RANGE_READS_SCHEMA)

    def range_read_rows(self) -> DataFrame:
        schema = StructType([*schema_of(read_id=BIGINT), *ORDERS.schema])
        return self.table("range_read_rows", schema)

    def catalog(self) -> DataFrame:
        return self.table("column_catalog", CATALOG_SCHEMA)

    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions", SUBSCRIPTIONS_SCHEMA)

    def site_invoices(self) -> DataFrame:
        return self.table(
            "site_invoices", StructType([*schema_of(site=STRING), *INVOICES.schema])
        )

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read an input table by name, inferring the schema from its files if none is given."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.folder}/{name}.parquet")
