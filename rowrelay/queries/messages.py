"""Subscriber-side queries that process queued raw XML messages into replicas and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrelay.functions.envelope import SCHEMA_SYNC, get_message_types
from rowrelay.operators import inbound, registry, rejects
from rowrelay.plans.recovery import replay_dead_letters
from rowrelay.plans.subscriber import DEAD_LETTERS, REGISTRY
from rowrelay.queries.common import create_subscriber, create_scratch_store
from rowrelay.sales import INVOICES, INVOICES_WITH_DELIVERY, ORDERS, PUBLISHED_SPECS
from rowrelay.sources.tables import Inputs
from rowrelay.spec import TableSpec


def messages_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the version, mask, operation and publisher from each queue row's payload."""
    payloads = Inputs(spark, data_dir).queue().select("queue_id", "payload")
    return inbound.parse_headers(payloads).drop("payload")


def messages_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write queue rows partitioned by handler, and check each message type against its contract."""
    routed = inbound.route(Inputs(spark, data_dir).queue(), PUBLISHED_SPECS)
    stored = create_scratch_store(spark).save(
        "routed", routed, partition_by=["handler"]
    )
    return stored.select(
        "queue_id", "message_type", "handler", "expected_contract", "contract_ok"
    )


def messages_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message and return its first rejection reason, or null if it is accepted."""
    validated = inbound.validate_queue(Inputs(spark, data_dir).queue(), PUBLISHED_SPECS)
    return validated.select("queue_id", "publisher_id", "seq", "message_type", "reason")


def messages_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted invoice messages into typed change rows."""
    validated = inbound.validate_queue(
        Inputs(spark, data_dir).queue(), [INVOICES], only_tables=True
    )
    changes = inbound.decode_changes(validated, INVOICES).rows
    return changes.select(
        "publisher_id", "seq", "commit_ts", "op", "mask", *INVOICES.columns
    )


def rescue_unknown_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return published values for columns that are missing from the replica schemas."""
    validated = inbound.validate_queue(
        Inputs(spark, data_dir).queue(), PUBLISHED_SPECS, only_tables=True
    )
    rescued = inbound.find_unknown_attributes(validated, PUBLISHED_SPECS).select(
        "publisher_id", "seq", "row_key", "column_name", "table_name", "op", "raw_value"
    )
    return create_scratch_store(spark).save("rescued_values", rescued)


def schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the column registry from each publisher's latest valid schema message."""
    inputs = Inputs(spark, data_dir)
    subscriber = create_subscriber(inputs)
    subscriber.receive(
        inbound.deduplicate_deliveries(inputs.queue(), [SCHEMA_SYNC]), is_distinct=True
    )
    return subscriber.store.read(REGISTRY)


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's history of added, renumbered and dropped columns."""
    return registry.build_registry_history(
        inbound.extract_layouts(Inputs(spark, data_dir).queue())
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every rejected message, unmodified, with its reason and timestamp."""
    inputs = Inputs(spark, data_dir)
    subscriber = create_subscriber(inputs)
    subscriber.receive(inputs.queue())
    return subscriber.store.read(DEAD_LETTERS).select(
        "dead_letter_id",
        "publisher_id",
        "seq",
        "message_type",
        "reason",
        "payload",
        "stored_at",
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry updates that had no schema using their publisher's next schema; return the outcomes."""
    inputs = Inputs(spark, data_dir)
    subscriber = create_subscriber(inputs)
    subscriber.receive(inputs.queue())
    return replay_dead_letters(subscriber)


def dead_letter_stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replica rows that may be stale because a message affecting them was rejected."""
    validated = inbound.validate_queue(
        Inputs(spark, data_dir).queue(), PUBLISHED_SPECS, only_tables=True
    )
    return rejects.stale_keys(validated, PUBLISHED_SPECS)


def process_invoice_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply queued messages to the stored invoice replica and return it."""
    return _apply_messages(Inputs(spark, data_dir), INVOICES)


def process_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply queued messages to the stored order replica and return it."""
    return _apply_messages(Inputs(spark, data_dir), ORDERS)


def recompute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the invoice replica and return its two computed columns, which are never published."""
    replica = _apply_messages(Inputs(spark, data_dir), INVOICES_WITH_DELIVERY)
    return replica.select(
        "invoice_id", "confirmed_delivery_time", "confirmed_received_by"
    )


def _apply_messages(inputs: Inputs, spec: TableSpec) -> DataFrame:
    subscriber = create_subscriber(inputs, replicas=[spec])
    message_types = [SCHEMA_SYNC, *get_message_types(spec).values()]
    subscriber.receive(
        inbound.deduplicate_deliveries(inputs.queue(), message_types), is_distinct=True
    )
    return subscriber.store.read(spec.name)
