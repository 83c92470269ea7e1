"""Queries that persist, partition, publish and purge change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrelay.operators import acknowledgements, capture, inbound, outbound, statements
from rowrelay.operators.changelog import assign_lanes, with_envelope_columns
from rowrelay.plans.logs import CHANGE_LOG, append_changes, purge_acknowledged_changes
from rowrelay.plans.publisher import QUEUE
from rowrelay.plans.scheduled import split_by_received_week
from rowrelay.queries.common import order_changes, load_order_log, create_scratch_store
from rowrelay.sales import ORDERS
from rowrelay.sources.tables import Inputs


def envelope_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct change with its envelope version, message type and contract."""
    changes = order_changes(spark, data_dir).rows.select(
        "publisher_id", "seq", "order_id", "op"
    )
    return with_envelope_columns(changes.distinct(), ORDERS)


def changelog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated changes with envelope columns to a durable log by week; return it."""
    store = create_scratch_store(spark)
    log = order_changes(spark, data_dir)
    for changes in [
        weekly_batch for _, weekly_batch in split_by_received_week(log)
    ] or [log]:
        append_changes(store, changes)
    return store.read(CHANGE_LOG).select(
        "publisher_id",
        "seq",
        "commit_ts",
        "received_at",
        "version",
        "message_type",
        "contract_name",
        "op",
        "mask",
        *ORDERS.columns,
    )


def changelog_fanout(
    spark: SparkSession, data_dir: str, only_to: str | None = None
) -> DataFrame:
    """Fan out each message to the queues of its publisher's subscribers, or just ``only_to``."""
    inputs = Inputs(spark, data_dir)
    messages = inbound.deduplicate_deliveries(inputs.queue())
    message_cols = [
        "publisher_id",
        "seq",
        "commit_ts",
        "contract_name",
        "message_type",
        "payload",
    ]
    routed_messages = outbound.fan_out(
        messages.select(*message_cols), inputs.subscriptions(), only_to
    )
    queues = create_scratch_store(spark).save(
        QUEUE, routed_messages, partition_by=["subscriber_id"]
    )
    return queues.select("subscriber_id", *message_cols)


def changelog_partition(
    spark: SparkSession, data_dir: str, num_lanes: int = 5
) -> DataFrame:
    """Partition the log into lanes that can be applied in parallel, preserving per-key order."""
    return assign_lanes(order_changes(spark, data_dir), num_lanes).select(
        "publisher_id",
        "seq",
        "order_id",
        "commit_ts",
        "op",
        "lane",
        "lane_position",
        "lane_size",
    )


def messages_pack(spark: SparkSession, data_dir: str, max_rows: int = 25) -> DataFrame:
    """Serialize each statement in the log as one or more XML messages of up to ``max_rows`` rows."""
    messages = outbound.build_change_messages(load_order_log(spark, data_dir), max_rows)
    return messages.withColumns(
        {key_col: messages[key_col].order_id for key_col in ("first_key", "last_key")}
    )


def independent_apply_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each day's statements into groups with disjoint keys that can be applied in parallel."""
    return statements.group_independent_statements(order_changes(spark, data_dir))


def subscriber_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subscriber's backlog per publisher."""
    subscriptions = Inputs(spark, data_dir).subscriptions()
    return acknowledgements.compute_backlog(
        order_changes(spark, data_dir), subscriptions
    )


def subscriber_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one change per key to bring each subscriber's acknowledged state up to date."""
    inputs = Inputs(spark, data_dir)
    log = load_order_log(spark, data_dir)
    catch_up_log = acknowledgements.build_catch_up_log(
        inputs.starting_copy(ORDERS), log, inputs.subscriptions()
    )
    return capture.format_changes(catch_up_log, "subscriber_id")


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log, purge changes acknowledged by all subscribers and return a retention report."""
    store = create_scratch_store(spark)
    append_changes(store, order_changes(spark, data_dir))
    report = purge_acknowledged_changes(store, Inputs(spark, data_dir).subscriptions())
    store.free_own_folders()
    return report
