"""Streaming queue monitors. They use no watermark, because that would drop late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowrelay.operators import delivery
from rowrelay.operators.frames import union_all
from rowrelay.operators.inbound import message_key_columns
from rowrelay.plans.subscriber import filter_new_messages
from rowrelay.sources.store import Store, Transaction
from rowrelay.streaming.service import Service

THROUGHPUT = "throughput"
SILENCES = "silences"

_COUNTED_MESSAGES_TABLE = "counted_messages"
_ACTIVITY_TABLE = "activity"


def throughput(store: Store) -> Service:
    """Maintain ``throughput``: messages, bytes and max lag per publisher, type and commit hour."""
    key = delivery.THROUGHPUT_KEY

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_df = filter_new_messages(
            transaction,
            delivery.to_throughput_metrics(batch_df),
            seen=_COUNTED_MESSAGES_TABLE,
        )
        metric_dfs = [transaction.append(_COUNTED_MESSAGES_TABLE, new_df)]
        if transaction.has(THROUGHPUT):
            affected_keys_df = metric_dfs[0].select(*key).distinct()
            metric_dfs.append(
                transaction.read(THROUGHPUT).join(affected_keys_df, key, "left_semi")
            )
        transaction.upsert(
            THROUGHPUT, delivery.aggregate_throughput(union_all(metric_dfs)), key
        )
        transaction.tidy(_COUNTED_MESSAGES_TABLE, message_key_columns(new_df))

    return Service("throughput", store, process_batch)


def silences(store: Store) -> Service:
    """Maintain ``silences``: gaps of more than an hour between a publisher's messages."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        intervals_df = batch_df.selectExpr(
            "publisher_id", "enqueued_at first_seen", "enqueued_at last_seen"
        )
        if transaction.has(_ACTIVITY_TABLE):
            intervals_df = intervals_df.unionByName(transaction.read(_ACTIVITY_TABLE))
        activity_df = transaction.replace(
            _ACTIVITY_TABLE, delivery.aggregate_hourly_activity(intervals_df)
        )
        transaction.replace(SILENCES, delivery.silences(activity_df))

    return Service("silences", store, process_batch)
