"""Publisher job: append messages to each subscriber's persisted queue exactly once."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowrelay.operators import outbound
from rowrelay.operators.frames import union_all
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.layouts import Layouts
from rowrelay.operators.lookups import (
    filter_by_key_ranges,
    exclude_existing_keys,
    filter_by_keys,
)
from rowrelay.sources.scratch import checkpoint
from rowrelay.sources.store import Snapshot, Store, Transaction
from rowrelay.spec import TableSpec

QUEUE = "queue"

ROWS_PER_MESSAGE = 500

# Queue columns, each with its SQL type and the default used when it is missing. Schema messages
# use part -1, so their deduplication key never collides with a statement message at the same seq.
_MESSAGE_COLUMNS = {
    "publisher_id": ("STRING", "NULL"),
    "seq": ("BIGINT", "from_seq"),
    "commit_ts": ("TIMESTAMP_NTZ", "NULL"),
    "statement_id": ("BIGINT", "0"),
    "part": ("BIGINT", "-1"),
    "is_split": ("BOOLEAN", "false"),
    "contract_name": ("STRING", "NULL"),
    "message_type": ("STRING", "NULL"),
    "op": ("STRING", "NULL"),
    "mask": ("BINARY", "NULL"),
    "row_count": ("BIGINT", "NULL"),
    "payload": ("STRING", "NULL"),
}
_DEDUP_KEY = ["subscriber_id", "publisher_id", "seq", "statement_id", "part"]
_DELIVERY_KEY = ["subscriber_id", "statement_id"]
_RETIRED_TABLE = "retired"


@dataclass(frozen=True)
class Publisher:
    """Sends messages for any number of publishers to a queue partitioned by subscriber."""

    store: Store
    subscriptions: DataFrame

    def announce(self, versions: DataFrame) -> None:
        """Send a schema message for each row of ``Layouts.versions`` that has not been sent."""
        self.send(outbound.build_schema_messages(versions))

    def publish(
        self,
        statements: DataFrame,
        transitions: Mapping[TableSpec, DataFrame],
        layouts: Layouts,
        rows_per_message: int = ROWS_PER_MESSAGE,
    ) -> None:
        """Send each statement to the subscribers still missing it, for all tables in one commit.

        A subscription added later is therefore backfilled with its publisher's earlier statements.
        """
        with self.store.transaction() as transaction:
            pending = None
            if transaction.progress.get("has_published"):
                table_names = [spec.name for spec in transitions]
                expected = outbound.fan_out(statements, self.subscriptions)
                expected = expected.where(expected.table_name.isin(table_names)).select(
                    *_DELIVERY_KEY
                )
                sent = _read_sent_messages(transaction).where("commit_ts IS NOT NULL")
                pending = checkpoint(
                    exclude_existing_keys(expected, sent, _DELIVERY_KEY)
                )
                ids = pending.select("statement_id").distinct()
                statements = filter_by_keys(statements, ids)
                # A range filter is enough: the later join to the statements drops non-pending rows.
                transitions = {
                    spec: filter_by_key_ranges(rows, ids)
                    for spec, rows in transitions.items()
                }
            messages = union_all(
                outbound.build_statement_messages(
                    statements, rows, spec, layouts, rows_per_message
                )
                for spec, rows in transitions.items()
            )
            deliveries = self._copies(messages)
            if pending is not None:
                deliveries = lookup_join(
                    deliveries, pending, _DELIVERY_KEY, "left_semi"
                )
            transaction.append(QUEUE, deliveries, partition_by=["subscriber_id"])
            transaction.progress["has_published"] = True

    def send(self, messages: DataFrame) -> None:
        """Send serialized messages of any type, skipping those already sent to a subscriber."""
        deliveries = self._copies(messages)
        with self.store.transaction() as transaction:
            if transaction.has(QUEUE):
                deliveries = exclude_existing_keys(
                    deliveries, _read_sent_messages(transaction), _DEDUP_KEY
                )
            transaction.append(QUEUE, deliveries, partition_by=["subscriber_id"])

    def enqueue(self, transaction: Transaction, messages: DataFrame) -> None:
        """Append messages known to be new in the caller's transaction, without deduplication."""
        transaction.append(
            QUEUE, self._copies(messages), partition_by=["subscriber_id"]
        )

    def retire(self, followed_version: int) -> None:
        """Once the queue is large, expire messages all subscribers consumed, keeping their keys."""
        with self.store.transaction() as transaction:
            if (expired := transaction.expire(QUEUE, followed_version)) is not None:
                transaction.append(
                    _RETIRED_TABLE, expired.select(*_DEDUP_KEY, "commit_ts")
                )
                transaction.tidy(_RETIRED_TABLE, _DELIVERY_KEY)

    def _copies(self, messages: DataFrame) -> DataFrame:
        deliveries = outbound.fan_out(_to_queue_rows(messages), self.subscriptions)
        return deliveries.selectExpr(
            f"xxhash64({', '.join(_DEDUP_KEY)}) AS queue_id", "*"
        )


def _read_sent_messages(snapshot: Snapshot) -> DataFrame:
    tables = filter(snapshot.has, (QUEUE, _RETIRED_TABLE))
    return union_all(
        snapshot.read(table).select(*_DEDUP_KEY, "commit_ts") for table in tables
    )


def _to_queue_rows(messages: DataFrame) -> DataFrame:
    input_columns = messages.columns
    return messages.selectExpr(
        *(
            f"CAST({name if name in input_columns else default} AS {sql_type}) AS {name}"
            for name, (sql_type, default) in _MESSAGE_COLUMNS.items()
        )
    )
