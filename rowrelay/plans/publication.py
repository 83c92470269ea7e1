"""A publisher that manages its own tables and can publish new ones while replication is running.

Each published table's name, schema and key are recorded in the publisher's store. A statement
updates the publisher's table and enqueues its XML messages in a single commit. Subscribers receive
layouts, initial loads and changes solely through their queues. Completed steps are skipped, so an
interrupted job can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowrelay.concurrency import run_in_parallel
from rowrelay.functions.sql import literal
from rowrelay.operators import outbound, reconcile
from rowrelay.operators.dml import Statement
from rowrelay.operators.frames import cross_join_names, add_columns
from rowrelay.operators.reconcile import PUBLISHER, SiteCopies
from rowrelay.plans import topology
from rowrelay.plans.publisher import ROWS_PER_MESSAGE, Publisher
from rowrelay.plans.subscriber import Subscriber
from rowrelay.sources.store import Snapshot, Transaction
from rowrelay.spec import TableSpec


@dataclass(frozen=True)
class Publication:
    """One publisher and its ``subscribers``, stored under ``target`` like any other topology."""

    spark: SparkSession
    target: str
    subscribers: Sequence[str]
    rows_per_message: int = ROWS_PER_MESSAGE

    def publish(
        self,
        table_name: str,
        table: DataFrame,
        key: Sequence[str],
        by_copy: bool = False,
    ) -> None:
        """Register a table, then enqueue a schema message and the table's initial load.

        With ``by_copy``, subscribers are seeded with a direct copy, which is faster than messages.
        """
        if table_name in self._specs(self._publisher.store.snapshot()):
            return
        spec = TableSpec(table_name, table.schema, tuple(key))
        seed_rows = table if by_copy else table.where("false")
        topology.seed_missing(
            self._subscriber([spec]), self.subscribers, lambda _: seed_rows
        )
        with self._publisher.store.transaction() as transaction:
            entry = {"schema": table.schema.jsonValue(), "key": list(key)}
            transaction.progress.setdefault("published", {})[table_name] = entry
            stored_rows = transaction.replace(table_name, spec.aliased(table))
            specs = list(self._specs(transaction).values())
            layouts = outbound.build_default_layouts(
                self.spark, specs, PUBLISHER, transaction.version
            )
            self._publisher.enqueue(
                transaction, outbound.build_schema_messages(layouts.versions)
            )
            if not by_copy:
                self._send(transaction, Statement(spec, inserted=stored_rows))

    def execute(
        self,
        step: int,
        table_name: str,
        build_statement: Callable[..., Statement],
        *args: object,
    ) -> None:
        """Run a ``dml`` statement on a published table, unless this or a later step has run."""
        snapshot = self._publisher.store.snapshot()
        if step <= snapshot.progress.get("last_step", -1):
            return
        spec = self._specs(snapshot)[table_name]
        statement = build_statement(
            spec.unaliased(snapshot.read(table_name)), spec, *args
        )
        with self._publisher.store.transaction() as transaction:
            transaction.progress["last_step"] = step
            upsert_task = partial(
                transaction.upsert, table_name, statement.outcome(), spec.key
            )
            run_in_parallel(
                self.spark, [upsert_task, partial(self._send, transaction, statement)]
            )

    def deliver(self) -> None:
        """Apply all queued messages to the subscribers."""
        self._publisher.retire(self._subscriber().follow(self._publisher.store))

    def copies(self, table_name: str) -> SiteCopies:
        """Return a table's stored rows from all sites."""
        snapshot = self._publisher.store.snapshot()
        publisher_rows = add_columns(snapshot.read(table_name), site=literal(PUBLISHER))
        replica_rows = (
            self._subscriber()
            .store.read(table_name)
            .withColumnRenamed("subscriber_id", "site")
        )
        return SiteCopies(
            self._specs(snapshot)[table_name],
            publisher_rows.unionByName(replica_rows),
            self.subscribers,
        )

    def verify(self) -> None:
        """Raise ``ReplicationError`` if a message was rejected or any row's checksum differs."""

        def verify_table(table_name: str) -> None:
            mismatches = reconcile.compare_checksums(self.copies(table_name)).where(
                "verdict != 'match'"
            )
            if count := mismatches.count():
                raise topology.ReplicationError(
                    f"{count} rows of {table_name} differ between the sites"
                )

        subscriber = self._subscriber()
        topology.require_no_dead_letters(subscriber)
        run_in_parallel(
            self.spark, [partial(verify_table, spec.name) for spec in subscriber.specs]
        )

    @cached_property
    def _routes(self) -> DataFrame:
        publisher = self.spark.sql(f"SELECT {literal(PUBLISHER)} AS publisher_id")
        return cross_join_names(publisher, "subscriber_id", self.subscribers)

    @cached_property
    def _publisher(self) -> Publisher:
        return topology.open_stores(self._routes, self.target, [])[0]

    def _subscriber(self, specs: Sequence[TableSpec] = ()) -> Subscriber:
        specs = specs or list(self._specs(self._publisher.store.snapshot()).values())
        return topology.open_stores(self._routes, self.target, specs)[1]

    @staticmethod
    def _specs(snapshot: Snapshot) -> dict[str, TableSpec]:
        return {
            table_name: TableSpec(
                table_name, StructType.fromJson(entry["schema"]), tuple(entry["key"])
            )
            for table_name, entry in snapshot.progress.get("published", {}).items()
        }

    def _send(self, transaction: Transaction, statement: Statement) -> None:
        """Enqueue a statement's messages, using the commit version as their sequence number."""
        seq = transaction.version
        messages = outbound.build_bulk_statement_messages(
            statement, PUBLISHER, seq, self.rows_per_message
        )
        self._publisher.enqueue(transaction, messages)
