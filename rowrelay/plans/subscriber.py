"""Subscriber job: process queue rows into replicas, a column registry and dead letters.

A subscriber's store holds:

* ``inbox``: every message received, deduplicated,
* ``schemas`` and ``registry``: all valid schema messages, and the latest for each publisher,
* ``dead_letters``: the rejected messages, unmodified, with the rejection reason,
* ``recovered_messages``: the dead letters that a replay decoded with a later schema,
* a ``LiveReplica`` for each table that was seeded.

The state depends only on which messages have arrived, not on how they were split into batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from rowrelay.concurrency import run_in_parallel
from rowrelay.functions.sql import literal, quote_identifiers
from rowrelay.operators import inbound, rejects
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.layouts import Layouts
from rowrelay.operators.lookups import exclude_existing_keys, filter_by_keys
from rowrelay.operators.registry import get_current_registry
from rowrelay.plans.publisher import QUEUE
from rowrelay.plans.replicas import LiveReplica
from rowrelay.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from rowrelay.sources.store import DELETED, Snapshot, Store, Transaction
from rowrelay.spec import TableSpec

INBOX = "inbox"
SCHEMAS = "schemas"
REGISTRY = "registry"
DEAD_LETTERS = "dead_letters"
RECOVERED_MESSAGES = "recovered_messages"

_HIGH_WATERMARK_TABLE = "high_water"

# Parse results stored in the inbox, so that messages can be looked up without reparsing.
_VALIDATION_COLUMNS = ("handler", "op", "header_defect", "row_defect")


def filter_new_messages(
    snapshot: Snapshot, queue: DataFrame, seen: str = INBOX, is_distinct: bool = False
) -> DataFrame:
    """Return the first delivery of each message that is not yet in the table named by ``seen``.

    Set ``is_distinct`` to skip the deduplication shuffle if the queue has no redeliveries.
    """
    messages = queue if is_distinct else inbound.deduplicate_deliveries(queue)
    if not snapshot.has(seen):
        return messages
    return exclude_existing_keys(
        messages, snapshot.read(seen), inbound.message_key_columns(queue)
    )


@dataclass(frozen=True)
class _ReprocessingBatch:
    """Earlier messages to reprocess and, per table, the keys whose changes must be rolled back."""

    inspected: DataFrame
    void_keys: Mapping[str, DataFrame]


@dataclass(frozen=True)
class Subscriber:
    """Processes messages for one subscriber, or many if the specs use ``per("subscriber_id")``.

    Messages for all ``specs`` are validated, but are applied only to seeded replicas.
    """

    store: Store
    specs: Sequence[TableSpec]

    @property
    def scope(self) -> Sequence[str]:
        return self.specs[0].scope

    def install(self, tables: Mapping[str, DataFrame]) -> None:
        """Drop all state and seed a replica from each of ``tables``, keyed by spec name."""
        with self.store.transaction() as transaction:
            transaction.reset()
            seed_tasks = [
                partial(LiveReplica(spec).seed, transaction, tables[spec.name])
                for spec in self.specs
                if spec.name in tables
            ]
            run_in_parallel(self.store.spark, seed_tasks)

    def receive(self, queue: DataFrame, is_distinct: bool = False) -> None:
        """Process queue rows in one commit. Rows that were already processed are ignored."""
        with self.store.transaction() as transaction:
            self.handle(transaction, queue, is_distinct)

    def follow(self, publisher_store: Store) -> int:
        """Consume what a ``Publisher`` sent since the last call; return its latest version."""
        source = publisher_store.snapshot()
        with self.store.transaction() as transaction:
            queue = source.appended_since(
                QUEUE, transaction.progress.get("followed_version", 0)
            )
            if queue is not None:
                messages = queue.drop("is_split", "op", "mask", "row_count")
                self.handle(transaction, messages, is_distinct=True)
            transaction.progress["followed_version"] = source.version
        return source.version

    def layouts(self, snapshot: Snapshot) -> Layouts:
        return Layouts(
            snapshot.read(SCHEMAS), snapshot.progress["schema_count"], self.scope
        )

    def replica(self, spec: TableSpec) -> LiveReplica:
        return LiveReplica(spec)

    def handle(
        self, transaction: Transaction, queue: DataFrame, is_distinct: bool = False
    ) -> None:
        """Process queue rows in the caller's transaction."""
        self._handle_new(
            transaction,
            filter_new_messages(transaction, queue, is_distinct=is_distinct),
        )

    def recover(self, transaction: Transaction, retried: DataFrame) -> None:
        """Apply dead letters that ``judge_by_next_schema`` accepted, and record the schema used."""
        recovered = retried.select(
            *inbound.message_key_columns(retried), "schema_seq", "column_ids"
        )
        transaction.append(RECOVERED_MESSAGES, recovered)
        parsed = retried.drop("schema_seq", "column_ids", "reason")
        merge_tasks = [
            partial(self._merge, transaction, spec, parsed, None)
            for spec in self.specs
            if LiveReplica(spec).is_seeded(transaction)
        ]
        run_in_parallel(self.store.spark, merge_tasks)

    def _handle_new(
        self,
        transaction: Transaction,
        messages: DataFrame,
        to_reprocess: DataFrame | None = None,
    ) -> None:
        """Process new messages, and reprocess the inbox rows listed in ``to_reprocess``."""
        parsed, metrics = checkpoint_with_metrics(
            self._inspect(transaction, self._mark_late(transaction, messages)),
            handlers="collect_set(handler)",
            schemas=f"count_if({inbound.IS_VALID_SCHEMA_MESSAGE})",
            late_from=f"min(IF({inbound.IS_VALID_SCHEMA_MESSAGE} AND _is_late, seq, NULL))",
        )
        parsed = parsed.drop("_is_late")

        write_tasks, stale = [], []
        prior_layouts = (
            None if metrics["late_from"] is None else self.layouts(transaction)
        )
        if metrics["schemas"] or not transaction.has(SCHEMAS):
            transaction.append(
                SCHEMAS, inbound.extract_layout_versions(parsed, self.scope)
            )
            prior_schema_count = transaction.progress.get("schema_count", 0)
            transaction.progress["schema_count"] = (
                prior_schema_count + metrics["schemas"]
            )
            write_tasks.append(partial(self._store_registry, transaction))
        if prior_layouts is not None:
            stale.append(
                self._misread_updates(transaction, prior_layouts, metrics["late_from"])
            )
        if to_reprocess is not None:
            stale.append(add_columns(to_reprocess, _was_applied="true"))
        reprocess_batch = self._reopen(transaction, union_all(stale)) if stale else None
        if to_reprocess is not None and reprocess_batch is not None:
            self._revise_inbox(transaction, reprocess_batch.inspected, messages.columns)

        merge_tasks = [
            partial(self._merge, transaction, spec, parsed, reprocess_batch)
            for spec in self.specs
            if LiveReplica(spec).is_seeded(transaction)
            and (reprocess_batch is not None or spec.name in metrics["handlers"])
        ]
        write_tasks += [
            partial(self._store_dead_letters, transaction, parsed, reprocess_batch),
            partial(self._store_inbox, transaction, parsed, messages.columns),
            partial(self._store_high_water, transaction, parsed),
        ]
        run_in_parallel(self.store.spark, [*merge_tasks, *write_tasks])
        transaction.tidy(SCHEMAS)
        for table in (INBOX, DEAD_LETTERS):
            transaction.tidy(table, inbound.message_key_columns(messages))

    def _inspect(self, snapshot: Snapshot, messages: DataFrame) -> DataFrame:
        return inbound.parse_messages(messages, self.specs)

    def _changes(
        self, snapshot: Snapshot, parsed: DataFrame, spec: TableSpec
    ) -> ChangeLog:
        return inbound.decode_changes(
            self._judge(snapshot, parsed, self.layouts(snapshot), spec), spec
        )

    def _judge(
        self, snapshot: Snapshot, parsed: DataFrame, layouts: Layouts, spec: TableSpec
    ) -> DataFrame:
        """Validate messages for the replica, treating recovered dead letters as accepted."""
        validated = inbound.validate_messages(parsed, layouts, [spec])
        if not snapshot.has(RECOVERED_MESSAGES):
            return validated
        return rejects.accept_recovered(validated, snapshot.read(RECOVERED_MESSAGES))

    def _mark_late(self, snapshot: Snapshot, messages: DataFrame) -> DataFrame:
        """Flag messages as late if their seq is at or below their publisher's high watermark."""
        if not snapshot.has(_HIGH_WATERMARK_TABLE):
            return add_columns(messages, _is_late="false")
        watermarks = snapshot.read(_HIGH_WATERMARK_TABLE).withColumnRenamed(
            "seq", "_greatest_seq"
        )
        joined = lookup_join(messages, watermarks, ["publisher_id"], "left")
        return add_columns(joined, _is_late="seq <= _greatest_seq").drop(
            "_greatest_seq"
        )

    def _store_high_water(self, transaction: Transaction, parsed: DataFrame) -> None:
        seqs = parsed.select("publisher_id", "seq")
        if transaction.has(_HIGH_WATERMARK_TABLE):
            seqs = seqs.unionByName(transaction.read(_HIGH_WATERMARK_TABLE))
        transaction.replace(
            _HIGH_WATERMARK_TABLE, aggregate(seqs, ["publisher_id"], seq="max(seq)")
        )

    def _store_registry(self, transaction: Transaction) -> None:
        transaction.replace(
            REGISTRY, get_current_registry(self.layouts(transaction)), self.scope
        )

    def _store_inbox(
        self, transaction: Transaction, parsed: DataFrame, columns: Sequence[str]
    ) -> None:
        transaction.append(INBOX, self._inbox_rows(parsed, columns))

    def _revise_inbox(
        self, transaction: Transaction, parsed: DataFrame, columns: Sequence[str]
    ) -> None:
        """Upsert the inbox rows whose key hashes changed when their message was reparsed."""
        rows = self._inbox_rows(parsed, columns)
        key = inbound.message_key_columns(parsed)
        existing = filter_by_keys(transaction.read(INBOX), rows.select(*key))
        changed, count = checkpoint_with_count(
            rows.join(existing, [*key, "key_hashes"], "left_anti")
        )
        if count:
            transaction.upsert(INBOX, changed, key)

    def _inbox_rows(self, parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
        key_hashes = f"{inbound.key_hashes(self.specs)} AS key_hashes"
        return parsed.selectExpr(
            *quote_identifiers(columns), *_VALIDATION_COLUMNS, key_hashes
        )

    def _merge(
        self,
        transaction: Transaction,
        spec: TableSpec,
        parsed: DataFrame,
        reprocess_batch: _ReprocessingBatch | None,
    ) -> None:
        messages = (
            parsed
            if reprocess_batch is None
            else parsed.unionByName(reprocess_batch.inspected)
        )
        log = self._changes(transaction, messages, spec)
        if reprocess_batch is not None and spec.name in reprocess_batch.void_keys:
            self.replica(spec).merge_again(
                transaction, log, reprocess_batch.void_keys[spec.name]
            )
        else:
            self.replica(spec).merge(transaction, log)

    def _store_dead_letters(
        self,
        transaction: Transaction,
        parsed: DataFrame,
        reprocess_batch: _ReprocessingBatch | None,
    ) -> None:
        layouts = self.layouts(transaction)
        key = inbound.message_key_columns(parsed)

        def to_dead_letter_rows(messages: DataFrame) -> DataFrame:
            return inbound.validate_messages(messages, layouts, self.specs).selectExpr(
                "queue_id AS dead_letter_id",
                *key,
                "commit_ts",
                "contract_name",
                "message_type",
                "reason",
                "payload",
                "date_trunc('MILLISECOND', current_timestamp()) AS stored_at",
            )

        if reprocess_batch is not None:
            existing = transaction.read(DEAD_LETTERS).selectExpr(
                *key, "reason AS _stored_reason"
            )
            changed = to_dead_letter_rows(reprocess_batch.inspected).join(
                existing, key, "left"
            )
            changed = changed.where("NOT (reason <=> _stored_reason)").drop(
                "_stored_reason"
            )
            transaction.upsert(
                DEAD_LETTERS, add_columns(changed, **{DELETED: "reason IS NULL"}), key
            )
        transaction.append(
            DEAD_LETTERS,
            to_dead_letter_rows(parsed).where("reason IS NOT NULL"),
            self.scope,
        )

    def _misread_updates(
        self, transaction: Transaction, prior_layouts: Layouts, from_seq: int
    ) -> DataFrame:
        """Return the inbox updates whose column ids change because of a late schema message."""
        inbox = transaction.read(INBOX)
        updates = inbox.where(
            f"op = 'U' AND header_defect IS NULL AND seq >= {from_seq}L"
        )
        prior = inbound.validate_messages(updates, prior_layouts, self.specs)
        prior = add_columns(prior, _earlier_ids="column_ids")
        if transaction.has(RECOVERED_MESSAGES):
            prior = rejects.accept_recovered(
                prior, transaction.read(RECOVERED_MESSAGES)
            )
        prior = add_columns(prior, _was_applied="reason IS NULL")
        revalidated = inbound.validate_messages(
            prior.drop("reason", "column_ids"), self.layouts(transaction), self.specs
        )
        return revalidated.where("NOT (column_ids <=> _earlier_ids)")

    def _reopen(
        self, transaction: Transaction, stale: DataFrame
    ) -> _ReprocessingBatch | None:
        """Load stale messages and, for those already applied, all others with the same row keys."""
        inbox = transaction.read(INBOX)
        key = inbound.message_key_columns(inbox)
        stale, metrics = checkpoint_with_metrics(
            stale.select(*key, "handler", "key_hashes", "_was_applied"),
            messages="count(*)",
            tables="collect_set(IF(_was_applied, handler, NULL))",
        )
        if not metrics["messages"]:
            return None
        explode_exprs = [*key, "handler", "explode(key_hashes) AS key_hash"]
        invalidated = (
            stale.where("_was_applied").selectExpr(*explode_exprs).drop(*key).distinct()
        )
        message_keys = stale.select(*key)
        if metrics["tables"]:
            # Use a semi join: an inner join would let Spark broadcast the keys of the whole inbox.
            inbox_keys = inbox.selectExpr(*explode_exprs)
            related = lookup_join(
                inbox_keys, invalidated, ["handler", "key_hash"], "left_semi"
            )
            message_keys = message_keys.unionByName(related.select(*key))
        messages = filter_by_keys(inbox, message_keys.distinct()).drop(
            *_VALIDATION_COLUMNS, "key_hashes"
        )
        return _ReprocessingBatch(
            checkpoint(self._inspect(transaction, messages)),
            {
                table: invalidated.where(f"handler = {literal(table)}")
                for table in metrics["tables"]
            },
        )
