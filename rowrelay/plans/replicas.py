"""Seed persisted replicas and merge changes into them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from rowrelay.concurrency import run_in_parallel
from rowrelay.functions.sql import case_when, literal, literal_list, quote_identifiers
from rowrelay.operators.apply import apply_changes, prune_log, resolve_touched_rows
from rowrelay.operators.changelog import HAS_KNOWN_OP, ChangeLog, find_invalid_changes
from rowrelay.operators.frames import (
    aggregate,
    cross_join_names,
    add_columns,
    union_all,
)
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.lookups import filter_by_key_ranges, filter_by_keys
from rowrelay.sources.scratch import checkpoint_with_count
from rowrelay.sources.store import DELETED, Snapshot, Store, Transaction, cluster_by_key
from rowrelay.spec import TableSpec


def quarantine_table_name(spec: TableSpec) -> str:
    """Return the name of the table that holds the changes that could not be applied to ``spec``."""
    return f"{spec.name}.set_aside"


def positions_table_name(spec: TableSpec) -> str:
    """Return the name of the table that holds each publisher's last log position in a snapshot."""
    return f"{spec.name}.positions"


def seed_replicas(
    table: DataFrame, spec: TableSpec, paths: Sequence[str]
) -> list[Store]:
    """Seed a store at each path with its own copy of the table, overwriting any existing copy."""

    def seed_store(path: str) -> Store:
        store = Store(table.sparkSession, path)
        with store.transaction() as transaction:
            LiveReplica(spec).seed(transaction, table)
        return store

    return run_in_parallel(
        table.sparkSession, [partial(seed_store, path) for path in paths]
    )


def rebuild_replica(store: Store, table: DataFrame, log: ChangeLog) -> None:
    """Write the table with the full change log applied, and quarantine the invalid changes."""
    spec = log.spec
    with store.transaction() as transaction:
        transaction.replace_all(
            {
                spec.name: _add_computed_columns(apply_changes(table, log), spec),
                quarantine_table_name(spec): find_invalid_changes(log),
            }
        )


def write_snapshot_as_of(
    store: Store, table: DataFrame, log: ChangeLog, cutoff: datetime
) -> None:
    """Write a point-in-time snapshot of the table as of just before ``cutoff``.

    A subscriber bootstrapped from it resumes with the changes committed at or after the progress
    entry ``continue_from``. The position of each publisher's last included change is also stored.
    """
    spec = log.spec
    prior_log = log.where(f"commit_ts < TIMESTAMP_NTZ'{cutoff}'")
    positions = aggregate(
        prior_log.rows, ["publisher_id"], last="max(struct(commit_ts, seq))"
    )
    with store.transaction() as transaction:
        transaction.replace_all(
            {
                spec.name: _add_computed_columns(apply_changes(table, prior_log), spec),
                positions_table_name(spec): positions.select("publisher_id", "last.*"),
            }
        )
        transaction.progress["continue_from"] = cutoff.isoformat()


@dataclass(frozen=True)
class LiveReplica:
    """A persisted replica that tolerates out-of-order and duplicate changes.

    Alongside the current rows it stores the seed data and a change journal. A merge appends to the
    journal and recomputes only the affected rows, so late changes are applied in the right order.
    The journal is pruned regularly, so it grows with the number of keys rather than the length of
    the log. Both are clustered by key, so a merge reads little data outside its key ranges.
    """

    spec: TableSpec

    @property
    def _start(self) -> str:
        return f"{self.spec.name}.start"

    @property
    def _journal(self) -> str:
        return f"{self.spec.name}.journal"

    @property
    def _twins(self) -> str:
        """Name of the progress entry that maps a scope value to another with the same seed data."""
        return f"{self.spec.name}.twins"

    def is_seeded(self, snapshot: Snapshot) -> bool:
        return snapshot.has(self._start)

    def seed(
        self,
        transaction: Transaction,
        table: DataFrame,
        scope_values: Sequence[str] | None = None,
    ) -> None:
        """Reset the replica to ``table``, partitioned by the spec's scope.

        With ``scope_values``, the table omits the single scope column and each value gets all rows.
        """
        spec = self.spec
        transaction.replace(
            spec.name, self._as_stored(table, scope_values), partition_by=spec.scope
        )
        transaction.duplicate(spec.name, self._start)
        transaction.forget(self._journal)
        transaction.progress.pop(self._twins, None)
        self._note_twins(transaction, scope_values or [])

    def add_copies(
        self,
        transaction: Transaction,
        table: DataFrame,
        scope_values: Sequence[str] | None = None,
    ) -> None:
        """Seed additional scope values, leaving the existing partitions unchanged."""
        seed_rows = self._as_stored(table, scope_values)
        transaction.append_unseen(self.spec.name, seed_rows, duplicate=self._start)
        self._note_twins(transaction, scope_values or [])

    def rows(
        self,
        snapshot: Snapshot,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally restricted to the keys ``key_filter`` selects."""
        if key_filter is None:
            return self._widened(snapshot.read(self.spec.name))
        return self._widened(snapshot.read_narrowed(self.spec.name, key_filter))

    def rewritten_rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the rows written since seeding, a superset of the rows affected by changes."""
        return self._widened(
            snapshot.read(self.spec.name, skip=snapshot.folders(self._start))
        )

    def touched_keys(self, snapshot: Snapshot) -> DataFrame:
        """Return the keys affected by any change so far."""
        if not snapshot.has(self._journal):
            return self.rows(snapshot).select(*self.spec.identity).where("false")
        return (
            ChangeLog(self.spec, snapshot.read(self._journal))
            .where(HAS_KNOWN_OP)
            .keys()
        )

    def starting_rows(self, snapshot: Snapshot) -> DataFrame:
        return self._widened(snapshot.read(self._start))

    def record(self, transaction: Transaction, log: ChangeLog) -> ChangeLog:
        """Append the full changes to the journal, for callers that need them beyond ``merge``.

        Returns the changes as read back from storage. Replays ignore unknown operations, and
        pruning drops them.
        """
        decoded = log.decoded().drop("has_layout")
        return ChangeLog(self.spec, transaction.append(self._journal, decoded))

    def merge(
        self, transaction: Transaction, log: ChangeLog, is_recorded: bool = False
    ) -> DataFrame:
        """Merge changes and return the affected rows, with deleted ones flagged as ``DELETED``."""
        new_changes = log.self_contained().rows
        if not is_recorded:
            new_changes = transaction.append(self._journal, new_changes)
        return self._work_out(transaction, new_changes.select(*self.spec.identity))

    def merge_again(
        self, transaction: Transaction, log: ChangeLog, key_hashes: DataFrame
    ) -> None:
        """Roll back all merged changes for the given keys, then merge a log of their full history.

        Keys are identified by the ``xxhash64`` of their columns, in a ``key_hash`` column.
        """
        if not transaction.has(self._journal):
            self.merge(transaction, log)
            return
        identity = self.spec.identity
        key_hash = f"xxhash64({', '.join(quote_identifiers(self.spec.key))})"
        hashes = key_hashes.selectExpr(
            "key_hash AS _hash", f"true AS {DELETED}"
        ).distinct()

        def flag_invalidated(changes: DataFrame) -> DataFrame:
            flagged = lookup_join(
                add_columns(changes, _hash=key_hash), hashes, ["_hash"], "left"
            )
            return flagged.fillna(False, [DELETED])

        invalidated = flag_invalidated(transaction.read(self._journal)).where(DELETED)
        transaction.delete(self._journal, flag_invalidated)
        new_changes = transaction.append(self._journal, log.self_contained().rows)
        keys = new_changes.select(*identity).union(invalidated.select(*identity))
        self._work_out(transaction, keys, may_lack_changes=True)

    def _work_out(
        self, transaction: Transaction, keys: DataFrame, may_lack_changes: bool = False
    ) -> DataFrame:
        spec = self.spec
        keys, key_count = checkpoint_with_count(keys.distinct())
        is_first_batch = len(transaction.folders(self._journal)) == 1
        transaction.tidy(self._journal, spec.identity, self._pruned)
        journal = transaction.read(self._journal)
        if not is_first_batch:
            journal = filter_by_keys(journal, keys, key_count)
        if may_lack_changes:
            # Add no-op updates so a key whose only insert was rolled back is flagged as deleted.
            journal = union_all([journal, add_columns(keys, op="'U'")])
        seed_rows = self._starting_rows_of(transaction, keys, key_count)
        rows = _add_computed_columns(self._replayed(seed_rows, journal), spec)
        return transaction.upsert(spec.name, rows, spec.identity)

    def _note_twins(
        self, transaction: Transaction, scope_values: Sequence[str]
    ) -> None:
        for scope_value in scope_values[1:]:
            transaction.progress.setdefault(self._twins, {})[scope_value] = (
                scope_values[0]
            )

    def _starting_rows_of(
        self, snapshot: Snapshot, keys: DataFrame, count: int
    ) -> DataFrame:
        """Look up seed rows by key. Partitions seeded together are equal, so only one is read."""
        spec = self.spec
        seed_rows = self.starting_rows(snapshot)
        if not (aliases := snapshot.progress.get(self._twins)):
            return filter_by_keys(seed_rows, keys, count)
        [scope_col] = quote_identifiers(spec.scope)
        canonical = case_when(
            scope_col,
            {alias: literal(target) for alias, target in aliases.items()},
            scope_col,
        )
        lookup_keys = keys.selectExpr(
            f"{scope_col} AS _holder",
            f"{canonical} AS {scope_col}",
            *quote_identifiers(spec.key),
        )
        canonical_rows = seed_rows.where(
            f"{scope_col} NOT IN ({literal_list(aliases)})"
        )
        candidates = filter_by_key_ranges(canonical_rows, keys.select(*spec.key))
        matched = lookup_join(candidates, lookup_keys, spec.identity, lookup_rows=count)
        return matched.selectExpr(
            f"_holder AS {scope_col}", *quote_identifiers(spec.columns)
        )

    def _replayed(self, start: DataFrame, journal: DataFrame) -> DataFrame:
        return resolve_touched_rows(start, ChangeLog(self.spec, journal))

    def _pruned(self, journal: DataFrame) -> DataFrame:
        return prune_log(ChangeLog(self.spec, journal)).rows

    def _as_stored(
        self, table: DataFrame, scope_values: Sequence[str] | None
    ) -> DataFrame:
        """Cluster rows by key before replicating them per scope value, so they are shuffled once."""
        spec = self.spec
        if scope_values is None:
            rows = spec.aliased(table).select(*spec.scope, *spec.columns)
            return _add_computed_columns(cluster_by_key(rows, spec.identity), spec)
        rows = cluster_by_key(
            spec.aliased(table).select(*spec.columns), spec.key, len(scope_values)
        )
        replicated = cross_join_names(
            _add_computed_columns(rows, spec), *spec.scope, scope_values
        )
        return replicated.select(
            *spec.scope, *quote_identifiers(replicated.columns[:-1])
        )

    def _widened(self, rows: DataFrame) -> DataFrame:
        """Fill in typed NULLs for columns added to the schema since the rows were written."""
        stored_columns = rows.columns
        missing_fields = [
            field for field in self.spec.schema if field.name not in stored_columns
        ]
        null_columns = {
            c.name: f"CAST(NULL AS {c.dataType.simpleString()})" for c in missing_fields
        }
        return add_columns(rows, **null_columns)


def _add_computed_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows if spec.compute is None else spec.compute(rows)
