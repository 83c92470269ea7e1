"""Run DML statements and repairs on the table copies stored at a publisher and its subscribers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame

from rowrelay.concurrency import run_in_parallel
from rowrelay.functions.sql import literal
from rowrelay.operators import dml, integrity, reconcile
from rowrelay.operators.apply import resolve_touched_rows
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import cross_join_names, add_columns, union_all
from rowrelay.operators.lookups import filter_by_keys
from rowrelay.operators.reconcile import PUBLISHER, SiteCopies
from rowrelay.sources.scratch import checkpoint
from rowrelay.sources.store import Snapshot, Store, Transaction
from rowrelay.spec import ForeignKey, TableSpec


class RepairError(RuntimeError):
    """Raised when a subscriber's copy still differs from the publisher's after a repair."""


def sent_table_name(spec: TableSpec) -> str:
    """Return the name of the table that holds the changes captured for ``spec``."""
    return f"{spec.name}.changes"


def repairs_table_name(spec: TableSpec) -> str:
    return f"{spec.name}.repairs"


@dataclass(frozen=True)
class MultiSiteStore:
    """A store whose tables are partitioned by ``site``: the publisher and each subscriber.

    Statements run at the publisher. Those on ``published`` tables are replicated to subscribers.
    """

    store: Store
    subscribers: Sequence[str]
    published: Sequence[TableSpec]

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Seed all sites with the same copy of each table. ``tables`` is keyed by spec name."""
        sites = [PUBLISHER, *self.subscribers]
        aliased = {
            s.name: s.aliased(tables[s.name])
            for s in self.published
            if s.name in tables
        }
        tables = {**tables, **aliased}
        self.load(
            {
                name: cross_join_names(rows, "site", sites)
                for name, rows in tables.items()
            }
        )

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Write tables that already have a ``site`` column."""
        with self.store.transaction() as transaction:
            transaction.replace_all(tables, partition_by=["site"])

    def copies(self, spec: TableSpec) -> SiteCopies:
        return SiteCopies(spec, self.store.read(spec.name), self.subscribers)

    def at_site(self, spec: TableSpec, site: str) -> DataFrame:
        return spec.unaliased(
            self.store.read(spec.name).where(f"site = {literal(site)}")
        )

    def at_publisher(self, spec: TableSpec) -> DataFrame:
        return self.at_site(spec, PUBLISHER)

    def update(
        self, spec: TableSpec, condition: Column | str, assignments: Mapping[str, str]
    ) -> None:
        self.execute(
            [dml.update_where(self.at_publisher(spec), spec, condition, assignments)]
        )

    def shift_keys(
        self,
        spec: TableSpec,
        offset: int,
        first_key: int | None = None,
        last_key: int | None = None,
    ) -> None:
        """Shift a range of keys by ``offset``. Nothing changes if ``dml.shift_keys`` raises."""
        self.execute(
            [dml.shift_keys(self.at_publisher(spec), spec, offset, first_key, last_key)]
        )

    def delete(
        self,
        spec: TableSpec,
        condition: Column | str,
        foreign_keys: Sequence[ForeignKey] = (),
    ) -> None:
        """Delete the matching rows and cascade the delete through ``foreign_keys``."""
        specs = {
            table.name: table for table in (spec, *(fk.child for fk in foreign_keys))
        }
        tables = {name: self.at_publisher(table) for name, table in specs.items()}
        statements = []
        for name, to_delete in integrity.plan_cascade_delete(
            tables, foreign_keys, spec, condition
        ).items():
            keys = to_delete.selectExpr(f"row_key AS `{specs[name].sole_key}`")
            statements.append(dml.delete_keys(specs[name], keys))
        self.execute(statements)

    def clone(self, spec: TableSpec, condition: Column | str) -> DataFrame:
        """Insert copies of the matching rows, and return each new key with its ``source_key``."""
        clones = checkpoint(dml.clone_rows(self.at_publisher(spec), spec, condition))
        self.execute([dml.Statement(spec, inserted=clones)])
        return clones.select(*spec.key, "source_key")

    def execute(self, statements: Sequence[dml.Statement]) -> None:
        """Run statements on different tables in one commit."""
        with self.store.transaction() as transaction:
            tasks = [
                partial(self._run, transaction, statement) for statement in statements
            ]
            run_in_parallel(self.store.spark, tasks)

    def repair(self, spec: TableSpec) -> ChangeLog:
        """Reconcile every subscriber's copy with the publisher's, and return the stored repairs.

        Nothing is committed unless a follow-up checksum comparison finds no mismatches.
        """
        copies = self.copies(spec)
        planned = reconcile.repairs(copies)
        with self.store.transaction() as transaction:
            stored = transaction.replace(
                repairs_table_name(spec), planned.rows, partition_by=["site"]
            )
            repairs = replace(planned, rows=stored)
            transaction.upsert(
                spec.name,
                _get_affected_rows(repairs, transaction),
                repairs.spec.identity,
            )
            repaired = replace(copies, rows=transaction.read(spec.name))
            if (
                mismatch_count := reconcile.compare_checksums(repaired)
                .where("verdict != 'match'")
                .count()
            ):
                raise RepairError(f"{mismatch_count} rows of {spec.name} still differ")
        return repairs

    def _run(self, transaction: Transaction, statement: dml.Statement) -> None:
        spec = statement.spec.per("site")
        affected = [add_columns(statement.outcome(), site=f"'{PUBLISHER}'")]
        if any(table.name == spec.name for table in self.published):
            changes = add_columns(
                statement.changes().rows, seq=f"{transaction.version}L"
            )
            sent = transaction.append(sent_table_name(spec), changes)
            subscriber_log = ChangeLog(
                spec, cross_join_names(sent, "site", self.subscribers)
            )
            affected.append(_get_affected_rows(subscriber_log, transaction))
        transaction.upsert(spec.name, union_all(affected), spec.identity)


def _get_affected_rows(log: ChangeLog, snapshot: Snapshot) -> DataFrame:
    return resolve_touched_rows(
        filter_by_keys(snapshot.read(log.spec.name), log.keys()), log
    )
