"""Incrementally maintain a grouped summary of a replica from the change stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from rowrelay.concurrency import run_in_parallel
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.layouts import Layouts
from rowrelay.operators.lookups import filter_by_keys
from rowrelay.plans.replicas import LiveReplica
from rowrelay.sources.store import DELETED, Store, Transaction
from rowrelay.spec import TableSpec
from rowrelay.streaming.service import Service

SUMMARY = "summary"

_PARTIAL_AGGREGATES_TABLE = "tallies"


@dataclass(frozen=True)
class LiveSummary:
    """Maintains the ``summary`` table, with one row per non-null value of the ``by`` columns.

    Within each group, row counts are stored per distinct combination of ``traits``. Each batch
    applies +1 for the new version of a changed row and -1 for its previous version, so the replica
    is never re-aggregated and even non-invertible aggregates such as min stay exact on retraction.

    Attributes:
        traits: Expressions over a replica row that provide all inputs to the measures.
        measures: Aggregates over the traits and ``row_count``, the number of rows with those values.
    """

    store: Store
    spec: TableSpec
    by: Sequence[str]
    traits: Mapping[str, str]
    measures: Mapping[str, str]

    def seed(self, snapshot_df: DataFrame) -> None:
        """Initialize the replica and the summary from a snapshot."""
        with self.store.transaction() as transaction:
            transaction.reset()
            writes = [
                partial(LiveReplica(self.spec).seed, transaction, snapshot_df),
                partial(
                    self._count, transaction, add_columns(snapshot_df, row_count="1L")
                ),
            ]
            run_in_parallel(self.store.spark, writes)

    def service(self, layouts: Layouts) -> Service:
        return Service("summarize", self.store, partial(self._handle, layouts))

    def _handle(
        self, layouts: Layouts, transaction: Transaction, batch_df: DataFrame
    ) -> None:
        replica = LiveReplica(self.spec)
        previous_df = replica.rows(transaction)
        changed_df = replica.merge(transaction, ChangeLog(self.spec, batch_df, layouts))
        retractions_df = add_columns(
            filter_by_keys(previous_df, changed_df.select(*self.spec.identity)),
            row_count="-1L",
        )
        additions_df = add_columns(changed_df.where(f"NOT {DELETED}"), row_count="1L")
        self._count(transaction, union_all([retractions_df, additions_df]))

    def _count(self, transaction: Transaction, deltas_df: DataFrame) -> None:
        group_cols = list(self.by)
        inputs_df = add_columns(deltas_df.dropna(subset=group_cols), **self.traits)
        changed_keys_df = (
            transaction.append(_PARTIAL_AGGREGATES_TABLE, self._tally(inputs_df))
            .select(*group_cols)
            .distinct()
        )
        transaction.tidy(_PARTIAL_AGGREGATES_TABLE, group_cols, self._tally)
        counts_df = self._tally(
            filter_by_keys(transaction.read(_PARTIAL_AGGREGATES_TABLE), changed_keys_df)
        )
        totals_df = changed_keys_df.join(
            aggregate(counts_df, group_cols, **self.measures, _found="true"),
            group_cols,
            "left",
        )
        updates_df = add_columns(totals_df, **{DELETED: "_found IS NULL"}).drop(
            "_found"
        )
        transaction.upsert(SUMMARY, updates_df, group_cols)

    def _tally(self, df: DataFrame) -> DataFrame:
        counts_df = aggregate(df, [*self.by, *self.traits], row_count="sum(row_count)")
        return counts_df.where("row_count != 0")
