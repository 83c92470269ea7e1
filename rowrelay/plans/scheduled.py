"""Keep a replica up to date with scheduled batch runs instead of a streaming query."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from rowrelay.concurrency import run_in_parallel
from rowrelay.functions.sql import quote_identifiers, struct_of
from rowrelay.functions.times import week_start
from rowrelay.operators.apply import to_keyed_structs
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.lookups import narrowed_to
from rowrelay.plans.replicas import LiveReplica
from rowrelay.sources.scratch import checkpoint
from rowrelay.sources.store import DELETED, Store
from rowrelay.spec import TableSpec

_RUN_METRICS = (
    "new_changes",
    "row_count",
    "rows_added",
    "rows_removed",
    "rows_changed",
)

# A run is small if the replica's row count and the number of prior changes both exceed its change
# count by this factor.
SMALL_RUN_FACTOR = 10


class _SparseUpdateReplica(LiveReplica):
    """Checkpoints a small run's filtered journal, because a replay reads it three times."""

    def _replayed(self, start: DataFrame, journal: DataFrame) -> DataFrame:
        return super()._replayed(start, checkpoint(journal))


def split_by_received_week(log: ChangeLog) -> Iterator[tuple[date, ChangeLog]]:
    """Yield ``(monday, changes)`` for each non-empty week of ``received_at``, earliest first."""
    weeks = log.rows.selectExpr(week_start("received_at")).distinct().collect()
    for monday in sorted(week[0] for week in weeks):
        start, end = (
            f"TIMESTAMP_NTZ'{day}'" for day in (monday, monday + timedelta(days=7))
        )
        yield monday, log.where(f"received_at >= {start} AND received_at < {end}")


def merge_run(store: Store, run: date, log: ChangeLog) -> None:
    """Merge one run's changes into the store's seeded replica and record the run's metrics.

    Rows and metrics are committed atomically. A run that is already recorded is skipped.
    """
    snapshot, replica = store.snapshot(), LiveReplica(log.spec)
    runs = snapshot.progress.get("runs", {})
    if run.isoformat() in runs:
        return

    def get_prior_row_count() -> int:
        return (
            list(runs.values())[-1]["row_count"]
            if runs
            else replica.rows(snapshot).count()
        )

    with store.transaction() as transaction:
        recorded = replica.record(transaction, log)
        received = ChangeLog(
            log.spec, recorded.rows.selectExpr(*quote_identifiers(log.rows.columns))
        )
        change_count = received.distinct(with_values=False).rows.count()
        prior_change_count = sum(
            prior_run["new_changes"] for prior_run in runs.values()
        )
        if runs and change_count * SMALL_RUN_FACTOR < min(
            prior_change_count, get_prior_row_count()
        ):
            replica = _SparseUpdateReplica(log.spec)
        merge_task = partial(replica.merge, transaction, recorded, is_recorded=True)
        affected, row_count = run_in_parallel(
            store.spark, [merge_task, get_prior_row_count]
        )
        key_filter = partial(
            narrowed_to, keys=affected.select(*log.spec.identity), count=change_count
        )
        metrics = _compute_change_metrics(
            replica.rows(snapshot, key_filter), affected, log.spec
        )
        row_count += metrics["rows_added"] - metrics["rows_removed"]
        metrics |= {"new_changes": change_count, "row_count": row_count}
        transaction.progress["runs"] = runs | {run.isoformat(): metrics}


def read_run_history(store: Store) -> DataFrame:
    """Return one row per completed run, with its distinct change count and row metrics."""
    runs = store.snapshot().progress.get("runs", {})
    rows = [{"run": date.fromisoformat(run)} | metrics for run, metrics in runs.items()]
    schema = pa.schema({"run": pa.date32()} | dict.fromkeys(_RUN_METRICS, pa.int64()))
    return store.spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _compute_change_metrics(
    before: DataFrame, affected: DataFrame, spec: TableSpec
) -> dict[str, int]:
    old_rows = to_keyed_structs(before, spec, "_old")
    new_rows = affected.selectExpr(
        *quote_identifiers(spec.identity),
        f"IF({DELETED}, NULL, {struct_of(spec.columns)}) AS _new",
    )
    counts = new_rows.join(old_rows, spec.identity, "left").selectExpr(
        "count_if(_old IS NULL AND _new IS NOT NULL) AS rows_added",
        "count_if(_old IS NOT NULL AND _new IS NULL) AS rows_removed",
        "count_if(_old != _new) AS rows_changed",
    )
    return counts.first().asDict()
