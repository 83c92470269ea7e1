"""Resync a corrupted replica one key range at a time while changes continue to stream in.

Each range read carries the publisher's log position. It is added to the replica's change log just
after that position, as a delete of every known key in the range followed by an insert of every row
read. Later changes are applied on top, whether they arrive before or after the read. Earlier
changes are already reflected in the rows read, so they can safely arrive late or be lost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame

from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.joins import lookup_join, range_join
from rowrelay.operators.layouts import Layouts
from rowrelay.operators.ordered import SlicedWindow, running_sum
from rowrelay.operators.range_reads import RangeReads
from rowrelay.plans.replicas import LiveReplica
from rowrelay.sources.scratch import checkpoint_with_count
from rowrelay.sources.store import Snapshot, Store, Transaction
from rowrelay.sources.tables import change_log_schema
from rowrelay.spec import TableSpec
from rowrelay.streaming.service import Service

RELOADS = "reloads"
ROWS_PER_RANGE = 1_000_000

_RANGE_STARTS = "range_starts"
_LEAST_KEY, _GREATEST_KEY = -(2**63), 2**63 - 1

# Takes a SQL predicate on the key. Returns the publisher's current matching rows and the commit
# timestamp up to which they reflect its log.
ReadPublisher = Callable[[str], tuple[DataFrame, datetime]]


class RangeReader(Protocol):
    """Supplies the range reads for a resync and tracks its position in the store's progress."""

    def is_done(self, snapshot: Snapshot) -> bool:
        """Return whether all range reads have been consumed."""

    def next_reads(
        self, transaction: Transaction, batch_df: DataFrame | None
    ) -> RangeReads:
        """Return the reads to merge with ``batch_df``, which is None once the stream is drained."""


@dataclass(frozen=True)
class LiveRangeReader:
    """Reads one key range from the publisher per batch. Call ``begin`` first to plan the ranges."""

    spec: TableSpec
    read_publisher: ReadPublisher

    def begin(self, store: Store, range_rows: int = ROWS_PER_RANGE) -> None:
        """Split the union of publisher and replica keys into ranges of ``range_rows`` keys."""
        key_expr = f"CAST(`{self.spec.sole_key}` AS BIGINT) AS first_key"
        table_dfs = [
            self.spec.aliased(self.read_publisher("true")[0]),
            store.read(self.spec.name),
        ]
        keys_df, key_count = checkpoint_with_count(
            union_all(
                df.selectExpr(key_expr, "true AS _whole") for df in table_dfs
            ).distinct()
        )
        ranked_df = SlicedWindow.sampled(
            keys_df, ["_whole"], "first_key", key_count
        ).scan(keys_df, _rank=running_sum("1L"))
        range_starts_df = ranked_df.where(
            f"_rank > 1 AND (_rank - 1) % {range_rows} = 0"
        )
        with store.transaction() as transaction:
            range_index_expr = f"(_rank - 1) DIV {range_rows} AS number"
            transaction.replace(
                _RANGE_STARTS, range_starts_df.selectExpr(range_index_expr, "first_key")
            )
            transaction.progress |= {
                "next_range": 0,
                "ranges": max(1, -(-key_count // range_rows)),
            }

    def is_done(self, snapshot: Snapshot) -> bool:
        return snapshot.progress.get("next_range") == snapshot.progress.get("ranges")

    def next_reads(
        self, transaction: Transaction, batch_df: DataFrame | None
    ) -> RangeReads:
        index = transaction.progress["next_range"]
        transaction.progress["next_range"] += 1
        bounds_df = transaction.read(_RANGE_STARTS).where(
            f"number IN ({index}, {index + 1})"
        )
        start_keys = dict(bounds_df.collect())
        first_key = start_keys.get(index, _LEAST_KEY)
        last_key = start_keys.get(index + 1, _GREATEST_KEY + 1) - 1
        publisher_df, read_at = self.read_publisher(
            f"`{self.spec.sole_key}` BETWEEN {first_key}L AND {last_key}L"
        )
        read_id = f"{transaction.version}L"
        ranges_df = transaction.spark.sql(
            f"SELECT {read_id} AS read_id, {first_key}L AS first_key, {last_key}L AS last_key,"
            f" TIMESTAMP_NTZ'{read_at}' AS read_at"
        )
        return RangeReads(
            ranges_df, add_columns(self.spec.aliased(publisher_df), read_id=read_id)
        )


@dataclass(frozen=True)
class RecordedRangeReader:
    """Replays recorded range reads, returning each once the stream reaches its ``read_at``."""

    reads: RangeReads

    def is_done(self, snapshot: Snapshot) -> bool:
        return snapshot.progress.get("reads_until") == str(datetime.max)

    def next_reads(
        self, transaction: Transaction, batch_df: DataFrame | None
    ) -> RangeReads:
        since = transaction.progress.get("reads_until", str(datetime.min))
        stream_time = (
            datetime.max
            if batch_df is None
            else batch_df.selectExpr("max(received_at)").first()[0]
        )
        until = transaction.progress["reads_until"] = max(
            since, str(stream_time or since)
        )
        return self.reads.where(
            f"read_at > TIMESTAMP_NTZ'{since}' AND read_at <= TIMESTAMP_NTZ'{until}'"
        )


def make_snapshot_reader(store: Store, spec: TableSpec) -> ReadPublisher:
    """Return a reader that always uses the latest snapshot written by ``write_snapshot_as_of``."""

    def read_latest_snapshot(key_predicate: str) -> tuple[DataFrame, datetime]:
        snapshot = store.snapshot()
        exclusive_cutoff = datetime.fromisoformat(snapshot.progress["continue_from"])
        return snapshot.read(spec.name).where(
            key_predicate
        ), exclusive_cutoff - timedelta(microseconds=1)

    return read_latest_snapshot


@dataclass(frozen=True)
class Resync:
    """Applies streaming changes to the store's seeded replica while merging in range reads."""

    store: Store
    spec: TableSpec
    layouts: Layouts
    reader: RangeReader

    def service(self) -> Service:
        """Create a service that merges each batch of flat changes with the next reads, if any."""
        return Service("apply", self.store, self._handle)

    def finish(self) -> None:
        """Merge the remaining range reads after the stream is drained."""
        while not self.reader.is_done(self.store.snapshot()):
            with self.store.transaction() as transaction:
                self._handle(transaction, None)

    def _handle(self, transaction: Transaction, batch_df: DataFrame | None) -> None:
        change_dfs = [
            self.store.spark.read.schema(change_log_schema(self.spec)).parquet()
        ]
        if not self.reader.is_done(transaction):
            change_dfs.append(
                self._reload(transaction, self.reader.next_reads(transaction, batch_df))
            )
        if batch_df is not None:
            change_dfs.append(self._not_reloaded(transaction, batch_df))
        change_log = ChangeLog(self.spec, union_all(change_dfs), self.layouts)
        LiveReplica(self.spec).merge(transaction, change_log)

    def _reload(self, transaction: Transaction, reads: RangeReads) -> DataFrame:
        """Convert reads to changes. Their null publisher sorts them first within a ``commit_ts``."""
        replica = LiveReplica(self.spec)
        key = self.spec.sole_key
        ranges_df = transaction.append(RELOADS, reads.ranges)
        transaction.tidy(RELOADS)
        bounds_df = ranges_df.selectExpr("min(first_key)", "max(last_key)", "count(*)")
        min_key, max_key, range_count = bounds_df.first()
        key_predicate = (
            "false" if min_key is None else f"`{key}` BETWEEN {min_key}L AND {max_key}L"
        )
        reloaded_df = reads.found(key, range_count)
        # Include the reloaded keys so a later overlapping read can delete an earlier read's rows.
        known_df = union_all(
            [
                replica.starting_rows(transaction),
                replica.touched_keys(transaction),
                reloaded_df,
            ]
        )
        deletes_df = range_join(
            known_df.where(key_predicate).select(key).distinct(), ranges_df, key
        )
        change_dfs = [
            add_columns(deletes_df, op="'D'", seq="0L"),
            add_columns(reloaded_df, op="'I'", seq="1L"),
        ]
        return add_columns(
            union_all(change_dfs), commit_ts="read_at + INTERVAL 1 MICROSECOND"
        )

    def _not_reloaded(self, snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
        """Filter out changes that are already reflected in a range read."""
        if not snapshot.has(RELOADS):
            return batch_df
        key = self.spec.sole_key
        earliest_commits_df = aggregate(batch_df, [key], _oldest="min(commit_ts)")
        covering_reads_df = range_join(
            earliest_commits_df, snapshot.read(RELOADS), key
        ).where("_oldest <= read_at")
        latest_reads_df, row_count = checkpoint_with_count(
            aggregate(covering_reads_df, [key], _read_at="max(read_at)")
        )
        joined_df = lookup_join(batch_df, latest_reads_df, [key], "left", row_count)
        return joined_df.where("(commit_ts <= _read_at) IS NOT TRUE")
