"""A durable change log with exactly-once appends and purging of acknowledged changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowrelay.functions.times import COMMIT_DATE
from rowrelay.operators.acknowledgements import mark_confirmed
from rowrelay.operators.changelog import ChangeLog, with_envelope_columns
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.lookups import exclude_existing_keys
from rowrelay.sources.scratch import checkpoint, checkpoint_with_count
from rowrelay.sources.store import DELETED, Snapshot, Store, Transaction

CHANGE_LOG = "change_log"

_HIGH_WATERMARK_TABLE = "change_log.high_water"
_PARTITION_COLUMNS = ["publisher_id", "commit_date"]


def append_changes(store: Store, log: ChangeLog) -> None:
    """Add envelope columns and append the changes not already in the log, in a single commit.

    The changes are written first so that they are read and shuffled only once. Only late changes
    (at or below the high watermark) can already be in the log. If any are, the new folder is
    rewritten without them before the commit.
    """
    snapshot = store.snapshot()
    dedup_key = ["publisher_id", "seq", *log.spec.identity]
    with store.transaction() as transaction:
        written = transaction.append(
            CHANGE_LOG, with_envelope_columns(log.distinct().rows, log.spec)
        )
        if snapshot.folders(CHANGE_LOG):
            existing = snapshot.read(CHANGE_LOG)
            watermarks = _update_high_watermark(snapshot, transaction)
            with_watermark = lookup_join(
                written, watermarks, ["publisher_id"], lookup_rows=watermarks.count()
            )
            late_keys, late_count = checkpoint_with_count(
                with_watermark.where("seq <= _greatest_seq").select(*dedup_key)
            )
            if (
                late_count
                and exclude_existing_keys(
                    late_keys, existing, dedup_key, late_count
                ).count()
                < late_count
            ):
                transaction.take_back(CHANGE_LOG)
                transaction.append(
                    CHANGE_LOG, exclude_existing_keys(written, existing, dedup_key)
                )
        transaction.tidy(CHANGE_LOG, dedup_key)


def purge_acknowledged_changes(store: Store, subscriptions: DataFrame) -> DataFrame:
    """Delete changes acknowledged by all subscribers and return counts per publisher and day.

    The purge is a single commit, so an interruption loses no data. Only folders containing both
    acknowledged and unacknowledged changes are rewritten. The old folders remain available to
    readers of earlier commits until ``Store.free_own_folders`` or a consumer of
    ``Store.unused_folders`` removes them.
    """

    def mark_for_deletion(changes: DataFrame) -> DataFrame:
        return mark_confirmed(changes, subscriptions).withColumnRenamed(
            "is_confirmed", DELETED
        )

    def aggregate_daily(changes: DataFrame, /, **agg_exprs: str) -> DataFrame:
        return aggregate(
            add_columns(changes, commit_date=COMMIT_DATE),
            _PARTITION_COLUMNS,
            **agg_exprs,
        )

    with store.transaction() as transaction:
        counts_before = checkpoint(
            aggregate_daily(transaction.read(CHANGE_LOG), changes="count(*)")
        )
        transaction.delete(CHANGE_LOG, mark_for_deletion)
    counts_after = aggregate_daily(
        store.read(CHANGE_LOG), kept="count(*)", first_kept_seq="min(seq)"
    )
    return counts_before.join(counts_after, _PARTITION_COLUMNS, "left").selectExpr(
        *_PARTITION_COLUMNS,
        "changes - coalesce(kept, 0) AS purged_changes",
        "coalesce(kept, 0) AS kept_changes",
        "first_kept_seq",
    )


def _update_high_watermark(snapshot: Snapshot, transaction: Transaction) -> DataFrame:
    """Update and return each publisher's high watermark, ``_greatest_seq``.

    The watermark is persisted, so only folders appended since the last update are read.
    """
    new_changes = snapshot.appended_since(
        CHANGE_LOG, snapshot.progress.get(_HIGH_WATERMARK_TABLE, 0)
    )
    if new_changes is None:
        return snapshot.read(_HIGH_WATERMARK_TABLE)
    seqs = new_changes.selectExpr("publisher_id", "seq AS _greatest_seq")
    if snapshot.has(_HIGH_WATERMARK_TABLE):
        seqs = seqs.unionByName(snapshot.read(_HIGH_WATERMARK_TABLE))
    transaction.progress[_HIGH_WATERMARK_TABLE] = snapshot.version
    watermarks = aggregate(seqs, ["publisher_id"], _greatest_seq="max(_greatest_seq)")
    return transaction.replace(_HIGH_WATERMARK_TABLE, watermarks)
