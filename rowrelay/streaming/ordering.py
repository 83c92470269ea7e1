"""Resequence out-of-order queue messages into send order within each conversation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from rowrelay.concurrency import run_in_parallel
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.lookups import filter_by_keys
from rowrelay.operators.ordered import SlicedWindow, running_max, running_sum
from rowrelay.sources.scratch import checkpoint, checkpoint_with_count
from rowrelay.sources.store import Snapshot, Store, Transaction
from rowrelay.streaming.service import Service

RELEASED = "released"
PARKED = "parked"

_CURSORS_TABLE = "cursors"
_MESSAGE_KEY = ["conversation_id", "message_number"]
_ARRIVAL_COLUMNS = [*_MESSAGE_KEY, "queue_id", "enqueued_at"]


def create_ordered_release_service(store: Store) -> Service:
    """Create a service that appends each message to ``released`` once its predecessors arrive.

    A cursor per conversation tracks the next expected message number. Out-of-order messages are
    buffered in ``parked`` and are not re-evaluated until that expected message arrives.
    """
    return Service("release", store, _release_batch)


def get_release_status(snapshot: Snapshot) -> DataFrame:
    """Return every received message with ``is_released`` and ``released_at`` columns."""
    released_df = snapshot.read(RELEASED).select(*_ARRIVAL_COLUMNS, "released_at")
    pending_df = _deduplicate_arrivals(
        _filter_unreleased(snapshot, snapshot.read(PARKED))
    ).select(*_ARRIVAL_COLUMNS)
    return add_columns(
        union_all([released_df, pending_df]), is_released="released_at IS NOT NULL"
    )


def _release_batch(transaction: Transaction, batch_df: DataFrame) -> None:
    arrivals_df = checkpoint(
        _filter_unreleased(transaction, batch_df.select(*_ARRIVAL_COLUMNS))
    )
    releasable_df = checkpoint(_find_releasable_messages(transaction, arrivals_df))
    messages_df = batch_df
    if transaction.has(PARKED):
        messages_df = batch_df.unionByName(
            filter_by_keys(
                transaction.read(PARKED), releasable_df.select(*_MESSAGE_KEY)
            )
        )
    released_df = messages_df.join(
        releasable_df.select("queue_id", "released_at"), "queue_id"
    )
    pending_df = batch_df.join(
        arrivals_df.join(releasable_df, _MESSAGE_KEY, "left_anti"),
        "queue_id",
        "left_semi",
    )
    cursors_df = aggregate(
        releasable_df,
        ["conversation_id"],
        due="max(message_number) + 1",
        last_release="max(released_at)",
    )
    writes = [
        partial(transaction.append, RELEASED, released_df),
        partial(transaction.append, PARKED, pending_df),
        partial(transaction.upsert, _CURSORS_TABLE, cursors_df, ["conversation_id"]),
    ]
    run_in_parallel(transaction.spark, writes)
    transaction.tidy(RELEASED, _MESSAGE_KEY)
    transaction.tidy(
        PARKED,
        _MESSAGE_KEY,
        lambda parked_df: _filter_unreleased(transaction, parked_df).select(
            *parked_df.columns
        ),
    )


def _find_releasable_messages(snapshot: Snapshot, arrivals_df: DataFrame) -> DataFrame:
    """Return arrival metadata and ``released_at`` for the messages the new arrivals unblock."""
    unblocked_df = (
        arrivals_df.where("message_number = due").select("conversation_id").distinct()
    )
    candidates_df = lookup_join(
        arrivals_df, unblocked_df, ["conversation_id"], "left_semi"
    )
    if snapshot.has(PARKED):
        parked_df = filter_by_keys(
            snapshot.read(PARKED).select(*_ARRIVAL_COLUMNS), unblocked_df
        )
        candidates_df = candidates_df.unionByName(
            _filter_unreleased(snapshot, parked_df)
        )
    candidates_df, row_count = checkpoint_with_count(
        _deduplicate_arrivals(candidates_df)
    )
    ranked_df = SlicedWindow.sampled(
        candidates_df, ["conversation_id"], "message_number", row_count
    ).scan(
        candidates_df, _count=running_sum("1"), _last_arrival=running_max("enqueued_at")
    )
    return ranked_df.where("message_number - due = _count - 1").selectExpr(
        *_ARRIVAL_COLUMNS, "greatest(_last_arrival, last_release) AS released_at"
    )


def _filter_unreleased(snapshot: Snapshot, messages_df: DataFrame) -> DataFrame:
    """Keep messages at or after their conversation's cursor, adding ``due`` and ``last_release``."""
    if snapshot.has(_CURSORS_TABLE):
        cursors_df = snapshot.read(_CURSORS_TABLE)
        messages_df = lookup_join(
            messages_df, cursors_df, ["conversation_id"], "left"
        ).fillna(0, ["due"])
    else:
        messages_df = add_columns(
            messages_df, due="0L", last_release="CAST(NULL AS TIMESTAMP_NTZ)"
        )
    return messages_df.where("message_number >= due")


def _deduplicate_arrivals(arrivals_df: DataFrame) -> DataFrame:
    first_arrival_aggs = {
        "queue_id": "min(queue_id)",
        "enqueued_at": "min_by(enqueued_at, queue_id)",
    }
    return aggregate(
        arrivals_df, [*_MESSAGE_KEY, "due", "last_release"], **first_arrival_aggs
    )
