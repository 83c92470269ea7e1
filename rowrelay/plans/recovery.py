"""Replay updates that were dead-lettered because their publisher had not announced a schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from rowrelay.concurrency import run_in_parallel
from rowrelay.operators import inbound, rejects
from rowrelay.plans.subscriber import DEAD_LETTERS, RECOVERED_MESSAGES, Subscriber
from rowrelay.sources.scratch import checkpoint
from rowrelay.spec import TableSpec


def recovered_table_name(spec: TableSpec) -> str:
    """Return the name of the table that holds the typed changes recovered for ``spec``."""
    return f"{spec.name}.recovered"


def replay_dead_letters(subscriber: Subscriber) -> DataFrame:
    """Replay ``no_schema`` dead letters with the next schema listing their table; return a report.

    Recovered messages are stored as typed changes and applied to the seeded replicas at their
    original log position. They are marked as recovered in the same commit, so later replays skip
    them. If the schema that was actually in effect arrives later, it overrides the replay. The
    dead letters themselves are not modified.
    """
    store, specs = subscriber.store, subscriber.specs
    with store.transaction() as transaction:
        pending = (
            transaction.read(DEAD_LETTERS).where("reason = 'no_schema'").drop("reason")
        )
        key_columns = inbound.message_key_columns(pending)
        if transaction.has(RECOVERED_MESSAGES):
            pending = pending.join(
                transaction.read(RECOVERED_MESSAGES), key_columns, "left_anti"
            )
        layouts = subscriber.layouts(transaction)
        retried = checkpoint(
            rejects.judge_by_next_schema(
                inbound.parse_messages(pending, specs), layouts, specs
            )
        )
        recovered = {
            recovered_table_name(spec): inbound.decode_changes(retried, spec).rows
            for spec in specs
        }
        run_in_parallel(
            store.spark,
            [partial(transaction.append, *item) for item in recovered.items()],
        )
        subscriber.recover(transaction, retried.where("reason IS NULL"))
    return rejects.replay_report(retried, specs)
