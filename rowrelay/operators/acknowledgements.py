"""Track which changes subscribers have acknowledged and which are still pending."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowrelay.functions.sql import quote_identifiers
from rowrelay.operators.apply import resolve_touched_rows
from rowrelay.operators.capture import diff_snapshots
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.joins import as_of_join, lookup_join
from rowrelay.sources.scratch import checkpoint, checkpoint_with_count
from rowrelay.sources.store import DELETED


def positions(subscriptions: DataFrame) -> DataFrame:
    """Return the highest ``acked_seq`` for each publisher-subscriber pair."""
    return aggregate(
        subscriptions, ["publisher_id", "subscriber_id"], acked_seq="max(acked_seq)"
    )


def mark_confirmed(changes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``is_confirmed``, true if the publisher has subscribers and all acked the change."""
    min_acked_seq = "IF(count(acked_seq) = count(*), min(acked_seq), NULL)"
    low_watermarks = aggregate(
        positions(subscriptions), ["publisher_id"], _confirmed_seq=min_acked_seq
    )
    joined = lookup_join(changes, low_watermarks, ["publisher_id"], "left")
    return joined.selectExpr(
        *quote_identifiers(changes.columns),
        "(seq <= _confirmed_seq) IS TRUE AS is_confirmed",
    )


def build_catch_up_log(
    table: DataFrame, log: ChangeLog, subscriptions: DataFrame
) -> ChangeLog:
    """Build one change per ``subscriber_id`` and key, from its acknowledged to the latest state.

    Forwarding the unacknowledged changes would be incorrect: an old change from a lagging publisher
    would overwrite a newer, already applied change from another. Instead, for keys with an
    unacknowledged change, both states are computed by replaying the log in order on the initial
    ``table``, and their diff is returned.
    """
    spec = log.spec.per("subscriber_id")
    is_acked = "(seq <= acked_seq) IS TRUE"
    subscriber_changes = lookup_join(
        log.self_contained().rows, positions(subscriptions), ["publisher_id"]
    )
    pending_keys = checkpoint(
        subscriber_changes.where(f"NOT {is_acked}").select(*spec.identity).distinct()
    )
    history = ChangeLog(
        spec, lookup_join(subscriber_changes, pending_keys, spec.identity, "left_semi")
    )
    initial_rows = pending_keys.join(spec.aliased(table), list(spec.key))
    acked_state, latest_state = (
        resolve_touched_rows(initial_rows, changes).where(f"NOT {DELETED}")
        for changes in (history.where(is_acked), history)
    )
    return diff_snapshots(acked_state, latest_state, spec)


def compute_backlog(log: ChangeLog, subscriptions: DataFrame) -> DataFrame:
    """Count the pending changes, statements and keys for each publisher-subscriber pair.

    To avoid duplicating the log per subscriber, it is aggregated once per segment between
    consecutive acknowledged positions, with each key counted at its last change. A subscriber's
    backlog is the sum of the segments after its position.
    """
    ack_positions = positions(subscriptions)
    key_columns = log.spec.key
    statements = aggregate(
        log.rows,
        ["publisher_id", "seq"],
        changes=f"count(DISTINCT {', '.join(quote_identifiers(key_columns))})",
        oldest="min(commit_ts)",
    )
    last_seq_per_key = aggregate(
        log.rows, ["publisher_id", *key_columns], seq="max(seq)"
    ).drop(*key_columns)

    # Bitwise NOT reverses the order of seq, turning the backward as-of join into a forward one.
    boundaries, num_boundaries = checkpoint_with_count(
        ack_positions.selectExpr("publisher_id", "~acked_seq AS _reversed")
        .dropna()
        .distinct()
    )
    events = union_all([statements, last_seq_per_key])
    segmented_events = as_of_join(
        events, boundaries, ["publisher_id"], "~seq", "_reversed", num_boundaries
    )
    segments = aggregate(
        segmented_events,
        ["publisher_id", "_reversed"],
        changes="sum(changes)",
        statements="count(changes)",
        keys="count_if(changes IS NULL)",
        oldest="min(oldest)",
    )
    # Order segments newest first, with each subscriber just before the segment ending at its ack.
    timeline = union_all(
        [
            add_columns(segments, _at="struct(false AS last, _reversed, 1 AS turn)"),
            add_columns(
                ack_positions,
                _at="struct(acked_seq IS NULL AS last, ~acked_seq _reversed, 0 AS turn)",
            ),
        ]
    )
    window = "OVER (PARTITION BY publisher_id ORDER BY _at)"
    totals = timeline.selectExpr(
        "publisher_id",
        "subscriber_id",
        "acked_seq",
        *(
            f"coalesce(sum({metric}) {window}, 0) AS pending_{metric}"
            for metric in ("changes", "statements", "keys")
        ),
        f"min(oldest) {window} AS oldest_commit_ts",
    )
    return totals.where("subscriber_id IS NOT NULL")
