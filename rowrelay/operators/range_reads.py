"""Point-in-time key range reads of a published table that is still receiving changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowrelay.functions import compare
from rowrelay.functions.sql import all_matching_labels, quote_identifiers, struct_of
from rowrelay.operators.apply import resolve_touched_rows
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import (
    aggregate,
    cross_join_names,
    add_columns,
    union_all,
)
from rowrelay.operators.joins import lookup_join, range_join
from rowrelay.operators.lookups import filter_by_key_ranges
from rowrelay.sources.store import DELETED


@dataclass(frozen=True)
class RangeReads:
    """Snapshots of the publisher's rows over possibly overlapping ranges of an integer key.

    Attributes:
        ranges: ``read_id``, ``first_key``, ``last_key`` and ``read_at``. A read reflects exactly
            the commits up to and including that time.
        rows: The full rows returned by the reads, each with its ``read_id``. May include rows
            from other reads, which ``found`` filters out.
    """

    ranges: DataFrame
    rows: DataFrame

    def where(self, condition: str) -> RangeReads:
        ranges = self.ranges.where(condition)
        return RangeReads(
            ranges, filter_by_key_ranges(self.rows, ranges.select("read_id"))
        )

    def found(self, key_col: str, count: int | None = None) -> DataFrame:
        """Return the rows within their read's key range, joined with that read's columns.

        The join avoids a shuffle if ``count``, the number of reads, is given and small.
        """
        rows = lookup_join(self.rows, self.ranges, ["read_id"], lookup_rows=count)
        return rows.where(f"`{key_col}` BETWEEN first_key AND last_key")


def compare_live_replica(
    table: DataFrame, log: ChangeLog, reads: RangeReads
) -> DataFrame:
    """Compare a live replica with the publisher, returning a verdict per read and key.

    The replica starts as ``table`` and applies ``log``. Each key has three views at read time:
    ``published`` (the publisher's row), ``held`` (the replica's row) and ``due`` (the replica's row
    had every earlier commit arrived). Only a difference between ``due`` and ``published`` is drift.
    If only ``held`` differs from ``published``, the verdict is ``in_flight``.
    """
    spec = log.spec.per("read_id", "_view")
    key_col = log.spec.sole_key
    view_filters = {"held": "received_at <= read_at", "due": "commit_ts <= read_at"}
    changes = add_columns(
        range_join(log.rows, reads.ranges, key_col),
        _view=f"explode({all_matching_labels(view_filters)})",
    )
    initial_rows = cross_join_names(
        range_join(spec.aliased(table), reads.ranges, key_col),
        "_view",
        list(view_filters),
    )
    replayed = resolve_touched_rows(
        initial_rows, ChangeLog(spec, changes, log.layouts)
    ).where(f"NOT {DELETED}")
    pivot_exprs = {
        f"_{view}": f"first(IF(_view = '{view}', {struct_of(spec.columns)}, NULL), true)"
        for view in (*view_filters, "published")
    }
    published = add_columns(reads.found(key_col), _view="'published'")
    is_in_flight = "_due <=> _published AND NOT (_held <=> _published)"
    pivoted = aggregate(
        union_all([replayed, published]), ["read_id", key_col], **pivot_exprs
    )
    return pivoted.selectExpr(
        *quote_identifiers(["read_id", key_col]),
        f"IF({is_in_flight}, 'in_flight', {compare.verdict('_published', '_due')}) AS verdict",
        f"{compare.differing_columns('_published', '_due', spec)} AS differing_columns",
    )
