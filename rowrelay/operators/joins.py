"""Skew-resistant lookup, range and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rowrelay.functions.sql import quote_identifiers
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.ordered import MAX_SLICE_ROWS, SlicedWindow, next_non_null
from rowrelay.sources.scratch import checkpoint

MAX_BROADCAST_ROWS = 500_000

# Up to this many versions, skip binning and compare each row with all versions of its key.
MAX_SCANNED_VERSIONS = 100
MAX_BROADCAST_VERSIONS = 20_000

_NUM_QUANTILES = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup is assumed to have narrow rows and is broadcast if its row count, ``lookup_rows``,
    is small. Otherwise Spark picks the strategy from the measured size, and if it shuffles,
    adaptive query execution (AQE) splits skewed partitions. AQE only does so when both sides are
    shuffled for this join and nothing downstream relies on the partitioning. The extra hash join
    key guarantees that, even if the lookup was just grouped by ``on``.
    """
    if lookup_rows is not None and lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(on), how)
    key_hash = f"hash({', '.join(quote_identifiers(on))})"
    rows = add_columns(rows, _key_hash=key_hash)
    lookup = add_columns(lookup, _key_hash=key_hash)
    return rows.join(lookup, [*on, "_key_hash"], how).drop("_key_hash")


def range_join(rows: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """Join each row to every range containing its integer key (``first_key`` to ``last_key``).

    Each range is exploded into the few cells it overlaps on a grid whose cell size is close to the
    range's width, and each row probes its cell on every grid in use. This keeps outliers and mixed
    range widths from causing skew.
    """
    width = "CAST(last_key AS DOUBLE) - first_key"
    ranges = add_columns(
        ranges.where("first_key <= last_key"),
        _grid=f"CAST(log2(1 + coalesce(try_subtract(last_key, first_key), {width})) / 4 AS INT)",
    )

    def cell_expr(value: str) -> str:
        return f"shiftright(CAST({value} AS BIGINT), least(4 * _grid, 63))"

    cells = add_columns(
        ranges,
        _cell=f"explode(sequence({cell_expr('first_key')}, {cell_expr('last_key')}))",
    )
    grid_counts = dict(cells.groupBy("_grid").count().collect())
    probes = add_columns(
        rows, _grid=f"explode(array({', '.join(map(str, grid_counts or [0]))}))"
    )
    probes = add_columns(probes, _cell=cell_expr(f"`{key}`"))
    joined = lookup_join(
        probes, cells, ["_grid", "_cell"], lookup_rows=sum(grid_counts.values())
    )
    return joined.where(f"`{key}` BETWEEN first_key AND last_key").drop(
        "_grid", "_cell"
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    position: str,
    start: str,
    count: int,
) -> DataFrame:
    """Left join each row to its key's latest version with ``start`` <= ``position``.

    ``position`` is an integer expression over ``rows``, and ``start`` is a column of ``versions``
    that is unique per key. ``count`` is an upper bound on the number of versions. A small set of
    versions is broadcast directly. A larger one is binned, so each row is only compared with the
    versions near its position.
    """
    if count <= MAX_BROADCAST_VERSIONS:
        # At this size, grouping and sorting in a single task is faster than a shuffle.
        versions = versions.coalesce(1)
    if count > MAX_SCANNED_VERSIONS:
        return _binned_as_of_join(rows, versions, on, position, start, count)
    window = f"PARTITION BY {', '.join(quote_identifiers(on))} ORDER BY {start}"
    intervals = add_columns(versions, _end=f"lead({start}) OVER ({window})")
    return _join_intervals(rows, broadcast(intervals), on, position, start)


def _binned_as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    position: str,
    start: str,
    count: int,
) -> DataFrame:
    """As-of join using about one bin per version, evenly spaced between each key's quantiles."""
    percentiles = ", ".join(f"{i / _NUM_QUANTILES}D" for i in range(_NUM_QUANTILES + 1))
    bin_aggregates = {
        "_cuts": f"percentile_approx(CAST({start} AS DOUBLE), array({percentiles}))",
        "_last_bin": f"CAST(least(count(*), {MAX_SLICE_ROWS}) AS INT)",
    }
    # Checkpoint because approximate quantiles are nondeterministic and both join sides must agree.
    bin_boundaries = checkpoint(aggregate(versions, on, **bin_aggregates))

    def bin_expr(value: str) -> str:
        quantile_rank = " + ".join(
            f"least(1D, greatest(0D, (({value}) - _cuts[{n}]) / (_cuts[{n + 1}] - _cuts[{n}] + 1)))"
            for n in range(_NUM_QUANTILES)
        )
        return f"CAST(({quantile_rank}) / {_NUM_QUANTILES} * _last_bin AS INT)"

    can_broadcast = count <= MAX_BROADCAST_VERSIONS
    intervals = SlicedWindow(
        on, start, [] if can_broadcast else [bin_expr(start)]
    ).scan(
        lookup_join(versions, bin_boundaries, on, lookup_rows=count),
        _end=next_non_null(start),
    )
    bins = (
        f"sequence({bin_expr(start)}, IF(_end IS NULL, _last_bin, {bin_expr('_end')}))"
    )
    intervals = intervals.selectExpr(
        *quote_identifiers(versions.columns), "_end", f"explode({bins}) AS _bin"
    )
    rows = lookup_join(rows, bin_boundaries, on, "left", lookup_rows=count)
    rows = add_columns(rows, _bin=bin_expr(position)).drop(*bin_aggregates)
    intervals = broadcast(intervals) if can_broadcast else intervals
    return _join_intervals(rows, intervals, [*on, "_bin"], position, start).drop("_bin")


def _join_intervals(
    rows: DataFrame, intervals: DataFrame, on: Sequence[str], position: str, start: str
) -> DataFrame:
    key_aliases = {column: f"_span_{column}" for column in on}
    conditions = [
        *(f"`{column}` = `{alias}`" for column, alias in key_aliases.items()),
        f"({position}) >= {start}",
        f"(_end IS NULL OR ({position}) < _end)",
    ]
    joined = rows.join(
        intervals.withColumnsRenamed(key_aliases),
        expr(" AND ".join(conditions)),
        "left",
    )
    return joined.drop("_end", *key_aliases.values())
