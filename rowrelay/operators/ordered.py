"""Skew-resistant window functions over ordered groups of any size.

A standard window processes each group in a single task. Here, large groups are range-partitioned
into slices that are scanned in parallel. Each slice is also aggregated to one summary row. A window
over the summaries computes the contribution of the other slices, which is then joined back.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowrelay.functions.sql import literal, quote_identifiers
from rowrelay.operators.frames import aggregate, add_columns

MIN_SLICE_ROWS = 1_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICE_COUNT = 16_384

_SAMPLES_PER_SLICE = 20
_TIMESTAMP_FORMAT_OPTIONS = (
    """map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""
)

_PRECEDING_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_CUMULATIVE_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_FULL_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
# Wrap the sort key in a struct so rows with a null sort key, which sort first, are not skipped.
_VALUE_AND_ORDER_ARGS = "({x}, IF({x} IS NULL, NULL, struct({order})))"
_COALESCE_MERGE = "coalesce({own}, {others})"
_SUM_MERGE = "{own} + coalesce({others}, 0)"


@dataclass(frozen=True)
class WindowFunction:
    """A window function of ``value``, defined by SQL templates over an input column ``{x}``.

    Attributes:
        own: The window expression evaluated within one slice.
        summary: The aggregate that summarizes a whole slice.
        others: The window expression over the summaries that gives the other slices' contribution.
        merge: The expression that combines ``own`` and ``others``.
    """

    value: str
    own: str
    summary: str
    others: str
    merge: str


def previous_non_null(value: str) -> WindowFunction:
    """Return the last non-null value before the current row."""
    last = "last({x}, true) " + _PRECEDING_FRAME
    return WindowFunction(
        value, last, "max_by" + _VALUE_AND_ORDER_ARGS, last, _COALESCE_MERGE
    )


def next_non_null(value: str) -> WindowFunction:
    """Return the first non-null value after the current row."""
    lead = "lead({x}) IGNORE NULLS OVER ({window})"
    return WindowFunction(
        value, lead, "min_by" + _VALUE_AND_ORDER_ARGS, lead, _COALESCE_MERGE
    )


def running_sum(value: str) -> WindowFunction:
    """Return the cumulative sum up to and including the current row."""
    return WindowFunction(
        value,
        "sum({x}) " + _CUMULATIVE_FRAME,
        "sum({x})",
        "sum({x}) " + _PRECEDING_FRAME,
        _SUM_MERGE,
    )


def running_max(value: str) -> WindowFunction:
    merge = "greatest({own}, {others})"
    return WindowFunction(
        value,
        "max({x}) " + _CUMULATIVE_FRAME,
        "max({x})",
        "max({x}) " + _PRECEDING_FRAME,
        merge,
    )


def running_min(value: str) -> WindowFunction:
    merge = "least({own}, {others})"
    return WindowFunction(
        value,
        "min({x}) " + _CUMULATIVE_FRAME,
        "min({x})",
        "min({x}) " + _PRECEDING_FRAME,
        merge,
    )


def group_total(value: str) -> WindowFunction:
    """Return the sum over the whole group."""
    total = "sum({x}) " + _FULL_FRAME
    return WindowFunction(value, total, "sum({x})", total + " - {x}", _SUM_MERGE)


@dataclass(frozen=True)
class SlicedWindow:
    """A window specification that splits large groups into slices.

    Attributes:
        group: The grouping columns, which must not be null.
        order: The sort key column within a group, often a struct.
        slicing: Expressions evaluated in order, each reading the previous result as ``_slice``.
            The last gives the row's slice id, which must be non-decreasing in the group's sort
            order. If empty, groups are not split.
        is_cut: A predicate on the group that is true at least for groups with multiple slices.
        has_heavy_ties: Whether any one sort key within a group has more rows than fit in a slice.
    """

    group: Sequence[str]
    order: str
    slicing: Sequence[str] = ()
    is_cut: str = "true"
    has_heavy_ties: bool = False

    @classmethod
    def sampled(
        cls, rows: DataFrame, group: Sequence[str], order: str, count: int | None = None
    ) -> SlicedWindow:
        """Detect large groups and choose balanced slice boundaries from a bounded sample.

        The sample only determines the boundaries: every row is still scanned, and any boundaries
        give the same result. ``rows`` can therefore be a cheaper proxy for the data to be scanned.
        """
        count = rows.count() if count is None else count
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        rows_per_task = min(count // (4 * parallelism), MAX_SLICE_ROWS)
        slice_rows = max(MIN_SLICE_ROWS, rows_per_task, count // MAX_SLICE_COUNT)
        if count <= 2 * slice_rows:
            return cls(group, order)

        group_hash = f"xxhash64({', '.join(quote_identifiers(group))})"
        sort_key = f"struct({group_hash} AS group_hash, `{order}` AS place)"
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        samples = rows.selectExpr(f"{sort_key} AS point").sample(
            stride / slice_rows, seed=1
        )
        boundaries_expr = (
            f"filter(sort_array(collect_list(point)), (_, i) -> i % {stride} = 0)"
        )
        boundaries = json.loads(
            samples.selectExpr(
                f"to_json({boundaries_expr}, {_TIMESTAMP_FORMAT_OPTIONS})"
            ).first()[0]
        )
        boundaries_per_group = Counter(
            boundary["group_hash"] for boundary in boundaries
        )
        large_groups = {
            hash_value
            for hash_value, num_boundaries in boundaries_per_group.items()
            if num_boundaries > 1
        }
        if not large_groups:
            return cls(group, order)

        boundaries = [
            boundary
            for boundary in boundaries
            if boundary["group_hash"] in large_groups
        ]
        is_large = f"{group_hash} IN ({', '.join(f'{hash_value}L' for hash_value in sorted(large_groups))})"
        sort_key_type = samples.schema["point"].dataType.simpleString()
        return cls(
            group,
            order,
            slicing=_build_binary_search_exprs(
                boundaries, sort_key_type, sort_key, only_if=is_large
            ),
            is_cut=(
                is_large if len(large_groups) < len(boundaries_per_group) else "true"
            ),
            has_heavy_ties=any(
                first == second for first, second in pairwise(boundaries)
            ),
        )

    def thin(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows if ties could overload a slice, since duplicates cannot be split up."""
        return rows.distinct() if self.has_heavy_ties else rows

    def scan_distinct(self, rows: DataFrame, /, **columns: WindowFunction) -> DataFrame:
        """Run ``scan`` and keep the first row per sort key, avoiding a ``distinct`` shuffle."""
        scanned = self.scan(
            rows, _earlier_place=previous_non_null(f"`{self.order}`"), **columns
        )
        return scanned.where(f"NOT (_earlier_place <=> `{self.order}`)").drop(
            "_earlier_place"
        )

    def scan(self, rows: DataFrame, /, **columns: WindowFunction) -> DataFrame:
        """Add window function columns. Scanning the result again does not reshuffle the rows."""
        input_columns = {name: f"_input_{name}" for name in columns}

        def render_exprs(
            template_name: str, partition_by: Sequence[str], order: str
        ) -> dict[str, str]:
            window = f"PARTITION BY {', '.join(quote_identifiers(partition_by))} ORDER BY `{order}`"
            return {
                name: getattr(window_fn, template_name).format(
                    x=f"`{input_columns[name]}`", window=window, order=f"`{order}`"
                )
                for name, window_fn in columns.items()
            }

        rows = add_columns(
            rows,
            **{
                input_columns[name]: window_fn.value
                for name, window_fn in columns.items()
            },
        )
        if not self.slicing:
            return add_columns(
                rows, **render_exprs("own", self.group, self.order)
            ).drop(*input_columns.values())

        slice_column = f"_slice_by_{self.order}"
        if slice_column not in rows.columns:
            rows = add_columns(rows, _slice="0")
            for step in self.slicing:
                rows = rows.withColumn("_slice", expr(step))
            rows = rows.withColumnRenamed("_slice", slice_column)
        slice_keys = [*self.group, slice_column]
        summary_exprs = render_exprs("summary", slice_keys, self.order)
        summaries = aggregate(
            rows.where(self.is_cut),
            slice_keys,
            **{input_columns[name]: summary_exprs[name] for name in columns},
        )
        cross_slice_exprs = render_exprs("others", self.group, slice_column)
        cross_slice_values = summaries.selectExpr(
            *quote_identifiers(slice_keys),
            *(f"{cross_slice_exprs[name]} AS `_others_{name}`" for name in columns),
        )
        within_slice_exprs = render_exprs("own", slice_keys, self.order)
        scanned = add_columns(
            rows, **{f"_own_{name}": within_slice_exprs[name] for name in columns}
        )
        merge_exprs = {
            name: window_fn.merge.format(
                own=f"`_own_{name}`", others=f"`_others_{name}`"
            )
            for name, window_fn in columns.items()
        }
        temp_columns = [
            f"_{prefix}_{name}"
            for name in columns
            for prefix in ("input", "own", "others")
        ]
        return add_columns(
            scanned.join(cross_slice_values, slice_keys, "left"), **merge_exprs
        ).drop(*temp_columns)


def _build_binary_search_exprs(
    boundaries: list[dict], kind: str, sort_key: str, only_if: str
) -> list[str]:
    """Build binary search steps that count the sorted boundaries <= ``sort_key``, one bit each."""
    steps = []
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints_json = json.dumps(boundaries[(1 << bit) - 1 :: 2 << bit])
        midpoint = f"get(from_json({literal(midpoints_json)}, 'array<{kind}>', {_TIMESTAMP_FORMAT_OPTIONS}), _slice)"
        steps.append(f"2 * _slice + IF({only_if} AND {midpoint} <= {sort_key}, 1, 0)")
    return steps
