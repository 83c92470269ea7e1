"""Look up a batch's keys in a much larger stored table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc
from pyspark.sql.types import IntegralType, StringType

from rowrelay.functions.sql import any_of, literal
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from rowrelay.sources.files import estimate_size_bytes, count_input_files

# Up to this size, a full scan is faster than computing a data-skipping predicate.
MAX_FILES_READ_WHOLE = 256
MAX_FULL_SCAN_BYTES = 8 << 20

# With more ranges, evaluating the predicate on the remaining rows costs more than skipping saves.
MAX_KEY_RANGES = 32

# Candidate key range widths, as exponents of 2.
_RANGE_BITS = (63, 48, 40, 32, 28, 24, 20, 16, 12)


def filter_by_keys(
    stored: DataFrame, keys: DataFrame, count: int | None = None
) -> DataFrame:
    """Return the stored rows that match one of the distinct ``keys`` on all key columns.

    The scan is pruned with ``filter_by_key_ranges``, and a small key set avoids shuffling the
    stored table. Without the key ``count``, Spark may shuffle both sides before it detects that
    the key set is small.
    """
    return lookup_join(
        filter_by_key_ranges(stored, keys), keys, keys.columns, "left_semi", count
    )


def filter_by_key_ranges(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the stored rows that match ``keys``.

    The key range predicate is pushed down to the Parquet reader, which skips row groups and pages
    outside those ranges.
    """
    if (
        count_input_files(stored) > MAX_FILES_READ_WHOLE
        or estimate_size_bytes(stored) > MAX_FULL_SCAN_BYTES
    ):
        return stored.where(_key_range_predicate(keys))
    return stored


def narrowed_to(stored: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Return a superset of the stored rows matching up to ``count`` keys, without a shuffle.

    Use this as a prefilter before a join that drops the unmatched rows anyway.
    """
    if count > MAX_BROADCAST_ROWS:
        return filter_by_key_ranges(stored, keys)
    return filter_by_keys(stored, keys, count)


def exclude_existing_keys(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], count: int | None = None
) -> DataFrame:
    """Return the rows whose key is not in the stored table.

    ``rows`` must have distinct keys, and ``count`` is its row count, if known.
    """
    existing_keys = filter_by_keys(stored.select(*key), rows.select(*key), count)
    return rows.join(existing_keys, list(key), "left_anti").select(*rows.columns)


def _key_range_predicate(keys: DataFrame) -> str:
    """Build a compact predicate covering all keys, using tight ranges on the first integer column.

    String key columns, such as a publisher, get separate ranges per value unless there are too
    many values. A string-only key gets a single min/max range per column.
    """
    integer_columns = [
        c.name for c in keys.schema if isinstance(c.dataType, IntegralType)
    ]
    string_columns = [c.name for c in keys.schema if isinstance(c.dataType, StringType)]
    if integer_columns:
        range_column = f"`{integer_columns[0]}`"
        return (
            _integer_range_predicate(keys, range_column, string_columns)
            or _integer_range_predicate(keys, range_column, [])
            or "true"
        )
    if not string_columns:
        return "true"
    bounds = keys.selectExpr(
        *(f"array(min(`{name}`), max(`{name}`))" for name in string_columns)
    ).first()
    return " AND ".join(
        (
            "false"
            if low is None
            else f"`{name}` BETWEEN {literal(low)} AND {literal(high)}"
        )
        for name, (low, high) in zip(string_columns, bounds, strict=True)
    )


def _integer_range_predicate(
    keys: DataFrame, range_column: str, group_columns: Sequence[str]
) -> str | None:
    cells = add_columns(keys, _bits=f"explode(array{_RANGE_BITS})")
    cells = add_columns(
        cells, _cell=f"shiftright(CAST({range_column} AS BIGINT), _bits)"
    )
    bounds = aggregate(
        cells,
        [*group_columns, "_bits", "_cell"],
        _low=f"min({range_column})",
        _high=f"max({range_column})",
    )
    # A narrower width never yields fewer ranges, so every width within the limit is fully fetched.
    ranges = bounds.orderBy(desc("_bits")).take(MAX_KEY_RANGES * len(_RANGE_BITS) + 1)
    range_counts = Counter(row["_bits"] for row in ranges)
    eligible_bits = list(
        takewhile(lambda bits: range_counts[bits] <= MAX_KEY_RANGES, _RANGE_BITS)
    )
    if not eligible_bits:
        return None

    def build_predicate(row: Row) -> str:
        group_conditions = [
            f"`{name}` = {literal(row[name])}" for name in group_columns
        ]
        return " AND ".join(
            [
                *group_conditions,
                f"{range_column} BETWEEN {row['_low']} AND {row['_high']}",
            ]
        )

    return any_of(
        build_predicate(row) for row in ranges if row["_bits"] == min(eligible_bits)
    )
