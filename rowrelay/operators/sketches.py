"""Approximate analytics using mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rowrelay.functions.sql import case_when, quote_identifiers
from rowrelay.functions.times import COMMIT_DATE, LAG_MS, week_start
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.reconcile import PUBLISHER, SiteCopies
from rowrelay.spec import TableSpec

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# A Bloom filter block is 8 words of 64 bits plus its index: 72 bytes, or 1.8 bytes per key.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 40


def changed_keys(log: ChangeLog) -> DataFrame:
    """Return the row count and approximate distinct key count per publisher, by day and by week."""
    key_hash = f"xxhash64({', '.join(quote_identifiers(log.spec.key))})"
    daily_sketches = aggregate(
        add_columns(log.rows, _day=COMMIT_DATE),
        ["publisher_id", "_day"],
        rows="count(*)",
        keys=f"hll_sketch_agg({key_hash}, {_HLL_LOG_REGISTERS})",
    )
    periods_expr = f"stack(2, 'day', _day, 'week', {week_start('_day')}) AS (period_kind, period_start)"
    return aggregate(
        daily_sketches.selectExpr("*", periods_expr),
        ["publisher_id", "period_kind", "period_start"],
        row_count="sum(rows)",
        changed_keys="hll_sketch_estimate(hll_union_agg(keys))",
    )


def find_hot_keys(log: ChangeLog, share: float) -> DataFrame:
    """Find the keys that account for at least ``share`` of a week's rows.

    The result may include less frequent keys, but none below ``share / 2``. The frequent-items
    sketch tracks enough keys to keep the frequency error within ``share / 20``.
    """
    key_col = log.spec.sole_key
    weekly_top_k = aggregate(
        add_columns(log.rows, week_start=week_start("commit_ts")),
        ["week_start"],
        week_rows="count(*)",
        top=f"approx_top_k(`{key_col}`, {math.ceil(2 / share)}, {math.ceil(80 / share)})",
    )
    top_keys = weekly_top_k.selectExpr(
        "week_start", f"inline(top) AS (`{key_col}`, estimated_rows)", "week_rows"
    )
    return top_keys.where(f"estimated_rows >= {0.75 * share}D * week_rows")


def compute_lag_quantiles(messages: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute lag percentiles per publisher and contract, with a rank error of at most 0.01%."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    lag_stats = aggregate(
        messages,
        ["publisher_id", "contract_name"],
        message_count="count(*)",
        lags=f"percentile_approx({LAG_MS}, array({fractions}), 10000)",
    )
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    return lag_stats.selectExpr(
        "*", f"inline(arrays_zip({percentiles_expr}, lags)) AS (percent_point, lag_ms)"
    ).select(
        "publisher_id", "contract_name", "percent_point", "message_count", "lag_ms"
    )


def compute_summary_sizes(copies: SiteCopies) -> dict[str, int]:
    """Return the number of blocks in each site's Bloom filter."""
    row_counts = dict.fromkeys([PUBLISHER, *copies.subscribers], 0)
    row_counts.update(copies.rows.groupBy("site").count().collect())
    return {site: count // _KEYS_PER_BLOCK + 1 for site, count in row_counts.items()}


def key_summaries(copies: SiteCopies, block_counts: Mapping[str, int]) -> DataFrame:
    """Build a split-block Bloom filter of each site's keys, with one row per block.

    A key hashes to one block and sets one bit in each word (Putze, Sanders and Singler, 2007).
    Blocks are built by an aggregation and probed by a join, so no task holds a whole filter.
    """
    rows_with_block = add_columns(
        copies.rows, block=_block_index_expr(copies.spec, block_counts, "site")
    )
    word_exprs = ", ".join(f"bit_or({bit})" for bit in _bits(copies.spec))
    return aggregate(rows_with_block, ["site", "block"], words=f"array({word_exprs})")


def find_missing_keys(
    copies: SiteCopies, bloom_filters: DataFrame, block_counts: Mapping[str, int]
) -> DataFrame:
    """Find keys that are definitely absent from the other side, according to its Bloom filter.

    About 0.3% of the absent keys go undetected because of false positives.
    """
    key_cols = copies.spec.key
    expected, actual = copies.sides(copies.rows.select("site", *key_cols))
    probes = union_all(
        [
            add_columns(expected, verdict="'missing'", _other="site"),
            add_columns(actual, verdict="'extra'", _other=f"'{PUBLISHER}'"),
        ]
    )
    probes = add_columns(
        probes, block=_block_index_expr(copies.spec, block_counts, "_other")
    )
    probed = probes.join(
        bloom_filters.withColumnRenamed("site", "_other"), ["_other", "block"], "left"
    )
    bit_unset_exprs = [
        f"(words[{word_index}] & {bit}) = 0"
        for word_index, bit in enumerate(_bits(copies.spec))
    ]
    return probed.where(" OR ".join(["words IS NULL", *bit_unset_exprs])).select(
        "site", *key_cols, "verdict"
    )


def _block_index_expr(
    spec: TableSpec, block_counts: Mapping[str, int], site_col: str
) -> str:
    block_count_expr = case_when(
        site_col, {site: f"{count}L" for site, count in block_counts.items()}
    )
    return (
        f"pmod(xxhash64({', '.join(quote_identifiers(spec.key))}), {block_count_expr})"
    )


def _bits(spec: TableSpec) -> list[str]:
    second_hash = f"xxhash64({', '.join(quote_identifiers(spec.key))}, 1)"
    return [
        f"shiftleft(1L, CAST(shiftright({second_hash}, {6 * word_index}) & 63 AS INT))"
        for word_index in range(_WORDS_PER_BLOCK)
    ]
