"""Reconciliation of subscriber replicas against the publisher's table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rowrelay.functions import compare
from rowrelay.functions.sql import (
    first_matching_label,
    literal,
    named_struct,
    quote_identifiers,
    struct_of,
)
from rowrelay.operators.capture import diff_snapshots
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import (
    aggregate,
    cross_join_names,
    add_columns,
    collect_distinct_names,
    union_all,
)
from rowrelay.sources.scratch import checkpoint
from rowrelay.spec import TableSpec

PUBLISHER = "publisher"


@dataclass(frozen=True)
class SiteCopies:
    """One table's rows from all sites, labeled by ``site``. Keys are unique within a site."""

    spec: TableSpec
    rows: DataFrame
    subscribers: Sequence[str]

    @classmethod
    def of(cls, spec: TableSpec, rows: DataFrame) -> SiteCopies:
        """Create an instance that treats every non-publisher site in ``rows`` as a subscriber."""
        return cls(
            spec,
            rows,
            [
                site
                for site in collect_distinct_names(rows, "site")
                if site != PUBLISHER
            ],
        )

    def sides(self, per_site: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a per-site DataFrame into the expected and actual rows for each subscriber."""
        publisher_rows = per_site.where(f"site = '{PUBLISHER}'").drop("site")
        expected = cross_join_names(publisher_rows, "site", self.subscribers)
        return expected, per_site.where(f"site != '{PUBLISHER}'")

    def paired(
        self,
        per_site: DataFrame,
        join_keys: Sequence[str],
        value: str,
        how: str = "full",
    ) -> DataFrame:
        """Join the publisher's ``value`` (``expected``) to each subscriber's (``found``)."""
        expected, actual = self.sides(
            per_site.selectExpr(
                "site", *quote_identifiers(join_keys), f"{value} AS found"
            )
        )
        return expected.withColumnRenamed("found", "expected").join(
            actual, ["site", *join_keys], how
        )

    def paired_rows(self, how: str = "full") -> DataFrame:
        return self.paired(self.rows, self.spec.key, struct_of(self.spec.columns), how)


def compare_values(copies: SiteCopies) -> DataFrame:
    """Return the ``verdict`` and ``differing_columns`` for each subscriber and key."""
    return copies.paired_rows().selectExpr(
        "site",
        *quote_identifiers(copies.spec.key),
        f"{compare.verdict('expected', 'found')} AS verdict",
        f"{compare.differing_columns('expected', 'found', copies.spec)} AS differing_columns",
    )


def compare_checksums(copies: SiteCopies) -> DataFrame:
    """Return the verdicts of ``compare_values``, shuffling only a key and a checksum per row."""
    spec = copies.spec
    return copies.paired(
        copies.rows, spec.key, compare.checksum(spec.columns)
    ).selectExpr(
        "site",
        *quote_identifiers(spec.key),
        "expected AS publisher_checksum",
        "found AS site_checksum",
        f"{compare.verdict('expected', 'found')} AS verdict",
    )


def compare_counts(copies: SiteCopies, /, **groups: str) -> DataFrame:
    """Return both row counts and a verdict, grouped by subscriber and ``groups`` expressions."""
    counts = aggregate(
        add_columns(copies.rows, **groups), ["site", *groups], row_count="count(*)"
    )
    verdict = first_matching_label(
        {
            "missing": "site_rows < publisher_rows",
            "extra": "site_rows > publisher_rows",
            "match": "true",
        }
    )
    paired_counts = copies.paired(counts, list(groups), "row_count").selectExpr(
        "site",
        *quote_identifiers(groups),
        "coalesce(expected, 0) AS publisher_rows",
        "coalesce(found, 0) AS site_rows",
    )
    return add_columns(paired_counts, verdict=verdict)


def compute_column_drift(copies: SiteCopies) -> DataFrame:
    """Compute drift metrics per subscriber and non-key column, over keys present on both sides."""
    spec = copies.spec
    diff_structs = ", ".join(
        f"IF(expected.`{c}` <=> found.`{c}`, NULL, struct({literal(spec.source_name(c))} AS name,"
        f" found.`{c}` IS NULL AS null_here, expected.`{c}` IS NULL AS null_there))"
        for c in spec.values
    )
    # Each pair yields one row per differing column, plus a null-named row to count compared rows.
    diffs_expr = f"IF(expected != found, array_compact(array({diff_structs})), array())"
    differences = copies.paired_rows("right").selectExpr(
        "site",
        f"IF(expected IS NULL, NULL, `{spec.sole_key}`) AS shared_key",
        f"inline(concat(array(NULL), {diffs_expr}))",
    )
    metrics = {
        "rows": "count(shared_key)",
        "null_at_site": "count_if(null_here)",
        "null_at_publisher": "count_if(null_there)",
        "first_key": "min(shared_key)",
    }
    per_column = aggregate(differences, ["site", "name"], figures=named_struct(metrics))
    metrics_map_expr = (
        "map_from_entries(collect_list(struct(coalesce(name, ''), figures)))"
    )
    per_site = aggregate(per_column, ["site"], drift=metrics_map_expr)
    column_names = [spec.source_name(c) for c in spec.values]
    return cross_join_names(per_site, "column_name", column_names).selectExpr(
        "site",
        "column_name",
        "drift[''].rows AS compared_rows",
        "coalesce(drift[column_name].rows, 0) AS differing_rows",
        "coalesce(drift[column_name].null_at_site, 0) AS null_at_site",
        "coalesce(drift[column_name].null_at_publisher, 0) AS null_at_publisher",
        "drift[column_name].first_key AS first_key",
    )


def estimate_drift_from_sample(copies: SiteCopies, share: float) -> DataFrame:
    """Estimate each subscriber's mismatch rate from a deterministic, hash-based sample of keys."""
    key_hash = f"shiftrightunsigned(xxhash64({', '.join(quote_identifiers(copies.spec.key))}), 32)"
    sample = replace(
        copies, rows=copies.rows.where(f"{key_hash} < {int(share * 2**32)}")
    )
    mismatch_flags = sample.paired_rows().selectExpr(
        "site", "NOT (expected <=> found) AS is_wrong"
    )
    one_row = copies.rows.sparkSession.range(1, numPartitions=1)
    counts = aggregate(
        union_all(
            [mismatch_flags, cross_join_names(one_row, "site", copies.subscribers)]
        ),
        ["site"],
        sampled_keys="count(is_wrong)",
        wrong_keys="count_if(is_wrong)",
    )
    return add_columns(counts, drift_rate="try_divide(wrong_keys, sampled_keys)")


def find_mismatched_ranges(copies: SiteCopies, widths: Sequence[int]) -> DataFrame:
    """Find the integer key ranges, and the individual keys in them, where a subscriber differs.

    Each site is aggregated to a row count and a sum of row checksums per range of the smallest
    width, which must divide the other widths. Wider ranges are rolled up from those summaries, and
    individual keys are compared only in ranges whose summaries differ.
    """
    min_width = min(widths)
    if any(width % min_width for width in widths):
        raise ValueError(f"{min_width} does not divide all of {widths}")
    checksums = copies.rows.selectExpr(
        "site",
        f"CAST(`{copies.spec.sole_key}` AS BIGINT) AS row_key",
        f"{compare.checksum(copies.spec.columns)} AS checksum",
    )
    checksums = add_columns(checksums, low=f"row_key - pmod(row_key, {min_width})")
    # Sum the high and low 32 bits of the checksums separately to avoid overflow.
    summary_expr = "struct(count(*) AS rows, sum(shiftright(checksum, 32)), sum(checksum & 4294967295))"
    summaries = checkpoint(aggregate(checksums, ["site", "low"], summary=summary_expr))
    ranges = add_columns(
        copies.paired(summaries, ["low"], "summary"), differs="NOT (expected <=> found)"
    )

    ranges_by_width = add_columns(
        ranges, range_width=f"explode(array({', '.join(f'{w}L' for w in widths)}))"
    )
    range_results = aggregate(
        add_columns(ranges_by_width, range_start="low - pmod(low, range_width)"),
        ["site", "range_width", "range_start"],
        publisher_rows="sum(coalesce(expected.rows, 0))",
        site_rows="sum(coalesce(found.rows, 0))",
        differs="bool_or(differs)",
    )
    candidates = checkpoint(
        checksums.join(ranges.where("differs").select("low"), "low", "left_semi")
    )
    key_results = copies.paired(candidates, ["row_key"], "checksum").selectExpr(
        "site",
        "1L AS range_width",
        "row_key AS range_start",
        "IF(expected IS NULL, 0L, 1L) AS publisher_rows",
        "IF(found IS NULL, 0L, 1L) AS site_rows",
        "NOT (expected <=> found) AS differs",
    )
    return range_results.unionByName(key_results).where("differs").drop("differs")


def repairs(copies: SiteCopies) -> ChangeLog:
    """Return the minimal changes that bring each subscriber in sync with the publisher."""
    expected, actual = copies.sides(copies.rows)
    return diff_snapshots(actual, expected, copies.spec.per("site"))
