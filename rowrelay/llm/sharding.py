"""Partition a corpus into equal-size shards of similar documents, using only Spark SQL.

A k-d tree recursively splits the corpus at the byte-weighted median of its widest metadata
dimension until the leaves reach the target size. Readers that filter on metadata, such as language
or document length, can then skip most shards.

All nodes of a level are split together, using exact running sums over keys and metadata. Large
nodes are summed in slices, so no single process has to hold an entire node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from rowrelay.llm.documents import document_key, key_distinct_documents, text_or_empty
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.ordered import (
    SlicedWindow,
    previous_non_null,
    running_max,
    running_sum,
)
from rowrelay.sources.scratch import checkpoint, checkpoint_with_metrics

# Duplicate texts with equal metadata are colocated in bundles of up to this fraction of a shard.
BUNDLE_SIZE_FRACTION = 0.01


def categorical_dimension(column: str) -> Column:
    """Hash a categorical column, such as language, so equal values share a coordinate."""
    return F.hash(column)


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign each row to a shard, given either a shard count or a target shard size in bytes.

    ``dimensions`` are numeric expressions over the documents. Each node splits on the dimension
    where it spans the largest fraction of the corpus-wide range, choosing the first on a tie. Null,
    NaN and infinite values sort first and do not count toward the range. Rows with equal values are
    ordered by text hash and then id, so a single value or text can span any number of shards.

    A row's size is the UTF-8 byte length of its text (0 if null) plus 1. Duplicate rows and rows
    with null ids each get their own slot. A shard is empty only if the documents are too few or too
    large to fill every shard. Empty input produces an empty result.

    Returns:
        ``doc_id``, ``size``, ``text_crc32`` (0 for null text), zero-based ``shard``, zero-based
        ``slot`` in id order, and the document's ``key``.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, and at least 1")
    text_bytes = text_or_empty().cast("binary")
    coordinates = [dimension.cast("double") for dimension in dimensions]
    range_exprs = [
        f"max(point[{axis}]) - min(point[{axis}])" for axis in range(len(dimensions))
    ]
    rows, stats = checkpoint_with_metrics(
        docs.select(
            document_key(),
            monotonically_increasing_id().alias("row_number"),
            (length(text_bytes).cast("long") + 1).alias("size"),
            lit(0).alias("shard"),
            crc32(text_bytes).alias("text_crc32"),
            array(*(when(F.abs(x) < float("inf"), x) for x in coordinates)).alias(
                "point"
            ),
        ),
        count="count(*)",
        bytes="coalesce(sum(size), 0)",
        **{f"range_{axis}": range_expr for axis, range_expr in enumerate(range_exprs)},
    )
    num_shards = shards or max(1, -(-stats["bytes"] // target_bytes))
    width_exprs = [
        f"coalesce(({range_expr}) / {stats[f'range_{axis}'] or 1.0!r}D, 0)"
        for axis, range_expr in enumerate(range_exprs)
    ]
    bundle_bytes = int(BUNDLE_SIZE_FRACTION * stats["bytes"] / num_shards)
    rows = add_columns(rows, leaves=str(num_shards))
    for level in range((num_shards - 1).bit_length()):
        rows = checkpoint(
            _split_nodes(rows, width_exprs, bundle_bytes, stats["count"], 2**level)
        )
    rows = add_columns(rows, place="struct(key, row_number)")
    id_window = SlicedWindow.sampled(rows, ["shard"], "place", stats["count"])
    return id_window.scan(rows, rank=running_sum("1L")).selectExpr(
        "key.doc_id", "size", "text_crc32", "shard", "rank - 1 AS slot", "key"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``slot`` and ``document`` to a new directory, one Parquet file per ``shard=N``.

    Rows with the same id and text are all written as copies of one representative row.
    """
    joined = lookup_join(
        assignment.select("key", "shard", "slot"), key_distinct_documents(docs), ["key"]
    )
    rows = joined.select("shard", "slot", col("row").alias("document"))
    sorted_rows = rows.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(output_dir)


def _split_nodes(
    rows: DataFrame,
    width_exprs: Sequence[str],
    bundle_bytes: int,
    count: int,
    num_nodes: int,
) -> DataFrame:
    """Split one tree level. Each node is stored as its first ``shard`` and ``leaves`` count."""
    widths = f"array({', '.join(width_exprs)})"
    node_stats = aggregate(
        rows,
        ["shard"],
        node_bytes="sum(size)",
        axis=f"CAST(array_position({widths}, array_max({widths})) - 1 AS INT)",
    )
    with_sort_key = add_columns(
        lookup_join(rows, checkpoint(node_stats), ["shard"], lookup_rows=num_nodes),
        place="struct(struct(point[axis] AS value, key.text_hash) AS copy, key, row_number)",
    )
    window = SlicedWindow.sampled(with_sort_key, ["shard"], "place", count)
    cumulative = window.scan(
        with_sort_key, upto=running_sum("size"), before=previous_non_null("place.copy")
    )
    cumulative = window.scan(
        cumulative,
        copies_start=running_max("IF(before <=> place.copy, NULL, upto - size)"),
    )
    bundle_size = f"greatest({bundle_bytes} DIV size, 1) * size"
    bundle_start = f"upto - size - (upto - size - copies_start) % ({bundle_size})"
    left_leaves = "CAST(leaves DIV 2 AS INT)"
    in_right_child = (
        f"{bundle_start} + size / 2 >= node_bytes * ({left_leaves} / leaves)"
    )
    child_columns = {
        "shard": expr(f"IF({in_right_child}, shard + {left_leaves}, shard)"),
        "leaves": expr(f"IF({in_right_child}, leaves - {left_leaves}, {left_leaves})"),
    }
    return cumulative.withColumns(child_columns).select(*rows.columns)
