"""Tests for shard size balance, disjoint bounding boxes, contiguous slots, and write round trips."""

from __future__ import annotations

import zlib
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, lit

from rowrelay.llm import queries, sharding
from tests.llm.corpus import documents, make_edge_case_documents, read_input_rows
from tests.support.datasets import (
    assert_same_rows,
    group_rows_by,
    select_fields,
    collect_rows,
)


def compute_shard_bytes(assignments, input_rows):
    encoded = [(row["doc_id"], (row["text"] or "").encode()) for row in input_rows]
    expected = [
        {"doc_id": doc_id, "size": len(data) + 1, "text_crc32": zlib.crc32(data)}
        for doc_id, data in encoded
    ]
    assert_same_rows(
        [select_fields(row, *expected[0]) for row in assignments], expected
    )
    shards = group_rows_by(assignments, lambda row: row["shard"])
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


def test_query_balances_sixteen_shards_and_colocates_duplicates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assignments = collect_rows(queries.shard_assignment(spark, data_dir))
    sizes = compute_shard_bytes(assignments, read_input_rows(data_dir, "documents"))
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )
    for duplicates in group_rows_by(
        assignments, lambda row: (row["size"], row["text_crc32"])
    ).values():
        is_oversized = sum(
            row["size"] for row in duplicates
        ) > sharding.BUNDLE_SIZE_FRACTION * min(sizes.values())
        assert is_oversized or len({row["shard"] for row in duplicates}) == 1


def test_shards_have_target_size_and_disjoint_bounding_boxes(spark):
    grid_df = spark.range(900).selectExpr("id AS doc_id", "string(1000 + id) AS text")
    dimensions = [expr("doc_id % 30 * 1000"), expr("doc_id DIV 30")]
    assignments = collect_rows(
        sharding.assign_shards(grid_df, dimensions, target_bytes=750)
    )
    assert compute_shard_bytes(assignments, collect_rows(grid_df)) == dict.fromkeys(
        range(6), 750
    )
    shards = group_rows_by(assignments, lambda row: row["shard"]).values()
    points = [
        [divmod(row["doc_id"], 30) for row in shard_rows] for shard_rows in shards
    ]
    boxes = [
        [(min(axis), max(axis)) for axis in zip(*shard_points, strict=True)]
        for shard_points in points
    ]
    assert all(high - low <= 20 for box in boxes for low, high in box)
    for box_a, box_b in combinations(boxes, 2):
        assert any(
            a[1] <= b[0] or b[1] <= a[0] for a, b in zip(box_a, box_b, strict=True)
        )


def test_heavily_duplicated_row_is_split_across_shards(spark):
    docs_df = spark.range(600).selectExpr(
        "least(id, 200) AS doc_id", "string(100 + doc_id) AS text"
    )
    assignments = collect_rows(
        sharding.assign_shards(docs_df, [lit(float("nan"))], shards=4)
    )
    assert compute_shard_bytes(assignments, collect_rows(docs_df)) == dict.fromkeys(
        range(4), 600
    )


def test_edge_case_documents_are_written_exactly_once(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_documents())
    assignments_df = sharding.assign_shards(
        docs_df, [sharding.categorical_dimension("lang"), docs_df.n_chars], shards=3
    )
    assert compute_shard_bytes(
        collect_rows(assignments_df), make_edge_case_documents()
    ).keys() <= {0, 1, 2}
    sharding.write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        collect_rows(written_df.select("document.*")), collect_rows(docs_df)
    )


def test_empty_input_yields_no_shards_and_missing_size_raises(spark):
    assert sharding.assign_shards(
        documents(spark, []), [col("n_chars")], shards=2
    ).isEmpty()
    with pytest.raises(ValueError, match="either"):
        sharding.assign_shards(documents(spark, []), [col("n_chars")])
