"""Tests for near-duplicate vector search: no false positives, high recall, no matches for invalid vectors."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType

from rowrelay.functions.types import BIGINT, INT, schema_of
from rowrelay.llm import embeddings, queries
from rowrelay.llm.embeddings import PivotIndex
from tests.llm.corpus import (
    find_connected_components,
    min_non_null_id,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support.datasets import assert_same_rows, create_dataframe, collect_rows

VECTORS_SCHEMA = schema_of(vec_id=BIGINT, embedding=ArrayType(FloatType()), label=INT)


def make_vectors_df(spark, rows):
    return with_conflicting_columns(create_dataframe(spark, rows, VECTORS_SCHEMA))


def matrix_to_rows(matrix, label=0):
    vectors = np.asarray(matrix, np.float32).tolist()
    return [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, vector in enumerate(vectors)
    ]


def are_similar(left, right):
    a, b = left["embedding"], right["embedding"]
    if (
        left["label"] is None
        or left["label"] != right["label"]
        or not a
        or len(a) != len(b or [])
    ):
        return False
    a, b = np.array(a, float), np.array(b, float)
    norm_product = math.hypot(*a) * math.hypot(*b)
    return 0 < norm_product < math.inf and a @ b / norm_product >= 0.93


def compute_expected_components(rows):
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if are_similar(rows[a], rows[b])
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    for row, degree, members in zip(
        rows, degrees, find_connected_components(len(rows), edges), strict=True
    ):
        component_id = min_non_null_id(rows[member]["vec_id"] for member in members)
        yield {
            "vec_id": row["vec_id"],
            "n_links": degree,
            "component_id": component_id,
            "kept": row["vec_id"] == component_id,
        }


def make_vectors_at_cosine(base_vectors, cosine, rng):
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=base_vectors.shape)
    orthogonal -= (orthogonal * base_vectors).sum(1, keepdims=True) * base_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * base_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_query_matches_brute_force_on_sample_data(spark, sample):
    actual = collect_rows(queries.near_duplicate_vectors(spark, sample.folder))
    assert_same_rows(
        actual,
        compute_expected_components(read_input_rows(sample.folder, "embeddings")),
    )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [3e38, 1e37],
        [1e-40, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
        [1.0],
    ]
    rows = [
        {"embedding": vector, "label": label}
        for vector in (*invalid_vectors, *valid_vectors)
        for label in (None, None, 1, 1, 2)
    ]
    rows = [row | {"vec_id": -i} for i, row in enumerate(rows)]
    rows += [rows[-1], rows[-2] | {"vec_id": None}, dict.fromkeys(VECTORS_SCHEMA.names)]
    result_df = embeddings.cluster_near_duplicates(make_vectors_df(spark, rows))
    assert_same_rows(collect_rows(result_df), compute_expected_components(rows))


def test_skewed_group_is_searched_in_blocks_without_double_counting_edges(spark):
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=16)
    near_duplicates = centroid + rng.normal(0, 0.03, (90, 16))
    rows = matrix_to_rows(
        [*near_duplicates, *[centroid] * 30, *rng.normal(size=(100, 16))]
    )
    result_df = embeddings.cluster_near_duplicates(
        make_vectors_df(spark, rows), PivotIndex(block_rows=20)
    )
    assert_same_rows(collect_rows(result_df), compute_expected_components(rows))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(600, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    above = make_vectors_at_cosine(base_vectors[:500], 0.9301, rng)
    below = make_vectors_at_cosine(base_vectors[500:], 0.9299, rng)
    vectors_df = make_vectors_df(spark, matrix_to_rows([*base_vectors, *above, *below]))
    largest_index = PivotIndex(pivots=embeddings.MAX_PIVOTS)
    matches = collect_rows(
        embeddings.cluster_near_duplicates(vectors_df, largest_index).where(
            "n_links > 0"
        )
    )
    assert all(row["component_id"] == row["vec_id"] % 600 < 500 for row in matches)
    assert len(matches) >= 0.95 * 1000
    assert embeddings.measure_recall(vectors_df) >= 0.95


@pytest.mark.parametrize("label_size", [10**8, 10**11])
def test_index_for_large_label_bounds_list_size_and_preserves_recall(spark, label_size):
    index = PivotIndex().sized_for(label_size)
    assert label_size * index.lists / index.pivots**index.sets < 3_000
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(500, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    vectors_df = make_vectors_df(
        spark,
        matrix_to_rows(
            [*base_vectors, *make_vectors_at_cosine(base_vectors, 0.9301, rng)]
        ),
    )
    matches = collect_rows(
        embeddings.cluster_near_duplicates(vectors_df, index).where("n_links > 0")
    )
    assert all(
        (row["n_links"], row["component_id"]) == (1, row["vec_id"] % 500)
        for row in matches
    )
    assert len(matches) >= 0.95 * 1000


def test_sketch_radius_is_derived_from_threshold_and_miss_rate():
    hamming_distances = np.random.default_rng(3).binomial(
        256, math.acos(0.93) / math.pi, 1_000_000
    )
    radius = PivotIndex(sketch_miss=0.01).sketch_radius
    assert (
        (hamming_distances > radius).mean()
        < 0.01
        <= (hamming_distances >= radius).mean()
    )
    assert (
        radius < PivotIndex().sketch_radius < PivotIndex(min_cosine=0.8).sketch_radius
    )
    assert PivotIndex(sketch_miss=0).sketch_radius == 256


def test_empty_input_returns_no_clusters(spark):
    assert embeddings.cluster_near_duplicates(make_vectors_df(spark, [])).isEmpty()
