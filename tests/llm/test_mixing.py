"""Tests that mix targets match iterative redistribution and that cube sampling is balanced and unbiased."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rowrelay.llm import cube, mixing, queries
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    read_input_rows,
    split_words,
)
from tests.support.datasets import assert_same_rows, group_rows_by, collect_rows


def compute_source_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    return sizes


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in allocations
            if allocations[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_balanced(plan, rows):
    sizes = compute_source_sizes(rows)
    targets = compute_expected_targets(sizes)
    plan_by_source = group_rows_by(plan, lambda row: row["source"])
    assert plan_by_source.keys() == sizes.keys()
    for source, source_rows in plan_by_source.items():
        assert (
            sum(row["size"] for row in source_rows)
            == source_rows[0]["source_size"]
            == sizes[source]
        )
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        deviation = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert deviation <= max(row["size"] for row in source_rows) / 2 + 1e-6
        epochs = targets[source] / (sizes[source] or 1)
        assert (
            abs(sum(row["copies"] for row in source_rows) - epochs * len(source_rows))
            < 2
        )
        assert all(
            abs(row["copies"] - epochs) < 1 and row["copies"] <= 2
            for row in source_rows
        )


def test_query_balances_sources_in_sample_data(spark, sample):
    plan = collect_rows(queries.source_mix(spark, sample.folder))
    assert_balanced(plan, read_input_rows(sample.folder, "documents"))


def test_edge_case_documents_are_sampled_according_to_plan(spark):
    rows = [
        *make_edge_case_documents(),
        {"doc_id": 77, "text": " ", "source": "wordless"},
    ]
    docs_df = documents(spark, rows)
    plan = collect_rows(mixing.plan_mix(docs_df, queries.training_mix_config()))
    assert_balanced(plan, rows)
    sampled_df = mixing.sample_mix(docs_df, queries.training_mix_config())
    assert sampled_df.columns == docs_df.columns
    plan_by_source = group_rows_by(plan, lambda row: row["source"])
    expected = {
        source: sum(row["taken"] for row in source_rows)
        for source, source_rows in plan_by_source.items()
    }
    assert compute_source_sizes(collect_rows(sampled_df)) == Counter(expected)


def test_skewed_source_plan_is_balanced_and_independent_of_partitioning(spark):
    lengths = np.random.default_rng(0).lognormal(3, 1, 600).astype(int)
    rows = [
        {
            "doc_id": doc_id,
            "text": "w " * length,
            "source": "hot" if doc_id % 3 else "cold",
        }
        for doc_id, length in enumerate(lengths.tolist())
    ]
    docs_df = documents(spark, rows)
    config = replace(queries.training_mix_config(), block_rows=16)
    plan = collect_rows(mixing.plan_mix(docs_df, config))
    assert_balanced(plan, rows)
    assert_same_rows(
        collect_rows(mixing.plan_mix(docs_df.repartition(3, "text"), config)), plan
    )


def test_samples_nothing_without_positive_weight_or_documents(spark):
    config = mixing.MixConfig(expr("CASE source WHEN 'b' THEN 1 WHEN 'B' THEN -1 END"))
    sampled_df = mixing.sample_mix(documents(spark, make_edge_case_documents()), config)
    assert {row["source"] for row in collect_rows(sampled_df)} == {"b"}
    assert mixing.sample_mix(documents(spark, []), config).isEmpty()


@pytest.mark.parametrize(
    "sizes", [[5] * 9, [100, *[5] * 8], [0, 0, 1, 2, 3, 50, 50, 400, 9000]]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probabilities = np.array(sizes, float), np.linspace(0.1, 0.9, 9)
    rng = np.random.default_rng(1)
    outcomes = np.array(
        [cube.run_flight_phase(sizes, probabilities, rng) for _ in range(2_000)]
    )
    assert cube.is_fractional(outcomes).sum(1).max() <= 2
    assert np.allclose(outcomes @ sizes, probabilities @ sizes) and np.allclose(
        outcomes.sum(1), probabilities.sum()
    )
    assert np.abs(outcomes.mean(0) - probabilities).max() < 0.04
