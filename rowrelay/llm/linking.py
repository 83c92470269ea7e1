"""Shared helpers for near-duplicate detection: blocked pairwise comparison and clustering.

A cluster of near duplicates has an edge between almost every pair of its members. Instead of
returning all of them, each task reduces its edges to a spanning forest with at most one per row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.graph import connected_components
from rowrelay.operators.joins import lookup_join
from rowrelay.sources.scratch import checkpoint_with_count


def group_by_block_pairs(
    df: DataFrame, group_cols: Sequence[str], block_rows: int
) -> GroupedData:
    """Group rows into block pairs, so that any two rows of a group are compared exactly once.

    A group larger than ``block_rows`` is split into blocks by the hash of its unique ``node``. Each
    block is paired with itself and every other block. Use ``sides`` to split a block pair.
    """
    block_counts = aggregate(
        df, group_cols, blocks=f"(count(*) - 1) DIV {block_rows} + 1"
    )
    large_groups, num_large_groups = checkpoint_with_count(
        block_counts.where("blocks > 1")
    )
    df = lookup_join(
        df, large_groups, group_cols, "left", lookup_rows=num_large_groups
    ).fillna(1, ["blocks"])
    df = add_columns(df, block="pmod(xxhash64(node), blocks)")
    df = add_columns(df, partner="explode(sequence(0, blocks - 1))")
    block_pairs = add_columns(
        df, left_block="least(block, partner)", right_block="greatest(block, partner)"
    )
    return block_pairs.drop("blocks", "partner").groupBy(
        *group_cols, "left_block", "right_block"
    )


def sides(block_pair: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices to compare (the same array for a self-paired block)."""
    block_ids = block_pair["block"].to_numpy()
    left_block = block_pair["left_block"][0].as_py()
    right_block = block_pair["right_block"][0].as_py()
    left = np.flatnonzero(block_ids == left_block)
    return left, (
        left if left_block == right_block else np.flatnonzero(block_ids == right_block)
    )


class UnionFind:
    """Disjoint sets of a block pair's row indices. ``root`` holds the smallest index in each set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[is_disjoint]]
            right = self.root[right[is_disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents


def with_cluster_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``, the smallest node connected to each ``node`` by edges (``node``, ``next``)."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return add_columns(joined, leader="coalesce(component, node)").drop("component")
