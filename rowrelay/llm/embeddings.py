"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors rank a shared set of reference points (pivots) in nearly the same order. Each vector
is represented by its nearest pivots and added to the inverted lists of the first few. Within a
list, vectors that share enough pivots become candidate pairs, which are verified by exact cosine
similarity. There are therefore no false positives, and no cap on the neighbors per vector.

The lists are first prefiltered using a 32-byte sketch, in which each bit records which of two
reference points is nearer. A full vector is shuffled only to the lists where its sketch has a match.

Pivots are random directions, so the probability of finding a pair depends only on its angle. Pivots
sampled from the data would concentrate in large near-duplicate clusters and split them.
A very large label needs more pivots than a vector can be scored against, so it uses composite
pivots: sums of two directions, one from each of two codebooks. The nearest composite pivots are
derived from the nearest directions in each codebook.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rowrelay.functions.types import BIGINT, schema_of
from rowrelay.llm.linking import (
    UnionFind,
    group_by_block_pairs,
    sides,
    with_cluster_roots,
)
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.joins import lookup_join
from rowrelay.sources.scratch import checkpoint

MIN_PIVOTS = 64
MAX_PIVOTS = 16_384

_INVERTED_LIST_KEY = ["label", "length", "pivot"]
_NUM_PIVOT_CODEBOOKS = 4
_SKETCH_BITS = 256
_SKETCH_TILE_ROWS = 32
_MAX_SKETCH_BLOCK_ROWS = 50_000
_MAX_SCORES_PER_BATCH = 1 << 21
_IS_COMPARABLE = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)
_DIGEST_EXPR = "struct(xxhash64(0, label, embedding) AS high, xxhash64(1, label, embedding) AS low)"


@dataclass(frozen=True)
class PivotIndex:
    """Similarity threshold and candidate generation settings for near-duplicate search.

    The defaults give over 95% recall at a cosine similarity of 0.93, and more for closer pairs.
    For a lower ``min_cosine``, increase ``lists`` and check with ``measure_recall``.

    Attributes:
        min_cosine: Minimum cosine similarity for two vectors to be linked.
        pivots: Number of directions per codebook. Chosen by ``sized_for`` by default.
        sets: Number of codebooks. A pivot combines one direction from each.
        nearest: Number of nearest pivots that represent a vector.
        lists: Number of those pivots whose inverted lists the vector is added to.
        min_shared: Minimum number of ``nearest`` pivots that a candidate pair must share.
        sketch_miss: False negative rate of the sketch filter for a pair exactly at ``min_cosine``.
        block_rows: Longer lists are split into blocks of this size and searched by multiple tasks.
    """

    min_cosine: float = 0.93
    pivots: int | None = None
    sets: int = 1
    nearest: int = 16
    lists: int = 6
    min_shared: int = 3
    sketch_miss: float = 1e-6
    block_rows: int = 512
    seed: int = 0

    def sized_for(self, num_vectors: int) -> PivotIndex:
        """Return an index tuned for a label of this size, balancing scoring and comparison cost.

        The cost per vector grows with the square root of the size up to ``MAX_PIVOTS``, and with
        its cube root beyond that. Composite pivots that share a direction are correlated, so they
        need more lists to reach the same recall.
        """
        pivots = max(MIN_PIVOTS, 2 * math.isqrt(num_vectors))
        if pivots <= MAX_PIVOTS:
            return replace(self, pivots=pivots, sets=1)
        lists = _NUM_PIVOT_CODEBOOKS * self.lists
        nearest = _NUM_PIVOT_CODEBOOKS * self.nearest
        pivots = math.ceil(math.cbrt(num_vectors * lists**2 / 2))
        return replace(self, pivots=pivots, sets=2, lists=lists, nearest=nearest)

    @property
    def sketch_radius(self) -> int:
        """Maximum Hamming distance for a sketch match. Each bit differs with probability angle / pi."""
        flip_prob = math.acos(self.min_cosine) / math.pi
        tail_prob = 0.0
        for bits in range(_SKETCH_BITS, 0, -1):
            equal_bits = _SKETCH_BITS - bits
            tail_prob += (
                math.comb(_SKETCH_BITS, bits)
                * flip_prob**bits
                * (1 - flip_prob) ** equal_bits
            )
            if tail_prob >= self.sketch_miss:
                return bits
        return 0


def cluster_near_duplicates(
    vectors: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) by cosine within each label and dimension.

    A row is never linked if its label or vector is null, or if the vector is empty, all zeros or has
    a null or non-finite component. Identical vectors, including duplicate rows, are indexed once but
    count as separate neighbors. Empty input produces an empty result.

    Returns:
        One row per input row, with ``vec_id``, ``n_links`` (the number of directly linked rows),
        ``component_id`` (the minimum id in the connected component, null only if all its ids are
        null) and ``kept`` (whether the row has that id).
    """
    hashed_df = vectors.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"IF({_IS_COMPARABLE}, {_DIGEST_EXPR}, NULL) AS digest",
    )
    nodes = checkpoint(
        aggregate(
            hashed_df.where("digest IS NOT NULL"),
            ["digest"],
            node="min(struct(vec_id IS NULL AS lacks_id, vec_id, digest))",
            label="first(label)",
            embedding="first(embedding)",
            copies="count(*)",
        )
    )
    edges = checkpoint(_search_inverted_lists(nodes, index))
    neighbor_counts = aggregate(edges, ["node"], partners="sum(partners)")
    clusters = (
        with_cluster_roots(nodes.select("digest", "node", "copies"), edges)
        .join(neighbor_counts, "node", "left")
        .selectExpr("digest", "leader", "copies - 1 + coalesce(partners, 0) AS n_links")
    )
    component_expr = "IF(digest IS NULL, vec_id, leader.vec_id)"
    return lookup_join(
        hashed_df.select("vec_id", "digest"), clusters, ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        f"{component_expr} AS component_id",
        f"vec_id <=> {component_expr} AS kept",
    )


def measure_recall(vectors: DataFrame, index: PivotIndex = PivotIndex()) -> float:
    """Return the fraction of true links the index finds. This compares all pairs, so pass a sample."""
    brute_force = replace(
        index, pivots=1, nearest=1, lists=1, min_shared=1, sketch_miss=0
    )
    found_links, true_links = (
        cluster_near_duplicates(vectors, config).agg(F.sum("n_links")).first()[0]
        for config in (index, brute_force)
    )
    return found_links / true_links if true_links else 1.0


def _search_inverted_lists(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Return each linked ``node`` per list, with its neighbor count and local cluster root.

    The neighbor count is in ``partners`` and the root is in ``next``.
    """
    max_label_size = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    if index.pivots is None:
        index = index.sized_for(max_label_size)
    encoded_df = nodes.withColumn(
        "description", _compute_pivots_and_sketch(index)
    ).selectExpr(
        *nodes.drop("digest").columns,
        "description.*",
        "size(embedding) AS length",
        "xxhash64(node) AS node_hash",
    )
    encoded_df = add_columns(
        checkpoint(encoded_df), listed=f"slice(nearest, 1, {index.lists})"
    )
    matched_df = encoded_df.join(
        _find_candidate_lists(encoded_df, index, max_label_size), "node_hash"
    )
    postings = add_columns(
        matched_df, pivot="explode(array_intersect(listed, matching))"
    )
    node_type = nodes.schema["node"].dataType

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, index)

    postings = postings.select(
        *_INVERTED_LIST_KEY, "node", "embedding", "copies", "nearest"
    )
    cells = group_by_block_pairs(postings, _INVERTED_LIST_KEY, index.block_rows)
    return cells.applyInArrow(
        search, schema_of(node=node_type, next=node_type, partners=BIGINT)
    )


def _find_candidate_lists(
    encoded_df: DataFrame, index: PivotIndex, max_label_size: int
) -> DataFrame:
    """Return the pivots whose lists contain a ``matching`` sketch, for each ``node_hash`` with any.

    Splitting a list into blocks replicates its postings, so only unusually long lists are split.
    """
    postings = encoded_df.selectExpr(
        "node_hash AS node", "label", "length", "sketch", "explode(listed) AS pivot"
    )
    radius = index.sketch_radius

    def filter_by_sketch(cell: pa.Table) -> pa.Table:
        return cell.select(["node", "pivot"]).filter(_has_matching_sketch(cell, radius))

    avg_list_size = max_label_size * index.lists // index.pivots**index.sets
    block_rows = max(index.block_rows, min(2 * avg_list_size, _MAX_SKETCH_BLOCK_ROWS))
    cells = group_by_block_pairs(postings, _INVERTED_LIST_KEY, block_rows)
    matches = cells.applyInArrow(filter_by_sketch, schema_of(node=BIGINT, pivot=BIGINT))
    candidate_lists = aggregate(matches, ["node"], matching="collect_set(pivot)")
    return checkpoint(candidate_lists.withColumnRenamed("node", "node_hash"))


def _compute_pivots_and_sketch(index: PivotIndex) -> Column:
    """Compute each embedding's ``nearest`` pivot ids, nearest first, and its ``sketch``."""
    count = min(index.nearest, index.pivots)
    chunk_size = _MAX_SCORES_PER_BATCH // max(index.pivots, count**2, _SKETCH_BITS) + 1

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @cache
        def get_projections(dim: int) -> tuple[np.ndarray, np.ndarray]:
            rng = np.random.default_rng(index.seed)
            codebooks = _l2_normalize(rng.normal(size=(index.sets, index.pivots, dim)))
            points_a, points_b = _l2_normalize(rng.normal(size=(2, _SKETCH_BITS, dim)))
            return codebooks, points_a - points_b

        for vectors in batches:
            dims = pc.list_value_length(vectors).to_numpy()
            nearest = np.empty((len(vectors), count), np.int64)
            sketches = np.empty((len(vectors), _SKETCH_BITS // 8), np.uint8)
            for dim in np.unique(dims):
                rows, (codebooks, hyperplanes) = np.flatnonzero(
                    dims == dim
                ), get_projections(dim)
                for chunk in np.split(rows, range(chunk_size, len(rows), chunk_size)):
                    unit_vectors = _to_unit_vectors(vectors.take(chunk))
                    nearest[chunk] = _nearest_composite_pivots(
                        unit_vectors, codebooks, count
                    )
                    sketches[chunk] = np.packbits(
                        unit_vectors @ hyperplanes.T > 0, axis=1
                    )
            fields = [
                _matrix_to_list_array(nearest),
                _matrix_to_list_array(sketches.view(np.int64)),
            ]
            yield pa.StructArray.from_arrays(fields, ["nearest", "sketch"])

    return arrow_udf(encode_batches, "nearest array<bigint>, sketch array<bigint>")(
        "embedding"
    )


def _nearest_composite_pivots(
    unit_vectors: np.ndarray, codebooks: np.ndarray, count: int
) -> np.ndarray:
    """Return the ids of each vector's top-scoring pivots, each a sum of one entry per codebook."""
    num_rows = len(unit_vectors)
    pivot_ids = np.zeros((num_rows, 1), np.int64)
    scores = np.zeros((num_rows, 1))
    for codebook in codebooks:
        codes, code_scores = _top_k(unit_vectors @ codebook.T, count)
        pivot_ids = (pivot_ids[:, :, None] * len(codebook) + codes[:, None]).reshape(
            num_rows, -1
        )
        best, scores = _top_k(
            (scores[:, :, None] + code_scores[:, None]).reshape(num_rows, -1), count
        )
        pivot_ids = np.take_along_axis(pivot_ids, best, 1)
    return pivot_ids


def _top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top scores, in descending order."""
    indices = np.argpartition(-scores, count - 1)[:, :count]
    indices = np.take_along_axis(
        indices, np.argsort(-np.take_along_axis(scores, indices, 1)), 1
    )
    return indices, np.take_along_axis(scores, indices, 1)


def _has_matching_sketch(cell: pa.Table, radius: int) -> np.ndarray:
    """Flag rows within Hamming distance ``radius`` of another row on the cell's opposite side."""
    left, right = sides(cell)
    sketches = _list_array_to_matrix(cell["sketch"]).view(np.uint64)
    right_words = sketches[right].T.copy()
    has_match = np.zeros(len(cell), bool)
    for tile in np.split(left, range(_SKETCH_TILE_ROWS, len(left), _SKETCH_TILE_ROWS)):
        distances = np.bitwise_count(sketches[tile, :, None] ^ right_words).sum(
            1, dtype=np.uint16
        )
        matches = (distances <= radius) & (tile[:, None] != right)
        has_match[tile] |= matches.any(1)
        has_match[right] |= matches.any(0)
    return has_match


def _search_cell(cell: pa.Table, index: PivotIndex) -> pa.Table:
    left, right = sides(cell)
    nearest = _list_array_to_matrix(cell["nearest"])
    candidates = _count_shared_pivots(nearest[left], nearest[right]) >= index.min_shared
    if left is right:
        candidates = np.triu(candidates, 1)
    # Deduplicate pairs that share several lists by counting them only under the lowest pivot id.
    list_ids = nearest[:, : index.lists]
    pivot = cell["pivot"][0].as_py()
    lower_list_ids = np.where(list_ids < pivot, list_ids, -1)
    candidates &= _count_shared_pivots(lower_list_ids[left], list_ids[right]) == 0

    row_mask = candidates.any(1)
    col_mask = candidates.any(0)
    left = left[row_mask]
    right = right[col_mask]
    unit_vectors = _to_unit_vectors(cell["embedding"])
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= index.min_cosine
    row_idx, col_idx = np.nonzero(candidates[np.ix_(row_mask, col_mask)] & is_similar)
    left, right = left[row_idx], right[col_idx]

    copies = cell["copies"].to_numpy()
    neighbor_counts = np.zeros(len(cell), np.int64)
    np.add.at(neighbor_counts, left, copies[right])
    np.add.at(neighbor_counts, right, copies[left])
    union_find = UnionFind(len(cell))
    union_find.link(left, right)
    linked_idx = np.flatnonzero(neighbor_counts)
    nodes = cell["node"]
    return pa.table(
        {
            "node": nodes.take(linked_idx),
            "next": nodes.take(union_find.root[linked_idx]),
            "partners": neighbor_counts[linked_idx],
        }
    )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows by summing inverted lists."""
    pivots, pivot_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    pivot_idx = pivot_idx.reshape(-1, left.shape[1])
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[pivot_idx[len(left) :], np.arange(len(right))[:, None]] = 1
    return membership[pivot_idx[: len(left)]].sum(1, dtype=np.uint16)


def _list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _l2_normalize(_list_array_to_matrix(vectors).astype(np.float64))


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first so that squaring cannot overflow."""
    rows = rows / np.abs(rows).max(-1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=-1, keepdims=True)
