"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

Distinct fingerprints are compared exactly, one pair of tiles at a time, using XOR and popcount.
Tiles are sorted by popcount. The difference between two popcounts is a lower bound on the Hamming
distance, so tile pairs whose popcounts differ by more than the radius are skipped.

A large corpus is first bucketed by blocking keys that preserve every match, which keeps the number
of comparisons per fingerprint constant as the corpus grows. Texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from rowrelay.functions.types import BIGINT, schema_of
from rowrelay.llm.documents import document_key, key_distinct_documents, apply_text_udf
from rowrelay.llm.linking import (
    UnionFind,
    group_by_block_pairs,
    sides,
    with_cluster_roots,
)
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.joins import lookup_join
from rowrelay.sources.scratch import checkpoint, checkpoint_with_count

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000
_MAX_MATCHING_FIELDS = 3


@dataclass(frozen=True)
class SimHashConfig:
    """Matching criteria and performance settings. Tile and block sizes never affect the result.

    Attributes:
        shingle_words: Number of words per shingle.
        radius: Maximum Hamming distance, inclusive, at which two fingerprints match.
        tile_rows: Fingerprints per tile side. A tile's comparisons should fit in the CPU cache.
        block_rows: Approximate maximum number of fingerprints on each side of a task's comparison.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_rows: int = 256
    block_rows: int = 16_384

    def __post_init__(self) -> None:
        if not 0 <= self.radius < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"the radius must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )


def near_duplicate_classes(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Label each row with its cluster, a connected component of the near-duplicate graph.

    Null and blank texts have fingerprint zero and are matched like any other text. Duplicate input
    rows are preserved, and empty input produces an empty result.

    Returns:
        ``doc_id``, ``fingerprint`` as 16 hex digits, ``component_id`` (the smallest id in the
        cluster, null only if all ids are null), ``kept`` (whether this is the document with that
        id, with ties broken by text hash) and the document's ``key``.
    """
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=config.shingle_words), BIGINT
    )
    fingerprints = checkpoint(
        docs.select(document_key(), fingerprint_col.alias("print"))
    )
    nodes, count = checkpoint_with_count(
        aggregate(fingerprints, ["print"], node="min(key)")
    )
    roots = with_cluster_roots(
        nodes, _find_duplicate_edges(nodes, count, config)
    ).select("print", "leader")
    return lookup_join(fingerprints, roots, ["print"]).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(print), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return exactly one unmodified row per cluster, even if that row has exact duplicates."""
    kept_keys = (
        near_duplicate_classes(docs, config).where("kept").select("key").distinct()
    )
    return (
        key_distinct_documents(docs).join(kept_keys, "key", "left_semi").select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and every occurrence of a shingle counts. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(width)), strict=False)
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        votes += 2 * bits.sum(0, dtype=np.int32) - len(hashes)
    return int(np.packbits(votes > 0).view("<i8")[0])


def build_blocking_masks(count: int, config: SimHashConfig) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius agree under at least one.

    By the pigeonhole principle, at least ``k`` of ``radius + k`` disjoint bit fields match exactly,
    so each combination of ``k`` fields forms a mask. The fields are just wide enough to split
    ``count`` fingerprints into buckets of half a block each.
    """
    num_buckets = 2 * count / config.block_rows
    if num_buckets <= config.radius + 1:
        return [0]
    bucket_bits = math.ceil(math.log2(num_buckets))
    for num_matching in range(1, _MAX_MATCHING_FIELDS + 1):
        num_fields = config.radius + num_matching
        width = min(
            math.ceil(bucket_bits / num_matching), (FINGERPRINT_BITS - 1) // num_fields
        )
        if width * num_matching >= bucket_bits:
            break
    field_masks = [((1 << width) - 1) << (width * field) for field in range(num_fields)]
    return [sum(subset) for subset in combinations(field_masks, num_matching)]


def _find_duplicate_edges(
    nodes: DataFrame, count: int, config: SimHashConfig
) -> DataFrame:
    masks = ", ".join(f"{mask}L" for mask in build_blocking_masks(count, config))
    bucketed = add_columns(
        add_columns(nodes, mask=f"explode(array({masks}))"), share="print & mask"
    )
    node_type = nodes.schema["node"].dataType

    def find_edges(block_pair: pa.Table) -> pa.Table:
        roots = _compare_tiles(
            block_pair["print"].to_numpy().view(np.uint64), *sides(block_pair), config
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        node_keys = block_pair["node"]
        return pa.table(
            {
                "node": node_keys.take(non_roots),
                "next": node_keys.take(roots[non_roots]),
            }
        )

    block_pairs = group_by_block_pairs(bucketed, ["mask", "share"], config.block_rows)
    return block_pairs.applyInArrow(
        find_edges, schema_of(node=node_type, next=node_type)
    )


def _compare_tiles(
    fingerprints: np.ndarray, left: np.ndarray, right: np.ndarray, config: SimHashConfig
) -> np.ndarray:
    """Union left-right matches and return the lowest index in each fingerprint's component."""
    popcounts = np.bitwise_count(fingerprints).astype(int)

    def split_into_tiles(indices: np.ndarray) -> list[np.ndarray]:
        indices = indices[np.argsort(popcounts[indices], kind="stable")]
        return np.split(indices, range(0, len(indices), config.tile_rows))[1:]

    union_find = UnionFind(len(fingerprints))
    right_tiles = split_into_tiles(right)
    for tile_index, rows in enumerate(split_into_tiles(left)):
        lower = popcounts[rows[0]] - config.radius
        upper = popcounts[rows[-1]] + config.radius
        for columns in right_tiles[tile_index if left is right else 0 :]:
            if popcounts[columns[-1]] < lower or popcounts[columns[0]] > upper:
                continue
            distances = np.bitwise_count(
                fingerprints[rows, None] ^ fingerprints[columns]
            )
            row, column = np.divmod(
                np.flatnonzero(distances <= config.radius), len(columns)
            )
            union_find.link(rows[row], columns[column])
    return union_find.root
