"""Token window counts keyed by 64-bit hash, mergeable across separately processed streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Base-2 logarithm of the Bloom filter's size in bits. Bits are packed into 64-bit words.
_BLOOM_FILTER_LOG2_SIZE = 20


def compute_window_hashes(
    streams: Sequence[np.ndarray], vocabulary: Iterable[bytes], window_size: int
) -> list[np.ndarray]:
    """Hash every sliding window of ``window_size`` tokens in each stream of vocabulary indices."""
    token_hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)
    padded = np.pad(token_hashes[np.concatenate(streams)], (0, window_size))
    hashes = np.zeros(len(padded) - window_size, np.uint64)
    for offset in range(window_size):
        hashes += padded[offset : offset - window_size]
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
    parts = np.split(hashes, np.cumsum(list(map(len, streams)))[:-1])
    return [part[: max(len(part) - window_size + 1, 0)] for part in parts]


class BloomFilter(NamedTuple):
    """A fixed-size set of hashes with no false negatives. False positives increase as it fills."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> BloomFilter:
        bits = np.zeros(1 << _BLOOM_FILTER_LOG2_SIZE, bool)
        bits[hashes >> 64 - _BLOOM_FILTER_LOG2_SIZE] = True
        return cls(bits)

    @classmethod
    def of_words(cls, indices: np.ndarray, words: np.ndarray) -> BloomFilter:
        all_words = np.zeros((1 << _BLOOM_FILTER_LOG2_SIZE) // 64, "<i8")
        all_words[indices] = words
        return cls(np.unpackbits(all_words.view(np.uint8)).view(bool))

    @classmethod
    def unpacked(cls, packed: bytes) -> BloomFilter:
        return cls(
            np.unpackbits(np.frombuffer(zstandard.decompress(packed), np.uint8)).view(
                bool
            )
        )

    def packed(self) -> bytes:
        return zstandard.compress(np.packbits(self.bits).tobytes())

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of nonzero words. Merge filters by ORing their words."""
        all_words = np.packbits(self.bits).view("<i8")
        indices = np.flatnonzero(all_words)
        return indices, all_words[indices]

    def passed(self, hashes: np.ndarray) -> np.ndarray:
        return hashes[self.bits[hashes >> 64 - _BLOOM_FILTER_LOG2_SIZE]]


class WindowCounts(NamedTuple):
    """Distinct hashes in ascending order, each with the number of streams that contain it."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, streams: Sequence[np.ndarray], is_counted: Sequence[bool]
    ) -> WindowCounts:
        """Collect the hashes of all streams, counting each once per ``is_counted`` stream."""
        distinct_per_stream = [
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            for hashes in map(np.sort, streams)
        ]
        all_hashes = np.concatenate(distinct_per_stream)
        hashes, counts = np.unique(all_hashes, return_counts=True)
        uncounted = all_hashes[
            ~np.repeat(is_counted, list(map(len, distinct_per_stream)))
        ]
        np.subtract.at(counts, np.searchsorted(hashes, uncounted), 1)
        return cls(hashes, counts)

    @classmethod
    def total(cls, partial_counts: Sequence[WindowCounts]) -> WindowCounts:
        hashes, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        distinct_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(distinct_hashes, np.bincount(inverse, counts).astype(np.int64))

    @classmethod
    def unpacked(cls, packed: bytes) -> WindowCounts:
        byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
            16, -1
        )
        deltas, counts = byte_planes.T.copy().view("<u8").T
        return cls(np.cumsum(deltas), counts.astype(np.int64))

    def packed(self) -> bytes:
        """Serialize hash deltas and counts, byte-shuffled so their leading zeros compress well."""
        deltas = np.diff(self.hashes, prepend=np.uint64(0))
        pairs = np.column_stack([deltas.astype("<u8"), self.counts.astype("<u8")])
        return zstandard.compress(pairs.view(np.uint8).T.tobytes())

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count for each hash, or 0 if the hash is absent."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.counts[indices], 0)

    def take(self, indexer: np.ndarray | slice) -> WindowCounts:
        return WindowCounts(self.hashes[indexer], self.counts[indexer])

    def split(self, num_partitions: int) -> Iterator[tuple[int, WindowCounts]]:
        """Split the hash space into equal ranges and yield each non-empty partition with its id."""
        partition_ids, starts = np.unique(
            (self.hashes >> 32) * num_partitions >> 32, return_index=True
        )
        for partition_id, start, end in zip(
            partition_ids.tolist(), starts, [*starts[1:], None], strict=False
        ):
            yield partition_id, self.take(slice(start, end))
