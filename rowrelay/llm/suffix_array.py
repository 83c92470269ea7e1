"""Suffix array construction and shared-substring detection for token streams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied, by the rank of their second half.
    """
    size = len(tokens)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    keys, prefix_length = tokens, 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied][sort_order], keys[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied + 1, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        starts = suffix_array[tied]
        keys = (
            rank[starts] * (size + 1) + rank[np.minimum(starts + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def compute_stream_support(
    streams: Sequence[np.ndarray],
    min_length: int,
    lower_bounds: Sequence[np.ndarray] = (),
) -> list[np.ndarray]:
    """Return, for each token, the maximum number of streams sharing a substring that covers it.

    Only substrings of at least ``min_length`` tokens count. Tokens must be non-negative integers.
    The streams are concatenated, each terminated by a unique sentinel, so suffixes with a long
    common prefix are adjacent in the suffix array.

    If the streams are a subset of a larger collection, ``lower_bounds`` gives, for each stream and
    position, how many streams in that collection are known to contain the ``min_length`` tokens
    starting there.
    """
    terminated = [np.append(stream, -1 - index) for index, stream in enumerate(streams)]
    tokens = np.concatenate(terminated)
    sizes = list(map(len, terminated))
    suffix_array = build_suffix_array(tokens)
    padded = np.pad(tokens, (0, min_length))
    is_boundary = np.zeros(len(tokens), bool)
    for offset in range(min_length):
        tokens_at_offset = padded[suffix_array + offset]
        is_boundary[1:] |= tokens_at_offset[1:] != tokens_at_offset[:-1]
    interval_ids = np.cumsum(is_boundary)
    stream_ids = np.repeat(np.arange(len(streams)), sizes)[suffix_array]
    interval_stream_pairs = np.sort(interval_ids * len(streams) + stream_ids)
    distinct_pairs = interval_stream_pairs[
        np.diff(interval_stream_pairs, prepend=-1) > 0
    ]
    window_support = np.empty(len(tokens), np.int64)
    window_support[suffix_array] = np.bincount(distinct_pairs // len(streams))[
        interval_ids
    ]
    for start, known_counts in zip(np.cumsum([0, *sizes]), lower_bounds, strict=False):
        local_counts = window_support[start : start + len(known_counts)]
        np.maximum(local_counts, known_counts, out=local_counts)
    support = window_support.copy()
    for shift in range(1, min_length):
        np.maximum(support[shift:], window_support[:-shift], out=support[shift:])
    return [part[:-1] for part in np.split(support, np.cumsum(sizes)[:-1])]
