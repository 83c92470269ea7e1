"""Tests that sequence packing preserves every document's token IDs and fills bins as fully as possible."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import accumulate, batched, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowrelay.llm import bin_slack, packing, queries, tokens
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_documents,
    read_input_rows,
)
from tests.support.datasets import group_rows_by, collect_rows

pytestmark = pytest.mark.usefixtures("vocabularies")


def encode_with_reference_tokenizer(texts, vocabulary="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_packed(chunks, rows, sequence_length):
    """Assert that the chunks are a valid packing of the documents and return the padding ratio."""
    expected = Counter(
        (
            row["doc_id"],
            start,
            len(ids),
            zlib.crc32(np.array(ids[start : start + sequence_length], "<u4")),
        )
        for row, text_ids in zip(
            rows,
            encode_with_reference_tokenizer(row["text"] for row in rows),
            strict=True,
        )
        for ids in [[*text_ids, 2]]
        for start in range(0, len(ids), sequence_length)
    )
    actual = Counter(
        (c["doc_id"], c["start"], c["doc_tokens"], c["ids_crc32"]) for c in chunks
    )
    assert actual == expected
    sequences = group_rows_by(
        sorted(chunks, key=lambda c: c["offset"]), lambda c: c["sequence_id"]
    )
    for sequence_chunks in sequences.values():
        *offsets, total = accumulate(
            (chunk["length"] for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk["offset"] for chunk in sequence_chunks
        ] == offsets and total <= sequence_length
    return 1 - sum(chunk["length"] for chunk in chunks) / (
        sequence_length * len(sequences)
    )


def collect_with_checksums(chunks_df):
    return [
        chunk | {"ids_crc32": zlib.crc32(chunk["ids"])}
        for chunk in collect_rows(chunks_df)
    ]


def test_query_packs_sample_data_with_minimal_padding(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    chunks = collect_rows(queries.packed_pieces(spark, data_dir))
    assert assert_packed(chunks, read_input_rows(data_dir, "documents"), 4096) < 0.01


def test_edge_case_documents_round_trip_through_assembled_sequences(spark):
    config = replace(
        queries.training_packing_config(), sequence_tokens=256, pool_bytes=100_000
    )
    packed_df = packing.pack_documents(
        documents(spark, make_edge_case_documents()), config
    )
    chunks = collect_with_checksums(packed_df)
    assert_packed(chunks, make_edge_case_documents(), 256)
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(packing.assemble_sequences(packed_df, 256, 7))
    }
    for chunk in chunks:
        assert sequences[chunk["sequence_id"]]["ids"].startswith(
            chunk["ids"], 4 * chunk["offset"]
        )
    for row in sequences.values():
        padding = np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :]
        assert padding.tolist() == [7] * (256 - row["n_tokens"])


def test_duplicate_rows_are_distributed_across_pools(spark):
    rows = make_documents(["x" * 36]) * 399
    config = replace(queries.training_packing_config(), pool_bytes=10_000)
    chunks = collect_with_checksums(
        packing.pack_documents(documents(spark, rows), config)
    )
    assert_packed(chunks, rows, 4096)
    assert max(Counter(chunk["sequence_id"] % 4 for chunk in chunks).values()) < 140


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack_documents(
        documents(spark, []), queries.training_packing_config()
    ).isEmpty()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary):
    rng = random.Random(0)
    fragments = [
        *"abZ19 \n\t.,'\x01\x1c\x85 ́Σς😀É",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)]
    texts += [
        f"{chr(code)}a{chr(code)}{chr(code + 1)}?! A{chr(code)}"
        for code in range(0x600)
    ]
    tokenizer_json = Path(tokens.vocabulary_path(vocabulary)).read_text()
    encoder = tokens.TextEncoder(tokenizer_json, cached_words=300)
    encoded = (
        ids for batch in batched(texts, 50) for ids in encoder.encode(pa.array(batch))
    )
    actual = [np.frombuffer(ids, "<u4").tolist() for ids in encoded]
    assert actual == encode_with_reference_tokenizer(texts, vocabulary)


def test_subset_sum_solution_is_optimal():
    rng = random.Random(0)
    for _ in range(300):
        items, capacity = rng.choices(range(1, 14), k=9), rng.randrange(45)
        selected = bin_slack.solve_subset_sum(
            Counter(items), sorted(set(items)), capacity
        )
        subset_sums = {
            sum(subset) for size in range(10) for subset in combinations(items, size)
        }
        assert Counter(selected) <= Counter(items)
        assert sum(selected) == max(total for total in subset_sums if total <= capacity)


def test_fills_bins_where_first_fit_decreasing_leaves_gaps():
    assert list(bin_slack.pack_bins([4, 4, 3, 3, 3, 3], 10)) == [[4, 3, 3], [4, 3, 3]]
