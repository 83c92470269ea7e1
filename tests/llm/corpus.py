"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.datasets import SCHEMAS, create_dataframe

DOCUMENTS_SCHEMA = SCHEMAS["documents"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row size place shard slot kept verdict copies stratum print node block words run known"
    " findings length start offset pool part side said host group digest nearest point"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, words_per_line: int = 30) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke lo mi nu pa qui ro sa te vo wé zü".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_documents(texts: list[str | None], **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text} | columns for doc_id, text in enumerate(texts)
    ]


def make_edge_case_documents() -> list[dict]:
    """Return rows with nulls in every column, blank, unusual and very long texts, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "no break spaces\x1cbind É İ ǅ 😀 é \x00 \x01 it's <|endoftext|>",
        "same line\r\nsame line\r\n\n \n \nsame line",
        "a b c " * 40,
        "x" * 20_000,
        generate_text(1, 60_000),
        *[generate_text(2, 120)] * 3,
        *(generate_text(seed, 40 + 9 * seed) for seed in range(3, 30)),
    ]
    rows = [
        row
        | {
            "lang": [None, "en", "de"][row["doc_id"] % 3],
            "source": [None, "", "b", "B", "é"][row["doc_id"] % 5],
            "n_chars": len(row["text"]) if row["text"] and row["doc_id"] % 7 else None,
        }
        for row in make_documents(texts)
    ]
    last_row = rows[-1]
    return [
        *rows,
        last_row,
        last_row,
        last_row | {"text": generate_text(100, 80)},
        last_row | {"doc_id": None, "text": generate_text(101, 80)},
        last_row | {"doc_id": None, "text": generate_text(102, 80)},
        last_row | {"doc_id": -(2**63), "text": generate_text(103, 80)},
        dict.fromkeys(last_row),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a documents DataFrame with extra columns that could collide with operators' internal ones."""
    return with_conflicting_columns(create_dataframe(spark, rows, DOCUMENTS_SCHEMA))


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def find_connected_components(
    count: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each of the ``count`` nodes, indexed by node."""
    components = [{node} for node in range(count)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for member in merged:
                components[member] = merged
    return components


def min_non_null_id(ids) -> int | None:
    return min((value for value in ids if value is not None), default=None)
