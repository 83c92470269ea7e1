"""Pack tokenized documents into training sequences with minimal padding.

A document is split only if it is longer than a sequence. The chunks are hash-partitioned into pools
of a few thousand, regardless of source or length, and each pool is packed by minimum bin slack.
Texts are tokenized once, and their token ids are shuffled once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowrelay.functions.types import BIGINT, BINARY, schema_of
from rowrelay.llm.bin_slack import pack_bins
from rowrelay.llm.documents import text_or_empty
from rowrelay.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, pack_token_ids
from rowrelay.operators.frames import aggregate, add_columns

_CHUNK_SCHEMA = schema_of(
    doc_id=BIGINT, start=BIGINT, length=BIGINT, ids=BINARY, doc_tokens=BIGINT
)
_PLACEMENT_SCHEMA = schema_of(sequence_id=BIGINT, offset=BIGINT)
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Tokenization and sequence packing settings.

    Attributes:
        vocabulary: Path to a ``tokenizers`` file.
        end_id: End-of-sequence (EOS) token id appended to every document.
        sequence_tokens: Maximum number of tokens per sequence.
        pool_bytes: Approximate bytes of text per pool. Each pool ends with one partial sequence.
    """

    vocabulary: str
    end_id: int
    sequence_tokens: int = 4096
    pool_bytes: int = 8 << 20


def pack_documents(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Tokenize the documents and assign every token of every row to exactly one sequence.

    A null or empty text produces only the EOS token. Duplicate rows, such as those from mixing, are
    each packed, and null ids are preserved. An empty input produces an empty result.

    Returns:
        One row per chunk: ``doc_id``, ``start`` in the document, ``length``, ``ids`` (binary, see
        ``tokens.TOKEN_ID_DTYPE``), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
        Sequence ids are unique but not consecutive.
    """
    total_bytes = F.sum(
        octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES
    )
    num_pools = (docs.agg(total_bytes).first()[0] or 0) // config.pool_bytes + 1
    chunks = add_columns(
        _tokenize_and_chunk(docs, config), draw="xxhash64(row_hash, repeat, start)"
    )
    pooled = add_columns(chunks, pool=f"int(pmod(draw, {num_pools}))").drop(
        "row_hash", "repeat"
    )
    # Partition by pool id, as hash partitioning would give some tasks several times the average load.
    num_partitions = min(
        num_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pooled = pooled.repartitionById(num_partitions, "pool")

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _place(pool, num_pools, config.sequence_tokens)

    return pooled.groupBy("pool").applyInArrow(
        pack_pool, StructType([*_CHUNK_SCHEMA, *_PLACEMENT_SCHEMA])
    )


def assemble_sequences(
    chunks: DataFrame, sequence_tokens: int, pad_id: int
) -> DataFrame:
    """Concatenate packed chunks into sequences with padded ``ids``, ``doc_ids`` and ``offsets``."""
    sequences = aggregate(
        chunks,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
        n_tokens="sum(length)",
    )
    concat_ids_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    pad_hex = pack_token_ids([pad_id]).hex()
    return sequences.selectExpr(
        "sequence_id",
        f"rpad({concat_ids_expr}, {sequence_tokens * TOKEN_ID_DTYPE.itemsize}, X'{pad_hex}') AS ids",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _tokenize_and_chunk(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Tokenize into chunks that fit a sequence. ``repeat`` salts duplicate rows across pools."""
    tokenizer_json = Path(config.vocabulary).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    schema = StructType([*_CHUNK_SCHEMA, *schema_of(row_hash=BIGINT, repeat=BIGINT)])
    row_type = pa.struct(to_arrow_schema(schema))
    eos_bytes = pack_token_ids([config.end_id])
    bytes_per_token = TOKEN_ID_DTYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        seen_counts = Counter()
        for batch in chain.from_iterable(map(_split_batch, batches)):
            chunks = []
            rows = batch.drop_columns("text").to_pylist()
            encoded = _get_cached_encoder(tokenizer_broadcast).encode(batch["text"])
            for row, text_ids in zip(rows, encoded, strict=True):
                doc_id = row["doc_id"]
                row_hash = row["row_hash"]
                ids = text_ids + eos_bytes
                salt = (
                    (partition_id << 32) + seen_counts[row_hash]
                    if row_hash in seen_counts
                    else 0
                )
                seen_counts[row_hash] += 1
                num_tokens = len(ids) // bytes_per_token
                for start in range(0, num_tokens, config.sequence_tokens):
                    length = min(config.sequence_tokens, num_tokens - start)
                    chunk = ids[
                        start * bytes_per_token : (start + length) * bytes_per_token
                    ]
                    chunks.append(
                        (doc_id, start, length, chunk, num_tokens, row_hash, salt)
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(chunks, row_type))

    return docs.select(
        col("doc_id").cast("long"),
        xxhash64("doc_id", "text").alias("row_hash"),
        make_valid_utf8(text_or_empty()).alias("text"),
    ).mapInArrow(tokenize_batches, schema)


def _get_cached_encoder(tokenizer_broadcast: Broadcast) -> TextEncoder:
    """Cache the encoder in the broadcast value, so a worker reuses its word cache across tasks."""
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = TextEncoder(
            tokenizer_broadcast.value["definition"]
        )
    return tokenizer_broadcast.value["encoder"]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``_BATCH_BYTES`` of text, to bound memory use during tokenization."""
    end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
    _, starts = np.unique(end_offsets // _BATCH_BYTES, return_index=True)
    for start, stop in pairwise([*starts.tolist(), len(batch)]):
        yield batch[start:stop]


def _place(pool: pa.Table, num_pools: int, capacity: int) -> pa.Table:
    lengths = pool["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row_idx in np.argsort(pool["draw"].to_numpy(), kind="stable").tolist():
        rows_by_length[lengths[row_idx]].append(row_idx)
    bin_ids, offsets = np.empty((2, len(pool)), np.int64)
    for bin_id, bin_lengths in enumerate(pack_bins(lengths, capacity)):
        offset = 0
        for length in bin_lengths:
            row_idx = rows_by_length[length].pop()
            bin_ids[row_idx], offsets[row_idx] = bin_id, offset
            offset += length
    packed = pool.select(_CHUNK_SCHEMA.names)
    packed = packed.append_column(
        "sequence_id", [bin_ids * num_pools + pool["pool"][0].as_py()]
    )
    return packed.append_column("offset", [offsets])
