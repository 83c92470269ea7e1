"""Shared helpers for corpus operators: word counts, document keys and text UDFs."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("key")


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def key_distinct_documents(docs: DataFrame) -> DataFrame:
    """Like ``key_documents``, but deduplicate rows by id and text."""
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return (
        key_documents(docs)
        .withColumn("place", row_number)
        .where("place = 1")
        .drop("place")
    )


def apply_text_udf(
    func: Callable[[bytes], Any], return_type: DataType, column: str = "text"
) -> Column:
    """Apply a function to the UTF-8 bytes of each text using an Arrow UDF.

    Null text is treated as empty, and invalid UTF-8 bytes become replacement characters.
    """
    arrow_type = to_arrow_type(return_type)

    def apply_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters.
    text_udf = arrow_udf(apply_batch, return_type).asNondeterministic()
    return text_udf(make_valid_utf8(text_or_empty(column)).cast("binary"))
