"""Tests that large batches of large messages are parsed completely with bounded memory."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rowrelay.functions import payloads

ROWS_XML = f'<Row id="1" note="{"x" * 80}"/>' * 500


def test_parser_memory_does_not_grow_with_batch_size(spark, monkeypatch):
    captured_udfs = []
    original_arrow_udf = arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda f, return_type: captured_udfs.append(f)
        or original_arrow_udf(f, return_type),
    )
    payloads.parse_payload("payload", "'Row'")

    def measure_peak_memory(num_messages):
        batch = pa.array([f"<Rows>{ROWS_XML}</Rows>"] * num_messages), pa.array(
            ["Row"] * num_messages
        )
        tracemalloc.start()
        try:
            assert sum(map(len, captured_udfs[0](iter([batch])))) == num_messages
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(200) < 1.5 * measure_peak_memory(40)


def test_parsed_payloads_stay_aligned_with_messages_across_batch_slices(spark):
    payload_expr = (
        f"""IF(id % 7 = 0, NULL, '<Rows v="' || id || '">{ROWS_XML}</Rows>')"""
    )
    messages_df = spark.range(100, numPartitions=1).selectExpr(
        "id", f"{payload_expr} AS payload"
    )
    parsed_df = messages_df.withColumn(
        "xml", payloads.parse_payload("payload", "'Row'")
    )
    actual = parsed_df.selectExpr("id", "xml.version", "array_size(xml.rows)").collect()
    assert actual == [
        (n, str(n), 500) if n % 7 else (n, None, None) for n in range(100)
    ]
