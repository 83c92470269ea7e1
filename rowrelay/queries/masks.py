"""Queries on update bitmasks, whose column IDs vary by publisher and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrelay.operators import masking
from rowrelay.operators.layouts import Layouts
from rowrelay.queries.common import load_order_log
from rowrelay.sources.tables import Inputs


def mask_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each statement's assigned columns as a bitmask using its publisher's column IDs."""
    inputs = Inputs(spark, data_dir)
    statements = inputs.statements().where("set_columns IS NOT NULL")
    encoded = masking.encode_masks(statements, Layouts.from_catalog(inputs.catalog()))
    return encoded.select("statement_id", "mask", "column_ids")


def mask_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each update's mask into columns, using the layout in effect at its log position."""
    return masking.decode_masks(load_order_log(spark, data_dir))


def mask_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each update's mask into one 0/1 flag per column of the orders table."""
    return masking.pivot_masks(load_order_log(spark, data_dir))


def mask_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each update's mask to replica column IDs so it can be decoded without a layout."""
    return masking.translate_masks(load_order_log(spark, data_dir))


def unmapped_mask_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mask bits that map to no replica column and are therefore silently dropped."""
    return masking.find_unmapped_bits(load_order_log(spark, data_dir))
