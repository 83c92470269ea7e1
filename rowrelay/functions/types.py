"""Data type aliases for declaring schemas without an active SparkSession."""

from pyspark.sql import types

BIGINT = types.LongType()
BINARY = types.BinaryType()
BOOLEAN = types.BooleanType()
DATE = types.DateType()
DOUBLE = types.DoubleType()
INT = types.IntegerType()
STRING = types.StringType()
TIMESTAMP_NTZ = types.TimestampNTZType()


def schema_of(**columns: types.DataType) -> types.StructType:
    return types.StructType(
        [types.StructField(name, data_type) for name, data_type in columns.items()]
    )
