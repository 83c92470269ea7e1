"""Prebuilt jobs and reports for the sales tables.

Each query takes a SparkSession and the input data directory, and returns a DataFrame. Queries that
write tables use a new directory under ``spark.checkpoint.dir`` that exists only for the lifetime of
the application; use ``rowrelay.plans`` and ``rowrelay.streaming`` directly for durable output.

Each ``<name>_sql`` module defines the expected results of ``<name>`` in DuckDB SQL, for the tests.
"""
