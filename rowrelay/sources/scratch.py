"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from rowrelay.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rowrelay-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary directory that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).new_temporary_folder(prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [
        expr(f"{agg_expr} AS `{name}`") for name, agg_expr in aggregates.items()
    ]
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(rows, count="count(*)")
    return checkpointed_df, metrics["count"]
