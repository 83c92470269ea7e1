"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the input table directory. All
but the last preserve the document schema. Results are checkpointed to Parquet between stages,
so losing an executor recomputes at most part of one stage.

The first stage drops null, empty and short texts, and the second drops duplicate rows. Nulls in
other columns and any extra columns are passed through. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from rowrelay.llm import mixing, packing, quality, queries, secret_scan, simhash
from rowrelay.sources.scratch import create_scratch_dir
from rowrelay.sources.tables import Inputs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    return quality.filter_by_quality(docs, queries.train_quality_rules(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, queries.TEXT_DEDUP_CONFIG)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars``."""
    return secret_scan.redact(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target."""
    return mixing.sample_mix(docs, queries.training_mix_config())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks, each with a checksum and a position in a sequence."""
    return packing.pack_documents(docs, queries.training_packing_config()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, using the shared checkpoint directory."""
    checkpoint_dir = create_scratch_dir(spark, "corpus")
    df = Inputs(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        df = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return df
