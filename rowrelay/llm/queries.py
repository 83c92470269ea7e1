"""Run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, log1p

from rowrelay.functions.sql import literal_list
from rowrelay.llm import (
    embeddings,
    extraction,
    licenses,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
)
from rowrelay.llm.tokens import vocabulary_path
from rowrelay.sources.tables import Inputs

TEXT_DEDUP_CONFIG = simhash.SimHashConfig(shingle_words=4, radius=4)
VECTOR_DEDUP_CONFIG = embeddings.PivotIndex(min_cosine=0.93)
NUM_SHARDS = 16


def train_quality_rules(docs: DataFrame, data_dir: str) -> quality.QualityRules:
    """Return quality rules with a line model trained on the ``labels`` table in ``data_dir``."""
    labels = Inputs(docs.sparkSession, data_dir).table("labels")
    return quality.QualityRules(quality.fit_line_model(docs, labels))


def training_mix_config() -> mixing.MixConfig:
    """Return a mix of 150% of the corpus words, with cyclic weights 3, 1, 2 and at most 2 epochs."""
    weight = expr("array(3, 1, 2)[CAST(source_rank % 3 AS INT)]")
    return mixing.MixConfig(weight, volume=1.5, max_epochs=2)


def training_packing_config() -> packing.PackingConfig:
    return packing.PackingConfig(
        vocabulary_path("word_bpe_49k.json"), end_id=2, sequence_tokens=4096
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and pass/fail verdict."""
    docs = Inputs(spark, data_dir).table("documents")
    return quality.assess_quality(docs, train_quality_rules(docs, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mixing.plan_mix(
        Inputs(spark, data_dir).table("documents"), training_mix_config()
    ).drop("key")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template."""
    return extraction.extract_main_text(Inputs(spark, data_dir).table("pages"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their terms."""
    return licenses.find_licenses(Inputs(spark, data_dir).table("documents"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    docs = Inputs(spark, data_dir).table("documents")
    return simhash.near_duplicate_classes(docs, TEXT_DEDUP_CONFIG).drop("key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a token id checksum."""
    chunks = packing.pack_documents(
        Inputs(spark, data_dir).table("documents"), training_packing_config()
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, partitioned by language and length."""
    dimensions = [sharding.categorical_dimension("lang"), log1p("n_chars")]
    docs = Inputs(spark, data_dir).table("documents")
    return sharding.assign_shards(docs, dimensions, shards=NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster within its label."""
    vectors = Inputs(spark, data_dir).table("embeddings")
    return embeddings.cluster_near_duplicates(vectors, VECTOR_DEDUP_CONFIG)
