"""Mix sources to target weights using balanced sampling.

For a source with a target of 1.4 epochs, every document is included once, and a second time with
probability 0.4. Independent sampling would deviate from the target, especially when a few documents
are very long. The cube method keeps each source's word and document counts at their expected values.

Only keys and sizes are shuffled. Each source is split into blocks that run the flight phase in
parallel. A block leaves at most two documents undecided. These are regrouped into fewer blocks
until a single block remains, which runs the landing phase.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, pmod, struct, xxhash64

from rowrelay.llm import cube
from rowrelay.llm.documents import document_key, key_documents, word_count
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.ordered import (
    SlicedWindow,
    group_total,
    running_max,
    running_sum,
)
from rowrelay.sources.scratch import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    Attributes:
        weight: Source weight, as an expression over ``source``, ``source_size`` (word count) and
            ``source_rank`` (0-based, by code point, nulls last). Null or negative weights become 0.
        volume: Word count of the mix, as a multiple of the corpus word count.
        max_epochs: Cap on each target, as a multiple of the source's word count. The excess is
            redistributed to the other sources by weight.
        seed: Random seed. The same seed gives the same mix regardless of partitioning.
        block_rows: Approximate number of documents per flight-phase block.
    """

    weight: Column
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    block_rows: int = 512

    def __post_init__(self) -> None:
        if self.block_rows < 2 * cube.NUM_BALANCING_CONSTRAINTS:
            raise ValueError(
                "a block must have room for what two blocks leave undecided"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A null ``source`` is a separate source, a null text has zero words, and sources with no words
    are not sampled. Rows with the same id, text and source are sampled together as one document
    with their total size. An empty input produces an empty plan.

    Returns:
        ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (sampled
        words), ``copies``, ``source`` and the document's ``key``.
    """
    doc_sizes = docs.select(
        document_key(), _stratum_key("source"), word_count().alias("size")
    )
    units = checkpoint(aggregate(doc_sizes, ["key", "stratum"], size="sum(size)"))
    sources, metrics = checkpoint_with_metrics(
        aggregate(units, ["stratum"], source_size="sum(size)", documents="count(*)"),
        count="count(*)",
        largest="coalesce(max(documents), 0)",
    )
    targets = _compute_source_targets(sources, metrics["count"], config)
    epochs_expr = "coalesce(try_divide(target, source_size), 0D)"
    undecided = add_columns(
        lookup_join(units, targets, ["stratum"], lookup_rows=metrics["count"]),
        certain=f"floor({epochs_expr})",
        chance=f"{epochs_expr} - floor({epochs_expr})",
        blocks=f"(documents - 1) DIV {config.block_rows} + 1",
    )
    fan_in = config.block_rows // cube.NUM_BALANCING_CONSTRAINTS
    max_blocks = (metrics["largest"] - 1) // config.block_rows + 1
    decided = []
    while max_blocks > 1:
        flight_result = checkpoint(
            _run_flight_phase_by_block(undecided, config.seed, level=len(decided))
        )
        decided.append(flight_result.where("chance IN (0, 1)"))
        undecided = flight_result.where("chance NOT IN (0, 1)").withColumn(
            "blocks", expr(f"(blocks - 1) DIV {fan_in} + 1")
        )
        max_blocks = (max_blocks - 1) // fan_in + 1
    decided.append(
        _run_flight_phase_by_block(undecided, config.seed, level=len(decided))
    )
    return add_columns(
        union_all(decided), copies="certain + CAST(chance AS BIGINT)"
    ).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "stratum.source",
        "key",
    )


def sample_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row as many times as ``plan_mix`` specifies, with its id and columns unchanged."""
    plan = (
        plan_mix(docs, config)
        .where("copies > 0")
        .select("key", _stratum_key("source"), "copies")
    )
    keyed_docs = key_documents(docs).select("*", _stratum_key("row.source"))
    # Use a shuffle hash join built on the narrow plan to avoid sorting the texts.
    sampled = lookup_join(keyed_docs, plan.hint("shuffle_hash"), ["key", "stratum"])
    return sampled.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def _stratum_key(source_col: str) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col(source_col).alias("source")).alias("stratum")


def _compute_source_targets(
    sources: DataFrame, count: int, config: MixConfig
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a shared level, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that exactly the preceding
    sources are capped gives a lower bound on the level, which is exact at the first uncapped source.
    """

    def build_window(df: DataFrame, order_col: str) -> SlicedWindow:
        return SlicedWindow.sampled(df, ["corpus"], order_col, count)

    sources = add_columns(
        sources,
        corpus="documents > 0",
        source="stratum.source",
        name="struct(stratum.source IS NULL AS is_null, stratum.source)",
    )
    ranked = build_window(sources, "name").scan(sources, place=running_sum("1"))
    weighted = add_columns(ranked, source_rank="place - 1").select(
        "stratum",
        "corpus",
        "name",
        "documents",
        "source_size",
        greatest(config.weight.cast("double"), lit(0.0)).alias("weight"),
        (col("source_size") * float(config.max_epochs)).alias("cap"),
    )
    weighted = add_columns(
        weighted,
        headroom="struct(weight = 0 AS is_out, try_divide(cap, weight) AS level, name)",
    )
    headroom_window = build_window(weighted, "headroom")
    with_totals = headroom_window.scan(
        weighted,
        caps=running_sum("cap"),
        weights=running_sum("weight"),
        all_weights=group_total("weight"),
        all_words=group_total("source_size"),
    )
    remaining_words_expr = f"{float(config.volume)}D * all_words - (caps - cap)"
    lower_bound_expr = (
        f"try_divide({remaining_words_expr}, all_weights - (weights - weight))"
    )
    return headroom_window.scan(
        with_totals, level=running_max(lower_bound_expr)
    ).selectExpr(
        "stratum",
        "documents",
        "source_size",
        "least(cap, weight * coalesce(level, 0)) AS target",
    )


def _run_flight_phase_by_block(units: DataFrame, seed: int, level: int) -> DataFrame:
    sample_hash = xxhash64("key", "stratum", lit(seed), lit(level))
    with_blocks = units.withColumns(
        {"draw": sample_hash, "block": pmod(sample_hash, "blocks")}
    )
    return with_blocks.groupBy("stratum", "block").applyInArrow(
        _run_block_flight_phase, with_blocks.schema
    )


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by("draw")
    sizes = block["size"].to_numpy().astype(float)
    rng = np.random.default_rng(abs(block["draw"][0].as_py()))
    inclusion_probs = cube.run_flight_phase(sizes, block["chance"].to_numpy(), rng)
    if block["blocks"][0].as_py() == 1:
        inclusion_probs = cube.run_landing_phase(sizes, inclusion_probs)
    return block.set_column(
        block.column_names.index("chance"), block.field("chance"), [inclusion_probs]
    )
