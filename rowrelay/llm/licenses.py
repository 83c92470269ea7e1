"""Detect license notices and license texts in documents, using only Spark SQL.

A notice is a tiny part of its document, so whole-document similarity would miss it. Documents are
therefore split into short overlapping windows of word shingles, and templates into chunks that fit
in a window at any offset. MinHash LSH on the windows retrieves candidate templates with a similar
chunk, and each candidate is verified by the exact containment of its shingles in the document.

The band index is broadcast, as its size depends only on the templates. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowrelay.functions.sql import literal_list
from rowrelay.llm.documents import document_key
from rowrelay.llm.license_templates import LICENSES, License
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.joins import lookup_join
from rowrelay.sources.scratch import checkpoint_with_count

_WORDS_EXPR = r"array_remove(split(lower(text), r'[^\p{L}\p{N}]+'), '')"


@dataclass(frozen=True)
class LicenseScanConfig:
    """Match threshold and MinHash LSH settings for license detection.

    Attributes:
        shingle_words: Number of words per shingle, which is also the minimum template length.
        min_containment: Minimum fraction of a template's distinct shingles found in a document.
        window: Number of shingles per window.
        stride: Number of shingles between the starts of consecutive windows.
        band_rows: Number of MinHash values per band.
        max_miss: Maximum probability that a chunk quoted verbatim collides in no band. A template
            is missed only if all of its verbatim chunks are missed.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    window: int = 6
    stride: int = 3
    band_rows: int = 2
    max_miss: float = 1e-4

    def __post_init__(self) -> None:
        if not 1 <= self.stride < self.window:
            raise ValueError("windows must advance and overlap")

    @property
    def piece(self) -> int:
        """Chunk length: the most consecutive shingles guaranteed to fit within one window."""
        return self.window - self.stride + 1

    def bands_for(self, num_shingles: int) -> int:
        """Return the number of bands a chunk of distinct shingles needs to meet ``max_miss``.

        Its Jaccard similarity ``j`` to a window containing it is at least ``num_shingles / window``,
        and it misses all ``b`` bands with probability ``(1 - j ** band_rows) ** b``.
        """
        collision_prob = (num_shingles / self.window) ** self.band_rows
        return (
            1
            if collision_prob >= 1
            else math.ceil(math.log(self.max_miss, 1 - collision_prob))
        )


def find_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return the best-matching template for each document and license family that it quotes.

    Templates are scored by matched minus missing shingles, and ties go to the license name that
    sorts last. Null, empty and unlicensed texts produce no rows, nor does an empty input. Rows with
    the same id and text are deduplicated, and null ids are preserved.

    Returns:
        ``doc_id``, ``license``, ``family``, ``terms``, ``containment``, ``matched_shingles`` and
        ``template_shingles``.
    """
    templates, template_count = checkpoint_with_count(
        _build_templates(docs.sparkSession, licenses, config)
    )
    if template_count < sum(len(license.templates) for license in licenses):
        raise ValueError(f"every template needs at least {config.shingle_words} words")
    band_index, index_count = checkpoint_with_count(
        _build_band_index(templates, config)
    )
    vocabulary = templates.agg(
        F.expr("array_distinct(flatten(collect_list(shingles)))")
    ).first()[0]

    probes = _explode_lsh_bands(
        _build_shingle_windows(docs, vocabulary, config),
        str(config.bands_for(1)),
        config,
    )
    collisions = lookup_join(probes, band_index, ["band_key"], lookup_rows=index_count)
    candidates = collisions.select("key", "known", "template").distinct()
    verified = add_columns(
        lookup_join(candidates, templates, ["template"], lookup_rows=template_count),
        matched_shingles="size(array_intersect(shingles, known))",
        template_shingles="size(shingles)",
    ).where(f"matched_shingles / template_shingles >= {config.min_containment}D")
    best_match_expr = (
        "max(struct(2 * matched_shingles - template_shingles AS merit,"
        " license, terms, matched_shingles, template_shingles))"
    )
    return aggregate(verified, ["key", "family"], best=best_match_expr).selectExpr(
        "key.doc_id",
        "best.license",
        "family",
        "best.terms",
        "best.matched_shingles / best.template_shingles AS containment",
        "best.matched_shingles",
        "best.template_shingles",
    )


def _build_templates(
    spark: SparkSession, licenses: Sequence[License], config: LicenseScanConfig
) -> DataFrame:
    struct_exprs = [
        f"struct({literal_list([license.name, license.family, license.terms, text])})"
        for license in licenses
        for text in license.templates
    ]
    if not struct_exprs:
        raise ValueError("there is no template to look for")
    templates = spark.range(1, numPartitions=1).selectExpr(
        f"inline(array({', '.join(struct_exprs)})) AS (license, family, terms, text)"
    )
    shingled = _shingle_text(
        add_columns(templates, template="xxhash64(license, text)"), config
    )
    return add_columns(shingled, shingles="array_distinct(run)")


def _shingle_text(df: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Replace ``text`` with ``run``, its ordered shingles, and drop rows with no shingles."""
    word_exprs = ", ".join(
        f"words[i + {offset}]" for offset in range(config.shingle_words)
    )
    starts_expr = f"sequence(0, size(words) - {config.shingle_words})"
    df = _with_non_inlined_column(df, words=_WORDS_EXPR).where(
        f"size(words) >= {config.shingle_words}"
    )
    df = _with_non_inlined_column(
        df, run=f"transform({starts_expr}, i -> concat_ws(' ', {word_exprs}))"
    )
    return df.drop("text", "words")


def _with_non_inlined_column(df: DataFrame, /, **column: str) -> DataFrame:
    """Add a column that the optimizer cannot inline into lambdas, avoiding quadratic cost."""
    return add_columns(
        df, **{name: f"explode(array({expr}))" for name, expr in column.items()}
    )


def _build_band_index(templates: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Map ``band_key`` to ``template``. The last chunk is shifted back to keep it full length."""
    start_expr = f"greatest(1, least(start, size(run) - {config.piece} + 1))"
    chunks = add_columns(
        templates, start=f"explode(sequence(1, size(run), {config.piece}))"
    ).selectExpr(
        "template",
        f"array_distinct(slice(run, {start_expr}, {config.piece})) AS members",
    )
    band_counts = ", ".join(
        str(config.bands_for(size)) for size in range(1, config.piece + 1)
    )
    banded = _explode_lsh_bands(
        chunks, f"element_at(array({band_counts}), size(members))", config
    )
    return banded.select("band_key", "template").distinct()


def _build_shingle_windows(
    docs: DataFrame, vocabulary: Sequence[str], config: LicenseScanConfig
) -> DataFrame:
    """Return each window's shingles (``members``) with its document's ``key`` and ``known`` shingles.

    Windows that share no shingle with any template cannot collide, so they are not hashed.
    """
    df = _shingle_text(docs.select(document_key(), col("text").cast("string")), config)
    in_vocabulary_expr = f"shingle IN ({literal_list(vocabulary)})"
    positions_expr = f"array_remove(transform(run, (shingle, i) -> IF({in_vocabulary_expr}, i, -1)), -1)"
    df = _with_non_inlined_column(df, places=positions_expr).where("size(places) > 0")
    df = _with_non_inlined_column(
        df, known="array_distinct(transform(places, i -> run[i]))"
    )
    first_window_expr = (
        f"greatest(i - {config.window - config.stride}, 0) DIV {config.stride}"
    )
    window_ids_expr = (
        f"transform(places, i -> sequence({first_window_expr}, i DIV {config.stride}))"
    )
    members_expr = (
        f"slice(run, CAST(number * {config.stride} + 1 AS INT), {config.window})"
    )
    windows_expr = f"transform(array_distinct(flatten({window_ids_expr})), number -> {members_expr})"
    return df.selectExpr("key", "known", f"explode({windows_expr}) AS members")


def _explode_lsh_bands(
    shingle_sets: DataFrame, num_bands_expr: str, config: LicenseScanConfig
) -> DataFrame:
    """Replace ``members`` with one ``band_key`` row for each of the first ``num_bands_expr`` bands.

    Members are expanded into columns so that codegen computes MinHash values without an array loop.
    """
    hash_exprs = {
        f"member_{position}": f"xxhash64(coalesce(get(members, {position}), members[0]))"
        for position in range(config.window)
    }
    minhash_exprs = [
        f"least({', '.join(f'xxhash64({config.band_rows} * band + {row}, {h})' for h in hash_exprs)})"
        for row in range(config.band_rows)
    ]
    df = add_columns(
        add_columns(shingle_sets, **hash_exprs),
        band=f"explode(sequence(1, {num_bands_expr}))",
    )
    return add_columns(df, band_key=f"xxhash64({', '.join(minhash_exprs)})").drop(
        "members", "band", *hash_exprs
    )
