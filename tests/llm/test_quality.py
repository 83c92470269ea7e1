"""Tests for document quality metrics, Viterbi decoding, and line model training."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np

from rowrelay.llm import quality, queries
from rowrelay.llm.crf import LinearChainCrf
from rowrelay.sources.tables import Inputs
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_input_rows,
    split_words,
)
from tests.support.datasets import assert_same_rows, select_fields, collect_rows


def base_counts(row):
    text = row["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        i + n
        for starts in trigram_starts.values()
        if starts[1:]
        for i in starts
        for n in range(3)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def assert_base_counts(actual, input_rows):
    expected = list(map(base_counts, input_rows))
    assert_same_rows([select_fields(row, *expected[0]) for row in actual], expected)
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_base_counts_match_reference_for_edge_case_documents(spark):
    assert_base_counts(
        collect_rows(
            quality.assess_quality(documents(spark, make_edge_case_documents()))
        ),
        make_edge_case_documents(),
    )


def test_quality_query_computes_counts_for_all_input_documents(spark, sample):
    actual = collect_rows(queries.quality_verdicts(spark, sample.folder))
    assert_base_counts(actual, read_input_rows(sample.folder, "documents"))


def test_filter_preserves_all_columns_and_duplicate_rows(spark):
    docs_df = documents(spark, make_edge_case_documents())
    expected = [
        row for row in collect_rows(docs_df) if not base_counts(row)["base_failed"]
    ]
    assert_same_rows(collect_rows(quality.filter_by_quality(docs_df)), expected)


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    for length in [*range(8)] * 10:
        model = LinearChainCrf(tuple(rng.normal(size=3)), tuple(rng.normal(size=4)))
        features = rng.normal(size=(length, 3))
        scores = {
            labels: features @ model.weights @ np.array(labels)
            + sum(model.transitions[2 * prev + curr] for prev, curr in pairwise(labels))
            for labels in product((False, True), repeat=length)
        }
        assert tuple(model.decode(features)) == max(scores, key=scores.get)


def test_trained_crf_outperforms_threshold_baseline_on_correlated_labels():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random((200, 30)) < 0.05, axis=1) % 2
    features = np.stack(
        [np.ones(labels.shape), labels + rng.normal(0, 0.8, labels.shape)], 2
    )
    model = LinearChainCrf((0, 0), (0, 0, 0, 0)).fitted(features[:100], labels[:100])
    crf_accuracy = np.mean(
        [model.decode(sequence) for sequence in features[100:]] == labels[100:]
    )
    baseline_accuracy = np.mean((features[100:, :, 1] > 0.5) == labels[100:])
    assert crf_accuracy > 0.87 and baseline_accuracy < 0.77


def test_content_ratio_determines_whether_document_is_kept(spark):
    menu = "\n".join(
        " | ".join(split_words(generate_text(seed, 8))).rstrip(".")
        for seed in range(20, 32)
    )
    texts = [f"{menu}\n\n{generate_text(1, 300)}", f"{menu}\n\n{generate_text(1, 60)}"]
    mostly_prose, mostly_menu = collect_rows(
        quality.assess_quality(documents(spark, make_documents(texts)))
    )
    assert (
        mostly_prose["boilerplate_lines"]
        == mostly_menu["boilerplate_lines"]
        == [*range(12)]
    )
    assert (
        mostly_prose["kept"]
        and not mostly_menu["kept"]
        and not mostly_menu["base_failed"]
    )


def test_model_generalises_to_held_out_documents(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.01"))
    docs_df = inputs.table("documents")
    labels_df = inputs.table("labels")
    model = quality.fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    assert model != quality.PRIOR_MODEL
    assessed_df = quality.assess_quality(docs_df, quality.QualityRules(model)).where(
        "NOT base_failed"
    )
    held_out = collect_rows(
        assessed_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    )
    assert all(row["kept"] for row in held_out if row["quality"])
    assert np.mean([row["kept"] for row in held_out if not row["quality"]]) < 0.1
    unpunctuated = [
        generate_text(1, 90, line_words).replace(".", "") for line_words in (9, 90)
    ]
    text_with_nav = f"Home | News | Shop\n{generate_text(2, 60)}\nHome | News | Shop"
    clean_df = documents(spark, make_documents([*unpunctuated, text_with_nav]))
    assert quality.filter_by_quality(clean_df, quality.QualityRules(model)).count() == 3


def test_training_samples_bounded_number_of_adjacent_line_pairs_across_each_document(
    spark, monkeypatch
):
    # Line n has n words, so its length feature identifies its position in the document.
    texts = [
        (
            "\n".join(generate_text(seed, n, n) for n in range(1, 102))
            if seed % 10
            else generate_text(seed, 200, 200)
        )
        for seed in range(60)
    ]
    labels_df = spark.range(60).selectExpr("id AS doc_id", "id % 2 AS quality")
    monkeypatch.setattr(
        LinearChainCrf, "fitted", lambda model, features, labels: features
    )
    features = quality.fit_line_model(
        documents(spark, make_documents(texts)), labels_df
    )
    lengths = features[..., list(quality.PRIOR_WEIGHTS).index("length")]
    pairs = np.rint(lengths**2).reshape(-1, 2)
    pairs = pairs[(pairs < 200).any(axis=1)]
    assert set(pairs.ravel()) == set(range(1, 102))
    assert len(pairs) == 54 * 32 and (pairs[:, 1] == pairs[:, 0] + 1).all()


def test_training_falls_back_to_prior_for_single_class_or_empty_input(spark):
    labels_df = spark.sql(
        "FROM VALUES (9L, 1), (NULL, 0), (3L, NULL) AS labels(doc_id, quality)"
    )
    for rows in (make_edge_case_documents(), []):
        assert (
            quality.fit_line_model(documents(spark, rows), labels_df)
            == quality.PRIOR_MODEL
        )
    assert quality.assess_quality(documents(spark, [])).isEmpty()
