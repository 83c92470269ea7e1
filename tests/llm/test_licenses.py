"""Tests that the banded license search matches a brute-force comparison against every template."""

from __future__ import annotations

import random
import re

import pytest

from rowrelay.llm import queries
from rowrelay.llm.license_templates import LICENSES, License
from rowrelay.llm.licenses import LicenseScanConfig, find_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_input_rows,
)
from tests.support.datasets import assert_same_rows, collect_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def compute_expected_matches(rows):
    templates = [
        (license, shingles(text)) for license in LICENSES for text in license.templates
    ]
    for doc_id, text in {(row["doc_id"], row["text"]) for row in rows}:
        doc_shingles = shingles(text)
        matches_by_family = {}
        for license, template_shingles in templates:
            if (overlap := len(doc_shingles & template_shingles)) / len(
                template_shingles
            ) >= 0.8:
                match = (
                    2 * overlap - len(template_shingles),
                    license.name,
                    overlap,
                    len(template_shingles),
                )
                matches_by_family.setdefault(license.family, []).append(match)
        for _, name, overlap, total in map(max, matches_by_family.values()):
            yield {"doc_id": doc_id, "license": name, "containment": overlap / total}


def collect_matches(matches_df):
    return collect_rows(matches_df.select("doc_id", "license", "containment"))


def test_query_finds_licenses_in_sample_data_without_python_udfs(spark, sample, capsys):
    matches_df = queries.license_matches(spark, sample.folder)
    expected = list(
        compute_expected_matches(read_input_rows(sample.folder, "documents"))
    )
    assert expected
    assert_same_rows(collect_matches(matches_df), expected)
    matches_df.explain()
    assert not re.search("Python|Arrow|Cartesian", capsys.readouterr().out)


def test_finds_every_template_at_any_offset_and_after_edits(spark):
    rng = random.Random(0)
    expected_licenses = {}
    texts = []
    for license in LICENSES:
        for template in license.templates:
            for offset in range(4):
                expected_licenses[1_000 + len(texts)] = license.name
                texts.append(
                    f"{generate_text(offset, offset)} {template.upper()} {generate_text(9, 3 - offset)}"
                )
            words = template.split()
            words[rng.randrange(len(words))] = "edited"
            texts.append("\n# ".join(words))
    texts.append(
        f"{generate_text(1, 50_000)} All rights reserved. Also under the MIT License"
    )
    rows = [{"doc_id": 1_000 + i, "text": text} for i, text in enumerate(texts)]
    rows += [*make_edge_case_documents(), rows[0], rows[0] | {"doc_id": None}]
    matches = collect_matches(find_licenses(documents(spark, rows)))
    assert_same_rows(matches, compute_expected_matches(rows))
    actual_licenses = [
        (row["doc_id"], row["license"])
        for row in matches
        if row["doc_id"] in expected_licenses
    ]
    assert sorted(actual_licenses) == sorted(expected_licenses.items())


def test_band_count_is_minimal_for_max_miss_probability():
    config = LicenseScanConfig()
    for size in range(1, config.piece + 1):
        band_miss_probability = 1 - (size / config.window) ** config.band_rows
        num_bands = config.bands_for(size)
        assert (
            band_miss_probability**num_bands
            <= config.max_miss
            < band_miss_probability ** (num_bands - 1)
        )


def test_empty_input_returns_no_matches_and_short_template_is_rejected(spark):
    assert find_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 words"):
        find_licenses(
            documents(spark, []), [License("X", "X", "reserved", ("too short",))]
        )
