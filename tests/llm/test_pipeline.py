"""End-to-end tests that each corpus pipeline stage is applied to the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from rowrelay.functions.types import BIGINT, INT, schema_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.llm.test_packing import assert_packed
from tests.support.datasets import collect_rows, write_file

pytestmark = pytest.mark.usefixtures("vocabularies")


@pytest.fixture
def folder(tmp_path):
    write_file(tmp_path / "labels.parquet", [], schema_of(doc_id=BIGINT, quality=INT))
    return tmp_path


def test_all_stages_process_injected_and_edge_case_documents(spark, folder):
    # Synthetic test data: a near duplicate, symbol-heavy noise and a leaked credential.
    original_text = generate_text(500, 3_000)
    injected_texts = {
        500: original_text,
        501: f"{original_text} Fin.",
        502: " ".join(f"{word}$$$" for word in split_words(generate_text(502, 90))),
        503: f'{generate_text(503, 90)}\npassword = "k9x7QzLpwv"',
    }
    rows = [
        {"doc_id": doc_id, "text": text, "source": "b"}
        for doc_id, text in injected_texts.items()
    ]
    docs_df = documents(spark, [*make_edge_case_documents(), *rows])
    columns, outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(folder)).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        outputs.append(collect_rows(docs_df))

    filtered, deduplicated, redacted, mixed, _ = (
        Counter(row["doc_id"] for row in output) for output in outputs
    )
    assert filtered.keys() >= {500, 501, 503, None} and not filtered.keys() & {
        0,
        1,
        7,
        8,
        502,
    }
    assert (
        filtered - deduplicated == Counter([501, 11, 12, 39, 39])
        and redacted == deduplicated
    )
    [redacted_doc] = (row for row in outputs[2] if row["doc_id"] == 503)
    assert redacted_doc["text"].endswith('"[SECRET]"') and redacted_doc[
        "n_chars"
    ] == len(redacted_doc["text"])
    assert mixed[500] == 2 and mixed <= redacted + redacted
    assert_packed(outputs[4], outputs[3], 4096)


@pytest.mark.parametrize(
    "texts", [[], [generate_text(1, 100), generate_text(2, 100)]], ids=["empty", "two"]
)
def test_run_reads_input_directory_and_returns_packed_chunks(spark, folder, texts):
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_file(folder / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, str(folder)).count() == 1.5 * len(texts)
