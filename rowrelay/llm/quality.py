"""Quality filtering: label lines as content or boilerplate, and keep mostly-content documents.

A short line could be a heading or a menu entry depending on its neighbours, so the lines of a
document are labelled jointly, by Viterbi decoding of a conditional random field. Quality assessment
reads each text once and needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.types import ArrayType
from xxhash import xxh64_intdigest

from rowrelay.functions.types import BIGINT, BOOLEAN, DOUBLE, INT, schema_of
from rowrelay.llm.crf import LinearChainCrf
from rowrelay.llm.documents import apply_text_udf

# Line features and their prior weights (positive favours boilerplate). All but the first two are
# scaled by the square root of the word count, so that neighbours cannot flip a paragraph's label.
PRIOR_WEIGHTS = {
    "bias": -0.5,
    "short_fragment": 4.0,
    "length": -1.0,
    "symbol_share": 5.0,
    "digit_share": 1.5,
    "capital_share": 1.5,
    "exclamation_share": 2.0,
    "equals_earlier_line": 2.0,
    "repeated_share": 1.0,
}
PRIOR_MODEL = LinearChainCrf(
    tuple(PRIOR_WEIGHTS.values()), transitions=(0.5, -0.5, -0.5, 0.5)
)

SYMBOLS = b"#*$%&|<>"
# Character classes for the symbol, digit, capital and exclamation features above, in that order.
_COUNTED_CHAR_CLASSES = (
    SYMBOLS,
    string.digits.encode(),
    string.ascii_uppercase.encode(),
    b"!",
)
_SENTENCE_TERMINATORS = tuple(mark.encode() for mark in '.?!:"”»。')
_DUPLICATE_LINE_FEATURE_INDEX = list(PRIOR_WEIGHTS).index("equals_earlier_line")
_TRAINING_SEQUENCE_LENGTH = 32

_VERDICT_SCHEMA = schema_of(
    n_words=BIGINT,
    word_chars=BIGINT,
    n_symbols=BIGINT,
    n_dup_lines=BIGINT,
    n_repeat_words=BIGINT,
    base_failed=BOOLEAN,
    kept=BOOLEAN,
    content_share=DOUBLE,
    boilerplate_lines=ArrayType(INT),
)


@dataclass(frozen=True)
class QualityRules:
    """Line classifier and thresholds for the document quality filter.

    Attributes:
        model: Line classifier, where label 1 is boilerplate. See ``fit_line_model``.
        min_words: Base rule: minimum word count.
        max_repeated_percent: Base rule: maximum percentage of words in repeated trigrams.
        min_content_share: Minimum fraction of word characters that are in content lines.
    """

    model: LinearChainCrf = PRIOR_MODEL
    min_words: int = 50
    max_repeated_percent: int = 50
    min_content_share: float = 0.5


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and a verdict for every row, including duplicates and null ids.

    Returns:
        ``doc_id`` with ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words``,
        ``base_failed``, ``kept``, ``content_share`` and ``boilerplate_lines`` (0-based line
        numbers). Blank lines are not labelled. A null or blank text has all-zero metrics and is
        rejected, and an empty input produces an empty result.
    """
    return docs.select("doc_id", _verdict_column(rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged."""
    return docs.where(_verdict_column(rules)["kept"])


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2_000, max_lines: int = 64
) -> LinearChainCrf:
    """Train the line classifier from document-level labels: ``quality`` 1 is good, 0 is bad.

    Lines of bad documents and all duplicates of an earlier line are labelled as boilerplate.
    Training sequences are built from randomly ordered pairs of adjacent lines. Trained on whole
    documents, the model would learn that labels rarely change, and a header and footer would
    override the label of the text between them.

    To bound the data collected to the driver, at most ``max_documents`` documents are sampled by
    hash, each with at most ``max_lines`` lines. For a longer document, pairs are sampled across its
    full length. Null labels are ignored, and the lowest is used if a document has several. Returns
    ``PRIOR_MODEL`` unless there are examples of both classes.
    """
    sample_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
        .orderBy(sample_hash)
        .limit(max_documents)
    )
    features_col = apply_text_udf(
        lambda text: _sample_line_features(text, max_lines).ravel().tolist(),
        ArrayType(DOUBLE),
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(sample_hash.alias("draw"), features_col.alias("features"), "is_bad")
        .orderBy("draw", "features")
        .take(max_documents)
    )
    num_features = len(PRIOR_WEIGHTS)
    # Sort documents with an odd line count last, so that they do not misalign the sampled pairs.
    examples.sort(key=lambda row: len(row.features) // num_features % 2)
    features = np.fromiter(chain.from_iterable(row.features for row in examples), float)
    features = features.reshape(-1, num_features)
    is_bad = np.array(
        [row.is_bad for row in examples for _ in row.features[::num_features]], bool
    )
    is_boilerplate = is_bad | (features[:, _DUPLICATE_LINE_FEATURE_INDEX] > 0)
    num_train_lines = len(features) - len(features) % _TRAINING_SEQUENCE_LENGTH
    if is_bad[:num_train_lines].all() or not is_bad[:num_train_lines].any():
        return PRIOR_MODEL
    pair_indices = np.random.default_rng(0).permutation(
        np.arange(num_train_lines).reshape(-1, 2)
    )
    sequence_indices = pair_indices.reshape(-1, _TRAINING_SEQUENCE_LENGTH)
    return PRIOR_MODEL.fitted(
        features[sequence_indices], is_boilerplate[sequence_indices]
    )


def _sample_line_features(text: bytes, max_lines: int) -> np.ndarray:
    """Return features for all lines, or for hash-sampled adjacent pairs if over ``max_lines``."""
    features = _LineStats(text).features()
    if len(features) <= max_lines:
        return features
    rng = np.random.default_rng(xxh64_intdigest(text))
    # With an odd line count, either the first or the last line is left unpaired.
    pair_starts = np.arange(rng.integers(len(features) % 2 + 1), len(features) - 1, 2)
    sampled_starts = np.sort(rng.choice(pair_starts, max_lines // 2, replace=False))
    return features[np.add.outer(sampled_starts, [0, 1]).ravel()]


class _LineStats:
    """Statistics for each non-blank line of a text."""

    def __init__(self, text: bytes):
        lines_by_number = {
            n: line for n, line in enumerate(text.split(b"\n")) if line.strip()
        }
        self.numbers = list(lines_by_number)
        self.lines = list(lines_by_number.values())
        words_per_line = [line.split() for line in self.lines]
        self.words = list(map(len, words_per_line))
        self.chars = [
            len(b"".join(line_words).decode()) for line_words in words_per_line
        ]
        first_seen = {}
        self.equals_earlier = [
            first_seen.setdefault(line, n) != n for n, line in lines_by_number.items()
        ]
        self.repeated = []
        if words_per_line:
            line_offsets = np.cumsum([0, *self.words[:-1]])
            is_repeated = _in_repeated_trigram(
                list(chain.from_iterable(words_per_line))
            )
            self.repeated = np.add.reduceat(
                is_repeated, line_offsets, dtype=int
            ).tolist()

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per line, with columns in ``PRIOR_WEIGHTS`` order."""
        rows = [
            (
                1.0,
                0.0 if line.rstrip().endswith(_SENTENCE_TERMINATORS) else 1 / num_words,
                1.0,
                *(
                    math.sqrt(_count(line, char_class) / num_chars)
                    for char_class in _COUNTED_CHAR_CLASSES
                ),
                is_duplicate,
                num_repeated / num_words,
            )
            for line, num_words, num_chars, is_duplicate, num_repeated in zip(
                self.lines,
                self.words,
                self.chars,
                self.equals_earlier,
                self.repeated,
                strict=True,
            )
        ]
        features = np.array(rows).reshape(-1, len(PRIOR_WEIGHTS))
        features[:, 2:] *= np.sqrt(self.words)[:, None]
        return features


def _in_repeated_trigram(words: list[bytes]) -> np.ndarray:
    """Return a boolean mask of the words that are part of a trigram occurring more than once."""
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    is_repeated = np.zeros(len(words), bool)
    if len(counts) < len(trigrams):
        starts = np.flatnonzero(
            np.fromiter(map(counts.get, trigrams), int, len(trigrams)) > 1
        )
        is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return is_repeated


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _verdict_column(rules: QualityRules) -> Column:
    return apply_text_udf(partial(_judge, rules), _VERDICT_SCHEMA)


def _judge(rules: QualityRules, text: bytes) -> dict:
    stats = _LineStats(text)
    labels = rules.model.decode(stats.features())
    num_words = sum(stats.words)
    num_chars = sum(stats.chars)
    num_repeated = sum(stats.repeated)
    content_chars = sum(
        size for size, label in zip(stats.chars, labels, strict=True) if not label
    )
    content_share = content_chars / num_chars if num_chars else 0.0
    base_failed = (
        num_words < rules.min_words
        or 100 * num_repeated > rules.max_repeated_percent * num_words
    )
    return {
        "n_words": num_words,
        "word_chars": num_chars,
        "n_symbols": _count(text, SYMBOLS),
        "n_dup_lines": sum(stats.equals_earlier),
        "n_repeat_words": num_repeated,
        "base_failed": base_failed,
        "kept": not base_failed and content_share >= rules.min_content_share,
        "content_share": content_share,
        "boilerplate_lines": [
            n for n, label in zip(stats.numbers, labels, strict=True) if label
        ],
    }
