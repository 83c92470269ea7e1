"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Token ids are packed as contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PACKED_IDS_TYPE = pa.large_binary()
_WHITESPACE_PROBE = " One  two's,\tthree\n\nfour\r\n5 \x0b\x0c6 "
# Upper bound of the main Latin, Greek and Cyrillic Unicode blocks.
_MAX_LETTER_CODE_POINT = 0x4FF


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encode text to exactly the ids the tokenizer produces, without adding special tokens.

    ``definition`` is the content of the vocabulary file. Two fast paths make encoding several times
    faster, and each is enabled only if a probe shows that the tokenizer supports it. If the
    tokenizer discards whitespace, each distinct word is encoded once, and up to ``cached_words``
    words are cached. If it preprocesses each letter independently, runs of letters are passed
    directly to its model.
    """

    def __init__(self, definition: str, cached_words: int = 600_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        per_word_ids = b"".join(map(self._ids, _WHITESPACE_PROBE.split()))
        self._drops_white_space = per_word_ids == self._ids(_WHITESPACE_PROBE)
        self._spellings = self._probe_spellings()
        letters = "".join(map(chr, self._spellings))
        self._letter_run = re.compile(f"[{letters}]+" if letters else "(?!)")
        self._ids_of_marks = lru_cache(self._ids)
        self._cached_words = cached_words
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _PACKED_IDS_TYPE)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        if not self._drops_white_space:
            return list(map(self._ids, texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of_words(dict_encoded.dictionary.cast(self._words.type))
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, pa.scalar(b"", _PACKED_IDS_TYPE)).to_pylist()

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        batch_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_ids = pa.array(
            map(self._ids_of_word, new_words.to_numpy(False)), _PACKED_IDS_TYPE
        )
        ids = pa.concat_arrays([self._word_ids, new_ids])
        # Frequent words tend to appear early, so evict the newest cache entries first.
        cache_size = (
            len(ids) if len(ids) <= self._cached_words else self._cached_words * 3 // 4
        )
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, new_words])[:cache_size],
            ids[:cache_size],
        )
        return ids.take(cache_indices)

    def _ids_of_word(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if not self._letter_run.fullmatch(letters):
            return self._ids(word)
        tokens = self._model.tokenize(letters.translate(self._spellings))
        return pack_token_ids([token.id for token in tokens]) + self._ids_of_marks(
            word[len(letters) :]
        )

    def _ids(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _prepared(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into the pieces the tokenizer's model would receive."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _probe_spellings(self) -> dict[int, str]:
        """Build a translation table from each letter to its preprocessed form.

        Returns an empty table if preprocessing depends on neighboring letters or punctuation.
        """
        letters = filter(str.isalpha, map(chr, range(_MAX_LETTER_CODE_POINT + 1)))
        preprocessed = {letter: self._prepared(letter) for letter in letters}
        char_map = {
            ord(letter): pieces[0]
            for letter, pieces in preprocessed.items()
            if len(pieces) == 1
        }
        probe = "".join(map(chr, char_map))
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        is_context_free = not any(
            content[:1].isalpha() for content in added_tokens
        ) and all(
            self._prepared(probe + suffix)
            == [probe.translate(char_map), *self._prepared(suffix)]
            for suffix in ("", *string.punctuation)
        )
        return char_map if is_context_free else {}
