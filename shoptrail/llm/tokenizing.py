"""Tokenize texts with a pretrained tokenizer, caching the token IDs of each distinct word per task."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm.batches import (
    bounded_ranges,
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    release_memory,
)
from shoptrail.operators.blocks import block_count

# DataFrames store token IDs as binary values of packed little-endian uint32.
ID_TYPE = np.dtype("<u4")

# More text per task or call gives a higher word cache hit rate.
TEXT_BYTES_PER_TASK = 256 << 20
TEXT_BYTES_PER_CALL = 4 << 20

_MAX_REMEMBERED_BYTES = 96 << 20
_BYTES_PER_LIBRARY_CALL = 4096

# The split pattern of word-level vocabularies: contractions, letters, single digits and punctuation.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers whose effect on a word does not depend on adjacent words.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Letters that supported pre-tokenizers never split between, and map to model input one character at a time.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)

_SPACE = 1
_VISIBLE = 2
_ALPHANUMERIC = 4
_PUNCTUATION = 8


def _build_byte_class_table() -> bytes:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(string.whitespace.encode())] |= _SPACE
    # Every non-ASCII whitespace character has the UTF-8 lead byte C2, E1, E2 or E3.
    byte_classes[
        [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    ] |= _VISIBLE
    byte_classes[list((string.ascii_letters + string.digits).encode())] |= _ALPHANUMERIC
    byte_classes[list(string.punctuation.encode())] |= _PUNCTUATION
    return byte_classes.tobytes()


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace just before a visible byte, and punctuation after a word."""
    byte_classes = np.frombuffer(
        data.tobytes().translate(_build_byte_class_table()), np.uint8
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = ((byte_classes[:-1] & _SPACE) > 0) & (
        (byte_classes[1:] & _VISIBLE) > 0
    )
    is_start[offsets[1:] - 1] = False
    is_start[1:-1] |= ((byte_classes[:-1] & _ALPHANUMERIC) > 0) & (
        (byte_classes[1:] & _PUNCTUATION) > 0
    )
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _get_component_steps(
    component: dict[str, Any] | None, name: str
) -> list[dict[str, Any]]:
    return component.get(name, [component]) if component else []


def _supports_word_level_encoding(config: dict[str, Any]) -> bool:
    """Return whether the tokenizer is known to split at every boundary found by :func:`_word_starts`."""
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    *split_steps, last_step = _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    if (
        last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or config["model"].get("dropout")
    ):
        return False
    if not all(token["special"] for token in config["added_tokens"]):
        return False
    if split_steps:
        return split_steps == [_WORD_SPLIT] and all(
            step in _WORD_NORMALIZERS for step in normalizers
        )
    return last_step.get("use_regex", True) and not normalizers


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its EOS token ID. Serialized with each task, so executors need no tokenizer file."""

    definition: str
    end_id: int
    storage_type: np.dtype
    word_by_word: bool

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a Hugging Face ``tokenizers`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        tokenizer = Tokenizer.from_file(
            str(Path(folder or os.environ["TOKENIZER_DIR"], name))
        )
        tokenizer.no_padding()
        tokenizer.no_truncation()
        storage_type = (
            np.dtype("<u2")
            if max(end_id, *tokenizer.get_vocab().values()) < 2**16
            else ID_TYPE
        )
        definition = tokenizer.to_str()
        return cls(
            definition,
            end_id,
            storage_type,
            _supports_word_level_encoding(json.loads(definition)),
        )


class Encoder:
    """Tokenizer wrapper that caches token IDs per word and produces the same IDs as encoding each full text.

    Only the EOS token is added, and special token strings in the input are encoded as ordinary text.
    Falls back to encoding full texts if the tokenizer may merge across word boundaries.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._spelling = {ord(char): self._spell(char) for char in f" {_PLAIN_LETTERS}"}
        self._forget()

    def _spell(self, text: str) -> str:
        """Normalize and pre-tokenize a text into the form the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _forget(self) -> None:
        self._words = self._word_ids = pa.chunked_array([[]], pa.large_binary())

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_pylist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return from_byte_buffer(
            np.array(encoding.ids, self._vocabulary.storage_type),
            lengths_to_offsets(token_counts),
        )

    def _tokenize_plain(self, words: pa.Array) -> pa.Array:
        """Fast path of :meth:`_tokenize` for words of plain letters. Skips pre-tokenization, the slowest step."""
        tokenize = self._tokenizer.model.tokenize
        texts = words.cast(pa.large_string()).to_pylist()
        tokens = [tokenize(text.translate(self._spelling)) for text in texts]
        token_ids = np.array(
            [token.id for word in tokens for token in word],
            self._vocabulary.storage_type,
        )
        return from_byte_buffer(token_ids, lengths_to_offsets(list(map(len, tokens))))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of distinct words. Misses are cached as a new chunk to avoid copying the cache."""
        if self._words.nbytes + self._word_ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        matches = pc.index_in(self._words, value_set=words)
        cached_ids = self._word_ids.filter(matches.is_valid()).combine_chunks()
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = np.arange(len(cached_ids))
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_string()), f"^ ?[{_PLAIN_LETTERS}]+$"
        )
        is_plain = (
            is_plain.to_numpy(zero_copy_only=False) & self._vocabulary.word_by_word
        )
        for mask, tokenize in (
            (is_plain, self._tokenize_plain),
            (~is_plain, self._tokenize),
        ):
            misses = np.flatnonzero(mask & (indices < 0))
            if len(misses):
                indices[misses], new_words = len(cached_ids) + np.arange(
                    len(misses)
                ), words.take(misses)
                ranges = bounded_ranges(
                    to_byte_buffer(new_words)[1], _BYTES_PER_LIBRARY_CALL
                )
                new_ids = pa.concat_arrays(
                    [tokenize(new_words[begin:end]) for begin, end in ranges]
                )
                self._words = pa.chunked_array([*self._words.chunks, new_words])
                self._word_ids = pa.chunked_array([*self._word_ids.chunks, new_ids])
                cached_ids = pa.concat_arrays([cached_ids, new_ids])
        return cached_ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, with the EOS token after each text, and the texts' offsets into it."""
        data, offsets = to_byte_buffer(texts)
        bounds = (
            _word_starts(data, offsets) if self._vocabulary.word_by_word else offsets
        )
        words = from_byte_buffer(data, bounds).dictionary_encode()
        packed_ids, word_offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        release_memory()
        token_ids = packed_ids.view(self._vocabulary.storage_type)
        text_offsets = (
            word_offsets[np.searchsorted(bounds, offsets)] // token_ids.itemsize
        )
        return np.insert(
            token_ids, text_offsets[1:], self._vocabulary.end_id
        ), text_offsets + np.arange(len(offsets))


def encoding_task_count(
    texts_df: DataFrame, bytes_per_task: int = TEXT_BYTES_PER_TASK
) -> int:
    """Return a task count that uses every core and limits each task to roughly ``bytes_per_task`` of ``text``."""
    n_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    return block_count(texts_df.sparkSession, n_bytes, bytes_per_task)
