"""Batch tokenization using a `tokenizers` file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matchlake.llm.arrays import lengths_to_offsets

# Larger batches contain more repeated words, and each distinct word is looked up only once per batch.
ENCODE_BATCH_BYTES = 16 << 20

# Size limit for each Python worker's cache of encoded words.
MEMORY_BYTES = 64 << 20

_WORDS_PER_BATCH = 1000

# Normalizers that never cross whitespace boundaries, and pre-tokenizers that drop all whitespace.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer for use inside Spark tasks. Only the driver needs the tokenizer file."""

    definition: Broadcast
    end_id: int
    dtype: np.dtype
    specials_as_text: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, specials_as_text: bool = False
    ) -> Encoder:
        """Load and broadcast a tokenizer. With `specials_as_text`, literal special tokens are encoded as plain text."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        return cls(
            spark.sparkContext.broadcast(tokenizer.to_str()),
            end_id,
            dtype,
            specials_as_text,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null `texts`, with EOS after each text, and their end offsets."""
        ids, ends = _get_worker_tokenizer(
            self.definition.value, self.specials_as_text
        ).encode(texts)
        return np.insert(ids.astype(self.dtype), ends, self.end_id), ends + np.arange(
            1, len(ends) + 1
        )


class _CachingTokenizer:
    """Caches token ids per word if the tokenizer encodes words independently; otherwise encodes whole texts."""

    def __init__(self, definition: str, specials_as_text: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._wordwise = _is_wordwise(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._wordwise:
            encode = self._tokenizer.encode
            ids = [
                np.array(encode(text, add_special_tokens=False).ids, np.uint32)
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids), np.cumsum([len(token_ids) for token_ids in ids])
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            word_lists.offsets.to_numpy()[1:]
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = (
            self._encode_words(misses[i : i + _WORDS_PER_BATCH])
            for i in range(0, len(misses), _WORDS_PER_BATCH)
        )
        self._ids, self._words = pa.concat_arrays(
            [self._ids, *new_ids]
        ), pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, dtype=np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.uint32())
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


_get_worker_tokenizer = lru_cache(maxsize=1)(_CachingTokenizer)


def _is_wordwise(definition: dict) -> bool:
    """Return whether encoding whitespace-separated words independently is known to match encoding the whole text."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first_step in _WORDWISE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
    )
