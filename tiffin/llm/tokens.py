"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiffin.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    slice_batches_by_size,
    split_words,
)
from tiffin.llm.runtime import prepare

_CHUNK_BYTES = 4 << 20
_TEXTS_PER_CALL = 256
_CACHE_BYTES = 24 << 20
_PROBE_TEXT = "It's  two\twords,\n\n 12 Ünits…\r\nand\x0b(more)\x0c't é ́ ΟΔΟΣ "


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the result into chunks of at most `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (packed little-endian uint32). Null or empty text produces one chunk containing only the EOS token. Each row is
    processed independently, even if its id is null or duplicated. Other columns are ignored, and empty input produces
    empty output. The tokenizer is broadcast, so executors do not need access to `tokenizer_path`.
    """
    if max_length < 1:
        raise ValueError("a piece holds at least one token")
    definition = prepare(docs.sparkSession).sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", _CHUNK_BYTES):
            ids, lengths = _get_encoder(definition.value).encode(batch["text"])
            yield _split_token_ids(
                batch["doc_id"],
                np.insert(ids, np.cumsum(lengths), eos_id),
                lengths + 1,
                max_length,
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _split_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    counts = -(-lengths // max_length)
    doc_index = np.repeat(np.arange(len(lengths)), counts)
    chunk_index = concat_ranges(np.zeros_like(counts), counts)
    sizes = np.minimum(lengths[doc_index] - chunk_index * max_length, max_length)
    byte_offsets = (4 * sizes_to_offsets(sizes)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunk_index * max_length,
            "length": sizes,
            "ids": pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
        }
    )


class _Encoder:
    """Tokenizer wrapper that caches token ids per word when possible.

    A tokenizer that discards whitespace encodes words independently, so each distinct word only needs encoding once.
    This is detected with a probe string. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = (
            self._encode_each(probe).flatten()
            == self._encode_each(split_words(probe)[0]).flatten()
        )
        self._words = pa.array([], pa.string())
        self._ids = self._encode_each(self._words)
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_word:
            words, counts = split_words(texts)
            encoded = self._encode_words(words)
            boundaries = sizes_to_offsets(counts)
        else:
            encoded = self._encode_each(texts)
            boundaries = np.arange(len(texts) + 1)
        return encoded.flatten().to_numpy(), np.diff(
            encoded.offsets.to_numpy()[boundaries]
        ).astype(np.int64)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        batches = batched(texts.to_pylist(), _TEXTS_PER_CALL)
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for batch in encoded for encoding in batch],
            pa.list_(pa.uint32()),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words through the cache, evicting the least frequently used half when it is full."""
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        indices = dict_encoded.indices[num_cached:]
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(self._words[num_cached:])]
        )
        frequencies = np.bincount(
            indices.to_numpy(), minlength=len(self._words)
        ).astype(float)
        frequencies[:num_cached] += self._uses
        encoded, self._uses = self._ids.take(indices), frequencies
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            keep = np.argsort(-self._uses)[: len(self._uses) // 2]
            self._words, self._ids, self._uses = (
                self._words.take(keep),
                self._ids.take(keep),
                self._uses[keep] * 0.9,
            )
        return encoded


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    return _Encoder(definition)
