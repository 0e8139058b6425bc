"""Tokenization within a Spark task, with a cache so that each distinct word is tokenized only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Target bytes of text per encode call, and the size limit of each worker's cache of token ids by word.
SLICE_BYTES = 4 << 20
MAX_KNOWN_WORDS = 500_000

_WORDS_PER_CALL = 500

# Delimits words that are concatenated and tokenized as one string. Any rare single-token word works.
_SEPARATOR = " ^"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_CUT = r"^[ \n][^\p{Z}\p{Cc}]"

_TRIAL_TEXT = " One of the 2 500 words,  isn't it?\n\nΟΔΟΣ e \u0301 x.\nNew\tline \u00a0 here \n end  "


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a `tokenizers` JSON file from `folder` (default: $TOKENIZER_DIR) as a string to ship to the executors."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """A caching encoder that returns the same ids as tokenizing whole texts, without adding special tokens.

    Word-level and byte-level BPE start a new token at the last whitespace before a word, and at a period or comma
    after a letter. Texts are therefore split at those boundaries and the ids of each piece are cached. If a check
    on a sample text shows that the tokenizer behaves differently, encoding falls back to whole texts.
    """

    def __init__(self, vocabulary: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._tokenize(pa.array([_SEPARATOR])).values.to_pylist()
        self._known = pa.array([], pa.large_string())
        self._ids = self._tokenize(self._known)
        sample = pa.array([_TRIAL_TEXT])
        self._by_word = len(self._separator) == 1 and self._encode_by_word(
            sample
        ).equals(self._tokenize(sample))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of uint32 token ids for each text. `texts` must not contain nulls."""
        return self._encode_by_word(texts) if self._by_word else self._tokenize(texts)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        chunks = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.chunked_array(chunks, pa.list_(pa.uint32())).combine_chunks()

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Like `_tokenize`, for pieces that start at a whitespace boundary.

        The pieces are concatenated because tokenizing one string is much cheaper than tokenizing many.
        """
        text = _SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        separator_positions = np.flatnonzero(ids == self._separator[0])
        if len(separator_positions) != len(words):
            return self._tokenize(words)
        offsets = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words, first_word_indices = _pre_tokenize(texts)
        dictionary_encoded = words.dictionary_encode()
        ids = self._look_up(dictionary_encoded.dictionary).take(
            dictionary_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Frequent words tend to be cached early, so evict the newest entries.
        cached_words = self._known[:MAX_KNOWN_WORDS]
        cached_ids = self._ids[:MAX_KNOWN_WORDS]
        # Arrow builds a hash table from the second argument, so pass the smaller side there.
        word_indices = pc.index_in(cached_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_batchable = pc.match_substring_regex(words.take(misses), _CUT).to_numpy(
            zero_copy_only=False
        )
        standalone_words = words.take(misses[~is_batchable])
        batchable_words = words.take(misses[is_batchable])
        cache_indices[np.append(misses[~is_batchable], misses[is_batchable])] = len(
            cached_words
        ) + np.arange(len(misses))

        batches = (
            batchable_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(batchable_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [
                cached_ids,
                self._tokenize(standalone_words),
                *map(self._tokenize_words, batches),
            ]
        )
        self._known = pa.concat_arrays(
            [cached_words, standalone_words, batchable_words]
        )
        return self._ids.take(cache_indices)


def make_encoder_getter(spark: SparkSession, vocabulary: str) -> Callable[[], Encoder]:
    """Return a function that gets the current Python worker's `Encoder`, so its cache is reused across tasks."""
    # Each worker retains its own copy of a broadcast value between tasks.
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_encoder() -> Encoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["vocabulary"])
        return worker_state["encoder"]

    return get_encoder


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into pieces. Return zero-copy views of the pieces and the index of each text's first piece."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    space_positions = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    next_bytes = data[space_positions + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets - text_offsets[0]] = True
    is_text_end = is_boundary[space_positions + 1]
    is_boundary[
        space_positions[
            ~is_text_end
            & (next_bytes > ord(" "))
            & ~np.isin(next_bytes, _WIDE_SPACE_LEADS)
        ]
    ] = True
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_boundary[
        punct_positions[
            (data[punct_positions - 1] >= ord("a"))
            & (data[punct_positions - 1] <= ord("z"))
        ]
    ] = True
    word_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return words, np.searchsorted(word_offsets, text_offsets)
