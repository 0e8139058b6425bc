"""The sets of word shingles of texts, as sorted 64-bit hashes, computed inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adtrove.llm.words import split_words

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, with A to Z in lower case. Fewer words make one shingle, and none make none."""
    vocabulary, codes, rows = split_words(pc.ascii_lower(texts))
    spellings = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )

    # Zeros after each text keep its shingles from reaching into the next.
    gap = n_words - 1
    counts = np.bincount(rows, minlength=len(texts))
    spaced = np.zeros(len(codes) + gap * (len(texts) + 1), np.uint64)
    spaced[np.arange(len(codes)) + gap * rows] = word_hashes[codes]
    hashes = np.zeros(len(spaced) - gap, np.uint64)
    for nth in range(n_words):
        hashes += spaced[nth : nth + len(hashes)]
        hashes ^= hashes >> np.uint64(29)
        hashes *= _HASH_MULTIPLIER

    start = 0
    for count in counts.tolist():
        own = np.sort(
            hashes[start : start + max(count - gap, min(count, 1))].view(np.int64)
        )
        yield np.concatenate([own[:1], own[1:][own[1:] != own[:-1]]])
        start += count + gap
