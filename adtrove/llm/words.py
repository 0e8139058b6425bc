"""Executor-side text helpers for slicing Arrow batches by size and dictionary-encoding their words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes` each. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = (end_offsets[start - 1] if start else 0) + max_bytes
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order: `codes` indexes `vocabulary`, and `rows` gives each word's source row."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    codes = encoded.indices.to_numpy()[non_empty].astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        pc.list_parent_indices(token_lists).to_numpy()[non_empty],
    )
