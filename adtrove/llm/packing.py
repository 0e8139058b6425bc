"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece is in size class k if at most k pieces of its length fit in a sequence, and a sequence of class k
holds exactly k pieces. The last class covers all smaller pieces and is packed with next-fit. Each partition
is packed independently, so there is no shuffle and a task keeps only one open sequence per class.

Plain harmonic packing leaves about one sixth as padding. To reduce this, a piece that would underfill its
slot is split at the exact slot size of the next class, and the remainder goes to a class of smaller pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from adtrove.llm.documents import document_id, limit_arrow_batch_size, sanitized_text
from adtrove.llm.tokens import SLICE_BYTES, Encoder, make_encoder_getter
from adtrove.llm.words import bounded_slices

TOKEN_DTYPE = np.dtype("<u4")

_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "tokens": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_BATCH_TOKENS = 1 << 18


@dataclass(frozen=True)
class Layout:
    """Sequence packing settings. `max_padding` is the fraction of a sequence that may be padding before a piece is split.

    With `max_padding=1`, only documents longer than a sequence are split.
    """

    capacity: int = 4096
    n_classes: int = 32
    max_padding: float = 0.02

    def __post_init__(self):
        if self.capacity < 1 or self.n_classes < 1 or not 0 <= self.max_padding <= 1:
            raise ValueError(
                "capacity and n_classes must be positive, and max_padding between 0 and 1"
            )

    def size_class(self, length: int) -> int:
        return min(self.capacity // length, self.n_classes)

    def is_full_enough(self, n_tokens: int) -> bool:
        return self.capacity - n_tokens <= self.max_padding * self.capacity

    def first_cut(self, length: int) -> int:
        """Return the length of the next piece for a document with `length` tokens remaining."""
        size_class = self.size_class(length)
        if size_class == self.n_classes or (
            size_class and self.is_full_enough(size_class * length)
        ):
            return length
        return self.capacity // (size_class + 1)


def pack_sequences(
    documents: DataFrame, vocabulary: str, end_id: int, layout: Layout = Layout()
) -> DataFrame:
    """Return one row per packed sequence: sequence_id, size_class, tokens (unpadded little-endian uint32) and pieces.

    Each piece records its doc_id, its start and length in the document, the document's token count (doc_tokens), and
    its offset in the sequence. Every input row is a document terminated by `end_id`, including duplicates and rows
    with no id or text. Sequence ids are unique but not consecutive. Each task emits at most one mostly unfilled sequence.
    """
    texts = limit_arrow_batch_size(documents).select(document_id(), sanitized_text())
    encoder = make_encoder_getter(documents.sparkSession, vocabulary)
    return texts.mapInArrow(
        partial(_pack_partition, encoder, end_id, layout),
        from_arrow_schema(_SEQUENCE_SCHEMA),
    )


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def fill_sequences(
    documents: Iterable[Piece], layout: Layout
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield each sequence's size class and pieces. Sequences still open at the end are repacked into the last class."""
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    next_fit_pieces: list[Piece] = []
    n_next_fit_tokens = 0

    def pack_next_fit(piece: Piece) -> Iterator[tuple[int, list[Piece]]]:
        nonlocal next_fit_pieces, n_next_fit_tokens
        if n_next_fit_tokens + len(piece.ids) > layout.capacity:
            if not layout.is_full_enough(n_next_fit_tokens):
                head, piece = piece.split(layout.capacity - n_next_fit_tokens)
                next_fit_pieces.append(head)
            yield layout.n_classes, next_fit_pieces
            next_fit_pieces, n_next_fit_tokens = [], 0
        next_fit_pieces.append(piece)
        n_next_fit_tokens += len(piece.ids)

    for remainder in documents:
        while len(remainder.ids):
            piece, remainder = remainder.split(layout.first_cut(len(remainder.ids)))
            size_class = layout.size_class(len(piece.ids))
            if size_class == layout.n_classes:
                yield from pack_next_fit(piece)
                continue
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield size_class, open_sequences.pop(size_class)

    for size_class in sorted(open_sequences):
        for piece in open_sequences[size_class]:
            yield from pack_next_fit(piece)
    if next_fit_pieces:
        yield layout.n_classes, next_fit_pieces


def _tokenize_batches(
    encoder: Encoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    end_token = np.array([end_id], TOKEN_DTYPE)
    for batch in batches:
        for rows in bounded_slices(batch["text"], SLICE_BYTES):
            for doc_id, encoded in zip(
                batch["doc_id"][rows].to_pylist(), encoder.encode(batch["text"][rows])
            ):
                token_ids = np.concatenate(
                    [encoded.values.to_numpy(), end_token], dtype=TOKEN_DTYPE
                )
                yield Piece(doc_id, len(token_ids), 0, token_ids)


def _row(sequence_id: int, size_class: int, pieces: list[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    tokens = b"".join(piece.ids.data for piece in pieces)
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "tokens": tokens,
        "pieces": piece_metadata,
    }


def _pack_partition(
    encoder: Callable[[], Encoder],
    end_id: int,
    layout: Layout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    sequences = fill_sequences(_tokenize_batches(encoder(), end_id, batches), layout)
    rows = (_row(next(sequence_ids), *sequence) for sequence in sequences)
    while batch_rows := list(islice(rows, max(_BATCH_TOKENS // layout.capacity, 1))):
        yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)
