"""Tests for tokenization, the token count rollup and sequence packing."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from adtrove.llm import packing, tokens
from adtrove.llm.queries import build_piece_manifest
from adtrove.llm.token_counts import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from adtrove.llm.tokens import Encoder, read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.tables import to_row_multiset, get_physical_plan

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000\u0301.'1éΣİ😀",
    " ^",
    "the",
    "'s",
    "Word",
]
FRAGMENTS += [*",!#$*", "  ", "'S", "J\u030c", "<|endoftext|>", "<|ENDOFTEXT|>"]


@cache
def both(name):
    return Encoder(read_vocabulary(name)), Tokenizer.from_str(read_vocabulary(name))


def encode_with_reference(text, name=WORDS):
    return both(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=2,
        max_size=5,
    )
)
@example(texts=["", "ends blank\n\n", "next"])
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoder, _ = both(name)
    assert encoder._by_word
    assert encoder.encode(pa.array(texts)[1:]).to_pylist() == [
        encode_with_reference(text, name) for text in texts[1:]
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 20)
    encoder = Encoder(read_vocabulary(WORDS))
    for text in (generate_text(1, 50), generate_text(2, 50), generate_text(1, 70)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encode_with_reference(text)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(read_vocabulary(BYTES))
    tokenizer.normalizer = normalizers.Prepend("_")
    assert Encoder(tokenizer.to_str()).encode(pa.array(["a b"])).to_pylist() == [
        tokenizer.encode("a b").ids
    ]


def test_rollup_totals_match_reference_tokenizer(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    vocabularies = {name: read_vocabulary(name) for name in (WORDS, BYTES)}
    rollup.commit(
        "nothing", insert_deltas(count_tokens(documents(spark, []), vocabularies))
    )
    assert rollup.totals().isEmpty()
    rollup.commit(
        "odd",
        insert_deltas(count_tokens(documents(spark, EDGE_CASE_ROWS), vocabularies)),
    )
    n_bytes = sum(len((text or "").encode()) for _, text in EDGE_CASE_ROWS)
    assert to_row_multiset(rollup.totals()) == to_row_multiset(
        (
            None,
            None,
            name,
            len(EDGE_CASE_ROWS),
            n_bytes,
            sum(len(encode_with_reference(text, name)) for _, text in EDGE_CASE_ROWS),
        )
        for name in vocabularies
    )


def create_token_counts_df(spark, *rows):
    columns = (
        "'en' AS lang",
        "'v1' AS tokenizer_version",
        "1L AS n_documents",
        "4 * n_tokens AS n_bytes",
    )
    return spark.createDataFrame(rows, "source string, n_tokens bigint").selectExpr(
        "*", *columns
    )


def test_delta_commits_are_idempotent_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(TokenRollup, "MAX_PARTS", 2)
    batches = {
        1: insert_deltas(
            create_token_counts_df(
                spark, ("web", 10), ("web", 20), ("news", 5), ("spam", 7)
            )
        ),
        "2/a": update_deltas(
            create_token_counts_df(spark, ("web", 10), ("news", 5)),
            create_token_counts_df(spark, ("web", 11), ("books", 5)),
        ),
        3: delete_deltas(create_token_counts_df(spark, ("spam", 7))),
    }
    for batch_id in (1, 1, 3, "2/a", 3, 1):
        TokenRollup(spark, str(tmp_path)).commit(batch_id, batches[batch_id])
    totals_df = TokenRollup(spark, str(tmp_path)).totals()
    assert to_row_multiset(totals_df) == to_row_multiset(
        [("web", "en", "v1", 2, 124, 31), ("books", "en", "v1", 1, 20, 5)]
    )


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    batch_df = insert_deltas(create_token_counts_df(spark, ("web", 10)))
    with pytest.raises(Exception, match="lost"):
        rollup.commit(
            1, batch_df.withColumn("n_tokens", F.raise_error("lost").cast("bigint"))
        )
    assert rollup.totals().isEmpty()
    rollup.commit(1, batch_df)
    assert rollup.totals().first().n_tokens == 10


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300), max_size=80),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 1]),
)
def test_sequence_of_size_class_k_has_k_pieces_of_that_class(
    lengths, n_classes, max_padding
):
    config = packing.Layout(100, n_classes, max_padding)
    input_pieces = [
        packing.Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    packed_tokens = Counter()
    for size_class, pieces in packing.fill_sequences(input_pieces, config):
        assert sum(len(piece.ids) for piece in pieces) <= 100
        assert all(piece.ids[0] == piece.start for piece in pieces)
        if size_class < n_classes:
            assert [100 // len(piece.ids) for piece in pieces] == [
                size_class
            ] * size_class
        if max_padding == 1:
            assert all(piece.start % 100 == 0 for piece in pieces)
        packed_tokens.update(
            (piece.doc_id, position) for piece in pieces for position in piece.ids
        )
    assert packed_tokens == Counter(
        (piece.doc_id, position) for piece in input_pieces for position in piece.ids
    )


def test_manifest_covers_every_token_once_with_low_padding(spark):
    rows = [
        (doc_id, generate_text(doc_id, 7 * doc_id % 900)) for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    manifest_df = build_piece_manifest(documents(spark, rows))
    assert "Exchange" not in get_physical_plan(manifest_df)
    tokenized = [(doc_id, [*encode_with_reference(text), 2]) for doc_id, text in rows]
    ids_by_doc = {
        (doc_id, len(token_ids)): token_ids for doc_id, token_ids in tokenized
    }

    packed_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(manifest_df.collect(), key=lambda piece: piece.offset):
        token_ids = ids_by_doc[piece.doc_id, piece.doc_tokens][
            piece.start : piece.start + piece.length
        ]
        assert (
            piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
            and piece.offset == sequence_lengths[piece.sequence_id]
        )
        sequence_lengths[piece.sequence_id] += piece.length
        packed_tokens.update(
            (piece.doc_id, position)
            for position in range(piece.start, piece.start + piece.length)
        )
    assert packed_tokens == Counter(
        (doc_id, position)
        for doc_id, token_ids in tokenized
        for position in range(len(token_ids))
    )
    assert (
        max(sequence_lengths.values()) <= 4096
        and sum(n_tokens < 0.98 * 4096 for n_tokens in sequence_lengths.values()) <= 3
    )


def test_empty_input_produces_empty_manifest(spark):
    assert build_piece_manifest(documents(spark, [])).isEmpty()
