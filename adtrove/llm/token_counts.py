"""Incrementally maintained token totals by source, language and tokenizer version.

All measures are additive, so corpus changes are expressed as signed deltas: an insert adds a document's counts,
a delete subtracts them, and an update does both. A commit stores a batch's deltas summed per group. Its cost
depends on the batch size rather than the corpus size, and existing documents are never retokenized.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adtrove.llm.documents import document_id, limit_arrow_batch_size, sanitized_text
from adtrove.llm.tokens import SLICE_BYTES, Encoder, make_encoder_getter
from adtrove.llm.words import bounded_slices
from adtrove.sources.tables import StoredTable

GROUP = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_bytes", "n_tokens")

TOTALS_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in GROUP),
        *(StructField(name, LongType()) for name in MEASURES),
    ]
)


def count_tokens(documents: DataFrame, vocabularies: Mapping[str, str]) -> DataFrame:
    """Return doc_id and the `GROUP` and `MEASURES` columns for every row and tokenizer version.

    `vocabularies` maps each version to its tokenizer JSON. Null text has zero tokens, a null source or language
    forms its own group, and duplicate rows are counted separately.
    """
    texts = documents.select(
        document_id(),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        sanitized_text(),
    )
    schema = "doc_id bigint, source string, lang string, tokenizer_version string, n_bytes bigint, n_tokens bigint"
    encoders = {
        version: make_encoder_getter(documents.sparkSession, vocabularies[version])
        for version in vocabularies
    }
    counts = limit_arrow_batch_size(texts).mapInArrow(
        partial(_count_batch_tokens, encoders), schema
    )
    return counts.withColumn("n_documents", F.lit(1).cast("bigint")).select(
        "doc_id", *GROUP, *MEASURES
    )


def _count_batch_tokens(
    encoders: dict[str, Callable[[], Encoder]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], SLICE_BYTES):
            texts = batch["text"][row_slice]
            metadata = batch[row_slice].drop_columns("text")
            for version, get_encoder in encoders.items():
                yield (
                    metadata.append_column(
                        "tokenizer_version", pa.repeat(version, len(texts))
                    )
                    .append_column("n_bytes", pc.binary_length(texts).cast(pa.int64()))
                    .append_column(
                        "n_tokens",
                        pc.list_value_length(get_encoder().encode(texts)).cast(
                            pa.int64()
                        ),
                    )
                )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents, given their `count_tokens` output."""
    return counts.select(*GROUP, *MEASURES)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents. `counts` must be the counts they were inserted with."""
    return counts.select(*GROUP, *((-F.col(name)).alias(name) for name in MEASURES))


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose counts, source or language changed."""
    return delete_deltas(before).union(insert_deltas(after))


def _aggregate_deltas(changes: DataFrame) -> DataFrame:
    """Sum the deltas per group, dropping groups whose measures all net to zero. Null measures count as 0."""
    sums = changes.groupBy(*GROUP).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in MEASURES)
    )
    return sums.filter(F.greatest(*(F.abs(name) for name in MEASURES)) > 0)


class TokenRollup:
    """Token totals stored at `path`. Commits commute, so batches can arrive in any order and from multiple writers."""

    MAX_PARTS = 32

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, TOTALS_SCHEMA)

    def commit(self, batch_id: str | int, changes: DataFrame) -> None:
        """Apply a batch of deltas atomically. Idempotent: committing the same `batch_id` again has no effect."""
        self._table.append(
            _aggregate_deltas(changes),
            label=hashlib.sha256(str(batch_id).encode()).hexdigest()[:32],
        )
        self._table.compact(self.MAX_PARTS, fold=_aggregate_deltas)

    def totals(self) -> DataFrame:
        """Return document, byte and token totals per group. A delete committed before its insert shows as negative."""
        return _aggregate_deltas(self._table.read())
