"""Command-line interface for the corpus operators: `python -m adtrove.llm --help`."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from adtrove import cli
from adtrove.llm import packing, queries, warc
from adtrove.llm.token_counts import (
    TOTALS_SCHEMA,
    TokenRollup,
    count_tokens,
    update_deltas,
)
from adtrove.llm.tokens import read_vocabulary
from adtrove.sources.schemas import empty_dataframe


def commit_token_counts(
    spark: SparkSession,
    rollup_path: str,
    batch_id: str,
    added_path: str | None = None,
    removed_path: str | None = None,
    tokenizer: str = queries.PACKING_TOKENIZER,
) -> DataFrame:
    """Idempotently apply a batch of added and removed documents to the stored token totals, and return the totals.

    For an updated document, include its old row in `removed_path` and its new row in `added_path`.
    """
    vocabularies = {tokenizer: read_vocabulary(f"{tokenizer}.json")}
    removed_counts, added_counts = (
        (
            count_tokens(spark.read.parquet(path), vocabularies)
            if path
            else empty_dataframe(spark, TOTALS_SCHEMA)
        )
        for path in (removed_path, added_path)
    )
    rollup = TokenRollup(spark, rollup_path)
    rollup.commit(
        f"{tokenizer}/{batch_id}", update_deltas(removed_counts, added_counts)
    )
    return rollup.totals()


def write_archives(spark: SparkSession, pages_path: str, folder: str) -> DataFrame:
    """Write a table of pages to a new directory as dictionary-compressed WARC files, and return their index."""
    return warc.write_archives(spark.read.parquet(pages_path), folder)


def pack_documents(
    spark: SparkSession,
    documents_path: str,
    tokenizer: str = queries.PACKING_TOKENIZER,
    end_id: int = queries.END_OF_DOCUMENT,
    capacity: int = packing.Layout.capacity,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences. The output includes the token IDs."""
    vocabulary = read_vocabulary(f"{tokenizer}.json")
    return packing.pack_sequences(
        spark.read.parquet(documents_path), vocabulary, end_id, packing.Layout(capacity)
    )


JOBS = (commit_token_counts, write_archives, pack_documents)
QUERIES = (
    queries.archive_pages,
    queries.benchmark_leaks,
    queries.quality_verdicts,
    queries.secret_findings,
    queries.deduplicated_lines,
    queries.near_duplicate_components,
    queries.personal_data_findings,
    queries.packed_pieces,
    queries.toxicity_scores,
)


def build_parser() -> argparse.ArgumentParser:
    queries_by_name = {query.__name__: query for query in QUERIES}
    return cli.build_parser(
        "Prepare a corpus for training language models.", JOBS, queries_by_name
    )
