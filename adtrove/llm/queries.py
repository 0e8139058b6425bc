"""Queries that run each operator with its production parameters over a full table of an export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.llm import (
    packing,
    personal_data,
    quality,
    secret_scan,
    token_counts,
    toxicity,
    warc,
)
from adtrove.llm.decontamination import find_contamination
from adtrove.llm.jaccard import JaccardJoin, SimilarityConfig
from adtrove.llm.line_dedup import remove_duplicate_blocks
from adtrove.llm.spans import build_span_report
from adtrove.llm.tokens import read_vocabulary
from adtrove.session import new_scratch_folder
from adtrove.sources.inputs import export_path
from adtrove.sources.locations import Location

COUNTED_TOKENIZERS = ("word_bpe_49k", "byte_bpe_50k")
PACKING_TOKENIZER = "word_bpe_49k"
END_OF_DOCUMENT = 2

TOXICITY_THRESHOLD = 0.7

TASK_BYTES = 2_000_000
ROW_GROUP_BYTES = 128_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the documents, pages, labels or benchmark table of an export.

    Text is expensive to process per byte, so a single file that is likely one row group is repartitioned by id.
    """
    path = export_path(data_dir, name)
    df = spark.read.parquet(path)
    location = Location(spark, path)
    if location.is_file() and 2 * TASK_BYTES <= location.size() <= ROW_GROUP_BYTES:
        return df.repartition(location.size() // TASK_BYTES, df[0])
    return df


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens with each of the `COUNTED_TOKENIZERS`, ready to commit to a rollup."""
    vocabularies = {
        version: read_vocabulary(f"{version}.json") for version in COUNTED_TOKENIZERS
    }
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabularies
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read the records back, recomputing payload sizes and digests."""
    archive_dir = new_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item id and containment score."""
    leaks = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "document.doc_id", "item_id", "n_item_shingles", "n_shared", "containment"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model and return each document's statistics and whether it passes the rules and the model."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(documents, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    findings = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return build_span_report(findings, [rule.kind for rule in secret_scan.BASE_RULES])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report the number of lines removed."""
    deduplicated = remove_duplicate_blocks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("row.doc_id", "text", "n_lines", "n_removed_lines")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest doc_id in its connected component of near-duplicates.

    Two documents are linked if their three-word shingles have a Jaccard similarity of at least 90%.
    """
    similarity_join = JaccardJoin(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, min_percent=90),
    )
    return similarity_join.components().select(
        "document.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return build_span_report(findings, [rule.kind for rule in personal_data.BASE_RULES])


def build_piece_manifest(documents: DataFrame) -> DataFrame:
    """Pack `documents` into 4,096-token sequences and return each piece's position and token id checksum."""
    sequences = packing.pack_sequences(
        documents, read_vocabulary(f"{PACKING_TOKENIZER}.json"), END_OF_DOCUMENT
    )
    bytes_per_token = packing.TOKEN_DTYPE.itemsize
    token_ids = F.substring(
        "tokens",
        (F.col("offset") * bytes_per_token + 1).cast("int"),
        (F.col("length") * bytes_per_token).cast("int"),
    )
    return sequences.select("sequence_id", "tokens", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_piece_manifest` on all documents."""
    return build_piece_manifest(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are held out from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "clause_weight",
    )
