"""Shared helpers for the corpus operators: text normalization, document keys, checkpointing and sampling."""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.session import checkpoint

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Scripts without spaces between words: Thai, Lao, Myanmar, Khmer and related scripts; then Han, kana, Bopomofo and Yi.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{1AAF}\x{1B00}-\x{1B7F}\x{A980}-\x{A9FF}"
    r"\x{AA60}-\x{AADF}\x{3005}-\x{312F}\x{31A0}-\x{31FF}\x{3400}-\x{A48F}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}"
    r"\x{1AFF0}-\x{1B16F}\x{20000}-\x{3FFFF}"
)

_SESSION_CONF_LOCK = threading.Lock()

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def extract_words(text: Column) -> Column:
    """Extract lowercase alphanumeric words. In unspaced scripts, each character with its combining marks is a word."""
    # The first character class is a fast path that rejects most characters with one comparison.
    spaced_text = F.regexp_replace(
        F.lower(text),
        rf"[[^\x00-\x{{0DFF}}]&&[{UNSPACED_SCRIPT_RANGES}]]\p{{M}}*",
        " $0 ",
    )
    return F.regexp_extract_all(spaced_text, F.lit(WORD_PATTERN), 0)


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return the `document` column, a composite key of ID and text hash that also defines document order.

    Duplicate rows share a key. Different texts with the same ID are distinct documents, and null IDs sort last.
    """
    is_null_id = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(
        is_null_id, document_id(), F.xxhash64("text").alias("text_hash")
    ).alias("document")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Nest each row in a `row` struct alongside its `document_key` to avoid column name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 4 MB unless it is already configured, and return `rows` unchanged.

    Spark's default is 64 MB, and each task holds several copies of a batch outside the JVM heap.
    """
    conf = rows.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "4000k")
    return rows


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and delete the upstream shuffle files immediately instead of waiting for garbage collection."""
    conf = rows.sparkSession.conf
    with _SESSION_CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            # A DataFrame captures this setting when it is created.
            df_with_cleanup = rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(df_with_cleanup)


def hash_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by the hash of `key`. Rows are prefiltered before a single task gathers them."""
    fraction = 2 * max_rows / max(rows.agg(F.approx_count_distinct(key)).first()[0], 1)
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return (
        rows.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, *rows.columns)
        .limit(max_rows)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return doc_id, text and label (0 or 1) for at most `max_documents` IDs with a `label_col` value in `labels`.

    Null labels are ignored, and an ID with conflicting labels resolves to 1.
    """
    valid_labels = labels.select(
        document_id(), F.col(label_col).cast("int").alias("label")
    ).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("label") > 0).cast("int").alias("label")
    )
    sample_df = checkpoint(hash_sample(deduped_labels, "doc_id", max_documents))
    return (
        limit_arrow_batch_size(documents)
        .select(document_id(), sanitized_text())
        .join(F.broadcast(sample_df), "doc_id")
    )
