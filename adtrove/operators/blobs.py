"""Extract metadata from downloaded blobs. Extraction runs map-side, so only the metadata is shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from adtrove.functions.content import (
    AUDIO_HEADER,
    IMAGE_HEADER,
    audio_header,
    byte_size,
    checksum,
    image_header,
)
from adtrove.functions.names import AUDIO, IMAGE, MEDIA_TYPES, VIDEO
from adtrove.functions.text import format_dims
from adtrove.operators.skew import join_lookup
from adtrove.session import checkpoint

BLOB_KEY = ["url", "type"]

_HEADER_READERS = {
    IMAGE: (image_header, IMAGE_HEADER),
    AUDIO: (audio_header, AUDIO_HEADER),
}


def with_headers(df: DataFrame) -> DataFrame:
    """Replace content with image and audio header structs, populating the one for the row's type if readable.

    Unlike a UDF, mapInArrow doesn't make Spark buffer the content while waiting for the Python worker.
    Content of other types, notably video, is never sent to Python.
    """
    header_fields = [
        StructField(name, from_arrow_type(dtype))
        for name, (_, dtype) in _HEADER_READERS.items()
    ]
    pruned = df.withColumn(
        "content", F.when(F.col("type").isin(*_HEADER_READERS), F.col("content"))
    )
    return pruned.mapInArrow(
        _read_headers, StructType([*df.drop("content").schema, *header_fields])
    )


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = list(zip(batch["type"].to_pylist(), batch["content"]))
        for name, (read_header, dtype) in _HEADER_READERS.items():
            headers = [
                read_header(content) if media_type == name else None
                for media_type, content in files
            ]
            batch = batch.append_column(name, pa.array(headers, dtype))
        yield batch.drop_columns("content")


def _headers_by_url(blobs: DataFrame, media_type: str) -> DataFrame:
    headers = with_headers(blobs.where(F.col("type") == media_type))
    return headers.select("url", f"{media_type}.*").dropDuplicates(["url"])


def image_dimensions(blobs: DataFrame) -> DataFrame:
    """Return the format and pixel dimensions of each downloaded image, or nulls if it is unreadable."""
    return _headers_by_url(blobs, IMAGE).withColumn(
        "dims", format_dims("width", "height")
    )


def audio_duration(blobs: DataFrame) -> DataFrame:
    """Return the layout and duration of each audio track, or nulls if it is unreadable."""
    return _headers_by_url(blobs, AUDIO)


def _with_size_and_checksum(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"size": byte_size("content"), "checksum": checksum("content")}
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Replace the content column with its size and checksum."""
    return _with_size_and_checksum(df).drop("content")


def measure(df: DataFrame) -> DataFrame:
    """Like `fingerprint`, but also add dims for readable images and duration for readable audio tracks."""
    metadata_columns = {
        "dims": format_dims("image.width", "image.height"),
        "duration": F.col("audio.duration"),
    }
    return (
        with_headers(_with_size_and_checksum(df))
        .withColumns(metadata_columns)
        .drop(*_HEADER_READERS)
    )


def measure_downloads(blobs: DataFrame) -> DataFrame:
    """Apply `measure` to media downloads. Empty downloads are treated as failed and dropped."""
    return measure(
        blobs.where(F.col("type").isin(*MEDIA_TYPES) & (byte_size("content") > 0))
    )


def pair_measured_downloads(download_metadata: DataFrame) -> DataFrame:
    """Aggregate the output of `measure_downloads` to one row per image or video that a page can reference.

    Video rows take audio_size, audio_checksum and duration from their audio track. A single aggregation
    both deduplicates downloads and pairs video with audio. If downloads of the same URL and type differ,
    all metadata comes from one of them, preferring a readable one.
    """
    is_audio = F.col("type") == AUDIO
    media_metadata = F.max(F.when(~is_audio, F.struct("dims", "size", "checksum")))
    audio_metadata = F.max(F.when(is_audio, F.struct("duration", "size", "checksum")))
    media_type = F.when(is_audio, VIDEO).otherwise(F.col("type")).alias("type")
    return download_metadata.groupBy("url", media_type).agg(
        *(media_metadata[name].alias(name) for name in ("size", "checksum", "dims")),
        *(audio_metadata[name].alias(f"audio_{name}") for name in ("size", "checksum")),
        audio_metadata["duration"].alias("duration"),
    )


def pair_video_audio(blobs: DataFrame) -> DataFrame:
    """Extract download metadata and pair each video with its audio track."""
    return pair_measured_downloads(measure_downloads(blobs))


def get_complete_pairs(blobs: DataFrame) -> DataFrame:
    """Return videos that can be collected: those with non-empty content and a readable audio track."""
    pairs = pair_video_audio(blobs.where(F.col("type").isin(VIDEO, AUDIO)))
    return pairs.where(F.col("size").isNotNull() & F.col("duration").isNotNull()).drop(
        "type", "dims"
    )


def profile_blobs(blobs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each blob's size and checksum, and whether its checksum or URL is already in the inventory."""
    profiles = checkpoint(fingerprint(blobs).dropDuplicates(BLOB_KEY))
    known_checksums = inventory.groupBy("checksum").agg(
        F.count_distinct("file_name").alias("n_known_files")
    )
    known_urls = (
        inventory.select(*BLOB_KEY).distinct().withColumn("known_url", F.lit(True))
    )
    return (
        join_lookup(profiles, known_checksums, ["checksum"])
        .join(known_urls, BLOB_KEY, "left")
        .select(*BLOB_KEY, "size", "checksum", "n_known_files", "known_url")
        .fillna({"n_known_files": 0, "known_url": False})
    )
