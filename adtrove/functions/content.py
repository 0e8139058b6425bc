"""Extract metadata from binary file content: size, checksum, image dimensions and audio duration.

JPEG and WAV headers contain a variable number of length-prefixed blocks, so headers are parsed in Python,
directly from the Arrow buffers and without decoding pixels or samples.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_HEADER = pa.struct(
    {"format": pa.string(), "width": pa.int32(), "height": pa.int32()}
)
AUDIO_HEADER = pa.struct(
    {
        "channels": pa.int32(),
        "sample_rate": pa.int64(),
        "n_frames": pa.int64(),
        "duration": pa.float64(),
    }
)

_MAX_DIMENSION = 2**31 - 1
_PNG_PREFIX = b"\x89PNG\r\n\x1a\n\x00\x00\x00\x0dIHDR"
# JPEG markers: start of frame (SOF), standalone (no length field), and those that are invalid before the SOF.
_JPEG_SOF_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_JPEG_STANDALONE_MARKERS = frozenset(range(0xD0, 0xD8)) | {0x01}
_JPEG_INVALID_MARKERS = frozenset({0x00, 0xD8, 0xD9, 0xDA})
_WAVE_FORMAT_PCM = 1


def byte_size(content: Column | str) -> Column:
    """Return the size of `content` in bytes."""
    return F.octet_length(content).cast("bigint")


def checksum(content: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of `content`, used as its identifier throughout the store."""
    return F.sha2(content, 256)


def _parse_jpeg_dimensions(data: memoryview) -> tuple[int, int] | None:
    # Skip entire segments so that an embedded thumbnail's SOF marker is never mistaken for the image's.
    offset = 2
    while True:
        prefix, marker = struct.unpack_from("BB", data, offset)
        if prefix != 0xFF or marker in _JPEG_INVALID_MARKERS:
            return None
        if marker in _JPEG_SOF_MARKERS:
            length, height, width = struct.unpack_from(">HxHH", data, offset + 2)
            return (width, height) if length >= 7 else None
        if marker == 0xFF:
            offset += 1
        elif marker in _JPEG_STANDALONE_MARKERS:
            offset += 2
        else:
            offset += 2 + struct.unpack_from(">H", data, offset + 2)[0]


def _parse_webp_dimensions(data: memoryview) -> tuple[int, int] | None:
    chunk_id = bytes(data[12:16])
    if chunk_id == b"VP8 " and bytes(data[23:26]) == b"\x9d\x01\x2a":
        width, height = struct.unpack_from("<HH", data, 26)
        return width & 0x3FFF, height & 0x3FFF
    if chunk_id == b"VP8L" and bytes(data[20:21]) == b"\x2f":
        (bits,) = struct.unpack_from("<I", data, 21)
        return (bits & 0x3FFF) + 1, (bits >> 14 & 0x3FFF) + 1
    if chunk_id == b"VP8X":
        width, height = struct.unpack_from("3s3s", data, 24)
        return int.from_bytes(width, "little") + 1, int.from_bytes(height, "little") + 1
    return None


def _parse_image_header(data: memoryview) -> tuple[str, int, int] | None:
    signature = bytes(data[:16])
    if signature.startswith(b"\xff\xd8"):
        image_format, dimensions = "jpeg", _parse_jpeg_dimensions(data)
    elif signature == _PNG_PREFIX:
        image_format, dimensions = "png", struct.unpack_from(">II", data, 16)
    elif signature.startswith((b"GIF87a", b"GIF89a")):
        image_format, dimensions = "gif", struct.unpack_from("<HH", data, 6)
    elif signature.startswith(b"RIFF") and signature[8:12] == b"WEBP":
        image_format, dimensions = "webp", _parse_webp_dimensions(data)
    else:
        return None
    if dimensions is None or not all(
        1 <= dimension <= _MAX_DIMENSION for dimension in dimensions
    ):
        return None
    return image_format, *dimensions


def _parse_audio_header(data: memoryview) -> tuple[int, int, int, float] | None:
    if struct.unpack_from("4s4x4s", data) != (b"RIFF", b"WAVE"):
        return None
    offset, fmt_fields = 12, None
    while True:
        chunk_id, length = struct.unpack_from("<4sI", data, offset)
        offset += 8
        if chunk_id == b"data":
            break
        if chunk_id == b"fmt " and fmt_fields is None:
            fmt_fields = struct.unpack_from("<HHI4xH2x", data[offset : offset + length])
        offset += length + length % 2
    if fmt_fields is None or fmt_fields[0] != _WAVE_FORMAT_PCM or 0 in fmt_fields:
        return None
    _, channels, sample_rate, frame_size = fmt_fields
    n_frames = min(length, len(data) - offset) // frame_size
    return channels, sample_rate, n_frames, n_frames / sample_rate


def _try_parse_header(
    parse: Callable[[memoryview], tuple | None], content: pa.BinaryScalar
) -> tuple | None:
    try:
        return parse(memoryview(content.as_buffer())) if content.is_valid else None
    except struct.error:
        # The header is truncated.
        return None


def image_header(content: pa.BinaryScalar) -> tuple | None:
    """Return the `IMAGE_HEADER` fields of a JPEG, PNG, GIF or WebP image, or None if parsing fails."""
    return _try_parse_header(_parse_image_header, content)


def audio_header(content: pa.BinaryScalar) -> tuple | None:
    """Return the `AUDIO_HEADER` fields of a PCM WAV file, or None for any other content.

    For a truncated file, only the frames actually present are counted.
    """
    return _try_parse_header(_parse_audio_header, content)
