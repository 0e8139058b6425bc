"""Builders for minimal synthetic media files with valid headers but no real image or audio data."""

from __future__ import annotations

import struct


def _jpeg_segment(marker: int, body: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body


def jpeg(width: int, height: int, frame: int = 0xC0, preview: bytes = b"") -> bytes:
    header = _jpeg_segment(frame, struct.pack(">BHHB3x", 8, height, width, 1))
    return (
        b"\xff\xd8" + _jpeg_segment(0xE1, b"Exif\0\0" + preview) + header + b"\xff\xd9"
    )


def png(width: int, height: int) -> bytes:
    return b"\x89PNG\r\n\x1a\n" + struct.pack(">I4sII9x", 13, b"IHDR", width, height)


def gif(width: int, height: int) -> bytes:
    return b"GIF89a" + struct.pack("<HH3x", width, height)


def riff_chunk(chunk_id: bytes, body: bytes, declared_size: int | None = None) -> bytes:
    return (
        chunk_id
        + struct.pack("<I", len(body) if declared_size is None else declared_size)
        + body
        + b"\0" * (len(body) % 2)
    )


def riff(form_type: bytes, *chunks: bytes) -> bytes:
    return riff_chunk(b"RIFF", form_type + b"".join(chunks))


def lossy_webp(width: int, height: int) -> bytes:
    return riff(
        b"WEBP",
        riff_chunk(
            b"VP8 ", b"\0\0\0\x9d\x01\x2a" + struct.pack("<HH", width | 0x4000, height)
        ),
    )


def lossless_webp(width: int, height: int) -> bytes:
    return riff(
        b"WEBP",
        riff_chunk(
            b"VP8L",
            b"\x2f" + struct.pack("<I", width - 1 | (height - 1) << 14 | 1 << 28),
        ),
    )


def extended_webp(width: int, height: int) -> bytes:
    canvas_size = (width - 1).to_bytes(3, "little") + (height - 1).to_bytes(3, "little")
    return riff(b"WEBP", riff_chunk(b"VP8X", bytes(4) + canvas_size))


def wav_format_chunk(sample_rate: int, channels: int = 1, format_tag: int = 1) -> bytes:
    return riff_chunk(
        b"fmt ",
        struct.pack("<HHIIHH", format_tag, channels, sample_rate, 0, 2 * channels, 16),
    )


def wav(n_frames: int, sample_rate: int, channels: int = 1) -> bytes:
    return riff(
        b"WAVE",
        wav_format_chunk(sample_rate, channels),
        riff_chunk(b"data", bytes(2 * channels * n_frames)),
    )
