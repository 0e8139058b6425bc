"""Read and write WARC archives with one Zstandard frame per record, compressed with a shared dictionary.

Per-record frames allow random access but compress poorly, because each frame repeats the common headers and
markup. A dictionary trained on the records removes that overhead. As the `.warc.zst` format specifies,
each file starts with a skippable frame containing the dictionary, so every file is self-contained.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adtrove.llm.documents import hash_sample, limit_arrow_batch_size, settle
from adtrove.operators.skew import join_small_lookup
from adtrove.sources.file_tree import list_files
from adtrove.sources.locations import Location, resolve_file_system

SUFFIX = ".warc.zst"
RESPONSE, REVISIT = "response", "revisit"

# Defined by the format specs: the dictionary frame's magic number and the identical-payload revisit profile.
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

DICTIONARY_BYTES = 112 << 10
# A dictionary mainly helps at the start of a frame, so training payloads are truncated to this size.
TRAINING_BYTES = 16 << 10
_MIN_TRAINING_RECORDS = 16
_BATCH_BYTES = 8 << 20

_INDEX = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 100,
    max_training_records: int = 2_000,
    file_bytes: int = 1 << 30,
    level: int = 6,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new folder and return the record index.

    Payloads of at least `min_revisit_bytes` are deduplicated: rows with the smallest page_id become responses and
    the rest become revisits. Null html is written as an empty payload and a null url as about:blank. Rows with a
    null page_id are never referenced. The dictionary is trained on a hash sample of up to `max_training_records`.

    The index has each record's page_id, file, offset and length; write it to a table to use `fetch_records` later.
    Tasks write hidden temporary files and only the attempts Spark accepts are committed, so retries add no duplicates.
    """
    location = Location(pages.sparkSession, folder)
    if location.exists():
        raise FileExistsError(f"{folder} exists already")
    location.make_folder()
    date = (
        (captured_at or dt.datetime.now())
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = limit_arrow_batch_size(pages).select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("n_bytes"),
    )
    dictionary = _train_dictionary(captures, date, max_training_records, level)
    records = _mark_revisits(captures, min_revisit_bytes)
    write_partition = partial(
        _write_temp_files, location.uri(), dictionary, date, file_bytes, level
    )
    index = settle(records.mapInArrow(write_partition, from_arrow_schema(_INDEX)))
    files = index.select("file").distinct()
    settle(files.mapInArrow(partial(_commit_temp_files, location.uri()), files.schema))
    return index


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from the archives under `folder`. Each file is streamed by one task.

    payload_bytes and payload_digest come from the headers. Revisit records have a null payload.
    """
    archives = (
        list_files(spark, folder).where(F.col("path").endswith(SUFFIX)).select("path")
    )
    repartitioned = archives.repartition(max(archives.count(), 1))
    return repartitioned.mapInArrow(
        partial(_read_files, Location(spark, folder).uri()), from_arrow_schema(_RECORDS)
    )


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index rows, with the same schema as `read_archives`.

    Only the requested frames and the dictionaries of their files are read.
    """
    byte_ranges = (
        index.select("file", "offset", "length")
        .repartition("file")
        .sortWithinPartitions("file", "offset")
    )
    return byte_ranges.mapInArrow(
        partial(_fetch_partition, Location(index.sparkSession, folder).uri()),
        from_arrow_schema(_RECORDS),
    )


def _mark_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add refers_to, which points duplicates at the original page, and set their payload to null."""
    eligible = captures.where(F.col("n_bytes") >= min_bytes)
    digest_groups = eligible.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n_pages")
    )
    joined = join_small_lookup(
        captures, digest_groups.where("n_pages > 1").drop("n_pages"), ["digest"]
    )
    refers_to = F.when(
        ~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")
    )
    return joined.withColumns(
        {
            "refers_to": refers_to,
            "payload": F.when(refers_to.isNull(), F.col("payload")),
        }
    )


def _train_dictionary(
    captures: DataFrame, date: str, max_records: int, level: int
) -> bytes:
    truncated = captures.withColumns(
        {name: F.substring(name, 1, TRAINING_BYTES) for name in ("url", "payload")}
    )
    records = [
        _serialise_record(row.asDict(), date)
        for row in hash_sample(truncated, "page_id", max_records).collect()
    ]
    # The trainer fails on too little input, so pad the sample when there are only a few pages.
    records = records or [
        _serialise_record(
            {"page_id": 0, "url": None, "payload": b"", "digest": "", "n_bytes": 0},
            date,
        )
    ]
    records *= -(-_MIN_TRAINING_RECORDS // len(records))
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, records, k=256, d=8, level=level
    ).as_bytes()


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    match = re.match(r"<urn:page:(-?\d+):", record_id)
    return int(match[1]) if match else None


def _serialise_record(page: dict, date: str) -> bytes:
    is_revisit = page.get("refers_to") is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _format_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        # Percent-encode the URL so that line breaks in it cannot terminate the header.
        "WARC-Target-URI": quote(
            page["url"] or b"about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(page["refers_to"], page["digest"]),
        }
    warc_header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _temp_file_name(name: str) -> str:
    return f".{name}.open"


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload") or b"") + 1_000
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _write_temp_files(
    uri: str,
    dictionary: bytes,
    date: str,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_file_system(uri)
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    pages = _iter_rows(batches)

    def write_file(first_page: dict) -> Iterator[dict]:
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}{SUFFIX}"
        with file_system.open_output_stream(
            f"{base_path}/{_temp_file_name(name)}",
            compression=None,
            buffer_size=1 << 20,
        ) as file:
            offset = file.write(
                struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
            )
            for page in chain([first_page], pages):
                length = file.write(compressor.compress(_serialise_record(page, date)))
                yield {
                    "page_id": page["page_id"],
                    "file": name,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break

    return _to_record_batches(chain.from_iterable(map(write_file, pages)), _INDEX)


def _commit_temp_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_file_system(uri)
    for batch in batches:
        for name in batch["file"].to_pylist():
            if (
                file_system.get_file_info(f"{base_path}/{name}").type
                == FileType.NotFound
            ):
                file_system.move(
                    f"{base_path}/{_temp_file_name(name)}", f"{base_path}/{name}"
                )
        yield batch


def _create_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the file's dictionary, leaving the file positioned at the first record.

    The format allows the dictionary to be absent or itself compressed.
    """
    magic, length = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(length)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode(errors="replace").strip(), "")
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _read_records(stream: BinaryIO, path: str) -> Iterator[dict]:
    while version := stream.readline():
        fields = _read_header_fields(stream)
        block = io.BytesIO(stream.read(int(fields.get("content-length", 0))))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{path} has a damaged record")
        if fields["warc-type"] in (RESPONSE, REVISIT):
            content_length = _read_header_fields(block).get("content-length", "")
            yield {
                "page_id": _parse_page_id(fields["warc-record-id"]),
                "url": fields.get("warc-target-uri"),
                "record_type": fields["warc-type"],
                "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
                "payload_bytes": (
                    int(content_length) if content_length.isdecimal() else None
                ),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix(
                    "sha256:"
                )
                or None,
                "payload": block.read() if fields["warc-type"] == RESPONSE else None,
            }


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_file_system(uri)
    for path in map(itemgetter("path"), _iter_rows(batches)):
        with file_system.open_input_file(f"{base_path}/{path}") as file:
            decompressed = io.BufferedReader(
                _create_decompressor(file).stream_reader(file, read_across_frames=True)
            )
            yield from _to_record_batches(_read_records(decompressed, path), _RECORDS)


def _fetch_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_file_system(uri)
    for path, entries in groupby(_iter_rows(batches), itemgetter("file")):
        with file_system.open_input_file(f"{base_path}/{path}") as file:
            decompress = _create_decompressor(file).decompress
            frames = (
                io.BytesIO(decompress(file.read_at(entry["length"], entry["offset"])))
                for entry in entries
            )
            yield from _to_record_batches(
                (record for frame in frames for record in _read_records(frame, path)),
                _RECORDS,
            )
