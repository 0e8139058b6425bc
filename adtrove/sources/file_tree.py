"""Distributed writing, listing and reading of file trees.

Spark's built-in `binaryFile` source is unsuitable for a media tree: it holds the entire listing in one
process, and it skips names that start with a dot or an underscore, which audits must include. Spark also
has no sink for writing individual files.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from adtrove.session import checkpoint
from adtrove.sources.locations import Location, resolve_file_system

# Name and path length limits of common file systems.
MAX_NAME_BYTES = 255
MAX_PATH_BYTES = 4_095

# Target bytes per task, and the cost in bytes of opening a file: a remote request, or a disk block if mounted.
TASK_BYTES = 256 << 20
OPEN_COST_BYTES = 64 << 10
MOUNTED_OPEN_COST_BYTES = 4 << 10
# Up to this size, creating or locating a file takes longer than transferring its content.
SMALL_FILE_BYTES = 16 << 10
# Limits on how much a task reads or lists before it emits a batch.
BATCH_BYTES = 32 << 20
NAMES_PER_BATCH = 10_000
# Number of files that a task prefetches from disk at once.
FILES_AHEAD = 128
# Folder sizes are heavily skewed, so use several tasks per core to balance the load.
LISTING_TASKS_PER_CORE = 8

_ENTRIES = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def is_file_name(name: Column) -> Column:
    """Return whether `name` is a valid file or folder name."""
    return (
        ~name.isin("", ".", "..")
        & ~name.rlike(r"[/\x00]")
        & (F.octet_length(name) <= MAX_NAME_BYTES)
    )


def write_files(files: DataFrame, root: str, may_exist: bool = False) -> int:
    """Write each row's content to its unique path under `root`, which must not exist unless `may_exist` is set.

    Returns the number of rows skipped because their path is invalid: it would escape the root, is too
    long, or is a parent folder of another path. Task retries are idempotent.

    Large files are written by the task that holds them, so their content is never shuffled. Small files are
    repartitioned evenly first, regardless of their order or how many fit into one input split.
    """
    spark = files.sparkSession
    location = Location(spark, root)
    if location.exists() and not may_exist:
        raise FileExistsError(f"{root} exists already")
    uri = location.uri()
    file_system, base = resolve_file_system(uri)
    file_system.create_dir(base)

    path = F.col("path")
    is_valid_path = _has_valid_segments(path) & (
        F.octet_length(path) < MAX_PATH_BYTES - len(base.encode())
    )

    # Create all folders first, so that a name conflict between a folder and a file resolves deterministically.
    folders = files.where(is_valid_path).groupBy(_folder(path).alias("path")).count()
    n_files = (
        folders.mapInArrow(partial(_make_folders, uri), folders.schema)
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )

    df = files.select(F.when(is_valid_path, path).alias("path"), "content")
    unwritten_df = df.mapInArrow(
        partial(_write_batches, uri, SMALL_FILE_BYTES + 1), df.schema
    )
    repartitioned_df = _repartition_for_write(
        unwritten_df, _choose_task_count(spark, uri, n_files)
    )
    return repartitioned_df.mapInArrow(
        partial(_write_batches, uri, 0), df.schema
    ).count()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return each file's path relative to `root`, size and modified_at (UTC), listing each level in parallel."""
    list_fn = partial(_list_folders, Location(spark, root).uri())
    schema = from_arrow_schema(_ENTRIES, prefer_timestamp_ntz=True)
    folders = spark.range(0, 1, numPartitions=1).select(F.lit("").alias("path"))
    levels = []
    while True:
        levels.append(checkpoint(folders.mapInArrow(list_fn, schema)))
        subfolders = levels[-1].where("is_folder").select("path")
        if not (n_folders := subfolders.count()):
            return (
                reduce(DataFrame.union, levels)
                .where(~F.col("is_folder"))
                .drop("is_folder")
            )
        folders = subfolders.repartition(
            min(
                n_folders,
                LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Add a content column to the output of `list_files`, repartitioning first to avoid skew from large folders.

    Small files are read in the order they were written, which matches their layout on disk.
    """
    spark = listing.sparkSession
    uri = Location(spark, root).uri()
    is_small = F.col("size") <= SMALL_FILE_BYTES
    totals = listing.groupBy(is_small).agg(F.count("*"), F.sum("size")).collect()
    n_tasks = {
        small: _choose_task_count(spark, uri, n_files, n_bytes)
        for small, n_files, n_bytes in totals
    }

    sort_cols = ["modified_at", "path"]
    large_df = listing.where(~is_small).repartition(n_tasks.get(False, 1), "path")
    small_df = (
        listing.where(is_small)
        .repartitionByRange(n_tasks.get(True, 1), *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    schema = StructType([*listing.schema, StructField("content", BinaryType())])
    return large_df.union(small_df).mapInArrow(partial(_read_batches, uri), schema)


def _has_valid_segments(path: Column) -> Column:
    """Return whether every segment of `path` satisfies `is_file_name`. Only long paths need to be split."""
    padded_path = F.concat(F.lit("/"), path, F.lit("/"))
    is_invalid = (
        padded_path.contains("//")
        | padded_path.contains("/./")
        | padded_path.contains("/../")
        | path.contains("\0")
    )
    return F.when(F.octet_length(path) <= MAX_NAME_BYTES, ~is_invalid).otherwise(
        F.forall(F.split(path, "/"), is_file_name)
    )


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def _choose_task_count(
    spark: SparkSession, uri: str, n_files: int, n_bytes: int = 0
) -> int:
    """Return the number of tasks for processing files under `uri`, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    cost_bytes = n_bytes + n_files * (
        MOUNTED_OPEN_COST_BYTES if uri.startswith("file:") else OPEN_COST_BYTES
    )
    return n_cores * max(math.ceil(cost_bytes / TASK_BYTES / n_cores), 1)


def _repartition_for_write(files: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition `files` evenly. Folder order varies by partition, as file creation is serialized per folder."""
    sort_key = F.xxhash64(_folder(F.col("path")), F.spark_partition_id())
    return files.repartition(n_tasks, "path").sortWithinPartitions(sort_key)


def _make_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_file_system(uri)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            file_system.create_dir(f"{base}/{folder}")
        yield batch


def _supports_file_descriptors(file_system: FileSystem) -> bool:
    """Return whether direct system calls can be used, which are much cheaper than streams for small files."""
    return isinstance(file_system, LocalFileSystem) and hasattr(os, "posix_fadvise")


def _write_mounted_file(path: str, content: memoryview) -> bool:
    try:
        descriptor = os.open(
            path.encode(), os.O_WRONLY | os.O_CREAT | os.O_TRUNC, 0o666
        )
    except IsADirectoryError:
        return False
    try:
        while content:
            content = content[os.write(descriptor, content) :]
    finally:
        os.close(descriptor)
    return True


def _write_file(file_system: FileSystem, path: str, content: pa.Buffer) -> bool:
    if _supports_file_descriptors(file_system):
        return _write_mounted_file(path, memoryview(content))
    try:
        stream = file_system.open_output_stream(path, compression=None)
    except OSError:
        if file_system.get_file_info(path).type == FileType.Directory:
            return False
        raise
    with stream:
        stream.write(content)
    return True


def _write_batches(
    uri: str, min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the files of at least `min_bytes` and yield the rows that weren't written."""
    file_system, base = resolve_file_system(uri)
    for batch in batches:
        contents = (content.as_buffer() for content in batch["content"])
        unwritten_mask = [
            path is None
            or len(content) < min_bytes
            or not _write_file(file_system, f"{base}/{path}", content)
            for path, content in zip(batch["path"].to_pylist(), contents)
        ]
        yield batch.filter(pa.array(unwritten_mask, pa.bool_()))


def _entries(
    file_system: FileSystem, folder: str
) -> Iterator[tuple[str, bool, int | None, int | None]]:
    """Yield (path, is_folder, size, mtime in microseconds) for each file and subfolder in `folder`.

    Mounted folders are listed lazily. On other file systems, PyArrow can only fetch the full listing at once.
    """
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(folder) as dir_entries:
            for entry in dir_entries:
                if entry.is_dir():
                    yield entry.path, True, None, None
                elif entry.is_file():
                    yield entry.path, False, entry.stat().st_size, entry.stat().st_mtime_ns // 1_000
        return
    for entry in file_system.get_file_info(FileSelector(folder)):
        if entry.type == FileType.Directory:
            yield entry.path, True, None, None
        elif entry.is_file:
            yield entry.path, False, entry.size, entry.mtime_ns // 1_000


def _list_entries_eagerly(file_system: FileSystem, folder: str) -> Iterator[tuple]:
    """Like `_entries`, but descend into a single subfolder immediately, since deferring it adds no parallelism."""
    while folder:
        first_folder, n_folders = None, 0
        for entry in _entries(file_system, folder):
            n_folders += entry[1]
            if entry[1] and n_folders == 1:
                first_folder = entry
            else:
                yield entry
        if n_folders > 1:
            yield first_folder
        folder = first_folder[0] if n_folders == 1 else None


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_file_system(uri)
    folders = (
        f"{base}/{folder}".rstrip("/")
        for batch in batches
        for folder in batch["path"].to_pylist()
    )
    entries = (
        entry
        for folder in folders
        for entry in _list_entries_eagerly(file_system, folder)
    )
    while chunk := [
        (path[len(base) + 1 :], *metadata)
        for path, *metadata in islice(entries, NAMES_PER_BATCH)
    ]:
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ENTRIES)


def _read_mounted_contents(files: list[tuple[str, int]]) -> Iterator[bytes]:
    """Like `_read_contents`, for a small group of files. Prefetch the start of each before blocking on a read."""
    descriptors = []
    try:
        for path, _ in files:
            descriptors.append(os.open(path, os.O_RDONLY))
            os.posix_fadvise(
                descriptors[-1], 0, SMALL_FILE_BYTES, os.POSIX_FADV_WILLNEED
            )
        for descriptor, (_, size) in zip(descriptors, files):
            yield b"".join(
                iter(partial(os.read, descriptor, max(size, SMALL_FILE_BYTES)), b"")
            )
    finally:
        for descriptor in descriptors:
            os.close(descriptor)


def _read_contents(
    file_system: FileSystem, files: list[tuple[str, int]]
) -> Iterator[bytes]:
    """Yield the full content of each file. `files` holds (path, listed size) pairs, whose sizes may be stale."""
    if _supports_file_descriptors(file_system):
        for start in range(0, len(files), FILES_AHEAD):
            yield from _read_mounted_contents(files[start : start + FILES_AHEAD])
        return
    for path, _ in files:
        with file_system.open_input_file(path) as file:
            yield file.read()


def _read_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_file_system(uri)
    for batch in batches:
        files = [
            (f"{base}/{path}", size)
            for path, size in zip(batch["path"].to_pylist(), batch["size"].to_pylist())
        ]
        contents, n_bytes = [], 0
        for end, content in enumerate(_read_contents(file_system, files), start=1):
            contents.append(content)
            n_bytes += len(content)
            if n_bytes >= BATCH_BYTES or end == batch.num_rows:
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0
