"""Tests for the partitioning and ordering of reads and writes on directory trees with many small files."""

import os
import time

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from adtrove.sources import file_tree


def test_sorted_small_files_are_balanced_across_tasks_starting_in_different_directories(
    spark, tmp_path, monkeypatch
):
    def write_task_info(file_system, path, content):
        with open(path, "w") as file:
            file.write(
                f"{time.monotonic_ns()} {TaskContext.get().stageId()} {TaskContext.get().partitionId()}"
            )
        return True

    monkeypatch.setattr(file_tree, "_write_file", write_task_info)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    files_df = spark.range(420, numPartitions=1).selectExpr(
        "concat(IF(id < 400, string(id DIV 40), 'large'), '/', id) AS path",
        "binary(repeat('x', IF(id < 400, 10, 100000))) AS content",
    )
    assert file_tree.write_files(files_df, str(tmp_path / "tree")) == 0

    writes = sorted(
        (*map(int, path.read_text().split()), path.parent.name)
        for path in tmp_path.glob("tree/*/*")
    )
    dirs_by_task = {}
    for _, stage_id, partition_id, dir_name in writes:
        dirs_by_task.setdefault((stage_id, partition_id), []).append(dir_name)
    large_file_task, *small_file_tasks = dirs_by_task.values()
    assert large_file_task == ["large"] * 20
    assert (
        len(small_file_tasks) == 4
        and sum(map(len, small_file_tasks)) == 400
        and max(map(len, small_file_tasks)) < 150
    )
    assert len({dir_names[0] for dir_names in small_file_tasks}) > 1


def test_small_files_are_read_in_modification_time_order(spark, tmp_path):
    names = [str(i * 37 % 100) for i in range(100)]
    for mtime, name in enumerate(names):
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (mtime, mtime))
    result_df = file_tree.read_files(
        file_tree.list_files(spark, str(tmp_path)), str(tmp_path)
    )
    assert [(row.path, row.content) for row in result_df.collect()] == [
        (name, name.encode()) for name in names
    ]


def test_local_read_partition_count_scales_with_file_size(spark, tmp_path, monkeypatch):
    def count_partitions(num_files, size):
        metadata_cols = F.lit(size).cast("bigint").alias("size"), F.timestamp_seconds(
            "id"
        ).alias("modified_at")
        listing_df = spark.range(num_files).select(
            F.col("id").cast("string").alias("path"), *metadata_cols
        )
        return file_tree.read_files(listing_df, str(tmp_path)).rdd.getNumPartitions()

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    assert 4 <= count_partitions(100_000, 400) <= 5
    assert count_partitions(400, file_tree.TASK_BYTES // 10) >= 39


@pytest.mark.parametrize("reads_ahead", [True, False])
def test_reads_full_content_of_files_that_grew_after_listing(
    tmp_path, monkeypatch, reads_ahead
):
    if not reads_ahead:
        monkeypatch.delattr(os, "posix_fadvise", raising=False)
    sizes = [*range(300), 16_384, 16_385, 200_000]
    paths = [f"é {size}" for size in sizes]
    contents = [os.urandom(size) for size in sizes]
    (tmp_path / paths[1]).write_bytes(b"longer than what replaces it")
    input_batch = pa.record_batch({"path": paths, "content": contents})
    (unwritten_batch,) = file_tree._write_batches(tmp_path.as_uri(), 0, [input_batch])
    (result_batch,) = file_tree._read_batches(
        tmp_path.as_uri(), [pa.record_batch({"path": paths, "size": [1] * len(paths)})]
    )
    assert (
        unwritten_batch.num_rows == 0
        and result_batch["content"].to_pylist() == contents
    )


def test_invalid_paths_are_skipped_and_counted_once_regardless_of_file_size(
    spark, tmp_path
):
    valid_paths = ["a/b", "...", "a/..b", "n" * 255, "d/" + "é" * 127]
    invalid_paths = [
        "a",
        ".",
        "a/.",
        "./b",
        "a/",
        "b\0",
        "é" * 128,
        "n" * 255 + "/../b",
        None,
    ]
    for size in (1, 100_000):
        root = tmp_path / str(size)
        files_df = spark.createDataFrame(
            [(path, b"x" * size) for path in valid_paths + invalid_paths],
            "path string, content binary",
        )
        assert file_tree.write_files(files_df, str(root)) == len(invalid_paths)
        result_df = file_tree.read_files(
            file_tree.list_files(spark, str(root)), str(root)
        ).select("path", "content")
        assert sorted(map(tuple, result_df.collect())) == [
            (path, b"x" * size) for path in sorted(valid_paths)
        ]
