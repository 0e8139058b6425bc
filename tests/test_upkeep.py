"""Tests for the output of the cleaning, repair and archive jobs."""

import hashlib
import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtrove.jobs import archive, upkeep
from adtrove.jobs.setup import create_working_copy
from adtrove.plans.inventory_sql import UPSERT_LATEST_MEDIA
from adtrove.sources import file_tree
from adtrove.sources.inputs import export_path, scan_table
from adtrove.sources.snapshot_files import write_snapshot_files
from tests.support.odd_tables import START_TIME
from tests.support.tables import (
    assert_same_rows,
    to_row_multiset,
    append_parquet_file,
    create_input_df,
    read_table_rows,
    run_sql,
    make_snapshot_row,
)


@pytest.fixture
def odd_store(spark, odd_dir):
    return create_working_copy(spark, odd_dir, "media_inventory")


def test_invalid_rows_are_quarantined_with_raw_values(spark, store):
    rows = [
        {"size": "NA", "dims": "600x", "duration": "1.5"},
        {"size": "5", "dims": ""},
    ]
    store.inventory.append(create_input_df(spark, "media_inventory", rows))
    typed_df = upkeep.conform_inventory(spark, store.root)
    assert to_row_multiset(
        typed_df.select("size", "duration", "bad_columns")
    ) == to_row_multiset([(None, 1.5, "size,dims"), (5, None, "")])
    assert to_row_multiset(
        store.faulty_inventory.read().select("size", "dims")
    ) == to_row_multiset([("NA", "600x")])


def test_latest_media_handles_out_of_order_increments(spark, store, odd_dir):
    rows = read_table_rows(odd_dir, "media_inventory")
    for increment in (rows[200:], rows[:100], rows[100:200]):
        store.inventory.append(create_input_df(spark, "media_inventory", increment))
        upkeep.update_latest_media(spark, store.root)
    assert_same_rows(
        upkeep.update_latest_media(spark, store.root),
        run_sql(odd_dir, UPSERT_LATEST_MEDIA),
    )
    assert_same_rows(
        store.unnamed_media.read(), [row for row in rows if not row["file_name"]]
    )


def test_merging_unchanged_rows_writes_no_rows(spark, store, odd_dir):
    for label in ("once", "again"):
        upkeep.merge_increment(
            store, scan_table(spark, odd_dir, "media_inventory"), label
        )
    assert store.latest_media.read_part(store.latest_media.parts()[-1]).isEmpty()


def test_latest_media_reflects_inventory_rewrite(spark, store):
    store.inventory.append(
        create_input_df(
            spark, "media_inventory", [{"file_name": "f", "checksum": ""}, {}]
        )
    )
    upkeep.update_latest_media(spark, store.root)
    store.inventory.rewrite(lambda df: df.withColumn("checksum", F.lit("abc")))
    assert to_row_multiset(
        upkeep.update_latest_media(spark, store.root).select("file_name", "checksum")
    ) == to_row_multiset([("f", "abc")])
    assert store.unnamed_media.read().count() == 1


def test_backfill_updates_only_blank_checksums(spark, odd_store, odd_dir):
    before_df = odd_store.inventory.read()
    files_path = export_path(odd_dir, "stored_files")
    filled_df = (
        upkeep.backfill_checksums(spark, odd_store.root, files_path)
        .filter("outcome = 'filled'")
        .drop("outcome")
    )
    after_df = odd_store.inventory.read()
    assert to_row_multiset(after_df.drop("checksum")) == to_row_multiset(
        before_df.drop("checksum")
    )
    assert to_row_multiset(after_df.select(filled_df.columns)) - to_row_multiset(
        before_df.select(filled_df.columns)
    ) == to_row_multiset(filled_df)
    assert {
        row[-1] for row in to_row_multiset(before_df) - to_row_multiset(after_df)
    } == {None, ""}

    assert (
        upkeep.backfill_checksums(spark, odd_store.root, files_path)
        .filter("outcome = 'filled'")
        .isEmpty()
    )
    assert len(odd_store.inventory.parts()) == 2


def test_recover_files_is_idempotent(spark, odd_store, odd_dir):
    rows_before = to_row_multiset(odd_store.inventory.read())
    files_path = export_path(odd_dir, "stored_files")
    recovered_df = upkeep.recover_files(spark, odd_store.root, files_path)
    assert upkeep.recover_files(spark, odd_store.root, files_path).isEmpty()
    rows_after = to_row_multiset(odd_store.inventory.read())
    assert rows_before < rows_after
    assert to_row_multiset(
        (row[0], row[-1]) for row in (rows_after - rows_before).elements()
    ) == to_row_multiset(recovered_df["file_name", "checksum"])


def test_restore_damaged_files_is_idempotent_and_never_overwrites(spark, store):
    files = [
        ("image/m/good", START_TIME, b"twin"),
        ("image/m/cut", START_TIME, b"tw"),
        ("image/m/empty", START_TIME, b""),
    ]
    contents = {"good": b"twin", "cut": b"twin", "empty": b"twin", "gone": b"unique"}
    checksums = {
        name: hashlib.sha256(content).hexdigest().upper()
        for name, content in contents.items()
    }
    rows = [
        {"type": "image", "file_name": name, "checksum": checksum}
        for name, checksum in checksums.items()
    ]
    store.files.append(create_input_df(spark, "stored_files", files))
    store.inventory.append(create_input_df(spark, "media_inventory", rows * 2))

    lost_row = ("gone", "missing", None, "lost")
    restored_rows = [
        ("cut", "mismatch", "image/m/good", "restored"),
        ("empty", "missing", "image/m/good", "restored"),
    ]
    for expected in ([lost_row, *restored_rows], [lost_row]):
        assert to_row_multiset(
            upkeep.restore_damaged_files(spark, store.root).drop("type", "checksum")
        ) == to_row_multiset(expected)
    assert (
        to_row_multiset(files) < to_row_multiset(store.files.read())
        and store.files.read().count() == 5
    )
    assert to_row_multiset(
        store.lost_files.read().select("file_name")
    ) == to_row_multiset([("gone",)])


def test_flat_directory_is_listed_lazily_in_batches(tmp_path, monkeypatch):
    names = [".dot", "_underscore", *map(str, range(98))]
    entries_read = []
    original_scandir = os.scandir
    for name in names:
        (tmp_path / name).touch()

    @contextmanager
    def counting_scandir(folder):
        with original_scandir(folder) as entries:
            yield (entries_read.append(1) or entry for entry in entries)

    monkeypatch.setattr(file_tree, "NAMES_PER_BATCH", 10)
    monkeypatch.setattr(os, "scandir", counting_scandir)
    listed_paths = []
    for batch in file_tree._list_folders(
        tmp_path.as_uri(), [pa.record_batch({"path": [""]})]
    ):
        listed_paths += batch["path"].to_pylist()
        assert batch.num_rows == 10 and len(entries_read) == len(listed_paths)
    assert sorted(listed_paths) == sorted(names)


def read_files_recursively(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_content_store_round_trips_non_empty_files(spark, store, tmp_path):
    first_version = {
        "image/a": b"same",
        "image/m/b": b"same",
        "c": b"old",
        "empty": b"",
    }
    second_version = {"image/a": b"same", "c": b"changed", "d": b"old"}
    for i, files in enumerate((first_version, second_version, second_version)):
        rows = [(path, START_TIME, content) for path, content in files.items()]
        archive.build_content_store(
            spark,
            store.root,
            append_parquet_file(tmp_path / str(i), "stored_files", rows),
        )
    assert sorted(row.content for row in store.contents.read().collect()) == [
        b"changed",
        b"old",
        b"same",
    ]
    assert len(store.contents.parts()) == len(store.manifest.parts()) == 2

    archive.restore_media_tree(spark, store.root, str(tmp_path / "tree"))
    assert read_files_recursively(tmp_path / "tree") == {
        path: content
        for path, content in (first_version | second_version).items()
        if content
    }


def test_file_tree_blocks_path_traversal_and_round_trips_valid_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tree, "BATCH_BYTES", 1)
    valid_paths = ["a/b", ".hidden", "_x/y:z [1]*.gz", "é/%20", "deep/" * 30 + "x"]
    valid_paths += [f"many/{i}" for i in range(30)]
    invalid_paths = [
        "a",
        "../out",
        "a/../../out",
        str(tmp_path / "absolute"),
        "a//b",
        "",
        "n" * 256,
    ]
    root = tmp_path / "outer" / "a tree"
    files_df = create_input_df(
        spark,
        "stored_files",
        [(path, START_TIME, path.encode()) for path in valid_paths + invalid_paths],
    )
    assert file_tree.write_files(files_df, str(root)) == len(invalid_paths)
    assert read_files_recursively(tmp_path) == {
        f"outer/a tree/{path}": path.encode() for path in valid_paths
    }

    archive.pack_media_tree(spark, str(root), str(tmp_path / "packed"))
    assert dict(
        spark.read.parquet(str(tmp_path / "packed")).select("path", "content").collect()
    ) == read_files_recursively(root)


def test_write_files_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        file_tree.write_files(create_input_df(spark, "stored_files"), str(tmp_path))


def test_ids_exceeding_file_name_limit_round_trip(spark, store, tmp_path):
    visits = [
        make_snapshot_row("r" * 200, 1, "é" * 150, "<p>"),
        make_snapshot_row("r" * 200 + "..", 2, "7" * 400, "<p>"),
    ]
    write_snapshot_files(
        create_input_df(spark, "page_snapshots", visits), str(tmp_path / "pages")
    )
    loaded_df = archive.load_snapshot_files(spark, store.root, str(tmp_path / "pages"))
    assert to_row_multiset(loaded_df.select("run_id", "ad_id")) == to_row_multiset(
        (row["run_id"], row["ad_id"]) for row in visits
    )


def test_load_snapshot_files_returns_complete_rows(spark, store, tmp_path):
    html = "\ufeff<p>é\r\n\0 "
    pages_dir = tmp_path / "pages"
    write_snapshot_files(
        create_input_df(
            spark, "page_snapshots", [make_snapshot_row("../r 1", -5, "7-1/+", html)]
        ),
        str(pages_dir),
    )
    (pages_dir / "notes.txt").write_text("not a page")
    (row,) = archive.load_snapshot_files(spark, store.root, str(pages_dir)).collect()
    assert (row.run_id, row.seq, row.ad_id, row.html) == ("../r 1", -5, "7-1/+", html)
    assert row.url.endswith("?id=7-1/+") and row.run_date == row.fetch_time.date()
