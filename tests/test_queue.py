"""Tests for refreshing the ad queue and assigning batches to collectors."""

import datetime as dt
import shutil
from pathlib import Path

import pytest

from adtrove.jobs import queue as jobs
from adtrove.jobs.setup import create_working_copy
from adtrove.operators import backlog
from adtrove.plans.registry import QUERIES
from adtrove.sources.inputs import scan_tables
from tests.support.expectations import check
from tests.support.tables import (
    to_row_multiset,
    append_parquet_file,
    create_input_df,
    read_table_rows,
)

TODAY = dt.date(2023, 8, 1)


def test_refresh_rules(spark, store, tmp_path):
    queue_rows = [
        ("1", "listed", "2023-07-01"),
        ("1", "unlisted", "2023-07-01"),
        ("1", "unlisted", "2023-07-02"),
        ("1", "9007199254740992", "2023-07-01"),
        ("2", "9007199254740992", "2023-07-01"),
        ("1", "9007199254740993", "2023-07-01"),
        ("1", "never imported", None),
        (None, None, "2023-07-01"),
    ]
    inventory_rows = [
        {"ad_id": "9007199254740992", "page_id": "3", "import_time": ""},
        {"ad_id": "never imported"},
        {"import_time": "2023-07-01 10:00:00"},
    ]
    store.catalog.link(
        append_parquet_file(
            tmp_path,
            "ad_catalog",
            [("1", "listed"), ("1", "new"), ("1", "new"), ("2", "new")],
        )
    )
    store.queue.append(create_input_df(spark, "ad_queue", queue_rows))
    store.inventory.append(create_input_df(spark, "media_inventory", inventory_rows))

    expected = [
        ("1", "listed", "2023-08-01"),
        ("1", "new", "2023-08-01"),
        ("2", "new", "2023-08-01"),
        ("1", "unlisted", "2023-07-02"),
        *queue_rows[5:],
    ]
    for _ in range(2):
        assert to_row_multiset(
            jobs.refresh_queue(spark, store.root, TODAY)
        ) == to_row_multiset(expected)


def test_merging_entries_too_large_to_broadcast_matches_full_refresh(
    spark, store, odd_dir, as_if_large
):
    queue_df, inventory_df = scan_tables(spark, odd_dir, "ad_queue", "media_inventory")
    catalog_rows = read_table_rows(odd_dir, "ad_catalog")
    store.queue.replace(
        backlog.refreshed_queue(
            queue_df,
            create_input_df(spark, "ad_catalog", catalog_rows[:40]),
            inventory_df,
            TODAY,
        )
    )
    store.queue.merge(
        backlog.build_new_entries(
            create_input_df(spark, "ad_catalog", catalog_rows[20:]), inventory_df, TODAY
        )
    )
    check("refresh_queue", store.queue.read(), odd_dir)


def test_distinct_ads_deduplicates_on_given_columns_and_keeps_nulls(spark):
    queue_df = create_input_df(
        spark,
        "ad_queue",
        [("1", "a", "x"), ("1", "a", "y"), ("2", "a", "x"), *[(None, None, None)] * 2],
    )
    assert to_row_multiset(backlog.distinct_ads(queue_df)) == to_row_multiset(
        [("1", "a"), ("2", "a"), (None, None)]
    )
    assert to_row_multiset(
        backlog.distinct_ads(queue_df, ["ad_id", "date"])
    ) == to_row_multiset([("a", "x"), ("a", "y"), (None, None)])


@pytest.mark.parametrize(
    ("change", "ad_id", "expected", "n_attempts"),
    [
        ("remove", "done", "open", 1),
        ("merge", "new", "done new open", 1),
        ("append", "done", "done open", 2),
    ],
)
def test_refresh_preserves_concurrent_write(
    spark, store, monkeypatch, change, ad_id, expected, n_attempts
):
    store.queue.append(
        create_input_df(spark, "ad_queue", [("1", "done", None), ("1", "open", None)])
    )

    def refresh_with_concurrent_write(*args):
        monkeypatch.undo()
        getattr(store.queue, change)(
            create_input_df(spark, "ad_queue", [("1", ad_id, None)])
        )
        return backlog.refreshed_queue(*args)

    monkeypatch.setattr(backlog, "refreshed_queue", refresh_with_concurrent_write)
    jobs.refresh_queue_from_catalog(store, create_input_df(spark, "ad_catalog"), TODAY)
    assert len(list(Path(store.queue.path).glob("part=*.full.*"))) == 1 + n_attempts
    for folder in store.queue.unused_folders():
        shutil.rmtree(folder)
    assert sorted(row.ad_id for row in store.queue.read().collect()) == expected.split()


@pytest.fixture(scope="module")
def odd_store(spark, odd_dir):
    return create_working_copy(spark, odd_dir, "ad_queue", "media_inventory")


@pytest.fixture(scope="module")
def batches(spark, odd_store):
    return sorted(
        jobs.write_batches(spark, odd_store.root, size=20).collect(),
        key=lambda row: row.seq,
    )


@pytest.mark.parametrize(
    "max_top_k", [backlog.MAX_TOP_K, 0], ids=["top-k", "full ranking"]
)
def test_successive_offsets_select_the_assigned_batches(
    spark, odd_store, batches, monkeypatch, max_top_k
):
    monkeypatch.setattr(backlog, "MAX_TOP_K", max_top_k)
    last_offset = batches[-1].batch_offset
    assert last_offset >= 40
    for offset in (0, 20, last_offset, last_offset + 20):
        batch_df = jobs.select_batch(spark, odd_store.root, offset, size=20).drop(
            "render_url"
        )
        assert to_row_multiset(batch_df) == to_row_multiset(
            (row.seq, *row[:3]) for row in batches if row.batch_offset == offset
        )
    assert len(odd_store.queue.parts()) == 1


def test_batch_partition_can_be_read_independently(spark, odd_store, batches):
    (partition_dir,) = Path(odd_store.batches.path.removeprefix("file:")).glob(
        "*/batch=1"
    )
    assert sorted(
        row.seq for row in spark.read.parquet(str(partition_dir)).collect()
    ) == list(range(21, 41))


def test_work_lists_start_after_each_collector_offset(spark, odd_store, batches):
    offsets = (30, 5, 9_000)
    assert to_row_multiset(
        jobs.write_work_lists(spark, odd_store.root, offsets, size=10)
    ) == to_row_multiset(
        (worker, offset, position, row.page_id, row.ad_id)
        for worker, offset in enumerate(offsets, 1)
        for position, row in enumerate(batches[offset : offset + 10], 1)
    )


@pytest.mark.parametrize("offsets", [(), (0, 9), (10, 10), (-10, 0)])
def test_parallel_batches_rejects_invalid_or_overlapping_offsets(spark, offsets):
    with pytest.raises(ValueError, match="apart"):
        backlog.parallel_batches(create_input_df(spark, "ad_queue"), offsets, size=10)


@pytest.mark.parametrize(
    "name", ["select_batch", "select_parallel_batches", "assign_batches"]
)
def test_batch_queries_handle_backlog_of_multiple_full_batches(spark, sample_dir, name):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    result_df = QUERIES[name](spark, data_dir)
    check(name, result_df, data_dir)
    assert result_df.count() >= backlog.BATCH_SIZE
