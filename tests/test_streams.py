"""Tests that streaming jobs match their batch equivalents across micro-batches, restarts and replays."""

from pathlib import Path

import pytest

from adtrove.operators.conform import typed_log
from adtrove.plans.collection_sql import ACK_QUEUE
from adtrove.plans.queue import REFRESH_DATE
from adtrove.sources.inputs import export_path, scan_table
from adtrove.sources.locations import Location
from adtrove.streaming import collection, monitors
from adtrove.streaming.running import Pace
from tests.support import media
from tests.support.brute_force import BruteForce
from tests.support.expectations import check
from tests.support.tables import (
    assert_same_rows,
    to_row_multiset,
    append_parquet_file,
    create_input_df,
    read_table_rows,
    run_sql,
    settings,
    make_snapshot_row,
)


@pytest.fixture
def feed(tmp_path):
    return lambda name, rows: append_parquet_file(tmp_path / "feed", name, rows)


def crash_and_restart(store, stream_name, start_stream, args_per_run):
    """Run the stream once per argument set, simulating a crash between write and commit each time, then restart it."""
    commits_dir = Path(store.stream_checkpoint(stream_name), "commits")
    for args in args_per_run:
        start_stream(store.spark, store.root, *args).awaitTermination()
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    start_stream(store.spark, store.root, *args).awaitTermination()
    assert last_batch_id > 0 and (commits_dir / str(last_batch_id)).exists()


def test_enqueue(store, odd_dir, feed):
    store.queue.link(export_path(odd_dir, "ad_queue"))
    store.inventory.link(export_path(odd_dir, "media_inventory"))
    rows = read_table_rows(odd_dir, "ad_catalog")
    args_per_run = (
        (feed("ad_catalog", batch), REFRESH_DATE) for batch in (rows[120:], rows[:140])
    )
    crash_and_restart(store, "enqueue", collection.stream_enqueue, args_per_run)
    check("refresh_queue", store.queue.read(), odd_dir)


def test_enqueue_deduplicates_and_prunes_queue_without_new_input(
    spark, store, tmp_path
):
    store.queue.append(
        create_input_df(
            spark,
            "ad_queue",
            [("1", "open", "a"), ("1", "open", "b"), ("1", "done", "a")],
        )
    )
    store.inventory.append(
        create_input_df(
            spark, "media_inventory", [{"ad_id": "done", "import_time": ""}]
        )
    )
    (tmp_path / "catalog").mkdir()
    collection.stream_enqueue(
        spark, store.root, str(tmp_path / "catalog")
    ).awaitTermination()
    assert to_row_multiset(store.queue.read()) == to_row_multiset([("1", "open", "b")])


def test_small_micro_batch_writes_only_its_own_rows_to_queue(spark, store, feed):
    for ad_ids in (range(1_000), (5, 2_000)):
        catalog_path = feed("ad_catalog", [("1", str(ad_id)) for ad_id in ad_ids])
        collection.stream_enqueue(spark, store.root, catalog_path).awaitTermination()
    paths = feed("page_snapshots", [make_snapshot_row("r", 1, "7", "")]), feed(
        "media_blobs", []
    )
    collection.stream_ingest(spark, store.root, *paths).awaitTermination()
    assert [store.queue.read_part(part).count() for part in store.queue.parts()] == [
        0,
        1_000,
        2,
        1,
    ]
    assert store.queue.read().count() == 1_000


def test_ingest_persists_throttle_and_visit_state_across_restarts(store, odd_dir, feed):
    store.queue.link(export_path(odd_dir, "ad_queue"))
    store.inventory.link(export_path(odd_dir, "media_inventory"))
    rows = read_table_rows(odd_dir, "page_snapshots")
    blobs_path = export_path(odd_dir, "media_blobs")
    overlapping_batches = [row for row in rows if row["seq"] < 30], [
        row for row in rows if row["seq"] > 10
    ]
    args_per_run = (
        (feed("page_snapshots", batch), blobs_path) for batch in overlapping_batches
    )
    crash_and_restart(store, "ingest", collection.stream_ingest, args_per_run)

    first_df, second_df = (
        store.journal.read_part(part) for part in store.journal.parts()
    )
    assert not first_df.filter("status = 'stopped'").join(second_df, "run_id").isEmpty()
    check("append_media_as_text", store.inventory.read(), odd_dir)
    expected_messages = BruteForce(odd_dir).ingest_messages()
    assert to_row_multiset(store.log.read()) == to_row_multiset(
        (str(row["msg_time"]), row["message"]) for row in expected_messages
    )
    assert_same_rows(store.queue.read(), run_sql(odd_dir, ACK_QUEUE))


def test_ingest_picks_up_downloads_added_after_stream_start(spark, store, feed):
    paths = feed("page_snapshots", []), feed("media_blobs", [])
    query = collection.stream_ingest(
        spark, store.root, *paths, Pace(interval="100 milliseconds"), download_days=1
    )
    try:
        query.processAllAvailable()
        feed("media_blobs", [("https://cdn.example/icon", "image", media.png(3, 2))])
        feed(
            "page_snapshots",
            [make_snapshot_row("r", 1, "7", "<img src=//cdn.example/icon>")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_row_multiset(
        store.inventory.read().select("file_name", "dims")
    ) == to_row_multiset([("x_7_1.jpg", "3x2")])


def test_downloads_match_regardless_of_arrival_order(spark, store, odd_dir, feed):
    pages = read_table_rows(odd_dir, "page_snapshots")
    blobs = read_table_rows(odd_dir, "media_blobs")
    batches = (pages[:80], blobs[30:]), (pages[60:], blobs[:40])
    args_per_run = (
        (feed("page_snapshots", page_batch), feed("media_blobs", blob_batch))
        for page_batch, blob_batch in batches
    )
    crash_and_restart(
        store, "match_downloads", collection.stream_match_downloads, args_per_run
    )
    check(
        "stream_match_downloads",
        spark.read.parquet(store.matched_downloads_path),
        odd_dir,
    )


def test_hot_url_is_salted_across_partitions_and_rare_urls_are_not_replicated(
    spark, store, feed
):
    pages = [
        make_snapshot_row(
            "r", seq, "7", f"<img src=//cdn.example/icon><img src=//cdn.example/{seq}>"
        )
        for seq in range(600)
    ]
    blobs = [
        (f"https://cdn.example/{name}", "image", b"bytes")
        for name in ("icon", *range(1_200))
    ]
    paths = feed("page_snapshots", pages), feed("media_blobs", blobs)
    # Spark's state data source can read stream-stream join state only in this format version.
    with settings(spark, {"spark.sql.streaming.join.stateFormatVersion": "2"}):
        collection.stream_match_downloads(spark, store.root, *paths).awaitTermination()

    checkpoint_dir = store.stream_checkpoint("match_downloads")
    reference_state_df, download_state_df = (
        spark.read.load(checkpoint_dir, "statestore", joinSide=side)
        for side in ("left", "right")
    )
    partition_sizes = to_row_multiset(
        reference_state_df.filter("endswith(value.url, 'icon')").select("partition_id")
    )
    assert (
        partition_sizes.total() == 600
        and len(partition_sizes) > 6
        and max(partition_sizes.values()) < 200
    )
    assert download_state_df.filter("NOT endswith(value.url, 'icon')").count() == 600


def test_content_registry_upserts_late_rows_with_earlier_import_time(
    store, odd_dir, feed
):
    rows = sorted(
        read_table_rows(odd_dir, "media_inventory"),
        key=lambda row: row["import_time"] or "",
    )
    args_per_run = (
        [feed("media_inventory", batch)] for batch in (rows[150:], rows[:200])
    )
    crash_and_restart(
        store, "content_registry", monitors.stream_content_registry, args_per_run
    )
    check("stream_duplicate_registry", store.content_registry.read(), odd_dir)


def test_log_counts_deduplicates_rows_and_quarantines_invalid_timestamps(
    spark, store, odd_dir, feed
):
    rows = read_table_rows(odd_dir, "collect_log")
    args_per_run = ([feed("collect_log", batch)] for batch in (rows[30:], rows[:60]))
    crash_and_restart(store, "log_counts", monitors.stream_log_counts, args_per_run)
    check("stream_log_counts", store.hourly_log_counts.read(), odd_dir)
    invalid_time_df = typed_log(
        scan_table(spark, odd_dir, "collect_log").distinct()
    ).filter("logged_at IS NULL")
    assert to_row_multiset(store.untimed_log.read()) == to_row_multiset(
        invalid_time_df.select("msg_time", "message")
    )


def test_processing_time_trigger_picks_up_appends_to_store_log(spark, store):
    rows = [("2023-08-01 10:59:59", "a"), ("2023-08-01 10:00:00", "b")]
    store.log.append(create_input_df(spark, "collect_log", rows[:1]))
    query = monitors.stream_log_counts(
        spark, store.root, store.log.path, Pace(interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        store.log.append(create_input_df(spark, "collect_log", rows))
        query.processAllAvailable()
        assert [row.n_other for row in store.hourly_log_counts.read().collect()] == [2]
    finally:
        query.stop()


def test_stream_from_stored_table_reads_only_committed_writes(
    spark, store, feed, monkeypatch
):
    def fail_commit(marker, content):
        raise OSError("stopped before the commit")

    store.log.link(feed("collect_log", [("2023-08-01 10:00:00", "linked")]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "create", fail_commit)
        store.log.append(
            create_input_df(
                spark, "collect_log", [("2023-08-01 10:00:00", "unfinished")]
            )
        )
    monitors.stream_log_counts(spark, store.root, store.log.path).awaitTermination()
    assert [row.n_other for row in store.hourly_log_counts.read().collect()] == [1]
