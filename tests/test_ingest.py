"""Tests for ingestion rules and exactly-once semantics."""

import datetime as dt
import hashlib
import shutil

import pytest

from adtrove.functions.messages import THROTTLE_MESSAGE
from adtrove.jobs import assets, daily, ingest, setup
from adtrove.operators import collection
from adtrove.plans.registry import QUERIES
from adtrove.sources.tables import StoredTable
from tests.support import media
from tests.support.tables import (
    to_row_multiset,
    append_parquet_file,
    create_input_df,
    get_physical_plan,
    settings,
    make_snapshot_row,
)

ICON = media.png(3, 2)
FILM = b"film"
TRACK = media.wav(10, 4)
BLOBS = [
    ("https://cdn.example/icon", "image", ICON),
    ("https://cdn.example/error", "image", b"<html>not found</html>"),
    ("https://cdn.example/film", "video", FILM),
    ("https://cdn.example/film", "audio", TRACK),
    ("https://cdn.example/silent", "video", FILM),
]
BASE_TAG = "<base href=https://cdn.example/>"
SNAPSHOTS = [
    make_snapshot_row(
        "r",
        1,
        "1",
        f"{BASE_TAG}<a href=a><a><a href=b><video src=film><img src=icon><img src=error>",
    ),
    make_snapshot_row(
        "r", 2, "2", f"{BASE_TAG}<video src=silent><video src=film><img src=icon>"
    ),
    make_snapshot_row("r", 3, "3", f"{BASE_TAG}Too Many Requests<img src=missing>"),
    make_snapshot_row("r", 4, "4", None),
    make_snapshot_row("r", 5, "5", f"{BASE_TAG}too many requests<img src=icon>"),
    make_snapshot_row("r", 6, "6", f"{BASE_TAG}too many requests<img src=icon>"),
]


@pytest.fixture
def delivery(spark, store, tmp_path):
    store.queue.append(
        create_input_df(
            spark,
            "ad_queue",
            [(page_id, ad_id, None) for ad_id in "1234567" for page_id in "12"],
        )
    )
    return append_parquet_file(
        tmp_path, "page_snapshots", SNAPSHOTS * 2
    ), append_parquet_file(tmp_path, "media_blobs", BLOBS * 2)


def make_inventory_row(
    file_name, media_type, url_path, content, duration, dims, links, import_time
):
    url = f"https://cdn.example/{url_path}"
    checksum = hashlib.sha256(content).hexdigest()
    return (
        file_name,
        media_type,
        url,
        str(len(content)),
        duration,
        dims,
        "",
        "",
        "1",
        file_name[2],
        links,
        import_time,
        checksum,
    )


def assert_ingested_once(store):
    links = "https://cdn.example/a "
    assert to_row_multiset(store.inventory.read()) == to_row_multiset(
        [
            make_inventory_row(
                "x_1.mp4",
                "video",
                "film",
                FILM,
                "2.5",
                "",
                links,
                "2023-07-31 23:59:00",
            ),
            make_inventory_row(
                "x_1.wav",
                "audio",
                "film",
                TRACK,
                "2.5",
                "",
                links,
                "2023-07-31 23:59:00",
            ),
            make_inventory_row(
                "x_2_1.jpg",
                "image",
                "icon",
                ICON,
                "0",
                "3x2",
                "",
                "2023-08-01 00:00:00",
            ),
        ]
    )
    assert to_row_multiset(store.log.read()) == to_row_multiset(
        [
            ("2023-08-01 00:01:00", "Ad 3 did not have any media"),
            ("2023-08-01 00:03:00", THROTTLE_MESSAGE),
        ]
    )
    assert sorted(row.ad_id for row in store.queue.read().collect()) == list("44556677")


def test_rerun_writes_nothing(spark, store, delivery):
    ingest.ingest(spark, store.root, *delivery)
    parts_before = [table.parts() for table in store.tables()]
    ingest.ingest(spark, store.root, *delivery)
    assert [table.parts() for table in store.tables()] == parts_before
    assert_ingested_once(store)


@pytest.mark.parametrize("failing", ["journal", "inventory", "log", "queue"])
def test_failed_write_preserves_queue_and_restart_recovers(
    spark, store, delivery, monkeypatch, failing
):
    original_save = StoredTable._save

    def fail_before_commit(table, df, folder):
        original_save(table, df, folder)
        if table.path == getattr(store, failing).path:
            raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "_save", fail_before_commit)
        ingest.ingest(spark, store.root, *delivery)
    assert store.queue.read().count() == 14

    ingest.ingest(spark, store.root, *delivery)
    assert_ingested_once(store)


def test_restart_ingests_snapshots_added_after_interrupted_run(
    spark, store, delivery, tmp_path
):
    partial_path = append_parquet_file(
        tmp_path / "first", "page_snapshots", SNAPSHOTS[:1]
    )
    ingest.begin_ingestion(store, partial_path, delivery[1]).write_media()
    ingest.ingest(spark, store.root, *delivery)
    assert_ingested_once(store)


def inject_concurrent_writer(monkeypatch, writer):
    """Run `writer` once the next ingestion has read the journal. Return a list that records each `visit_outcomes` call."""
    calls = []
    original_visit_outcomes = collection.visit_outcomes

    def patched_visit_outcomes(*args):
        calls.append(args)
        if len(calls) == 1:
            writer()
        return original_visit_outcomes(*args)

    monkeypatch.setattr(collection, "visit_outcomes", patched_visit_outcomes)
    return calls


def test_concurrent_ingestion_of_same_run_retries_without_duplicates(
    spark, store, delivery, monkeypatch, tmp_path
):
    partial_path = append_parquet_file(
        tmp_path / "first", "page_snapshots", SNAPSHOTS[:1]
    )
    calls = inject_concurrent_writer(
        monkeypatch, lambda: ingest.ingest(spark, store.root, partial_path, delivery[1])
    )
    assert to_row_multiset(
        ingest.ingest(spark, store.root, *delivery).select("file_name")
    ) == to_row_multiset([("x_2_1.jpg",)])
    assert len(calls) == 3
    assert_ingested_once(store)


def test_concurrent_ingestions_of_different_runs_finish_without_recomputing(
    spark, store, delivery, monkeypatch, tmp_path
):
    other_run_path = append_parquet_file(
        tmp_path / "other", "page_snapshots", [make_snapshot_row("s", 1, "7", None)]
    )
    calls = inject_concurrent_writer(
        monkeypatch,
        lambda: ingest.ingest(spark, store.root, other_run_path, delivery[1]),
    )
    assert ingest.ingest(spark, store.root, *delivery).count() == 3 and len(calls) == 2
    assert_ingested_once(store)


def day(tmp_path, run_id, media_ad_id, no_media_ad_id):
    snapshots = [
        make_snapshot_row(run_id, 1, media_ad_id, f"{BASE_TAG}<img src=icon>"),
        make_snapshot_row(run_id, 2, no_media_ad_id, ""),
    ]
    return append_parquet_file(tmp_path / run_id, "page_snapshots", snapshots)


@pytest.mark.parametrize("max_pushed_runs", [ingest.MAX_PUSHED_RUNS, 0])
def test_ingest_returns_only_new_rows_of_current_batch(
    spark, store, delivery, tmp_path, monkeypatch, max_pushed_runs
):
    monkeypatch.setattr(ingest, "MAX_PUSHED_RUNS", max_pushed_runs)
    path_a = day(tmp_path, "a", "1", "2")
    path_b = day(tmp_path, "b", "3", "4")
    empty_path = append_parquet_file(tmp_path / "c", "page_snapshots")
    results = [
        ingest.ingest(spark, store.root, path, delivery[1]).collect()
        for path in (path_a, path_b, path_a, empty_path)
    ]
    assert [[row.ad_id for row in rows] for rows in results] == [["1"], ["3"], [], []]


def test_only_visits_in_current_batch_are_flagged_as_requeued(
    spark, store, delivery, tmp_path
):
    store.catalog.link(
        append_parquet_file(tmp_path, "ad_catalog", [("1", ad_id) for ad_id in "1234"])
    )
    path_a = day(tmp_path, "a", "1", "2")
    path_b = day(tmp_path, "b", "3", "4")
    empty_path = append_parquet_file(tmp_path / "c", "page_snapshots")
    results = (
        daily.daily_cycle(spark, store.root, path, delivery[1], dt.date.today())
        for path in (path_a, path_b, path_a, empty_path)
    )
    assert [
        [row.ad_id for row in df.filter("requeued").collect()] for df in results
    ] == [["2"], ["4"], ["2"], []]


def test_catch_up_is_idempotent(spark, store, delivery, tmp_path):
    catalog_path = append_parquet_file(
        tmp_path, "ad_catalog", [("1", "3", None), ("1", "8", dt.date(2023, 8, 1))]
    )
    reports = [
        tuple(daily.catch_up_days(spark, store.root, *delivery, catalog_path).first())[
            1:
        ]
        for _ in range(2)
    ]
    assert reports == [(3, 3, 2, 3, 6, 3, 9, 1), (3, 0, 0, 0, 0, 3, 9, 1)]


def test_compaction_between_ingestions_does_not_lose_or_duplicate_rows(
    spark, store, delivery, tmp_path
):
    for i in range(2):
        snapshots_path = append_parquet_file(
            tmp_path / "first", "page_snapshots", SNAPSHOTS[i : i + 1]
        )
        ingest.begin_ingestion(store, snapshots_path, delivery[1])
    setup.compact_store(spark, store.root)
    assert len(store.journal.live_parts()) == len(store.inventory.live_parts()) == 1
    for folder in setup.list_unused_folders(spark, store.root):
        shutil.rmtree(folder)
    ingest.ingest(spark, store.root, *delivery)
    assert_ingested_once(store)


def test_ad_without_media_is_requeued_after_each_daily_cycle(
    spark, store, delivery, tmp_path
):
    store.catalog.link(
        append_parquet_file(tmp_path, "ad_catalog", [("1", "2"), ("1", "3")])
    )
    for _ in range(2):
        batches_df = daily.daily_cycle(
            spark, store.root, *delivery, dt.date(2023, 8, 2)
        )
        assert to_row_multiset(
            batches_df.filter("ad_id < '4' OR requeued")
        ) == to_row_multiset([("1", "3", "2023-08-02", 1, 0, True)])


def test_asset_paths_use_run_start_month(spark, store, delivery, tmp_path):
    ingest.ingest(spark, store.root, *delivery)
    assets.store_assets(spark, store.root, delivery[1])
    append_parquet_file(
        tmp_path,
        "page_snapshots",
        [SNAPSHOTS[1] | {"run_id": "s", "run_date": dt.date(2023, 8, 1)}],
    )
    ingest.ingest(spark, store.root, *delivery)
    for _ in range(2):
        assets.store_assets(spark, store.root, delivery[1])
    assert to_row_multiset(
        store.assets.read().select("path", "content")
    ) == to_row_multiset(
        [
            ("video/m07_2023/x_1.mp4", FILM),
            ("audio/m07_2023/x_1.wav", TRACK),
            ("image/m07_2023/x_2_1.jpg", ICON),
            ("image/m08_2023/x_2_1.jpg", ICON),
        ]
    )


def test_asset_matches_recorded_checksum_when_url_content_changes(
    spark, store, tmp_path
):
    blob_paths, url = [], "https://cdn.example/icon"
    for ad_id, content in (("1", ICON), ("2", media.png(5, 5))):
        blob_paths.append(
            append_parquet_file(
                tmp_path / ad_id, "media_blobs", [(url, "image", content)]
            )
        )
        ingest.ingest(
            spark, store.root, day(tmp_path, ad_id, ad_id, "9"), blob_paths[-1]
        )
    pending_files = [
        [
            row.file_name
            for row in assets.store_assets(spark, store.root, path).collect()
        ]
        for path in blob_paths
    ]
    assert pending_files == [["x_2_1.jpg"], []]
    stored_df = store.assets.read().selectExpr("file_name", "sha2(content, 256)")
    assert to_row_multiset(stored_df) == to_row_multiset(
        store.inventory.read().select("file_name", "checksum")
    )


@pytest.mark.parametrize(
    "failure", [None, b"z" * 999], ids=["nothing", "an error page"]
)
def test_retried_download_supersedes_failed_download_in_same_batch(
    spark, store, tmp_path, failure
):
    for content in (failure, ICON):
        blobs_path = append_parquet_file(
            tmp_path, "media_blobs", [("https://cdn.example/icon", "image", content)]
        )
    (row,) = ingest.ingest(
        spark, store.root, day(tmp_path, "a", "1", "2"), blobs_path
    ).collect()
    assets.store_assets(spark, store.root, blobs_path)
    assert (row.size, row.checksum) == (len(ICON), hashlib.sha256(ICON).hexdigest())
    assert to_row_multiset(store.assets.read().select("content")) == to_row_multiset(
        [(ICON,)]
    )


def test_store_assets_reads_journal_incrementally(spark, store, delivery, tmp_path):
    ingest.ingest(spark, store.root, day(tmp_path, "a", "1", "2"), delivery[1])
    assets.store_assets(spark, store.root, delivery[1])
    ingest.ingest(spark, store.root, day(tmp_path, "b", "3", "4"), delivery[1])
    shutil.rmtree(f"{store.journal.path}/{store.journal.parts()[0].folder}")
    assets.store_assets(spark, store.root, delivery[1])
    assert to_row_multiset(store.assets.read().select("file_name")) == to_row_multiset(
        [("x_1_1.jpg",), ("x_3_1.jpg",)]
    )


def test_stored_assets_pass_audits_and_export_to_directory_tree(
    spark, store, delivery, tmp_path
):
    append_parquet_file(
        tmp_path,
        "page_snapshots",
        [make_snapshot_row("s", 1, "/../../../../out", f"{BASE_TAG}<img src=icon>")],
    )
    ingest.ingest(spark, store.root, *delivery)
    setup.compact_store(spark, store.root)
    assets.store_assets(spark, store.root, delivery[1])
    audit_df = QUERIES["reconcile_files"](spark, store.root).filter(
        "NOT contains(file_name, 'out')"
    )
    assert (
        to_row_multiset(audit_df.select("status")) == {("ok",): 3}
        and QUERIES["verify_measurements"](spark, store.root).isEmpty()
    )

    export_dir = tmp_path / "tree"
    (export_dir / "image").mkdir(parents=True)
    (export_dir / "image/older.jpg").write_bytes(b"older")
    for _ in range(2):
        skipped_df = assets.export_media_tree(spark, store.root, str(export_dir))
    assert [row.run_id for row in skipped_df.collect()] == ["s"]
    assert {
        str(path.relative_to(export_dir)): path.read_bytes()
        for path in export_dir.rglob("*")
        if path.is_file()
    } == {
        "image/older.jpg": b"older",
        "image/m07_2023/x_2_1.jpg": ICON,
        "video/m07_2023/x_1.mp4": FILM,
        "audio/m07_2023/x_1.wav": TRACK,
    }


def test_pairing_requires_non_empty_video_and_readable_audio(spark, delivery, tmp_path):
    unpaired_blobs = [
        ("no video", "audio", TRACK),
        ("bad track", "video", FILM),
        ("bad track", "audio", b"noise"),
    ]
    append_parquet_file(
        tmp_path,
        "media_blobs",
        [*unpaired_blobs, ("empty", "video", b""), ("empty", "audio", TRACK)],
    )
    pairs_df = QUERIES["pair_video_audio"](spark, str(tmp_path)).select(
        "url", "size", "audio_size", "duration"
    )
    assert to_row_multiset(pairs_df) == to_row_multiset(
        [("https://cdn.example/film", len(FILM), len(TRACK), 2.5)]
    )


@pytest.mark.parametrize(
    ("name", "pushed", "files"),
    [
        ("image_rows", "EqualTo(type,image)", ["x_2_1.jpg"]),
        ("video_audio_rows", "In(type, [audio,video])", ["x_1.mp4", "x_1.wav"]),
    ],
)
def test_media_type_filter_is_pushed_down(
    spark, delivery, tmp_path, name, pushed, files
):
    result_df = QUERIES[name](spark, str(tmp_path))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in get_physical_plan(result_df)
    assert sorted(row.file_name for row in result_df.collect()) == files


def test_download_list_contains_only_missing_media(spark, store, delivery):
    ingest.plan_downloads(spark, store.root, *delivery)
    assert to_row_multiset(store.download_list.read()) == to_row_multiset(
        [("image", "https://cdn.example/missing", 1, 1)]
    )
