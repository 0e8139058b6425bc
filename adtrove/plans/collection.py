"""Queries that turn page snapshots and media blobs into inventory rows, log messages and acknowledgements."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.jobs import assets, daily, in_database, ingest
from adtrove.jobs.setup import create_working_copy
from adtrove.operators import blobs, collection, coverage, files, pages, visits
from adtrove.operators.ordering import with_row_number
from adtrove.operators.skew import join_small_lookup
from adtrove.operators.visits import VISIT_KEY
from adtrove.plans.queue import REFRESH_DATE
from adtrove.session import new_scratch_folder
from adtrove.sources.database import embedded_database
from adtrove.sources.file_tree import list_files, read_files
from adtrove.sources.inputs import export_path, scan_table, scan_tables

NEXT_REFRESH_DATE = REFRESH_DATE + dt.timedelta(days=1)


def _get_ingest_paths(data_dir: str) -> tuple[str, str]:
    return export_path(data_dir, "page_snapshots"), export_path(data_dir, "media_blobs")


def visit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each captured visit: processed, failed, stopped or skipped."""
    return visits.get_visit_status(scan_table(spark, data_dir, "page_snapshots"))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from each captured page as absolute URLs, in document order."""
    return pages.extract_links(scan_table(spark, data_dir, "page_snapshots"))


def join_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each visit's links in the inventory format and count the links lost in the conversion."""
    return pages.join_links(scan_table(spark, data_dir, "page_snapshots"))


def extract_first_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the video to collect from each captured page."""
    return pages.extract_first_video(scan_table(spark, data_dir, "page_snapshots"))


def extract_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the images from each captured page, with their target file names."""
    return pages.extract_images(scan_table(spark, data_dir, "page_snapshots"))


def image_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the format, width and height of each downloaded image from its binary content."""
    return blobs.image_dimensions(scan_table(spark, data_dir, "media_blobs"))


def audio_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each audio track extracted from a video."""
    return blobs.audio_duration(scan_table(spark, data_dir, "media_blobs"))


def profile_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and checksum of each download, and whether it is already in the inventory."""
    return blobs.profile_blobs(
        *scan_tables(spark, data_dir, "media_blobs", "media_inventory")
    )


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct media URLs on processed pages and whether each still needs to be downloaded."""
    store = create_working_copy(spark, data_dir, "media_inventory")
    return ingest.plan_downloads(spark, store.root, *_get_ingest_paths(data_dir))


def dropped_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the videos and images excluded from the inventory, with the reason for each."""
    snapshots, media_blobs = scan_tables(
        spark, data_dir, "page_snapshots", "media_blobs"
    )
    return collection.dropped_media(snapshots, blobs.pair_video_audio(media_blobs))


def ingest_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full ingestion and return the row recorded for each collected file."""
    return ingest.ingest(
        spark,
        create_working_copy(spark, data_dir, "ad_queue").root,
        *_get_ingest_paths(data_dir),
    )


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages an ingestion logs: one per throttled run and one per visit without media."""
    ingestion = ingest.begin_ingestion(
        create_working_copy(spark, data_dir), *_get_ingest_paths(data_dir)
    )
    ingestion.write_messages()
    return collection.log_messages(ingestion.outcomes)


def append_media_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ingested rows to the string-typed inventory and return the updated table."""
    store = create_working_copy(spark, data_dir, "media_inventory")
    ingest.begin_ingestion(store, *_get_ingest_paths(data_dir)).write_media()
    return store.inventory.read()


def ack_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledge the ads processed by the captured runs and return the remaining queue."""
    store = create_working_copy(spark, data_dir, "ad_queue")
    return ingest.acknowledge(
        spark, store.root, export_path(data_dir, "page_snapshots")
    )


def store_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the collected files by media type and run month, and fingerprint the stored content."""
    store, (pages_path, blobs_path) = create_working_copy(
        spark, data_dir
    ), _get_ingest_paths(data_dir)
    ingest.begin_ingestion(store, pages_path, blobs_path)
    assets.store_assets(spark, store.root, blobs_path)
    return blobs.fingerprint(
        store.assets.read().select(
            "path", "type", "month", "file_name", *VISIT_KEY, "content"
        )
    )


def export_media_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collected files to a directory tree and reconcile each against its inventory rows."""
    store, (pages_path, blobs_path) = create_working_copy(
        spark, data_dir
    ), _get_ingest_paths(data_dir)
    ingest.begin_ingestion(store, pages_path, blobs_path).write_media()
    assets.store_assets(spark, store.root, blobs_path)
    root = new_scratch_folder(spark, "tree")
    assets.export_media_tree(spark, store.root, root)

    exported = read_files(list_files(spark, root), root)
    month = F.split_part("path", F.lit("/"), F.lit(2)).alias("month")
    reconciled = files.file_listing(exported).join(
        files.reconcile(store.inventory.read(), exported), files.FILE_KEY
    )
    return reconciled.select(
        "path", "type", month, "file_name", "size", "checksum", "n_rows", "status"
    )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted ingestion and two restarts, then return stored row counts per visited ad.

    The first attempt stops after writing its media rows, before updating the log or the queue.
    """
    store = create_working_copy(
        spark, data_dir, "ad_queue", "media_inventory", "collect_log"
    )
    ingest.begin_ingestion(store, *_get_ingest_paths(data_dir)).write_media()
    ingest.ingest(spark, store.root, *_get_ingest_paths(data_dir))
    ingest.ingest(spark, store.root, *_get_ingest_paths(data_dir))
    snapshots = scan_table(spark, data_dir, "page_snapshots")
    return coverage.rows_per_ad(
        snapshots, store.inventory.read(), store.log.read(), store.queue.read()
    )


def ingest_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split runs round-robin between two collectors, ingest concurrently and return stored row counts per ad."""
    store = create_working_copy(
        spark, data_dir, "ad_queue", "media_inventory", "collect_log"
    )
    snapshots = scan_table(spark, data_dir, "page_snapshots")
    initial_queue = store.queue.read()
    numbered_runs = with_row_number(
        snapshots.select("run_id").distinct(), [F.asc("run_id")], "turn"
    )
    numbered_snapshots = join_small_lookup(
        snapshots, numbered_runs, ["run_id"], "inner"
    )
    input_paths = [
        new_scratch_folder(spark, f"collector-{collector}") for collector in (1, 2)
    ]
    for collector, pages_path in enumerate(input_paths, start=1):
        numbered_snapshots.filter(F.col("turn") % 2 == collector % 2).drop(
            "turn"
        ).write.parquet(pages_path)

    blobs_path = export_path(data_dir, "media_blobs")
    with ThreadPoolExecutor(len(input_paths)) as pool:
        added_1, added_2 = pool.map(
            lambda path: ingest.ingest(spark, store.root, path, blobs_path), input_paths
        )
    ads = snapshots.select("ad_id").union(initial_queue.select("ad_id")).dropna()
    outputs = store.inventory.read(), store.log.read(), store.queue.read()
    return coverage.rows_per_ad(ads, *outputs, n_added_1=added_1, n_added_2=added_2)


def ingest_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into an embedded SQL database and return row counts per visited ad. Requires a local Spark session."""
    tables = {
        name: scan_table(spark, data_dir, name)
        for name in ("ad_queue", "media_inventory", "collect_log")
    }
    with embedded_database(spark, **tables) as database:
        in_database.ingest_in_database(database, *_get_ingest_paths(data_dir))
        outputs = (
            in_database.read_imports(database),
            in_database.read_log(database),
            in_database.read_queue(database),
        )
    return coverage.rows_per_ad(scan_table(spark, data_dir, "page_snapshots"), *outputs)


def daily_cycle(
    spark: SparkSession, data_dir: str, refresh_date: dt.date = NEXT_REFRESH_DATE
) -> DataFrame:
    """Run one daily cycle (ingest, acknowledge, refresh) and return the next batches."""
    store = create_working_copy(
        spark, data_dir, "ad_catalog", "ad_queue", "media_inventory"
    )
    return daily.daily_cycle(
        spark, store.root, *_get_ingest_paths(data_dir), refresh_date
    )


def catch_up_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the captured runs into one store, one day at a time, and return each day's changes."""
    store = create_working_copy(
        spark, data_dir, "ad_queue", "media_inventory", "collect_log"
    )
    return daily.catch_up_days(
        spark,
        store.root,
        *_get_ingest_paths(data_dir),
        export_path(data_dir, "ad_catalog"),
    )
