"""Queries that run each stream over all files of an export and return its stored output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adtrove.jobs.setup import create_working_copy
from adtrove.operators.collection import visit_report
from adtrove.plans.queue import REFRESH_DATE
from adtrove.sources import schemas
from adtrove.sources.inputs import export_path, read_parquet
from adtrove.streaming import collection, monitors


def stream_enqueue(
    spark: SparkSession, data_dir: str, refresh_date: dt.date = REFRESH_DATE
) -> DataFrame:
    """Stream the catalog into the queue and return the updated queue."""
    store = create_working_copy(spark, data_dir, "ad_queue", "media_inventory")
    catalog_path = export_path(data_dir, "ad_catalog")
    collection.stream_enqueue(
        spark, store.root, catalog_path, refresh_date
    ).awaitTermination()
    return store.queue.read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest page snapshots as a stream and report each visit's files, log message and remaining queue rows."""
    store = create_working_copy(spark, data_dir, "ad_queue")
    paths = export_path(data_dir, "page_snapshots"), export_path(
        data_dir, "media_blobs"
    )
    collection.stream_ingest(spark, store.root, *paths).awaitTermination()
    return visit_report(store.journal.read(), store.queue.read())


def stream_match_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the snapshot and download streams and return the videos and images with a matching download."""
    store = create_working_copy(spark, data_dir)
    paths = export_path(data_dir, "page_snapshots"), export_path(
        data_dir, "media_blobs"
    )
    collection.stream_match_downloads(spark, store.root, *paths).awaitTermination()
    return read_parquet(spark, store.matched_downloads_path, schemas.MATCHED_DOWNLOADS)


def stream_duplicate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inventory and return the earliest file and the file count for each checksum."""
    store = create_working_copy(spark, data_dir)
    inventory_path = export_path(data_dir, "media_inventory")
    monitors.stream_content_registry(
        spark, store.root, inventory_path
    ).awaitTermination()
    return store.content_registry.read()


def stream_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return hourly counts of throttle, no-media and other messages."""
    store = create_working_copy(spark, data_dir)
    monitors.stream_log_counts(
        spark, store.root, export_path(data_dir, "collect_log")
    ).awaitTermination()
    return store.hourly_log_counts.read()
