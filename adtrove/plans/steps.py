"""Intermediate results of the refresh and ingestion jobs, for debugging which step dropped or changed a row.

None of these queries write to a store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.functions.names import AUDIO, IMAGE, VIDEO
from adtrove.operators import backlog, blobs, collection, visits
from adtrove.operators.visits import VISIT_KEY
from adtrove.plans.queue import REFRESH_DATE
from adtrove.sources.inputs import scan_table, scan_tables


def stamp_catalog(
    spark: SparkSession, data_dir: str, refresh_date: dt.date = REFRESH_DATE
) -> DataFrame:
    """Convert catalog rows to queue rows dated `refresh_date`."""
    return backlog.catalog_to_queue_rows(
        scan_table(spark, data_dir, "ad_catalog"), refresh_date
    )


def enqueue(
    spark: SparkSession, data_dir: str, refresh_date: dt.date = REFRESH_DATE
) -> DataFrame:
    """Union the queue with the dated catalog rows, before any filtering or deduplication."""
    return backlog.enqueue(
        *scan_tables(spark, data_dir, "ad_queue", "ad_catalog"), refresh_date
    )


def distinct_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (page_id, ad_id) pairs in the queue, treating null as its own ID."""
    return backlog.distinct_ads(scan_table(spark, data_dir, "ad_queue"))


def scraped_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of collected ads."""
    return backlog.collected_ids(scan_table(spark, data_dir, "media_inventory"))


def exclude_scraped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue rows of uncollected ads, including duplicates."""
    return backlog.exclude_collected(
        *scan_tables(spark, data_dir, "ad_queue", "media_inventory")
    )


def latest_per_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the queue by page and ad, keeping the latest date."""
    return backlog.deduplicate_queue(scan_table(spark, data_dir, "ad_queue"))


def prioritize_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full backlog, numbered in visit order."""
    return backlog.prioritize(
        backlog.get_pending_entries(
            *scan_tables(spark, data_dir, "ad_queue", "media_inventory")
        )
    )


def flag_throttled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each visit was captured and whether it was throttled, independently of the rest of its run."""
    flagged_df = visits.flag_throttled(scan_table(spark, data_dir, "page_snapshots"))
    return visits.deduplicate_visits(flagged_df).select(
        *VISIT_KEY, "ad_id", "captured", "throttled"
    )


def stop_at_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that ingestion processes: those captured before their run's first throttle."""
    labelled_df = visits.get_labelled_visits(
        scan_table(spark, data_dir, "page_snapshots")
    )
    return visits.processed(labelled_df).select(
        *VISIT_KEY, "page_id", "ad_id", "fetch_time"
    )


def pair_video_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded video that has a readable audio track, with the metadata of both."""
    return blobs.get_complete_pairs(scan_table(spark, data_dir, "media_blobs"))


def attach_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the videos and images of processed visits to their downloads, with the rejection reason, if any."""
    snapshots, downloads = scan_tables(spark, data_dir, "page_snapshots", "media_blobs")
    return collection.attach_downloads(
        collection.processed_media(snapshots), blobs.pair_video_audio(downloads)
    )


def complete_image_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images of processed visits in which every image is readable."""
    validated_df = collection.require_complete_image_sets(
        attach_blobs(spark, data_dir).filter(F.col("type") != VIDEO)
    )
    return validated_df.filter(F.col("reason").isNull()).select(
        *VISIT_KEY, "ad_id", "ordinal", "url", "dims"
    )


def _get_visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots, downloads = scan_tables(spark, data_dir, "page_snapshots", "media_blobs")
    return collection.visit_outcomes(snapshots, blobs.pair_video_audio(downloads))


def _build_media_rows(
    spark: SparkSession, data_dir: str, kind: str, *media_types: str
) -> DataFrame:
    """Build the inventory rows for one kind of URL, reading only downloads of the given `media_types`."""
    snapshots, downloads = scan_tables(spark, data_dir, "page_snapshots", "media_blobs")
    downloads = blobs.pair_video_audio(
        downloads.filter(F.col("type").isin(*media_types))
    )
    return collection.media_rows(
        collection.visit_outcomes(snapshots, downloads, kinds=[kind])
    )


def union_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows that ingestion would add to the inventory."""
    return collection.media_rows(_get_visit_outcomes(spark, data_dir))


def video_audio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video row and the audio row that ingestion would add for each video."""
    return _build_media_rows(spark, data_dir, "videos", VIDEO, AUDIO)


def image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row that ingestion would add for each image."""
    return _build_media_rows(spark, data_dir, "images", IMAGE)


def throttle_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message that ingestion would log for each throttled run."""
    return collection.throttle_messages(
        visits.get_labelled_visits(scan_table(spark, data_dir, "page_snapshots"))
    )


def no_media_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message that ingestion would log for each visit that yields no media files."""
    return collection.no_media_messages(_get_visit_outcomes(spark, data_dir))
