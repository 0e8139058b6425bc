"""Queries on duplicate media and its reuse across ads, pages and platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrove.operators import duplicates, reuse
from adtrove.sources.inputs import scan_table, scan_tables


def duplicates_by_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical content stored under more than one file name."""
    return duplicates.duplicates_by_checksum(
        scan_table(spark, data_dir, "media_inventory")
    )


def duplicates_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs stored under more than one file name and count their distinct checksums."""
    return duplicates.duplicates_by_url(scan_table(spark, data_dir, "media_inventory"))


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each inventory row with its canonical file: the earliest one with the same checksum."""
    return duplicates.mark_duplicates(scan_table(spark, data_dir, "media_inventory"))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files into assets: the connected components of files that share a checksum or URL."""
    return duplicates.find_duplicate_clusters(
        scan_table(spark, data_dir, "media_inventory")
    )


def ads_with_same_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ads with identical sets of media, so that only one ad per group needs to be analyzed."""
    return reuse.group_ads_by_media(scan_table(spark, data_dir, "media_inventory"))


def top_reused_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items of each media type, ranked by the number of ads that use them."""
    return reuse.find_top_reused_media(scan_table(spark, data_dir, "media_inventory"))


def pages_sharing_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of advertiser pages that ran identical videos, with the Jaccard similarity of their video sets."""
    return reuse.find_pages_sharing_videos(
        scan_table(spark, data_dir, "media_inventory")
    )


def page_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of advertiser pages: the connected components of pages that share identical videos."""
    return reuse.find_page_networks(scan_table(spark, data_dir, "media_inventory"))


def cross_platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each checksum appears on this platform, the peer platform or both."""
    return reuse.compute_cross_platform_overlap(
        *scan_tables(spark, data_dir, "media_inventory", "peer_media")
    )
