"""Approximate queries and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrove.jobs import summaries
from adtrove.jobs.setup import create_working_copy
from adtrove.models import image_shapes, throttle_risk
from adtrove.operators import sketches
from adtrove.sources.inputs import scan_table, scan_tables


def approx_distinct_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct checksum and ad counts per media type and month, with a rollup over all months."""
    return summaries.sketch_media(
        spark, create_working_copy(spark, data_dir, "media_inventory").root
    )


def approx_media_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size and duration percentiles for each media type."""
    return sketches.estimate_media_quantiles(
        scan_table(spark, data_dir, "media_inventory")
    )


def approx_frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links that account for at least 0.1% of all links in the inventory."""
    return sketches.find_frequent_links(scan_table(spark, data_dir, "media_inventory"))


def approx_collected_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag catalog ads that may already be collected, using a published membership filter instead of the inventory."""
    store = create_working_copy(spark, data_dir, "media_inventory", "ad_catalog")
    summaries.publish_collected_filter(spark, store.root)
    return summaries.screen_catalog(spark, store.root)


def predict_no_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each catalog ad has no media, and include its label and train/test split."""
    store = create_working_copy(
        spark, data_dir, "ad_catalog", "media_inventory", "collect_log"
    )
    return summaries.predict_no_media(spark, store.root)


def cluster_image_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct (width, height) of the collected images to one of eight clusters."""
    return image_shapes.cluster_shapes(
        image_shapes.image_shapes(scan_table(spark, data_dir, "media_inventory"))
    )


def fit_throttle_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the probability of throttling as a function of the number of visits in the preceding hour."""
    event_counts = throttle_risk.events_by_load(
        *scan_tables(spark, data_dir, "media_inventory", "collect_log")
    )
    return throttle_risk.with_throttle_risk(event_counts)
