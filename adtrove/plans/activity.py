"""Queries on collector activity, request rates and throttling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrove.operators import activity, runs
from adtrove.sources.inputs import scan_table, scan_tables


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of visits with and without media, files and throttles, and a rolling 7-day visit total."""
    return activity.daily_activity(
        *scan_tables(spark, data_dir, "media_inventory", "collect_log")
    )


def throttle_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit counts before each logged throttle and the length of the pause after it."""
    return activity.throttle_context(
        *scan_tables(spark, data_dir, "media_inventory", "collect_log")
    )


def collection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize collection activity by timestamp, since older rows have no run id."""
    return activity.collection_sessions(
        *scan_tables(spark, data_dir, "media_inventory", "collect_log")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each capture run: its outcome, mean time between visits and ads also processed by other runs."""
    return runs.summarize_runs(scan_table(spark, data_dir, "page_snapshots"))


def run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs exceeded the recommended limit of two concurrent collectors, and which were throttled."""
    return runs.compute_run_concurrency(scan_table(spark, data_dir, "page_snapshots"))
