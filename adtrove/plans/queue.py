"""Queries for queue refreshes, batch assignment and collection coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adtrove.jobs import in_database
from adtrove.jobs import queue as jobs
from adtrove.jobs.setup import create_working_copy
from adtrove.operators import backlog, coverage
from adtrove.sources.database import embedded_database
from adtrove.sources.inputs import scan_tables

# The default refresh date is fixed so that query results are reproducible.
REFRESH_DATE = dt.date(2023, 8, 1)


def refresh_queue(
    spark: SparkSession, data_dir: str, refresh_date: dt.date = REFRESH_DATE
) -> DataFrame:
    """Run the daily refresh and return the queue, with one row per uncollected ad and page."""
    store = create_working_copy(
        spark, data_dir, "ad_catalog", "ad_queue", "media_inventory"
    )
    return jobs.refresh_queue(spark, store.root, refresh_date)


def refresh_queue_in_database(
    spark: SparkSession, data_dir: str, refresh_date: dt.date = REFRESH_DATE
) -> DataFrame:
    """Run the daily refresh on a working copy in an embedded SQL database. Requires a local session."""
    queue, catalog, inventory = scan_tables(
        spark, data_dir, "ad_queue", "ad_catalog", "media_inventory"
    )
    catalog = catalog.select("page_id", "id")
    inventory = inventory.select("ad_id", "import_time")
    with embedded_database(
        spark, ad_queue=queue, ad_catalog=catalog, media_inventory=inventory
    ) as database:
        return in_database.refresh_queue_in_database(database, refresh_date)


def queue_changes(
    spark: SparkSession, data_dir: str, refresh_date: dt.date = REFRESH_DATE
) -> DataFrame:
    """Preview which queue entries a refresh would add, update with a new date, keep or remove."""
    tables = scan_tables(spark, data_dir, "ad_queue", "ad_catalog", "media_inventory")
    return backlog.queue_changes(*tables, refresh_date)


def select_batch(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Return the next 20,000 uncollected ads after `offset`, newest first, with their render URLs."""
    pending_df = backlog.get_pending_entries(
        *scan_tables(spark, data_dir, "ad_queue", "media_inventory")
    )
    return backlog.next_batch(pending_df, offset=offset)


def select_parallel_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work lists for two collectors running in parallel."""
    return jobs.write_work_lists(
        spark, create_working_copy(spark, data_dir, "ad_queue", "media_inventory").root
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the full backlog into disjoint batches of 20,000."""
    return jobs.write_batches(
        spark, create_working_copy(spark, data_dir, "ad_queue", "media_inventory").root
    )


def exclude_on_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog, excluding ads whose first image is already in the file tree."""
    return backlog.exclude_on_disk(
        *scan_tables(spark, data_dir, "ad_queue", "media_inventory", "stored_files")
    )


def prioritize_by_first_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank uncollected ads by first listing date, newest first. Overwriting the queue dates loses this order."""
    return backlog.batch_by_first_listing(
        *scan_tables(spark, data_dir, "ad_catalog", "media_inventory")
    )


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected, no-media, queued and unqueued ads for each advertiser page."""
    tables = scan_tables(
        spark, data_dir, "ad_catalog", "ad_queue", "media_inventory", "collect_log"
    )
    return coverage.page_coverage(*tables)


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads that entered, left and remained in the backlog each day."""
    return coverage.backlog_history(
        *scan_tables(spark, data_dir, "ad_catalog", "media_inventory")
    )


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from an ad's first listing to its collection, by listing month."""
    return coverage.collection_lag(
        *scan_tables(spark, data_dir, "ad_catalog", "media_inventory")
    )


def requeued_empty_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads logged as having no media, with their attempt counts and whether they will be requeued."""
    tables = scan_tables(
        spark, data_dir, "collect_log", "ad_catalog", "media_inventory"
    )
    return coverage.requeued_empty_ads(*tables)


def ads_under_several_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads that belong to multiple advertiser pages and are therefore visited more than once."""
    tables = scan_tables(spark, data_dir, "ad_catalog", "ad_queue", "media_inventory")
    return coverage.ads_under_several_pages(*tables)
