"""Queries that set up, clean and summarize the media inventory and the collection log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.jobs import setup, upkeep
from adtrove.jobs.setup import create_working_copy
from adtrove.operators import inventory
from adtrove.session import new_scratch_folder
from adtrove.sources.inputs import scan_table


def set_up_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and load a new store, rerun the setup, and return per-column statistics."""
    root = new_scratch_folder(spark, "store")
    setup.set_up_store(spark, root)
    setup.load_store(spark, root, data_dir)
    setup.set_up_store(spark, root)
    return setup.describe_store(spark, root)


def conform_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the inventory to a typed schema, listing the columns that failed to parse in each row."""
    return upkeep.conform_inventory(
        spark, create_working_copy(spark, data_dir, "media_inventory").root
    )


def parse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log into a typed table of throttle, no-media and other messages."""
    return upkeep.parse_log(
        spark, create_working_copy(spark, data_dir, "collect_log").root
    )


def upsert_latest_media(
    spark: SparkSession, data_dir: str, since: dt.date = dt.date(2023, 1, 1)
) -> DataFrame:
    """Return each file's latest inventory row, upserting rows imported on or after `since` and then the rest."""
    store = create_working_copy(spark, data_dir)
    inventory_df = scan_table(spark, data_dir, "media_inventory")
    is_recent = F.col("import_time").isNotNull() & (
        F.col("import_time") >= since.isoformat()
    )
    upkeep.merge_increment(store, inventory_df.filter(is_recent), "recent")
    upkeep.merge_increment(store, inventory_df.filter(~is_recent), "history")
    return store.latest_media.read()


def ad_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table for analysts: format, file count, total bytes and video duration per ad."""
    return inventory.ad_summary(scan_table(spark, data_dir, "media_inventory"))


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ad links by destination host, unwrapping redirect URLs."""
    return inventory.summarize_link_hosts(
        scan_table(spark, data_dir, "media_inventory")
    )


def audit_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits whose inventory rows violate a data quality rule."""
    return inventory.audit(scan_table(spark, data_dir, "media_inventory"))
