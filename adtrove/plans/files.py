"""Queries that list stored files, deduplicate their content and reconcile them against the inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.functions.content import checksum
from adtrove.jobs import archive, upkeep
from adtrove.jobs.setup import create_working_copy
from adtrove.operators import files
from adtrove.operators.visits import VISIT_KEY, flag_throttled
from adtrove.session import new_scratch_folder
from adtrove.sources.file_tree import write_files
from adtrove.sources.inputs import export_path, scan_table, scan_tables
from adtrove.sources.snapshot_files import write_snapshot_files


def scan_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the snapshots through individual HTML files and return each page's length and checksum."""
    folder = new_scratch_folder(spark, "pages")
    write_snapshot_files(scan_table(spark, data_dir, "page_snapshots"), folder)
    snapshots = archive.load_snapshot_files(
        spark, create_working_copy(spark, data_dir).root, folder
    )
    return flag_throttled(snapshots).select(
        *VISIT_KEY,
        "ad_id",
        F.length("html").cast("bigint").alias("n_chars"),
        checksum("html").alias("checksum"),
        "throttled",
    )


def scan_media_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored files to a directory tree and return its file listing."""
    tree_root = new_scratch_folder(spark, "tree")
    write_files(scan_table(spark, data_dir, "stored_files"), tree_root)
    return archive.index_media_tree(
        spark, create_working_copy(spark, data_dir).root, tree_root
    )


def build_content_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated content store and report the bytes saved for each distinct content."""
    store = create_working_copy(spark, data_dir)
    return archive.build_content_store(
        spark, store.root, export_path(data_dir, "stored_files")
    )


def backfill_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing inventory checksums from the stored files and report the outcome for each affected row."""
    store = create_working_copy(spark, data_dir, "media_inventory")
    return upkeep.backfill_checksums(
        spark, store.root, export_path(data_dir, "stored_files")
    )


def recover_unrecorded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add readable files that are missing from the inventory and return the added records."""
    store = create_working_copy(spark, data_dir, "media_inventory")
    return upkeep.recover_files(
        spark, store.root, export_path(data_dir, "stored_files")
    )


def restore_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing or corrupted files from intact duplicates where possible and report the outcome for each."""
    return upkeep.restore_damaged_files(
        spark,
        create_working_copy(spark, data_dir, "media_inventory", "stored_files").root,
    )


def storage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts and bytes per media folder and month, with subtotals and the deduplicated size."""
    return files.storage_by_month(scan_table(spark, data_dir, "stored_files"))


def reconcile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the inventory against the file tree to find missing, unrecorded and corrupted files."""
    return files.reconcile(
        *scan_tables(spark, data_dir, "media_inventory", "stored_files")
    )


def verify_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded sizes, dimensions and durations that don't match the stored files, with the actual values."""
    return files.find_measurement_mismatches(
        *scan_tables(spark, data_dir, "media_inventory", "stored_files")
    )


def unrecorded_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visited ads that have a screenshot but no inventory row or log message."""
    tables = scan_tables(
        spark, data_dir, "stored_files", "media_inventory", "collect_log", "ad_queue"
    )
    return files.find_unrecorded_visits(*tables)
