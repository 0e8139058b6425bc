"""Jobs that clean and repair the inventory and the log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.functions.text import is_non_empty
from adtrove.operators import conform, files
from adtrove.operators.skew import prefilter
from adtrove.session import checkpoint
from adtrove.sources import schemas
from adtrove.sources.inputs import read_parquet
from adtrove.sources.store import Store
from adtrove.sources.tables import ADDED


def conform_inventory(spark: SparkSession, store_root: str) -> DataFrame:
    """Write the inventory as a typed table, and copy rows with invalid values to a quarantine table."""
    store = Store(spark, store_root)
    inventory = store.inventory.read()
    store.faulty_inventory.replace(conform.faulty_inventory(inventory))
    store.typed_inventory.replace(conform.typed_inventory(inventory))
    return store.typed_inventory.read()


def parse_log(spark: SparkSession, store_root: str) -> DataFrame:
    """Parse the free-text log into a typed table of throttling events, ads without media and other messages."""
    store = Store(spark, store_root)
    store.typed_log.replace(conform.typed_log(store.log.read()))
    return store.typed_log.read()


def merge_increment(store: Store, increment: DataFrame, label: str) -> None:
    """Upsert inventory rows into `latest_media`, keeping the latest row per file. Idempotent per `label`.

    Rows without a file name are quarantined.
    """
    has_file_name = is_non_empty("file_name")
    store.unnamed_media.append(increment.filter(~has_file_name), label)
    existing_df = store.latest_media.read()
    if store.latest_media.exists():
        existing_df = prefilter(existing_df, increment, ["file_name"])
    store.latest_media.upsert(
        conform.get_rows_to_upsert(existing_df, increment.filter(has_file_name)), label
    )


def update_latest_media(spark: SparkSession, store_root: str) -> DataFrame:
    """Sync `latest_media`, which has one row per file name, with the inventory.

    Appends since the last run are merged incrementally. A repair rewrites the inventory and triggers a full rebuild.
    """
    store = Store(spark, store_root)
    merged_labels = {part.label for part in store.latest_media.parts()}
    for part in store.inventory.live_parts():
        if part.attempt not in merged_labels:
            apply_part = (
                merge_increment if part.kind == ADDED else _rebuild_latest_media
            )
            apply_part(store, store.inventory.read_part(part), part.attempt)
    return store.latest_media.read()


def _rebuild_latest_media(store: Store, inventory: DataFrame, label: str) -> None:
    has_file_name = is_non_empty("file_name")
    store.unnamed_media.replace(inventory.filter(~has_file_name), label)
    store.latest_media.replace(
        conform.get_latest_rows(inventory.filter(has_file_name)), label
    )


def backfill_checksums(
    spark: SparkSession, store_root: str, files_path: str
) -> DataFrame:
    """Use the stored files to backfill checksums that could not be computed during collection.

    Returns every row that was missing a checksum, with its outcome: filled, ambiguous or no_file.
    """
    store = Store(spark, store_root)
    inventory = store.inventory.read()
    repairs = checkpoint(
        files.find_checksum_repairs(
            inventory, read_parquet(spark, files_path, schemas.FILES)
        )
    )
    if not repairs.filter(F.col("found").isNotNull()).isEmpty():
        store.inventory.rewrite(
            lambda df: files.apply_repairs(df, repairs).drop("outcome")
        )
    outcomes_df = files.apply_repairs(
        inventory.filter(~is_non_empty("checksum")), repairs
    )
    return outcomes_df.select(
        "file_name", "type", "ad_id", "import_time", "checksum", "outcome"
    )


def recover_files(spark: SparkSession, store_root: str, files_path: str) -> DataFrame:
    """Add inventory rows for readable files that were downloaded but never recorded, and return those files.

    Columns that can only be derived from the source page (url, page_id and all_urls) are left null.
    """
    store = Store(spark, store_root)
    stored_files = read_parquet(spark, files_path, schemas.FILES)
    recovered = checkpoint(
        files.find_recoverable_files(stored_files, store.inventory.read())
    )
    if not recovered.isEmpty():
        null_cols = dict.fromkeys(
            ("url", "page_id", "all_urls"), F.lit(None).cast("string")
        )
        empty_cols = dict.fromkeys(("text_content1", "text_content2"), F.lit(""))
        store.inventory.append(
            conform.format_inventory_as_text(
                recovered.withColumns(null_cols | empty_cols)
            )
        )
    return recovered


def restore_damaged_files(spark: SparkSession, store_root: str) -> DataFrame:
    """Restore missing or corrupted inventory files by copying any stored file with the same content.

    Existing files are never overwritten. Unrecoverable files go to lost_files. Returns both restored and lost files.
    """
    store = Store(spark, store_root)
    base_parts = store.files.parts()
    stored_files = store.all_files()
    damaged = checkpoint(
        files.find_damaged_records(store.inventory.read(), stored_files)
    )
    is_lost = F.col("source").isNull()
    if not damaged.filter(~is_lost).isEmpty():
        folder = f"restored-{uuid.uuid4().hex[:12]}"
        store.files.append(
            files.build_restored_copies(damaged, stored_files, folder),
            based_on=base_parts,
        )
    store.lost_files.replace(damaged.filter(is_lost).drop("source"))
    result_cols = {
        "source_path": F.col("source.path"),
        "outcome": F.when(is_lost, "lost").otherwise("restored"),
    }
    return damaged.withColumns(result_cols).drop("source")
