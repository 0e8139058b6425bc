"""Jobs that initialize a store, load existing data into it and maintain its tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.jobs.ingest import Ingestion
from adtrove.operators.conform import profile_columns
from adtrove.session import new_scratch_folder
from adtrove.sources.inputs import export_path, scan_table
from adtrove.sources.locations import Location
from adtrove.sources.schemas import require_schema
from adtrove.sources.store import Store
from adtrove.sources.tables import StoredTable


def _get_maintained_tables(store: Store) -> dict[str, StoredTable]:
    return {
        "ad_queue": store.queue,
        "media_inventory": store.inventory,
        "collect_log": store.log,
    }


def set_up_store(
    spark: SparkSession,
    store_root: str,
    catalog_path: str | None = None,
    files_path: str | None = None,
) -> None:
    """Create the queue, inventory and log tables if they don't exist, and link the ad catalog.

    `files_path` is the table of previously collected files. It is linked only if the store has no files table yet.
    """
    store = Store(spark, store_root)
    for table in _get_maintained_tables(store).values():
        table.create()
    if catalog_path:
        store.catalog.link(catalog_path)
    if files_path and not store.files.exists():
        store.files.link(files_path)


class ExportChangedError(ValueError):
    """Raised when an export's files have changed since it was loaded. Deliver new rows as a separate export."""


def load_store(spark: SparkSession, store_root: str, data_dir: str) -> None:
    """Append an export's queue, inventory and log to the store as is. Idempotent per export.

    Nothing is loaded if any of the three has a schema mismatch or its files have changed since a previous load.
    """
    export_id = f"export-{uuid.uuid5(uuid.NAMESPACE_URL, Location(spark, data_dir).qualified()).hex}"
    pending_loads = []
    for name, table in _get_maintained_tables(Store(spark, store_root)).items():
        source_df = spark.read.parquet(export_path(data_dir, name))
        files_df = source_df.select(
            "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        label = f"{export_id}_{files_df.agg(F.bit_xor(F.xxhash64(*files_df.columns))).first()[0]}"
        if any(
            existing_label.startswith(export_id)
            for existing_label in table.labels() - {label}
        ):
            raise ExportChangedError(
                f"{export_path(data_dir, name)} has changed since it was loaded"
            )
        pending_loads.append((table, require_schema(source_df, table.schema), label))
    for table, df, label in pending_loads:
        table.append(df, label)


def compact_store(spark: SparkSession, store_root: str) -> None:
    """Compact the queue, inventory, log and journal into one part each. Streaming writes create many small parts."""
    store = Store(spark, store_root)
    Ingestion.finish_all(store)
    for table in (store.queue, store.inventory, store.log, store.journal):
        table.compact()


def list_unused_folders(spark: SparkSession, store_root: str) -> list[str]:
    """List directories orphaned by superseded or failed writes. No job deletes them, but a retention policy may."""
    return [
        folder
        for table in Store(spark, store_root).tables()
        for folder in table.unused_folders()
    ]


def describe_store(spark: SparkSession, store_root: str) -> DataFrame:
    """Profile each column of the queue, inventory and log: row, null, empty-string and byte counts."""
    tables = _get_maintained_tables(Store(spark, store_root))
    return reduce(
        DataFrame.union,
        (profile_columns(table.read(), name) for name, table in tables.items()),
    )


def create_working_copy(spark: SparkSession, data_dir: str, *table_names: str) -> Store:
    """Create a store in the shared scratch directory, seeded with `table_names` from an export or another store.

    Jobs can run against it without modifying `data_dir`. An export's tables are linked, not copied.
    """
    store = Store(spark, new_scratch_folder(spark, "store"))
    tables = {
        "ad_catalog": store.catalog,
        "stored_files": store.files,
        **_get_maintained_tables(store),
    }
    for name in table_names:
        if Location(spark, export_path(data_dir, name)).exists():
            tables[name].link(export_path(data_dir, name))
        else:
            tables[name].replace(scan_table(spark, data_dir, name))
    return store
