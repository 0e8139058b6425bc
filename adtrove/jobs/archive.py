"""Jobs that convert between file trees and tables and deduplicate file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrove.operators import files
from adtrove.operators.skew import prefilter
from adtrove.session import checkpoint
from adtrove.sources import schemas
from adtrove.sources.file_tree import list_files, read_files, write_files
from adtrove.sources.inputs import read_parquet
from adtrove.sources.snapshot_files import read_snapshot_files
from adtrove.sources.store import Store
from adtrove.sources.tables import write_parquet


def load_snapshot_files(spark: SparkSession, store_root: str, folder: str) -> DataFrame:
    """Load a folder of captured HTML files into the store's snapshot table, one row per page."""
    store = Store(spark, store_root)
    store.snapshots.replace(read_snapshot_files(spark, folder))
    return store.snapshots.read()


def index_media_tree(spark: SparkSession, store_root: str, tree_root: str) -> DataFrame:
    """Index a tree of media files and screenshots, recording each file's type, month, ad, size and checksum."""
    store = Store(spark, store_root)
    store.file_listing.replace(
        files.file_listing(read_files(list_files(spark, tree_root), tree_root))
    )
    return store.file_listing.read()


def pack_media_tree(spark: SparkSession, tree_root: str, files_path: str) -> None:
    """Pack a file tree into a new Parquet table, one row per file, for use by downstream jobs."""
    files_df = read_files(list_files(spark, tree_root), tree_root)
    write_parquet(files_df.select(*schemas.FILES.names), files_path)


def build_content_store(
    spark: SparkSession, store_root: str, files_path: str
) -> DataFrame:
    """Store deduplicated file contents with a manifest of their paths, and report the bytes saved.

    Contents are written before the manifest, so a path in the manifest can always be restored.
    """
    store = Store(spark, store_root)
    files_df = read_parquet(spark, files_path, schemas.FILES)
    changed_df = files.content_manifest(files_df).join(
        store.manifest.read(), schemas.MANIFEST.names, "left_anti"
    )
    changed_df = checkpoint(changed_df)
    if not changed_df.isEmpty():
        candidates_df = (
            prefilter(files_df, changed_df, ["path"])
            if store.manifest.exists()
            else files_df
        )
        contents_df = files.deduplicate_contents(candidates_df)
        store.contents.append(
            contents_df.join(store.contents.read(), "checksum", "left_anti")
        )
        store.manifest.upsert(changed_df)
    return files.compute_dedup_savings(store.manifest.read(), store.contents.read())


def restore_media_tree(spark: SparkSession, store_root: str, tree_root: str) -> None:
    """Restore every file in the content store to its original path under a new folder."""
    store = Store(spark, store_root)
    if n_skipped := write_files(
        files.restore_files(store.manifest.read(), store.contents.read()), tree_root
    ):
        raise ValueError(
            f"{n_skipped} paths can't name a file below {tree_root}; all others were restored"
        )
