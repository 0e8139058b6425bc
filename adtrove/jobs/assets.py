"""Jobs that store the binary content of collected files and export it as a file tree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.operators import assets
from adtrove.operators.blobs import BLOB_KEY
from adtrove.operators.skew import prefilter
from adtrove.session import checkpoint
from adtrove.sources import schemas
from adtrove.sources.file_tree import is_file_name, write_files
from adtrove.sources.inputs import read_parquet, with_row_id
from adtrove.sources.store import Store
from adtrove.sources.tables import ADDED, retry_on_conflict


def store_assets(spark: SparkSession, store_root: str, blobs_path: str) -> DataFrame:
    """Store the content of ingested files by media type and run month, and return the files still pending.

    A file is only matched to a blob with its recorded checksum, and stays pending for a later run if there is none.
    Existing paths are never overwritten. The job is incremental: it only reads ingestions since the last run.
    """
    store = Store(spark, store_root)
    blobs_df = with_row_id(read_parquet(spark, blobs_path, schemas.BLOBS))
    retry_on_conflict(lambda: _store_claimed_assets(store, blobs_df))
    return store.waiting_assets.read()


def _store_claimed_assets(store: Store, blobs_df: DataFrame) -> None:
    runs = store.waiting_assets.parts()
    asset_parts = store.assets.parts()
    entries = store.journal.parts()
    # Each run's label ends with its journal offset: the number of entries processed so far.
    journal_offset = int(runs[-1].label.rpartition("-")[2]) if runs else 0
    new_entries = [entry for entry in entries[journal_offset:] if entry.kind == ADDED]
    was_compacted = not set(new_entries) <= set(store.journal.live_parts())
    outcomes_df = (
        store.journal.read() if was_compacted else store.journal.read_part(*new_entries)
    )

    claims_df = checkpoint(
        assets.deduplicate_claims(
            assets.build_claims(outcomes_df).unionByName(store.waiting_assets.read())
        )
    )
    if asset_parts:
        months = [row.month for row in claims_df.select("month").distinct().collect()]
        claims_df = checkpoint(
            claims_df.join(
                store.assets.read().filter(F.col("month").isin(months)),
                "path",
                "left_anti",
            )
        )
        if not new_entries and not months:
            return
        blobs_df = prefilter(blobs_df, claims_df, BLOB_KEY)

    joined_df = checkpoint(assets.with_blob_row_id(claims_df, blobs_df))
    matched_df = joined_df.filter(F.col("row_id").isNotNull())
    if not matched_df.isEmpty():
        store.assets.append(
            assets.with_content(matched_df, blobs_df), based_on=asset_parts
        )
    pending_df = joined_df.filter(F.col("row_id").isNull()).drop("row_id")
    store.waiting_assets.replace(
        pending_df, f"run-{len(runs)}-covers-{len(entries)}", based_on=runs
    )


def export_media_tree(
    spark: SparkSession, store_root: str, tree_root: str, since: dt.date | None = None
) -> DataFrame:
    """Export stored assets to <type>/m<MM>_<YYYY>/<name>, optionally only those visited on or after a date.

    Other files in the tree are left unchanged. Returns the assets that were skipped because their
    file names are invalid.
    """
    assets_df = Store(spark, store_root).assets.read()
    if since:
        assets_df = assets_df.filter(F.col("modified_at") >= F.lit(since))
    if n_skipped := write_files(
        assets_df.filter(is_file_name(F.col("file_name"))), tree_root, may_exist=True
    ):
        raise ValueError(
            f"{n_skipped} paths can't name a file below {tree_root}; all others were written"
        )
    return assets_df.filter(~is_file_name(F.col("file_name"))).drop("content")
