"""Streaming enqueue and ingest jobs. They can run concurrently against the same store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrove.functions.names import IMAGE, VIDEO
from adtrove.jobs.ingest import Ingestion
from adtrove.jobs.queue import refresh_queue_from_catalog
from adtrove.operators.backlog import build_new_entries
from adtrove.operators.blobs import (
    BLOB_KEY,
    fingerprint,
    measure_downloads,
    pair_measured_downloads,
)
from adtrove.operators.files import filter_non_empty
from adtrove.operators.pages import select_media_to_collect, with_urls
from adtrove.operators.visits import VISIT_KEY
from adtrove.session import get_shuffle_partitions
from adtrove.sources import schemas
from adtrove.sources.inputs import read_parquet, stream_parquet
from adtrove.sources.store import Store
from adtrove.sources.tables import retry_on_conflict
from adtrove.streaming.running import Pace, deduplicate_stream, start


def stream_enqueue(
    spark: SparkSession,
    store_root: str,
    catalog_path: str,
    refresh_date: dt.date | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Merge new catalog rows into the queue, dated with `refresh_date` or, by default, the processing date.

    The first micro-batch runs a full refresh, and later ones write only their own entries. The merge is
    idempotent, so replaying a micro-batch is safe.
    """
    store = Store(spark, store_root)
    initial_catalog = read_parquet(spark, catalog_path, schemas.CATALOG)
    if not initial_catalog.inputFiles():
        # No input files means no first micro-batch yet, so remove duplicates and collected ads from the queue now.
        refresh_queue_from_catalog(
            store, initial_catalog, refresh_date or dt.date.today()
        )

    def merge_new_entries(batch_df: DataFrame, queue_date: dt.date) -> None:
        # Capture the queue version before reading the inventory, so a concurrently collected ad can't be re-enqueued.
        queue_parts = store.queue.parts()
        store.queue.merge(
            build_new_entries(batch_df, store.inventory.read(), queue_date),
            based_on=queue_parts,
        )

    def enqueue_batch(batch_df: DataFrame, batch_id: int) -> None:
        queue_date = refresh_date or dt.date.today()
        if batch_id:
            retry_on_conflict(lambda: merge_new_entries(batch_df, queue_date))
        else:
            refresh_queue_from_catalog(store, batch_df, queue_date)

    catalog = stream_parquet(spark, catalog_path, schemas.CATALOG, pace.files_per_batch)
    return start(
        catalog.writeStream.foreachBatch(enqueue_batch), store, "enqueue", pace
    )


def stream_ingest(
    spark: SparkSession,
    store_root: str,
    pages_path: str,
    blobs_path: str,
    pace: Pace = Pace(),
    download_days: int | None = None,
) -> StreamingQuery:
    """Ingest new page snapshots, matching each with the downloads that arrived before it.

    A run's visits must first arrive in order; duplicates may arrive at any time. Each micro-batch is an
    `Ingestion`, so the store's journal tracks visits and throttled runs across micro-batches, restarts and
    batch jobs. Set `download_days` if pages arrive within that many days of their downloads: each micro-batch
    then reads download metadata for that lookback window only, instead of the full history.
    """
    store = Store(spark, store_root)
    store.queue.require()

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        Ingestion.begin(
            store, batch_df, _sync_downloads(store, blobs_path, download_days)
        ).finish()

    pages = stream_parquet(spark, pages_path, schemas.SNAPSHOTS, pace.files_per_batch)
    return start(pages.writeStream.foreachBatch(ingest_batch), store, "ingest", pace)


def _sync_downloads(
    store: Store, blobs_path: str, lookback_days: int | None
) -> DataFrame:
    """Update and return the download metadata. A separate checkpointed stream ensures each blob is read only once."""
    metadata_stream = measure_downloads(
        stream_parquet(store.spark, blobs_path, schemas.BLOBS)
    )
    metadata_stream = metadata_stream.withColumn("day", F.current_date())
    writer = (
        metadata_stream.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", store.measured_downloads_path)
    )
    start(writer, store, "measure_downloads", Pace()).awaitTermination()
    metadata = read_parquet(
        store.spark, store.measured_downloads_path, metadata_stream.schema
    )
    return pair_measured_downloads(
        metadata
        if lookback_days is None
        else metadata.filter(F.col("day") >= F.current_date() - lookback_days)
    )


def stream_match_downloads(
    spark: SparkSession,
    store_root: str,
    pages_path: str,
    blobs_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Join the video and image references of new pages to their downloads, whichever arrives first.

    Either side can be arbitrarily late, so there is no watermark. The state holds only URLs and
    checksums, never HTML or file content.

    The join key is salted to avoid skew, with a few salt buckets per shuffle partition. A download is replicated
    only to the buckets that reference it, so a hot URL like the site icon spreads over all tasks and a rare one goes to one.
    """
    store = Store(spark, store_root)
    pages = stream_parquet(spark, pages_path, schemas.SNAPSHOTS, pace.files_per_batch)
    blobs = stream_parquet(spark, blobs_path, schemas.BLOBS, pace.files_per_batch)

    media_refs = select_media_to_collect(with_urls(pages, "videos", "images")).dropna(
        subset="url"
    )
    n_salt_buckets = 4 * get_shuffle_partitions(spark)
    media_refs = media_refs.withColumn(
        "slice", F.pmod(F.hash(*VISIT_KEY, "ordinal"), F.lit(n_salt_buckets))
    )
    salted_keys = deduplicate_stream(media_refs.select(*BLOB_KEY, "slice"))
    downloads = deduplicate_stream(
        fingerprint(filter_non_empty(blobs).filter(F.col("type").isin(VIDEO, IMAGE))),
        BLOB_KEY,
    )

    unique_refs = deduplicate_stream(media_refs, [*VISIT_KEY, "type", "ordinal"])
    matches = unique_refs.join(
        salted_keys.join(downloads, BLOB_KEY), [*BLOB_KEY, "slice"]
    ).select(*schemas.MATCHED_DOWNLOADS.names)
    writer = matches.writeStream.format("parquet").option(
        "path", store.matched_downloads_path
    )
    return start(writer, store, "match_downloads", pace)
