"""Jobs that run the daily collection pipeline or backfill several days of it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.jobs.assets import store_assets
from adtrove.jobs.ingest import Ingestion, begin_ingestion
from adtrove.jobs.queue import refresh_queue_from_catalog
from adtrove.operators import backlog, collection
from adtrove.operators.blobs import pair_video_audio
from adtrove.operators.skew import join_tiny_lookup
from adtrove.session import checkpoint
from adtrove.sources import schemas
from adtrove.sources.inputs import read_parquet
from adtrove.sources.store import Store


def daily_cycle(
    spark: SparkSession,
    store_root: str,
    pages_path: str,
    blobs_path: str,
    refresh_date: dt.date,
    size: int = backlog.BATCH_SIZE,
) -> DataFrame:
    """Run the daily pipeline: ingest the captured pages, refresh the queue and write the next batches.

    Returns the batches, with a `requeued` flag for ads that were processed in these pages but are queued again.
    """
    store = Store(spark, store_root)
    store.queue.require()
    ingestion = begin_ingestion(store, pages_path, blobs_path)
    ingestion.finish()
    store.batches.replace(
        backlog.assign_batches(
            refresh_queue_from_catalog(store, store.catalog.read(), refresh_date), size
        )
    )
    # Both sides of the join are materialized, so Spark can handle a skewed ad_id automatically.
    visited_df = checkpoint(
        backlog.distinct_ad_ids(ingestion.processed_visits())
    ).withColumn("requeued", F.lit(True))
    batches_df = (
        store.batches.read()
        .join(visited_df, "ad_id", "left")
        .fillna({"requeued": False})
    )
    return batches_df.select(*schemas.QUEUE.names, "seq", "batch", "requeued")


def catch_up_days(
    spark: SparkSession,
    store_root: str,
    pages_path: str,
    blobs_path: str,
    catalog_path: str,
) -> DataFrame:
    """Backfill several days of captured pages in date order, and report each day's changes.

    Each run is assigned to its earliest run_date. For each day, ingest its runs, store their assets, and refresh
    the queue from the catalog as of that day. Download metadata is computed once and reused for all days.
    """
    store = Store(spark, store_root)
    snapshots_df = read_parquet(spark, pages_path, schemas.SNAPSHOTS)
    catalog_df = read_parquet(spark, catalog_path, schemas.CATALOG)
    downloads_df = checkpoint(
        pair_video_audio(read_parquet(spark, blobs_path, schemas.BLOBS))
    )
    runs_df = checkpoint(
        snapshots_df.groupBy("run_id").agg(F.min("run_date").alias("day"))
    )

    report_rows = []
    for (day,) in sorted(runs_df.select("day").distinct().collect()):
        day_runs_df = runs_df.filter(F.col("day") == day).select("run_id")
        pages_df = join_tiny_lookup(
            snapshots_df.filter(F.col("run_date") >= day),
            day_runs_df,
            ["run_id"],
            "left_semi",
        )
        catalog_as_of_df = catalog_df.filter(
            F.col("listed_on").isNull() | (F.col("listed_on") <= day)
        )

        ingestion = Ingestion.begin(store, pages_df, downloads_df)
        queue_before_ack_df = store.queue.read()
        n_asset_parts = len(store.assets.parts())
        ingestion.finish()
        queue_after_ack_df = store.queue.read()
        store_assets(spark, store_root, blobs_path)
        refreshed_queue_df = refresh_queue_from_catalog(store, catalog_as_of_df, day)

        visits_df = ingestion.processed_visits()
        counts = _count_rows(
            n_processed=visits_df,
            n_new_media=collection.media_rows(ingestion.outcomes),
            n_new_messages=collection.log_messages(ingestion.outcomes),
            n_new_files=store.assets.read_part(*store.assets.parts()[n_asset_parts:]),
            n_before=queue_before_ack_df,
            n_after=queue_after_ack_df,
            n_inventory=store.inventory.read(),
            n_queued=refreshed_queue_df,
            n_requeued=backlog.distinct_ad_ids(visits_df).join(
                backlog.distinct_ad_ids(refreshed_queue_df), "ad_id"
            ),
        )
        counts["n_acknowledged"] = counts.pop("n_before") - counts.pop("n_after")
        report_rows.append({"day": day, **counts})
    return spark.createDataFrame(report_rows, schemas.DAY_REPORT)


def _count_rows(**tables: DataFrame) -> dict[str, int]:
    names_df = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("name")) for name, df in tables.items()),
    )
    return dict.fromkeys(tables, 0) | dict(names_df.groupBy("name").count().collect())
