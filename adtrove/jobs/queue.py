"""Jobs that refresh the ad queue and split it into batches for the collectors."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adtrove.functions.links import RENDER_URL
from adtrove.operators import backlog
from adtrove.operators.backlog import BATCH_SIZE
from adtrove.sources.store import Store
from adtrove.sources.tables import retry_on_conflict


def refresh_queue(
    spark: SparkSession, store_root: str, refresh_date: dt.date
) -> DataFrame:
    """Enqueue all catalog ads, drop those already collected and deduplicate. Intended to run daily.

    Returns the new queue. Readers see the previous queue until the new one is fully written.
    """
    store = Store(spark, store_root)
    return refresh_queue_from_catalog(store, store.catalog.read(), refresh_date)


def refresh_queue_from_catalog(
    store: Store, catalog: DataFrame, refresh_date: dt.date
) -> DataFrame:
    """Run `refresh_queue` on the given catalog rows. Ads that a collector acknowledges concurrently are excluded."""

    def build_refreshed_queue(queue: DataFrame) -> DataFrame:
        return backlog.refreshed_queue(
            queue, catalog, store.inventory.read(), refresh_date
        )

    retry_on_conflict(lambda: store.queue.rewrite(build_refreshed_queue))
    return store.queue.read()


def _read_pending_entries(store: Store) -> DataFrame:
    return backlog.get_pending_entries(store.queue.read(), store.inventory.read())


def select_batch(
    spark: SparkSession,
    store_root: str,
    offset: int = 0,
    size: int = BATCH_SIZE,
    address: str = RENDER_URL,
) -> DataFrame:
    """Return the next batch of uncollected ads with their URLs, newest first. Does not modify the queue."""
    return backlog.next_batch(
        _read_pending_entries(Store(spark, store_root)), size, offset, address
    )


def write_work_lists(
    spark: SparkSession,
    store_root: str,
    offsets: Sequence[int] = (0, BATCH_SIZE),
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Write a work list for each collector, one per offset, all from the same queue snapshot."""
    store = Store(spark, store_root)
    store.work_lists.replace(
        backlog.parallel_batches(_read_pending_entries(store), offsets, size)
    )
    return store.work_lists.read()


def write_batches(
    spark: SparkSession, store_root: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Split the entire backlog into disjoint batches and write each to its own directory."""
    store = Store(spark, store_root)
    store.batches.replace(backlog.assign_batches(_read_pending_entries(store), size))
    return store.batches.read()
