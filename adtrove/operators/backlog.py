"""Refresh, prioritize and batch the queue of ads that still need a visit.

A queue entry is keyed by (page_id, ad_id), with null treated as a distinct key value. Whether an ad
has been collected depends only on its ad_id. IDs and dates are always compared as exact strings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrove.functions import names
from adtrove.functions.content import byte_size
from adtrove.functions.links import RENDER_URL, render_url
from adtrove.functions.text import extract_group
from adtrove.operators.ordering import with_row_number
from adtrove.operators.skew import join_lookup, prefilter
from adtrove.session import checkpoint

# Number of ads assigned to one collector per run.
BATCH_SIZE = 20_000

# A top-k query finishes in a single task, so cap its size. Pages beyond this limit rank the full backlog.
MAX_TOP_K = 200_000

ENTRY = ("page_id", "ad_id")


def catalog_to_queue_rows(catalog: DataFrame, refresh_date: dt.date) -> DataFrame:
    """Convert catalog rows to queue rows dated `refresh_date`."""
    return catalog.select(
        "page_id",
        F.col("id").alias("ad_id"),
        F.lit(refresh_date.isoformat()).alias("date"),
    )


def enqueue(queue: DataFrame, catalog: DataFrame, refresh_date: dt.date) -> DataFrame:
    """Append every catalog row to the queue, including duplicates and already collected ads."""
    return queue.unionByName(catalog_to_queue_rows(catalog, refresh_date))


def distinct_ads(df: DataFrame, columns: Sequence[str] = ENTRY) -> DataFrame:
    """Return the distinct combinations of `columns`, treating null as a distinct value."""
    return df.select(*columns).distinct()


def distinct_ad_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ad_id values."""
    return df.select("ad_id").dropna().distinct()


def listed_ads(catalog: DataFrame) -> DataFrame:
    """Return catalog rows with a non-null id, renaming id to ad_id."""
    return catalog.filter(F.col("id").isNotNull()).withColumnRenamed("id", "ad_id")


def imported_rows(inventory: DataFrame) -> DataFrame:
    """Return inventory rows that mark an ad as collected: any non-null import_time counts, even if malformed."""
    return inventory.filter(F.col("import_time").isNotNull())


def collected_ids(inventory: DataFrame) -> DataFrame:
    """Return the distinct IDs of collected ads."""
    return distinct_ad_ids(imported_rows(inventory))


def exclude_ads(queue: DataFrame, ads: DataFrame) -> DataFrame:
    """Anti-join the queue against `ads` on ad_id. Does not deduplicate, and always keeps rows with a null ad_id."""
    return join_lookup(queue, distinct_ad_ids(ads), ["ad_id"], "left_anti").select(
        *queue.columns
    )


def exclude_collected(queue: DataFrame, inventory: DataFrame) -> DataFrame:
    """Remove queue rows whose ad has been collected under any page_id."""
    return exclude_ads(queue, collected_ids(inventory))


def deduplicate_queue(queue: DataFrame) -> DataFrame:
    """Return one row per queue entry with its maximum date."""
    return queue.groupBy(*ENTRY).agg(F.max("date").alias("date"))


def get_pending_entries(queue: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the backlog of distinct uncollected queue entries. Deduplication reuses the join's shuffle."""
    return deduplicate_queue(exclude_collected(queue, inventory))


def refreshed_queue(
    queue: DataFrame, catalog: DataFrame, inventory: DataFrame, refresh_date: dt.date
) -> DataFrame:
    """Return the backlog after enqueuing the catalog.

    Every listed ad gets the refresh date, so only ads no longer in the catalog keep an older date, and an ad
    whose visit found no media is requeued on every refresh. See `batch_by_first_listing` for a stable order.
    """
    return get_pending_entries(enqueue(queue, catalog, refresh_date), inventory)


def build_new_entries(
    listings: DataFrame, inventory: DataFrame, refresh_date: dt.date
) -> DataFrame:
    """Build queue entries for a small catalog increment, prefiltering the inventory to its ads."""
    new_entries = checkpoint(
        distinct_ads(catalog_to_queue_rows(listings, refresh_date), [*ENTRY, "date"])
    )
    return exclude_collected(new_entries, prefilter(inventory, new_entries, ["ad_id"]))


def _priority_order() -> list[Column]:
    return [
        F.desc_nulls_last("date"),
        F.asc_nulls_first("ad_id"),
        F.asc_nulls_first("page_id"),
    ]


def prioritize(entries: DataFrame) -> DataFrame:
    """Add seq, the visit order: date descending, then ad_id and page_id."""
    return with_row_number(entries, _priority_order(), "seq")


def paginate(entries: DataFrame, limit: int = BATCH_SIZE, offset: int = 0) -> DataFrame:
    """Return up to `limit` entries after skipping `offset`, with seq as their global rank."""
    if limit < 1 or offset < 0:
        raise ValueError("the limit must be positive and the offset not negative")
    end = offset + limit
    if end <= MAX_TOP_K:
        top_k = entries.orderBy(*_priority_order()).limit(end)
        ranked = top_k.withColumn(
            "seq",
            F.row_number().over(Window.orderBy(*_priority_order())).cast("bigint"),
        )
    else:
        ranked = prioritize(entries)
    return ranked.filter(F.col("seq").between(offset + 1, end))


def next_batch(
    entries: DataFrame,
    limit: int = BATCH_SIZE,
    offset: int = 0,
    base_url: str = RENDER_URL,
) -> DataFrame:
    """Return one page of the backlog for a single collector, with the render URL of each ad."""
    page = paginate(entries, limit, offset)
    return page.select(
        "seq", *ENTRY, "date", render_url("ad_id", base_url).alias("render_url")
    )


def parallel_batches(
    entries: DataFrame, offsets: Sequence[int], size: int = BATCH_SIZE
) -> DataFrame:
    """Return one batch per collector, with workers numbered from 1 in the order of `offsets`.

    All batches share a single ranking, so no entry is assigned to more than one worker.
    """
    if (
        not offsets
        or min(offsets) < 0
        or any(b - a < size for a, b in pairwise(sorted(offsets)))
    ):
        raise ValueError(
            f"give offsets that are not negative and at least {size} apart"
        )
    workers = [
        F.struct(
            F.lit(worker).alias("worker"),
            F.lit(offset).cast("bigint").alias("batch_offset"),
        )
        for worker, offset in enumerate(offsets, start=1)
    ]
    seq = F.col("seq")
    assigned_worker = F.filter(
        F.array(*workers),
        lambda worker: (seq - worker["batch_offset"]).between(1, size),
    )
    assignments = paginate(entries, limit=max(offsets) + size).select(
        "*", F.inline(assigned_worker)
    )
    return assignments.select(
        "worker", "batch_offset", (seq - F.col("batch_offset")).alias("seq"), *ENTRY
    )


def _with_batch_number(ranked: DataFrame, size: int) -> DataFrame:
    if size < 1:
        raise ValueError("the batch size must be positive")
    return ranked.withColumn("batch", F.floor((F.col("seq") - 1) / size))


def assign_batches(entries: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Add each entry's seq, its zero-based batch number, and the offset that selects that batch."""
    return _with_batch_number(prioritize(entries), size).withColumn(
        "batch_offset", F.col("batch") * size
    )


def batch_by_first_listing(
    catalog: DataFrame, inventory: DataFrame, size: int = BATCH_SIZE
) -> DataFrame:
    """Batch uncollected ads by first listing date, newest first. Relisting an ad does not change the order."""
    ads = (
        listed_ads(catalog)
        .groupBy("ad_id")
        .agg(
            F.min("page_id").alias("page_id"), F.min("listed_on").alias("first_listed")
        )
    )
    pending = ads.join(collected_ids(inventory), "ad_id", "left_anti")
    return _with_batch_number(
        with_row_number(
            pending, [F.desc_nulls_last("first_listed"), F.asc("ad_id")], "seq"
        ),
        size,
    )


def exclude_on_disk(
    queue: DataFrame, inventory: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the backlog, also excluding ads whose first image is on disk even if the inventory lacks it."""
    first_image_pattern = names.file_name_pattern(
        names.IMAGE, ad_id=names.ANY_ID, ordinal="1"
    )
    images = files.filter(
        F.col("path").startswith(f"{names.IMAGE}/") & (byte_size("content") > 0)
    )
    on_disk_ids = images.select(
        extract_group(names.last_segment("path"), first_image_pattern).alias("ad_id")
    )
    return deduplicate_queue(
        exclude_ads(queue, imported_rows(inventory).select("ad_id").union(on_disk_ids))
    )


def queue_changes(
    queue: DataFrame, catalog: DataFrame, inventory: DataFrame, refresh_date: dt.date
) -> DataFrame:
    """Preview a refresh, classifying each entry as added, restamped, kept or removed."""
    queued = F.col("queued")
    combined = queue.withColumn("queued", F.lit(True)).unionByName(
        catalog_to_queue_rows(catalog, refresh_date).withColumn("queued", F.lit(False))
    )
    entries = combined.groupBy(*ENTRY).agg(
        F.count_if(queued).alias("n_old_rows"),
        F.max(F.when(queued, F.col("date"))).alias("old_date"),
        F.max("date").alias("date"),
    )
    collected = collected_ids(inventory).withColumn("collected", F.lit(True))
    is_pending = F.col("collected").isNull()
    was_queued = F.col("n_old_rows") > 0
    new_date = F.when(is_pending, F.col("date"))
    change = (
        F.when(~is_pending, "removed")
        .when(~was_queued, "added")
        .when(F.col("old_date").eqNullSafe(new_date), "kept")
        .otherwise("restamped")
    )
    return (
        join_lookup(checkpoint(entries), collected, ["ad_id"])
        .filter(is_pending | was_queued)
        .select(
            *ENTRY,
            "n_old_rows",
            "old_date",
            new_date.alias("new_date"),
            change.alias("change"),
        )
    )
