"""Build inventory rows and log messages from page snapshots and downloaded blobs.

Two independent rules determine which files a visit yields: its video is collected only if it has a
readable audio track, and its images are collected only if all of them are readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrove.functions.content import byte_size
from adtrove.functions.links import is_web_url, links_before_missing_href, pack_links
from adtrove.functions.messages import THROTTLE_MESSAGE, no_media_message
from adtrove.functions.names import AUDIO, IMAGE, VIDEO, asset_file_name
from adtrove.functions.times import truncate_to_second
from adtrove.operators.blobs import BLOB_KEY
from adtrove.operators.pages import MEDIA_KINDS, select_media_to_collect, with_urls
from adtrove.operators.skew import join_lookup, prefilter
from adtrove.operators.visits import (
    PROCESSED,
    STOPPED,
    VISIT_KEY,
    deduplicate_visits,
    flag_throttled,
    label_visits,
    processed,
)
from adtrove.sources import schemas


def _parse_visits(snapshots: DataFrame, *kinds: str) -> DataFrame:
    return deduplicate_visits(with_urls(flag_throttled(snapshots), *kinds).drop("url"))


def processed_media(snapshots: DataFrame) -> DataFrame:
    """Return one row for the first video and one per image of each processed visit."""
    return select_media_to_collect(
        processed(label_visits(_parse_visits(snapshots, *MEDIA_KINDS)))
    )


def attach_downloads(requested_media: DataFrame, downloads: DataFrame) -> DataFrame:
    """Join requested media to the output of `pair_video_audio` and add a rejection reason, null if valid."""
    is_video = F.col("type") == VIDEO
    reason = (
        F.when(F.col("url").isNull(), "no_src")
        .when(F.col("size").isNull(), "not_downloaded")
        .when(is_video & F.col("duration").isNull(), "no_audio")
        .when(~is_video & F.col("dims").isNull(), "unreadable")
    )
    return join_lookup(requested_media, downloads, BLOB_KEY).withColumn(
        "reason", reason
    )


def require_complete_image_sets(media: DataFrame) -> DataFrame:
    """Mark a visit's valid images as set_incomplete if any of its other images was rejected."""
    is_image = F.col("type") == IMAGE
    is_incomplete = F.bool_or(is_image & F.col("reason").isNotNull()).over(
        Window.partitionBy(*VISIT_KEY)
    )
    return media.withColumn(
        "reason",
        F.coalesce("reason", F.when(is_image & is_incomplete, "set_incomplete")),
    )


def _file_struct(
    media_type: str, size: str, checksum: str, duration: Column, dims: Column
) -> Column:
    name = asset_file_name(media_type, "ad_id", "ordinal")
    return F.struct(
        name, F.lit(media_type), "url", size, duration, dims, checksum
    ).cast(schemas.COLLECTED_FILE)


def collected_files(validated_media: DataFrame) -> DataFrame:
    """Explode media with no rejection reason into file rows: one per image, two per video (video and audio)."""
    video = _file_struct(VIDEO, "size", "checksum", F.col("duration"), F.lit(""))
    audio = _file_struct(
        AUDIO, "audio_size", "audio_checksum", F.col("duration"), F.lit("")
    )
    image = _file_struct(IMAGE, "size", "checksum", F.lit(0.0), F.col("dims"))
    files = F.when(F.col("type") == VIDEO, F.array(video, audio)).otherwise(
        F.array(image)
    )
    return validated_media.filter(F.col("reason").isNull()).select(
        *VISIT_KEY, F.explode(files).alias("file")
    )


def visit_outcomes(
    snapshots: DataFrame,
    downloads: DataFrame,
    earlier: DataFrame | None = None,
    kinds: Sequence[str] = MEDIA_KINDS,
) -> DataFrame:
    """Return one row per visit with its status and collected files, in the store's journal schema.

    `earlier` holds the outcomes of previous deliveries. Its visits are excluded, but their throttling still
    applies. Each per-visit group comes from a single page, so no group is larger than an input row.
    Only media URLs of the given `kinds` are extracted.
    """
    visits = _parse_visits(snapshots, "links", *kinds)
    visits = visits.withColumn(
        "all_urls", pack_links(links_before_missing_href("links"))
    ).drop("links")
    if earlier is not None:
        visits = visits.join(earlier, VISIT_KEY, "left_anti")
    visits = label_visits(visits, earlier)

    requested_media = select_media_to_collect(processed(visits), kinds)
    if earlier is not None:
        # An incremental delivery needs few of the downloads, so prefilter to avoid shuffling them all.
        downloads = prefilter(downloads, requested_media, BLOB_KEY)
    validated_media = require_complete_image_sets(
        attach_downloads(requested_media, downloads)
    )
    files = (
        collected_files(validated_media)
        .groupBy(*VISIT_KEY)
        .agg(F.collect_list("file").alias("files"))
    )
    outcomes = visits.join(files, VISIT_KEY, "left").withColumn(
        "files", F.coalesce("files", F.array())
    )
    return outcomes.select(*schemas.JOURNAL.names)


def media_rows(outcomes: DataFrame) -> DataFrame:
    """Flatten visit outcomes into typed inventory rows, keeping the visit key."""
    files = outcomes.select("*", F.inline("files")).withColumns(
        {
            "text_content1": F.lit(""),
            "text_content2": F.lit(""),
            "import_time": truncate_to_second("fetch_time"),
        }
    )
    return files.select(*VISIT_KEY, *schemas.INVENTORY.names)


def _message_if_stopped() -> Column:
    return F.when(F.col("status") == STOPPED, THROTTLE_MESSAGE)


def _message_if_no_media() -> Column:
    return F.when(
        (F.col("status") == PROCESSED) & (F.size("files") == 0),
        no_media_message("ad_id"),
    )


def _build_log_rows(visits: DataFrame, message: Column) -> DataFrame:
    messages = visits.select(
        *VISIT_KEY,
        truncate_to_second("fetch_time").alias("msg_time"),
        message.alias("message"),
    )
    return messages.filter(F.col("message").isNotNull())


def throttle_messages(visits: DataFrame) -> DataFrame:
    """Return a throttle message for each labelled visit that stopped its run."""
    return _build_log_rows(visits, _message_if_stopped())


def no_media_messages(outcomes: DataFrame) -> DataFrame:
    """Return a no-media message for each processed visit that yielded no files, regardless of the reason."""
    return _build_log_rows(outcomes, _message_if_no_media())


def log_messages(outcomes: DataFrame) -> DataFrame:
    """Return both throttle and no-media messages, at most one per visit."""
    return _build_log_rows(
        outcomes, F.coalesce(_message_if_stopped(), _message_if_no_media())
    )


def visit_report(outcomes: DataFrame, queue: DataFrame) -> DataFrame:
    """Report each visit's file count, total bytes, log message and the number of queue rows left for its ad."""
    n_bytes = F.aggregate(
        "files.size", F.lit(0).cast("bigint"), lambda total, size: total + size
    )
    visits = outcomes.select(
        *VISIT_KEY,
        "ad_id",
        F.size("files").cast("bigint").alias("n_media"),
        n_bytes.alias("n_bytes"),
        F.coalesce(_message_if_stopped(), _message_if_no_media()).alias("message"),
    )
    queue_counts = queue.groupBy("ad_id").agg(F.count("*").alias("n_queued"))
    return (
        join_lookup(visits, queue_counts, ["ad_id"])
        .select(*visits.columns, "n_queued")
        .fillna({"n_queued": 0})
    )


def dropped_media(snapshots: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the rejected videos and images of processed visits, each with its rejection reason."""
    media = require_complete_image_sets(
        attach_downloads(processed_media(snapshots), downloads)
    )
    return media.filter(F.col("reason").isNotNull()).select(
        *VISIT_KEY, "ad_id", "type", "ordinal", "url", "reason"
    )


def download_plan(
    snapshots: DataFrame, blobs: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Classify each web URL requested by processed visits as downloaded, in_inventory or to_download."""
    requested_urls = (
        processed_media(snapshots)
        .filter(is_web_url("url"))
        .groupBy(*BLOB_KEY)
        .agg(F.count("*").alias("n_refs"), F.count_distinct("ad_id").alias("n_ads"))
    )
    downloaded = blobs.filter(byte_size("content") > 0).select(
        *BLOB_KEY, F.lit(True).alias("has_bytes")
    )
    in_inventory = inventory.select(*BLOB_KEY, F.lit(False).alias("has_bytes"))
    known = (
        downloaded.unionByName(in_inventory)
        .groupBy(*BLOB_KEY)
        .agg(F.bool_or("has_bytes").alias("has_bytes"))
    )
    has_bytes = F.col("has_bytes")
    state = (
        F.when(has_bytes, "downloaded")
        .when(~has_bytes, "in_inventory")
        .otherwise("to_download")
    )
    return requested_urls.join(known, BLOB_KEY, "left").select(
        "type", "url", "n_refs", "n_ads", state.alias("state")
    )
