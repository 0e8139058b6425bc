"""Extract links, videos and images from captured pages as absolute URLs in document order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.functions.links import links_before_missing_href, pack_links
from adtrove.functions.markup import (
    to_absolute_urls,
    extract_attribute_values,
    extract_start_tags,
)
from adtrove.functions.names import IMAGE, VIDEO, asset_file_name
from adtrove.operators.visits import VISIT_KEY, deduplicate_visits

# Maps each kind of URL to the HTML tag and attribute that hold it.
URL_ATTRIBUTES = {
    "links": ("a", "href"),
    "videos": ("video", "src"),
    "images": ("img", "src"),
}
MEDIA_KINDS = ("videos", "images")


def with_urls(snapshots: DataFrame, *kinds: str) -> DataFrame:
    """Add an array column of URLs for each of `kinds`, in one pass over the page.

    A tag without the attribute yields a null element, preserving positions. A failed capture has no tags.
    """
    tags = extract_start_tags(
        "html", ("base", *(URL_ATTRIBUTES[kind][0] for kind in kinds))
    )
    base_href = F.get(
        F.array_compact(extract_attribute_values("_tags", "base", "href")), 0
    )
    raw_urls = {
        kind: extract_attribute_values("_tags", *URL_ATTRIBUTES[kind]) for kind in kinds
    }
    return (
        snapshots.withColumn("_tags", tags)
        .withColumns({"_base": base_href, **raw_urls})
        .withColumns({kind: to_absolute_urls("url", "_base", kind) for kind in kinds})
        .drop("_tags", "_base")
    )


def _get_visits_with_urls(snapshots: DataFrame, kind: str) -> DataFrame:
    return deduplicate_visits(with_urls(snapshots, kind))


def _explode_with_ordinal(
    snapshots: DataFrame, kind: str, output_col: str
) -> DataFrame:
    exploded = _get_visits_with_urls(snapshots, kind).select(
        *VISIT_KEY, "ad_id", F.posexplode(kind).alias("ordinal", output_col)
    )
    return exploded.withColumn("ordinal", F.col("ordinal") + 1)


def extract_links(snapshots: DataFrame) -> DataFrame:
    """Return one row per anchor tag of each visit."""
    return _explode_with_ordinal(snapshots, "links", "href")


def extract_images(snapshots: DataFrame) -> DataFrame:
    """Return one row per image of each visit, including icons and duplicates, with its target file name."""
    images = _explode_with_ordinal(snapshots, "images", "image_url")
    return images.withColumn("file_name", asset_file_name(IMAGE, "ad_id", "ordinal"))


def extract_first_video(snapshots: DataFrame) -> DataFrame:
    """Return the URL of each visit's first video, which is the only one collected."""
    return (
        _get_visits_with_urls(snapshots, "videos")
        .select(
            *VISIT_KEY,
            "ad_id",
            F.get("videos", 0).alias("video_url"),
            F.size("videos").alias("n_videos"),
        )
        .filter(F.col("n_videos") > 0)
    )


def join_links(snapshots: DataFrame) -> DataFrame:
    """Build each captured visit's all_urls value, with counts of the links kept and dropped."""
    visits = _get_visits_with_urls(snapshots.filter(F.col("html").isNotNull()), "links")
    return visits.withColumn("kept", links_before_missing_href("links")).select(
        *VISIT_KEY,
        "ad_id",
        pack_links("kept").alias("all_urls"),
        F.size("kept").alias("n_kept"),
        (F.size(F.array_compact("links")) - F.size("kept")).alias("n_lost"),
    )


def select_media_to_collect(
    visits: DataFrame, kinds: Sequence[str] = MEDIA_KINDS
) -> DataFrame:
    """Select each visit's first video and all its images, limited to `kinds`. Requires those URL columns."""

    def to_media_structs(urls: Column, media_type: str) -> Column:
        return F.transform(
            urls,
            lambda url, i: F.struct(
                F.lit(media_type).alias("type"),
                (i + 1).alias("ordinal"),
                url.alias("url"),
            ),
        )

    media_by_kind = {
        "videos": to_media_structs(F.slice("videos", 1, 1), VIDEO),
        "images": to_media_structs(F.col("images"), IMAGE),
    }
    return visits.select(
        *VISIT_KEY,
        "ad_id",
        F.inline(F.concat(*(media_by_kind[kind] for kind in kinds))),
    )
