"""Detect media reuse across ads, advertiser pages and platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrove.functions.names import IMAGE, MEDIA_TYPES, VIDEO
from adtrove.functions.text import ascii_lower, is_non_empty
from adtrove.functions.times import parse_time
from adtrove.operators.components import connected_components
from adtrove.operators.skew import join_lookup
from adtrove.session import checkpoint, get_shuffle_partitions

# Number of pages per side of a self-join tile in `find_pages_sharing_videos`.
TILE_SIZE = 256


def _compute_set_digests(
    pairs: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """For each `group_col` value in the distinct `pairs`, compute n_members and a digest of its member set.

    Equal sets have equal digests, and no set is ever collected. The digest is the sum of the members' SHA-256
    hashes, which is order-independent and no more likely to collide than the checksums themselves.
    """
    hash_chunks = [
        F.conv(F.substring("hash", start, 16), 16, 10).cast("decimal(20)")
        for start in (1, 17, 33, 49)
    ]
    return (
        pairs.withColumn("hash", F.sha2(member_col, 256))
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_members"),
            F.struct(*map(F.sum, hash_chunks)).alias("digest"),
        )
    )


def group_ads_by_media(inventory: DataFrame) -> DataFrame:
    """Group ads that have identical sets of videos and images."""
    media = inventory.filter(
        F.col("type").isin(VIDEO, IMAGE)
        & F.col("ad_id").isNotNull()
        & is_non_empty("checksum")
    )
    ads = checkpoint(
        _compute_set_digests(
            media.select("ad_id", "checksum").distinct(), "ad_id", "checksum"
        )
    )
    groups = ads.groupBy("digest").agg(
        F.min("ad_id").alias("group_ad_id"), F.count("*").alias("group_size")
    )
    return (
        join_lookup(ads, groups, ["digest"])
        .drop("digest")
        .withColumnRenamed("n_members", "n_checksums")
    )


def find_top_reused_media(inventory: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` contents per media type by ad count. Each task emits only its local top N."""
    usage = (
        inventory.filter(
            F.col("type").isin(*MEDIA_TYPES)
            & F.col("ad_id").isNotNull()
            & is_non_empty("checksum")
        )
        .withColumn("seen", parse_time("import_time"))
        .groupBy("type", "checksum")
        .agg(
            F.count_distinct("ad_id").alias("n_ads"),
            F.count_distinct("page_id").alias("n_pages"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("type").orderBy(F.desc("n_ads"), "checksum")
    )
    return usage.select("type", rank.alias("place"), *usage.columns[1:]).filter(
        F.col("place") <= top_n
    )


def _get_page_videos(inventory: DataFrame) -> DataFrame:
    videos = inventory.filter(
        (F.col("type") == VIDEO) & is_non_empty("page_id") & is_non_empty("checksum")
    )
    return videos.select("page_id", "checksum")


def find_page_networks(inventory: DataFrame) -> DataFrame:
    """Assign each page that ran a video to a network: the connected component of pages linked by shared videos."""
    nodes = connected_components(_get_page_videos(inventory), "page_id", "checksum")
    networks = nodes.groupBy("component").agg(
        F.min("page_id").alias("network_id"),
        F.count("page_id").alias("n_pages"),
        F.count("checksum").alias("n_videos"),
    )
    pages = nodes.filter(F.col("page_id").isNotNull())
    return join_lookup(pages, networks, ["component"]).select(
        "page_id", "network_id", "n_pages", "n_videos"
    )


def find_pages_sharing_videos(
    inventory: DataFrame, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return each pair of pages that share a video, with the Jaccard similarity of their video sets.

    The output is quadratic in the number of pages per video; `find_page_networks` reports connectivity in
    linear space. To keep the work close to the output size, videos with the same set of pages are joined
    once as a group. To limit skew, a popular video's pairs are split into tiles of about `tile_side`
    squared, which are distributed across tasks.
    """
    page_videos = checkpoint(_get_page_videos(inventory).distinct())
    shared_videos = (
        _compute_set_digests(page_videos, "checksum", "page_id")
        .filter(F.col("n_members") > 1)
        .groupBy("digest", F.ceil(F.col("n_members") / tile_side).alias("n_strips"))
        .agg(F.min("checksum").alias("checksum"), F.count("*").alias("n_alike"))
        .drop("digest")
    )
    video_counts = page_videos.groupBy("page_id").agg(F.count("*").alias("n_videos"))
    sharing_pages = join_lookup(
        join_lookup(page_videos, shared_videos, ["checksum"], "inner"),
        video_counts,
        ["page_id"],
    )
    sharing_pages = checkpoint(
        sharing_pages.withColumn("strip", F.pmod(F.xxhash64("page_id"), "n_strips"))
    )

    tile_key = ["checksum", "n_alike", "strip_a", "strip_b"]
    # Fix the partition count, since Spark would coalesce partitions by input size rather than join output size.
    n_partitions = get_shuffle_partitions(inventory.sparkSession)

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sharing_pages.select(
            "checksum",
            "n_alike",
            F.col("strip").alias(f"strip_{suffix}"),
            F.explode(F.sequence(F.lit(0), F.col("n_strips") - 1)).alias(
                f"strip_{other_suffix}"
            ),
            F.col("page_id").alias(f"page_{suffix}"),
            F.col("n_videos").alias(f"n_videos_{suffix}"),
        ).repartition(n_partitions, *tile_key)

    n_shared = F.sum("n_alike")
    jaccard = n_shared / (F.col("n_videos_a") + F.col("n_videos_b") - n_shared)
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), tile_key)
        .filter(F.col("page_a") < F.col("page_b"))
        .groupBy("page_a", "page_b", "n_videos_a", "n_videos_b")
        .agg(n_shared.alias("n_shared"), jaccard.alias("jaccard"))
        .select("page_a", "page_b", "n_shared", "n_videos_a", "n_videos_b", "jaccard")
    )


def compute_cross_platform_overlap(
    inventory: DataFrame, peer_media: DataFrame
) -> DataFrame:
    """Report whether each content ran on this platform, the peer or both, with ad and advertiser counts for each."""

    def normalize_media(
        media: DataFrame, advertiser_col: str, is_own: bool
    ) -> DataFrame:
        return media.filter(is_non_empty("checksum")).select(
            ascii_lower("checksum").alias("checksum"),
            F.lit(is_own).alias("is_own"),
            "ad_id",
            F.col(advertiser_col).alias("advertiser"),
        )

    is_own_row = F.col("is_own")
    is_peer_row = ~F.col("is_own")
    presence = (
        F.when(F.bool_and(is_own_row), "own_only")
        .when(F.bool_and(is_peer_row), "peer_only")
        .otherwise("both")
    )
    return (
        normalize_media(inventory, "page_id", True)
        .unionByName(normalize_media(peer_media, "advertiser_id", False))
        .groupBy("checksum")
        .agg(
            presence.alias("presence"),
            F.count_distinct(F.when(is_own_row, F.col("ad_id"))).alias("n_ads"),
            F.count_distinct(F.when(is_own_row, F.col("advertiser"))).alias("n_pages"),
            F.count_distinct(F.when(is_peer_row, F.col("ad_id"))).alias("n_peer_ads"),
            F.count_distinct(F.when(is_peer_row, F.col("advertiser"))).alias(
                "n_peer_advertisers"
            ),
        )
    )
