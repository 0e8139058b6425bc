"""Detect duplicate files by checksum and by source URL.

A blank checksum means that hashing failed, so it never counts as a match. Groups are aggregated and
joined back instead of using a window because of skew: a single icon accounts for a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.functions.text import empty_to_null, is_non_empty
from adtrove.operators.components import connected_components
from adtrove.operators.skew import join_lookup


def duplicates_by_checksum(inventory: DataFrame) -> DataFrame:
    """Return checksums stored under more than one file name."""
    return (
        inventory.filter(is_non_empty("checksum"))
        .groupBy("checksum")
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count_distinct("ad_id").alias("n_ads"),
            F.count_distinct("page_id").alias("n_pages"),
            F.count_distinct("url").alias("n_urls"),
        )
        .filter(F.col("n_files") > 1)
    )


def duplicates_by_url(inventory: DataFrame) -> DataFrame:
    """Return URLs stored under more than one file name. Grouping by type separates a video from its audio."""
    return (
        inventory.filter(is_non_empty("url"))
        .groupBy("type", "url")
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count_distinct("ad_id").alias("n_ads"),
            F.count_distinct(empty_to_null("checksum")).alias("n_checksums"),
        )
        .filter(F.col("n_files") > 1)
    )


def has_file_name_and_checksum() -> Column:
    """Check whether an inventory row has the file name and checksum required for duplicate detection."""
    return is_non_empty("checksum") & F.col("file_name").isNotNull()


def earliest_file() -> Column:
    """Aggregate a group to its earliest (import_time, file_name), with null times last and ties broken by name."""
    return F.min(
        F.struct(
            F.col("import_time").isNull().alias("untimed"), "import_time", "file_name"
        )
    )


def mark_duplicates(inventory: DataFrame) -> DataFrame:
    """Add canonical_file, the earliest file with the same checksum, and is_duplicate if that is another file."""
    canonical_files = (
        inventory.filter(has_file_name_and_checksum())
        .groupBy("checksum")
        .agg(earliest_file()["file_name"].alias("original"))
    )
    files = inventory.select("file_name", "type", "ad_id", "import_time", "checksum")
    canonical = F.when(has_file_name_and_checksum(), F.col("original")).otherwise(
        F.col("file_name")
    )
    return join_lookup(files, canonical_files, ["checksum"]).select(
        *files.columns,
        canonical.alias("canonical_file"),
        (~canonical.eqNullSafe(F.col("file_name"))).alias("is_duplicate"),
    )


def find_duplicate_clusters(inventory: DataFrame) -> DataFrame:
    """Assign each file name to a cluster of files transitively connected by a shared checksum or (type, url)."""
    checksum_key = F.concat(F.lit("#"), empty_to_null("checksum"))
    # The length prefix prevents different (type, url) pairs from concatenating to the same key.
    url_key = F.concat(
        F.length("type").cast("string"), F.lit(":"), "type", empty_to_null("url")
    )
    links = inventory.filter(F.col("file_name").isNotNull()).select(
        "file_name", F.explode(F.array(checksum_key, url_key)).alias("link")
    )
    files = connected_components(links, "file_name", "link").filter(
        F.col("file_name").isNotNull()
    )
    clusters = files.groupBy("component").agg(
        F.min("file_name").alias("cluster_file"), F.count("*").alias("cluster_size")
    )
    return join_lookup(files, clusters, ["component"]).select(
        "file_name", "cluster_file", "cluster_size"
    )
