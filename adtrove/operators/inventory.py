"""Ad and link summaries of the inventory, and data quality checks on its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrove.functions import names, text
from adtrove.functions.links import (
    REDIRECT_PREFIX,
    unwrap_redirect,
    unpack_links,
    extract_host,
)
from adtrove.functions.names import AUDIO, IMAGE, MEDIA_TYPES, VIDEO


def ad_summary(inventory: DataFrame) -> DataFrame:
    """Summarize each ad's format, file count, bytes and video duration. A file recorded twice counts once."""
    media_rows = inventory.filter(F.col("type").isin(*MEDIA_TYPES)).dropna(
        subset=["ad_id", "file_name"]
    )
    is_image = F.col("type") == IMAGE
    per_file = media_rows.groupBy("ad_id", "type", "file_name").agg(
        F.max(text.parse_size("size")).alias("size"),
        F.max(F.when(~is_image, text.parse_duration("duration"))).alias("duration"),
    )
    per_ad = per_file.groupBy("ad_id").agg(
        F.when(F.bool_and(is_image), IMAGE).otherwise(VIDEO).alias("format"),
        F.count("*").alias("n_files"),
        F.count_if(is_image).alias("n_images"),
        F.try_sum(F.zeroifnull("size")).alias("n_bytes"),
        F.max("duration").alias("duration"),
    )
    return per_ad.join(
        media_rows.groupBy("ad_id").agg(
            F.count_distinct("import_time").alias("n_visits")
        ),
        "ad_id",
    )


def summarize_link_hosts(
    inventory: DataFrame, redirect_prefix: str = REDIRECT_PREFIX
) -> DataFrame:
    """Count distinct targets, ads and pages per linked host, after unwrapping the platform's redirects."""
    # Every file of a visit has the same links, so deduplicate first to decode them only once.
    link_lists = inventory.select("ad_id", "page_id", "all_urls").distinct()
    return (
        link_lists.withColumn(
            "link", F.explode(F.array_distinct(unpack_links("all_urls")))
        )
        .withColumn("target", unwrap_redirect("link", redirect_prefix))
        .withColumn("host", extract_host("target"))
        .groupBy("host")
        .agg(
            F.count_distinct(F.when(F.col("host").isNotNull(), F.col("target"))).alias(
                "n_targets"
            ),
            F.count_distinct("ad_id").alias("n_ads"),
            F.count_distinct("page_id").alias("n_pages"),
        )
        # A filter on the host would be pushed down and decode every link again.
        .filter(F.col("n_targets") > 0)
    )


def audit(inventory: DataFrame) -> DataFrame:
    """Return one row per recorded visit and collection rule that it violates.

    bad_name: a file name doesn't match its type and ad. repeated_file: a file has several rows.
    unpaired: a video has no audio track, or vice versa. image_gap: an image ordinal is skipped.
    bad_checksum: a checksum isn't 64 lower-case hex digits.
    """
    visit_key = ["ad_id", "import_time"]
    media_type = F.col("type")
    ordinal = text.extract_group("file_name", r".*_([1-9][0-9]{0,8})\.jpg").cast("int")
    expected_name = F.coalesce(
        *(
            F.when(media_type == name, names.asset_file_name(name, "ad_id", "ordinal"))
            for name in MEDIA_TYPES
        )
    )
    flagged = inventory.withColumn("ordinal", ordinal).withColumns(
        {
            "well_named": F.coalesce(F.col("file_name") == expected_name, F.lit(False)),
            "well_hashed": F.coalesce(
                text.matches_fully("checksum", text.CHECKSUM_PATTERN), F.lit(False)
            ),
        }
    )
    per_file = flagged.groupBy(*visit_key, "file_name").agg(
        F.count("*").alias("rows"),
        F.bool_and("well_named").alias("well_named"),
        F.bool_and("well_hashed").alias("well_hashed"),
        F.bool_or(media_type.eqNullSafe(VIDEO)).alias("has_video"),
        F.bool_or(media_type.eqNullSafe(AUDIO)).alias("has_audio"),
        F.max(F.when(F.col("well_named"), F.col("ordinal"))).alias("ordinal"),
    )
    rules = {
        "bad_name": ~F.bool_and("well_named"),
        "repeated_file": F.bool_or(
            F.col("file_name").isNotNull() & (F.col("rows") > 1)
        ),
        "unpaired": F.bool_or("has_video") != F.bool_or("has_audio"),
        "image_gap": F.max("ordinal") > F.count("ordinal"),
        "bad_checksum": ~F.bool_and("well_hashed"),
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    per_visit = per_file.groupBy(*visit_key).agg(
        violations.alias("broken"), F.sum("rows").alias("n_rows")
    )
    return per_visit.select(
        *visit_key, F.explode("broken").alias("rule"), "n_rows"
    ).filter(F.col("rule").isNotNull())
