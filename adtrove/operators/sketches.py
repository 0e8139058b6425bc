"""Approximate inventory statistics computed from small, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrove.functions.links import unpack_links
from adtrove.functions.names import IMAGE, MEDIA_TYPES
from adtrove.functions.text import is_non_empty, parse_duration, parse_size
from adtrove.functions.times import parse_time
from adtrove.session import checkpoint

# 2^14 registers: a HyperLogLog sketch takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

PERCENTILES = (5, 25, 50, 75, 95, 99)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# One 512-bit Bloom filter block per 24 ids: about 3 bytes per id, and under 0.1% false positives.
WORDS_PER_BLOCK = 8
IDS_PER_BLOCK = 24


def monthly_sketches(inventory: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of contents and ads per media type and month."""

    def build_hll_sketch(col_name: str, condition: Column) -> Column:
        # Hash first, because the sketch would ignore an empty string.
        return F.hll_sketch_agg(F.when(condition, F.xxhash64(col_name)), SKETCH_BITS)

    return (
        inventory.filter(F.col("type").isin(*MEDIA_TYPES))
        .groupBy(
            "type",
            F.trunc(parse_time("import_time").cast("date"), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            build_hll_sketch("checksum", is_non_empty("checksum")).alias("contents"),
            build_hll_sketch("ad_id", F.col("ad_id").isNotNull()).alias("ads"),
        )
        .filter(F.col("month").isNotNull())
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contents and ads per type and month. A null month marks the rollup over all given months."""
    return sketches.groupingSets([["type", "month"], ["type"]], "type", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("contents")).alias("est_contents"),
        F.hll_sketch_estimate(F.hll_union_agg("ads")).alias("est_ads"),
    )


def estimate_media_quantiles(
    inventory: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of file size per media type, and of duration for video and audio."""
    measurements = inventory.filter(F.col("type").isin(*MEDIA_TYPES)).select(
        "type",
        parse_size("size").cast("double").alias("size"),
        F.when(F.col("type") != IMAGE, parse_duration("duration")).alias("duration"),
    )
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        measurements.unpivot("type", ["size", "duration"], "measure", "value")
        .groupBy("type", "measure")
        .agg(F.count("value").alias("n_values"), estimates.alias("estimate"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "type",
            "measure",
            "n_values",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select("type", "measure", "percentile", "n_values", "estimate")
    )


def find_frequent_links(
    inventory: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Return the links that account for at least `1 / inverse_support` of all stored links.

    Most links are signed and occur once or twice, so a full count would shuffle nearly all of them. The first
    pass finds at most `2 * inverse_support` heavy-hitter candidates, with no false negatives. The second
    counts the candidates exactly and groups all other links under a single key.
    """
    links = inventory.select(F.explode(unpack_links("all_urls")).alias("link"))
    hashed = links.withColumn("link_hash", F.xxhash64("link"))
    frequent_hashes = hashed.freqItems(
        ["link_hash"], support=1 / (2 * inverse_support)
    ).toDF("hashes")
    candidates = frequent_hashes.select(
        F.explode("hashes").alias("link_hash"), F.lit(True).alias("is_candidate")
    )
    counts = (
        hashed.join(F.broadcast(candidates), "link_hash", "left")
        .groupBy(F.when(F.col("is_candidate"), F.col("link")).alias("link"))
        .agg(F.count("*").alias("est_count"))
        .withColumn("n_total", F.sum("est_count").over(Window.partitionBy()))
    )
    return counts.filter(
        F.col("link").isNotNull()
        & (F.col("est_count") * inverse_support >= F.col("n_total"))
    )


def _block_index(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("ad_id"), F.lit(n_blocks))


def _bit_mask(word_index: int) -> Column:
    bit_index = F.pmod(F.xxhash64("ad_id", F.lit(word_index)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def build_bloom_filter(ads: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter from distinct ad ids. Each id sets one bit in every word of one block.

    The filter is a table with one row per block, so it scales with the ids and never has to fit on one machine.
    """
    ads = checkpoint(ads)
    n_blocks = ads.count() // IDS_PER_BLOCK + 1
    words = F.array(
        *(F.bit_or(_bit_mask(word_index)) for word_index in range(WORDS_PER_BLOCK))
    )
    blocks = ads.groupBy(_block_index(n_blocks).alias("block")).agg(
        words.alias("words")
    )
    return blocks.withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))


def probe_bloom_filter(
    ads: DataFrame, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Flag the distinct ad ids that a filter from `build_bloom_filter` might contain, with no false negatives."""
    first_block = bloom_filter.select("n_blocks").first()
    n_blocks = first_block.n_blocks if first_block else 1
    might_contain = F.col("words").isNotNull()
    for word_index in range(WORDS_PER_BLOCK):
        might_contain &= (
            F.col("words")[word_index].bitwiseAND(_bit_mask(word_index)) != 0
        )
    ads_with_block = ads.withColumn("block", _block_index(n_blocks))
    return ads_with_block.join(bloom_filter, "block", "left").select(
        *ads.columns, might_contain.alias(output_col)
    )
