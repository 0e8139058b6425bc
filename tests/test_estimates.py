"""Tests for sketches and models on large and edge-case inputs."""

import pytest
from pyspark.sql import functions as F

from adtrove.models import image_shapes, throttle_risk
from adtrove.operators import sketches
from adtrove.sources.inputs import scan_table
from tests.support.tables import to_row_multiset


def ids(spark, start, end):
    return spark.range(start, end).select(
        (F.col("id") + 2**53).cast("string").alias("ad_id")
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    num_keys = 100_000
    bloom_df = sketches.build_bloom_filter(ids(spark, 0, num_keys))
    assert bloom_df.count() * 8 * (sketches.WORDS_PER_BLOCK + 2) <= 4 * num_keys
    assert (
        sketches.probe_bloom_filter(ids(spark, 0, num_keys), bloom_df, "maybe")
        .filter("maybe")
        .count()
        == num_keys
    )
    assert (
        sketches.probe_bloom_filter(
            ids(spark, num_keys, 2 * num_keys), bloom_df, "maybe"
        )
        .filter("maybe")
        .count()
        < num_keys / 1_000
    )


def test_sketches_stay_small_and_merge_across_months(spark):
    inventory_df = spark.range(600_000).select(
        F.lit("image").alias("type"),
        F.format_string(
            "2023-0%d-01 00:00:00", F.floor(F.col("id") / 200_000) + 1
        ).alias("import_time"),
        (F.col("id") % 250_000).cast("string").alias("checksum"),
        F.col("id").cast("string").alias("ad_id"),
    )
    sketches_df = sketches.monthly_sketches(inventory_df)
    assert sketches_df.agg(F.max(F.length("ads"))).first()[0] < 17_000
    total = (
        sketches.estimate_distinct_counts(sketches_df).filter("month IS NULL").first()
    )
    assert (total.est_contents, total.est_ads) == pytest.approx(
        (250_000, 600_000), rel=0.05
    )


def test_finds_link_at_frequency_threshold_among_unique_links(spark):
    link = F.when(F.col("id") % 1_000 == 0, "frequent").when(
        F.col("id").between(1, 199), "almost"
    )
    inventory_df = spark.range(200_000).select(
        F.coalesce(link, F.col("id").cast("string")).alias("all_urls")
    )
    assert to_row_multiset(
        sketches.find_frequent_links(inventory_df)
    ) == to_row_multiset([("frequent", 200, 200_000)])


def test_clusters_do_not_depend_on_partitioning(spark, odd_dir):
    shapes_df = image_shapes.image_shapes(scan_table(spark, odd_dir, "media_inventory"))
    assert to_row_multiset(image_shapes.cluster_shapes(shapes_df)) == to_row_multiset(
        image_shapes.cluster_shapes(shapes_df.repartition(5))
    )


def compute_throttle_risks(spark, loads):
    counts_df = spark.createDataFrame(
        loads, "visits_1h bigint, n_events bigint, n_throttles bigint"
    ).coalesce(2)
    return [
        row.risk
        for row in sorted(throttle_risk.with_throttle_risk(counts_df).collect())
    ]


@pytest.mark.parametrize(
    "loads",
    [
        [(0, 5, 0), (9, 5, 0)],
        [(3, 10, 4)],
        [(0, 5, 0), (9, 2, 2)],
        [(0, 5, 0), (4, 6, 3), (9, 2, 2)],
    ],
    ids=["no throttles", "one load", "separated", "separated but for a tie"],
)
def test_risk_is_null_without_unique_fit(spark, loads):
    assert compute_throttle_risks(spark, loads) == [None] * len(loads)


@pytest.mark.parametrize(
    "loads", [[(0, 10**9, 1), (5_000, 4, 3)], [(1_000, 100, 1), (1_001, 100, 99)]]
)
def test_fits_two_extreme_load_levels_exactly(spark, loads):
    assert compute_throttle_risks(spark, loads) == pytest.approx(
        [throttles / events for _, events, throttles in loads], rel=1e-7
    )
