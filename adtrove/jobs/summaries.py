"""Jobs that publish sketches and models, and query them without rescanning the inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrove.models import no_media
from adtrove.operators import sketches
from adtrove.operators.backlog import distinct_ad_ids, collected_ids, listed_ads
from adtrove.session import checkpoint
from adtrove.sources.store import Store


def sketch_media(spark: SparkSession, store_root: str) -> DataFrame:
    """Write a sketch per media type and month, then estimate distinct content and ad counts from the sketches."""
    store = Store(spark, store_root)
    store.monthly_sketches.replace(sketches.monthly_sketches(store.inventory.read()))
    return sketches.estimate_distinct_counts(store.monthly_sketches.read())


def publish_collected_filter(spark: SparkSession, store_root: str) -> None:
    """Write a Bloom filter of the collected ad IDs, using about three bytes per ad."""
    store = Store(spark, store_root)
    store.collected_filter.replace(
        sketches.build_bloom_filter(collected_ids(store.inventory.read()))
    )


def screen_catalog(spark: SparkSession, store_root: str) -> DataFrame:
    """Flag catalog ads that may have been collected, using only the published Bloom filter (no false negatives)."""
    store = Store(spark, store_root)
    ad_ids = distinct_ad_ids(listed_ads(store.catalog.read()))
    return sketches.probe_bloom_filter(
        ad_ids, store.collected_filter.read(), "maybe_collected"
    )


def predict_no_media(spark: SparkSession, store_root: str) -> DataFrame:
    """Train and save the model that predicts ads without media, then score every catalog ad with the saved model."""
    store = Store(spark, store_root)
    labeled_ads = checkpoint(
        no_media.label_ads(
            store.catalog.read(), store.inventory.read(), store.log.read()
        )
    )
    store.no_media_model.replace(no_media.train(labeled_ads))
    return no_media.score(labeled_ads, store.no_media_model.read())
