"""Predict which ads will yield no media, so that limited page visits can be spent on the others first.

Empty ads cluster by advertiser, so the model is each page's empty-ad rate, smoothed towards the global
rate for pages with few visits. The model is a table with one row per page and is applied with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrove.operators.backlog import imported_rows, listed_ads
from adtrove.operators.coverage import ads_found_empty, first_state
from adtrove.operators.skew import join_lookup

# Ads whose id ends in one of these digits are held out for evaluation.
HOLDOUT_ID_SUFFIXES = ("7", "9")

# Smoothing strength: the global rate has the same weight as this many of a page's own visited ads.
PRIOR_WEIGHT = 2.0


def label_ads(catalog: DataFrame, inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Return each listed ad with its page_id, split and label: 1 if found empty, 0 if collected, otherwise null."""
    ads = listed_ads(catalog).groupBy("ad_id").agg(F.min("page_id").alias("page_id"))
    states = first_state(collected=imported_rows(inventory), empty=ads_found_empty(log))
    split = (
        F.when(F.col("state").isNull(), "unlabelled")
        .when(F.right("ad_id", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    label = (F.col("state") == "empty").cast("int")
    return ads.join(states, "ad_id", "left").select(
        "ad_id", "page_id", label.alias("label"), split.alias("split")
    )


def train(ads: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Train on the output of `label_ads`, returning a score per page with training ads and a default for the rest."""
    training_ads = ads.filter(F.col("split") == "train")
    global_rate = training_ads.agg(
        F.coalesce(F.avg("label"), F.lit(0.5)).alias("score")
    )
    smoothed_rate = (F.sum("label") + prior_weight * global_rate.scalar()) / (
        F.count("*") + prior_weight
    )
    page_scores = (
        training_ads.groupBy("page_id")
        .agg(smoothed_rate.alias("score"))
        .withColumn("is_default", F.lit(False))
    )
    return page_scores.unionByName(
        global_rate.withColumn("is_default", F.lit(True)), allowMissingColumns=True
    )


def score(ads: DataFrame, model: DataFrame) -> DataFrame:
    """Add a score column, looked up by page_id, with the probability that a visit finds no media."""
    # Wrap page_id in an array to make the join key null-safe.
    join_key = F.array("page_id").alias("page")
    page_scores = model.filter(~F.col("is_default")).select(join_key, "score")
    default_score = model.filter("is_default").select("score").scalar()
    scored = join_lookup(ads.select("*", join_key), page_scores, ["page"])
    return scored.select(
        *ads.columns, F.coalesce("score", default_score).alias("score")
    )
