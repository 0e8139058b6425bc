"""Deduplicate captured visits and assign each a status.

A run stops at its first throttled page. Later visits in that run and failed captures are ignored, so
their ads stay in the queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrove.functions import names
from adtrove.functions.messages import THROTTLE_PHRASE
from adtrove.operators.skew import join_tiny_lookup
from adtrove.session import checkpoint

VISIT_KEY = ["run_id", "seq"]

PROCESSED = "processed"
FAILED = "failed"
STOPPED = "stopped"
SKIPPED = "skipped"


def flag_throttled(snapshots: DataFrame, phrase: str = THROTTLE_PHRASE) -> DataFrame:
    """Add `captured` and `throttled` flags. `phrase` matches anywhere in the HTML, including the ad's own text."""
    captured = F.col("html").isNotNull()
    return snapshots.withColumns(
        {"captured": captured, "throttled": captured & F.col("html").contains(phrase)}
    )


def deduplicate_visits(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by visit key. `html` is too large to shuffle and is dropped, so derive columns from it first."""
    return snapshots.drop("html").dropDuplicates(VISIT_KEY)


def label_visits(
    visits: DataFrame, previous_visits: DataFrame | None = None
) -> DataFrame:
    """Add `status` and `stop_seq` (the run's first throttle) to deduplicated visits flagged by `flag_throttled`.

    `previous_visits` holds already labelled visits; a run that stopped in them remains stopped.
    """
    visits = checkpoint(visits)
    throttles = visits.filter("throttled").select(*VISIT_KEY)
    if previous_visits is not None:
        throttles = throttles.unionByName(
            previous_visits.filter(F.col("status") == STOPPED).select(*VISIT_KEY)
        )
    first_throttles = throttles.groupBy("run_id").agg(F.min("seq").alias("stop_seq"))
    status = (
        F.when(F.col("seq") == F.col("stop_seq"), STOPPED)
        .when(F.col("seq") > F.col("stop_seq"), SKIPPED)
        .when(~F.col("captured"), FAILED)
        .otherwise(PROCESSED)
    )
    return join_tiny_lookup(visits, first_throttles, ["run_id"]).withColumn(
        "status", status
    )


def get_labelled_visits(snapshots: DataFrame) -> DataFrame:
    """Return the deduplicated visits in `snapshots` with their status."""
    return label_visits(deduplicate_visits(flag_throttled(snapshots).drop("url")))


def processed(visits: DataFrame) -> DataFrame:
    """Filter labelled visits to those captured successfully before their run stopped."""
    return visits.filter(F.col("status") == PROCESSED)


def get_visit_status(snapshots: DataFrame) -> DataFrame:
    """Return each visit's status, with its screenshot path for manual review."""
    screenshot_name = names.asset_file_name(names.SCREENSHOTS, "ad_id")
    path = names.asset_path(F.lit(names.SCREENSHOTS), "run_date", screenshot_name)
    return get_labelled_visits(snapshots).select(
        *VISIT_KEY,
        "ad_id",
        "throttled",
        "stop_seq",
        "status",
        path.alias("screenshot_path"),
    )
