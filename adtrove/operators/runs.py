"""Summary and concurrency metrics for capture runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.functions.times import seconds_between
from adtrove.operators.ordering import sum_before, with_running_aggregates
from adtrove.operators.skew import join_lookup
from adtrove.operators.visits import (
    FAILED,
    PROCESSED,
    SKIPPED,
    STOPPED,
    flag_throttled,
    get_labelled_visits,
    processed,
)
from adtrove.session import checkpoint

# Running more concurrent collectors than this exceeds the platform's rate limit on page visits.
MAX_COLLECTORS = 2


def summarize_runs(snapshots: DataFrame) -> DataFrame:
    """Summarize each run: visit counts by status, mean time between visits, and ads another run also processed."""
    visits = get_labelled_visits(snapshots)
    status = F.col("status")
    runs = visits.groupBy("run_id").agg(
        F.count("*").alias("n_visits"),
        *(
            F.count_if(status == name).alias(f"n_{name}")
            for name in (PROCESSED, FAILED, SKIPPED)
        ),
        F.bool_or(status == STOPPED).alias("stopped"),
        F.min("fetch_time").alias("started_at"),
        F.max("fetch_time").alias("ended_at"),
    )
    mean_gap = F.try_divide(
        seconds_between("started_at", "ended_at"), F.col("n_visits") - 1
    )

    processed_ads = processed(visits).select("run_id", "ad_id")
    shared_ads = (
        processed_ads.groupBy("ad_id")
        .agg((F.min("run_id") != F.max("run_id")).alias("shared"))
        .filter("shared")
    )
    shared_ad_counts = (
        join_lookup(processed_ads, shared_ads, ["ad_id"], "left_semi")
        .groupBy("run_id")
        .agg(F.count_distinct("ad_id").alias("n_shared_ads"))
    )
    runs = runs.withColumn("mean_gap_seconds", mean_gap)
    return runs.join(shared_ad_counts, "run_id", "left").fillna({"n_shared_ads": 0})


def compute_run_concurrency(
    snapshots: DataFrame, max_collectors: int = MAX_COLLECTORS
) -> DataFrame:
    """For each run, compute the number of overlapping runs and the peak number of concurrently active runs.

    Uses a sweep line instead of a self-join. Subtracting cumulative counts of starts and ends gives
    both the overlap counts and the number of active runs at every instant at which it changes.
    """
    runs = checkpoint(
        flag_throttled(snapshots)
        .groupBy("run_id")
        .agg(
            F.array(F.min("fetch_time"), F.max("fetch_time")).alias("span"),
            F.bool_or("throttled").alias("throttled"),
        )
    )
    endpoints = runs.select(
        "run_id", "throttled", F.posexplode("span").alias("side", "instant")
    )
    event_counts = endpoints.groupBy("instant").agg(
        F.count_if(F.col("side") == 0).alias("starts"),
        F.count_if(F.col("side") == 1).alias("ends"),
    )
    cumulative_counts = with_running_aggregates(
        event_counts,
        "instant",
        position=sum_before(F.lit(1)),
        started=sum_before(F.col("starts")),
        ended=sum_before(F.col("ends")),
    )
    # Intervals are closed: a run counts as started at its start time, and as ended only after its end time.
    timeline = checkpoint(
        cumulative_counts.withColumn("started", F.col("started") + F.col("starts"))
    )

    intervals = checkpoint(
        join_lookup(endpoints, timeline, ["instant"])
        .groupBy("run_id", "throttled")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            (F.max("started") - F.min("ended") - 1).alias("n_overlapping"),
        )
    )
    active_counts = timeline.select(
        "position", (F.col("started") - F.col("ended")).alias("value")
    )
    peak = F.col("peak")
    return _with_range_max(intervals, active_counts).select(
        "run_id",
        "n_overlapping",
        peak.alias("peak_active"),
        (peak > max_collectors).alias("over_limit"),
        "throttled",
    )


def _with_range_max(intervals: DataFrame, values: DataFrame) -> DataFrame:
    """Add a `peak` column with the maximum value between each interval's `first` and `last` positions, inclusive.

    As in a segment tree, the maximum of every aligned block of 1, 2, 4, ... positions is computed once. An interval
    is covered by its first and last fully contained block at each level, so it needs two lookups per level.
    """
    max_length = (
        intervals.agg(F.max(F.col("last") - F.col("first") + 1)).first()[0] or 1
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(max_length.bit_length() - 1)))

    def block_index(position: Column) -> Column:
        return F.call_function("shiftright", position, F.col("level"))

    block_maxima = (
        values.withColumn("level", levels)
        .groupBy("level", block_index(F.col("position")).alias("block"))
        .agg(F.max("value").alias("value"))
    )
    first_full_block = block_index(F.col("first") - 1) + 1
    last_full_block = block_index(F.col("last") + 1) - 1
    covering_blocks = (
        intervals.withColumn("level", levels)
        .filter(first_full_block <= last_full_block)
        .withColumn("block", F.explode(F.array(first_full_block, last_full_block)))
    )
    return (
        join_lookup(covering_blocks, block_maxima, ["level", "block"])
        .groupBy(*intervals.columns)
        .agg(F.max("value").alias("peak"))
    )
