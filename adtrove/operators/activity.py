"""Collection activity and throttling metrics, derived from timestamps in the inventory and the log.

Rows without a valid timestamp are ignored. A visit is a distinct (ad, timestamp) pair across inventory rows
and no-media messages; a throttle is a distinct timestamp of the throttle message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrove.functions.messages import NO_MEDIA, OTHER, THROTTLE
from adtrove.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    parse_time,
    to_epoch_seconds,
)
from adtrove.operators.conform import typed_log
from adtrove.operators.ordering import (
    RunningAggregate,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from adtrove.operators.skew import join_lookup
from adtrove.session import checkpoint

SESSION_GAP_SECONDS = 1_800

_FILE_KIND = "file"


def _timestamped_records(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Union the timestamped files and log messages as kind, ad_id (null only for throttles), file_name and time."""
    files = inventory.filter(F.col("ad_id").isNotNull()).select(
        F.lit(_FILE_KIND).alias("kind"),
        "ad_id",
        "file_name",
        parse_time("import_time").alias("time"),
    )
    messages = typed_log(log).filter(F.col("kind") != OTHER)
    messages = messages.select("kind", "ad_id", F.col("logged_at").alias("time"))
    return files.unionByName(messages, allowMissingColumns=True).filter(
        F.col("time").isNotNull()
    )


def _distinct_events(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Return visits and throttles, deduplicated by ad_id and epoch second. Throttles have a null ad_id."""
    return (
        _timestamped_records(inventory, log)
        .select("ad_id", to_epoch_seconds("time").alias("second"))
        .distinct()
    )


def daily_activity(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Count visits, files and throttles for each active day, with a rolling seven-day visit total."""

    def count_distinct_events(kind: str, column: str) -> Column:
        return F.count_distinct(F.when(F.col("kind") == kind, F.col(column)), "time")

    daily_counts = (
        _timestamped_records(inventory, log)
        .groupBy(F.col("time").cast("date").alias("day"))
        .agg(
            count_distinct_events(_FILE_KIND, "ad_id").alias("n_media_visits"),
            count_distinct_events(_FILE_KIND, "file_name").alias("n_files"),
            count_distinct_events(NO_MEDIA, "ad_id").alias("n_empty_visits"),
            count_distinct_events(THROTTLE, "kind").alias("n_throttles"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    window_7d = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily_counts.withColumn(
        "visits_7d",
        F.sum(F.col("n_media_visits") + F.col("n_empty_visits")).over(window_7d),
    )


def load_timeline(
    inventory: DataFrame,
    log: DataFrame,
    lookbacks: dict[str, int],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Return one row per second with events: n_visits, n_throttles and the visit count for each of `lookbacks`.

    Each lookback window covers the given number of seconds before the current one, which is excluded. To avoid
    a range self-join, visits are added to a running sum when they occur and subtracted when they expire.
    """
    counts_per_second = (
        _distinct_events(inventory, log)
        .groupBy("second")
        .agg(
            F.count("ad_id").alias("visits"),
            F.count_if(F.col("ad_id").isNull()).alias("throttles"),
        )
    )
    exploded = counts_per_second.withColumn(
        "delay", F.explode(F.lit(sorted({0, *lookbacks.values()})))
    )

    def sum_at_delay(count_column: str, delay: int) -> Column:
        return F.sum(F.when(F.col("delay") == delay, F.col(count_column)).otherwise(0))

    deltas = exploded.groupBy((F.col("second") + F.col("delay")).alias("second")).agg(
        sum_at_delay("visits", 0).alias("n_visits"),
        sum_at_delay("throttles", 0).alias("n_throttles"),
        *(
            sum_at_delay("visits", seconds).alias(f"expiring_{name}")
            for name, seconds in lookbacks.items()
        ),
    )
    rolling_visits = {
        name: sum_before(F.col("n_visits") - F.col(f"expiring_{name}"))
        for name in lookbacks
    }
    return (
        with_running_aggregates(deltas, "second", **rolling_visits, **aggregates)
        .filter(F.col("n_visits") + F.col("n_throttles") > 0)
        .select("second", "n_visits", "n_throttles", *lookbacks, *aggregates)
    )


def throttle_context(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Return each throttle with its preceding visit counts, the pause after it and the time since the previous one."""
    second = F.col("second")
    is_throttle = F.col("n_throttles") > 0
    timeline = load_timeline(
        inventory,
        log,
        {"visits_1h": SECONDS_PER_HOUR, "visits_24h": SECONDS_PER_DAY},
        last_throttle=max_before(F.when(is_throttle, second)),
        next_visit=min_after(F.when(F.col("n_visits") > 0, second)),
    )
    return timeline.filter(is_throttle).select(
        from_epoch_seconds(second).alias("throttled_at"),
        "visits_1h",
        "visits_24h",
        (F.col("next_visit") - second).alias("pause_seconds"),
        (second - F.col("last_throttle")).alias("since_throttle_seconds"),
    )


def collection_sessions(
    inventory: DataFrame, log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionise collection events, starting a new session after more than `gap_seconds` of inactivity.

    Events are bucketed into slots of `gap_seconds`. A slot cannot span two sessions, so the boundaries follow
    from each slot's first and last event, and the unpartitioned window processes only one row per slot.
    """
    events = checkpoint(
        _distinct_events(inventory, log).withColumn(
            "slot", F.floor(F.col("second") / gap_seconds)
        )
    )
    slots = events.groupBy("slot").agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    slot_window = Window.orderBy("slot")
    slots = slots.withColumn(
        "after_pause", F.col("first") - F.lag("last").over(slot_window) > gap_seconds
    )
    sessions = slots.select(
        "slot", F.count_if("after_pause").over(slot_window).alias("session")
    )

    throttled_at = F.when(F.col("ad_id").isNull(), F.col("second"))
    return (
        join_lookup(events, sessions, ["slot"])
        .groupBy("session")
        .agg(
            from_epoch_seconds(F.min("second")).alias("started_at"),
            from_epoch_seconds(F.max("second")).alias("ended_at"),
            F.count("ad_id").alias("n_visits"),
            F.count_distinct("ad_id").alias("n_ads"),
            F.count(throttled_at).alias("n_throttles"),
            F.max(throttled_at).eqNullSafe(F.max("second")).alias("ended_throttled"),
        )
        .drop("session")
    )
