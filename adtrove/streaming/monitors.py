"""Streaming aggregations over the inventory and the log.

Rows can be arbitrarily late, so neither stream has a watermark. Both upsert cumulative totals
rather than increments, which makes replaying a micro-batch idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrove.functions.messages import NO_MEDIA, OTHER, THROTTLE
from adtrove.functions.times import hour_start
from adtrove.operators.conform import typed_log
from adtrove.operators.duplicates import earliest_file, has_file_name_and_checksum
from adtrove.session import checkpoint
from adtrove.sources import schemas
from adtrove.sources.inputs import stream_parquet
from adtrove.sources.store import Store
from adtrove.streaming.running import Pace, deduplicate_stream, start


def stream_content_registry(
    spark: SparkSession, store_root: str, inventory_path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain a registry with the earliest file and the distinct file name count for each checksum."""
    store = Store(spark, store_root)
    inventory = stream_parquet(
        spark, inventory_path, schemas.INVENTORY, pace.files_per_batch
    ).filter(has_file_name_and_checksum())

    # Streaming doesn't support distinct aggregations, so count only the first occurrence of each name.
    # All rows are still considered when selecting the earliest file.
    new_names = deduplicate_stream(
        inventory.select("checksum", "file_name")
    ).withColumn("is_new", F.lit(True))
    registry = (
        inventory.select("checksum", "file_name", "import_time")
        .unionByName(new_names, allowMissingColumns=True)
        .groupBy("checksum")
        .agg(
            earliest_file()["file_name"].alias("canonical_file"),
            earliest_file()["import_time"].alias("first_import_time"),
            F.count("is_new").alias("n_files"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.content_registry.upsert(batch_df)

    return start(
        registry.writeStream.outputMode("update").foreachBatch(write_batch),
        store,
        "content_registry",
        pace,
    )


def stream_log_counts(
    spark: SparkSession, store_root: str, log_path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain hourly counts of distinct log rows by kind. Rows without a valid timestamp are quarantined."""
    store = Store(spark, store_root)
    log = typed_log(
        deduplicate_stream(
            stream_parquet(spark, log_path, schemas.LOG, pace.files_per_batch)
        )
    )

    # Each row without a valid timestamp forms its own group, so a single query can feed both tables.
    invalid_row = F.when(F.col("logged_at").isNull(), F.struct(*schemas.LOG.names))
    counts = log.groupBy(
        hour_start("logged_at").alias("hour_start"), invalid_row.alias("untimed")
    ).agg(
        F.count_if(F.col("kind") == THROTTLE).alias("n_throttles"),
        F.count_if(F.col("kind") == NO_MEDIA).alias("n_no_media"),
        F.count_if(F.col("kind") == OTHER).alias("n_other"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        quarantined_df = batch_df.filter("untimed IS NOT NULL").select("untimed.*")
        if not quarantined_df.isEmpty():
            store.untimed_log.append(quarantined_df, f"batch-{batch_id}")
        store.hourly_log_counts.upsert(
            batch_df.filter("untimed IS NULL").drop("untimed")
        )

    return start(
        counts.writeStream.outputMode("update").foreachBatch(write_batch),
        store,
        "log_counts",
        pace,
    )
