"""Many-to-one joins that handle skewed join keys.

Skew is common in this data: one site icon appears on most pages, one advertiser runs a large share of
the ads, and null ids all hash to the same partition. Spark's adaptive skew handling doesn't apply when
one side of the join has just been aggregated on the key, which is the usual case here, so these joins
are salted explicitly.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.session import checkpoint, new_scratch_folder, get_shuffle_partitions
from adtrove.sources.locations import Location, resolve_file_system

logger = logging.getLogger(__name__)

ROWS_PER_SLICE_SETTING = "spark.adtrove.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000

BROADCAST_BYTES_SETTING = "spark.adtrove.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Number of file bytes that count as one ordinary row when estimating skew.
BYTES_PER_ROW = 2_000

# Samples per slice (salt bucket) for estimating key load. A two-slice key is missed about once in 10^8 times.
SAMPLES_PER_SLICE = 50

# A hot-key table with up to this many rows is only a few kilobytes, so it is broadcast regardless of the limit.
SMALL_LOOKUP_MAX_KEYS = 1_000

_SALT_COLUMN = "_slice"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    weight: Column | float = 1,
) -> DataFrame:
    """Run `df.join(lookup_df, keys, how)` with hot keys salted. `lookup_df` should have few rows per key.

    The rows of a hot key are split into slices (salt buckets) that go to different tasks, and its lookup
    rows are replicated to each slice. Detecting hot keys runs a job over the key columns of `df`, so
    checkpoint `df` first if it is expensive to compute. `how` is inner, left, left_semi or left_anti, and
    `weight` is the cost of each joined row relative to an ordinary row.
    """
    key_hash = _hash_join_keys(df, lookup_df, keys)
    hot_keys = _find_hot_keys(df, key_hash, weight)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    # The partition id spreads even identical rows and, unlike a random salt, is stable across task retries.
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.spark_partition_id() + F.hash(*hashable_columns).cast("bigint")
    df, lookup_df = _salt_join_inputs(df, lookup_df, key_hash, hot_keys, salt, weight)
    return df.join(lookup_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def join_content(files: DataFrame, contents: DataFrame, key: str) -> DataFrame:
    """Inner-join binary content to `files`, which must have a unique path and a size.

    Works like `join_lookup`, but measures skew in output bytes: a few thousand references to one video
    are enough to make its key hot.
    """
    contents = contents.select(key, "content")
    key_hash = _hash_join_keys(files, contents, [key])
    weight = 1 + F.col("size") / BYTES_PER_ROW
    hot_keys = _find_hot_keys(files, key_hash, weight)
    if hot_keys is None:
        return files.join(contents, key)
    files, contents = _salt_join_inputs(
        files, contents, key_hash, hot_keys, F.hash("path"), weight
    )
    # Force a shuffle, or Spark might broadcast `files` and produce every copy in the task that read the content.
    contents = contents.repartition(
        get_shuffle_partitions(files.sparkSession), key, _SALT_COLUMN
    )
    return files.join(contents, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def join_small_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that is usually much smaller than Spark estimates.

    The lookup is materialized and measured first. If it is within the broadcast limit, it is broadcast and
    `df` is not shuffled. Otherwise this falls back to `join_lookup`.
    """
    lookup_df = checkpoint(lookup_df)
    n_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if can_broadcast(df.sparkSession, n_bytes):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_lookup(df, lookup_df, keys, how)


def join_tiny_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that is cheap to compute and usually has only a few rows.

    Collecting and broadcasting it takes far fewer jobs than `join_small_lookup`, the fallback for larger tables.
    """
    head = lookup_df.limit(SMALL_LOOKUP_MAX_KEYS + 1).toArrow()
    if head.num_rows <= SMALL_LOOKUP_MAX_KEYS and can_broadcast(
        df.sparkSession, head.nbytes
    ):
        return df.join(
            F.broadcast(df.sparkSession.createDataFrame(head)), list(keys), how
        )
    return join_small_lookup(df, lookup_df, keys, how)


def prefilter(df: DataFrame, filter_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys appear in `filter_df`. Matching is null-safe and may return a few false positives.

    A small key set is broadcast, and a large one uses a shuffle join. If `df` has a `content` column, its
    rows are not shuffled in either case: only their keys take part in the join.
    """
    key_hash = _hash_join_keys(df, filter_df, keys)
    hashes = checkpoint(filter_df.select(key_hash.alias("_wanted")).distinct())
    df = df.withColumn("_wanted", key_hash)
    if can_broadcast(df.sparkSession, 8 * hashes.count()):
        return df.join(F.broadcast(hashes), "_wanted", "left_semi").drop("_wanted")
    if "content" in df.columns:
        return _filter_without_shuffle(df, hashes).drop("_wanted")
    return join_lookup(df, hashes, ["_wanted"], "left_semi").drop("_wanted")


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _filter_without_shuffle(df: DataFrame, hashes: DataFrame) -> DataFrame:
    """Write a list of excluded keys for each partition of `df`, then drop those keys as each partition is read.

    Listing the keys to exclude means no matching row is lost if Spark partitions the second scan differently.
    """
    folder = new_scratch_folder(df.sparkSession, "unwanted")
    partition_keys = df.select(F.spark_partition_id().alias("task"), "_wanted")
    excluded_keys = join_lookup(partition_keys, hashes, ["_wanted"], "left_anti")
    excluded_keys.repartition("task").write.partitionBy("task").parquet(folder)
    return df.mapInArrow(
        partial(_drop_excluded_keys, Location(df.sparkSession, folder).uri()), df.schema
    )


def _drop_excluded_keys(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_file_system(uri)
    partition_path = f"{base_path}/task={TaskContext.get().partitionId()}"
    if file_system.get_file_info(partition_path).type == FileType.NotFound:
        yield from batches
        return
    excluded_keys = pq.read_table(partition_path, filesystem=file_system)[
        "_wanted"
    ].combine_chunks()
    for batch in batches:
        yield batch.filter(pc.invert(pc.is_in(batch["_wanted"], excluded_keys)))


def _hash_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash of the join keys. Their types must match: equal numbers of different types hash differently."""
    for key in keys:
        if left.schema[key].simpleString() != right.schema[key].simpleString():
            raise TypeError(f"{key} must have the same type on both sides")
    return F.xxhash64(*keys)


def _find_hot_keys(
    df: DataFrame, key_hash: Column, weight: Column | float
) -> DataFrame | None:
    """Return the hash of each hot key and the number of slices it needs, or None if there are no hot keys.

    Rows are sampled in proportion to their weight, so only about one in 2,000 is shuffled. The estimate
    affects only how widely a key is spread, never the join result.
    """
    spark = df.sparkSession
    rows_per_slice = int(
        spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )
    rows_per_sample = rows_per_slice / SAMPLES_PER_SLICE
    weighted = df.select(key_hash.alias("hash"), F.lit(weight).alias("weight"))
    sampled = weighted.filter(F.rand(seed=0) * rows_per_sample < F.col("weight"))
    key_loads = sampled.groupBy("hash").agg(
        F.sum(F.greatest("weight", F.lit(rows_per_sample))).alias("load")
    )
    # Slices are hash-partitioned, so an even distribution needs several slices per partition.
    n_slices = F.least(
        F.ceil(F.col("load") / rows_per_slice), F.lit(4 * get_shuffle_partitions(spark))
    )
    hot_keys = key_loads.filter(F.col("load") > rows_per_slice).select(
        "hash", n_slices.alias("n_slices")
    )
    return None if hot_keys.isEmpty() else checkpoint(hot_keys)


def _salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    key_hash: Column,
    hot_keys: DataFrame,
    salt: Column,
    weight: Column | float,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of `df` to one slice of its key, and replicate each lookup row to all slices of its key."""
    n_hot_keys = hot_keys.count()
    logger.info("spreading %d hot keys", n_hot_keys)
    use_broadcast = n_hot_keys <= SMALL_LOOKUP_MAX_KEYS or can_broadcast(
        df.sparkSession, 16 * n_hot_keys
    )

    def add_salt_column(
        side_df: DataFrame, slice_id: Column, salt: Column, weight: Column | float
    ) -> DataFrame:
        packed = side_df.select(
            F.struct("*").alias("row"),
            key_hash.alias("hash"),
            salt.alias("salt"),
            F.lit(weight).alias("weight"),
        )
        if use_broadcast:
            joined = packed.join(F.broadcast(hot_keys), "hash", "left")
        else:
            # This join is skewed on the same keys. A lower weight gives larger slices, so far fewer keys need salting.
            joined = join_lookup(
                packed, hot_keys, ["hash"], weight=F.col("weight") / 16
            )
        return joined.select("row.*", slice_id.alias(_SALT_COLUMN))

    n_slices = F.coalesce("n_slices", F.lit(1))
    row_slice = F.pmod("salt", n_slices)
    all_slices = F.explode(F.sequence(F.lit(0), n_slices - 1))
    return add_salt_column(df, row_slice, salt, weight), add_salt_column(
        lookup_df, all_slices, F.lit(0), 0
    )
