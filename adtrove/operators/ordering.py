"""Global row numbers and running aggregates, without sorting the table in a single partition.

Rows are range-partitioned by the sort key and processed per partition. Values from other partitions
come from a summary with one row per range, so at most one per shuffle partition. The partitioned data
is checkpointed because Spark resamples the range boundaries on each evaluation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrove.session import checkpoint

_RANGE_COLUMN = "_range"


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number in `order_by` order. The sort key must be unique."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _RANGE_COLUMN: F.spark_partition_id(),
                "_row": F.monotonically_increasing_id(),
            }
        )
    )
    summary = partitioned.groupBy(_RANGE_COLUMN).agg(
        F.count("*").alias("n_rows"), F.max("_row").alias("last_row")
    )
    offsets, cumulative_count = [0], 0
    for partition_id, n_rows, last_row_id in sorted(summary.collect()):
        cumulative_count += n_rows
        offsets[partition_id:] = [0] * (partition_id - len(offsets)) + [
            cumulative_count - last_row_id
        ]
    offset = F.split(F.lit(" ".join(map(str, offsets))), " ").cast("array<bigint>")[
        F.col(_RANGE_COLUMN)
    ]
    return partitioned.select(*df.columns, (F.col("_row") + offset).alias(output_col))


class RunningAggregate(NamedTuple):
    """An aggregate over all preceding or all following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over all preceding rows; 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local, offset: F.zeroifnull(local) + F.zeroifnull(offset),
        F.asc,
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum `value` over all preceding rows; null if there is none."""
    return RunningAggregate(value, F.max, F.greatest, F.asc)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum `value` over all following rows; null if there is none."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def with_running_aggregates(
    df: DataFrame, order_col: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates ordered by `order_col`, whose values must be unique."""
    partitioned = checkpoint(
        df.repartitionByRange(order_col).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)

    partition_totals = []
    across_partitions = {}
    combined = {}
    for name, (value, aggregate, combine, direction) in aggregates.items():
        partition_totals.append(aggregate(value).alias(name))
        across_partitions[name] = aggregate(F.col(name)).over(
            preceding.orderBy(direction(_RANGE_COLUMN))
        )
        within_partition = aggregate(value).over(
            preceding.partitionBy(_RANGE_COLUMN).orderBy(direction(order_col))
        )
        combined[name] = combine(within_partition, F.col(name))

    summary = (
        partitioned.groupBy(_RANGE_COLUMN)
        .agg(*partition_totals)
        .withColumns(across_partitions)
    )
    return (
        partitioned.join(F.broadcast(summary), _RANGE_COLUMN)
        .withColumns(combined)
        .drop(_RANGE_COLUMN)
    )
