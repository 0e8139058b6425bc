"""Shared streaming utilities: trigger configuration, query startup and deduplication."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtrove.sources.store import Store


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings. By default, a stream processes all available input in one batch and stops."""

    files_per_batch: int | None = None
    # Processing-time trigger interval, such as "1 minute". If set, the stream runs until it is stopped.
    interval: str | None = None


def start(
    writer: DataStreamWriter, store: Store, stream_name: str, config: Pace
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint in `store` if there is one."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", store.stream_checkpoint(stream_name))
        .trigger(**trigger)
        .start()
    )


def deduplicate_stream(stream: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate `stream` without a watermark, so duplicates are dropped however late they arrive.

    If `keys` is given, only those columns are compared and kept in state. `dropDuplicates` shuffles every row, so a
    heavily duplicated row would overload one task. To limit this skew, each Arrow batch is deduplicated first.
    """
    return stream.mapInArrow(_deduplicate_each_batch, stream.schema).dropDuplicates(
        keys
    )


def _deduplicate_each_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
