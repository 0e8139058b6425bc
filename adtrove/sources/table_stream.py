"""Stream a stored table from its commit log. Watching its directory would also pick up uncommitted writes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtrove.sources.locations import Location, resolve_file_system
from adtrove.sources.tables import COMMITS, LINK, LINK_NOTE, Part


def stream_commits(
    spark: SparkSession, path: str, schema: StructType, commits_per_batch: int | None
) -> DataFrame:
    """Stream the rows of each commit to the table at `path`. An overwrite re-emits all of its rows."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if commits_per_batch:
        reader = reader.option("maxFilesPerTrigger", commits_per_batch)
    parts = reader.text(f"{path}/{COMMITS}", wholetext=True).select(
        F.substring_index("value", "\n", -1).alias("name")
    )
    files = parts.mapInArrow(
        partial(_list_files, Location(spark, path).uri()), "uri string, path string"
    )
    return files.repartition("path").mapInArrow(
        partial(_read_files, to_arrow_schema(schema)), schema
    )


def _list_files(
    table_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in (
        Part(*name.split("."))
        for batch in batches
        for name in batch["name"].to_pylist()
    ):
        uri = f"{table_uri}/{part.folder}"
        file_system, folder = resolve_file_system(uri)
        if part.kind == LINK:
            with file_system.open_input_file(f"{folder}/{LINK_NOTE}") as link_file:
                uri = quote(link_file.read(), safe="/:@")
            file_system, folder = resolve_file_system(uri)
        if paths := ds.dataset(folder, filesystem=file_system).files:
            yield pa.record_batch({"uri": [uri] * len(paths), "path": paths})


def _read_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        dataset = ds.dataset(
            file["path"], schema, filesystem=resolve_file_system(file["uri"])[0]
        )
        yield from dataset.to_batches(batch_size=1_000, use_threads=False)
