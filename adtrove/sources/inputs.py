"""Batch and streaming readers for the input tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtrove.sources import schemas
from adtrove.sources.locations import Location
from adtrove.sources.store import Store
from adtrove.sources.table_stream import stream_commits
from adtrove.sources.tables import StoredTable


def export_path(data_dir: str, table_name: str) -> str:
    """Return the path of an exported table, which is a Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet file or directory at `path` with the given schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique row_id that is stable across reads. `df` must come from `read_parquet`."""
    return df.withColumn(
        "row_id", F.concat_ws("#", "_metadata.row_index", "_metadata.file_path")
    )


def scan_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir`, which is either an export directory or a store root."""
    schema = schemas.INPUTS[table_name]
    parquet_path = export_path(data_dir, table_name)
    if Location(spark, parquet_path).exists():
        return read_parquet(spark, parquet_path, schema)
    return Store(spark, data_dir).read(table_name)


def scan_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables from `data_dir`, in the order of `table_names`."""
    return [scan_table(spark, data_dir, table_name) for table_name in table_names]


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at `path`, oldest first. By default, a micro-batch includes all new files.

    If `path` is a store table, stream its committed writes instead.
    """
    if StoredTable(spark, path, schema).exists():
        return stream_commits(spark, path, schema, files_per_batch)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # The default maxFileAge would silently skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path).select(*schema.names)
