"""Read and write page snapshots as individual HTML files: `run-<run_id>/<seq // 1000>/<seq>-<ad_id>.html`.

IDs are percent-encoded. The middle directory limits the number of files per directory in long runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.functions.links import RENDER_URL, render_url
from adtrove.functions.text import extract_group, is_non_empty
from adtrove.operators.skew import join_lookup
from adtrove.sources import schemas
from adtrove.sources.file_tree import list_files, read_files, write_files

PATH_FORMAT = "run-%s/%d/%d-%s.html"
PATH_PATTERN = r"run-([^/]*)/(?:[^/]*/)?(-?[0-9]+)-([^/]*)\.html"

# Splits an ID that is too long for a file name into nested directories. Encoded IDs never contain these characters.
_NAME_CHUNK_SEPARATOR = "=/="


def _encode_name(column_name: str) -> Column:
    return F.regexp_replace(
        F.url_encode(column_name), ".{200}", f"$0{_NAME_CHUNK_SEPARATOR}"
    )


def write_snapshot_files(snapshots: DataFrame, root: str) -> None:
    """Write one UTF-8 file per visit with non-empty HTML under the new directory `root`."""
    seq_bucket = F.floor(F.col("seq") / 1_000)
    path = F.format_string(
        PATH_FORMAT, _encode_name("run_id"), seq_bucket, "seq", _encode_name("ad_id")
    )
    pages = snapshots.filter(is_non_empty("html")).select(
        path.alias("path"), F.col("html").cast("binary").alias("content")
    )
    if n_skipped := write_files(pages.dropDuplicates(["path"]), root):
        raise ValueError(f"the ids of {n_skipped} visits are too long for a path")


def read_snapshot_files(
    spark: SparkSession, root: str, base_url: str = RENDER_URL
) -> DataFrame:
    """Read the HTML files under `root` as snapshots for ingestion, ignoring paths that don't match the layout.

    fetch_time is the file's modification time, run_date is the run's earliest modification date, and page_id is null.
    """
    path = F.replace("path", F.lit(_NAME_CHUNK_SEPARATOR))
    run_id, seq, ad_id = (
        extract_group(path, PATH_PATTERN, group) for group in (1, 2, 3)
    )
    id_columns = {
        "run_id": F.try_url_decode(run_id),
        "seq": seq.try_cast("bigint"),
        "ad_id": F.try_url_decode(ad_id),
    }
    visits = (
        list_files(spark, root).withColumns(id_columns).dropna(subset=list(id_columns))
    )
    run_dates = visits.groupBy("run_id").agg(
        F.min("modified_at").cast("date").alias("run_date")
    )
    pages = read_files(join_lookup(visits, run_dates, ["run_id"]), root).withColumns(
        {
            "page_id": F.lit(None).cast("string"),
            "url": render_url("ad_id", base_url),
            "fetch_time": F.col("modified_at"),
            "html": F.make_valid_utf8(F.col("content").cast("string")),
        }
    )
    return pages.select(*schemas.SNAPSHOTS.names)
