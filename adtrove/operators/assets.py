"""Map collected files to paths in the media tree (claims) and join them to their downloaded content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrove.functions.names import asset_path, month_folder
from adtrove.operators.blobs import fingerprint
from adtrove.operators.skew import join_content, join_lookup
from adtrove.sources import schemas


def build_claims(outcomes: DataFrame) -> DataFrame:
    """Build one claim per file in the visit outcomes, using the visit's fetch_time as modified_at."""
    files = outcomes.select("*", F.inline("files")).withColumnRenamed(
        "fetch_time", "modified_at"
    )
    path_columns = {
        "month": month_folder("run_date"),
        "path": asset_path("type", "run_date", "file_name"),
    }
    return files.withColumns(path_columns).select(*schemas.CLAIMS.names)


def deduplicate_claims(claims: DataFrame) -> DataFrame:
    """Keep the earliest claim for each path, ordered by time, run and seq."""
    claim = F.struct(*schemas.CLAIMS.names[1:])
    return (
        claims.groupBy("path")
        .agg(F.min(claim).alias("claim"))
        .select("path", "claim.*")
    )


def with_blob_row_id(claims: DataFrame, blobs: DataFrame) -> DataFrame:
    """Add the row_id of a blob matching each claim's checksum, or null if there is none.

    The join key is the checksum because the content served at a URL may have changed.
    """
    row_id_by_checksum = (
        fingerprint(blobs).groupBy("checksum").agg(F.min("row_id").alias("row_id"))
    )
    return join_lookup(claims, row_id_by_checksum, ["checksum"])


def with_content(resolved_claims: DataFrame, blobs: DataFrame) -> DataFrame:
    """Build asset rows by joining claims to their blob content on row_id.

    Each claim references a single row of `blobs`, so the content is shuffled only once.
    """
    return join_content(
        resolved_claims.drop("url", "checksum"), blobs, "row_id"
    ).select(*schemas.ASSETS.names)
