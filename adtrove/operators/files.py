"""Summarize the stored file tree and reconcile it with the inventory.

Each operator hashes file content in the task that reads it and passes only the metadata downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.functions import names
from adtrove.functions.content import byte_size, checksum
from adtrove.functions.messages import parse_no_media_ad_id
from adtrove.functions.names import AUDIO, IMAGE, MEDIA_TYPES, SCREENSHOTS, VIDEO
from adtrove.functions.text import (
    ascii_lower,
    empty_to_null,
    extract_group,
    format_duration,
    is_non_empty,
    parse_duration,
    parse_size,
)
from adtrove.functions.times import truncate_to_second
from adtrove.operators.backlog import distinct_ad_ids
from adtrove.operators.blobs import fingerprint, measure
from adtrove.operators.skew import (
    join_content,
    join_lookup,
    join_small_lookup,
    prefilter,
)
from adtrove.session import checkpoint

# Columns that identify a file in the inventory; the month folder isn't recorded.
FILE_KEY = ["type", "file_name"]

# A recorded duration may have been shortened to millisecond precision.
DURATION_TOLERANCE = 0.001


def filter_non_empty(files: DataFrame) -> DataFrame:
    """Filter out empty files, which are downloads that never started."""
    return files.filter(byte_size("content") > 0)


def _with_type_and_file_name(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"type": names.first_segment("path"), "file_name": names.last_segment("path")}
    )


def file_listing(files: DataFrame) -> DataFrame:
    """List each non-empty file with its size, checksum and the fields parsed from its path."""
    file_name = names.last_segment("path")
    return fingerprint(filter_non_empty(files)).select(
        "path",
        names.top_folder("path").alias("type"),
        names.month_of_path("path").alias("month"),
        file_name.alias("file_name"),
        names.ad_id_from_file_name(file_name).alias("ad_id"),
        names.ordinal_from_file_name(file_name).alias("ordinal"),
        "size",
        "checksum",
    )


def storage_by_month(files: DataFrame) -> DataFrame:
    """Count files and bytes per folder and month, before and after deduplication. Null marks a rollup total."""
    fingerprinted = fingerprint(files).withColumns(
        {
            "folder": F.coalesce(names.top_folder("path"), F.lit("none")),
            "month": F.coalesce(
                extract_group("path", r"[^/]*/(m[0-9]{2}_[0-9]{4})/[^/]*"),
                F.lit("none"),
            ),
        }
    )
    grouping_sets = [
        ["checksum", "size", *level] for level in (["folder", "month"], ["folder"], [])
    ]
    copy_counts = fingerprinted.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count("*").alias("n_copies")
    )
    # Ensure there is a grand total row even when there are no files.
    zero_row = files.sparkSession.range(0, 1, numPartitions=1).toDF("n_copies")
    return (
        copy_counts.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("folder", "month")
        .agg(
            F.sum("n_copies").alias("n_files"),
            F.sum(F.col("n_copies") * F.col("size")).alias("n_bytes"),
            F.count("checksum").alias("n_contents"),
            F.sum("size").alias("distinct_bytes"),
        )
        .fillna(0)
    )


def reconcile(inventory: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each recorded or stored media file as missing, unrecorded, unverified, ok or mismatch."""
    recorded = inventory.select(
        *FILE_KEY, ascii_lower(empty_to_null("checksum")).alias("checksum")
    )
    stored = fingerprint(filter_non_empty(_with_type_and_file_name(files))).select(
        *FILE_KEY, "checksum"
    )
    combined = recorded.withColumn("is_row", F.lit(True)).unionByName(
        stored.withColumn("is_row", F.lit(False))
    )
    per_checksum = (
        combined.filter(
            F.col("type").isin(*MEDIA_TYPES) & F.col("file_name").isNotNull()
        )
        .groupBy(*FILE_KEY, "checksum")
        .agg(
            F.count_if("is_row").alias("rows"),
            F.count_if(~F.col("is_row")).alias("copies"),
        )
    )
    is_recorded_checksum = F.col("checksum").isNotNull() & (F.col("rows") > 0)
    per_file = per_checksum.groupBy(*FILE_KEY).agg(
        F.sum("rows").alias("n_rows"),
        F.sum("copies").alias("n_copies"),
        F.bool_and(F.when(is_recorded_checksum, F.col("copies") > 0)).alias(
            "claims_hold"
        ),
    )
    status = (
        F.when(F.col("n_copies") == 0, "missing")
        .when(F.col("n_rows") == 0, "unrecorded")
        .when(F.col("claims_hold").isNull(), "unverified")
        .when(F.col("claims_hold"), "ok")
        .otherwise("mismatch")
    )
    return per_file.withColumn("status", status).drop("claims_hold")


def find_damaged_records(inventory: DataFrame, files: DataFrame) -> DataFrame:
    """Return each type, file_name and valid checksum in the inventory that has no matching stored file.

    `damage` is missing or mismatch. `source` is the first file, by path, with the recorded checksum, if any.
    """
    record_key = [*FILE_KEY, "checksum"]
    is_valid = F.col("file_name").rlike(r"\A[^/]+\z") & F.col("checksum").rlike(
        r"\A[0-9a-fA-F]{64}\z"
    )
    records = inventory.filter(F.col("type").isin(*MEDIA_TYPES) & is_valid).withColumn(
        "checksum", F.lower("checksum")
    )
    stored = checkpoint(fingerprint(filter_non_empty(_with_type_and_file_name(files))))
    damaged = checkpoint(
        records.select(record_key)
        .distinct()
        .join(stored.select(record_key).distinct(), record_key, "left_anti")
    )

    stored_keys = stored.select(*FILE_KEY, F.lit("mismatch").alias("damage")).distinct()
    sources = stored.groupBy("checksum").agg(
        F.min(F.struct("path", "size", "modified_at")).alias("source")
    )
    classified = checkpoint(
        join_lookup(damaged, stored_keys, FILE_KEY).fillna({"damage": "missing"})
    )
    return join_lookup(classified, sources, ["checksum"]).select(
        *record_key, "damage", "source"
    )


def build_restored_copies(
    damaged: DataFrame, files: DataFrame, folder: str
) -> DataFrame:
    """Build a file at <type>/<folder>/<checksum>/<file_name> for each `find_damaged_records` row with a source."""
    path = F.concat_ws("/", "type", F.lit(folder), "checksum", "file_name").alias(
        "path"
    )
    copies = damaged.select(
        path,
        F.col("source.path").alias("source_path"),
        "source.size",
        "source.modified_at",
    )
    sources = prefilter(
        files.withColumnRenamed("path", "source_path"), copies, ["source_path"]
    )
    return join_content(
        copies.dropna(subset="source_path"), sources, "source_path"
    ).drop("source_path", "size")


def find_checksum_repairs(inventory: DataFrame, files: DataFrame) -> DataFrame:
    """Look up missing inventory checksums in the stored files, matching on type, file_name and size.

    If the matching files differ in content, `outcome` is ambiguous and `found` is null.
    """
    missing_checksums = (
        inventory.filter(~is_non_empty("checksum")).select(*FILE_KEY, "size").distinct()
    )
    stored = fingerprint(
        filter_non_empty(
            prefilter(_with_type_and_file_name(files), missing_checksums, FILE_KEY)
        )
    )
    candidates = stored.groupBy(*FILE_KEY, F.col("size").cast("string").alias("size"))
    is_unambiguous = F.min("checksum") == F.max("checksum")
    repairs = candidates.agg(
        F.when(is_unambiguous, F.min("checksum")).alias("found"),
        F.when(is_unambiguous, "filled").otherwise("ambiguous").alias("outcome"),
    )
    return repairs.join(missing_checksums, [*FILE_KEY, "size"], "left_semi")


def apply_repairs(inventory: DataFrame, repairs: DataFrame) -> DataFrame:
    """Backfill missing checksums and add the repair outcome to those rows. Existing checksums are unchanged."""
    is_checksum_missing = ~is_non_empty("checksum")
    repaired = join_small_lookup(inventory, repairs, [*FILE_KEY, "size"]).withColumns(
        {
            "checksum": F.coalesce(
                F.when(is_checksum_missing, F.col("found")), "checksum"
            ),
            "outcome": F.when(
                is_checksum_missing, F.coalesce("outcome", F.lit("no_file"))
            ),
        }
    )
    return repaired.select(*inventory.columns, "outcome")


def _extract_ad_id() -> Column:
    patterns = {
        name: names.file_name_pattern(name, ordinal="[0-9]+") for name in MEDIA_TYPES
    }
    return F.coalesce(
        *(
            F.when(F.col("type") == name, extract_group("file_name", patterns[name]))
            for name in patterns
        )
    )


def _find_unrecorded_names(files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each type and file_name in the media folders that isn't in the inventory. Only paths are read."""
    stored = (
        _with_type_and_file_name(files)
        .filter(F.col("type").isin(*MEDIA_TYPES))
        .select(*FILE_KEY, F.lit(False).alias("is_row"))
    )
    combined = stored.union(inventory.select(*FILE_KEY, F.lit(True)))
    return (
        combined.groupBy(*FILE_KEY)
        .agg(F.bool_or("is_row").alias("has_row"))
        .filter("NOT has_row")
        .drop("has_row")
    )


def find_recoverable_files(files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return readable, validly named media files that aren't in the inventory, with their measurements.

    As during collection, a video requires its audio track, which has the same relative path in the audio folder
    and may already be recorded. All files of an ad are therefore measured if any of them is unrecorded.
    """
    unrecorded = checkpoint(
        _find_unrecorded_names(files, inventory).withColumn("ad_id", _extract_ad_id())
    )
    keyed_files = _with_type_and_file_name(files).withColumn("ad_id", _extract_ad_id())
    media = checkpoint(
        measure(
            filter_non_empty(prefilter(keyed_files, unrecorded.dropna(), ["ad_id"]))
        )
    )

    media_type = F.col("type")
    tracks = media.filter(
        (media_type == AUDIO)
        & F.col("path").endswith(".wav")
        & F.col("duration").isNotNull()
    )
    video_path = F.regexp_replace(
        "path", rf"(?s)\A{AUDIO}(.*)\.wav\z", f"{VIDEO}$1.mp4"
    )
    durations = tracks.select(video_path.alias("path"), "duration")
    videos = media.filter(media_type == VIDEO).drop("duration").join(durations, "path")
    images = media.filter((media_type == IMAGE) & F.col("dims").isNotNull()).withColumn(
        "duration", F.lit(0.0)
    )
    readable = reduce(DataFrame.unionByName, (tracks, videos, images)).fillna(
        {"dims": ""}
    )

    recoverable = join_small_lookup(
        readable, unrecorded, [*FILE_KEY, "ad_id"], "left_semi"
    )
    import_time = truncate_to_second("modified_at").alias("import_time")
    return recoverable.select(
        "path", *FILE_KEY, "ad_id", "size", "duration", "dims", "checksum", import_time
    )


def find_measurement_mismatches(inventory: DataFrame, files: DataFrame) -> DataFrame:
    """Return each recorded size, dims or duration that differs from the stored file, with the measured value.

    Rows are joined to files on checksum, so a file that was modified later isn't reported as a mismatch.
    A video's duration comes from its audio track and is checked on the audio row.
    """
    media = measure(
        filter_non_empty(_with_type_and_file_name(files))
        .filter(F.col("type").isin(*MEDIA_TYPES))
        .select("type", "content")
    )
    measurements = media.select(
        "type", "checksum", F.struct("size", "dims", "duration").alias("truth")
    ).distinct()
    recorded = inventory.select(
        *FILE_KEY, ascii_lower("checksum").alias("checksum"), "size", "dims", "duration"
    )

    actual = F.col("truth")
    duration_diff = F.abs(parse_duration("duration") - actual["duration"])
    checks = {
        "size": (actual["size"].cast("string"), parse_size("size") == actual["size"]),
        "dims": (actual["dims"], F.col("dims") == actual["dims"]),
        "duration": (
            format_duration(actual["duration"]),
            duration_diff < DURATION_TOLERANCE,
        ),
    }
    check_results = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).alias("recorded"),
            F.when(~is_match.eqNullSafe(True), measured).alias("measured"),
        )
        for name, (measured, is_match) in checks.items()
    ]
    matched = join_lookup(recorded, measurements, ["type", "checksum"], "inner")
    return (
        matched.select(*FILE_KEY, "checksum", F.inline(F.array(*check_results)))
        .dropna(subset="measured")
        .distinct()
    )


def find_unrecorded_visits(
    files: DataFrame, inventory: DataFrame, log: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return ads with a screenshot but no inventory row or no-media log message. File content is never read."""
    ad_id = extract_group(
        names.last_segment("path"), names.file_name_pattern(SCREENSHOTS)
    )
    visited = (
        files.filter(F.col("path").startswith(f"{SCREENSHOTS}/"))
        .groupBy(ad_id.alias("ad_id"))
        .agg(
            F.count("*").alias("n_screenshots"),
            F.max("modified_at").alias("last_visit"),
        )
        .filter(F.col("ad_id").isNotNull())
    )
    recorded = inventory.select("ad_id").unionByName(
        log.select(parse_no_media_ad_id("message").alias("ad_id"))
    )
    return (
        visited.join(distinct_ad_ids(recorded), "ad_id", "left_anti")
        .join(distinct_ad_ids(queue).withColumn("queued", F.lit(True)), "ad_id", "left")
        .fillna({"queued": False})
    )


def content_manifest(files: DataFrame) -> DataFrame:
    """Return the path, modification time, size and checksum of each non-empty file."""
    return fingerprint(filter_non_empty(files)).select(
        "path", "modified_at", "size", "checksum"
    )


def deduplicate_contents(files: DataFrame) -> DataFrame:
    """Deduplicate non-empty contents by checksum. Each task drops its own duplicates before the shuffle."""
    contents = filter_non_empty(files).select(
        checksum("content").alias("checksum"), "content"
    )
    return contents.dropDuplicates(["checksum"]).withColumn(
        "size", byte_size("content")
    )


def restore_files(manifest: DataFrame, contents: DataFrame) -> DataFrame:
    """Rebuild the files in a manifest by joining it to their contents on checksum."""
    return join_content(manifest, contents, "checksum").select(
        "path", "modified_at", "content"
    )


def compute_dedup_savings(manifest: DataFrame, contents: DataFrame) -> DataFrame:
    """For each stored content, return its path count, its oldest path and the bytes saved by deduplication."""
    path_stats = manifest.groupBy("checksum").agg(
        F.count("*").alias("n_paths"),
        F.min(F.struct("modified_at", "path"))["path"].alias("first_path"),
    )
    bytes_saved = F.col("size") * (F.col("n_paths") - 1)
    return (
        contents.select("checksum", "size")
        .join(path_stats, "checksum")
        .withColumn("bytes_saved", bytes_saved)
    )
