"""Schemas for every table that the jobs read or write. All columns are nullable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The master list of ads, appended to by an upstream system. IDs are strings because some exceed 2^53.
CATALOG = _build_schema(page_id=TEXT, id=TEXT, listed_on=DATE)

# The three tables maintained by collection. All columns are strings for compatibility with existing consumers.
QUEUE = _build_schema(page_id=TEXT, ad_id=TEXT, date=TEXT)
INVENTORY = _build_schema(
    file_name=TEXT,
    type=TEXT,
    url=TEXT,
    size=TEXT,
    duration=TEXT,
    dims=TEXT,
    text_content1=TEXT,
    text_content2=TEXT,
    page_id=TEXT,
    ad_id=TEXT,
    all_urls=TEXT,
    import_time=TEXT,
    checksum=TEXT,
)
LOG = _build_schema(msg_time=TEXT, message=TEXT)

# Fetcher output. Visits are keyed by (run_id, seq) and blobs by (url, type); both may contain duplicates.
SNAPSHOTS = _build_schema(
    page_id=TEXT,
    ad_id=TEXT,
    run_id=TEXT,
    run_date=DATE,
    seq=LONG,
    url=TEXT,
    fetch_time=TIME,
    html=TEXT,
)
BLOBS = _build_schema(url=TEXT, type=TEXT, content=BYTES)

# A file tree with one row per file, and the media list of a second ad platform.
FILES = _build_schema(path=TEXT, modified_at=TIME, content=BYTES)
PEER_MEDIA = _build_schema(ad_id=TEXT, advertiser_id=TEXT, type=TEXT, checksum=TEXT)

INPUTS = {
    "ad_catalog": CATALOG,
    "ad_queue": QUEUE,
    "media_inventory": INVENTORY,
    "collect_log": LOG,
    "page_snapshots": SNAPSHOTS,
    "media_blobs": BLOBS,
    "stored_files": FILES,
    "peer_media": PEER_MEDIA,
}

# Derived tables. See `Store` for the purpose of each.
COLLECTED_FILE = _build_schema(
    file_name=TEXT,
    type=TEXT,
    url=TEXT,
    size=LONG,
    duration=DOUBLE,
    dims=TEXT,
    checksum=TEXT,
)
JOURNAL = _build_schema(
    run_id=TEXT,
    seq=LONG,
    run_date=DATE,
    page_id=TEXT,
    ad_id=TEXT,
    fetch_time=TIME,
    status=TEXT,
    all_urls=TEXT,
    files=ArrayType(COLLECTED_FILE),
)
DAY_REPORT = _build_schema(
    day=DATE,
    n_processed=LONG,
    n_new_media=LONG,
    n_new_messages=LONG,
    n_new_files=LONG,
    n_acknowledged=LONG,
    n_inventory=LONG,
    n_queued=LONG,
    n_requeued=LONG,
)
BATCHES = _build_schema(
    page_id=TEXT, ad_id=TEXT, date=TEXT, seq=LONG, batch=LONG, batch_offset=LONG
)
WORK_LISTS = _build_schema(
    worker=INT, batch_offset=LONG, seq=LONG, page_id=TEXT, ad_id=TEXT
)
DOWNLOAD_LIST = _build_schema(type=TEXT, url=TEXT, n_refs=LONG, n_ads=LONG)
MATCHED_DOWNLOADS = _build_schema(
    run_id=TEXT,
    seq=LONG,
    ad_id=TEXT,
    type=TEXT,
    ordinal=INT,
    url=TEXT,
    size=LONG,
    checksum=TEXT,
)
# Column order matters: when two rows claim the same path, the one that sorts first by these columns wins.
_FILE_LOCATION_FIELDS = dict(
    path=TEXT,
    modified_at=TIME,
    run_id=TEXT,
    seq=LONG,
    type=TEXT,
    month=TEXT,
    file_name=TEXT,
)
CLAIMS = _build_schema(**_FILE_LOCATION_FIELDS, url=TEXT, size=LONG, checksum=TEXT)
ASSETS = _build_schema(**_FILE_LOCATION_FIELDS, content=BYTES)
LOST_FILES = _build_schema(type=TEXT, file_name=TEXT, checksum=TEXT, damage=TEXT)
CONTENTS = _build_schema(checksum=TEXT, size=LONG, content=BYTES)
MANIFEST = _build_schema(path=TEXT, modified_at=TIME, size=LONG, checksum=TEXT)
FILE_LISTING = _build_schema(
    path=TEXT,
    type=TEXT,
    month=DATE,
    file_name=TEXT,
    ad_id=TEXT,
    ordinal=INT,
    size=LONG,
    checksum=TEXT,
)
TYPED_INVENTORY = _build_schema(
    file_name=TEXT,
    type=TEXT,
    url=TEXT,
    size=LONG,
    duration=DOUBLE,
    width=INT,
    height=INT,
    page_id=TEXT,
    ad_id=TEXT,
    all_urls=TEXT,
    import_time=TIME,
    checksum=TEXT,
    collected=BOOLEAN,
    bad_columns=TEXT,
)
INVALID_INVENTORY = StructType([*INVENTORY, StructField("bad_columns", TEXT)])
TYPED_LOG = _build_schema(
    msg_time=TEXT, message=TEXT, logged_at=TIME, kind=TEXT, ad_id=TEXT
)
CONTENT_REGISTRY = _build_schema(
    checksum=TEXT, canonical_file=TEXT, first_import_time=TEXT, n_files=LONG
)
HOURLY_LOG_COUNTS = _build_schema(
    hour_start=TIME, n_throttles=LONG, n_no_media=LONG, n_other=LONG
)
MONTHLY_SKETCHES = _build_schema(
    type=TEXT, month=DATE, n_rows=LONG, contents=BYTES, ads=BYTES
)
BLOOM_FILTER = _build_schema(block=LONG, n_blocks=LONG, words=ArrayType(LONG))
NO_MEDIA_MODEL = _build_schema(is_default=BOOLEAN, page_id=TEXT, score=DOUBLE)

# Used instead of the journal in a SQL database.
INGESTED_VISITS = _build_schema(run_id=TEXT, seq=TEXT, status=TEXT)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).filter(F.lit(False))


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame doesn't match the table's declared schema."""


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return `df` in the column order of `schema`, raising on missing, extra or mistyped columns."""
    actual, expected = (
        sorted(field.simpleString() for field in fields)
        for fields in (df.schema, schema)
    )
    if actual != expected:
        raise SchemaMismatchError(
            f"expected {schema.simpleString()}, got {df.schema.simpleString()}"
        )
    return df.select(*schema.names)
