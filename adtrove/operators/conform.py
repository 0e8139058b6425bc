"""Convert between raw all-string tables and typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrove.functions import text
from adtrove.functions.messages import message_kind, parse_no_media_ad_id
from adtrove.functions.times import format_time, parse_time
from adtrove.sources import schemas


def _with_typed_columns(inventory: DataFrame) -> DataFrame:
    """Add a `typed` struct of parsed values and `bad_columns`, listing non-empty columns that failed to parse."""
    typed = F.struct(
        text.parse_size("size").alias("size"),
        text.parse_duration("duration").alias("duration"),
        text.parse_width("dims").alias("width"),
        text.parse_height("dims").alias("height"),
        parse_time("import_time").alias("import_time"),
    )
    field_map = {
        "size": "size",
        "duration": "duration",
        "dims": "width",
        "import_time": "import_time",
    }
    errors = [
        F.when(text.is_non_empty(raw) & F.col(f"typed.{name}").isNull(), raw)
        for raw, name in field_map.items()
    ]
    return inventory.withColumn("typed", typed).withColumn(
        "bad_columns", F.concat_ws(",", *errors)
    )


def typed_inventory(inventory: DataFrame) -> DataFrame:
    """Parse the inventory's numeric and timestamp columns. Values that fail to parse become null."""
    parsed = _with_typed_columns(inventory).withColumn(
        "collected", F.col("import_time").isNotNull()
    )
    flattened = parsed.drop("size", "duration", "import_time").select("*", "typed.*")
    return flattened.select(*schemas.TYPED_INVENTORY.names)


def faulty_inventory(inventory: DataFrame) -> DataFrame:
    """Return the raw rows containing a value that `typed_inventory` cannot parse."""
    return (
        _with_typed_columns(inventory).filter(F.col("bad_columns") != "").drop("typed")
    )


def format_inventory_as_text(media: DataFrame) -> DataFrame:
    """Serialize typed media rows to the inventory's all-string schema."""
    formatted_columns = {
        "size": F.col("size").cast("string"),
        "duration": text.format_duration("duration"),
        "import_time": format_time("import_time"),
    }
    return media.withColumns(formatted_columns).select(*schemas.INVENTORY.names)


def typed_log(log: DataFrame) -> DataFrame:
    """Add each log row's parsed timestamp, message kind and, for no-media messages, ad_id."""
    return log.withColumns(
        {
            "logged_at": parse_time("msg_time"),
            "kind": message_kind("message"),
            "ad_id": parse_no_media_ad_id("message"),
        }
    )


def format_log_as_text(messages: DataFrame) -> DataFrame:
    """Serialize typed messages to the log's all-string schema."""
    return messages.select(format_time("msg_time").alias("msg_time"), "message")


def get_latest_rows(inventory: DataFrame) -> DataFrame:
    """Return the row with the greatest import_time string per file name, breaking ties on the other columns in order.

    Spark keeps one row per file name in each task before the shuffle, so hot keys do not cause skew.
    """
    tiebreakers = [
        name for name in inventory.columns if name not in ("file_name", "import_time")
    ]
    sort_order = [F.desc_nulls_last("import_time"), *map(F.asc_nulls_last, tiebreakers)]
    row_number = F.row_number().over(
        Window.partitionBy("file_name").orderBy(*sort_order)
    )
    return (
        inventory.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def get_rows_to_upsert(latest: DataFrame, increment: DataFrame) -> DataFrame:
    """Return the rows of an inventory `increment` that are new to `latest` or supersede an existing row."""
    existing = latest.withColumn("is_new", F.lit(False))
    incoming = increment.withColumn("is_new", F.lit(True))
    return (
        get_latest_rows(existing.unionByName(incoming)).filter("is_new").drop("is_new")
    )


def profile_columns(table: DataFrame, table_name: str) -> DataFrame:
    """Count the rows, nulls, empty strings and bytes in each column of an all-string table."""
    profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("n_null"),
            F.count_if(F.col(name) == "").alias("n_empty"),
            F.zeroifnull(F.sum(F.octet_length(name))).alias("n_bytes"),
        )
        for ordinal, name in enumerate(table.columns, start=1)
    ]
    return table.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
