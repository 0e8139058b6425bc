"""Parquet tables with atomic overwrites, snapshot reads and exactly-once appends.

Overwriting a plain Parquet directory deletes the old data before the new data exists, and a retried append
duplicates rows. Each write therefore gets its own directory and becomes visible only once a commit marker references it:

    <table>/part=<name>/*.parquet
    <table>/_commits/<number>

Markers are numbered consecutively and only one writer can create each, which gives concurrent writes
a total order. Data is never renamed or deleted, so writes don't affect active readers.
"""

from __future__ import annotations

import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial, reduce
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adtrove.sources.locations import Location
from adtrove.sources.schemas import empty_dataframe, require_schema

logger = logging.getLogger(__name__)

# Part kinds: a full snapshot of the table, an append to earlier parts, or a link to external data.
FULL, ADDED, LINK = "full", "added", "link"

COMMITS, LINK_NOTE = "_commits", "_source"

# Each marker also lists the earlier parts in its page of the commit log, so loading a long history takes few reads.
COMMITS_PER_PAGE = 500

MAX_ATTEMPTS = 5

# Holds the 1-based index of the scanned part that each row came from.
PART_INDEX_COLUMN = "_place"

_PART_COLUMN = "part"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]*")

# By default, Parquet checks the row group size every 100 to 10,000 rows, which is too infrequent for video rows.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
}

Result = TypeVar("Result")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as Parquet to a new directory."""
    options = _LARGE_ROW_OPTIONS if "content" in df.columns else {}
    df.write.options(**options).partitionBy(*partition_by).parquet(path)


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been created."""


class ConcurrentWriteError(RuntimeError):
    """Raised when a write conflicts with a concurrent commit. Nothing was committed, so it is safe to retry."""


def retry_on_conflict(transaction: Callable[[], Result]) -> Result:
    """Run `transaction`, retrying on write conflicts for up to `MAX_ATTEMPTS` attempts in total."""
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return transaction()
        except ConcurrentWriteError as error:
            logger.info("%s; trying again", error)
    return transaction()


class Part(NamedTuple):
    """A single write, started when the table had `number` commits. The optional label is its idempotency key."""

    number: str
    kind: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)

    @property
    def folder(self) -> str:
        return f"{_PART_COLUMN}={self.name}"

    @property
    def replaces(self) -> bool:
        return self.kind in (FULL, LINK)


class StoredTable:
    """A table made of immutable parts. Unless it is `required`, it reads as empty before its first commit.

    Labeled writes are idempotent: a write is skipped if its label has already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        required: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.required = required
        self._seen: list[Part] = []

    def parts(self) -> list[Part]:
        """Return all committed parts, oldest first. Only markers not yet cached by this instance are looked up."""
        parts, step = list(self._seen), 1
        while self._marker(len(parts) + step - 1).exists():
            step *= 2
        search_range = range(len(parts) + step // 2, len(parts) + step - 1)
        n_parts = search_range.start + bisect_left(
            search_range, True, key=lambda number: not self._marker(number).exists()
        )
        while len(parts) < n_parts:
            page_start = len(parts) - len(parts) % COMMITS_PER_PAGE
            page = self._marker(
                min(page_start + COMMITS_PER_PAGE, n_parts) - 1
            ).read_note()
            parts[page_start:] = [Part(*name.split(".")) for name in page.split("\n")]
        self._seen = parts
        return list(parts)

    def live_parts(self) -> list[Part]:
        """Return the parts of the current snapshot: the last overwrite and all changes committed since it started."""
        parts = self.parts()
        if self.required and not parts:
            self.require()
        return _get_live_parts(parts)

    def labels(self) -> set[str]:
        return {part.label for part in self.parts()}

    def exists(self) -> bool:
        return bool(self._seen) or self._marker(0).exists()

    def require(self) -> None:
        if not self.exists():
            raise MissingTableError(f"{self.path} has not been set up")

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes don't affect the result."""
        return self.read_part(*self.live_parts())

    def read_part(self, *parts: Part) -> DataFrame:
        """Read the rows of the given parts."""
        return self._scan(parts).drop(PART_INDEX_COLUMN)

    def create(self) -> None:
        """Create an empty table if it doesn't already exist."""
        if not self.exists():
            with suppress(ConcurrentWriteError):
                self.replace(empty_dataframe(self.spark, self.schema), based_on=[])

    def append(
        self,
        df: DataFrame,
        label: str = "",
        based_on: list[Part] | None = None,
        is_affected: Callable[[list[Part]], bool] = lambda new_parts: True,
    ) -> Part:
        """Append `df`. If it depends on the table's contents, pass the `parts()` from that read as `based_on`.

        Any newer commits then raise `ConcurrentWriteError`, unless `is_affected` returns False for them.
        """
        return self._commit(
            ADDED, label, partial(self._save, df), based_on, is_affected
        )

    def replace(
        self, df: DataFrame, label: str = "", based_on: list[Part] | None = None
    ) -> None:
        """Atomically overwrite the table with `df`. Readers see the old data until the commit succeeds."""
        self._commit(FULL, label, partial(self._save, df), based_on)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], label: str = ""
    ) -> None:
        """Overwrite the table with `transform` applied to its current rows. Fails on a concurrent write."""

        def write_part(folder: str) -> None:
            self._save(transform(self.read()), folder)

        self._commit(FULL, label, write_part, self.parts(), self._disturb_a_rewrite)

    def compact(
        self, max_parts: int = 1, fold: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the live parts into one if there are more than `max_parts`. Skipped on a write conflict."""
        if len(self.live_parts()) > max_parts:
            with suppress(ConcurrentWriteError):
                self.rewrite(fold)

    def link(self, source_path: str) -> None:
        """Point the table at the Parquet data in `source_path` without copying it. The source is never modified."""
        qualified_path = Location(self.spark, source_path).qualified()
        self._commit(
            LINK,
            "",
            lambda folder: Location(self.spark, f"{folder}/{LINK_NOTE}").create(
                qualified_path
            ),
        )

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded parts and failed writes, for a retention policy to expire."""
        parts = self.parts()
        if not any(part.replaces for part in parts):
            return []
        base_index = _find_last_replacement_index(parts)
        names = Location(self.spark, self.path).names()
        written_parts = {
            Part(*name.split("=")[1].split("."))
            for name in names
            if name.startswith(f"{_PART_COLUMN}=")
        }
        # A write that started after the last overwrite may still be in progress.
        return [
            self._folder(part)
            for part in sorted(written_parts - set(_get_live_parts(parts)))
            if int(part.number) <= base_index
        ]

    def _disturb_a_rewrite(self, new_parts: list[Part]) -> bool:
        return True

    def _folder(self, part: Part) -> str:
        return f"{self.path}/{part.folder}"

    def _marker(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/{COMMITS}/{number:010d}")

    def _scan(
        self,
        parts: Sequence[Part],
        predicate: Callable[[Part], bool] = lambda part: True,
    ) -> DataFrame:
        """Read the parts matching `predicate`, with each part's position in `parts` as `PART_INDEX_COLUMN`."""
        scans = []
        for part_index, part in enumerate(parts, start=1):
            if part.kind == LINK and predicate(part):
                source_path = Location(
                    self.spark, f"{self._folder(part)}/{LINK_NOTE}"
                ).read_note()
                scans.append(
                    self.spark.read.schema(self.schema)
                    .parquet(source_path)
                    .withColumn(PART_INDEX_COLUMN, F.lit(part_index))
                )
        if folders := [
            self._folder(part)
            for part in parts
            if part.kind != LINK and predicate(part)
        ]:
            reader = self.spark.read.schema(
                StructType([*self.schema, StructField(_PART_COLUMN, StringType())])
            )
            part_index = F.array_position(
                F.split(F.lit(" ".join(part.name for part in parts)), " "),
                F.col(_PART_COLUMN),
            )
            scans.append(
                reader.option("basePath", self.path)
                .parquet(*folders)
                .withColumn(PART_INDEX_COLUMN, part_index)
            )
        scans = scans or [
            empty_dataframe(self.spark, self.schema).withColumn(
                PART_INDEX_COLUMN, F.lit(0)
            )
        ]
        return reduce(
            DataFrame.union,
            (scan.select(*self.schema.names, PART_INDEX_COLUMN) for scan in scans),
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        write_parquet(require_schema(df, self.schema), folder, self.partition_by)

    def _commit(
        self,
        kind: str,
        label: str,
        write_part: Callable[[str], None],
        based_on: list[Part] | None = None,
        is_affected: Callable[[list[Part]], bool] = lambda new_parts: True,
    ) -> Part:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label has only letters, digits, '_' and '-': {label!r}"
            )
        part = None
        while True:
            parts = self.parts()
            if label and (
                existing_part := next(
                    (committed for committed in parts if committed.label == label), None
                )
            ):
                logger.info("%s already has the write %s", self.path, label)
                return existing_part
            if based_on is not None:
                if len(parts) > len(based_on) and is_affected(parts[len(based_on) :]):
                    raise ConcurrentWriteError(f"{self.path} changed during this write")
                based_on = parts
            # A directory that predates an overwrite counts as unused and may be deleted at any time, so write a new one.
            if part is None or any(
                new_part.replaces for new_part in parts[int(part.number) :]
            ):
                part = Part(f"{len(parts):010d}", kind, label, uuid.uuid4().hex[:12])
                write_part(self._folder(part))
            page = [*parts[len(parts) - len(parts) % COMMITS_PER_PAGE :], part]
            with suppress(FileExistsError):
                self._marker(len(parts)).create("\n".join(entry.name for entry in page))
                self._seen = [*parts, part]
                logger.info("committed %s", self._folder(part))
                return part


def _find_last_replacement_index(parts: list[Part]) -> int:
    return max((index for index, part in enumerate(parts) if part.replaces), default=0)


def _get_live_parts(parts: list[Part]) -> list[Part]:
    base_index = _find_last_replacement_index(parts)
    concurrent_parts = (
        parts[int(parts[base_index].number) : base_index] if parts else []
    )
    return (
        parts[base_index : base_index + 1] + concurrent_parts + parts[base_index + 1 :]
    )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row for each key. The table is compacted once it exceeds `MAX_PARTS` live parts.
    """

    MAX_PARTS = 16

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        super().__init__(spark, path, schema)
        self.key = key

    def read(self) -> DataFrame:
        parts = self.live_parts()
        df = self._scan(parts)
        if len(parts) > 1:
            values = F.struct(*(name for name in self.schema.names if name != self.key))
            df = (
                df.groupBy(self.key)
                .agg(F.max_by(values, PART_INDEX_COLUMN).alias("row"))
                .select(self.key, "row.*")
            )
        return df.select(*self.schema.names)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Insert or update the rows of `df`, which must have unique keys."""
        self.append(df, label)
        self.compact(self.MAX_PARTS)


class QueueTable(StoredTable):
    """The ad queue, where new entries and acknowledgements are small delta parts that are merged on read.

    The daily refresh compacts the deltas. As a fallback, so does any change that exceeds `MAX_PARTS` live parts.
    Deltas committed during a refresh don't conflict with it: they stay live and are applied on top of its result.
    """

    MAX_PARTS = 256
    MERGED, REMOVED = "merged", "removed"

    def read(self) -> DataFrame:
        parts = self.live_parts()
        df = self._scan(parts, lambda part: part.kind != self.REMOVED)
        if any(part.kind == self.REMOVED for part in parts):
            # Both sides are plain scans, so Spark can broadcast based on actual size or else handle ad_id skew itself.
            tombstones = self._scan(
                parts, lambda part: part.kind == self.REMOVED
            ).select("ad_id", PART_INDEX_COLUMN)
            is_removed = (F.col("ad_id") == F.col("removed")) & (
                F.col(PART_INDEX_COLUMN) < F.col("at")
            )
            df = df.join(tombstones.toDF("removed", "at"), is_removed, "left_anti")
        if any(part.kind == self.MERGED for part in parts):
            df = df.groupBy("page_id", "ad_id").agg(F.max("date").alias("date"))
        return df.select(*self.schema.names)

    def merge(self, entries: DataFrame, based_on: list[Part] | None = None) -> None:
        """Merge `entries` into the queue, keeping one row per (page_id, ad_id) with its maximum date."""
        self._commit(self.MERGED, "", partial(self._save, entries), based_on)
        self.compact(self.MAX_PARTS)

    def remove(self, ads: DataFrame, label: str = "") -> None:
        """Delete all rows whose ad_id appears in `ads`."""
        tombstones = empty_dataframe(self.spark, self.schema).unionByName(
            ads.select("ad_id"), allowMissingColumns=True
        )
        self._commit(self.REMOVED, label, partial(self._save, tombstones))
        self.compact(self.MAX_PARTS)

    def _disturb_a_rewrite(self, new_parts: list[Part]) -> bool:
        return any(part.kind not in (self.MERGED, self.REMOVED) for part in new_parts)
