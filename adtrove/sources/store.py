"""The store: a root directory containing every table that the jobs maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtrove.sources import schemas
from adtrove.sources.tables import KeyedTable, QueueTable, StoredTable


class Store:
    """Provides access to the tables under `root`. Constructing a `Store` performs no I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

        # Core tables: all known ads, ads waiting for a visit, one row per collected file, and the collector log.
        self.catalog = self._table("ad_catalog", schemas.CATALOG, required=True)
        self.queue = QueueTable(
            spark, f"{self.root}/ad_queue", schemas.QUEUE, required=True
        )
        self.inventory = self._table(
            "media_inventory", schemas.INVENTORY, required=True
        )
        self.log = self._table("collect_log", schemas.LOG, required=True)

        # The outcome of every ingested visit.
        self.journal = self._table("visit_journal", schemas.JOURNAL)

        # Work assigned to the fetchers, and the page snapshots they returned as individual files.
        self.batches = self._table("batches", schemas.BATCHES, partition_by=["batch"])
        self.work_lists = self._table(
            "work_lists", schemas.WORK_LISTS, partition_by=["worker"]
        )
        self.download_list = self._table("download_list", schemas.DOWNLOAD_LIST)
        self.snapshots = self._table("page_snapshots", schemas.SNAPSHOTS)

        # Download metadata, on its own and joined to the pages that reference it. Streaming queries write both
        # through Spark's file sink, which keeps its own commit log.
        self.measured_downloads_path = f"{self.root}/measured_downloads"
        self.matched_downloads_path = f"{self.root}/matched_downloads"

        # The content of ingested files, and the files whose content hasn't been delivered yet.
        self.assets = self._table(
            "assets", schemas.ASSETS, partition_by=["type", "month"]
        )
        self.waiting_assets = self._table("waiting_assets", schemas.CLAIMS)

        # Imported or restored files, and recorded files that have no intact copy left.
        self.files = self._table("stored_files", schemas.FILES)
        self.lost_files = self._table("lost_files", schemas.LOST_FILES)

        # Content-addressed storage, its path-to-checksum manifest, and the index of a file tree.
        self.contents = self._table("contents", schemas.CONTENTS)
        self.manifest = self._keyed("content_manifest", schemas.MANIFEST, "path")
        self.file_listing = self._table("file_listing", schemas.FILE_LISTING)

        # Cleaned inventory and log tables, each followed by its quarantine table if it has one.
        self.typed_inventory = self._table("typed_inventory", schemas.TYPED_INVENTORY)
        self.faulty_inventory = self._table(
            "quarantine/faulty_inventory", schemas.INVALID_INVENTORY
        )
        self.latest_media = self._keyed("latest_media", schemas.INVENTORY, "file_name")
        self.unnamed_media = self._table("quarantine/unnamed_media", schemas.INVENTORY)
        self.hourly_log_counts = self._keyed(
            "hourly_log_counts", schemas.HOURLY_LOG_COUNTS, "hour_start"
        )
        self.untimed_log = self._table("quarantine/untimed_log", schemas.LOG)
        self.typed_log = self._table("typed_log", schemas.TYPED_LOG)

        # Summaries and models.
        self.content_registry = self._keyed(
            "content_registry", schemas.CONTENT_REGISTRY, "checksum"
        )
        self.monthly_sketches = self._table(
            "monthly_sketches", schemas.MONTHLY_SKETCHES
        )
        self.collected_filter = self._table(
            "collected_filter", schemas.BLOOM_FILTER, required=True
        )
        self.no_media_model = self._table(
            "no_media_model", schemas.NO_MEDIA_MODEL, required=True
        )

    def tables(self) -> list[StoredTable]:
        return [
            table for table in vars(self).values() if isinstance(table, StoredTable)
        ]

    def all_files(self) -> DataFrame:
        """Return the union of stored files and assets, in the schema that the file audits expect."""
        if not self.assets.exists():
            self.files.require()
        return self.files.read().union(self.assets.read().select(*schemas.FILES.names))

    def read(self, name: str) -> DataFrame:
        """Read the input table `name` from the store."""
        if name == "stored_files":
            return self.all_files()
        return (
            self.queue
            if name == "ad_queue"
            else self._table(name, schemas.INPUTS[name], required=True)
        ).read()

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is kept alongside the tables it tracks."""
        return f"{self.root}/streams/{stream_name}"

    def _table(self, name: str, schema: StructType, **options) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", schema, **options)

    def _keyed(self, name: str, schema: StructType, key: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key)
