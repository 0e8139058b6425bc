"""Jobs that ingest the pages and downloads captured by collectors.

An ingestion updates three tables and can fail between any two writes. The store's journal therefore acts
as a write-ahead log: visit outcomes are first appended to it in a single write, and the three updates are
derived from that entry, using its label as an idempotency key. The next ingestion applies only missing updates.

Multiple collectors may ingest into one store concurrently. Entries for different runs don't conflict.
If two entries share a run, one commits and the other is recomputed without the committed visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrove.operators import backlog, collection
from adtrove.operators.blobs import pair_video_audio
from adtrove.operators.conform import format_inventory_as_text, format_log_as_text
from adtrove.operators.skew import prefilter
from adtrove.operators.visits import VISIT_KEY, get_labelled_visits, processed
from adtrove.session import checkpoint
from adtrove.sources import schemas
from adtrove.sources.inputs import read_parquet
from adtrove.sources.store import Store
from adtrove.sources.tables import ADDED, Part, retry_on_conflict

# Maximum number of run ids to push down as a filter on the journal scan. Larger sets use a join.
MAX_PUSHED_RUNS = 1_000


class Ingestion:
    """An optional journal entry and the idempotent writes derived from it.

    `outcomes` holds the entry's visits. `duplicates_df` holds visits from the same input that were
    already in the journal.
    """

    def __init__(
        self, store: Store, entry: Part | None, duplicates_df: DataFrame | None = None
    ):
        self.store = store
        self.outcomes = (
            store.journal.read_part(entry) if entry else store.journal.read_part()
        )
        self._repeats = duplicates_df
        self._label = _label(entry) if entry else None

    @classmethod
    def finish_all(cls, store: Store) -> None:
        """Complete any interrupted ingestions. This is safe even if one of them is still running."""
        acknowledged_labels = store.queue.labels()
        for entry in store.journal.parts():
            if entry.kind == ADDED and _label(entry) not in acknowledged_labels:
                cls(store, entry).finish()

    @classmethod
    def begin(
        cls, store: Store, snapshots_df: DataFrame, downloads_df: DataFrame
    ) -> Ingestion:
        """Complete earlier ingestions, then append any new visits to the journal."""
        cls.finish_all(store)
        return retry_on_conflict(lambda: cls._enter(store, snapshots_df, downloads_df))

    @classmethod
    def _enter(
        cls, store: Store, snapshots_df: DataFrame, downloads_df: DataFrame
    ) -> Ingestion:
        journal = store.journal
        existing_df = None
        duplicates_df = None
        if entries := journal.parts():
            existing_df = _filter_journal_by_runs(journal.read(), snapshots_df)
            incoming_keys_df = snapshots_df.select(*VISIT_KEY).distinct()
            duplicates_df = existing_df.join(incoming_keys_df, VISIT_KEY, "left_semi")
            if incoming_keys_df.join(existing_df, VISIT_KEY, "left_anti").isEmpty():
                return cls(store, None, duplicates_df)
        entry = journal.append(
            collection.visit_outcomes(snapshots_df, downloads_df, existing_df),
            based_on=entries,
            is_affected=lambda new_parts: not _filter_journal_by_runs(
                journal.read_part(*new_parts), snapshots_df
            ).isEmpty(),
        )
        return cls(store, entry, duplicates_df)

    def processed_visits(self) -> DataFrame:
        """Return all processed visits in the input, including those already ingested."""
        return processed(
            self.outcomes
            if self._repeats is None
            else self.outcomes.unionByName(self._repeats)
        )

    def write_media(self) -> None:
        if self._label:
            self.store.inventory.append(
                format_inventory_as_text(collection.media_rows(self.outcomes)),
                self._label,
            )

    def write_messages(self) -> None:
        if self._label:
            self.store.log.append(
                format_log_as_text(collection.log_messages(self.outcomes)), self._label
            )

    def finish(self) -> None:
        """Update the inventory, log and queue. The queue is last, so no ad is dequeued before it is recorded."""
        if self._label:
            self.write_media()
            self.write_messages()
            self.store.queue.remove(
                backlog.distinct_ad_ids(processed(self.outcomes)), self._label
            )


def _label(entry: Part) -> str:
    return f"ingestion-{entry.attempt}"


def _filter_journal_by_runs(
    journal_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Filter the journal to the runs in `snapshots_df`. Predicate pushdown skips Parquet row groups with no match."""
    runs_df = snapshots_df.select("run_id").distinct()
    run_ids = [row.run_id for row in runs_df.take(MAX_PUSHED_RUNS + 1)]
    if len(run_ids) <= MAX_PUSHED_RUNS:
        return journal_df.filter(F.col("run_id").isin(run_ids))
    return prefilter(journal_df, runs_df, ["run_id"])


def begin_ingestion(store: Store, pages_path: str, blobs_path: str) -> Ingestion:
    """Read pages and downloads from Parquet and pass them to `Ingestion.begin`."""
    downloads_df = pair_video_audio(
        read_parquet(store.spark, blobs_path, schemas.BLOBS)
    )
    return Ingestion.begin(
        store, read_parquet(store.spark, pages_path, schemas.SNAPSHOTS), downloads_df
    )


def ingest(
    spark: SparkSession, store_root: str, pages_path: str, blobs_path: str
) -> DataFrame:
    """Record the media in captured pages, log throttled and no-media visits, and dequeue the processed ads.

    Previously ingested visits are skipped. Returns the media rows of the new visits.
    """
    store = Store(spark, store_root)
    store.queue.require()
    ingestion = begin_ingestion(store, pages_path, blobs_path)
    ingestion.finish()
    return collection.media_rows(ingestion.outcomes)


def acknowledge(spark: SparkSession, store_root: str, pages_path: str) -> DataFrame:
    """Dequeue the processed ads in captured pages without ingesting them, and return the queue.

    Queue rows are matched by ad id, regardless of which page they are queued under.
    """
    store = Store(spark, store_root)
    store.queue.require()
    store.queue.remove(
        backlog.distinct_ad_ids(
            processed(
                get_labelled_visits(read_parquet(spark, pages_path, schemas.SNAPSHOTS))
            )
        )
    )
    store.queue.compact()
    return store.queue.read()


def plan_downloads(
    spark: SparkSession, store_root: str, pages_path: str, blobs_path: str
) -> DataFrame:
    """Write the list of URLs still to download for captured pages, and return every required URL with its state."""
    store = Store(spark, store_root)
    snapshots_df = read_parquet(spark, pages_path, schemas.SNAPSHOTS)
    blobs_df = read_parquet(spark, blobs_path, schemas.BLOBS)
    plan_df = checkpoint(
        collection.download_plan(snapshots_df, blobs_df, store.inventory.read())
    )
    store.download_list.replace(
        plan_df.filter(F.col("state") == "to_download").drop("state")
    )
    return plan_df
