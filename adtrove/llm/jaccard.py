"""An exact self-join of documents on the Jaccard similarity of their word shingles.

It is the size-aware join of Deng, Tao and Li (2018), on the prefixes of the sets. With shingles ordered from
rare to frequent, two similar sets must share one among their first few, and two among one more than that.
A *light* set lists every two-shingle subset of its prefix: many keys, but each is very selective. A *heavy* set
would have too many subsets, and scans the inverted lists of its single shingles. The size that divides them is
the one with the least estimated cost.

Three steps keep copies and unique texts from making this expensive, and none of them loses a link:

- Equal sets are joined as one.
- A set with too many shingles that no other has can't have a partner, and leaves before any list is built.
- For components, a list's members are first compared with two of them. Only members that this leaves in
  different components are compared further, so a large group of near copies costs about its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.llm.documents import (
    document_key,
    limit_arrow_batch_size,
    to_keyed_rows,
    settle,
    sanitized_text,
)
from adtrove.llm.shingles import shingle_sets
from adtrove.llm.words import bounded_slices
from adtrove.operators.components import component_labels
from adtrove.operators.skew import join_lookup, join_small_lookup

# Shuffling an entry of a list costs about as much as meeting this many others in it.
ENTRY_COST = 4
# The members of a long list that one task compares others with, and the links that one task contracts.
TILE_ENTRIES = 500
TASK_LINKS = 2_000_000
# A set of so many shingles weighs as much as an ordinary row.
SHINGLES_PER_ROW = 25


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents link when 100 * shared shingles >= min_percent * the shingles of either."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        # Above a half, different sets that link share at least the two shingles of a subset.
        if self.shingle_words < 1 or not 50 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent above 50 and at most 100"
            )

    def slack(self, size: Column) -> Column:
        """The most shingles of a set that a partner can lack."""
        return F.floor(size * (100 - self.min_percent) / 100)

    def is_reached(self, n_shared: Column, size: Column, other_size: Column) -> Column:
        return (
            n_shared.cast("bigint") * 100
            >= (size + other_size - n_shared) * self.min_percent
        )


class JaccardJoin:
    """The join of `documents` with themselves. Making it builds the lists, which its methods then share.

    Words lie between ASCII white space. A null text or one without words has no shingles and links with nothing.
    Repeated rows and rows that share an id or have none each get their own result row. Sets up to `boundary`
    shingles are light; the result doesn't depend on it.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        boundary: int | None = None,
    ):
        self.similarity = similarity
        texts = limit_arrow_batch_size(documents).select(
            document_key(), sanitized_text()
        )
        summaries = _build_set_summaries(texts, similarity)
        self._members = settle(summaries.select("document", "fingerprint", "size"))
        self._hopeful = settle(_filter_candidate_sets(summaries, similarity))

        needed = join_small_lookup(
            texts, self._hopeful.select("document", "set_id"), ["document"], "inner"
        )
        sets = needed.select("set_id", "text").mapInArrow(
            partial(_compute_shingle_sets, similarity.shingle_words),
            "set_id bigint, shingles array<bigint>",
        )
        self._sets = settle(sets.dropDuplicates(["set_id"]))
        prefixes = settle(_build_prefixes(self._sets, similarity))
        self.boundary = (
            _choose_size_boundary(prefixes) if boundary is None else boundary
        )
        self._entries = settle(
            _build_index_entries(prefixes, similarity, self.boundary)
        )

    def components(self) -> DataFrame:
        """For each row: document, n_shingles, and as `leader` the earliest document that links lead to."""
        links = settle(
            self._verified(_pairs_with_pivots(self._entries, self.similarity))
        )
        grouped = self._entries.join(_label_components(links), "set_id", "left")
        grouped = settle(grouped.withColumn("group", F.coalesce("group", "set_id")))
        links = links.union(
            settle(self._verified(_pairs_across_groups(grouped, self.similarity)))
        )

        linked = settle(self._hopeful.join(_label_components(links), "set_id"))
        leaders = linked.groupBy("group").agg(F.min("document").alias("leader"))
        return self._led_by(
            join_lookup(linked, leaders, ["group"], "inner").select(
                "fingerprint", "leader"
            )
        )

    def memberships(self) -> DataFrame:
        """For each row: document, n_shingles, and as `leader` the earliest document with the very same set."""
        return self._led_by(
            self._hopeful.select("fingerprint", F.col("document").alias("leader"))
        )

    def links(self) -> DataFrame:
        """Every link between different sets: the doc_ids of their leaders in `memberships`, and the similarity."""
        pairs = _pairs_across_groups(
            self._entries.withColumn("group", F.col("set_id")), self.similarity
        )
        links = self._verified(pairs)
        for end in ("a", "b"):
            links = links.join(
                self._hopeful.selectExpr(
                    f"set_id AS {end}", f"document AS document_{end}"
                ),
                end,
            )
        # Two lists can name a pair in opposite orders.
        ends = F.sort_array(F.array("document_a", "document_b")).alias("ends")
        ordered = links.select(ends, "jaccard").distinct()
        return ordered.selectExpr(
            "ends[0].doc_id AS doc_id", "ends[1].doc_id AS other_id", "jaccard"
        )

    def _led_by(self, leaders: DataFrame) -> DataFrame:
        """The members with the given leader of their set, or else its first copy, or else themselves."""
        copies = self._members.filter("size > 0").groupBy("fingerprint")
        copies = copies.agg(
            F.min("document").alias("leader"), F.count("*").alias("n_rows")
        ).filter("n_rows > 1")
        leaders = (
            leaders.union(copies.drop("n_rows"))
            .groupBy("fingerprint")
            .agg(F.min("leader").alias("leader"))
        )
        return join_small_lookup(self._members, leaders, ["fingerprint"]).select(
            "document",
            F.col("size").alias("n_shingles"),
            F.coalesce("leader", "document").alias("leader"),
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs of a, size_a and b whose whole sets link, with their jaccard."""
        ours = self._sets.toDF("a", "ours")
        theirs = self._sets.toDF("b", "theirs")
        halves = join_lookup(
            settle(pairs),
            ours,
            ["a"],
            "inner",
            weight=1 + F.col("size_a") / SHINGLES_PER_ROW,
        )
        # As a generator, so that the intersection isn't computed once more for the filter.
        n_shared = F.explode(
            F.array(F.size(F.array_intersect("ours", "theirs")))
        ).alias("n_shared")
        counted = halves.join(theirs, "b").select(
            "a", "b", "size_a", F.size("theirs").alias("size_b"), n_shared
        )
        n_shared = F.col("n_shared")
        size_a = F.col("size_a")
        size_b = F.col("size_b")
        linked = counted.filter(self.similarity.is_reached(n_shared, size_a, size_b))
        return linked.select(
            "a", "b", (n_shared / (size_a + size_b - n_shared)).alias("jaccard")
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The earliest row of each component of `JaccardJoin`, unchanged. Of repeated rows, one stays."""
    rows = (
        JaccardJoin(documents, similarity)
        .components()
        .groupBy("document", "leader")
        .count()
    )
    unusual = settle(rows.filter("document != leader OR count > 1"))
    kept = join_small_lookup(
        to_keyed_rows(documents), unusual.select("document"), ["document"], "left_anti"
    )
    repeated = unusual.filter("document = leader").select("document")
    if not repeated.isEmpty():
        copies = join_small_lookup(
            to_keyed_rows(documents), repeated, ["document"], "left_semi"
        )
        kept = kept.union(copies.groupBy("document").agg(F.first("row").alias("row")))
    return kept.select("row.*")


def _build_set_summaries(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each row: a unique number, its set's size and fingerprint, and its shingles in the lowest range of hashes.

    The range is somewhat wider than the slack, so it holds enough of a unique text's shingles to prove it unique.
    """
    share = (100 - similarity.min_percent) / 100 + 0.125
    schema = f"document {texts.schema['document'].dataType.simpleString()}, size bigint, fingerprint binary"
    summarise = partial(
        _summarise_batches, similarity.shingle_words, int((share - 0.5) * 2**64)
    )
    summaries = texts.mapInArrow(summarise, f"{schema}, lowest array<bigint>")
    return settle(summaries.withColumn("number", F.monotonically_increasing_id()))


def _summarise_batches(
    n_words: int, cutoff: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_slices(batch["text"]):
            sets = list(shingle_sets(batch["text"][rows], n_words))
            yield pa.record_batch(
                {
                    "document": batch["document"][rows],
                    "size": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "lowest": pa.array(
                        [shingles[shingles < cutoff] for shingles in sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )


def _compute_shingle_sets(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_slices(batch["text"]):
            sets = pa.array(
                list(shingle_sets(batch["text"][rows], n_words)), pa.list_(pa.int64())
            )
            yield pa.record_batch({"set_id": batch["set_id"][rows], "shingles": sets})


def _filter_candidate_sets(
    summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """set_id, fingerprint and first document of each distinct set whose private shingles don't rule out a link."""
    sets = (
        summaries.filter("size > 1")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("number").alias("set_id"),
            F.min("document").alias("document"),
            F.first("lowest").alias("lowest"),
        )
    )
    holders = sets.select("set_id", F.explode("lowest").alias("shingle")).groupBy(
        "shingle"
    )
    holders = holders.agg(F.min("set_id").alias("set_id"), F.count("*").alias("n_sets"))
    private = (
        holders.filter("n_sets = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("n_private"))
    )
    hopeful = sets.join(private, "set_id", "left").filter(
        F.zeroifnull("n_private") <= similarity.slack(F.col("size"))
    )
    return hopeful.select("set_id", "fingerprint", "document")


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Each set's first slack + 2 shingles from the rarest on, with their n_sets. Private ones are only counted."""
    size = F.size("shingles").cast("bigint").alias("size")
    postings = sets.select("set_id", size, F.explode("shingles").alias("shingle"))
    frequencies = settle(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    shared = join_lookup(postings, frequencies, ["shingle"], "inner").repartition(
        "set_id"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n_sets", "shingle")))
    ordered = shared.groupBy("set_id", "size").agg(rarest_first.alias("shared"))
    n_private = F.col("size") - F.size("shared")
    length = (similarity.slack(F.col("size")) + 2 - n_private).cast("int")
    return ordered.filter(length >= 2).select(
        "set_id",
        "size",
        n_private.alias("n_private"),
        F.slice("shared", 1, length).alias("prefix"),
    )


def _choose_size_boundary(prefixes: DataFrame) -> int:
    """The size up to which subsets cost less in all than inverted lists. Sizes are judged in steps of a tenth.

    A subset's list is at most as long as that of its rarer shingle. How much shorter it is, is measured on each
    set's first subset: hardly at all among near copies, and very much among texts that share stock phrases.
    """

    def total(numbers: Column) -> Column:
        return F.sum(
            F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)
        )

    n_singles = F.size("prefix") - 1
    met_singly = F.transform(
        F.slice("prefix", 1, n_singles), lambda shingle: shingle["n_sets"] - 1
    )
    met_in_subsets = F.transform(
        "prefix", lambda shingle, place: (shingle["n_sets"] - 1) * (n_singles - place)
    )
    step = F.floor(F.log(1.1, "size")).alias("step")
    by_subset = prefixes.groupBy(
        step, F.expr("prefix[0].shingle AS first"), F.expr("prefix[1].shingle")
    ).agg(
        F.max("size").alias("size"),
        F.count("*").cast("double").alias("n_sets"),
        F.sum(ENTRY_COST / 2 * n_singles * (n_singles - 1)).alias("more_entries"),
        total(met_singly).alias("met_singly"),
        total(met_in_subsets).alias("met_in_subsets"),
    )
    meetings = F.sum(F.col("n_sets") * (F.col("n_sets") - 1))
    sums = [
        F.sum(name).alias(name)
        for name in ("n_sets", "more_entries", "met_singly", "met_in_subsets")
    ]
    by_shingle = by_subset.groupBy("step", "first").agg(
        meetings.alias("on_both"), F.max("size").alias("size"), *sums
    )
    overlap = F.coalesce(F.try_divide(F.sum("on_both"), meetings), F.lit(1.0))
    saving = (
        F.sum("met_singly") - overlap * F.sum("met_in_subsets") - F.sum("more_entries")
    )
    steps = sorted(
        by_shingle.groupBy("step")
        .agg(F.max("size").alias("size"), saving.alias("saving"))
        .collect()
    )
    return max(
        [
            (0, 0),
            *zip(
                accumulate(step.saving for step in steps), (step.size for step in steps)
            ),
        ]
    )[1]


def _build_index_entries(
    prefixes: DataFrame, similarity: SimilarityConfig, boundary: int
) -> DataFrame:
    """A row for each set under each of its keys.

    Two sets are compared under the first key that they share. If that is this one, they share at most `rest`
    shingles. If they agree in `before`, the nearest earlier shingle outside the key, it isn't this one.
    """

    def shingle(place: Column) -> Column:
        return F.get("prefix", place)["shingle"]

    def entries(
        rows: DataFrame, key: Column, n_passed: Column, before: Column
    ) -> DataFrame:
        rest = F.col("size") - F.col("n_private") - n_passed
        return rows.select(
            key.alias("key"),
            "set_id",
            "size",
            rest.alias("rest"),
            shingle(before).alias("before"),
        )

    first = F.col("first")
    second = F.col("second")
    last = F.size("prefix") - 1
    places = prefixes.withColumn("first", F.explode(F.sequence(F.lit(0), last - 1)))
    # The largest light sets can link with heavy ones, which have to find them in the lists.
    heavy = places.filter(
        F.col("size") * 100 >= (boundary + 1) * similarity.min_percent
    )
    light = places.filter(F.col("size") <= boundary).withColumn(
        "second", F.explode(F.sequence(first + 1, last))
    )
    subset = F.xxhash64(shingle(first), shingle(second))
    nearest = F.when(second > first + 1, second).otherwise(first)
    return entries(heavy, shingle(first), first, first - 1).union(
        entries(light, subset, second - 1, nearest - 1)
    )


def _entry_struct() -> Column:
    return F.struct("set_id", "size", "rest", "before")


def _filter_candidate_pairs(
    meetings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """From entries that each met the entry `other`, the distinct pairs that may link."""
    other = F.col("other")
    may_link = similarity.is_reached(
        F.least("rest", other["rest"]), F.col("size"), other["size"]
    )
    met_before = (F.col("before") == other["before"]).eqNullSafe(True)
    pairs = meetings.filter(
        may_link & ~met_before & (F.col("set_id") != other["set_id"])
    )
    return pairs.selectExpr(
        "other.set_id AS a", "other.size AS size_a", "set_id AS b"
    ).distinct()


def _pairs_with_pivots(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Each entry with two of its list: the one with the fewest rarer shingles, and one chosen by hash."""
    draw = F.xxhash64("set_id")
    pivots = F.array(
        F.min_by(_entry_struct(), F.struct(F.col("size") - F.col("rest"), draw)),
        F.min_by(_entry_struct(), draw),
    )
    lists = (
        entries.groupBy("key")
        .agg(F.count("*").alias("length"), pivots.alias("pivots"))
        .filter("length > 1")
    )
    needed = F.slice(
        F.array_distinct("pivots"), 1, F.when(F.col("length") > 2, 2).otherwise(1)
    )
    pivots = settle(lists.select("key", F.explode(needed).alias("other")))
    return _filter_candidate_pairs(
        join_lookup(entries, pivots, ["key"], "inner"), similarity
    )


def _pairs_across_groups(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """The candidates among entries of different groups. A list's largest group is scanned but doesn't scan."""
    groups = entries.groupBy("key", "group").count()
    lists = groups.groupBy("key").agg(
        F.count("*").alias("n_groups"),
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.ceil(F.sum("count") / TILE_ENTRIES).alias("n_tiles"),
    )
    mixed = settle(lists.filter("n_groups > 1").drop("n_groups"))
    members = settle(join_lookup(entries, mixed, ["key"], "inner"))
    scanned = members.withColumn("tile", F.pmod(F.xxhash64("set_id"), "n_tiles"))
    scanning = members.filter("group != largest").select(
        "key",
        F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile"),
        _entry_struct().alias("other"),
        F.col("group").alias("other_group"),
    )
    meetings = scanned.join(scanning, ["key", "tile"]).filter(
        "group = largest OR group < other_group"
    )
    return _filter_candidate_pairs(meetings, similarity)


def _label_components(links: DataFrame) -> DataFrame:
    """Each linked set_id with a `group` that is equal for connected sets."""
    edges = links.select("a", "b").coalesce(links.count() // TASK_LINKS + 1)
    return component_labels(edges).toDF("set_id", "group")
