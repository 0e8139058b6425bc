"""Detect benchmark contamination in training documents using only DataFrame functions.

Benchmark items are much shorter than documents, so Jaccard similarity is tiny even when a document contains a
whole item. The metric used instead is containment: the fraction of the item's shingles found in the document.
As in LSH Ensemble (Zhu et al., 2016), documents are partitioned by size. Each partition's upper size bound
converts the containment threshold into the number of MinHash values to compare in that partition.

Signatures are bottom-k sketches: the k smallest values of a single hash function. A document's shingles are
hashed and sorted map-side. Only documents whose signature overlaps an item's are scanned a second time, and
those candidate pairs are verified by counting shared shingles exactly, comparing text rather than hashes.

Boilerplate such as "which of the following is" appears in thousands of items and across the web. These
template shingles are ranked last in an item's signature to avoid an explosion of candidate pairs.

Items shorter than one shingle need no signature. They are matched exactly against shingles of the same length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.llm.arrays import evaluate_once
from adtrove.llm.documents import (
    document_key,
    to_keyed_rows,
    settle,
    sanitized_text,
    extract_words,
)
from adtrove.operators.skew import join_lookup, join_small_lookup, prefilter

# Ratio between the upper size bounds of consecutive partitions.
PARTITION_RATIO = 1.25

# Shingles found in more than this many items count as template text. Affects performance only, not results.
TEMPLATE_ITEMS = 8


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Find (document, item) pairs where the document contains at least `min_percent` of the item's distinct shingles.

    Returns document, item_id, n_item_shingles, n_shared and containment. Words are lowercased runs of letters
    and digits, so matching ignores differences in punctuation and whitespace. In scripts without spaces, each
    character is a word. An item shorter than `shingle_words` is a single shingle that matches wherever its words
    appear consecutively, and an item with no words matches nothing. Duplicate rows are reported once. There are
    no false positives, and a pair exactly at the threshold is missed with probability at most `miss_probability`.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive and min_percent between 1 and 100"
        )
    shingles = _distinct_shingles(shingle_words, _join_words)
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    items = benchmark.select(item_key, sanitized_text()).distinct()
    n_words = F.size(extract_words(F.col("text"))).alias("n_words")
    items = items.select(
        "item",
        n_words,
        shingles.alias("shingles"),
        _sorted_shingle_hashes(shingle_words).alias("hashes"),
    )
    items = settle(
        items.withColumn(
            "n_needed", F.ceil(F.size("shingles") * F.lit(min_percent) / 100)
        )
    )
    short_items = items.filter(F.col("n_words").between(1, shingle_words - 1))
    items = items.filter(F.col("n_words") >= shingle_words).drop("n_words")

    texts = documents.select(document_key(), sanitized_text())
    item_signatures = settle(_build_item_signatures(items, miss_probability))
    matches = _verified(
        settle(_find_candidate_pairs(texts, item_signatures, shingle_words)),
        texts,
        items,
        shingles,
    )
    lengths = sorted(
        row.n_words for row in short_items.select("n_words").distinct().collect()
    )
    return (
        matches.unionByName(_find_exact_matches(texts, short_items, lengths))
        if lengths
        else matches
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the remaining rows unchanged."""
    contaminated = (
        find_contamination(documents, benchmark, **kwargs).select("document").distinct()
    )
    return join_small_lookup(
        to_keyed_rows(documents), contaminated, ["document"], "left_anti"
    ).select("row.*")


def _distinct_shingles(n_words: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to the words of each shingle in the `text` column and return the distinct results."""

    def build_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - n_words, F.lit(0)))
        shingles = F.transform(
            starts,
            lambda start: combine(*(F.get(words, start + i) for i in range(n_words))),
        )
        return F.when(F.size(words) > 0, shingles).otherwise(F.array())

    return F.array_distinct(evaluate_once(extract_words(F.col("text")), build_shingles))


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _sorted_shingle_hashes(n_words: int) -> Column:
    return F.sort_array(_distinct_shingles(n_words, F.xxhash64))


def _find_exact_matches(
    texts: DataFrame, items: DataFrame, lengths: list[int]
) -> DataFrame:
    """Find documents that contain a single-shingle item. `lengths` lists the word counts of those items."""
    item_shingles = items.select("item.item_id", F.explode("shingles").alias("shingle"))
    shingles = F.concat(
        *(_distinct_shingles(length, _join_words) for length in lengths)
    )
    doc_shingles = texts.select("document", F.explode(shingles).alias("shingle"))
    doc_shingles = settle(
        prefilter(doc_shingles, item_shingles, ["shingle"]).distinct()
    )
    one = F.lit(1).cast("bigint")
    return join_lookup(doc_shingles, item_shingles, ["shingle"], "inner").select(
        "document",
        "item_id",
        one.alias("n_item_shingles"),
        one.alias("n_shared"),
        F.lit(1.0).alias("containment"),
    )


def _build_item_signatures(items: DataFrame, miss_probability: float) -> DataFrame:
    """Return one row per item and signature hash, with the `depth` to which document signatures are probed.

    If an item shares n non-template shingles with a document of at most u shingles, the probability that none
    is among the document's k smallest hashes is at most (1 - k / u) ^ n. Solving for k / u gives the depth. All
    template shingles are assumed to be shared, which lowers n. The item's signature omits only n_needed - 1
    hashes, so it is guaranteed to contain the first shared hash (prefix filtering).
    """
    signature_length = (F.size("shingles") - F.col("n_needed") + 1).cast("int")
    item_hashes = items.select(
        "item",
        "n_needed",
        signature_length.alias("length"),
        F.explode("hashes").alias("hash"),
    )
    templates = (
        item_hashes.groupBy("hash")
        .agg(F.count("*").alias("n_items"))
        .filter(F.col("n_items") > TEMPLATE_ITEMS)
    )
    ranked_hashes = F.sort_array(
        F.collect_list(F.struct(F.zeroifnull("n_items"), "hash"))
    )["hash"]
    min_non_template = F.greatest(F.col("n_needed") - F.count("n_items"), F.lit(1))
    return (
        join_small_lookup(item_hashes, templates, ["hash"])
        .groupBy("item", "n_needed", "length")
        .agg(
            ranked_hashes.alias("hashes"),
            (1 - F.pow(F.lit(miss_probability), 1 / min_non_template)).alias("depth"),
        )
        .select(
            "item",
            "depth",
            F.explode(F.slice("hashes", 1, F.col("length"))).alias("hash"),
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, item_signatures: DataFrame, n_words: int
) -> DataFrame:
    """Return (document, item) pairs whose signatures share a hash within the probe depth for their sizes."""
    max_depth = item_signatures.agg(F.max("depth")).first()[0] or 0.0
    size_partition = F.ceil(
        F.log(PARTITION_RATIO, F.greatest(F.size("hashes"), F.lit(1)))
    )
    doc_hashes = texts.select(
        "document", _sorted_shingle_hashes(n_words).alias("hashes")
    )
    doc_hashes = doc_hashes.withColumn(
        "upper_size", F.pow(F.lit(PARTITION_RATIO), size_partition)
    )
    signature = F.slice(
        "hashes", 1, F.ceil(F.col("upper_size") * max_depth).cast("int")
    )
    postings = doc_hashes.select(
        "document", "upper_size", F.posexplode(signature).alias("rank", "hash")
    )
    # Prefilter on the hashes alone, which can still be broadcast when the full signature rows are far too large.
    hits = join_lookup(
        settle(prefilter(postings, item_signatures, ["hash"])),
        item_signatures,
        ["hash"],
        "inner",
    )
    return (
        hits.filter("rank < ceil(upper_size * depth)")
        .select("document", "item")
        .distinct()
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, shingles: Column
) -> DataFrame:
    """Return the candidate pairs that share enough shingles. Cost per pair scales with item size, not document size."""
    item_shingle = F.explode("shingles").alias("shingle")
    candidate_docs = join_small_lookup(
        texts, candidates.select("document").distinct(), ["document"], "left_semi"
    )
    doc_shingles = candidate_docs.select(
        "document", F.explode(shingles).alias("shingle")
    )
    doc_shingles = settle(
        prefilter(doc_shingles, items.select(item_shingle), ["shingle"]).distinct()
    )

    # Prune documents that match too few shingles across the whole benchmark, such as only a common phrase.
    pairs = candidates.join(
        doc_shingles.groupBy("document").agg(F.count("*").alias("n_held")), "document"
    )
    pairs = join_small_lookup(pairs, items.drop("hashes"), ["item"], "inner").filter(
        "n_held >= n_needed"
    )
    n_item_shingles = F.size("shingles").cast("bigint").alias("n_item_shingles")
    containment = F.col("n_shared") / F.col("n_item_shingles")
    return (
        pairs.select("document", "item", "n_needed", n_item_shingles, item_shingle)
        .join(doc_shingles, ["document", "shingle"], "left_semi")
        .groupBy("document", "item", "n_needed", "n_item_shingles")
        .agg(F.count("*").alias("n_shared"))
        .filter("n_shared >= n_needed")
        .select(
            "document",
            "item.item_id",
            "n_item_shingles",
            "n_shared",
            containment.alias("containment"),
        )
    )
