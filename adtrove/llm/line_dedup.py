"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Overlapping documents are found through shared line hashes. Each line points to the first document containing it,
called a partner. Each duplicate group thus forms a star graph instead of all pairs, so frequent lines need no cutoff.
A document is aligned with its partners by patience diff, starting with the one that shares its rarest line, which is
the strongest evidence of a common source. Most frequent lines are removed along with those blocks, and a partner is
only searched for blocks while some line pointing to it remains.

A line too short to be a block, such as "Home", may match by coincidence. It is hashed together with its neighbours to
make the key selective, so a menu or table only matches a document that contains it as a whole. An isolated short line
is removed only when coincidence is unlikely: it aligns around blocks shared with a partner, or it is boilerplate.

Only line hashes and lengths are shuffled and aligned. The texts are read a second time to apply the removals.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from adtrove.llm.documents import (
    document_key,
    limit_arrow_batch_size,
    to_keyed_rows,
    settle,
    sanitized_text,
    extract_words,
)
from adtrove.llm.patience import Aligner, align_around_anchors
from adtrove.operators.skew import join_lookup, join_small_lookup

# Long partners are aligned in pages of this many lines, so only the pages a document points to are shuffled to it.
PAGE_LINES = 64

# Minimum word count and document frequency for a short line to count as boilerplate.
BOILERPLATE_WORDS, BOILERPLATE_DOCUMENTS = 3, 5

_BATCH_LINES = 100_000


def remove_duplicate_blocks(
    documents: DataFrame, min_block_chars: int = 40
) -> DataFrame:
    """Return each input row as the struct `row`, with its deduplicated `text`, n_lines and n_removed_lines.

    Lines are split on \\n and compared exactly, by 64-bit hash. A block that appears in an earlier document is removed
    if its non-blank lines total at least `min_block_chars`. A shorter line is also removed if it aligns with the first
    document containing such a block, or is a later occurrence of boilerplate. Other short lines are treated as
    coincidental and kept. Earlier means a smaller doc_id; see `document_key` for tie-breaking. Duplicate rows count as
    one document and get the same text. Repeats within the first document containing them are kept. Null text stays null.
    """
    removals = _find_lines_to_remove(documents, min_block_chars)
    lines = F.split("row.text", "\n")
    removed = F.col("removed")
    remaining_text = F.array_join(F.filter(lines, lambda _, pos: ~removed[pos]), "\n")
    return join_small_lookup(to_keyed_rows(documents), removals, ["document"]).select(
        "row",
        F.when(removed.isNull(), F.col("row.text"))
        .otherwise(remaining_text)
        .alias("text"),
        F.zeroifnull(F.array_size(lines)).cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size(F.array_remove(removed, False)))
        .cast("bigint")
        .alias("n_removed_lines"),
    )


def deduplicate_lines(documents: DataFrame, min_block_chars: int = 40) -> DataFrame:
    """Remove duplicate blocks from `documents`, update n_chars if present, and drop rows that become blank."""
    cleaned = remove_duplicate_blocks(documents, min_block_chars)
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_removed_lines") == 0, F.col("row")).when(
        F.col("text").rlike(r"\S"), updated_row
    )
    # Avoid a filter, which would make Spark compute the deduplicated text twice.
    return cleaned.select(F.inline(F.array_compact(F.array(row))))


def _find_lines_to_remove(documents: DataFrame, min_block_chars: int) -> DataFrame:
    """Return each document that has lines to remove, with a per-line boolean mask as `removed`."""

    def is_boilerplate_candidate(line: Column) -> Column:
        return (F.length(line) < min_block_chars) & (
            F.size(extract_words(line)) >= BOILERPLATE_WORDS
        )

    outlines = documents.select(
        document_key(), F.split(sanitized_text(), "\n").alias("lines")
    ).select(
        "document",
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform(
            "lines", lambda line: F.when(line.rlike(r"\S"), F.length(line)).otherwise(0)
        ).alias("sizes"),
        F.transform("lines", is_boilerplate_candidate).alias("phrases"),
    )
    outlines = settle(limit_arrow_batch_size(outlines).dropDuplicates(["document"]))
    pairs = settle(_overlapping_pairs(outlines, min_block_chars))
    outlines = outlines.drop("phrases")

    page_hashes = F.slice("hashes", F.col("page_start") + 1, F.col("page_lines")).alias(
        "hashes"
    )
    partner_pages = join_lookup(
        pairs,
        outlines.select(F.col("document").alias("partner"), "hashes"),
        ["partner"],
        "inner",
    )
    partner_pages = partner_pages.select(
        "document", "rarity", "partner", "page_start", "pointers", page_hashes
    )
    partner_pages = partner_pages.unionByName(
        _find_shared_short_lines(outlines, pairs, min_block_chars)
    )
    sort_key = F.struct("rarity", "partner", "page_start").alias("turn")
    partner_pages = partner_pages.select("document", sort_key, "pointers", "hashes")

    # A document's own outline has a null `turn`, so it sorts first and its partner pages can be streamed after it.
    alignment_input = outlines.join(pairs, "document", "left_semi").unionByName(
        partner_pages, allowMissingColumns=True
    )
    alignment_input = alignment_input.repartition("document").sortWithinPartitions(
        "document", "turn"
    )
    schema = outlines.select(
        "document", F.lit(None).cast("array<boolean>").alias("removed")
    ).schema
    return alignment_input.mapInArrow(
        partial(_align_partition, min_block_chars, to_arrow_schema(schema)), schema
    )


def _overlapping_pairs(outlines: DataFrame, min_block_chars: int) -> DataFrame:
    """Return one row per document and partner page, with its pointers and their lowest block frequency as `rarity`."""
    schema = f"document {outlines.schema['document'].dataType.simpleString()}, at int, length int, hash bigint"
    blocks = outlines.mapInArrow(
        partial(_find_minimal_blocks, max(min_block_chars, 1)),
        f"{schema}, vote tinyint",
    )
    hash_stats = blocks.groupBy("hash").agg(
        F.count("*").alias("n_uses"),
        F.sum("vote").alias("votes"),
        F.min(F.struct("document", "at")).alias("first"),
    )
    is_block = F.col("votes") == 0
    shared_hashes = settle(
        hash_stats.where("n_uses > 1").where(
            is_block | (F.col("votes") >= BOILERPLATE_DOCUMENTS)
        )
    )
    duplicates = join_lookup(
        blocks.drop("vote"), shared_hashes, ["hash"], "inner"
    ).where("document != first.document")
    page_offset = F.col("first.at") % PAGE_LINES
    page_start = (F.col("first.at") - page_offset).alias("page_start")
    return duplicates.groupBy(
        "document", F.col("first.document").alias("partner"), page_start
    ).agg(
        F.min("n_uses").alias("rarity"),
        F.bool_or(is_block).alias("overlaps"),
        F.greatest(F.max(page_offset + F.col("length")), F.lit(PAGE_LINES)).alias(
            "page_lines"
        ),
        F.sort_array(F.collect_list(F.array("at", page_offset, "length"))).alias(
            "pointers"
        ),
    )


def _find_shared_short_lines(
    outlines: DataFrame, pairs: DataFrame, min_block_chars: int
) -> DataFrame:
    """Return a single-line page for every occurrence in a long partner of a short line that the document also has."""
    short_hashes = F.zip_with(
        "hashes",
        "sizes",
        lambda line_hash, size: F.when(size.between(1, min_block_chars - 1), line_hash),
    )
    long_partners = outlines.where(F.size("hashes") > PAGE_LINES).withColumnRenamed(
        "document", "partner"
    )
    partner_lines = long_partners.select(
        "partner", F.posexplode(short_hashes).alias("at", "hash")
    ).dropna(subset="hash")
    partner_lines = partner_lines.groupBy("partner", "hash").agg(
        F.collect_list("at").alias("places")
    )

    long_pairs = join_small_lookup(
        pairs.where("overlaps"),
        long_partners.select("partner"),
        ["partner"],
        "left_semi",
    )
    long_pairs = long_pairs.groupBy("document", "partner").agg(
        F.min("rarity").alias("rarity")
    )
    document_lines = outlines.select(
        "document", F.array_distinct(F.array_compact(short_hashes)).alias("hash")
    )
    lookup_keys = settle(
        long_pairs.join(document_lines, "document").withColumn(
            "hash", F.explode("hash")
        )
    )
    return join_lookup(lookup_keys, partner_lines, ["partner", "hash"], "inner").select(
        "document",
        "rarity",
        "partner",
        F.explode("places").alias("page_start"),
        F.array().cast("array<array<int>>").alias("pointers"),
        F.array("hash").alias("hashes"),
    )


def _find_minimal_blocks(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shortest blocks of at least `min_chars` that start or end at each line, usually just the line itself.

    Any longer block is covered by the minimal blocks it contains, so no shared block is missed. Boilerplate candidates
    (short multi-word lines) are also emitted individually, with one `vote` per document containing them.
    """
    for batch in batches:
        hashes, sizes = (
            batch[name].flatten().to_numpy() for name in ("hashes", "sizes")
        )
        row_ids, non_blank = pc.list_parent_indices(
            batch["sizes"]
        ).to_numpy(), np.flatnonzero(sizes)
        indices = np.arange(len(non_blank))
        ends = np.cumsum(sizes[non_blank], dtype=np.int64)
        starts = ends - sizes[non_blank]
        forward = np.searchsorted(ends, starts + min_chars)
        backward = np.searchsorted(starts, ends - min_chars, "right") - 1
        is_start = forward < len(non_blank)
        is_end = (backward >= 0) & (forward[backward] != indices)
        first, last = (
            non_blank[np.append(indices[is_start], backward[is_end])],
            non_blank[np.append(forward[is_start], indices[is_end])],
        )
        first, length = (
            values[row_ids[first] == row_ids[last]]
            for values in (first, last - first + 1)
        )

        candidates = np.flatnonzero(
            batch["phrases"].flatten().to_numpy(zero_copy_only=False)
        )
        _, unique_indices = np.unique(
            np.column_stack([row_ids[candidates], hashes[candidates]]),
            axis=0,
            return_index=True,
        )
        votes = np.zeros(len(first) + len(candidates), np.int8)
        votes[len(first) + unique_indices] = 1
        first, length = np.append(first, candidates), np.append(
            length, np.ones_like(candidates)
        )

        keys = hashes[first].view(np.uint64)
        for block in np.flatnonzero(length > 1).tolist():
            keys[block] = xxhash.xxh3_64_intdigest(
                hashes[first[block] : first[block] + length[block]]
            )
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_ids[first]),
                "at": (first - np.searchsorted(row_ids, row_ids[first])).astype(
                    np.int32
                ),
                "length": length.astype(np.int32),
                "hash": keys.view(np.int64),
                "vote": votes,
            }
        )


def _flag_removed_lines(
    outline: dict, pages: Iterator[dict], min_block_chars: int
) -> list[bool]:
    hashes = outline["hashes"]
    sizes = outline["sizes"]
    aligner = Aligner(hashes)
    removed = [False] * len(hashes)
    short_positions = defaultdict(list)
    partner_short_lines = defaultdict(dict)
    anchors = defaultdict(set)
    boilerplate = []
    for pos, size in enumerate(sizes):
        if 0 < size < min_block_chars:
            short_positions[hashes[pos]].append(pos)

    for page in pages:
        pointers, page_hashes = page["pointers"], page["hashes"]
        if short_positions:
            partner, page_start = (
                tuple(page["turn"]["partner"].values()),
                page["turn"]["page_start"],
            )
            partner_short_lines[partner].update(
                (pos, line)
                for pos, line in enumerate(page_hashes, page_start)
                if line in short_positions
            )
            for pos, page_pos, length in pointers:
                if sum(sizes[pos : pos + length]) < min_block_chars:
                    boilerplate.append(pos)
                else:
                    anchors[partner].update(
                        (pos + i, page_start + page_pos + i) for i in range(length)
                    )
        if all(all(removed[pos : pos + length]) for pos, _, length in pointers):
            continue
        # A diff only matches lines in order, so moved or repeated blocks are found by expanding around their pointers.
        for pos, page_pos, length in [
            (*match, 1) for match in aligner.align(page_hashes)
        ] + pointers:
            if sizes[pos] and not all(removed[pos : pos + length]):
                block = aligner.block_around((pos, page_pos), page_hashes)
                if sum(sizes[block]) >= min_block_chars:
                    removed[block] = [True] * (block.stop - block.start)

    for pos in boilerplate:
        removed[pos] = True
    for partner, partner_anchors in anchors.items():
        short_lines = {
            pos: line
            for line in set(partner_short_lines[partner].values())
            for pos in short_positions[line]
        }
        if not all(removed[pos] for pos in short_lines):
            for pos in align_around_anchors(
                partner_anchors, short_lines, partner_short_lines[partner]
            ):
                removed[pos] = True
    return removed


def _align_partition(
    min_block_chars: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    removals, n_lines = [], 0
    input_rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for document, rows in groupby(input_rows, itemgetter("document")):
        removed = _flag_removed_lines(next(rows), rows, min_block_chars)
        if any(removed):
            removals.append({"document": document, "removed": removed})
            n_lines += len(removed)
        if n_lines >= _BATCH_LINES:
            yield pa.RecordBatch.from_pylist(removals, schema)
            removals, n_lines = [], 0
    yield pa.RecordBatch.from_pylist(removals, schema)
