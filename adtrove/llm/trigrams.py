"""A trigram index over documents, with Boolean queries that find candidate matches for a regex.

A text can match `secret|token` only if it has (sec AND ecr AND cre AND ret) OR (tok AND oke AND ken); see Cox,
"Regular Expression Matching with a Trigram Index", 2012. Trigrams consist of lowercase printable ASCII.
Unsupported regex syntax adds no constraint, so a query may return false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.llm.documents import document_id, sanitized_text

# Maximum number of literal strings that a character class and a pattern segment, respectively, may expand to.
MAX_CLASS_SIZE = 8
MAX_STRINGS = 64

_PRINTABLE = range(0x20, 0x7F)


class TrigramQuery(NamedTuple):
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query a text must satisfy to match a Java regex. Return `MATCH_ALL` if no trigram is required."""
    # Python parses nested character classes, class intersections and these flags differently from Java.
    if re.search(r"\[(?:\\.|[^]])*\[|&&|\(\?[a-zA-Z]*[uUx]", pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_STRINGS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_strings(
    alternatives: list[set[str] | None], limit: int = MAX_STRINGS
) -> set[str] | None:
    if None in alternatives:
        return None
    strings = set().union(*alternatives)
    return strings if len(strings) <= limit else None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_cross_concat, map(_expand_node, nodes), {""})


def _expand_node(node: tuple) -> set[str] | None:
    """Return every string a regex node can match, or None if there are too many or the node is unsupported."""
    match node:
        case syntax.LITERAL, code if code in _PRINTABLE:
            return {chr(code).lower()}
        case syntax.RANGE, (first, last) if first in _PRINTABLE and last in _PRINTABLE:
            return {chr(code).lower() for code in range(first, last + 1)}
        case syntax.IN, members:
            return _union_strings(
                [_expand_node(member) for member in members], MAX_CLASS_SIZE
            )
        case syntax.BRANCH, (_, branches):
            return _union_strings([_expand_sequence(branch) for branch in branches])
        case syntax.SUBPATTERN, (*_, body):
            return _expand_sequence(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            body,
        ) if (
            max_count <= 8
        ):
            return _union_strings(
                [
                    _expand_sequence(list(body) * count)
                    for count in range(min_count, max_count + 1)
                ]
            )
    return None


def _build_node_query(node: tuple) -> TrigramQuery:
    match node:
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_build_sequence_query, branches))
        case syntax.SUBPATTERN, (*_, body):
            return _build_sequence_query(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            _,
            body,
        ) if min_count:
            return _build_sequence_query(body)
    return MATCH_ALL


def _build_sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Build the query for a node sequence, requiring the trigrams of one string from each expandable segment."""
    segments, parts = [{""}], []
    for node in nodes:
        strings = _expand_node(node)
        if extended := _cross_concat(segments[-1], strings):
            segments[-1] = extended
        else:
            segments.append(strings or {""})
            parts.append(_build_node_query(node))
    for strings in segments:
        parts.append(
            _any_of(
                _all_of(text[i : i + 3] for i in range(len(text) - 2))
                for text in strings
            )
        )
    return _all_of(parts)


def posting_block() -> Column:
    """Return the row's block number. A block covers 64 consecutive ids, and a null id is treated as 0."""
    return F.shiftright(F.zeroifnull(document_id()), 6).alias("block")


def posting_bit() -> Column:
    """Return the row's bit mask within the bitmaps of its block."""
    bit_position = F.pmod(F.zeroifnull(document_id()), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position).alias(
        "bit"
    )


def build_index(documents: DataFrame) -> DataFrame:
    """Build the postings: for each trigram and id block, a bitmap of the documents containing the trigram.

    Write the index to a table to reuse it across searches. If it is not materialised, a search's trigram
    filter is pushed down below the aggregation, so only the required postings are built.
    """
    normalised = F.lower(F.regexp_replace(sanitized_text(), "[^ -~]+", " ")).cast(
        "binary"
    )
    texts = documents.select(posting_block(), posting_bit(), normalised.alias("folded"))
    positions = texts.withColumn(
        "at",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("folded") - 2, F.lit(1)))),
    )
    trigram = F.substring("folded", F.col("at"), 3).cast("string")
    return positions.groupBy(trigram.alias("trigram"), "block").agg(
        F.bit_or("bit").alias("bitmap")
    )


def search(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return the blocks that have a candidate, with one bitmap per query in `candidates`.

    `queries` must not contain `MATCH_ALL`.
    """

    def build_bitmap(query: TrigramQuery | str) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
        return reduce(
            lambda a, b: a.bitwiseAND(b) if query.needs_all else a.bitwiseOR(b),
            map(build_bitmap, query.parts),
        )

    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap")))
    blocks = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )
    candidates = blocks.select(
        "block", F.array(*map(build_bitmap, queries)).alias("candidates")
    )
    return candidates.filter(F.exists("candidates", lambda bits: bits != 0))
