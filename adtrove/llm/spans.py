"""Column expressions for regex match spans. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.llm.arrays import evaluate_once, prefix_sums


class Rule(NamedTuple):
    """A regex rule for one kind of finding. The pattern must not match the empty string.

    Matches are leftmost and non-overlapping. A match that fails `accept` is dropped, and the search resumes after it.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] = lambda value: F.lit(True)

    def occurs_in(self, text: Column) -> Column:
        return F.exists(F.regexp_extract_all(text, F.lit(self.pattern), 0), self.accept)

    def spans(self, text: Column, only_if: Column) -> Column:
        """Return accepted matches as (kind, start, end) structs. The text is searched only where `only_if` is true."""
        accepted = F.filter(
            find_matches(text, self.pattern), lambda match: self.accept(match["value"])
        )
        return F.when(
            only_if, F.transform(accepted, lambda match: span(F.lit(self.kind), match))
        ).otherwise(F.array())


def span(kind: Column, match: Column) -> Column:
    return F.struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's value, start and end, plus the text before and after it up to the adjacent matches.

    Spark doesn't return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_sums(segment_lengths),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = evaluate_once(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort `spans` by start offset, breaking ties by the order of `kinds`."""

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Flatten each row's sorted spans into a count per base kind, a digest of those spans, and all spans as a string.

    The digest allows two scans to be compared even if they used different additional rules.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
