"""PII detection using regex rules and context-pattern bootstrapping, with DataFrame functions only.

Fixed rules match addresses and numbers in well-known formats. These matches seed the bootstrapping, as in
Snowball (Agichtein and Gravano, 2000): the words around the seeds become patterns, such as "call me on _".
A pattern is accepted if the identifiers it matches are mostly known and of the same kind. Its remaining
identifiers are then labelled with that kind and support further patterns in the next iteration.

The graph has one edge per distinct (pattern, identifier) pair, so duplicate documents add no evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.llm.arrays import evaluate_once
from adtrove.llm.documents import document_id, settle, sanitized_text
from adtrove.llm.spans import Rule, sort_spans, find_matches, span
from adtrove.operators.skew import join_lookup, join_small_lookup


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            term = F.substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return acc + F.when(term > 9, term - 9).otherwise(term)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return evaluate_once(_extract_digits(value), passes_luhn)


# The lookbehinds and possessive quantifiers don't change what matches. On long runs of characters, they keep
# matching linear and avoid a JVM stack overflow.
BASE_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

# Candidate identifiers: seven or more digits with optional separators, or a long word containing a digit or "@".
IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\w@.%+-])"
    r"(?:\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,30}+|(?=[A-Za-z_.%+-]*+[0-9@])\w(?:[@.%+-]?\w){5,250}+)"
    r"(?![\p{L}\w@])"
)

CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters for pattern bootstrapping.

    A pattern's confidence is support / (all known matches + unknown_weight * unknown matches + 1), where
    support is the total confidence of its distinct identifiers of one kind. An identifier inherits the
    confidence of its best pattern. Each iteration propagates labels one step further from the seeds.
    """

    n_iterations: int = 3
    min_confidence: float = 0.75
    unknown_weight: float = 0.5


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return doc_id and the PII spans, sorted by start, for every row, including duplicates and null ids.

    Null text yields no spans. Base rule matches use the rule's kind, and bootstrapped matches use `likely_<kind>`.
    `seeds` optionally supplies more known identifiers in `value` and `kind` columns, and may introduce new kinds.
    """
    text = F.col("text")
    texts = documents.select(document_id(), sanitized_text()).withColumn(
        "searched", text.rlike("[0-9@]")
    )
    scanned = settle(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.concat(
                *(rule.spans(text, only_if=F.col("searched")) for rule in BASE_RULES)
            ).alias("spans"),
            F.when(
                F.col("searched"),
                F.transform(find_matches(text, IDENTIFIER_PATTERN), _build_mention),
            ).alias("mentions"),
        )
    )
    mentions = scanned.select("row", F.inline("mentions"))

    known_identifiers = mentions.select("value", F.col("base_kind").alias("kind"))
    if seeds is not None:
        known_identifiers = known_identifiers.union(seeds.select("value", "kind"))
    known_identifiers = (
        known_identifiers.dropna()
        .groupBy("value")
        .agg(F.min("kind").alias("kind"), F.lit(1.0).alias("confidence"))
    )
    edges = mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    known_identifiers = bootstrap(settle(edges), settle(known_identifiers), settings)

    likely_span = span(F.concat(F.lit("likely_"), "kind"), F.struct("start", "end"))
    unmatched = mentions.filter(F.col("base_kind").isNull()).select(
        "row", "value", "start", "end"
    )
    inferred = (
        join_lookup(unmatched, known_identifiers, ["value"], "inner")
        .groupBy("row")
        .agg(F.collect_list(likely_span).alias("added"))
    )
    spans = sort_spans(
        F.concat("spans", F.coalesce("added", F.array())),
        [rule.kind for rule in BASE_RULES],
    )
    return scanned.join(inferred, "row", "left").select("doc_id", spans.alias("spans"))


def bootstrap(
    edges: DataFrame, known_identifiers: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Expand `known_identifiers` (value, kind, confidence) along the distinct `edges` (value, pattern)."""
    for _ in range(settings.n_iterations):
        labelled_edges = settle(join_lookup(edges, known_identifiers, ["value"]))
        unlabelled_edges = labelled_edges.filter(F.col("kind").isNull()).select(
            "value", "pattern"
        )
        candidates = join_small_lookup(
            unlabelled_edges,
            select_confident_patterns(labelled_edges, settings),
            ["pattern"],
            "inner",
        )
        new_identifiers = settle(
            candidates.groupBy("value").agg(
                F.max(F.struct("confidence", "kind")).alias("best")
            )
        )
        if new_identifiers.isEmpty():
            break
        known_identifiers = known_identifiers.unionByName(
            new_identifiers.select("value", "best.*")
        )
    return known_identifiers


def select_confident_patterns(
    labelled_edges: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet `min_confidence`, with their kind. Unknown identifiers have a null input kind."""
    weight = F.coalesce("confidence", F.lit(settings.unknown_weight))
    weights_by_kind = labelled_edges.groupBy("pattern", "kind").agg(
        F.sum(weight).alias("weight")
    )
    best = F.max(F.when(F.col("kind").isNotNull(), F.struct("weight", "kind")))
    scored_patterns = weights_by_kind.groupBy("pattern").agg(
        best["kind"].alias("kind"),
        (best["weight"] / (F.sum("weight") + 1)).alias("confidence"),
    )
    return scored_patterns.filter(F.col("confidence") >= settings.min_confidence)


def _build_mention(match: Column) -> Column:
    """Build a struct of an identifier's value, offsets, matching base rule kind (if any) and context patterns."""

    def normalize(context: Column) -> Column:
        return F.regexp_replace(F.lower(context), r"\s+", " ")

    left_context = normalize(
        F.substring(match["before"], -CONTEXT_CHARS, CONTEXT_CHARS)
    )
    right_context = normalize(F.substring(match["after"], 1, CONTEXT_CHARS))
    left_unigram = F.regexp_extract(left_context, r"\S+ ?\z", 0)
    left_bigram = F.regexp_extract(left_context, r"\S+ \S+ ?\z", 0)
    patterns = F.array(
        F.concat(left_unigram, F.lit("_")),
        F.concat(left_bigram, F.lit("_")),
        F.concat(
            left_unigram, F.lit("_"), F.regexp_extract(right_context, r"\A ?\S+", 0)
        ),
    )
    base_kind = F.coalesce(
        *(F.when(rule.occurs_in(match["value"]), rule.kind) for rule in BASE_RULES)
    )
    return F.struct(
        *(match[name].alias(name) for name in ("value", "start", "end")),
        base_kind.alias("base_kind"),
        F.filter(patterns, lambda pattern: pattern.rlike(r"\p{L}")).alias("patterns"),
    )
