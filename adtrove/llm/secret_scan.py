"""Credential detection in documents, with DataFrame functions only.

Running every regex over every text gets more expensive with each new rule. Instead, a trigram index selects
the candidate documents for each rule, and the regex runs only on those. Only rules with no required
trigrams, such as the one for hexadecimal strings, need a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.llm import trigrams
from adtrove.llm.documents import document_id, sanitized_text
from adtrove.llm.spans import Rule, sort_spans
from adtrove.operators.skew import join_small_lookup

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# The match includes the key body: through the END line or, if that is missing, any long Base64 lines that follow.
_PRIVATE_KEY_PATTERN = (
    "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!-))*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s*+[A-Za-z0-9+/=]{40,}+)*+)"
)

BASE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    Rule("private_key", _PRIVATE_KEY_PATTERN),
    Rule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{4,128}@"),
)


def scan_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return doc_id and the credential spans for every row, including duplicates and null ids.

    Spans are sorted by start, then by the order of `rules`. Null text yields no spans. `index` is an optional
    precomputed `trigrams.build_index` result for the same documents.
    """
    trigram_queries = {
        rule: trigrams.build_trigram_query(rule.pattern) for rule in rules
    }
    indexed_rules = [
        rule for rule in rules if trigram_queries[rule] != trigrams.MATCH_ALL
    ]
    texts = documents.select(
        document_id(),
        sanitized_text(),
        trigrams.posting_block(),
        trigrams.posting_bit(),
    )
    if indexed_rules:
        index = trigrams.build_index(documents) if index is None else index
        texts = join_small_lookup(
            texts,
            trigrams.search(index, [trigram_queries[rule] for rule in indexed_rules]),
            ["block"],
        )

    def is_candidate(rule: Rule) -> Column:
        if rule not in indexed_rules:
            return F.lit(True)
        return (
            F.col("candidates")[indexed_rules.index(rule)].bitwiseAND(F.col("bit")) != 0
        )

    spans = F.concat(
        *(rule.spans(F.col("text"), only_if=is_candidate(rule)) for rule in rules)
    )
    return texts.select(
        "doc_id", sort_spans(spans, [rule.kind for rule in rules]).alias("spans")
    )
