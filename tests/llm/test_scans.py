"""Tests for secret and PII detection. All credentials, addresses and numbers here are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtrove.llm import secret_scan, trigrams
from adtrove.llm.personal_data import BootstrapConfig, find_personal_data
from adtrove.llm.secret_scan import scan_secrets
from adtrove.llm.spans import build_span_report
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.tables import to_row_multiset, get_physical_plan


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_terms = (
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


def is_address(match):
    return all(
        len(octet.lstrip("0")) < 4 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def build_expected_report(doc_id, text, rules):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    digest = hashlib.sha256(
        ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans).encode()
    ).hexdigest()
    return doc_id, *(sum(span[2] == kind for span in spans) for kind in rules), digest


def assert_base_spans_are_exact(findings_df, rows, rules):
    report_df = build_span_report(findings_df, list(rules))
    expected = [build_expected_report(*row, rules) for row in rows]
    assert to_row_multiset(report_df.drop("spans")) == to_row_multiset(
        expected
    ) and "Python" not in get_physical_plan(report_df)
    assert all(sum(row[1 + i] > 0 for row in expected) > 20 for i in range(len(rules)))


def generate_random_rows(fragments):
    rng = random.Random(1)
    return [
        (doc_id - 700, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(1_500)
    ]


def collect_matched_values(findings_df, texts):
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in findings_df.collect()
        for span in row.spans
    }


def test_secret_findings_match_full_regex_scan(spark, as_if_large, without_python):
    keywords = [
        "token=",
        "PassWd",
        "api_key",
        "apiKey: ",
        "secret'",
        "to\N{KELVIN SIGN}en=",
        "ſecret=",
    ]
    rows = (
        generate_random_rows(
            [*keywords, *["AKIA", "A1B2C3D", "0123abcd"] * 3, *'=: "\n😀İa']
        )
        + EDGE_CASE_ROWS
    )
    rows += [(None, "token=abcdefghijkl"), (907, "é token=abcdefghijkl " * 20_000)]
    assert_base_spans_are_exact(
        scan_secrets(documents(spark, rows)), rows, SECRET_RULES
    )


def test_additional_secret_rules_report_spans(spark):
    values = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 10,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "bearer": "Bearer " + "x" * 20,
        "url_password": "://user:made-up@",
    }
    texts = [f"😀 {value} and more" for value in values.values()]
    assert collect_matched_values(
        scan_secrets(documents(spark, enumerate(texts))), texts
    ) == set(values.items())


def test_private_key_span_includes_key_body(spark):
    # These keys are synthetic.
    header = "-----BEGIN TEST PRIVATE KEY-----"
    body = f"\n{'x' * 64}" * 2_000
    keys = [
        f"{header}\nProc-Type: 4,ENCRYPTED\n{body}\nxx==\n-----END TEST PRIVATE KEY-----",
        header + body,
    ]
    texts = [f"see {key}\nand more" for key in keys]
    actual = collect_matched_values(
        scan_secrets(documents(spark, enumerate(texts))), texts
    )
    assert actual == {("private_key", key) for key in keys}


def test_scans_only_index_candidates_unless_rule_has_no_trigrams(spark, tmp_path):
    texts = ["token=0123456789abcdef", "token=fedcba9876543210"]
    trigrams.build_index(
        documents(spark, [(0, texts[0]), (1, "tok ken")])
    ).write.parquet(str(tmp_path / "index"))
    findings_df = scan_secrets(
        documents(spark, enumerate(texts)),
        index=spark.read.parquet(str(tmp_path / "index")),
    )
    assert collect_matched_values(findings_df, texts) == {
        ("assign", texts[0]),
        ("hex", texts[0][6:]),
        ("hex", texts[1][6:]),
    }


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def test_trigram_query_requires_trigrams_implied_by_pattern():
    unindexed_kinds = [
        rule.kind
        for rule in secret_scan.RULES
        if trigrams.build_trigram_query(rule.pattern) == trigrams.MATCH_ALL
    ]
    assert unindexed_kinds == ["hex"]
    query = trigrams.build_trigram_query("(abcd|X[12]z)+.*end")
    assert query.trigrams() == {"abc", "bcd", "x1z", "x2z", "end"}
    assert (
        matches_query(query, "end x2z")
        and not matches_query(query, "abc end")
        and not matches_query(query, "abcd")
    )
    for pattern in (
        "ab",
        "abc|d",
        "(abc)*",
        "[^a]bc",
        r"\p{L}abc",
        "[a[b]]cde",
        "(?iu)secret",
    ):
        assert trigrams.build_trigram_query(pattern) == trigrams.MATCH_ALL


PATTERN_TEMPLATES = st.sampled_from(
    ["{}{}", "({}|{})", "({})?{}", "({})+{}", "({}){{2}}"]
)
PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "cabé", "[ab]", "[^a]", "[a-z]", ".", r"\d"]),
    lambda children: st.builds(str.format, PATTERN_TEMPLATES, children, children),
    max_leaves=8,
)


@settings(deadline=None, max_examples=200, database=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        trigrams.build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True)),
    )


def test_known_pii_formats_match_full_regex_scan(spark, without_python):
    fragments = [
        "a@b.c",
        "x_",
        "1.2.",
        "255.",
        "256",
        "007",
        "4111 1111 ",
        "1111-1111",
        "0000",
        "+1 (555) ",
        "010-",
    ]
    rows = generate_random_rows([*fragments, *"@.-+ 😀\n٣"]) + EDGE_CASE_ROWS
    rows += [
        (1, "1 " * 50_000),
        (2, "a@b" + ".c" * 50_000),
        (3, "+1" + " " * 50_000),
        (4, "é 10.0.0.1," * 5_000),
    ]
    assert_base_spans_are_exact(
        find_personal_data(documents(spark, rows)), rows, PII_RULES
    )


def test_bootstrapping_iteratively_finds_new_identifiers_from_trusted_contexts(
    spark, as_if_large
):
    seeds = [f"+1 555 010 00{i:02}" for i in range(30)]
    local_numbers = [f"555-01{i:02}" for i in range(8)]
    texts = [f"Call me on {number}" for number in seeds + local_numbers]
    texts += [f"Our hotline: {number}" for number in [*local_numbers, "555-0199"]]
    # Two unreliable contexts: one mostly matches non-PII values, the other has one seed in a heavily duplicated text.
    texts += [
        f"See item {number}"
        for number in seeds[:5] + [f"SKU-10{i:02}" for i in range(20)]
    ]
    texts += [f"Fax to {seeds[0]}"] * 20 + ["Fax to 555-0777"]
    docs_df = documents(spark, enumerate(texts))

    def find_bootstrapped_values(n_iterations):
        findings_df = find_personal_data(
            docs_df, settings=BootstrapConfig(n_iterations)
        )
        return collect_matched_values(findings_df, texts) - {
            ("phone", number) for number in seeds
        }

    assert find_bootstrapped_values(1) == {
        ("likely_phone", number) for number in local_numbers
    }
    assert find_bootstrapped_values(2) == {
        ("likely_phone", number) for number in [*local_numbers, "555-0199"]
    }


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    texts = [f"patient no. P-1000{i}, ward {i}" for i in range(7)]
    seeds_df = spark.createDataFrame(
        [(f"P-1000{i}", "patient") for i in range(6)], "value string, kind string"
    )
    findings_df = find_personal_data(documents(spark, enumerate(texts)), seeds_df)
    assert collect_matched_values(findings_df, texts) == {
        ("likely_patient", f"P-1000{i}") for i in range(7)
    }


@pytest.mark.parametrize("scan", [scan_secrets, find_personal_data])
def test_empty_input_returns_no_findings(spark, scan):
    assert scan(documents(spark, [])).isEmpty()
