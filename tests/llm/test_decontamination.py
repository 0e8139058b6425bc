"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import random
import re

import duckdb
import pytest

from adtrove.llm import decontamination, queries_sql
from adtrove.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_untouched,
    documents,
    generate_text,
)
from tests.support.tables import to_row_multiset

BENCHMARK_ITEMS = [
    (item_id, generate_text(1000 + item_id, n_words))
    for item_id, n_words in enumerate([5, 6, 14, 14, 24, 54, 104, 400])
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[2],
    (None, BENCHMARK_ITEMS[3][1]),
    (20, None),
    (21, "..."),
    (22, "One!"),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "1 AS item", "2 AS shingles"
    )


def shingles(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def generate_contaminated_rows():
    rng = random.Random(1)
    for doc_id in range(120):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = "changed"
        passage = rng.choice([" ", ",\n"]).join(
            words[: len(words) - rng.choice([0, 0, 2, 3])]
        )
        padding = generate_text(doc_id, rng.choice([0, 30, 3_000]))
        yield doc_id, f"{padding} {rng.choice([passage, passage.upper()])} {padding}"


def compute_expected_leaks(rows, items):
    doc_shingles = [
        (doc_id, set().union(*(shingles(text, n) for n in range(1, 6))))
        for doc_id, text in set(rows)
    ]
    item_shingles = [(item_id, shingles(text)) for item_id, text in set(items)]
    return [
        (
            doc_id,
            item_id,
            len(item),
            len(item & document),
            len(item & document) / len(item),
        )
        for doc_id, document in doc_shingles
        for item_id, item in item_shingles
        if item and 5 * len(item & document) >= 4 * len(item)
    ]


def collect_leaks(spark, rows, items):
    leaks_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    return to_row_multiset(leaks_df.select("document.doc_id", *leaks_df.columns[1:]))


def test_contamination_matches_brute_force(spark, without_python):
    rows = [*generate_contaminated_rows(), *EDGE_CASE_ROWS]
    items = BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    expected = compute_expected_leaks(rows, items)
    assert collect_leaks(spark, rows + rows[:9], items) == to_row_multiset(expected)
    assert {0.8, 1.0} < {row[-1] for row in expected}


def test_finds_short_items_and_items_in_scripts_without_spaces(spark):
    # These items and quotations are synthetic.
    items = [
        "Zugzwang",
        "blue whale",
        "Who wrote Faust?",
        "name the fifth planet",
        "Blue, whale!",
        "水的沸点是多少度？",
    ]
    items = list(enumerate([*items, "富士山", "แมวกินปลา"]))
    quotes = [
        ("ZUGZWANG, zugzwang", [(0, 1)]),
        ("a blue\nwhale who wrote Faust", [(1, 1), (2, 1), (4, 1)]),
        ("Name the fifth planet.", [(3, 1)]),
        ("请问水的沸点是多少度呢", [(5, 4)]),
        ("あれがMt富士山です", [(6, 1)]),
        ("วันนี้แมวกินปลาทู", [(7, 4)]),
        ("blue whales, whale blue, name the fifth, 富士の山", []),
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {quote} {generate_text(99, 30)}")
        for doc_id, (quote, _) in enumerate(quotes)
    ]
    expected = to_row_multiset(
        (doc_id, item_id, n, n, 1.0)
        for doc_id, (_, leaks) in enumerate(quotes)
        for item_id, n in leaks
    )
    assert collect_leaks(spark, rows + rows, items + items) == expected

    with duckdb.connect() as conn:
        conn.register(
            "documents", documents(spark, rows).select("doc_id", "text").toArrow()
        )
        conn.register("benchmark", benchmark(spark, items).toArrow())
        assert (
            to_row_multiset(conn.sql(queries_sql.BENCHMARK_LEAKS).fetchall())
            == expected
        )


def test_template_text_adds_no_false_candidates_but_counts_toward_containment(
    spark, monkeypatch
):
    question = generate_text(2000, 30)
    passage = generate_text(2001, 60)
    items = [
        (item_id, f"{question} {generate_text(3000 + item_id, 10 + item_id % 20)}")
        for item_id in range(200)
    ]
    # These items are almost entirely template text, so the passage alone meets the containment threshold.
    items += [
        (item_id, f"{passage} {generate_text(3000 + item_id, 3)}")
        for item_id in range(200, 212)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)} {question}") for doc_id in range(200)
    ]
    rows += [
        (
            200 + item_id,
            f"{generate_text(item_id, 500)} {items[item_id][1].rsplit(maxsplit=6)[0]}",
        )
        for item_id in range(20)
    ]
    rows += [(300, f"{generate_text(300, 40)} {passage}")]

    verify = decontamination._verified
    candidate_counts = []
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda pairs, *args: candidate_counts.append(pairs.count())
        or verify(pairs, *args),
    )
    expected = compute_expected_leaks(rows, items)
    assert collect_leaks(spark, rows, items) == to_row_multiset(expected)
    assert candidate_counts == [len(expected)] == [32]


def test_drops_only_contaminated_rows(spark, as_if_large):
    contaminated_rows = [
        (doc_id, f"{generate_text(0, 40)} {BENCHMARK_ITEMS[4][1]}")
        for doc_id in (None, 907, *range(20))
    ]
    source_df = documents(spark, contaminated_rows + EDGE_CASE_ROWS)
    clean_df = decontaminate(source_df, benchmark(spark, BENCHMARK_ITEMS))
    assert to_row_multiset(
        assert_extra_columns_untouched(clean_df, source_df)
    ) == to_row_multiset(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])]
)
def test_finds_no_contamination_when_either_table_is_empty(spark, rows, items):
    assert find_contamination(documents(spark, rows), benchmark(spark, items)).isEmpty()
