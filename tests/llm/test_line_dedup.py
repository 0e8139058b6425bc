"""Tests for patience diff alignment and duplicate line block removal."""

import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from adtrove.llm import line_dedup
from adtrove.llm.line_dedup import deduplicate_lines, remove_duplicate_blocks
from adtrove.llm.patience import Aligner, align_around_anchors
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_untouched,
    documents,
    generate_text,
)
from tests.support.tables import to_row_multiset


def text(outline):
    """Expand each character into a line: long for an uppercase letter, blank for a space, otherwise short."""
    return "\n".join(
        generate_text(ord(char), 12) if char.isupper() else char.strip()
        for char in outline
    )


def collect_deduplicated_texts(spark, rows):
    return dict(
        remove_duplicate_blocks(documents(spark, rows))
        .select("row.doc_id", "text")
        .collect()
    )


def find_aligned_line_positions(lines, blocks, seen):
    """Return the positions of short lines that align with the full document in which a shared block first occurs.

    `seen` maps each block to that document's lines and the block's offset in them.
    """
    trimmed = [(start, end) for start, end in blocks if lines[start] and lines[end - 1]]
    minimal = {
        *dict(reversed(trimmed)).items(),
        *((start, end) for end, start in {e: s for s, e in trimmed}.items()),
    }
    anchors = defaultdict(list)
    for start, end in minimal:
        if lines[start:end] in seen:
            source, offset = seen[lines[start:end]]
            anchors[source] += [(start + i, offset + i) for i in range(end - start)]

    def get_short_lines(doc_lines):
        return {pos: line for pos, line in enumerate(doc_lines) if 0 < len(line) < 40}

    return {
        pos
        for source in anchors
        for pos in align_around_anchors(
            anchors[source], get_short_lines(lines), get_short_lines(source)
        )
    }


def test_aligns_unique_lines_before_frequent_lines():
    assert Aligner("xxxAy").align("zAxxx") == [(3, 1)]
    assert Aligner("1A.B.C2").align("3A4.5B6.C7") == [
        (1, 1),
        (2, 3),
        (3, 5),
        (4, 7),
        (5, 8),
    ]


@settings(deadline=None, database=None)
@given(st.text("abcdefg"), st.text("abcdefg"))
def test_alignment_pairs_equal_lines_in_order(left, right):
    matches = Aligner(left).align(right)
    assert all(left[left_pos] == right[right_pos] for left_pos, right_pos in matches)
    assert all(list(positions) == sorted(set(positions)) for positions in zip(*matches))
    assert len(Aligner(left).align(left)) == len(left)


def test_alignment_does_not_cross_anchors():
    assert align_around_anchors(
        [(3, 4)], dict(enumerate("a1bXc2c")), dict(enumerate("3a45Xbc6c7"))
    ) == [0, 4, 6]


def test_removes_short_lines_aligned_with_overlapping_document(spark):
    cases = [
        (1, "aAbBcCdDe", "aAbBcCdDe"),
        (2, "aEbFCGe", "EFG"),
        (3, "aHbIe", "aHbIe"),
        (4, "eJCKa", "eJKa"),
    ]
    rows = [(doc_id, text(outline)) for doc_id, outline, _ in cases]
    assert collect_deduplicated_texts(spark, rows) == {
        doc_id: text(expected) for doc_id, _, expected in cases
    }


def test_aligns_short_lines_outside_referenced_pages(spark):
    long_text = generate_text(0, 3_000)
    unique_line = generate_text(1, 12)
    rows = [
        (0, "Finis"),
        (1, f"{long_text}\nFinis"),
        (2, f"{long_text.splitlines()[0]}\n{unique_line}\nFinis"),
    ]
    assert collect_deduplicated_texts(spark, rows) == {**dict(rows), 2: unique_line}


def test_removes_short_boilerplate_and_preserves_clean_documents(spark):
    footers = ["All rights reserved.", "版权所有"]
    with_footer = [
        (doc_id, f"Yes.\n{generate_text(doc_id, 24)}\n{footers[doc_id % 2]}")
        for doc_id in range(10)
    ]
    # Repeats within a document and duplicate rows do not count toward a line's frequency.
    clean = [
        (doc_id, f"So it is.\n{generate_text(doc_id, 24)}\nSo it is.\nYes.")
        for doc_id in range(10, 14)
    ]
    stripped = [
        (doc_id, full_text.rpartition("\n")[0]) for doc_id, full_text in with_footer[2:]
    ]
    assert collect_deduplicated_texts(spark, with_footer + clean + clean) == dict(
        with_footer[:2] + stripped + clean
    )


def test_removes_duplicate_blocks_from_later_document(spark, as_if_large):
    # Each case is (doc_id, input outline, expected outline).
    cases = [
        (1, "Aa BCbDD", "Aa BCbDD"),
        (2, "Aa BCbDD", ""),
        (3, "EAa BFb", "EF"),
        (3, "EAa BFb", "EF"),
        (4, "DGCHA", "GH"),
        (5, "IaJ b", "IaJ b"),
        (6, "KBLBM", "KLM"),
        (7, "NIaJO", "NO"),
        (None, "PN", "P"),
        (10, "QR", "QR"),
        (11, "QRc", "c"),
        *((doc_id, "QR", "") for doc_id in range(12, 60)),
    ]
    deduped_df = remove_duplicate_blocks(
        documents(spark, [(doc_id, text(outline)) for doc_id, outline, _ in cases])
    )
    assert to_row_multiset(
        deduped_df.select("row.doc_id", "text", "n_lines", "n_removed_lines")
    ) == to_row_multiset(
        (doc_id, text(expected), len(outline), len(outline) - len(expected))
        for doc_id, outline, expected in cases
    )


def test_removes_exactly_the_previously_seen_lines_without_min_block_size(spark):
    rng = random.Random(1)
    seen = set()
    rows = []
    expected = []
    for doc_id in range(300):
        start = rng.randrange(2_000)
        lines = [
            str(rng.choice([start + i, rng.randrange(2_000), 7]))
            for i in range(rng.randint(1, 30))
        ]
        rows.append((doc_id, "\n".join(lines)))
        expected.append((doc_id, "\n".join(line for line in lines if line not in seen)))
        seen.update(lines)
    assert to_row_multiset(
        remove_duplicate_blocks(documents(spark, rows), 1).select("row.doc_id", "text")
    ) == to_row_multiset(expected)


def test_removes_short_line_blocks_regardless_of_where_each_line_first_occurs(spark):
    rng = random.Random(2)
    seen = {}
    rows = []
    expected = []
    line_pool = ["", *(letter * rng.randint(4, 22) for letter in "abcdefg"), "z" * 40]
    for doc_id in range(150):
        lines = tuple(rng.choices(line_pool, k=rng.choice([1, 8, 20, 80])))
        spans = [(start, end) for end in range(len(lines) + 1) for start in range(end)]
        blocks = [
            (start, end)
            for start, end in spans
            if sum(map(len, lines[start:end])) >= 40
        ]
        duplicate_positions = {
            pos
            for start, end in blocks
            if lines[start:end] in seen
            for pos in range(start, end)
        }
        duplicate_positions |= find_aligned_line_positions(lines, blocks, seen)
        rows.append((doc_id, "\n".join(lines)))
        expected.append(
            [
                line
                for pos, line in enumerate(lines)
                if line and pos not in duplicate_positions
            ]
        )
        for start, end in blocks:
            seen.setdefault(lines[start:end], (lines, start))
    deduped_rows = sorted(
        remove_duplicate_blocks(documents(spark, rows))
        .select("row.doc_id", "text")
        .collect()
    )
    assert [row.text.split() for row in deduped_rows] == expected


def test_joins_only_referenced_pages_of_long_source_document(spark, monkeypatch):
    source_lines = [*generate_text(0, 60_000).split("\n"), "Home"]
    rows = [
        (
            doc_id,
            f"{source_lines[0]}\n{generate_text(doc_id, 12)}\nHome\n{doc_id}\n{source_lines[-2]}",
        )
        for doc_id in range(1, 51)
    ]
    find_pairs = line_dedup._overlapping_pairs
    pair_dfs = []
    monkeypatch.setattr(
        line_dedup,
        "_overlapping_pairs",
        lambda *args: pair_dfs.append(find_pairs(*args)) or pair_dfs[0],
    )
    deduped_df = remove_duplicate_blocks(
        documents(spark, [(0, "\n".join(source_lines)), *rows])
    )
    assert to_row_multiset(deduped_df.select("n_removed_lines")) == {(0,): 1, (2,): 50}
    assert to_row_multiset(pair_dfs[0].select("page_lines")) == {
        (line_dedup.PAGE_LINES,): 100
    }


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    long_text = generate_text(1, 240_000)
    duplicates = [
        (2, "\n".join(reversed(long_text.split("\n")))),
        (3, f"new\n{long_text}"),
        (4, f"\n{long_text}"),
    ]
    source_df = documents(spark, [*EDGE_CASE_ROWS, (1, long_text), *duplicates])
    deduped_df = deduplicate_lines(source_df)
    assert to_row_multiset(
        assert_extra_columns_untouched(deduped_df, source_df)
    ) == to_row_multiset([*EDGE_CASE_ROWS, (1, long_text), (3, "new")])
    assert deduped_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
