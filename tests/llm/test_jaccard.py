"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from functools import cache
from itertools import combinations

import pytest

from adtrove.llm import jaccard
from adtrove.llm.jaccard import JaccardJoin, SimilarityConfig, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_untouched,
    documents,
    generate_text,
)
from tests.support.tables import to_row_multiset


def shingles(text, n_words):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    )


@cache
def families():
    """Generate texts of varied length by editing earlier ones, so similarities fall on both sides of any threshold."""
    rng, texts = random.Random(1), []
    for size in (3, 6, 12, 13, 20, 25, 40, 45, 90, 300):
        variants = [[f"w{rng.randrange(400)}" for _ in range(size)]]
        for _ in range(40):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = [
                f"W{rng.randrange(400)}" for _ in range(rng.randrange(3))
            ]
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (500, "é"),
        (501, "É"),
        (502, None),
        (503, " "),
        (504, "A  b"),
        (505, "a\nB"),
    ]


def compute_expected_pairs(shingle_sets, percent):
    for (a, set_a), (b, set_b) in combinations(sorted(shingle_sets.items()), 2):
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b):
            yield a, b, len(set_a & set_b) / len(set_a | set_b)


def components(shingle_sets, percent):
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in compute_expected_pairs(shingle_sets, percent):
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group))
        for doc_id, group in groups.items()
    ]


def collect_members(members_df):
    return to_row_multiset(
        members_df.select("document.doc_id", "n_shingles", "leader.doc_id")
    )


@pytest.mark.parametrize(
    ("n_words", "percent", "boundary"), [(3, 90, 0), (1, 60, 22), (2, 80, 100)]
)
def test_links_and_components_match_brute_force_for_any_size_boundary(
    spark, monkeypatch, n_words, percent, boundary
):
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 7)
    join = JaccardJoin(
        documents(spark, families()), SimilarityConfig(n_words, percent), boundary
    )
    shingle_sets = {doc_id: shingles(text, n_words) for doc_id, text in families()}
    min_id_by_set = {
        doc_set: doc_id
        for doc_id, doc_set in sorted(shingle_sets.items(), reverse=True)
        if doc_set
    }

    assert collect_members(join.components()) == to_row_multiset(
        components(shingle_sets, percent)
    )
    assert to_row_multiset(join.links()) == to_row_multiset(
        compute_expected_pairs(
            {doc_id: doc_set for doc_set, doc_id in min_id_by_set.items()}, percent
        )
    )
    assert collect_members(join.memberships()) == to_row_multiset(
        (doc_id, len(doc_set), min_id_by_set.get(doc_set, doc_id))
        for doc_id, doc_set in shingle_sets.items()
    )


def test_size_boundary_separates_small_common_word_sets_from_large_near_duplicates(
    spark,
):
    rng = random.Random(2)
    texts = [" ".join(map(str, rng.sample(range(60), 8))) for _ in range(1_500)]
    texts += [f"{generate_text(0, 500)} {i}" for i in range(10)]
    assert (
        JaccardJoin(
            documents(spark, enumerate(texts)), SimilarityConfig(1, 80)
        ).boundary
        == 8
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts, verify = [], JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda join, pairs: pair_counts.append(pairs.count()) or verify(join, pairs),
    )
    words = generate_text(0, 150).split()
    texts = [
        " ".join([*words[: i % 150], str(i), *words[i % 150 + 1 :]])
        for i in range(1_000)
    ]
    components_df = JaccardJoin(documents(spark, enumerate(texts))).components()
    assert (
        to_row_multiset(components_df.select("leader.doc_id")) == {(0,): 1_000}
        and sum(pair_counts) < 10_000
    )


def test_keeps_one_row_per_cluster_and_rows_without_words(spark, as_if_large):
    duplicates = [
        (doc_id, generate_text(907, 60) + " more" * (doc_id % 2))
        for doc_id in range(1_000, 1_020)
    ]
    source_df = documents(spark, [*EDGE_CASE_ROWS, *duplicates, (None, "ONE")])
    assert to_row_multiset(
        assert_extra_columns_untouched(drop_near_duplicates(source_df), source_df)
    ) == to_row_multiset(set(EDGE_CASE_ROWS))


def test_rejects_threshold_too_low_for_subset_enumeration():
    with pytest.raises(ValueError, match="above 50"):
        SimilarityConfig(min_percent=50)
