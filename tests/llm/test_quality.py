"""Tests for document statistics, boosted trees and quality filtering."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adtrove.llm import quality
from adtrove.llm.boosting import fit_boosted_trees
from adtrove.llm.documents import sample_labelled_documents
from adtrove.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_untouched,
    documents,
    generate_text,
)
from tests.support.tables import to_row_multiset

BASE_STATISTICS = quality.STATISTICS[:5]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b ", "A\n", *"a#|😀 \n\r\x0b\x1c\u00a0"])).map(
            "".join
        ),
        max_size=5,
    )
)
def test_statistics_match_reference_implementation(texts):
    stats = quality.compute_text_statistics(pa.array(["sliced off", *texts])[1:])
    assert list(zip(*(stats[name] for name in BASE_STATISTICS))) == [
        compute_base_statistics(text) for text in texts
    ]


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((3_000, 3))
    targets = (
        features[:, 0] - features[:, 1] + np.sin(12 * features).sum(axis=1) / 4 > 0
    )
    constrained, unconstrained = (
        fit_boosted_trees(features, targets, constraints)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )

    def compute_deltas(model, feature_index):
        rows = np.repeat(rng.random((50, 3)), 40, axis=0)
        rows[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(model.predict(rows).reshape(50, 40))

    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_deltas(unconstrained, 0).min() < -0.1
        and compute_deltas(constrained, 2).min()
        < -0.1
        < 0.1
        < compute_deltas(constrained, 2).max()
    )
    assert ((unconstrained.predict(features) > 0.5) == targets).mean() > 0.97


def test_predictions_match_labels_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    model = quality.fit_quality_model(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = (
        quality.assess_quality(docs_df, model)
        .filter("n_words >= 50")
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    )
    predictions = held_out_df.collect()
    assert sum(not row.kept and not row.base_failed for row in predictions) > 3
    assert np.mean([row.kept == row.quality for row in predictions]) >= 0.98


def test_applies_only_base_rules_without_usable_labels(spark):
    phrase = generate_text(1, 15, 99)
    boundary_rows = [
        (1, generate_text(1, 49)),
        (2, generate_text(1, 50)),
        (3, f"{phrase} {phrase} {generate_text(2, 30)}"),
    ]
    rows = [
        *boundary_rows,
        (4, f"{phrase} {phrase} {generate_text(2, 29)}"),
        *EDGE_CASE_ROWS,
    ]
    source_df = documents(spark, rows)
    model = quality.fit_quality_model(
        source_df, labels(spark, [(None, 0), (1, None), (77, 0)])
    )
    valid_rows = [
        row
        for row in rows
        if row[0] not in (1, 4) and len((row[1] or "").split()) >= 50
    ]

    result_df = quality.assess_quality(source_df, model).select(
        "doc_id", *BASE_STATISTICS, "base_failed", "kept"
    )
    assert to_row_multiset(result_df) == to_row_multiset(
        (
            row[0],
            *compute_base_statistics(row[1] or ""),
            row not in valid_rows,
            row in valid_rows,
        )
        for row in rows
    )
    assert to_row_multiset(
        assert_extra_columns_untouched(
            quality.filter_by_quality(source_df, model), source_df
        )
    ) == to_row_multiset(valid_rows)
    assert quality.assess_quality(documents(spark, []), model).isEmpty()


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(200)])
    rows = [(doc_id, label) for doc_id in range(200) for label in (0, 1)]
    sample, reversed_sample = (
        to_row_multiset(
            sample_labelled_documents(docs_df, labels(spark, label_rows), "quality", 10)
        )
        for label_rows in (rows, rows[::-1])
    )
    assert (
        sample == reversed_sample
        and [label for *_, label in sample.elements()] == [1] * 10
    )
