"""Tests for the toxicity clause grammar and learned lexicon. The abusive sentences are synthetic test data."""

from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtrove.llm import grammar
from adtrove.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.tables import to_row_multiset

CLAUSE_WEIGHTS = {
    "What an idiot.": 1,
    "You are an IDIOT!": 2,
    "You idiot, you moron": 4,
    "An idiot. A moron.": 2,
    "I’ll hurt you.": 4,
    "Kill the process, will you?": 0,
    "I will never hurt you.": 0.4,
    "You are not an idiot.": 0.2,
    "It is not bad but you idiot broke it": 2,
    "They called me an idiot.": 0.1,
    'The sign read "Go. You idiot." in red.': 0.2,
    'An open " mark\nYou idiot': 2,
    "Idiomatic skills.": 0,
}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(grammar.INPUT_SYMBOLS)))
def test_composed_transducer_matches_sequential_application(symbols):
    expected_arcs = [(symbol, 1.0) for symbol in symbols]
    for state, transition in grammar.CASCADE:
        for i, (symbol, cumulative_weight) in enumerate(expected_arcs):
            state, output_symbol, weight = transition(state, symbol)
            expected_arcs[i] = output_symbol, cumulative_weight * weight

    table = grammar.build_transition_table(reduce(grammar.compose, grammar.CASCADE))
    state = 0
    for symbol, expected_arc in zip(symbols, expected_arcs):
        state, *actual_arc = table[state][symbol]
        assert tuple(actual_arc) == expected_arc


def test_word_weight_depends_on_clause_context(spark):
    rows = sorted(score_toxicity(documents(spark, enumerate(CLAUSE_WEIGHTS))).collect())
    rows_by_text = dict(zip(CLAUSE_WEIGHTS, rows))
    assert {
        text: row.clause_weight for text, row in rows_by_text.items()
    } == pytest.approx(CLAUSE_WEIGHTS)
    assert (
        rows_by_text["You are an IDIOT!"].score > 0.7
        and rows_by_text["You are not an idiot."].score < 0.3
    )


def test_learns_toxic_stems_without_overfitting_to_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(i, 40)} grumk{i} blixt {generate_text(i + 50, 20)}"
        for i in range(20)
    ]
    toxic_texts += [f"{generate_text(99, 60)} grumk{i} blixt" for i in range(15)]
    texts = toxic_texts + [generate_text(i, 60) for i in range(100, 300)]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    assert model.insults == {"grumk-", "blixt"}

    test_df = documents(
        spark,
        [
            (0, f"Grumkish {generate_text(500, 50)} grumkest"),
            (1, generate_text(99, 60)),
        ],
    )
    assert [
        row.score > 0.7 for row in sorted(score_toxicity(test_df, model).collect())
    ] == [True, False]


@pytest.mark.parametrize(
    "known",
    [[], [(900, 0), (907, 0), (905, None), (None, 1)], [(900, 1), (901, 0), (907, 0)]],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, known):
    corpus_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_toxicity(
        corpus_df, fit_toxicity_model(corpus_df, labels(spark, known))
    )
    assert to_row_multiset(
        scored_df.filter("score BETWEEN 0 AND 0.7").select("doc_id")
    ) == to_row_multiset(row[:1] for row in EDGE_CASE_ROWS)


def test_score_is_bounded_for_very_long_threat(spark):
    assert (
        0
        < score_toxicity(documents(spark, [(1, "will kill " * 50_000)])).first().score
        <= 1
    )


def test_empty_corpus_produces_default_model_and_no_scores(spark):
    corpus_df = documents(spark, [])
    assert (
        fit_toxicity_model(corpus_df, labels(spark, [(1, 1)])) == ToxicityModel()
        and score_toxicity(corpus_df).isEmpty()
    )
