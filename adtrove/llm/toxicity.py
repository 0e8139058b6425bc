"""Toxicity scoring for documents, based on the clauses matched by the grammar in `grammar.py`.

A lexicon maps tokens to grammar symbols. Its function words are a fixed English list. Its insult terms are
learned from labelled documents in any language, as whole words and as stems. A logistic regression, fitted
on the same documents, converts the weights of a text's matched clauses into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import partial, reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrove.llm import grammar
from adtrove.llm.boosting import sigmoid
from adtrove.llm.documents import (
    document_id,
    limit_arrow_batch_size,
    sample_labelled_documents,
    settle,
    sanitized_text,
)

# Seed lexicon: the built-in tokens for each grammar symbol.
CUES = {
    grammar.INSULT: "idiot idiots moron morons imbecile scumbag bastard asshole",
    grammar.VIOLENCE: "kill hurt murder shoot stab strangle punch torture",
    grammar.INTENT: "will i'll we'll gonna going should hope deserve deserves want",
    grammar.TARGET: "you your you're yours yourself yourselves",
    grammar.NEGATION: "not never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't shouldn't",
    grammar.REPORT: "said says wrote writes called calls claimed claims reported quoted told according",
    grammar.QUOTE: '" “ ” „ « »',
    grammar.STOP: ". ! ? ; but",
}
_TOKEN_TO_SYMBOL = {
    token: symbol for symbol, tokens in CUES.items() for token in tokens.split()
} | {"\n": grammar.END}

_WORD = re.compile(r"\w+(?:'\w+)?")
_TOKEN = re.compile(_WORD.pattern + '|[\n.!?;"“”„«»]')

# A term is either a whole word or a stem: a longer word's prefix of one of these lengths, followed by a hyphen.
STEM_LENGTHS = (4, 5, 6, 7)

# Coefficients for the intercept, log1p(total clause weight) and log1p(density). Used as is without labels.
PRIOR_COEFFICIENTS = (-4.0, 2.0, 1.0)

# Minimum log-likelihood ratio for a term to count as an indicator of toxicity.
MIN_EVIDENCE = 7

_MAX_COUNTED_TERMS = 500_000


class ToxicityModel(NamedTuple):
    insults: frozenset[str] = frozenset()
    curve: tuple[float, ...] = PRIOR_COEFFICIENTS


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Learn up to `max_terms` insult terms and fit the regression coefficients.

    Trains on up to `max_documents` documents that have a `toxic` value in `labels`, deduplicated by text.
    Without labels, falls back to the seed lexicon and the prior coefficients.
    """
    sample = sample_labelled_documents(documents, labels, "toxic", max_documents)
    sample = settle(sample.groupBy("text").agg(F.max("label").alias("label")))
    insults = _learn_insult_terms(sample, max_terms)
    features = sample.mapInArrow(
        partial(_extract_clause_features, insults),
        "label int, weight double, density double",
    )
    feature_counts = features.groupBy(*features.columns).count()
    rows = np.array(
        feature_counts.orderBy(F.xxhash64(*features.columns)).take(max_documents)
    )
    return ToxicityModel(
        insults, _fit_logistic_regression(*rows.T) if len(rows) else PRIOR_COEFFICIENTS
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return doc_id, a score from 0 to 1 and the total clause_weight for each row, including duplicates.

    The score depends only on the text. Null or empty text matches no clause and gets the lowest score.
    """
    texts = limit_arrow_batch_size(documents).select(document_id(), sanitized_text())
    features = texts.mapInArrow(
        partial(_extract_clause_features, model.insults),
        "doc_id bigint, weight double, density double",
    )
    intercept, weight_coef, density_coef = model.curve
    score = 1 / (
        1
        + F.exp(
            -intercept
            - weight_coef * F.log1p("weight")
            - density_coef * F.log1p("density")
        )
    )
    return features.select(
        "doc_id", score.alias("score"), F.col("weight").alias("clause_weight")
    )


def _normalise_text(text: pa.Scalar) -> str:
    return text.as_py().lower().replace("’", "'")


def _distinct_words(text: pa.Scalar) -> set[str]:
    return set(_WORD.findall(_normalise_text(text)))


def _extract_stems(words: Collection[str]) -> list[str]:
    return [word[:n] + "-" for n in STEM_LENGTHS for word in words if len(word) > n]


def _learn_insult_terms(sample: DataFrame, max_terms: int) -> frozenset[str]:
    """Return terms that are significantly associated with toxicity and rank highest in some toxic document.

    The second condition filters out the ordinary words of a toxic text that has many near-duplicates.
    """
    n_documents, n_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_toxic in (0, n_documents):
        return frozenset()
    counts = sample.mapInArrow(
        _count_terms, "term string, n_toxic bigint, n_clean bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("n_toxic").alias("toxic"), F.sum("n_clean").alias("clean")
    )

    # Log-likelihood ratio of "documents with this term are mostly toxic" to "they are toxic at the base rate".
    base_rate = n_toxic / n_documents
    alt_rate = 1 - (1 - base_rate) / 20
    evidence = F.col("toxic") * math.log(alt_rate / base_rate) + F.col(
        "clean"
    ) * math.log((1 - alt_rate) / (1 - base_rate))
    candidates = counts.select("term", evidence.alias("evidence")).filter(
        F.col("evidence") >= MIN_EVIDENCE
    )
    evidence_by_term = dict(
        candidates.orderBy(F.desc("evidence"), "term").take(max_terms)
    )

    top_terms = sample.filter("label = 1").mapInArrow(
        partial(_select_top_terms, evidence_by_term), "term string"
    )
    return frozenset(row.term for row in top_terms.distinct().collect())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts containing each term. A stem shared by several words in a text counts twice."""
    clean, toxic = counters = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        terms = list(clean.keys() | toxic.keys())
        count_arrays = [
            pa.array([counter.pop(term, 0) for term in terms], pa.int64())
            for counter in (toxic, clean)
        ]
        return pa.record_batch(
            [pa.array(terms, pa.string()), *count_arrays],
            ["term", "n_toxic", "n_clean"],
        )

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            words = _distinct_words(text)
            stems = Counter(_extract_stems(words))
            counters[label].update(
                [
                    *words,
                    *stems,
                    *(stem for stem, n_words in stems.items() if n_words > 1),
                ]
            )
            if len(clean) + len(toxic) > _MAX_COUNTED_TERMS:
                yield flush()
    yield flush()


def _select_top_terms(
    evidence: dict[str, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select the highest-ranked terms of each text, considering only the best term for each word.

    The top two are always kept, and the next two if they have at least half the evidence of the top term.
    """

    def rank_key(term: str) -> tuple[float, str]:
        # Favour longer terms: a shorter stem needs clearly more evidence to outrank a longer stem or the word.
        n_letters = len(term) - 1 if term.endswith("-") else max(STEM_LENGTHS) + 1
        return evidence[term] * 1.03**n_letters, term

    prefixes = {term[: min(STEM_LENGTHS)] for term in evidence}
    for batch in batches:
        selected = set()
        for text in batch["text"]:
            words = [
                word
                for word in _distinct_words(text)
                if word[: min(STEM_LENGTHS)] in prefixes
            ]
            terms_per_word = [
                evidence.keys() & {word, *_extract_stems([word])} for word in words
            ]
            ranked = sorted(
                {max(terms, key=rank_key) for terms in terms_per_word if terms},
                key=rank_key,
            )
            selected.update(
                ranked[-2:],
                (
                    term
                    for term in ranked[-4:]
                    if 2 * evidence[term] >= evidence[ranked[-1]]
                ),
            )
        yield pa.record_batch({"term": pa.array(selected, pa.string())})


def _extract_clause_features(
    insults: frozenset[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the text column with the total weight of its matched clauses and the density (weight per 100 tokens)."""
    transition_table = grammar.build_transition_table(
        reduce(grammar.compose, grammar.CASCADE)
    )
    prefilter = ahocorasick.Automaton()
    for term in (
        *insults,
        *CUES[grammar.INSULT].split(),
        *CUES[grammar.VIOLENCE].split(),
    ):
        prefilter.add_word(term.rstrip("-"), True)
    prefilter.make_automaton()
    prefixes = {term[: min(STEM_LENGTHS)] for term in insults}

    def compute_features(text: str) -> tuple[float, float]:
        # Fast path: most texts contain no abusive term, so no clause can match.
        if not any(prefilter.iter(text)):
            return 0.0, 0.0
        tokens = [*_TOKEN.findall(text), "\n"]
        candidates = (
            token for token in set(tokens) if token[: min(STEM_LENGTHS)] in prefixes
        )
        insult_tokens = (
            token
            for token in candidates
            if not insults.isdisjoint([token, *_extract_stems([token])])
        )
        symbols = dict.fromkeys(insult_tokens, grammar.INSULT) | _TOKEN_TO_SYMBOL
        weight = sum(
            grammar.iter_clause_weights(
                transition_table, (symbols.get(token, grammar.WORD) for token in tokens)
            )
        )
        return weight, 100 * weight / len(tokens)

    for batch in batches:
        weights, densities = (
            np.array(
                [compute_features(_normalise_text(text)) for text in batch["text"]],
                float,
            )
            .reshape(-1, 2)
            .T
        )
        passthrough = batch.drop_columns("text")
        yield passthrough.append_column("weight", pa.array(weights)).append_column(
            "density", pa.array(densities)
        )


def _fit_logistic_regression(
    labels: np.ndarray, weights: np.ndarray, densities: np.ndarray, counts: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps and L2 regularisation towards the prior.

    The slopes are constrained to be non-negative, so more abuse never lowers a score.
    """
    features = np.column_stack(
        [np.ones(len(labels)), np.log1p(weights), np.log1p(densities)]
    )
    coefficients = prior = np.array(PRIOR_COEFFICIENTS)
    l2_penalty = 0.1
    for _ in range(100):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (counts * (labels - predicted)) + l2_penalty * (
            prior - coefficients
        )
        neg_hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(coefficients))
        free_indices = np.flatnonzero(
            [True, *((coefficients[1:] > 0) | (gradient[1:] > 0))]
        )
        step = np.zeros(len(coefficients))
        step[free_indices] = np.linalg.solve(
            neg_hessian[np.ix_(free_indices, free_indices)], gradient[free_indices]
        )
        coefficients = np.maximum(
            coefficients + step / max(np.abs(step).max(), 1), [-np.inf, 0, 0]
        )
    return tuple(coefficients.round(9).tolist())
