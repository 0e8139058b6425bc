"""Document quality filtering on text statistics: two fixed rules, followed by a boosted tree classifier.

Statistics and scores are computed map-side, so no shuffle is needed. The trees have monotonic constraints
on indicators of low quality: more symbols or more repetition can never raise a score, regardless of noise
in the labelled sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from adtrove.llm.boosting import BoostingConfig, TreeEnsemble, fit_boosted_trees
from adtrove.llm.documents import (
    document_id,
    limit_arrow_batch_size,
    sample_labelled_documents,
    sanitized_text,
)
from adtrove.llm.words import TokenizedTexts, bounded_slices, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_capital_words",
    "n_letter_words",
)

# Each feature is (numerator, denominator, monotonic constraint). With -1, a higher ratio never raises the score.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_capital_words", "n_words", -1),
    ("n_letter_words", "n_words", 1),
    ("n_distinct_words", "n_words", 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_VERDICT_TYPE = pa.struct(
    {
        **dict.fromkeys(STATISTICS, pa.int64()),
        "score": pa.float64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
    }
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    settings: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit boosted trees on up to `max_documents` documents that have a `quality` label (1 = good) in `labels`.

    If there are no labels, the model rejects nothing.
    """
    sample = sample_labelled_documents(documents, labels, "quality", max_documents)
    features_df = sample.mapInArrow(
        _extract_sample_features, "doc_id bigint, label int, features array<double>"
    )
    training_data = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(training_data["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_boosted_trees(
        features,
        training_data["label"].to_numpy(),
        [constraint for *_, constraint in FEATURES],
        settings,
    )


def assess_quality(
    documents: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return doc_id, the `STATISTICS`, score, base_failed and kept for every row, including duplicates.

    A text fails the base rules if it is null, has fewer than 50 words, or has more than half of its words in
    repeated word trigrams. It is kept if it passes the base rules and scores at least `min_score`.
    """
    assessed = limit_arrow_batch_size(documents).select(
        document_id(), _quality_verdict(model, min_score).alias("verdict")
    )
    return assessed.select("doc_id", "verdict.*")


def filter_by_quality(
    documents: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `documents` that `assess_quality` marks as kept, unchanged."""
    return limit_arrow_batch_size(documents).where(
        _quality_verdict(model, min_score)["kept"]
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each text."""
    slice_statistics = [
        _compute_slice_statistics(texts[row_slice])
        for row_slice in bounded_slices(texts)
    ] or [_compute_slice_statistics(texts)]
    return {
        name: np.concatenate([statistics[name] for statistics in slice_statistics])
        for name in STATISTICS
    }


def _quality_verdict(model: TreeEnsemble, min_score: float) -> Column:
    @F.arrow_udf(from_arrow_type(_VERDICT_TYPE))
    def assess_batch(texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        n_words = statistics["n_words"]
        score = model.predict(_build_feature_matrix(statistics))
        base_failed = (n_words < MIN_WORDS) | (
            100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        columns = [
            *statistics.values(),
            score,
            base_failed,
            ~base_failed & (score >= min_score),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_VERDICT_TYPE))

    return assess_batch(sanitized_text())


def _extract_sample_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = pa.array(
            list(_build_feature_matrix(compute_text_statistics(batch["text"]))),
            pa.list_(pa.float64()),
        )
        yield batch.select(["doc_id", "label"]).append_column("features", features)


def _build_feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator] / np.maximum(statistics[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _compute_slice_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, codes, row_indices = tokenized = split_words(texts)

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, minlength=len(texts)).astype(np.int64)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return count_per_text(
            row_indices, word_values.cast(pa.float64()).to_numpy()[codes]
        )

    row_word_codes, row_word_keys = pd.factorize(row_indices * len(vocabulary) + codes)
    line_row_indices, is_duplicate = _flag_duplicate_lines(texts)
    return {
        "n_words": count_per_text(row_indices),
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": count_per_text(line_row_indices[is_duplicate]),
        "n_repeat_words": count_per_text(
            row_indices[_flag_repeated_trigram_words(tokenized, row_word_codes)]
        ),
        "n_lines": count_per_text(line_row_indices),
        "n_distinct_words": count_per_text(row_word_keys // max(len(vocabulary), 1)),
        "n_doubled_words": count_per_text(
            row_indices[1:][row_word_codes[1:] == row_word_codes[:-1]]
        ),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_letter_words": sum_per_text(
            pc.utf8_is_alpha(pc.utf8_trim(vocabulary, ".,;:?'\"()"))
        ),
    }


def _flag_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's row index and whether it duplicates an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    row_indices = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    codes = lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    return row_indices, pd.Index(row_indices * len(codes) + codes).duplicated()


def _flag_repeated_trigram_words(
    tokenized: TokenizedTexts, row_word_codes: np.ndarray
) -> np.ndarray:
    """Flag each word that is part of a word trigram repeated within its text.

    `row_word_codes` encodes (row, word) pairs, so different texts never share a code.
    """
    vocabulary, codes, row_indices = tokenized
    trigram_starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    bigram_codes, _ = pd.factorize(
        row_word_codes[trigram_starts] * len(vocabulary) + codes[trigram_starts + 1]
    )
    repeated_starts = trigram_starts[
        pd.Index(bigram_codes * len(vocabulary) + codes[trigram_starts + 2]).duplicated(
            keep=False
        )
    ]
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    return in_repeated_trigram
