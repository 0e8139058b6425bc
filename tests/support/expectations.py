"""Expected results for each registered query: exact rows where possible, otherwise the guaranteed error bounds."""

from __future__ import annotations

import importlib
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import DataFrame

from adtrove.plans.activity_sql import EVENTS_BY_LOAD
from adtrove.plans.estimates_sql import DISTINCT_MEDIA, IMAGE_SHAPES, LABELLED_ADS
from adtrove.plans.registry import QUERIES
from tests.support.brute_force import BruteForce
from tests.support.tables import (
    assert_same_rows,
    collect_as_dicts,
    read_table_rows,
    run_sql,
)

_get_brute_force = cache(BruteForce)


def get_reference_sql(name: str) -> str | None:
    """Return the query's reference SQL from its companion `_sql` module, or None if it has none."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def check(name: str, result: DataFrame, data_dir: str) -> None:
    if name in APPROXIMATE_CHECKS:
        APPROXIMATE_CHECKS[name](result, data_dir)
    elif statement := get_reference_sql(name):
        assert_same_rows(result, run_sql(data_dir, statement))
    else:
        assert_same_rows(result, getattr(_get_brute_force(data_dir), name)())


def _assert_distinct_counts_close(result: DataFrame, data_dir: str) -> None:
    exact_counts = {
        (row["type"], row["month"]): row for row in run_sql(data_dir, DISTINCT_MEDIA)
    }
    rows = collect_as_dicts(result)
    assert Counter((row["type"], row["month"]) for row in rows) == Counter(
        list(exact_counts)
    )
    for row in rows:
        expected = exact_counts[row["type"], row["month"]]
        assert row["n_rows"] == expected["n_rows"]
        assert row["est_contents"] == pytest.approx(
            expected["n_contents"], rel=0.05, abs=2
        )
        assert row["est_ads"] == pytest.approx(expected["n_ads"], rel=0.05, abs=2)


def _assert_quantile_ranks_close(result: DataFrame, data_dir: str) -> None:
    measures = {"size": ("[0-9]{1,18}", ["video", "audio", "image"])}
    measures["duration"] = (r"[0-9]{1,18}(\.[0-9]+)?", ["video", "audio"])
    values = defaultdict(list)
    for row in read_table_rows(data_dir, "media_inventory"):
        for measure, (pattern, types) in measures.items():
            if row["type"] in types and re.fullmatch(pattern, row[measure] or ""):
                values[row["type"], measure].append(float(row[measure]))
    rows = sorted(result.collect())
    assert [row[:3] for row in rows] == [
        (*key, p) for key in sorted(values) for p in (5, 25, 50, 75, 95, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row.type, row.measure, row.estimate))
    for media_type, measure, percentile, n_values, estimate in rows:
        sorted_values = sorted(values[media_type, measure])
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert n_values == len(sorted_values) and lower_rank < upper_rank
        assert (
            100 * lower_rank / n_values <= percentile + 0.5
            and 100 * upper_rank / n_values >= percentile - 0.5
        )


def _assert_frequent_links_found(result: DataFrame, data_dir: str) -> None:
    link_lists = (
        row["all_urls"] or "" for row in read_table_rows(data_dir, "media_inventory")
    )
    counts = Counter(link for links in link_lists for link in links.split(" ") if link)
    total = counts.total()
    frequent_links = [
        dict(link=link, est_count=n, n_total=total)
        for link, n in counts.items()
        if n * 1_000 >= total
    ]
    assert_same_rows(result, frequent_links)


def _assert_no_false_negatives(result: DataFrame, data_dir: str) -> None:
    is_collected = {
        row["ad_id"]: row["label"] == 0 for row in run_sql(data_dir, LABELLED_ADS)
    }
    rows = result.collect()
    assert sorted(row.ad_id for row in rows) == sorted(is_collected)
    confusion_matrix = Counter(
        (is_collected[ad_id], predicted) for ad_id, predicted in rows
    )
    assert set(confusion_matrix) <= {(True, True), (False, False), (False, True)}
    assert confusion_matrix[False, True] <= max(
        10, confusion_matrix[False, False] // 100
    )


def _assert_scores_generalize(result: DataFrame, data_dir: str) -> None:
    assert_same_rows(result.drop("score"), run_sql(data_dir, LABELLED_ADS))
    rows = collect_as_dicts(result)
    assert all(0 <= row["score"] <= 1 for row in rows)
    train, test = (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )
    if not train:
        assert all(row["score"] == 0.5 for row in rows)
        return
    ad_counts = Counter(row["page_id"] for row in train)
    no_media_counts = Counter(row["page_id"] for row in train if row["label"])
    base_rate = no_media_counts.total() / ad_counts.total()
    page_rates = [
        (no_media_counts[row["page_id"]] + 2 * base_rate)
        / (ad_counts[row["page_id"]] + 2)
        for row in test
    ]
    baseline_sse = sum(
        (row["label"] - page_rate) ** 2 for row, page_rate in zip(test, page_rates)
    )
    assert (
        sum((row["label"] - row["score"]) ** 2 for row in test)
        <= 1 + 1.05 * baseline_sse
    )


def _assert_clusters_converged(result: DataFrame, data_dir: str) -> None:
    assert_same_rows(
        result.select("width", "height", "n_files"), run_sql(data_dir, IMAGE_SHAPES)
    )
    shapes = sorted(
        result.collect(), key=lambda row: (-row.n_files, row.width, row.height)
    )
    if not shapes:
        return
    points = np.log([(row.width, row.height) for row in shapes])
    weights, cluster_ids = np.array([(row.n_files, row.cluster_id) for row in shapes]).T
    assigned_centroids = np.array([(row.centre_x, row.centre_y) for row in shapes])
    assert (
        sorted(set(cluster_ids)) == list(range(len(set(cluster_ids))))
        and cluster_ids.max() < 8
    )
    for cluster_id in set(cluster_ids):
        mask = cluster_ids == cluster_id
        assert (
            np.abs(
                assigned_centroids[mask] - np.average(points[mask], 0, weights[mask])
            ).max()
            <= 0.01
        )

    def compute_min_distances(centroids: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)

    distances = compute_min_distances(np.unique(assigned_centroids, axis=0))
    assert (
        np.linalg.norm(points - assigned_centroids, axis=1) <= distances + 0.01
    ).all()
    assert (
        weights @ distances**2
        <= 1e-6 + weights @ compute_min_distances(points[:8]) ** 2
    )


def _assert_risk_maximises_likelihood(result: DataFrame, data_dir: str) -> None:
    assert_same_rows(result.drop("risk"), run_sql(data_dir, EVENTS_BY_LOAD))
    rows = result.collect()
    throttled_loads = [row.visits_1h for row in rows if row.n_throttles]
    unthrottled_loads = [
        row.visits_1h for row in rows if row.n_events > row.n_throttles
    ]
    if (
        not throttled_loads
        or not unthrottled_loads
        or max(unthrottled_loads) <= min(throttled_loads)
        or max(throttled_loads) <= min(unthrottled_loads)
    ):
        assert all(row.risk is None for row in rows)
        return
    design_matrix = np.array([(1, math.log1p(row.visits_1h)) for row in rows])
    events, throttles = np.array([(row.n_events, row.n_throttles) for row in rows]).T
    coefficients = np.zeros(2)
    for _ in range(100):
        risk = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = design_matrix.T * (events * risk * (1 - risk)) @ design_matrix
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (throttles - events * risk)
        )
    assert [row.risk for row in rows] == pytest.approx(risk.tolist(), rel=1e-7)


APPROXIMATE_CHECKS = {
    "approx_distinct_media": _assert_distinct_counts_close,
    "approx_media_quantiles": _assert_quantile_ranks_close,
    "approx_frequent_links": _assert_frequent_links_found,
    "approx_collected_filter": _assert_no_false_negatives,
    "predict_no_media": _assert_scores_generalize,
    "cluster_image_shapes": _assert_clusters_converged,
    "fit_throttle_risk": _assert_risk_maximises_likelihood,
}
