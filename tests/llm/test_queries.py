"""End-to-end tests of the queries and the corpus pipeline on full exports."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adtrove.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_quality import BASE_STATISTICS, compute_base_statistics
from tests.llm.test_scans import PII_RULES, SECRET_RULES, build_expected_report
from tests.support.tables import (
    assert_same_rows,
    to_row_multiset,
    read_table_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Map each query to its result on the sample. Queries run concurrently because each leaves most cores idle."""
    query_fns = (
        queries.near_duplicate_components,
        queries.archive_pages,
        queries.benchmark_leaks,
        queries.quality_verdicts,
        queries.secret_findings,
        queries.personal_data_findings,
        queries.deduplicated_lines,
        queries.toxicity_scores,
    )
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(
                    lambda query: query(spark, sample_dir).checkpoint(), query_fns
                ),
            )
        )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archive_pages, queries_sql.ARCHIVED_PAGES),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["archive", "leaks", "components"],
)
def test_query_matches_reference_sql(results, sample_dir, query, statement):
    assert_same_rows(results[query], run_sql(sample_dir, statement))


def test_statistics_and_spans_match_row_by_row_reference(results, texts):
    stats_df = results[queries.quality_verdicts].select("doc_id", *BASE_STATISTICS)
    assert to_row_multiset(stats_df) == to_row_multiset(
        (doc_id, *compute_base_statistics(text)) for doc_id, text in texts
    )
    for query, rules in (
        (queries.secret_findings, SECRET_RULES),
        (queries.personal_data_findings, PII_RULES),
    ):
        assert to_row_multiset(results[query].drop("spans")) == to_row_multiset(
            build_expected_report(*row, rules) for row in texts
        )


def test_line_dedup_keeps_new_lines_and_removes_long_duplicates(results, texts):
    deduped_texts = dict(
        results[queries.deduplicated_lines].select("doc_id", "text").collect()
    )
    seen = set()
    for doc_id, text in texts:
        lines, remaining_lines = text.split("\n"), deduped_texts[doc_id].split("\n")
        assert [line for line in remaining_lines if line and line not in seen] == [
            line for line in lines if line not in seen
        ]
        assert not any(len(line) >= 40 and line in seen for line in remaining_lines)
        seen.update(lines)


def test_toxicity_model_generalizes_without_held_out_label_leakage(
    spark, results, sample_dir, tmp_path
):
    scores_df = results[queries.toxicity_scores]
    labels_df = queries.read_table(spark, sample_dir, "labels")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores_df.collect()
    )
    confusion_matrix = to_row_multiset(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] >= 4 * (confusion_matrix[1, 0] + confusion_matrix[0, 1])
        and confusion_matrix[1, 1] > 5
    )

    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("toxic"))
        .otherwise(F.col("toxic"))
        .alias("toxic")
    )
    labels_df.join(scores_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    assert to_row_multiset(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == to_row_multiset(scores_df)


def write_export(spark, export_dir, rows, labels, items):
    documents(spark, rows).write.parquet(str(export_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(export_dir / "labels.parquet")
    )
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        str(export_dir / "benchmark.parquet")
    )
    return str(export_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 60 + doc_id)) for doc_id in range(30)]
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 80).replace(" ", "### "))
        for doc_id in range(30, 50)
    ]
    item = generate_text(70, 20)
    injected_rows = [
        (60, clean_rows[0][1]),
        (61, f"{clean_rows[0][1]}\n{generate_text(61, 60)}"),
        (62, clean_rows[1][1].lower() + " more"),
        (63, f"{generate_text(63, 60)} {item}"),
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(0, 50, 2)]
    manifest_df = corpus_pipeline.run(
        spark,
        write_export(
            spark,
            tmp_path,
            clean_rows + low_quality_rows + injected_rows + EDGE_CASE_ROWS,
            labels,
            [(1, item)],
        ),
    )

    valid_edge_cases = [
        row for row in set(EDGE_CASE_ROWS) if len((row[1] or "").split()) >= 50
    ]
    expected_df = queries.build_piece_manifest(
        documents(spark, [*clean_rows, (61, generate_text(61, 60)), *valid_edge_cases])
    )
    actual, expected = (
        to_row_multiset(df.filter("start = 0").select("doc_id", "doc_tokens"))
        for df in (manifest_df, expected_df)
    )
    assert actual == expected


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_export(spark, tmp_path, [], [], [])
    ).isEmpty()
