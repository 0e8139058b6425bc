"""Tests for the operators that keep large or skewed inputs from overloading a single task."""

import datetime as dt
import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from adtrove.operators import (
    backlog,
    blobs,
    components,
    conform,
    duplicates,
    files,
    pages,
    reuse,
    runs,
)
from adtrove.operators.ordering import (
    max_before,
    min_after,
    with_row_number,
    sum_before,
    with_running_aggregates,
)
from adtrove.operators.skew import (
    BROADCAST_BYTES_SETTING,
    SMALL_LOOKUP_MAX_KEYS,
    ROWS_PER_SLICE_SETTING,
    join_content,
    join_tiny_lookup,
    join_lookup,
    join_small_lookup,
    prefilter,
)
from adtrove.plans.activity_sql import RUN_CONCURRENCY
from adtrove.plans.duplicates_sql import DUPLICATE_CLUSTERS, PAGES_SHARING_VIDEOS
from adtrove.sources.inputs import scan_table, scan_tables
from tests.support.tables import (
    assert_same_rows,
    to_row_multiset,
    append_parquet_file,
    get_physical_plan,
    run_sql,
    settings,
    make_snapshot_row,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    keys = ["hot"] * 40 + [None] * 30 + ["hot but unknown"] * 20 + ["cold", "unknown"]
    df = spark.createDataFrame([(key, 1) for key in keys], "key string, value int")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("cold", 2), (None, 3), ("unused", 4)], "key string, extra int"
    )
    assert to_row_multiset(join_lookup(df, lookup_df, ["key"], how)) == to_row_multiset(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("n_inputs", "value"),
    [(30, "1"), (1, "id")],
    ids=["identical rows", "one input file"],
)
def test_hot_key_rows_are_distributed_across_partitions(
    spark, as_if_large, n_inputs, value
):
    df = spark.range(90_000, numPartitions=n_inputs).selectExpr(
        f"{value} AS value", "IF(id % 3 = 0, 0, id) AS id"
    )
    with settings(
        spark, {ROWS_PER_SLICE_SETTING: "1000", "spark.sql.shuffle.partitions": "20"}
    ):
        joined_df = join_lookup(
            df, spark.range(90_000).withColumn("extra", F.col("id")), ["id"], "inner"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


def test_large_file_copies_are_distributed_despite_low_row_count(spark):
    files_df = spark.range(0, 800, numPartitions=1).selectExpr(
        "string(id) AS path", "'film' AS name", "50000000 AS size"
    )
    contents_df = spark.range(0, 10**6, numPartitions=1).selectExpr(
        "IF(id = 0, 'film', string(id)) name", "X'00' content"
    )
    joined_df = join_content(files_df, contents_df, "name")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 250


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="same type"):
        join_lookup(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(("n_keys", "fits"), [(10, True), (200, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, as_if_large, n_keys, fits
):
    df = spark.range(1_000)
    lookup_df = spark.range(n_keys)
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        joined_df = join_small_lookup(df, lookup_df, ["id"], "inner")
        filtered_df = prefilter(df, lookup_df, ["id"])
    assert (
        "Broadcast" in get_physical_plan(joined_df)
    ) == fits and joined_df.count() == n_keys
    assert (
        "Broadcast" in get_physical_plan(filtered_df)
    ) == fits and filtered_df.count() == n_keys


@pytest.mark.parametrize(
    "n_keys", [0, SMALL_LOOKUP_MAX_KEYS, SMALL_LOOKUP_MAX_KEYS + 500]
)
def test_tiny_lookup_join_keeps_all_keys_even_above_key_limit(spark, n_keys):
    assert (
        join_tiny_lookup(
            spark.range(2_000), spark.range(n_keys), ["id"], "inner"
        ).count()
        == n_keys
    )


def test_prefilter_avoids_shuffle_for_large_key_set(spark, as_if_large):
    df = spark.range(1_000, numPartitions=5).selectExpr(
        "nullif(id, 7) AS id", "encode(string(id), 'utf-8') content"
    )
    keys_df = spark.range(350).selectExpr("nullif(id, 7) AS id")
    filtered_df = prefilter(df, keys_df, ["id"])
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert sorted(int(row.content) for row in filtered_df.collect()) == list(range(350))


def test_all_hot_keys_are_salted_when_there_are_many(spark, as_if_large):
    n_keys = 3 * SMALL_LOOKUP_MAX_KEYS // 2
    df = spark.range(n_keys * 200, numPartitions=4).selectExpr(
        "id AS value", f"id % {n_keys} AS id"
    )
    with settings(spark, {ROWS_PER_SLICE_SETTING: "10"}):
        joined_df = join_lookup(df, spark.range(n_keys), ["id"], "inner").withColumn(
            "task", F.spark_partition_id()
        )
    key_stats_df = joined_df.groupBy("id").agg(
        F.count_distinct("task").alias("n_tasks"), F.count("*").alias("n_rows")
    )
    assert key_stats_df.filter("n_tasks > 2 AND n_rows = 200").count() == n_keys


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    values = random.Random(2).sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in [None, *values]], "value int")
    expected = [
        (value, row_number)
        for row_number, value in enumerate([*sorted(values, reverse=True), None], 1)
    ]
    assert to_row_multiset(
        with_row_number(df, [F.desc_nulls_last("value")], "place")
    ) == to_row_multiset(expected)


def test_running_aggregates_carry_across_range_partitions(spark, as_if_large):
    values = [i if i % 70 == 5 else None for i in range(200)]
    df = spark.createDataFrame(list(enumerate(values)), "at int, mark int")
    value_col = F.col("mark")
    result_df = with_running_aggregates(
        df,
        "at",
        total=sum_before(value_col),
        last=max_before(value_col),
        next=min_after(value_col),
    )
    totals = accumulate((value or 0 for value in values), initial=0)
    assert to_row_multiset(result_df) == to_row_multiset(
        (
            i,
            value,
            total,
            max(filter(None, values[:i]), default=None),
            min(filter(None, values[i + 1 :]), default=None),
        )
        for (i, value), total in zip(enumerate(values), totals)
    )


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    chain = [(f"c{i + step}", f"link{i}") for i in range(20_000) for step in (0, 1)]
    star = [(f"s{i}", "hub") for i in range(10_000)]
    edges = chain + star + [("hub", None), ("alone", None), ("alone", None)]
    random.Random(3).shuffle(edges)
    memberships_df = spark.createDataFrame(
        edges, "member string, link string"
    ).repartition(8)

    contract_calls = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda edges, seed: contract_calls.append(seed)
        or original_contract(edges, seed),
    )
    size_settings = (
        "coalescePartitions.minPartitionSize",
        "advisoryPartitionSizeInBytes",
    )
    with settings(
        spark, {f"spark.sql.adaptive.{name}": "16k" for name in size_settings}
    ):
        components_df = components.connected_components(
            memberships_df, "member", "link"
        )
    counts_df = (
        components_df.groupBy("component")
        .agg(F.count("member"), F.count("link"))
        .drop("component")
    )
    assert to_row_multiset(counts_df) == to_row_multiset(
        [(20_001, 20_000), (10_000, 1), (1, 0), (1, 0)]
    )
    assert 2 < len(contract_calls) < 15


def test_edges_exceeding_task_memory_are_contracted_in_chunks(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(components, "CHUNK_BYTES", 4_000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        clusters_df = duplicates.find_duplicate_clusters(
            scan_table(spark, odd_dir, "media_inventory").repartition(2)
        )
    assert_same_rows(clusters_df, run_sql(odd_dir, DUPLICATE_CLUSTERS))


def test_tiling_emits_each_page_pair_once(spark, odd_dir):
    pairs_df = reuse.find_pages_sharing_videos(
        scan_table(spark, odd_dir, "media_inventory"), tile_side=2
    )
    assert_same_rows(pairs_df, run_sql(odd_dir, PAGES_SHARING_VIDEOS))


def test_run_concurrency_handles_many_nested_and_adjacent_intervals(
    spark, as_if_large, tmp_path
):
    rng = random.Random(4)
    starts = [rng.randrange(400) for _ in range(300)]
    intervals = [(start, start + rng.choice([0, 1, 2, 7, 30, 300])) for start in starts]
    visits = [
        make_snapshot_row(str(run_id), seq, "1", "")
        for run_id, interval in enumerate(intervals)
        for seq in interval
    ]
    append_parquet_file(tmp_path, "page_snapshots", visits)
    result_df = runs.compute_run_concurrency(
        scan_table(spark, str(tmp_path), "page_snapshots")
    )
    assert_same_rows(result_df, run_sql(str(tmp_path), RUN_CONCURRENCY))


def _get_shuffled_columns(df, capsys):
    df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+]: (.*)", capsys.readouterr().out)
    assert exchanges
    return set(re.findall(r"(\w+)#", " ".join(exchanges)))


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (pages.extract_links, "page_snapshots"),
        (pages.join_links, "page_snapshots"),
        (blobs.pair_video_audio, "media_blobs"),
        (blobs.image_dimensions, "media_blobs"),
        (files.storage_by_month, "stored_files"),
    ],
)
def test_html_and_content_columns_are_scanned_once_and_never_shuffled(
    spark, odd_dir, capsys, operator, table
):
    result_df = operator(scan_table(spark, odd_dir, table))
    assert not _get_shuffled_columns(result_df, capsys) & {"html", "content"}
    plan = get_physical_plan(result_df)
    assert plan.count("FileScan") == 1 and plan.count("EvalPython") <= 1


def test_refresh_prunes_inventory_columns_and_uses_no_python_udfs(spark, odd_dir):
    queue_df, catalog_df, inventory_df = scan_tables(
        spark, odd_dir, "ad_queue", "ad_catalog", "media_inventory"
    )
    dedup_plan = get_physical_plan(
        backlog.deduplicate_queue(
            backlog.enqueue(queue_df, catalog_df, dt.date(2023, 8, 1))
        )
    )
    refresh_plan = get_physical_plan(
        backlog.refreshed_queue(queue_df, catalog_df, inventory_df, dt.date(2023, 8, 1))
    )
    assert (
        "struct<ad_id:string,import_time:string>" in refresh_plan
        and "IsNotNull(import_time)" in refresh_plan
    )
    assert (
        "partial_max" in dedup_plan
        and "LeftAnti" in refresh_plan
        and "Python" not in dedup_plan + refresh_plan
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir):
    inventory_df = scan_table(spark, odd_dir, "media_inventory")
    for ranked_df in (
        reuse.find_top_reused_media(inventory_df),
        conform.get_rows_to_upsert(inventory_df, inventory_df),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(ranked_df))
