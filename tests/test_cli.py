"""Tests for the command-line interface."""

import json

import pytest

from adtrove import cli
from adtrove.plans.queue_sql import REFRESH_QUEUE
from adtrove.sources.inputs import export_path
from tests.support.expectations import check
from tests.support.tables import assert_same_rows, run_sql


@pytest.fixture
def adtrove(spark):
    return lambda command: cli.run(
        spark, cli.build_parser().parse_args(command.split())
    )


def test_store_setup_and_queue_refresh_end_to_end(
    spark, adtrove, odd_dir, tmp_path, capsys
):
    store_option = f"--store-root {tmp_path}/store"
    adtrove(
        f"set-up-store {store_option} --catalog-path {export_path(odd_dir, 'ad_catalog')}"
    )
    adtrove(f"load-store {store_option} --data-dir {odd_dir}")
    adtrove(
        f"refresh-queue {store_option} --refresh-date 2023-08-01 --output {tmp_path}/queue"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/queue"), run_sql(odd_dir, REFRESH_QUEUE)
    )

    adtrove(f"write-work-lists {store_option} --offsets 0 2 4 --size 2")
    assert capsys.readouterr().out.count("\n|") == 1 + 6
    adtrove(f"query ad_summary --data-dir {tmp_path}/store --output {tmp_path}/ads")
    check("ad_summary", spark.read.parquet(f"{tmp_path}/ads"), odd_dir)


def test_stream_processes_all_available_input(adtrove, store, odd_dir):
    log_path = export_path(odd_dir, "collect_log")
    adtrove(
        f"stream-log-counts --store-root {store.root} --log-path {log_path} --files-per-batch 2"
    )
    check("stream_log_counts", store.hourly_log_counts.read(), odd_dir)


@pytest.mark.parametrize("command", ["--help", "query --help", "stream-enqueue --help"])
def test_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split())
    assert exc_info.value.code == 0 and "queue" in capsys.readouterr().out
